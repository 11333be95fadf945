"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import InputError
from tillroll.session import is_local
from tillroll.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folder_lock = threading.Lock()
# Stack of table paths to clean up, with one list per active `tidied` context.
_written_paths: list[list[str]] = []


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's own folder below `spark.checkpoint.dir`.

    Where that is unset, a session on one machine gets a temporary folder that lasts until Python
    exits. On a cluster it is an error, since executors could not read each other's files.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _scratch_folder_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir and not _is_subfolder(current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir or _create_local_temp_folder(spark))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the scratch folder."""
    return folders.join(get_scratch_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage. Use for aggregates that are read several times."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet and read it back. Use for line-level tables that benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    if _written_paths:
        _written_paths[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def tidied(spark: SparkSession) -> Iterator[None]:
    """Wrap an entire job and, on exit, delete only the tables that `materialize_to_parquet` wrote for it."""
    _written_paths.append([])
    try:
        yield
    finally:
        for path in _written_paths.pop():
            folders.delete(spark, path)


def _is_subfolder(folder: str, parent: str) -> bool:
    return posixpath.dirname(folder).endswith(
        posixpath.normpath(urlsplit(parent).path).lstrip("./")
    )


def _create_local_temp_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise InputError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillroll-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"
