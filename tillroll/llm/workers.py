"""Running this package's NumPy and Arrow code in Spark's Python workers, in pieces of bounded size."""

from __future__ import annotations

import atexit
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1024**2
PACKAGE_DIR = Path(__file__).resolve().parents[1]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, wherever the session was started from."""
    context = spark.sparkContext
    with _ship_lock:
        if context.applicationId in _shipped_app_ids:
            return
        folder = tempfile.TemporaryDirectory(
            prefix="tillroll-code-", ignore_cleanup_errors=True
        )
        atexit.register(folder.cleanup)
        path = Path(folder.name, "tillroll-workers.zip").resolve()
        with zipfile.ZipFile(path, "w", strict_timestamps=False) as archive:
            for module in PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(PACKAGE_DIR.parent))
        context.addPyFile(str(path))
        _shipped_app_ids.add(context.applicationId)


def map_chunks(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `work`, which returns the columns of `schema`, to chunks of rows with about `chunk_bytes` of `sized_by`."""
    ship_library(df.sparkSession)
    declared = StructType.fromDDL(schema)
    layout = to_arrow_schema(declared)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = (
                pc.list_value_length
                if pa.types.is_list(batch[sized_by].type)
                else pc.binary_length
            )
            sizes = length(batch[sized_by]).fill_null(0).to_numpy()
            for start, end in zip(
                *runs(np.cumsum(sizes, dtype=np.int64) // chunk_bytes)
            ):
                yield pa.record_batch(
                    list(work(batch.slice(start, end - start))), schema=layout
                )

    run.__name__ = work.__name__
    return df.mapInArrow(run, declared)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and where it ends."""
    edges = np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1], [True]))
    )
    return edges[:-1], edges[1:]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets from 0 that part them."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The opposite of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
