"""Hadoop FileSystem helpers that work on any storage Spark can write to: local, HDFS or object storage."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *parts])


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def count_entries(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in `folder` that match a glob pattern. Return 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return len(fs.listStatus(hadoop_path, glob_filter)) if fs.exists(hadoop_path) else 0


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and subdirectories in `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and host, which is independent of the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def move_data_files(spark: SparkSession, source: str, destination: str) -> None:
    """Recursively move Spark part files from `source` to `destination`, preserving relative paths."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    prefix = fs.makeQualified(source_path).toString()
    file_iter = fs.listFiles(source_path, True)
    files = []
    while file_iter.hasNext():
        files.append(file_iter.next().getPath())
    for file in (file for file in files if file.getName().startswith("part-")):
        _, target_path = _resolve_hadoop_path(
            spark, destination + file.toString().removeprefix(prefix)
        )
        if not (fs.mkdirs(target_path.getParent()) and fs.rename(file, target_path)):
            raise OSError(f"could not move {file} to {target_path}")


def delete(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
