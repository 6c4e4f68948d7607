"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. It becomes visible atomically, even on an object store."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.create(path, False).close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes()


def rename(spark: SparkSession, location: str, target: str) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot rename {location} to {target}")


def remove_scratch(spark: SparkSession, location: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.delete(path, True)


def remove_at_exit(spark: SparkSession, location: str) -> None:
    """Mark one of this application's scratch directories for deletion on JVM exit."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a location. PySpark exposes them only via the JVM gateway."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
