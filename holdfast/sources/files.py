"""Directory and small-file utilities for any Hadoop file system that Spark is configured to use."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def has_content(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file or a non-empty directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path) and file_system.listStatusIterator(path).hasNext()


def get_fingerprint(spark: SparkSession, location: str) -> str:
    """Return a metadata-only fingerprint that changes when the path is replaced or its set of files changes."""
    file_system, path = _get_filesystem_and_path(spark, location)
    status = file_system.getFileStatus(path)
    summary = file_system.getContentSummary(path)
    metadata = (
        status.getPath().toString(),
        status.getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )
    return " ".join(map(str, metadata))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so the catalog and readers resolve it to the same location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def write_once(
    spark: SparkSession, target_dir: str, write_fn: Callable[[str], None]
) -> None:
    """Write to a hidden staging directory with `write_fn` and rename it to `target_dir`, unless that already exists."""
    file_system, path = _get_filesystem_and_path(spark, target_dir)
    if not file_system.exists(path):
        staging_dir = f"{path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
        write_fn(staging_dir)
        if not file_system.rename(
            _get_filesystem_and_path(spark, staging_dir)[1], path
        ):
            raise OSError(f"Could not rename {staging_dir} to {target_dir}")


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    write_bytes_atomic(spark, location, text.encode())


def write_bytes_atomic(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a staging file and rename it into place, so a failure leaves either the old or the new content."""
    file_system, path = _get_filesystem_and_path(spark, location)
    staging_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(staging_path)
    try:
        stream.write(content)
    finally:
        stream.close()

    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(staging_path, path, options)
