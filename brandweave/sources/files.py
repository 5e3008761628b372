"""Helpers for folders and small JSON metadata files on any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMPLETION_MARKER = "_FINISHED"
HIDDEN_PREFIXES = ("_", ".")
UNCOMMITTED_FOLDER = "_temporary"


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    filesystem, path = hadoop_path(spark, location)
    return filesystem.isFile(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in `folder`, or an empty list if it does not exist."""
    filesystem, path = hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    names = (status.getPath().getName() for status in filesystem.listStatus(path))
    return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))


def is_empty_folder(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a folder with no visible entries and no uncommitted write."""
    filesystem, path = hadoop_path(spark, location)
    if not filesystem.isDirectory(path):
        return False
    names = (status.getPath().getName() for status in filesystem.listStatus(path))
    return all(
        name.startswith(HIDDEN_PREFIXES) and name != UNCOMMITTED_FOLDER
        for name in names
    )


def write_metadata(
    spark: SparkSession, location: str, metadata: dict[str, Any]
) -> None:
    filesystem, path = hadoop_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(json.dumps(metadata, indent=2).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, location: str) -> dict[str, Any] | None:
    """Read a JSON metadata file. Return `None` if it is missing or malformed (e.g. truncated by a crash)."""
    filesystem, path = hadoop_path(spark, location)
    if not filesystem.exists(path):
        return None
    stream = filesystem.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def mark_finished(spark: SparkSession, folder: str, **metadata: Any) -> None:
    """Write a completion marker to `folder`. Restarts treat folders without one as incomplete."""
    write_metadata(spark, f"{folder}/{COMPLETION_MARKER}", metadata)


def read_completion_metadata(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Return the metadata in the completion marker, or `None` if `folder` is not marked complete."""
    return read_metadata(spark, f"{folder}/{COMPLETION_MARKER}")


def is_finished(spark: SparkSession, folder: str) -> bool:
    return read_completion_metadata(spark, folder) is not None


def replace_parquet(
    frame: DataFrame, folder: str, table: str | None = None
) -> DataFrame:
    """Overwrite `folder` with `frame`, even if it has no rows, and return a DataFrame over the written files.

    If `table` is set, the folder is also registered in the session catalog under that name.
    """
    writer = frame.write.mode("overwrite").format("parquet")
    if table:
        writer.option("path", folder).saveAsTable(table)
    else:
        writer.save(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*columns).filter("false")
