"""Locate input tables and read them with their declared schemas, in batch or streaming mode."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from brandweave.schemas import DATE_PARTS, INPUT_SCHEMAS, TEXT, conform_to_schema
from brandweave.sources.files import is_empty_folder, is_file, create_empty_df
from brandweave.sources.text_formats import read_csv, read_json_lines
from brandweave.sources.versions import VersionedTable
from brandweave.workspace import run_concurrently

PARTITION_COLUMNS = ("segment", *DATE_PARTS)

# Ingestion metadata (arrival time and source feed) that plain catalog or match exports do not include.
FEED_COLUMNS = ("crawled_at", "matched_at", "match_source", *PARTITION_COLUMNS)

LOCATION_KINDS = ("table", "csv", "json", "latest")
FILE_FINGERPRINT_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


@dataclass(frozen=True)
class Tables:
    """Input table locations. Each defaults to `<folder>/<name>.parquet` unless overridden in `locations`.

    A location is a DataFrame, the path of a Parquet file or folder, `table:<name>` for a table in the session
    catalog, `csv:<path>` for CSV with a header, `json:<path>` for JSON Lines, or `latest:<path>` for the latest
    completed version of a versioned table, such as the master written by an earlier run.
    """

    folder: str | None = None
    locations: Mapping[str, str | DataFrame] = field(default_factory=dict)

    @staticmethod
    def of(data: "Data") -> "Tables":
        return data if isinstance(data, Tables) else Tables(str(data))

    def replacing(self, **locations: str | DataFrame) -> "Tables":
        return Tables(self.folder, {**self.locations, **locations})

    def locate(self, name: str) -> str | DataFrame:
        if name in self.locations:
            return self.locations[name]
        if self.folder is None:
            raise ValueError(f"no location is given for table {name}")
        return f"{self.folder.rstrip('/')}/{name}.parquet"


# Input type for every job: a folder of Parquet tables, or a `Tables` instance.
Data = str | Tables


def read_table(
    spark: SparkSession, data: Data, name: str, without: Sequence[str] = ()
) -> DataFrame:
    """Read input table `name` with its declared schema. Columns in `without` are neither required nor returned."""
    location = Tables.of(data).locate(name)
    schema = StructType(
        [column for column in INPUT_SCHEMAS[name] if column.name not in without]
    )
    if isinstance(location, DataFrame):
        return conform_to_schema(location, schema, name)
    scheme, _, table_or_path = location.partition(":")
    if scheme == "table":
        return conform_to_schema(spark.read.table(table_or_path), schema, name)
    if scheme == "csv":
        return read_csv(spark, table_or_path, schema)
    if scheme == "json":
        return read_json_lines(spark, table_or_path, schema)
    if scheme == "latest":
        versioned_table = VersionedTable(spark, table_or_path, schema)
        if (latest_version := versioned_table.latest()) is None:
            raise FileNotFoundError(
                f"{table_or_path} holds no finished version of {name}"
            )
        location = versioned_table.path(latest_version)
    return read_parquet(spark, location, schema)


def read_tables(
    spark: SparkSession, data: Data, *names: str, without: Sequence[str] = ()
) -> list[DataFrame]:
    """Read several input tables concurrently, validating all schemas before the caller can write anything."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data, name, without) for name in names)
    )


def read_unseen_files(
    spark: SparkSession, data: Data, name: str, seen_fingerprints: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Return the rows from new or changed Parquet files of table `name`, and the fingerprints of all its files.

    Files in `seen_fingerprints` are not opened. Other location types have no fingerprints and are read in full.
    """
    df = read_table(spark, data, name)
    location = Tables.of(data).locate(name)
    if (
        isinstance(location, DataFrame)
        or location.partition(":")[0] in LOCATION_KINDS
        or not df.inputFiles()
    ):
        return df, []
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    fingerprints = sorted(
        row[0] for row in files_df.selectExpr(FILE_FINGERPRINT_EXPR).collect()
    )
    unseen_literals = ", ".join(
        f"{fingerprint}L"
        for fingerprint in set(fingerprints).difference(seen_fingerprints)
    )
    return (
        df.filter(
            f"{FILE_FINGERPRINT_EXPR} IN ({unseen_literals})"
            if unseen_literals
            else "false"
        ),
        fingerprints,
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder, matching columns to `schema` by name. An empty folder yields no rows."""
    if is_empty_folder(spark, path):
        return create_empty_df(spark, schema)
    df = spark.read.parquet(path)
    if (read_schema := _with_string_partition_columns(df.schema)) != df.schema:
        df = spark.read.schema(read_schema).parquet(path)
    return conform_to_schema(df, schema, path)


def stream_table(
    spark: SparkSession, data: Data, name: str, batch_bytes: int
) -> DataFrame:
    """Stream input table `name` from Parquet files (about `batch_bytes` per micro-batch) or a streaming DataFrame."""
    path = Tables.of(data).locate(name)
    schema = INPUT_SCHEMAS[name]
    if isinstance(path, DataFrame):
        return conform_to_schema(path, schema, name)
    # Validate the existing files first, since a streaming read would silently fill missing columns with nulls.
    read_parquet(spark, path, schema)
    if is_file(spark, path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def _with_string_partition_columns(inferred_schema: StructType) -> StructType:
    """Set partition columns to the string type, since type inference would read `month=01` as the integer 1."""
    return StructType(
        [
            (
                StructField(column.name, TEXT)
                if column.name in PARTITION_COLUMNS
                else column
            )
            for column in inferred_schema
        ]
    )
