"""CSV and JSON Lines readers and writers that round-trip arbitrary strings losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brandweave.schemas import conform_to_schema
from brandweave.sources.files import is_empty_folder, create_empty_df

# RFC 4180: quotes inside a field are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so read parallelism depends on writing many small files.
ROWS_PER_CSV_FILE = 500_000


def replace_csv(frame: DataFrame, folder: str) -> None:
    """Overwrite `folder` with CSV files with headers. Nulls are written as empty fields; empty strings are quoted."""
    frame.write.mode("overwrite").options(
        **CSV_DIALECT, lineSep="\n", maxRecordsPerFile=ROWS_PER_CSV_FILE
    ).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with headers as string columns, then select and cast the columns of `schema`.

    The read fails on mismatched headers or rows with the wrong number of fields.
    """
    if is_empty_folder(spark, path):
        return create_empty_df(spark, schema)
    # Detect the line separator here, since the parser's auto-detection would also rewrite CRLF inside fields.
    header = spark.read.text(path, lineSep="\n").first()
    line_separator = "\r\n" if header and header.value.endswith("\r") else "\n"
    # Spark reads both empty fields and `nullValue` as null. A random sentinel keeps '' distinct from null.
    options = {**CSV_DIALECT, "lineSep": line_separator, "nullValue": uuid.uuid4().hex}
    raw_df = spark.read.options(
        **options, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path)
    return conform_to_schema(raw_df, schema, path)


def replace_json_lines(frame: DataFrame, folder: str) -> None:
    """Overwrite `folder` with JSON Lines files, omitting null fields."""
    frame.write.mode("overwrite").json(folder, ignoreNullFields=True)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files with `schema`. Missing fields become null, and malformed lines fail the read."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")
