"""Test helpers for writing small input tables and comparing results."""

import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import brandweave
from brandweave.schemas import INPUT_SCHEMAS

REFERENCE_SQL_PATHS = {
    path.stem: path
    for package in ("plans", "streaming")
    for path in sorted(Path(brandweave.__file__).parent.glob(f"{package}/sql/*.sql"))
}


def arrow_table(table_name, records):
    """Build an Arrow table from dicts using the input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(INPUT_SCHEMAS[table_name])
    )


def write_tables(folder, **tables):
    """Write all input tables to `folder` as Parquet. Tables not provided are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, ())),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def records(data_dir, table_name):
    """Read the rows of an input table without Spark."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def create_df(spark, values, schema):
    """Create a small DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in values], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as a multiset of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    return bag(zip(*(column.to_pylist() for column in table.columns)))


def count_scanned_rows(df, column):
    """Execute `df` and count the rows output by file scans whose schema includes `column`."""

    def sum_scan_rows(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_scan_rows(
                node.plan() if "Stage" in node_type else node.executedPlan()
            )
        if node_type == "FileSourceScanExec" and column in node.schema().fieldNames():
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def bag(tuples):
    return Counter(map(_comparable, tuples))


def run_reference_sql(job, data_dir):
    """Run the job's reference SQL in DuckDB against the tables in `data_dir`."""
    return run_duckdb_sql(
        REFERENCE_SQL_PATHS[job.__name__].read_text(encoding="utf-8"), data_dir
    )


def run_duckdb_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def date_partition_values(iso_date):
    """Return the year, month and day partition values for an ISO date."""
    return dict(zip(("year", "month", "day"), iso_date.split("-")))


def get_file_mtimes(folder):
    """Return the modification time of each file under `folder`, in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else f"{value + 0.0:.12g}"
    return tuple(map(_comparable, value)) if isinstance(value, (list, tuple)) else value
