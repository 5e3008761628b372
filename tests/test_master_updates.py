"""Tests for file-based and JDBC updates to the brand master, and for the related loaders."""

import json
import uuid
from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from brandweave.entities.products import CATALOG_COLUMNS
from brandweave.plans.catalog import load_catalog_csv
from brandweave.plans.match_clusters import brand_cluster_job
from brandweave.schemas import MASTER_SCHEMA, TEXT
from brandweave.sources.tables import read_table
from brandweave.sources.text_formats import replace_csv
from tests.support import bag, records, rows


@pytest.fixture
def database(spark, odd):
    """Load the edge-case master into embedded Derby (bundled with Spark) and yield the JDBC URL and a cursor."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    read_table(spark, odd, "brand_master").write.jdbc(url, "loaded")
    sql_types = {
        field.name: (
            "VARCHAR(999)" if field.dataType == TEXT else field.dataType.simpleString()
        )
        for field in MASTER_SCHEMA
    }
    columns = ", ".join(
        f'CAST("{name}" AS {sql_type}) AS {name}'
        for name, sql_type in sql_types.items()
    )
    with closing(java.sql.DriverManager.getConnection(url)) as connection:
        cursor = connection.createStatement()
        cursor.execute(
            f"CREATE TABLE brand_master AS SELECT {columns} FROM loaded WITH NO DATA"
        )
        cursor.execute(f"INSERT INTO brand_master SELECT {columns} FROM loaded")
        yield url, cursor


def test_catalog_round_trips_through_csv(spark, odd, tmp_path):
    replace_csv(read_table(spark, odd, "crawled_products"), f"{tmp_path}/csv")
    load_catalog_csv(spark, csv_dir=f"{tmp_path}/csv", catalog_table="loaded_catalog")
    expected = [
        (
            *(vars(row)[column] for column in CATALOG_COLUMNS),
            row.uuid and row.uuid.partition("<>")[2],
        )
        for row in records(odd, "crawled_products")
    ]
    assert rows(spark.table("loaded_catalog")) == bag(expected)
