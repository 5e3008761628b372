import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from brandweave.schemas import LONG, TEXT, SchemaError, build_schema, texts
from brandweave.sources import versions
from brandweave.sources.dated_folders import DatePartitionedTable
from brandweave.sources.files import read_metadata
from brandweave.sources.tables import Tables, read_table, stream_table
from brandweave.sources.text_formats import (
    read_csv,
    read_json_lines,
    replace_csv,
    replace_json_lines,
)
from brandweave.sources.versions import IncrementalTable, VersionedTable
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import bag, get_file_mtimes, create_df, rows

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
THREE_STRING_SCHEMA = build_schema(**texts("a", "b", "c"))


@pytest.mark.parametrize(
    "write, read", [(replace_csv, read_csv), (replace_json_lines, read_json_lines)]
)
def test_text_formats_round_trip_arbitrary_strings(spark, tmp_path, write, read):
    # Synthetic, deliberately malformed strings.
    rng = random.Random(1)
    fragments = [
        *EDGE_CASE_STRINGS[:-2],
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "\\N",
        "\0",
        "\x1a",
        "\x85",
        "\N{BOM}",
    ]
    values = [None] * 200 + [
        "".join(rng.choices(fragments, k=rng.randint(0, 3))) for _ in range(1000)
    ]
    input_rows = [
        ("a", "b", "c"),
        (None, None, None),
        *(tuple(rng.choices(values, k=3)) for _ in range(5000)),
    ]
    write(
        create_df(spark, input_rows, "a string, b string, c string"),
        str(tmp_path / "files"),
    )
    assert rows(read(spark, str(tmp_path / "files"), THREE_STRING_SCHEMA)) == bag(
        input_rows
    )


def test_read_csv_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(b'c,extra,b,a\r\n"x\r\ny",?,,""\r\n')
    assert rows(read_csv(spark, str(tmp_path), THREE_STRING_SCHEMA)) == bag(
        [("", None, "x\r\ny")]
    )
    with pytest.raises(SchemaError, match="columns d"):
        read_csv(spark, str(tmp_path), build_schema(d=TEXT))


def test_read_csv_raises_on_row_with_missing_fields(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("a,b,c\n1,2\n")
    with pytest.raises(SPARK_EXCEPTIONS):
        read_csv(spark, str(tmp_path), THREE_STRING_SCHEMA).collect()


def test_read_table_supports_dataframe_table_csv_and_json_sources(spark, tmp_path):
    stores_df = create_df(
        spark,
        [("2", "north", "x"), ("None", "south", "")],
        "priority string, store string, note string",
    )
    stores_df.createOrReplaceTempView("listed_stores")
    replace_csv(stores_df, str(tmp_path / "csv"))
    (tmp_path / "stores.json").write_text(
        '{"store": "north", "priority": 2}\n{"store": "south"}\n'
    )
    for location in (
        stores_df,
        "table:listed_stores",
        f"csv:{tmp_path}/csv",
        f"json:{tmp_path}/stores.json",
    ):
        result_df = read_table(
            spark, Tables(locations={"store_priorities": location}), "store_priorities"
        )
        assert rows(result_df) == bag([("north", 2), ("south", None)])


def test_missing_column_or_table_raises_but_empty_directory_is_allowed(spark, tmp_path):
    spark.range(1).selectExpr("id AS priority").write.parquet(
        str(tmp_path / "store_priorities.parquet")
    )
    (tmp_path / "brand_master.parquet").mkdir()
    with pytest.raises(SchemaError, match="columns store"):
        read_table(spark, str(tmp_path), "store_priorities")
    with pytest.raises(SchemaError, match="columns store"):
        stream_table(spark, str(tmp_path), "store_priorities", 1)
    with pytest.raises(SPARK_EXCEPTIONS, match="product_dim"):
        read_table(spark, str(tmp_path), "product_dim")
    assert read_table(spark, str(tmp_path), "brand_master").isEmpty()


def test_replace_overwrites_only_target_partition(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), "runs", build_schema(id=LONG))
    segment = "a/b=c %20 é*"
    input_rows = [
        (1, segment, "2024", "01", "01"),
        (2, segment, "2024", "01", "08"),
        (3, "007", "2024", "01", "08"),
    ]
    table.write(
        create_df(
            spark,
            input_rows,
            "id long, segment string, year string, month string, day string",
        )
    )
    mtimes_before = get_file_mtimes(table.path("007", date(2024, 1, 8)))
    table.replace(segment, date(2024, 1, 8), spark.range(0))
    assert rows(table.read(segment, date(2024, 1, 1))) == bag([(1,)])
    assert rows(table.read_all()) == bag([input_rows[0], input_rows[2]])
    assert get_file_mtimes(table.path("007", date(2024, 1, 8))) == mtimes_before != {}


def test_failed_commit_is_ignored_and_committed_version_is_immutable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), build_schema(id=LONG))
    table.commit(0, spark.range(2))
    with pytest.raises(SPARK_EXCEPTIONS):
        table.commit(
            1, spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    assert (table.next_version(), table.current().count()) == (1, 2)
    table.commit(1, spark.range(3))
    with pytest.raises(FileExistsError):
        table.commit(1, spark.range(4))
    assert table.current().count() == 3


def test_uncommitted_table_is_not_read_as_empty(spark, tmp_path):
    def read_stores(location):
        return read_table(
            spark, Tables(locations={"store_priorities": location}), "store_priorities"
        )

    (tmp_path / "v00000001/_temporary").mkdir(parents=True)
    with pytest.raises(SPARK_EXCEPTIONS):
        read_stores(f"{tmp_path}/v00000001")
    with pytest.raises(FileNotFoundError):
        read_stores(f"latest:{tmp_path}")
    committed_df = create_df(spark, [("north", 1)], "store string, priority long")
    VersionedTable(spark, str(tmp_path), committed_df.schema).commit(0, committed_df)
    assert rows(read_stores(f"latest:{tmp_path}")) == rows(committed_df)


def test_read_metadata_returns_none_for_truncated_file(spark, tmp_path):
    (tmp_path / "note").write_text('{"last_id": 1')
    assert read_metadata(spark, str(tmp_path / "note")) is None


@pytest.mark.parametrize("key", [[], ["id"]], ids=["plain", "keyed"])
def test_compaction_limits_directories_read_and_preserves_results(
    spark, tmp_path, monkeypatch, key
):
    def sum_totals(changes_df):
        return changes_df.groupBy("id").agg(F.sum("total").alias("total"))

    monkeypatch.setattr(versions, "COMPACT_EVERY", 3)
    table = IncrementalTable(
        spark, str(tmp_path), build_schema(id=LONG, total=LONG), sum_totals, key
    )
    for version in range(11):
        table.append(
            version, create_df(spark, [(version % 2, version)], "id long, total long")
        )
    assert rows(table.read()) == bag([(0, 30), (1, 25)])
    assert rows(table.read(7)) == bag([(0, 12), (1, 16)])
    assert rows(table.read(4)) == bag([(0, 6), (1, 4)])
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert input_dirs == {
        "changes/v00000000",
        "compacted/v00000009",
        "changes/v00000010",
    }
    if key:
        assert rows(table.read(keys=spark.range(1, 2))) == bag([(1, 25)])
