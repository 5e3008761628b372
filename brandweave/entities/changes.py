"""Publish job results as inserts and updates, and apply those changes to the master table."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from brandweave.entities.master import get_master_names
from brandweave.functions.dates import change_time, format_change_time
from brandweave.functions.text import normalize_master_text
from brandweave.operators.relational import (
    skew_aware_join,
    first_row_per_key,
    union_all,
)
from brandweave.schemas import (
    IN_PROGRESS,
    INSERT,
    URL_COLUMNS,
    MASTER_SCHEMA,
    PUBLISHED_SCHEMA,
    REVIEW_PROGRESS_COLUMNS,
    UPDATE,
    UPSERT_COLUMNS,
)
from brandweave.sources.files import exists, create_empty_df
from brandweave.sources.tables import read_parquet
from brandweave.workspace import run_concurrently

# The result folders of a run. Each has one subfolder per query type.
NEW_MATCH_CLUSTERS = "new_brand_cluster"
UPDATED_MATCH_CLUSTERS = "update_brand_cluster"
NEW_SPELLING_CLUSTERS = "new_string_cluster"
UNCLUSTERED_BRANDS = "unclustered_brands"
RESULT_FOLDERS = (
    NEW_MATCH_CLUSTERS,
    UPDATED_MATCH_CLUSTERS,
    NEW_SPELLING_CLUSTERS,
    UNCLUSTERED_BRANDS,
)
SUBFOLDERS = {INSERT: "insert", UPDATE: "update"}


def with_query_type(
    df: DataFrame, master: DataFrame, hot_names: bool = True
) -> DataFrame:
    """Add `query_type`: update if the row's name exists in the master table, otherwise insert."""
    existing_names = get_master_names(master).withColumn("query_type", lit(UPDATE))
    return _join_by_name(df, existing_names, "left", hot_names).fillna(
        INSERT, "query_type"
    )


def prepare_for_publishing(
    df: DataFrame,
    dictionary: DataFrame,
    run_time: datetime | None,
    how: str = "inner",
    hot_names: bool = True,
) -> DataFrame:
    """Enrich (`cluster_id`, `crawled_name`, `source`) rows to the published schema, keeping extra columns last.

    `dictionary` must have one row per name. Names missing from it are dropped unless `how` is "left".
    """
    with_urls = _join_by_name(
        df, dictionary.select("crawled_name", *URL_COLUMNS), how, hot_names
    )
    enriched = with_urls.withColumns(
        {"status": lit(IN_PROGRESS), "updated_date": lit(format_change_time(run_time))}
    )
    return enriched.select(
        *PUBLISHED_SCHEMA.names,
        *(name for name in df.columns if name not in PUBLISHED_SCHEMA.names),
    )


def _join_by_name(
    df: DataFrame, lookup: DataFrame, how: str, hot_names: bool
) -> DataFrame:
    """Join on `crawled_name`, using a skew-aware join if `hot_names` is set.

    The plain join avoids reshuffling a `lookup` that was just grouped by name.
    """
    return (
        skew_aware_join(df, lookup, "crawled_name", how)
        if hot_names
        else df.join(lookup, "crawled_name", how)
    )


def write_result_folders(
    published: DataFrame, output_dir: str, folders: Sequence[str]
) -> None:
    """Overwrite the insert and update subfolders of `folders`, routing rows by `folder` and `query_type`.

    Subfolders with no matching rows are overwritten too, so an earlier run's changes cannot be reapplied.
    """

    def write(folder: str, query_type: str) -> None:
        df = published.filter(
            (col("folder") == folder) & (col("query_type") == query_type)
        )
        df.select(*PUBLISHED_SCHEMA.names).write.mode("overwrite").parquet(
            f"{output_dir}/{folder}/{SUBFOLDERS[query_type]}"
        )

    run_concurrently(
        published.sparkSession,
        *(
            partial(write, folder, query_type)
            for folder in folders
            for query_type in SUBFOLDERS
        ),
    )


def read_result_folders(
    spark: SparkSession,
    output_dir: str,
    folders: Sequence[str] = RESULT_FOLDERS,
    schema: StructType = PUBLISHED_SCHEMA,
) -> DataFrame:
    """Read a run's published rows, adding each row's source `folder` and the corresponding `query_type`.

    Columns are matched by name, and those not in `schema` are dropped. A missing or empty folder yields no rows.
    """

    def read(folder: str, query_type: str) -> DataFrame:
        folder = f"{folder}/{SUBFOLDERS[query_type]}"
        path = f"{output_dir}/{folder}"
        df = (
            read_parquet(spark, path, schema)
            if exists(spark, path)
            else create_empty_df(spark, schema)
        )
        return df.withColumns({"folder": lit(folder), "query_type": lit(query_type)})

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(read, folder, query_type)
                for folder in folders
                for query_type in SUBFOLDERS
            ),
        )
    )


def with_validation_error(
    changes: DataFrame, needs_query_type: bool = True
) -> DataFrame:
    """Add `defect`: the first validation error for each change, or null if the change is valid."""
    error = (
        when(isnull("cluster_id"), "missing_cluster_id")
        .when(isnull("crawled_name"), "missing_name")
        .when(change_time("updated_date").isNull(), "bad_date")
    )
    if needs_query_type:
        error = error.when(
            isnull("query_type") | ~col("query_type").isin(INSERT, UPDATE),
            "bad_query_type",
        )
    return changes.withColumn("defect", error)


def to_master_schema(changes: DataFrame) -> DataFrame:
    """Map changes to the master table's columns, stripping quotes and setting null text and `standard_name` to ''."""
    text_cols = {
        name: normalize_master_text(name)
        for name in ("crawled_name", "source", "status", "updated_date", *URL_COLUMNS)
    }
    return (
        changes.withColumns(
            {
                **text_cols,
                "query_type": normalize_master_text("query_type"),
                "standard_name": lit(""),
            }
        )
        .withColumnRenamed("image_url_1", "image_url")
        .select("change_no", *UPSERT_COLUMNS, "query_type")
    )


def get_effective_changes(changes: DataFrame) -> DataFrame:
    """Return the first valid insert and first valid update per name, with master columns and parsed timestamps."""
    valid_changes = to_master_schema(
        with_validation_error(changes).filter("defect IS NULL")
    )
    deduplicated = first_row_per_key(
        valid_changes, ["crawled_name", "query_type"], ["change_no"]
    )
    return deduplicated.withColumn("updated_date", change_time("updated_date"))


def apply_changes(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of `get_effective_changes` to the master table. The operation is idempotent.

    Inserts add names missing from the master table. Each update then overwrites every row with its name and resets
    the review state, since the curator's decision applied to the name's previous cluster.
    """
    inserts = changes.filter(col("query_type") == INSERT).join(
        get_master_names(master), "crawled_name", "anti"
    )
    with_inserts = master.unionByName(
        inserts.select(*UPSERT_COLUMNS), allowMissingColumns=True
    )
    updates = changes.filter(col("query_type") == UPDATE).withColumns(
        dict.fromkeys(REVIEW_PROGRESS_COLUMNS, lit(""))
    )
    row = struct(*MASTER_SCHEMA.names)
    joined = skew_aware_join(
        with_inserts,
        updates.select("crawled_name", row.alias("update")),
        "crawled_name",
        "left",
    )
    return joined.select(coalesce("update", row).alias("row")).select("row.*")
