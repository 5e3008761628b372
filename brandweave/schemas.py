"""Schemas and code values for the jobs' input and output tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampType()

# Master table codes: clustering method, sentinel ID for unclustered names, and initial status of new rows.
BY_MATCH = "BC"
BY_SPELLING = "SC"
UNCLUSTERED = "UC"
NO_CLUSTER = -1
IN_PROGRESS = "IN_PROGRESS"

# Operation codes for published changes.
INSERT, UPDATE = "I", "U"

DATE_PARTS = ("year", "month", "day")
SKU_PAIR_COLUMNS = ("sku_uuid_a", "sku_uuid_b")
URL_COLUMNS = ("product_url_1", "image_url_1", "product_url_2")


class SchemaError(ValueError):
    """Raised when an input is missing columns required by its declared schema."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def texts(*names: str) -> dict[str, DataType]:
    """Map each column name to the string type, for unpacking into `build_schema`."""
    return dict.fromkeys(names, TEXT)


MASTER_SCHEMA = build_schema(
    cluster_id=LONG,
    **texts("crawled_name", "standard_name", "source", "status"),
    updated_date=TIME,
    **texts("product_url_1", "image_url", "product_url_2", "user_id", "current_step"),
)
REVIEW_PROGRESS_COLUMNS = ("user_id", "current_step")
UPSERT_COLUMNS = tuple(
    name for name in MASTER_SCHEMA.names if name not in REVIEW_PROGRESS_COLUMNS
)

PUBLISHED_SCHEMA = build_schema(
    cluster_id=LONG,
    **texts("crawled_name", "source", "status", "updated_date", *URL_COLUMNS),
)
CHANGES_SCHEMA = StructType(
    [
        StructField("change_no", LONG),
        *PUBLISHED_SCHEMA.fields,
        StructField("query_type", TEXT),
    ]
)

INPUT_SCHEMAS = {
    "match_snapshots": build_schema(
        **texts("uuid_a", "uuid_b", *SKU_PAIR_COLUMNS),
        score=DOUBLE,
        **texts(
            "base_source_store",
            "comp_source_store",
            "match_source",
            "segment",
            *DATE_PARTS,
        ),
    ),
    "match_deltas": build_schema(
        **texts(
            "uuid_a",
            "uuid_b",
            *SKU_PAIR_COLUMNS,
            "score",
            "base_source_store",
            "comp_source_store",
        ),
        matched_at=TIME,
        **texts("segment", *DATE_PARTS),
    ),
    "listed_products": build_schema(id=LONG, **texts("uuid", "segment", *DATE_PARTS)),
    "match_rejections": build_schema(
        report_id=LONG, **texts(*SKU_PAIR_COLUMNS), reported_at=TIME
    ),
    "crawled_products": build_schema(
        **texts("uuid", "store_name", "brand", "sku", "image_url", "product_url"),
        crawled_at=TIME,
    ),
    "product_dim": build_schema(
        **texts("uuid_n", "brand", "product_segment", "source")
    ),
    "store_priorities": build_schema(store=TEXT, priority=LONG),
    "crawled_brands": build_schema(
        crawled_name=TEXT, store_list=ArrayType(TEXT), **texts(*URL_COLUMNS)
    ),
    "staged_matches": build_schema(**texts(*SKU_PAIR_COLUMNS, "brand_a", "brand_b")),
    "brand_master": MASTER_SCHEMA,
    "pending_changes": CHANGES_SCHEMA,
    "brand_id_sets": build_schema(id=LONG, **texts("brand_id_set", "vintage")),
}


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the columns of `schema` from `df`, in schema order.

    Extra columns are dropped and missing columns raise `SchemaError`. Mismatched types are cast to the declared
    type; values that cannot be cast become null.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    missing_columns = [name for name in schema.names if name not in actual_types]
    if missing_columns:
        raise SchemaError(
            f"{source_name} lacks the required columns {', '.join(missing_columns)}"
        )
    return df.select(
        *(
            (
                field.name
                if actual_types[field.name] == field.dataType
                else col(field.name).try_cast(field.dataType)
            )
            for field in schema
        )
    )
