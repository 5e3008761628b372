"""Tables partitioned as `type=/domain=/year=/month=/day=`, where `domain` holds the row's segment."""

import re
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from brandweave.functions.dates import date_partition_values
from brandweave.schemas import DATE_PARTS, build_schema, texts
from brandweave.sources.files import (
    exists,
    read_completion_metadata,
    mark_finished,
    create_empty_df,
    replace_parquet,
)

# Characters that Spark percent-encodes in partition folder names.
UNSAFE_PARTITION_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table under `root`, partitioned by segment and date. `schema` excludes the partition columns."""

    spark: SparkSession
    root: str
    table_type: str
    schema: StructType

    @property
    def folder(self) -> str:
        return f"{self.root}/type={self.table_type}"

    def path(self, segment: str, day: date) -> str:
        domain = UNSAFE_PARTITION_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", segment
        )
        date_path = "/".join(
            f"{column}={value}" for column, value in date_partition_values(day).items()
        )
        return f"{self.folder}/domain={domain}/{date_path}"

    def write(self, rows: DataFrame) -> None:
        """Overwrite only the (`segment`, `year`, `month`, `day`) partitions present in `rows`."""
        output_df = rows.select(
            *self.schema.names, col("segment").alias("domain"), *DATE_PARTS
        )
        # Rebalance so that each task doesn't write a small file to every partition.
        output_df = output_df.hint("rebalance", "domain", *DATE_PARTS)
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("domain", *DATE_PARTS).parquet(self.folder)

    def replace(
        self, segment: str, day: date, rows: DataFrame, **metadata: Any
    ) -> None:
        """Overwrite one partition, even if `rows` is empty, and write its completion marker."""
        replace_parquet(rows.select(*self.schema.names), self.path(segment, day))
        mark_finished(self.spark, self.path(segment, day), **metadata)

    def facts(self, segment: str, day: date) -> dict[str, Any] | None:
        """Return the metadata that `replace` wrote for a partition, or `None` if it is not marked complete."""
        return read_completion_metadata(self.spark, self.path(segment, day))

    def read(self, segment: str, day: date) -> DataFrame:
        """Read one partition without scanning or listing any others."""
        return self.spark.read.schema(self.schema).parquet(self.path(segment, day))

    def read_all(self) -> DataFrame:
        """Read all partitions, with `segment`, `year`, `month` and `day` as string columns."""
        schema = StructType(
            [*self.schema.fields, *build_schema(**texts("domain", *DATE_PARTS)).fields]
        )
        if exists(self.spark, self.folder):
            return (
                self.spark.read.schema(schema)
                .parquet(self.folder)
                .withColumnRenamed("domain", "segment")
            )
        return create_empty_df(self.spark, schema).withColumnRenamed(
            "domain", "segment"
        )
