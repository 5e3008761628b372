"""Consecutive, deterministic ids without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from brandweave.workspace import materialize


def number_rows(
    rows: DataFrame, order_by: Sequence[str], id_column: str, start_id: int
) -> DataFrame:
    """Add `id_column` with consecutive ids from `start_id`, sorted by `order_by`, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row counts of the
    preceding partitions. The intermediate result is materialized so that ids stay stable under recomputation. Only one
    row per shuffle partition is collected to the driver.
    """
    position_columns = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_rows = materialize(rows.orderBy(*order_by).withColumns(position_columns))
    partition_stats = sorted(
        sorted_rows.groupBy("_range").agg(F.min("_position"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_position, num_rows in partition_stats:
        offsets[partition_id] = start_id - min_position
        start_id += num_rows
    row_id = expr(
        f"_position + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return sorted_rows.select(*rows.columns, row_id.alias(id_column))
