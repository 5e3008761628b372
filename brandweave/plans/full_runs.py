"""Build full match runs by merging each weekly delta into the previous run and dropping delisted products."""

from datetime import date
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from brandweave.entities.matches import (
    DEFAULT_SEGMENT,
    distinct_dates,
    filter_listed_matches,
)
from brandweave.functions.dates import partition_date, date_partition_filter
from brandweave.functions.text import plain_decimal
from brandweave.operators.relational import union_all
from brandweave.schemas import DATE, DOUBLE, SKU_PAIR_COLUMNS, build_schema, texts
from brandweave.sources.dated_folders import DatePartitionedTable
from brandweave.sources.files import create_empty_df
from brandweave.sources.tables import PARTITION_COLUMNS, Data, read_tables
from brandweave.workspace import resolve_output_folder, run_concurrently

INPUTS = ("match_snapshots", "match_deltas", "listed_products")
FULL_RUN_SCHEMA = build_schema(
    **texts("uuid_a", "uuid_b", *SKU_PAIR_COLUMNS),
    score=DOUBLE,
    **texts("base_source_store", "comp_source_store"),
)
PAIR_RUN_SCHEMA = build_schema(**texts("uuid_a", "uuid_b"), since=DATE)


def get_full_run_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    """Return the run table that `full_run_rollforward` writes under `root`."""
    return DatePartitionedTable(
        spark, root, "delta_to_full_run_exact_matches", FULL_RUN_SCHEMA
    )


def get_pair_run_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    """Return the run table that `full_run_backfill` writes under `root`."""
    return DatePartitionedTable(spark, root, "full_run_pairs", PAIR_RUN_SCHEMA)


def full_run_rollforward(
    spark: SparkSession,
    data: Data,
    *,
    output_dir: str | None = None,
    segment: str = DEFAULT_SEGMENT,
    run_date: date | None = None,
    previous_date: date | None = None,
) -> DataFrame:
    """Merge one weekly delta into the previous full run, overwriting only the `run_date` partition.

    The previous run is the one stored for `previous_date`, falling back to that date's snapshot. The dates default
    to the latest snapshot and the first delta after it; if there is no such delta, the job is a no-op.
    """
    in_segment = col("segment") == segment
    snapshots, deltas, listed_products = (
        table.filter(in_segment) for table in read_tables(spark, data, *INPUTS)
    )
    snapshot_dates, delta_dates = run_concurrently(
        spark, partial(distinct_dates, snapshots), partial(distinct_dates, deltas)
    )
    previous_date = previous_date or max(
        (day for day in snapshot_dates if day < (run_date or date.max)), default=None
    )
    run_date = run_date or min(
        (day for day in delta_dates if day > (previous_date or date.max)), default=None
    )
    if run_date is None:
        return create_empty_df(spark, FULL_RUN_SCHEMA).select(
            lit(None).cast(DATE).alias("run_date"), "*"
        )

    run_table = get_full_run_table(
        spark, resolve_output_folder(spark, output_dir, "full_run_rollforward")
    )
    if previous_date is None or previous_date >= run_date:
        raise ValueError(f"the run of {run_date} needs an earlier run to start from")
    if run_table.facts(segment, previous_date) is not None:
        previous_run = run_table.read(segment, previous_date)
    elif previous_date in snapshot_dates:
        previous_run = snapshots.filter(date_partition_filter(previous_date))
    else:
        raise ValueError(
            f"there is no full run and no snapshot of {segment} on {previous_date}"
        )
    current_delta = deltas.filter(date_partition_filter(run_date)).withColumn(
        "score", plain_decimal("score")
    )
    combined = union_all(
        df.select(*FULL_RUN_SCHEMA.names) for df in (previous_run, current_delta)
    ).distinct()
    run_table.replace(
        segment,
        run_date,
        filter_listed_matches(
            combined, listed_products.filter(date_partition_filter(run_date))
        ),
    )
    return run_table.read(segment, run_date).select(
        lit(run_date).alias("run_date"), "*"
    )


def full_run_backfill(
    spark: SparkSession, data: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill each segment's full runs by applying all deltas since its latest snapshot.

    Each date's run is written to its own partition, and a restart resumes after the last completed one. Returns the
    final pairs, with `since` as the date from which each has been continuously present.
    """
    snapshots, deltas, listed_products = read_tables(spark, data, *INPUTS)
    run_table = get_pair_run_table(
        spark, resolve_output_folder(spark, output_dir, "full_run_backfill")
    )
    snapshot_dates, delta_dates = run_concurrently(
        spark,
        partial(_list_dates_by_segment, snapshots),
        partial(_list_dates_by_segment, deltas),
    )

    def backfill_segment(segment: str) -> DataFrame:
        def select_partition(table: DataFrame, day: date) -> DataFrame:
            return table.filter(
                (col("segment") == segment) & date_partition_filter(day)
            )

        start_date = snapshot_dates[segment][-1]
        current_run = _extract_dated_pairs(select_partition(snapshots, start_date))
        history = [start_date.isoformat()]
        for day in (day for day in delta_dates.get(segment, ()) if day > start_date):
            # Reuse a stored run only if it was built from the same snapshot and deltas.
            if run_table.facts(segment, day) != {"history": history}:
                combined = _get_earliest_pair_dates(
                    current_run.union(
                        _extract_dated_pairs(select_partition(deltas, day))
                    )
                )
                run_table.replace(
                    segment,
                    day,
                    filter_listed_matches(
                        combined, select_partition(listed_products, day)
                    ),
                    history=history,
                )
            current_run = run_table.read(segment, day)
            history = [*history, day.isoformat()]
        return (
            current_run if len(history) > 1 else _get_earliest_pair_dates(current_run)
        ).select(lit(segment).alias("segment"), "*")

    empty_df = create_empty_df(spark, PAIR_RUN_SCHEMA).select(
        lit("").alias("segment"), "*"
    )
    return union_all(
        [
            empty_df,
            *run_concurrently(
                spark,
                *(partial(backfill_segment, segment) for segment in snapshot_dates),
            ),
        ]
    )


def _list_dates_by_segment(table: DataFrame) -> dict[str, list[date]]:
    """Return each segment's partition dates in ascending order."""
    partitions = (
        table.select(*PARTITION_COLUMNS)
        .distinct()
        .select("segment", partition_date())
        .collect()
    )
    return {
        segment: [day for _, day in rows]
        for segment, rows in groupby(sorted(partitions), itemgetter(0))
    }


def _extract_dated_pairs(matches: DataFrame) -> DataFrame:
    return matches.select("uuid_a", "uuid_b", partition_date().alias("since")).dropna()


def _get_earliest_pair_dates(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("uuid_a", "uuid_b").agg(F.min("since").alias("since"))
