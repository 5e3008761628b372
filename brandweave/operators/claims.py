"""Parallel greedy clustering of similar spellings, with the same disjoint clusters as the sequential algorithm.

The algorithm visits names in lexicographic order. Each unclaimed name claims itself and its most similar unclaimed
names. Every earlier name has been processed by then, so only later candidates matter.

Names are processed in a bounded number of rounds. Names claimed in one round are excluded from the next round's search,
both as queries and as candidates, so only the current round's shortlists are ever reprocessed.

Each round is split into ranges that are resolved speculatively in parallel. Every range records a trace of the names
it checked and whether it assumed an earlier range had claimed them. A range is recomputed only if one of those
assumptions is invalidated. Once none is, every name is consistent with all earlier claims, which holds only for the
sequential result. Each pass finalizes at least its first range, which guarantees convergence.

Each name carries a shortlist of its top candidates rather than all of them. Only names that exhaust their shortlist
get a longer one, after which their ranges are recomputed.

Names are assigned sequential positions and materialized once. Shortlists, traces and claims hold only those positions,
and a bitmap tracks which names are claimed, so no round copies the remaining names.
"""

import logging
import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    expr,
    isnotnull,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from brandweave.operators.numbering import number_rows
from brandweave.operators.relational import union_all
from brandweave.operators.similarity_join import best_matches
from brandweave.sources.files import create_empty_df
from brandweave.workspace import (
    materialize,
    materialize_with_cleanup,
    measure,
    release,
    rows_per_task,
)

log = logging.getLogger(__name__)

CLAIM_TRACE_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "text": pa.int64(),
        "taken_before": pa.bool_(),
        "owner": pa.int64(),
        "ran_out": pa.bool_(),
    }
)
SHORTLIST_GROWTH, WHOLE_LIST = 4, (1 << 31) - 1
NAMES_PER_WAVE, MAX_WAVES = 30_000, 32


def build_greedy_clusters(
    names: DataFrame, size: int, cutoff: float, spare_candidates: int = 30
) -> DataFrame:
    """Return clusters of two to `size` names as (`owner`, `member`) rows, where the owner is the minimum member.

    `names` must have a single column of distinct strings. `spare_candidates` only affects performance.
    """
    if size < 2:
        raise ValueError(f"a cluster needs room for at least two names, not {size}")
    spark = names.sparkSession
    pool = _Pool(number_rows(names.toDF("member"), ["member"], "position", 0))
    num_names, round_claims = pool.names.count(), []
    num_rounds = min(max(math.ceil(num_names / NAMES_PER_WAVE), 1), MAX_WAVES)
    for round_number in range(1, num_rounds + 1):
        due = range(
            num_names * (round_number - 1) // num_rounds,
            num_names * round_number // num_rounds,
        )
        round_claims.append(
            materialize_with_cleanup(
                spark,
                partial(_run_claim_round, due, pool, size, cutoff, spare_candidates),
            )
        )
        if round_number < num_rounds:
            pool, previous_pool = pool.without(round_claims[-1]), pool
            previous_pool.release()
    members = union_all(round_claims).join(pool.names, "position")
    return members.select(
        F.min("member").over(Window.partitionBy("owner")).alias("owner"), "member"
    )


@dataclass(frozen=True)
class _Pool:
    """All `names` as (`member`, `position`) rows, and a `claimed` bitmap as (`word`, `bits`) rows of 64 positions."""

    names: DataFrame
    claimed: DataFrame | None = None

    def free_from(self, position: int) -> DataFrame:
        names = self.names.where(col("position") >= position)
        if self.claimed is None:
            return names
        is_claimed = expr(
            "word = position DIV 64 AND bit_get(bits, int(position % 64)) = 1"
        )
        return names.join(broadcast(self.claimed), is_claimed, "anti")

    def without(self, claims: DataFrame) -> "_Pool":
        bitmasks = claims.selectExpr(
            "position DIV 64 AS word", "shiftleft(1L, int(position % 64)) AS bits"
        )
        bitmasks = bitmasks if self.claimed is None else bitmasks.union(self.claimed)
        return replace(
            self,
            claimed=materialize(
                bitmasks.groupBy("word").agg(bit_or("bits").alias("bits"))
            ),
        )

    def release(self) -> None:
        if self.claimed is not None:
            release(self.claimed)


def _run_claim_round(
    due: range, pool: _Pool, size: int, cutoff: float, spare_candidates: int
) -> DataFrame:
    """Return (`owner`, `position`) claims for the names at the `due` positions. All earlier names must be resolved."""
    spark = pool.names.sparkSession
    shortlist_size = size - 1 + spare_candidates
    # If the round's possible claims fit in one task, broadcast to avoid shuffling the shortlists.
    join_strategy = (
        "broadcast" if len(due) * size <= rows_per_task(spark) else "shuffle_hash"
    )

    def build_shortlists(
        queries: DataFrame, unclaimed: DataFrame, limit: int
    ) -> DataFrame:
        matches = best_matches(
            queries.select("member"),
            cutoff,
            limit,
            unclaimed,
            later_only=True,
            numbered=True,
        )
        matches = matches.withColumnRenamed("name", "member").join(
            queries.hint(join_strategy), "member"
        )
        return matches.selectExpr(
            "position AS name", f"{limit} AS shortlist", "candidates"
        )

    unclaimed = pool.free_from(due.start)
    shortlists = materialize_with_cleanup(
        spark,
        partial(
            build_shortlists,
            unclaimed.where(col("position") < due.stop),
            unclaimed,
            shortlist_size,
        ),
    )
    range_of_name, pending_ranges = _split_into_ranges(shortlists, due, shortlist_size)
    state = _ClaimState(size - 1, range_of_name, join_strategy, shortlists)
    while True:
        while pending_ranges:
            log.info("greedy walk: walking %d ranges", len(pending_ranges))
            pending_ranges = state.revise(pending_ranges)
        claims = (
            state.trail()
            .where("owner IS NOT NULL")
            .selectExpr("owner", "text AS position")
        )
        exhausted = state.trail().where("ran_out").selectExpr("range", "text AS name")
        first_exhausted, pending_ranges, num_exhausted = measure(
            exhausted,
            first=F.min("name"),
            ranges=collect_set("range"),
            names=count("*"),
        )
        if first_exhausted is None:
            return claims
        shortlist_size = min(shortlist_size * SHORTLIST_GROWTH, WHOLE_LIST)
        log.info(
            "greedy walk: refilling %d shortlists to %d candidates",
            num_exhausted,
            shortlist_size,
        )
        # Claims made before the first exhausted shortlist are final, so those names can be excluded from the search.
        remaining_pool = pool.without(claims.where(col("owner") < first_exhausted))
        queries = pool.names.join(
            exhausted.selectExpr("name AS position").hint(join_strategy),
            "position",
            "semi",
        )
        shortlists = materialize_with_cleanup(
            spark,
            partial(
                build_shortlists,
                queries,
                remaining_pool.free_from(first_exhausted + 1),
                shortlist_size,
            ),
        )
        empty_shortlists = exhausted.selectExpr(
            "name",
            f"{shortlist_size} AS shortlist",
            "cast(array() AS array<long>) AS candidates",
        )
        state.choices += [
            shortlists,
            materialize(empty_shortlists.join(shortlists, "name", "anti")),
        ]
        remaining_pool.release()


def _split_into_ranges(
    shortlists: DataFrame, due: range, shortlist_size: int
) -> tuple[Column, range]:
    """Split names into ranges whose shortlists fit one task. Return the range id expression for `name` and all ids."""
    capacity = rows_per_task(shortlists.sparkSession)
    bucket_width = max(capacity // shortlist_size, 1)
    bucket_expr = f"int((name - {due.start}) DIV {bucket_width})"
    bucket_sizes = dict(
        shortlists.groupBy(expr(bucket_expr)).agg(F.sum(F.size("candidates"))).collect()
    )
    range_ids = []
    num_ranges = 0
    remaining_capacity = 0
    for size in (
        bucket_sizes.get(index, 0) for index in range(max(bucket_sizes, default=0) + 1)
    ):
        if size > max(remaining_capacity, 0):
            num_ranges = num_ranges + 1
            remaining_capacity = capacity
        range_ids.append(num_ranges - 1)
        remaining_capacity -= size
    return expr(f"array({', '.join(map(str, range_ids))})[{bucket_expr}]"), range(
        num_ranges
    )


class _ClaimState:
    """Tracks a round's shortlists, each materialized once, and the DataFrame that holds each range's latest trace.

    Each row in `choices` lists up to `shortlist` `candidates` for a `name`. A name's largest `shortlist` is used.
    """

    def __init__(
        self,
        max_matches: int,
        range_of_name: Column,
        join_strategy: str,
        shortlists: DataFrame,
    ):
        self.wanted = max_matches
        self.range_of_name = range_of_name
        self.strategy = join_strategy
        self.choices = [shortlists]
        self.trails: dict[DataFrame, set[int]] = {}

    def trail(self) -> DataFrame:
        traces = [
            trace.where(_in_ranges(ranges))
            for trace, ranges in self.trails.items()
            if ranges
        ]
        return union_all(
            traces
            or [
                create_empty_df(
                    self.choices[0].sparkSession, from_arrow_schema(CLAIM_TRACE_SCHEMA)
                )
            ]
        )

    def revise(self, ranges: Collection[int]) -> list[int]:
        """Recompute `ranges` against the current claims and return the ranges whose assumptions this invalidates."""
        max_matches = self.wanted
        old_claims = self.trail().where("owner IS NOT NULL")
        range_inputs = (
            union_all(self.choices)
            .withColumn("range", self.range_of_name)
            .where(_in_ranges(ranges))
        )
        if self.trails:
            already_claimed = self._taken_before(
                range_inputs, old_claims.where(col("range") < max(ranges))
            )
            range_inputs = range_inputs.unionByName(
                already_claimed, allowMissingColumns=True
            )
        sorted_inputs = range_inputs.repartition("range").sortWithinPartitions(
            "range", "name", desc("shortlist")
        )
        new_trace = materialize(
            sorted_inputs.mapInArrow(
                lambda batches: _resolve_ranges(batches, max_matches),
                from_arrow_schema(CLAIM_TRACE_SCHEMA),
            )
        )

        self.trails = {
            trace: range_ids.difference(ranges)
            for trace, range_ids in self.trails.items()
        } | {new_trace: set(ranges)}
        has_later_range = any(
            max(range_ids, default=-1) > min(ranges)
            for range_ids in self.trails.values()
        )
        invalidated_ranges = (
            self._mistaken(old_claims.where(_in_ranges(ranges)), new_trace)
            if has_later_range
            else []
        )
        release(*(trace for trace, range_ids in self.trails.items() if not range_ids))
        return invalidated_ranges

    def _taken_before(self, shortlists: DataFrame, claims: DataFrame) -> DataFrame:
        """Return a row per range, with no `name`, whose `candidates` are its positions claimed by earlier ranges."""
        positions = shortlists.selectExpr(
            "range", "explode(array_append(candidates, name)) AS text"
        )
        first_claims = claims.groupBy("text").agg(F.min("range").alias("first_claim"))
        already_claimed = positions.join(
            first_claims.hint(self.strategy), "text"
        ).where("first_claim < range")
        return already_claimed.groupBy("range").agg(
            collect_set("text").alias("candidates")
        )

    def _mistaken(self, old_claims: DataFrame, new_trace: DataFrame) -> list[int]:
        claim_counts = (
            old_claims.union(new_trace.where("owner IS NOT NULL"))
            .groupBy("range", "text")
            .count()
        )
        changed = materialize(claim_counts.where("count = 1").select("text"))
        # A position appears at most once in each range's trace, so these window partitions are small.
        first_claim = F.min(when(isnotnull("owner"), col("range"))).over(
            Window.partitionBy("text")
        )
        affected = (
            self.trail()
            .join(changed, "text", "semi")
            .withColumn("first_claim", first_claim)
        )
        conflicts = affected.where(
            "taken_before != coalesce(first_claim < range, false)"
        )
        ranges = measure(conflicts, ranges=collect_set("range")).ranges
        release(changed)
        return ranges


def _in_ranges(ranges: Collection[int]) -> Column:
    return expr(f"range IN ({', '.join(map(str, ranges))})")


def _resolve_ranges(
    batches: Iterator[pa.RecordBatch], max_matches: int
) -> Iterator[pa.RecordBatch]:
    keys = ("range", "name", "shortlist")
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[key].to_pylist() for key in keys), batch["candidates"])
    )
    for range_id, range_rows in groupby(rows, itemgetter(0)):
        assumptions, owners, exhausted = _resolve_range(range_rows, max_matches)
        trace = [
            (
                range_id,
                position,
                was_claimed,
                owners.get(position),
                position in exhausted,
            )
            for position, was_claimed in assumptions.items()
        ]
        yield pa.record_batch(list(zip(*sorted(trace))), schema=CLAIM_TRACE_SCHEMA)


def _resolve_range(
    range_rows: Iterator[tuple], max_matches: int
) -> tuple[dict[int, bool], dict[int, int], set[int]]:
    """Return one range's assumptions, the owner of each position it claimed, and names with exhausted shortlists."""
    assumed_claimed = set()
    assumptions = {}
    owners = {}
    exhausted = set()

    def is_unclaimed(position: int) -> bool:
        return (
            not assumptions.setdefault(position, position in assumed_claimed)
            and position not in owners
        )

    for name, name_rows in groupby(range_rows, itemgetter(1)):
        *_, shortlist_size, candidates = next(name_rows)
        candidates = candidates.values.to_numpy().tolist()
        if name is None:
            assumed_claimed.update(candidates)
        elif is_unclaimed(name):
            members = list(islice(filter(is_unclaimed, candidates), max_matches))
            if len(members) < max_matches and len(candidates) == shortlist_size:
                exhausted.add(name)
            if members:
                owners.update(dict.fromkeys([name, *members], name))
    return assumptions, owners, exhausted
