"""Connected components by repeated partition-local contraction.

Each level partitions the edges across tasks, and every task contracts each of its local components into that
component's minimum vertex, its root. A vertex that appears in several tasks connects their roots; those connections
are the edges of the next level. The graph loses a constant fraction of its vertices per level and never gains edges,
so the number of levels is logarithmic even for long chains, and finished components drop out early. The labels are
then propagated back down through the levels.

No task holds more than `rows_per_task` edges. The edges of a high-degree vertex are split across tasks like any others.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, pmod, xxhash64

from brandweave.operators.relational import skew_aware_join, with_group_size
from brandweave.workspace import materialize, release, rows_per_task, get_task_count

log = logging.getLogger(__name__)


def connected_components(
    edges: DataFrame, src: str, dst: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Label every edge endpoint, returning the `scope` columns, `vertex`, `component` (its minimum vertex) and `size`.

    Direction and duplicate edges do not matter, and edges containing a null are ignored. A vertex with only a
    self-loop is a singleton component. Each value of the `scope` columns defines a separate graph. Vertices may be
    strings or numbers. The result is materialized, so it is cheap to reuse.
    """
    vertex_key = [*scope, "vertex"]
    edges = edges.select(*scope, col(src).alias("src"), col(dst).alias("dst")).dropna()
    # The input size is unknown, so adaptive execution partitions the first level. Any partitioning is correct.
    labels = _contract_partitions(
        _orient_edges(edges, scope, 0).distinct().hint("rebalance", *scope, "src"),
        scope,
    )
    levels = []
    while len(labels.select("opens_chunk").filter("opens_chunk").take(2)) > 1:
        # A vertex has one row per chunk it appears in, so window partitions are small even for high-degree vertices.
        parent = F.min("component").over(Window.partitionBy(vertex_key))
        levels.append(
            materialize(labels.select(*vertex_key, "component", parent.alias("parent")))
        )
        release(labels)
        root_edges = (
            levels[-1]
            .filter("component != parent")
            .selectExpr(*scope, "component AS src", "parent AS dst")
        )
        labels = _contract_with_salting(
            _orient_edges(root_edges, scope, len(levels)), scope
        )
    if not levels:
        return labels.drop("opens_chunk")
    for level in reversed(levels):
        parents = (
            level.filter("component = parent").select(*vertex_key, "parent").distinct()
        )
        upper_labels = labels
        parent_labels = upper_labels.select(
            *scope, col("vertex").alias("parent"), "component"
        )
        labels = skew_aware_join(parents, parent_labels, [*scope, "parent"], "left")
        labels = materialize(
            labels.select(
                *vertex_key, coalesce("component", "parent").alias("component")
            )
        )
        release(level, upper_labels)
    labels_with_size = materialize(with_group_size(labels, [*scope, "component"]))
    release(labels)
    return labels_with_size


def compute_component_labels(
    num_vertices: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each vertex in `range(num_vertices)` with the minimum vertex of its connected component."""
    roots = np.arange(num_vertices)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        sources, targets = roots[sources], roots[targets]
        is_unmerged = sources != targets
        sources = sources[is_unmerged]
        targets = targets[is_unmerged]
    return roots


def _orient_edges(edges: DataFrame, scope: Sequence[str], level: int) -> DataFrame:
    """Orient each edge so that `src`, its partition key, is the endpoint with the higher hash, reseeded per level."""
    should_swap = f"(xxhash64({level}, src), src) < (xxhash64({level}, dst), dst)"
    return edges.selectExpr(
        *scope,
        f"if({should_swap}, dst, src) AS src",
        f"if({should_swap}, src, dst) AS dst",
    )


def _contract_with_salting(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Contract edges co-located by `src`, which is what makes the graph shrink. Only hot keys are salted."""
    spark = edges.sparkSession
    partition_keys = [*scope, "src"]
    num_edges = edges.count()
    edges_per_salt = max(rows_per_task(spark) // 10, 2)
    log.info("connected components: contracting a level of %d edges", num_edges)
    if num_edges <= rows_per_task(spark):
        return _contract_partitions(
            edges.distinct().repartition(*partition_keys), scope
        )
    hot_keys = materialize(
        edges.groupBy(partition_keys)
        .agg(ceil(count("*") / edges_per_salt).alias("salts"))
        .filter("salts > 1")
    )
    salted = skew_aware_join(edges.distinct(), hot_keys, partition_keys, "left")
    partitioned_edges = salted.repartition(
        get_task_count(spark, num_edges),
        *partition_keys,
        pmod(xxhash64("dst"), "salts"),
    )
    labels = _contract_partitions(partitioned_edges.drop("salts"), scope)
    release(hot_keys)
    return labels


def _contract_partitions(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label the vertices in each chunk of each partition independently, and flag one row per chunk."""
    output_template = edges.selectExpr(
        *scope, "src AS vertex", "src AS component", "0L AS size", "true AS opens_chunk"
    )
    label_partition = partial(_label_chunks, limit=rows_per_task(edges.sparkSession))
    return materialize(
        edges.sortWithinPartitions(*scope, "src").mapInArrow(
            label_partition, output_template.schema.toNullable()
        )
    )


def _label_chunks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while buffer.num_rows >= limit:
            yield from _label_chunk(buffer.slice(0, limit)).to_batches()
            buffer = buffer.slice(limit)
    if buffer:
        yield from _label_chunk(buffer).to_batches()


def _label_chunk(edges: pa.Table) -> pa.Table:
    scope = edges.drop_columns(["src", "dst"])
    endpoints = pa.concat_tables(
        scope.append_column("vertex", edges[endpoint]) for endpoint in ("src", "dst")
    ).combine_chunks()
    codes = np.zeros(endpoints.num_rows, np.int64)
    for column in endpoints.columns:
        ranks = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
        _, first_indices, codes = np.unique(
            codes * (len(ranks) + 1) + ranks, return_index=True, return_inverse=True
        )
    vertices = endpoints.take(first_indices)
    roots = compute_component_labels(len(first_indices), *np.split(codes, 2))
    return (
        vertices.append_column("component", vertices["vertex"].take(roots))
        .append_column("size", pa.array(np.bincount(roots)[roots]))
        .append_column("opens_chunk", pa.array(np.arange(len(roots)) == 0))
    )
