"""Community detection by affinity clustering (Bateni et al., 2017), which repeatedly merges nearest neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from brandweave.functions.keys import explode_both_directions
from brandweave.operators.components import connected_components
from brandweave.operators.relational import skew_aware_join
from brandweave.workspace import materialize, release


def find_affinity_communities(edges: DataFrame, min_affinity: float) -> DataFrame:
    """Label each `vertex` with its `community`, identified by the community's minimum vertex.

    `edges` has `src`, `dst` and the integer columns `weight` and `affinity`. A cluster merges with its
    highest-affinity neighbour if that affinity is at least `min_affinity` times the total weight of the cluster's
    edges, including internal ones. A few spurious edges therefore cannot pull a dense cluster into another, regardless
    of graph size. All clusters choose simultaneously, and this repeats on the contracted graph until none merge.
    """
    arcs = materialize(
        edges.select(explode_both_directions("src", "dst"), "weight", "affinity")
    )
    labels = arcs.selectExpr("src AS vertex", "src AS community").distinct()
    while True:
        best_neighbours = (
            arcs.groupBy("src")
            .agg(
                F.sum("weight").alias("volume"),
                expr("max(if(src != dst, struct(affinity, dst), NULL)) AS best"),
            )
            .filter(col("best.affinity") >= col("volume") * min_affinity)
        )
        components = connected_components(best_neighbours, "src", "best.dst")
        if components.isEmpty():
            return labels
        stale_dfs = (arcs, labels, components)
        labels = materialize(_relabel_vertices(labels, "community", components))
        contracted = _relabel_vertices(
            _relabel_vertices(arcs, "src", components), "dst", components
        ).groupBy("src", "dst")
        arcs = materialize(
            contracted.agg(
                F.sum("weight").alias("weight"), F.sum("affinity").alias("affinity")
            )
        )
        release(*stale_dfs)


def _relabel_vertices(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    labelled = skew_aware_join(
        rows,
        components.select(col("vertex").alias(column), "component"),
        column,
        "left",
    )
    return labelled.withColumn(column, coalesce("component", column)).drop("component")
