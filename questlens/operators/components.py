"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours,
then contracts the graph onto those representatives. The number of connected nodes falls by a
constant factor per iteration, so even a long chain converges in a logarithmic number of iterations,
each smaller than the last. Adjacency lists are never collected, and joins are salted for hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from questlens.operators.skew import ROWS_PER_TASK, HotKeys, find_hot_keys, lookup_join
from questlens.workspace import materialize


def connected_components(
    edge_list: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, the id of one member."""
    edges = _symmetrize_edges(edge_list.toDF("node", "neighbour"))
    iterations: list[tuple[DataFrame, HotKeys]] = []
    while True:
        edges = materialize(
            edges.filter(col("node") != col("neighbour")).distinct(), "arcs"
        )
        edge_count = edges.count()
        if edge_count == 0:
            break
        hot_keys = (
            find_hot_keys(edges, "node", rows_per_task)
            if edge_count > rows_per_task
            else {}
        )
        mapping = materialize(
            _choose_representatives(edges, seed=len(iterations)), "representatives"
        )
        iterations.append((mapping, hot_keys))
        # Relabel one endpoint and reverse the edge; doing this twice relabels both endpoints.
        for _ in range(2):
            edges = lookup_join(edges, mapping, "node", hot=hot_keys).select(
                col("neighbour").alias("node"), col("component").alias("neighbour")
            )

    if not iterations:
        return edges.toDF("node", "component")
    labels, _ = iterations.pop()
    for mapping, hot_keys in reversed(iterations):
        joined = lookup_join(
            mapping, labels.toDF("component", "later"), "component", "left", hot_keys
        )
        labels = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "neighbour")
    reverse = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, reverse)))


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(col_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), col_name).alias("hash"), col(col_name).alias("id")
        )

    representative = F.min(least(build_sort_key("node"), build_sort_key("neighbour")))
    return edges.groupBy("node").agg(representative["id"].alias("component"))
