"""Probability that a Markov chain reaches a goal before terminating, by exact state elimination.

Each iteration eliminates states and redirects their incoming edges to their successors. A state's
cost is its fill-in: the number of edges its elimination adds. An iteration eliminates the block of
lowest-cost states, solved in a single task, and every other state that costs less than all its
neighbours. A long chain therefore shrinks by a constant factor per iteration, and a dense one by a
block. The probabilities are then computed by back-substitution.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from questlens.operators.skew import lookup_join
from questlens.workspace import materialize

# A block of this many states is an 8 MB matrix.
STATES_PER_BLOCK = 1000

# State names are prefixed to avoid collisions with the two absorbing states.
_STATE, _GOAL, _END = ":", "goal", "end"


def compute_absorption_probabilities(
    transitions: DataFrame, block_size: int = STATES_PER_BLOCK
) -> DataFrame:
    """Return each `state` with its number of `visits` and its `probability` of reaching the goal.

    The input holds `transitions` counts by `source` and `target`, both strings. A transition
    reaches the goal if `to_goal` is true, and otherwise terminates the chain if `target` is null.
    Every state must eventually reach one of these two absorbing states.
    """
    source, target = (
        concat(lit(_STATE), endpoint) for endpoint in ("source", "target")
    )
    target = when(col("to_goal"), _GOAL).otherwise(coalesce(target, lit(_END)))
    counts = transitions.select(source, target, "transitions").toDF(
        "source", "target", "weight"
    )
    counts = materialize(counts, "transitions")

    edges, iterations = counts, []
    while not (edges := materialize(_drop_self_loops(edges), "moves")).isEmpty():
        visits = materialize(
            _compute_expected_visits(edges, block_size, seed=len(iterations)), "stays"
        )
        iterations.append(
            materialize(_compute_exit_probabilities(visits, edges), "exits")
        )
        remaining_edges = edges.join(
            visits.select("source").distinct(), "source", "anti"
        )
        edges = _compose_transitions(remaining_edges, iterations[-1])

    solved_dfs = [edges.select("source", "weight").limit(0)]
    target_prob = when(col("target") == _GOAL, 1.0).otherwise(col("probability"))
    for exit_probs in reversed(iterations):
        solved_probs = reduce(DataFrame.union, solved_dfs).toDF("target", "probability")
        by_source = lookup_join(exit_probs, solved_probs, "target", "left").groupBy(
            "source"
        )
        source_prob = F.sum(col("weight") * target_prob).alias("probability")
        solved_dfs.append(materialize(by_source.agg(source_prob), "probabilities"))
    return (
        counts.groupBy("source")
        .agg(F.sum("weight").alias("visits"))
        .join(
            reduce(DataFrame.union, solved_dfs).toDF("source", "probability"),
            "source",
            "left",
        )
        .select(
            substr("source", lit(len(_STATE) + 1)).alias("state"),
            "visits",
            least(zeroifnull("probability"), lit(1.0)).alias("probability"),
        )
    )


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops, which only delay absorption, and sum the weights of parallel edges."""
    non_loops = edges.filter(col("source") != col("target"))
    return non_loops.groupBy("source", "target").agg(
        F.sum("weight").cast("double").alias("weight")
    )


def _compose_transitions(edges: DataFrame, next_edges: DataFrame) -> DataFrame:
    """Extend each edge through any `next_edges` from its target, multiplying the weights."""
    return edges.join(
        next_edges.toDF("target", "next", "factor"), "target", "left"
    ).select(
        "source",
        coalesce("next", "target").alias("target"),
        (col("weight") * coalesce("factor", lit(1.0))).alias("weight"),
    )


def _compute_expected_visits(edges: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Select the states to eliminate and compute the expected visits among them before exiting.

    Each `weight` is the expected number of visits to `target`, divided by its total outgoing weight.
    """
    endpoints = array(
        *(struct(col(endpoint).alias("state")) for endpoint in ("source", "target"))
    )
    is_outgoing = col("state") == col("source")
    fill_in = count_if(is_outgoing) * count_if(~is_outgoing)
    states = (
        edges.select("*", inline(endpoints))
        .groupBy("state")
        .agg(
            F.sum(when(is_outgoing, col("weight"))).alias("leaving"),
            struct(fill_in, xxhash64(lit(seed), "state"), "state").alias("cost"),
        )
    )
    states = materialize(states.dropna(), "states")
    block = states.orderBy("cost").limit(block_size)

    edge_costs = edges
    for endpoint in ("source", "target"):
        edge_costs = edge_costs.join(
            states.select("state", "cost").toDF(endpoint, f"{endpoint}_cost"), endpoint
        )
    costlier_states = edge_costs.select(
        greatest("source_cost", "target_cost")["state"].alias("state")
    )
    local_minima = states.join(
        costlier_states.union(block.select("state")).distinct(), "state", "anti"
    )

    block_edges = edges
    for endpoint in ("source", "target"):
        block_edges = block_edges.join(
            broadcast(block.select(col("state").alias(endpoint))), endpoint, "semi"
        )
    coefficients = block_edges.select(
        "source", "target", (-col("weight")).alias("weight")
    ).union(block.select("state", "state", "leaving"))

    def invert_matrix(entries: pa.Table) -> pa.Table:
        state_names = pc.unique(entries["source"]).sort()
        rows, columns = (
            pc.index_in(endpoint, state_names).to_numpy()
            for endpoint in entries.columns[:2]
        )
        matrix = np.zeros((len(state_names), len(state_names)))
        matrix[rows, columns] = entries["weight"].to_numpy()
        inverse = np.linalg.inv(matrix)
        rows, columns = np.nonzero(inverse > 0)
        arrays = [
            state_names.take(rows),
            state_names.take(columns),
            inverse[rows, columns],
        ]
        return pa.table(arrays, ["source", "target", "weight"])

    single_group = coefficients.groupBy(col("source").isNull())
    block_visits = single_group.applyInArrow(
        invert_matrix, "source string, target string, weight double"
    )
    return block_visits.union(local_minima.select("state", "state", 1 / col("leaving")))


def _compute_exit_probabilities(visits: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each eliminated state's probability of exiting to each remaining or absorbing state."""
    eliminated = visits.select(col("source").alias("target")).distinct()
    exit_edges = edges.join(eliminated, "target", "anti").select(
        "source", "target", "weight"
    )
    paths = visits.join(exit_edges.toDF("target", "next", "factor"), "target")
    exit_prob = (col("weight") * col("factor")).alias("weight")
    return _drop_self_loops(
        paths.select("source", col("next").alias("target"), exit_prob)
    )
