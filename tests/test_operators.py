"""Test the operators for large groups against plain Python reference implementations."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, upper

from questlens import schemas
from questlens.functions.sorted_arrays import counts_at_or_before
from questlens.operators import baskets, markov, ordered, patterns, skew
from questlens.operators.components import connected_components
from questlens.operators.memo import with_memoized
from questlens.schemas import BIGINT, BOOLEAN, TEXT
from questlens.session import session_settings
from tests.builders import collect_dicts, make_df, tuples
from tests.compare import subsequences


def table(spark, rows, **fields):
    return make_df(
        spark, [dict(zip(fields, row)) for row in rows], schemas.build_schema(**fields)
    )


@pytest.mark.parametrize("slice_size", [1, 7, 1000])
def test_sliced_windows_match_unsliced_windows(spark, slice_size):
    rng = random.Random(slice_size)
    groups = {
        key: [
            (position, rng.randrange(-9, 9))
            for position in sorted(rng.sample(range(-99, 99), size))
        ]
        for key, size in {"hot": 80, "small": 3, "single": 1}.items()
    }
    rows = [(key, *row) for key, group in groups.items() for row in group]
    df = table(spark, rows, key=TEXT, at=BIGINT, value=BIGINT)
    order_col = col("at")
    slice_col = floor(col("at") / slice_size)

    def compute_expected(window_fn):
        return sorted(
            (key, row[0], window_fn([value for _, value in group[:i]], group[i + 1 :]))
            for key, group in groups.items()
            for i, row in enumerate(group)
        )

    next_df = ordered.with_next_row(df, ["key"], ["at"], slice_col).withColumn(
        "x", col("next.at")
    )
    nested_df = ordered.with_next_row(
        df, ["key"], ["at"], floor(order_col / 40), slice_col
    )
    max_df = ordered.with_preceding_max(df, ["key"], order_col, slice_col, "value", "x")
    sum_df = ordered.with_preceding_sum(df, ["key"], order_col, slice_col, "value", "x")
    columns = ("key", "at", "x")
    assert tuples(next_df, *columns) == compute_expected(
        lambda _, following: following[0][0] if following else None
    )
    assert tuples(nested_df.withColumn("x", col("next.at")), *columns) == tuples(
        next_df, *columns
    )
    assert tuples(max_df, *columns) == compute_expected(
        lambda preceding, _: max(preceding, default=None)
    )
    assert tuples(sum_df, *columns) == compute_expected(
        lambda preceding, _: sum(preceding)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 300 + ["unknown"] * 50 + ["cold", None]
    df = table(
        spark, [(key, i % 5) for i, key in enumerate(keys)], key=TEXT, value=BIGINT
    )
    lookup_df = table(
        spark, [("hot", 1), ("cold", 2), ("unused", 3)], key=TEXT, found=BIGINT
    )
    hot_keys = skew.find_hot_keys(df, "key", rows_per_task=20)
    assert hot_keys == {"hot": 15, "unknown": 3}
    salted_df = skew.lookup_join(df, lookup_df, "key", how, hot_keys)
    assert tuples(salted_df) == tuples(df.join(lookup_df, "key", how))


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 6400, numPartitions=64).select(
        (col("id") * 0).alias("key")
    )
    lookup_df = table(spark, [(0,)], key=BIGINT)
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = skew.lookup_join(
            duplicates_df,
            lookup_df,
            "key",
            hot=skew.find_hot_keys(duplicates_df, "key", 100),
        )
        partition_sizes = [
            size for _, size in tuples(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 6400
    assert max(partition_sizes) < 6400 / 3


def test_memoized_values_match_direct_evaluation(spark):
    texts = ["common"] * 2000 + [f"rare {i}" for i in range(300)] + ["long " * 99, None]
    df = table(spark, zip(texts), text=TEXT)
    memoized_df = with_memoized(df, "text", "loud", upper("text"))
    assert tuples(memoized_df) == tuples(df.withColumn("loud", upper("text")))


def test_repeat_rows_produces_exact_counts(spark):
    counts = [("a", 1), ("b", 4), ("c", 5), ("d", 13)]
    repeated_df = skew.repeat_rows(
        table(spark, counts, key=TEXT, n=BIGINT), "n", chunk_size=4
    )
    assert tuples(repeated_df.groupBy("key").count()) == counts


def test_item_pairs_are_counted_once_across_basket_blocks(spark):
    items_by_user = {"hoarder": "abcdefghijk", "x": "ak", "y": "ak", "z": "b"}
    rows = [(user, item) for user, items in items_by_user.items() for item in items]
    ownership_df = table(spark, rows, user_id=TEXT, item_id=TEXT)
    assert tuples(baskets.count_item_pair_owners(ownership_df, block_size=3)) == [
        (a, b, 3 if a + b == "ak" else 1)
        for a, b in itertools.combinations(items_by_user["hoarder"], 2)
    ]


def test_large_basket_is_split_into_bounded_blocks(spark):
    large_basket_df = spark.range(50_000).selectExpr(
        "'hoarder' AS user_id", "string(id) AS item_id"
    )
    block_sizes_df = baskets.build_basket_blocks(large_basket_df, 128).select(
        F.size("items").alias("size")
    )
    total_items, max_block_size = block_sizes_df.agg(
        F.sum("size"), F.max("size")
    ).first()
    assert total_items == 50_000 and max_block_size < 200


def test_counts_at_or_before_include_ties(spark):
    counts = counts_at_or_before(lit([5, 1, 3, 3]), lit([0, 3, 3, 4, 9]))
    assert spark.range(1).select(counts).first()[0] == [0, 3, 3, 3, 4]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_edges = [(f"c{i}", f"c{i + 1}") for i in range(300)]
    star_edges = [(f"h{i}", "h") for i in range(200)]
    cycle_edges = [
        ("r0", "r1"),
        ("r1", "r2"),
        ("r2", "r0"),
        ("r0", "r1"),
        ("alone", "alone"),
    ]
    edges_df = table(spark, path_edges + star_edges + cycle_edges, a=TEXT, b=TEXT)
    components = {}
    for node, component in tuples(connected_components(edges_df, rows_per_task=100)):
        components.setdefault(component, []).append(node)
    assert sorted(
        (len(nodes), {node[0] for node in nodes}) for nodes in components.values()
    ) == [
        (3, {"r"}),
        (201, {"h"}),
        (301, {"c"}),
    ]


def test_compress_path_preserves_subsequences_up_to_max_length(spark):
    rng = random.Random(0)
    paths = [
        "".join(
            rng.choice("abc") * rng.choice([1, 1, 2, 30])
            for _ in range(rng.randrange(1, 25))
        )
        for _ in range(300)
    ]
    compressed_df = table(spark, zip(paths), path=TEXT).withColumn(
        "short", patterns.compress_path(col("path"), "abc", 4)
    )
    for row in collect_dicts(compressed_df):
        assert subsequences(row["short"], 4) == subsequences(row["path"], 4)
        assert len(row["short"]) < 35


@pytest.mark.parametrize("block_states", [1, 2, 100])
def test_absorption_probabilities_are_independent_of_block_size(spark, block_states):
    rows = [("a", "a", False, 10**9), ("a", "b", False, 1), ("a", None, False, 8)]
    rows += [("a", "goal", True, 1), ("b", "a", False, 1), ("b", "goal", True, 9)]
    rows += [("dead end", None, False, 2)]
    transitions_df = table(
        spark, rows, source=TEXT, target=TEXT, to_goal=BOOLEAN, transitions=BIGINT
    )
    actual = tuples(
        markov.compute_absorption_probabilities(transitions_df, block_states)
    )
    prob_a, prob_b = np.linalg.solve([[1, -0.1], [-0.1, 1]], [0.1, 0.9])
    assert actual == [
        ("a", 10**9 + 10, pytest.approx(prob_a, abs=1e-12)),
        ("b", 10, pytest.approx(prob_b, abs=1e-12)),
        ("dead end", 2, 0.0),
    ]


def test_random_walk_over_5000_states_matches_gamblers_ruin(spark):
    num_states = 5000
    rows = [(str(n), str(n + 1), n == num_states, 1) for n in range(1, num_states + 1)]
    rows += [
        (str(n), str(n - 1) if n > 1 else None, False, 1)
        for n in range(1, num_states + 1)
    ]
    transitions_df = table(
        spark, rows, source=TEXT, target=TEXT, to_goal=BOOLEAN, transitions=BIGINT
    )
    actual = dict(
        tuples(
            markov.compute_absorption_probabilities(transitions_df),
            "state",
            "probability",
        )
    )
    assert actual == pytest.approx(
        {str(n): n / (num_states + 1) for n in range(1, num_states + 1)}, abs=1e-9
    )
