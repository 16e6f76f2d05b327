"""Tests for the base quality rules and calibrated cutoffs. Low-quality texts are synthetic."""

import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col, lit

from questlens.llm.binomial import binomial_lower_tail
from questlens.llm.quality import (
    BASE_COUNTS,
    drop_low_quality,
    evaluate_quality,
    compute_quality_signals,
)
from questlens.llm.queries import quality_verdicts
from tests.compare import assert_same_table
from tests.llm.helpers import (
    collect_by_key,
    make_df,
    prose,
    run_sql_file,
    uses_python_workers,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def make_text_with_symbols(seed, symbol_count):
    """Return a 20-word text in which `symbol_count` words end with a symbol."""
    return prose(20, seed).replace(" ", "| ", symbol_count)


def test_base_counts_match_hand_computed_values(spark):
    ngram = "a b c d e"
    cases = [
        (None, (0, 0, 0, 0, 0), True),
        (" \n \n ", (0, 0, 0, 0, 0), True),
        ("é🙂 <b>\n\n\né🙂 <b>\né🙂 <b> ", (6, 15, 6, 1, 0), True),
        ("x " * 6, (6, 6, 0, 0, 6), True),
        ("1 2 3 4 5 6 7 8 9 0", (10, 10, 0, 0, 0), False),
        (f"{ngram} {prose(40, 1)} {ngram}", (50, 130, 0, 0, 10), False),
        (f"{ngram} {prose(39, 1)} {ngram}", (49, 127, 0, 0, 10), True),
        (f"{ngram} f 1 {ngram} f 2 A b c d e", (19, 19, 0, 0, 12), True),
        ("ab " * 100_000, (100_000, 200_000, 0, 0, 100_000), True),
    ]
    signals_df = compute_quality_signals(
        make_df(spark, [(i, c[0], "en") for i, c in enumerate(cases)], DOCUMENTS_SCHEMA)
    )
    rows = collect_by_key(signals_df)
    for doc_id, (_, expected_counts, expected_failed) in enumerate(cases):
        assert tuple(rows[doc_id][name] for name in BASE_COUNTS) == expected_counts
        assert rows[doc_id]["base_failed"] == expected_failed
    assert not uses_python_workers(signals_df)


def test_binomial_lower_tail_matches_exact_cdf(spark):
    cases = [(0, 1), (0, 194), (1, 21), (3, 400), (19, 400), (21, 1000), (230, 5000)]
    lower_tail = binomial_lower_tail(col("hits"), col("trials"), 0.05)
    counts_df = make_df(spark, [*cases, (0, 0), (20, 400)], "hits long, trials long")
    rows = counts_df.select(lower_tail).collect()
    for (hits, trials), (actual,) in zip(cases, rows):
        numerator = sum(
            math.comb(trials, k) * 19 ** (trials - k) for k in range(hits + 1)
        )
        assert actual == pytest.approx(float(Fraction(numerator, 20**trials)), rel=1e-9)
    assert [row[0] for row in rows[-2:]] == [None, None]


def test_each_stratum_gets_only_cutoffs_supported_by_its_labels(spark):
    labelled = []
    # (stratum, good docs without symbols, good docs with as many symbols as the milder bad docs)
    strata = [("prose", 300, 0), ("code", 288, 12), ("rare", 100, 0), (None, 300, 0)]
    for lang, n_plain, n_with_symbols in strata:
        labelled += [(lang, 0, 1)] * n_plain + [(lang, 6, 1)] * n_with_symbols
        labelled += [(lang, 6, 0)] * 40 + [(lang, 12, 0)] * 20
    languages = ("prose", "code", "rare", None, "new")
    unlabelled = [(lang, n, None) for lang in languages for n in (4, 6, 12)]
    rows = list(enumerate(unlabelled + labelled))
    docs_df = make_df(
        spark,
        [(i, make_text_with_symbols(i, n), lang) for i, (lang, n, _) in rows],
        DOCUMENTS_SCHEMA,
    )
    labels_df = make_df(
        spark, [(i, quality) for i, (_, _, quality) in rows], LABELS_SCHEMA
    )

    verdicts = collect_by_key(
        evaluate_quality(docs_df, labels_df.union(labels_df).union(labels_df))
    )
    assert [verdicts[i]["kept"] for i in range(len(unlabelled))] == [
        *(True, False, False),
        *(True, True, False),
        *(True, True, True),
        *(True, False, False),
        *(True, True, True),
    ]
    assert (
        verdicts[0]["cutoffs"]["symbols_per_word"]
        == verdicts[0]["symbols_per_word"]
        == 0.2
    )
    assert verdicts[6]["cutoffs"] is None


def test_drop_low_quality_filters_by_text_regardless_of_doc_id(spark):
    good_text = prose(30, 1)
    rows = [(1, good_text, "en"), (1, good_text, "en"), (1, "short", "en")]
    rows += [(None, good_text, None), (None, None, None)]
    colliding_columns = dict.fromkeys(
        ["kept", "row_hash", "stratum", "words"], lit("mine")
    )
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(colliding_columns)
    labels_df = make_df(spark, [], LABELS_SCHEMA)
    filtered_df = drop_low_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        (row.doc_id or 0, row.text, row.kept) for row in filtered_df.collect()
    ) == [(doc_id, good_text, "mine") for doc_id in (0, 1, 1)]
    assert drop_low_quality(docs_df.limit(0), labels_df).collect() == []


def test_quality_verdicts_query_matches_reference_sql(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    expected = run_sql_file("base_quality_counts", sample_dir, "documents")
    assert_same_table(result_df.select(*expected.column_names).toArrow(), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_retention_guarantee_holds_on_held_out_labels(spark, large_dir):
    docs_df = spark.read.parquet(f"{large_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    labelled_df = docs_df.join(labels_df, "doc_id", "semi").repartition(8)
    verdicts_df = evaluate_quality(
        labelled_df, labels_df.filter("doc_id % 4 > 0")
    ).filter("NOT base_failed")
    held_out_df = verdicts_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    retention = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention[1] >= 0.95 and retention[0] <= 0.1
