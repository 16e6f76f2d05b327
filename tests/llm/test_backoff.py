"""Test Stupid Backoff scores against a reference implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from questlens.llm import backoff
from questlens.llm.backoff import count_ngrams, score_documents
from questlens.llm.queries import backoff_scores
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_df,
    lowered_words,
    prose,
    read_table_rows,
)


def ngram_counts(texts, order):
    """Count all n-grams up to `order`, storing the total word count under the empty tuple."""
    counts = Counter()
    for words in map(lowered_words, texts):
        counts[()] += len(words)
        for size in range(1, order + 1):
            counts.update(zip(*(words[offset:] for offset in range(size))))
    return counts


def compute_reference_score(text, counts, order, leave_out):
    words = lowered_words(text)
    excluded_counts = ngram_counts([text] * leave_out, order)

    def score(ngram):
        ngram_count, context_count = (
            counts[key] - excluded_counts[key] for key in (ngram, ngram[:-1])
        )
        if ngram_count:
            return ngram_count / context_count
        return 0.4 * (score(ngram[1:]) if len(ngram) > 1 else 1 / max(context_count, 1))

    ends = range(1, len(words) + 1)
    return sum(
        math.log10(score(tuple(words[max(end - order, 0) : end]))) for end in ends
    )


def assert_scores(result, texts, counts, order, leave_out):
    rows = collect_by_key(result)
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id]["n_words"] == len(lowered_words(text))
        expected = compute_reference_score(text, counts, order, leave_out)
        assert rows[doc_id]["log10_score"] == pytest.approx(expected, rel=1e-9)


def test_score_matches_manual_calculation(spark):
    model = count_ngrams(documents(spark, ["a b c", "A b d", "b c"]), order=3, passes=1)
    rows = collect_by_key(
        score_documents(documents(spark, ["a b c d new", None]), model, passes=2)
    )
    expected = 2 / 8 * 2 / 2 * 1 / 2 * (0.4**2 * 1 / 8) * (0.4**3 * 1 / 8)
    assert rows[0]["log10_score"] == pytest.approx(math.log10(expected))
    assert rows[0]["perplexity"] == pytest.approx(expected ** (-1 / 5))
    assert (rows[0]["n_backed_off"], rows[0]["n_unknown"]) == (2, 1)
    assert (rows[1]["n_words"], rows[1]["log10_score"], rows[1]["perplexity"]) == (
        0,
        0.0,
        None,
    )


def test_scores_edge_case_long_and_duplicate_texts_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(backoff, "_CHUNK_BYTES", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, n, vocabulary=9) for n in range(60)),
        *["same same same"] * 30,
    ]
    texts += [
        prose(30_000, 1, vocabulary=50),
        "w" * 100_000,
        "w" * 100_000,
        "w" * 100_001,
    ]
    texts += ["abcdefgh12345678 x", "12345678abcdefgh x", "x\x00 x"]
    result = score_documents(documents(spark, texts), order=4, passes=2)
    assert_scores(result, texts, ngram_counts(texts, 4), 4, leave_out=True)


def test_min_count_prunes_rare_ngrams(spark):
    corpus = [prose(200, n, vocabulary=20) for n in range(5)]
    texts = [prose(100, 9, vocabulary=25)]
    model = count_ngrams(documents(spark, corpus), order=2, min_count=3, passes=1)
    counts = Counter(
        {ngram: n for ngram, n in ngram_counts(corpus, 2).items() if n >= 3}
    )
    result = score_documents(documents(spark, texts), model, passes=1)
    assert_scores(result, texts, counts, 2, leave_out=False)


def test_handles_null_ids_conflicting_columns_and_empty_input(spark):
    corpus_df = make_df(
        spark, [(None, "a b"), (None, "a b")], "doc_id long, text string"
    )
    corpus_df = corpus_df.withColumns(
        dict.fromkeys(["chunk", "n_words", "partition"], lit("mine"))
    )
    rows = score_documents(corpus_df, passes=1).collect()
    assert [(row.doc_id, row.log10_score) for row in rows] == [
        (None, math.log10(0.5))
    ] * 2
    assert score_documents(corpus_df.limit(0), passes=1).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(read_table_rows(sample_dir), key=lambda row: row["doc_id"])
    ]
    result = backoff_scores(spark, sample_dir)
    assert_scores(result, texts, ngram_counts(texts, 3), 3, leave_out=True)
