"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from questlens.llm import corpus, jaccard_join
from questlens.llm.jaccard_join import drop_near_duplicates, find_similar, similar_pairs
from questlens.llm.partenum import PartEnum
from questlens.llm.queries import similar_documents
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_df,
    lowered_words,
    prose,
    read_table_rows,
)


def build_shingle_sets(texts, width):
    return [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in map(lowered_words, texts)
    ]


def brute_force_components(texts, width, percent):
    """Map each text's index to its shingle count and the lowest index in its connected component."""
    shingle_sets = build_shingle_sets(texts, width)
    labels = list(range(len(shingle_sets)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        sizes = sorted([len(a), len(b)])
        if labels[i] != labels[j] and 100 * sizes[0] >= percent * sizes[1] > 0:
            overlap = len(a & b)
            if 100 * overlap >= percent * (sum(sizes) - overlap):
                low, high = sorted([labels[i], labels[j]])
                labels = [low if label == high else label for label in labels]
    return dict(enumerate(zip(map(len, shingle_sets), labels)))


def collect_components(result):
    return {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in collect_by_key(result).items()
    }


def make_near_duplicate(text, n_edits, rng):
    """Generate a synthetic near-duplicate by randomly replacing, deleting and inserting words."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"new{rng.randrange(5)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_edge_case_corpus():
    """Build near-threshold clusters, a transitive chain, nested texts and shared boilerplate."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "É b",
        "é b",
        prose(20_000, 0),
        prose(19_000, 0),
    ]
    for seed, (size, n_copies, edit_limit) in enumerate(
        [(12, 25, 2), (40, 40, 3), (150, 150, 9)], 1
    ):
        texts += [
            make_near_duplicate(prose(size, seed), rng.randrange(edit_limit), rng)
            for _ in range(n_copies)
        ]
    chain_words = prose(400, 7).split()
    texts += [
        " ".join(chain_words[start : start + 60])
        for start in rng.sample(range(300), 90)
    ]
    texts += [prose(size, 8) for size in range(1, 70)]
    texts += [
        f"{prose(60, 9)} {prose(rng.randrange(25), seed)}" for seed in range(100, 160)
    ]
    texts += [prose(rng.randrange(3, 30), seed, vocabulary=2) for seed in range(120)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_components_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_BLOCK", 25)
    monkeypatch.setattr(jaccard_join, "_BATCH_BYTES", 20_000)
    monkeypatch.setattr(jaccard_join, "_MATRIX_CELLS", 2000)
    texts = make_edge_case_corpus()
    result = find_similar(documents(spark, texts), width, percent / 100)
    assert collect_components(result) == brute_force_components(texts, width, percent)


def test_each_similar_pair_of_distinct_sets_appears_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_BLOCK", 25)
    texts = make_edge_case_corpus()
    sets = build_shingle_sets(texts, 3)
    members = {
        doc_id: sets.index(shingles) for doc_id, shingles in enumerate(sets) if shingles
    }
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in itertools.combinations(sorted(set(members.values())), 2)
        if 9 * len(sets[i] & sets[j]) >= 4 * (len(sets[i]) + len(sets[j]))
    ]
    pairs = similar_pairs(documents(spark, texts), width=3, threshold=0.8)
    assert sorted(pairs.links.collect()) == expected
    assert dict(pairs.members.collect()) == members


@settings(deadline=None, max_examples=300)
@given(
    percent=st.sampled_from([50, 80, 90, 100]),
    common=st.integers(1, 3000),
    split=st.floats(0, 1),
    seed=st.integers(0, 99),
)
def test_sets_at_threshold_share_required_signatures_in_one_band(
    percent, common, split, seed
):
    scheme = PartEnum(percent / 100)
    n_differences = common * (100 - percent) // percent
    rng = np.random.default_rng(seed)
    elements = rng.integers(2**64, size=common + n_differences, dtype=np.uint64)
    offset = int(split * n_differences) // 2
    smaller = elements[: common + offset]
    larger = elements[offset:]

    def compute_signatures(shingles, is_probe):
        signatures, _, groups = scheme.sign(
            shingles, np.array([len(shingles)]), is_probe
        )
        min_agreement = scheme.least_agreement(np.array([len(shingles)]), is_probe)[0]
        return set(zip(signatures, groups)), min_agreement

    def is_candidate_pair(left, right):
        matches_by_group = Counter(group for _, group in left[0] & right[0])
        return sum(1 + (n == 3) for n in matches_by_group.values()) >= max(
            left[1], right[1], 1
        )

    assert any(
        is_candidate_pair(
            compute_signatures(smaller, False), compute_signatures(larger, is_probe)
        )
        for is_probe in (False, True)
    )


def test_boilerplate_and_near_duplicates_skip_tiled_comparison(spark, monkeypatch):
    def fail_if_called(shingles, sizes):
        raise AssertionError("Sets were compared in a tile.")

    monkeypatch.setattr(jaccard_join, "_overlaps", fail_if_called)
    texts = [f"{prose(120, 1)} own{n}" for n in range(500)]
    texts += [f"{prose(60, 2)} {prose(60, n)}" for n in range(3, 503)]
    result = find_similar(documents(spark, texts))
    component_sizes = Counter(label for _, label in collect_components(result).values())
    assert component_sizes[0] == 500 and len(component_sizes) == 501


def test_deduplication_keeps_one_document_per_component(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 0)
    text, other_text = prose(100, 1), prose(100, 2)
    expected_rows = [
        (-5, text),
        (4, None),
        (6, ""),
        (7, text),
        (7, other_text),
        (None, text),
        (None, other_text),
    ]
    duplicate_rows = [
        (-5, text),
        (2, text.upper()),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
    ]
    conflicting_cols = dict.fromkeys(["component_id", "count", "digest"], lit("mine"))
    corpus_df = make_df(
        spark, expected_rows + duplicate_rows, "doc_id long, text string"
    ).withColumns(conflicting_cols)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, *["mine"] * 3) for row in expected_rows
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_similar(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_similar(documents(spark, []), threshold=0)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(read_table_rows(sample_dir), key=lambda row: row["doc_id"])
    ]
    assert collect_components(
        similar_documents(spark, sample_dir)
    ) == brute_force_components(texts, 3, 90)
