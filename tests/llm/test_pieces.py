"""Tests for suffix-array piece encoding against SentencePiece and brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from questlens.llm.piece_model import PieceModel
from questlens.llm.pieces import find_best_segmentation, decode_pieces, encode_pieces
from questlens.llm.queries import PIECE_MODEL, piece_ids, get_tokenizer_path
from questlens.llm.suffix_array import find_occurrences
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_df,
    prose,
    read_table_rows,
)

# Synthetic vocabularies with many tied scores.
VOCABULARIES = st.dictionaries(
    st.text("ab", min_size=2, max_size=5), st.integers(-4, -1)
)


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def segment(text, scores, unigram):
    pieces = ["?", *scores]
    ids = {piece: piece_id for piece_id, piece in enumerate(pieces) if piece_id}
    model = PieceModel(ids, [0, *scores.values()], 0, unigram)
    symbols = np.append(model.symbol_of[list(map(ord, text))], 0)
    return [pieces[piece_id] for piece_id in find_best_segmentation(model, symbols)[1]]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=200),
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=5), min_size=1, max_size=9
    ),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    text, patterns = text + [1] * 40 + text, [*patterns, [1] * 30]
    padded = np.array(
        [pattern + [0] * (30 - len(pattern)) for pattern in patterns], np.uint32
    )
    assert sorted(zip(*find_occurrences(np.array(text), padded))) == [
        (start, pattern_index)
        for start in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text[start : start + len(pattern)] == pattern
    ]


@settings(deadline=None, max_examples=300)
@given(VOCABULARIES, st.text("ab", min_size=1, max_size=30))
def test_bpe_segmentation_matches_greedy_merging(multi_char_scores, text):
    scores = {"a": -9, "b": -9, **multi_char_scores}
    parts = list(text)
    while candidates := [
        i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
    ]:
        best = max(candidates, key=lambda i: scores[parts[i] + parts[i + 1]])
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    assert segment(text, scores, unigram=False) == parts


@settings(deadline=None)
@given(VOCABULARIES, st.text("ab", min_size=1, max_size=12))
def test_unigram_segmentation_maximizes_score(multi_char_scores, text):
    scores = {"a": -1, "b": -2, **multi_char_scores}

    def best_score(suffix):
        prefixes = [piece for piece in scores if suffix.startswith(piece)]
        return max(
            (scores[p] + best_score(suffix[len(p) :]) for p in prefixes), default=0
        )

    pieces = segment(text, scores, unigram=True)
    assert ("".join(pieces), sum(map(scores.get, pieces))) == (text, best_score(text))


def test_encoding_matches_sentencepiece_for_edge_cases_and_long_texts(
    spark, model_file, library
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        "a" * 20_000,
        " " * 5000,
        prose(100_000, 1),
        "\U0010ffff x",
    ]
    texts += [
        library.decode([rng.randrange(259, 32_000) for _ in range(100)])
        for _ in range(300)
    ]
    texts += [text.replace(" ", "") for text in texts[-50:]]
    rows = collect_by_key(encode_pieces(documents(spark, texts), model_file))
    for doc_id, text in enumerate(texts):
        expected = library.encode(text or "")
        assert (rows[doc_id]["ids"], rows[doc_id]["n_tokens"]) == (
            expected,
            len(expected),
        )
        assert rows[doc_id]["round_trip"] == (text != "a▁b")


def test_decoding_matches_sentencepiece(spark, model_file, library):
    sequences = [[1, *library.encode(text or ""), 2] for text in EDGE_CASE_TEXTS]
    sequences += [[0, 264], [35, 264], [258]]
    rows = [*enumerate(sequences), (-1, None), (-2, []), (-3, [None, 99_999, -4])]
    decoded = collect_by_key(
        decode_pieces(make_df(spark, rows, "doc_id long, ids array<int>"), model_file)
    )
    assert [decoded[i]["text"] for i in range(len(sequences))] == library.decode(
        sequences
    )
    assert [decoded[i]["text"] for i in (-1, -2, -3)] == [
        "",
        "",
        library.decode([0] * 3),
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model_file):
    df = make_df(spark, [(None, None)] * 2, "doc_id long, text string").withColumn(
        "ids", lit(1)
    )
    assert (
        list(map(tuple, encode_pieces(df, model_file).collect()))
        == [(None, [], 0, True)] * 2
    )
    assert (
        decode_pieces(encode_pieces(df.limit(0), model_file), model_file).collect()
        == []
    )


def test_piece_ids_query_matches_sentencepiece_on_sample_data(
    spark, sample_dir, library
):
    rows = collect_by_key(piece_ids(spark, sample_dir))
    for document in read_table_rows(sample_dir):
        assert rows[document["doc_id"]]["ids"] == library.encode(document["text"])
        assert rows[document["doc_id"]]["round_trip"]
