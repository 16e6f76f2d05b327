"""Tests for writing and reading token stores."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from questlens.llm import token_store
from questlens.llm.batch_tokenizer import BatchTokenizer
from questlens.llm.queries import BYTE_TOKENIZER, stored_tokens, get_tokenizer_path
from questlens.llm.token_store import read_index, read_tokens, write_token_store
from questlens.session import session_settings
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_df,
    prose,
    read_table_rows,
)

TEXT_FRAGMENTS = [*"  \n\n\r\u00a0\x85é×語aZ7.,!'", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizers():
    reference = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    return reference, BatchTokenizer(reference.to_str())


def expected_rows(texts, tokenizer_name=BYTE_TOKENIZER, end_id=0):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    start = 0
    rows = {}
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        rows[doc_id] = dict(
            doc_id=doc_id, start=start, n_tokens=len(ids), ids_crc32=checksum, ids=ids
        )
        start += len(ids)
    return rows


def round_trip(df, store_dir, tokenizer_name=BYTE_TOKENIZER, **options):
    write_token_store(df, str(store_dir), get_tokenizer_path(tokenizer_name), **options)
    return read_tokens(read_index(df.sparkSession, str(store_dir)), str(store_dir))


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join), max_size=20
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    reference, batch_tokenizer = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert batch_tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_edge_cases_and_long_texts_round_trip_across_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "_BATCH_BYTES", 2000)
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, prose(100_000, 1), "x" * 50_000]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(400)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        stored_df = round_trip(
            documents(spark, texts).orderBy("text"), tmp_path / "a store"
        )
    assert collect_by_key(stored_df) == expected_rows(texts)
    assert len(list(tmp_path.glob("a store/shards/*.bin"))) > 1


def test_round_trip_with_alternate_tokenizer_and_32_bit_ids(spark, tmp_path):
    stored_df = round_trip(
        documents(spark, EDGE_CASE_TEXTS), tmp_path, "word_bpe_49k.json", end_id=70_000
    )
    assert collect_by_key(stored_df) == expected_rows(
        EDGE_CASE_TEXTS, "word_bpe_49k.json", 70_000
    )


def test_frames_support_random_access_and_dictionary_compression(spark, tmp_path):
    texts = [f"{prose(30, 0)} {prose(5, seed)}" for seed in range(500)]
    round_trip(documents(spark, texts), tmp_path, dictionary_bytes=2048)
    index_df = read_index(spark, str(tmp_path)).filter("doc_id = 321")
    assert collect_by_key(read_tokens(index_df, str(tmp_path))) == {
        321: expected_rows(texts)[321]
    }

    entry = index_df.first()
    dictionary = (tmp_path / "dictionary.zstd").read_bytes()
    shard = (tmp_path / "shards" / entry.shard).read_bytes()
    assert shard.startswith(b"QLTS\x02" + hashlib.sha256(dictionary).digest())
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    token_bytes = decompressor.decompress(
        shard[entry.offset : entry.offset + entry.size]
    )
    assert entry.size < len(zstandard.compress(token_bytes)) / 2


def test_store_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    df = documents(spark, ["some words"])
    stored_df = round_trip(df, tmp_path)
    with pytest.raises(FileExistsError):
        round_trip(df, tmp_path)

    # Simulate an orphaned shard from a failed task, a bit flip and a mismatched dictionary.
    (shard,) = tmp_path.glob("shards/*.bin")
    shard.with_name("00000000-lost.bin").write_bytes(b"QL")
    assert collect_by_key(stored_df) == expected_rows(["some words"])
    shard.write_bytes(shard.read_bytes()[:-1] + bytes([shard.read_bytes()[-1] ^ 1]))
    with pytest.raises(PythonException, match="checksum"):
        stored_df.collect()
    (tmp_path / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="dictionary"):
        stored_df.collect()


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(
    spark, tmp_path
):
    df = make_df(
        spark, [(2, "b"), (None, "a"), (2, "b"), (-1, None)], "doc_id long, text string"
    )
    df = df.withColumns(dict.fromkeys(["start", "shard"], lit("mine")))
    stored_rows = round_trip(df, tmp_path / "some").orderBy("start").collect()
    assert [(row.doc_id, row.start) for row in stored_rows] == [
        (None, 0),
        (-1, 2),
        (2, 3),
        (2, 5),
    ]
    assert round_trip(df.limit(0), tmp_path / "none").collect() == []


def test_round_trip_when_all_documents_are_too_long_for_dictionary_training(
    spark, tmp_path
):
    texts = [prose(5000, 1)]
    assert collect_by_key(
        round_trip(documents(spark, texts), tmp_path)
    ) == expected_rows(texts)


def test_stored_tokens_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(read_table_rows(sample_dir), key=lambda row: row["doc_id"])
    ]
    expected = expected_rows(texts)
    for row in expected.values():
        del row["ids"]
    assert collect_by_key(stored_tokens(spark, sample_dir)) == expected
