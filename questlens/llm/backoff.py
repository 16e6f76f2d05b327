"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007).

The model is a hash-partitioned table of n-gram counts. Scoring explodes documents into n-grams,
joins them to that table and aggregates per document, so no task loads the full model.

Documents are batched into chunks of a few megabytes. N-grams are pre-aggregated per chunk before
the shuffle, so even a hot key costs only one entry per chunk, and a chunk's entries for a partition
are packed into one array. N-grams are compared by 64-bit hash. Partitions are processed in several
`passes`; each rereads the chunks and cleans up its shuffle files, reducing peak scratch disk usage.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from questlens.llm.batches import (
    to_list_array,
    limit_batch_bytes,
    flatten,
    hash_ngrams,
    hash_words,
    lengths_to_offsets,
    positions_within_runs,
    run_offsets,
)
from questlens.llm.corpus import (
    eager_shuffle_cleanup,
    get_shuffle_partitions,
    select_texts,
)
from questlens.workspace import materialize

BACKOFF_FACTOR = 0.4

_CHUNK_BYTES = 3 << 20
_NGRAMS_PER_PARTITION = 1_000_000
_NUM_PASSES = 3

_SCORES_SCHEMA = (
    "doc_id long, n_words long, log10_score double, perplexity double,"
    " n_backed_off long, n_unknown long"
)


class NgramCounts(NamedTuple):
    """An n-gram model. `table` has one row per `partition`, with ascending `grams` and their `counts`."""

    table: DataFrame
    order: int
    partitions: int
    n_words: int


def count_ngrams(
    documents: DataFrame, order: int = 3, min_count: int = 1, passes: int = _NUM_PASSES
) -> NgramCounts:
    """Count corpus n-grams of up to `order` words, keeping those seen at least `min_count` times.

    Text is split on ASCII whitespace and A-Z is lowercased. N-grams never span documents.
    """
    chunks = _build_chunks(documents)
    partitions, n_words = _estimate_model_size(chunks, order, passes)
    table = _process_in_passes(
        chunks,
        order,
        partitions,
        passes,
        lambda grams, _: _aggregate_ngram_counts(grams, min_count),
    )
    return NgramCounts(table, order, partitions, n_words)


def score_documents(
    documents: DataFrame,
    model: NgramCounts | None = None,
    order: int = 3,
    passes: int = _NUM_PASSES,
) -> DataFrame:
    """Compute `n_words`, `log10_score`, `perplexity`, `n_backed_off` and `n_unknown` per document.

    A word's score is the relative frequency of the longest known n-gram ending in it, times 0.4 per
    backoff step. Out-of-vocabulary words get a pseudo-count of 0.4. Without a `model`, scoring is
    leave-one-out: each document is scored against the n-grams, up to `order`, of all other rows.

    Null or empty texts have no words, a score of 0 and a null perplexity. Long texts are not
    truncated. Duplicate rows and rows with a null id are scored like any other document, and extra
    columns are ignored.
    """
    chunks = _build_chunks(documents)
    leave_out = model is None
    if leave_out:
        partitions, n_corpus_words = _estimate_model_size(chunks, order, passes)
    else:
        _, order, partitions, n_corpus_words = model

    def join_counts(grams: DataFrame, partition_range: range) -> DataFrame:
        if leave_out:
            # Both join sides reuse one shuffle. Prune singleton n-grams, as no other row has them.
            counts = _aggregate_ngram_counts(grams, min_count=2)
        else:
            counts = model.table.filter(
                col("partition").between(
                    partition_range.start, partition_range.stop - 1
                )
            )
        cogrouped = grams.groupBy("partition").cogroup(counts.groupBy("partition"))
        return cogrouped.applyInArrow(
            _look_up_counts, "chunk long, partition int, counts array<long>"
        )

    def score_group(chunk: pa.Table, chunk_counts: pa.Table) -> pa.Table:
        counts, _ = flatten(chunk_counts.sort_by("partition")["counts"])
        return _score_chunk(
            _deserialize_chunk(chunk["documents"][0]),
            counts,
            order,
            n_corpus_words,
            leave_out,
        )

    joined_counts = _process_in_passes(chunks, order, partitions, passes, join_counts)
    return (
        chunks.groupBy("chunk")
        .cogroup(joined_counts.groupBy("chunk"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )


def _build_chunks(documents: DataFrame) -> DataFrame:
    """Materialize a table with one compressed Arrow batch of documents per row."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in limit_batch_bytes(batches, _CHUNK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            _, n_words = hash_words(batch["text"])
            row = {
                "documents": [sink.getvalue().to_pybytes()],
                "n_words": [int(n_words.sum())],
            }
            yield pa.record_batch(row)

    chunks = select_texts(documents).mapInArrow(
        serialize_batches, "documents binary, n_words long"
    )
    return materialize(
        chunks.withColumn("chunk", monotonically_increasing_id()), "ngram-chunks"
    )


def _deserialize_chunk(chunk: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(chunk.as_py(), options=options).read_next_batch()


def _estimate_model_size(chunks: DataFrame, order: int, passes: int) -> tuple[int, int]:
    """Return the number of partitions needed for the chunks' n-grams, and the total word count."""
    n_words = chunks.agg(F.sum("n_words")).first()[0] or 0
    min_partitions = 2 * passes * get_shuffle_partitions(chunks.sparkSession)
    return (
        max(math.ceil(order * n_words / _NGRAMS_PER_PARTITION), min_partitions),
        n_words,
    )


def _aggregate_ngram_counts(exploded: DataFrame, min_count: int) -> DataFrame:
    """Aggregate exploded n-grams into a count table, dropping those below `min_count`."""

    def sum_counts(blocks: pa.Table) -> pa.Table:
        grams = flatten(blocks["grams"])[0].view(np.uint64)
        sort_idx = np.argsort(grams)
        run_starts = run_offsets(grams[sort_idx])[:-1]
        counts = np.add.reduceat(
            flatten(blocks["counts"])[0][sort_idx], run_starts, dtype=np.int64
        )
        frequent_idx = np.flatnonzero(counts >= min_count)
        return pa.table(
            {
                "partition": blocks["partition"][:1],
                "grams": to_list_array(
                    grams[sort_idx[run_starts[frequent_idx]]], [0, len(frequent_idx)]
                ),
                "counts": to_list_array(counts[frequent_idx], [0, len(frequent_idx)]),
            }
        )

    schema = "partition int, grams array<long>, counts array<long>"
    return exploded.groupBy("partition").applyInArrow(sum_counts, schema)


def _process_in_passes(
    chunks: DataFrame,
    order: int,
    partitions: int,
    passes: int,
    transform: Callable[[DataFrame, range], DataFrame],
) -> DataFrame:
    """Apply `transform` to each partition range's n-grams and union the materialized results."""
    bounds = [partitions * pass_idx // passes for pass_idx in range(passes + 1)]
    with eager_shuffle_cleanup(chunks.sparkSession):
        results = [
            materialize(
                transform(
                    _explode_ngrams(chunks, order, partitions, partition_range),
                    partition_range,
                ),
                "ngrams",
            )
            for partition_range in map(range, bounds, bounds[1:])
        ]
    return reduce(DataFrame.unionByName, results)


def _explode_ngrams(
    chunks: DataFrame, order: int, partitions: int, partition_range: range
) -> DataFrame:
    """Emit the distinct `grams` and their `counts` per chunk and partition in `partition_range`."""
    partition_width = -(-(2**64) // partitions)
    min_hash = partition_range.start * partition_width
    max_hash = partition_range.stop * partition_width - 1

    def get_partition_ids(grams: np.ndarray) -> np.ndarray:
        return (grams // np.uint64(partition_width)).astype(np.int32)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, documents in zip(batch["chunk"], batch["documents"]):
                word_hashes, n_words = hash_words(_deserialize_chunk(documents)["text"])
                positions = positions_within_runs(n_words)
                grams_in_range = [
                    grams.compress(
                        (positions >= context_len)
                        & (grams >= min_hash)
                        & (grams <= max_hash)
                    )
                    for context_len, grams in enumerate(hash_ngrams(word_hashes, order))
                ]
                grams, counts = np.unique(
                    np.concatenate(grams_in_range), return_counts=True
                )
                block_offsets = run_offsets(get_partition_ids(grams))
                yield pa.record_batch(
                    {
                        "chunk": pa.repeat(chunk_id, len(block_offsets) - 1),
                        "partition": get_partition_ids(grams[block_offsets[:-1]]),
                        "grams": to_list_array(grams, block_offsets),
                        "counts": to_list_array(counts.astype(np.int32), block_offsets),
                    }
                )

    schema = "chunk long, partition int, grams array<long>, counts array<int>"
    return chunks.mapInArrow(explode, schema)


def _look_up_counts(blocks: pa.Table, stored: pa.Table) -> pa.Table:
    """Left-join one partition's n-grams to the stored counts, preserving order; 0 if unmatched."""
    query_grams, lengths = flatten(blocks["grams"])
    counts = np.zeros(len(query_grams), np.int64)
    stored_grams, _ = flatten(stored["grams"])
    if len(stored_grams):
        idx = np.searchsorted(
            stored_grams.view(np.uint64)[:-1], query_grams.view(np.uint64)
        )
        counts = np.where(
            stored_grams[idx] == query_grams, flatten(stored["counts"])[0][idx], 0
        )
    block_counts = to_list_array(counts, lengths_to_offsets(lengths))
    return blocks.select(["chunk", "partition"]).append_column("counts", block_counts)


def _score_chunk(
    documents: pa.RecordBatch,
    counts: np.ndarray,
    order: int,
    n_corpus_words: int,
    leave_out: bool,
) -> pa.Table:
    """Score a chunk, given the model's `counts` for its distinct n-grams in ascending hash order."""
    word_hashes, n_words = hash_words(documents["text"])
    positions = positions_within_runs(n_words)
    doc_idx = np.repeat(np.arange(len(n_words)), n_words)
    grams_by_order = [
        np.unique(grams[positions >= context_len], return_inverse=True)
        for context_len, grams in enumerate(hash_ngrams(word_hashes, order))
    ]
    query_grams = np.sort(
        np.concatenate([unique_grams for unique_grams, _ in grams_by_order])
    )
    query_grams = query_grams[run_offsets(query_grams)[:-1]]

    context_counts = np.maximum(n_corpus_words - leave_out * n_words, 1)[doc_idx]
    frequency = 1 / context_counts
    matched_order = np.zeros(len(word_hashes), np.int64)
    for context_len, (unique_grams, inverse_idx) in enumerate(grams_by_order):
        has_context = positions >= context_len
        gram_counts = np.zeros(len(word_hashes), np.int64)
        gram_counts[has_context] = counts[np.searchsorted(query_grams, unique_grams)][
            inverse_idx
        ]
        if leave_out:
            gram_counts[has_context] -= _counts_within_documents(
                inverse_idx, doc_idx[has_context]
            )
        is_known = (gram_counts > 0) & (context_counts > 0)
        frequency[is_known], matched_order[is_known] = (
            gram_counts[is_known] / context_counts[is_known],
            context_len + 1,
        )
        context_counts = np.roll(gram_counts, 1)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, values, len(n_words)).astype(np.float64)

    backoffs = np.minimum(positions + 1, order) - matched_order
    log10_score = sum_by_document(
        np.log10(frequency) + backoffs * math.log10(BACKOFF_FACTOR)
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": n_words,
            "log10_score": log10_score,
            "perplexity": pa.array(
                10 ** (-log10_score / np.maximum(n_words, 1)), mask=n_words == 0
            ),
            "n_backed_off": sum_by_document(backoffs > 0).astype(np.int64),
            "n_unknown": sum_by_document(matched_order == 0).astype(np.int64),
        }
    )


def _counts_within_documents(grams: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Return the within-document count for each n-gram occurrence. `grams` holds zero-based ids."""
    repeated_idx = np.flatnonzero((np.bincount(grams) > 1)[grams])
    sorted_keys = np.sort(grams[repeated_idx] << 32 | repeated_idx)
    positions = sorted_keys & 0xFFFFFFFF
    run_lengths = np.diff(run_offsets(sorted_keys - positions + doc_idx[positions]))
    counts = np.ones(len(grams), np.int64)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts
