"""Array helpers for tasks that work on Arrow batches of texts."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices of roughly equal total size.

    A slice may exceed `limit`, but by less than the size of its last item.
    """
    offsets = lengths_to_offsets(sizes)
    n_slices = offsets[-1] // limit + 1
    bounds = run_offsets(offsets[:-1] // (offsets[-1] // n_slices + 1))
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds at most roughly `max_bytes` of `text`.

    Unused memory is released after each batch, as Arrow's allocator would otherwise retain it.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for rows in balanced_slices(sizes, max_bytes):
            yield batch[rows]
            pa.default_memory_pool().release_unused()


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed))


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word and the word count of each text.

    Texts are split on ASCII whitespace, and only A-Z are lowercased.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    data, offsets = flatten_text_bytes(words.flatten())
    sizes = np.diff(offsets)
    n_words = np.diff(lengths_to_offsets(sizes > 0)[words.offsets.to_numpy()])
    starts = offsets[:-1][sizes > 0]
    sizes = sizes[sizes > 0]

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash each chunk of up to eight bytes with the number of bytes `remaining` in its word."""
        unused_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return mix64(
            (uint64_view[starts] << unused_bits)
            + remaining.view(np.uint64) * _GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    chunk_offsets = 8 * (positions_within_runs(extra_chunks) + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(starts[word_idx] + chunk_offsets, sizes[word_idx] - chunk_offsets),
    )
    return hashes, n_words


def hash_ngrams(word_hashes: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each word, for n from 1 to `order`.

    Hashes at the first n - 1 words of a text cross its boundary and are invalid.
    """
    ngram_hashes = word_hashes
    yield ngram_hashes
    for _ in range(1, order):
        ngram_hashes = mix64(np.roll(ngram_hashes, 1) * _GOLDEN_RATIO_64 + word_hashes)
        yield ngram_hashes


def encode_by_word(
    texts: pa.Array,
    find_split_offsets: Callable[[np.ndarray], np.ndarray],
    encode: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct word in the batch only once.

    `find_split_offsets` returns the byte offsets that no token can span.
    """
    data, offsets = flatten_text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_split_offsets(data)] = is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    if len(bounds) == 1:
        return to_list_array(np.empty(0, np.int32), offsets)
    buffers = pa.py_buffer(bounds), pa.py_buffer(data)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *buffers
    ).dictionary_encode()
    encoded = encode(words.dictionary).take(words.indices)
    text_offsets = encoded.offsets.take(np.searchsorted(bounds, offsets))
    return pa.ListArray.from_arrays(text_offsets, encoded.values)
