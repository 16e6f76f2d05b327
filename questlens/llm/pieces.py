"""SentencePiece encoding via suffix-array matching, and the corresponding decoding.

The distinct words of a batch are concatenated and indexed by a suffix array. A binary search finds
each piece's occurrences, which form the edges of a lattice. The edges are sorted by position and
relaxed across all words at once: by score (Viterbi) for a unigram model, and by the merge rule for
a BPE model. The sentencepiece library is only used to read the model file and normalize the text.

User-defined symbols take no precedence over the model's other pieces.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from questlens.llm.batches import (
    to_list_array,
    limit_batch_bytes,
    flatten_text_bytes,
    encode_by_word,
    balanced_slices,
    flatten,
    lengths_to_offsets,
    positions_within_runs,
    run_offsets,
)
from questlens.llm.corpus import select_texts
from questlens.llm.piece_model import PieceModel
from questlens.llm.suffix_array import find_occurrences

_SPACE_MARK = "▁"
_BATCH_BYTES = 2_500_000
_INDEXED_CHARS = 100_000
_MAX_BATCH_IDS = 100_000


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each row into `ids`, `n_tokens` and `round_trip` (whether decoding is lossless).

    Out-of-vocabulary characters use byte fallback, or the unknown piece if the model has no byte
    pieces. Null or empty text yields no ids, and long texts are not truncated. SentencePiece treats
    '▁' as a space, so text containing it does not round-trip. Unigram score ties go to the path
    with the longest last piece. Rows are processed independently, including duplicates and rows
    with a null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    codec = _load_codec(Path(model_file).read_bytes())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize = SentencePieceProcessor(model_proto=codec.model_proto).normalize
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            texts = batch["text"]
            ids = codec.encode(
                pa.array((normalize(text.as_py()) for text in texts), texts.type)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                    "round_trip": pc.equal(codec.decode(ids), texts),
                }
            )

    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return select_texts(documents).mapInArrow(encode_batches, schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and `text`.

    A null or empty array decodes to ''. Control pieces are dropped, null and out-of-range ids
    decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = _load_codec(Path(model_file).read_bytes())

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded.select("doc_id", decode(coalesce("ids", array())).alias("text"))


def find_best_segmentation(
    model: PieceModel, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Segment concatenated, zero-terminated words and return each piece's start offset and id."""
    starts, pattern_indices = find_occurrences(symbols, model.patterns)
    unknown_positions = np.flatnonzero(~model.is_piece[symbols])
    starts = np.concatenate([starts, unknown_positions])
    unknown_ids = np.full(len(unknown_positions), model.unknown, np.int32)
    piece_ids = np.concatenate([model.pattern_ids[pattern_indices], unknown_ids])
    ends = starts + model.lengths[piece_ids]

    # Positions that no edge crosses delimit independent segments, which are relaxed together.
    n_opened, n_closed = (
        np.bincount(pos, minlength=len(symbols) + 1) for pos in (starts + 1, ends)
    )
    is_boundary = np.cumsum(n_opened - n_closed) == 0
    position_depths = positions_within_runs(np.diff(np.flatnonzero(is_boundary)))
    depths = position_depths.astype(np.min_scalar_type(position_depths.max()))[ends - 1]
    order = np.argsort(depths, kind="stable")

    last_piece = np.full(len(is_boundary), -1, np.int32)
    best_scores = np.full(len(is_boundary), -np.inf)
    for run_start, run_end in pairwise(run_offsets(depths[order]).tolist()):
        edges = order[run_start:run_end]
        start = starts[edges]
        end = ends[edges]
        piece_id = piece_ids[edges]
        if model.merge_rule:
            selected = is_boundary[start]
            inner = np.flatnonzero(~selected)
            selected[inner] = model.merge_rule.allows(
                last_piece[start[inner]], piece_id[inner]
            )
            selected = np.flatnonzero(selected)
        else:
            path_scores = (
                np.where(is_boundary[start], 0, best_scores[start])
                + model.scores[piece_id]
            )
            ranking = np.lexsort((start, -path_scores, end))
            selected = ranking[run_offsets(end[ranking])[:-1]]
            best_scores[end[selected]] = path_scores[selected]
        last_piece[end[selected]] = piece_id[selected]

    on_path = np.zeros(len(is_boundary), bool)
    positions = np.flatnonzero(is_boundary & (last_piece >= 0))
    while len(positions):
        on_path[positions] = True
        positions = positions - model.lengths[last_piece[positions]]
        positions = positions[~is_boundary[positions]]
    return (
        np.flatnonzero(on_path) - model.lengths[last_piece[on_path]],
        last_piece[on_path],
    )


class _Codec:
    """Batch encoder and decoder. Uses about 300 bytes per vocabulary piece."""

    def __init__(self, model_proto: bytes):
        self.model_proto = model_proto
        processor = SentencePieceProcessor(model_proto=model_proto)
        normal_ids, byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            text = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(text[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(text.replace(_SPACE_MARK, " ").encode())
                normal_ids[text] = piece_id
        scores = [processor.get_score(piece_id) for piece_id in range(len(surfaces))]
        self._model = PieceModel(
            normal_ids, scores, processor.unk_id(), _is_unigram(processor)
        )
        self._byte_ids = np.array(
            [byte_ids[byte] for byte in sorted(byte_ids)], np.int32
        )
        spans_words = (_SPACE_MARK in text.lstrip(_SPACE_MARK) for text in normal_ids)
        self._splits_at_spaces = not any(spans_words)

        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._has_added_space = np.zeros(len(surfaces), bool)
        if processor.normalize("a").startswith(_SPACE_MARK):
            prefixed_ids = [
                piece_id
                for text, piece_id in normal_ids.items()
                if text.startswith(_SPACE_MARK)
            ]
            self._has_added_space[prefixed_ids] = True

    def encode(self, normalized: pa.Array) -> pa.ListArray:
        """Encode each normalized text as a list of piece ids."""
        return encode_by_word(normalized, self._word_starts, self._encode_words)

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        texts, unknown_id = [], self._model.unknown
        for rows in balanced_slices(
            pc.list_value_length(encoded).to_numpy(), _MAX_BATCH_IDS
        ):
            ids, lengths = flatten(encoded[rows])
            ids = np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, unknown_id
            ).astype(np.int32)
            data, offsets = flatten_text_bytes(self._surfaces.take(ids))
            bounds = offsets[lengths_to_offsets(lengths)]
            first_ids = np.append(ids, unknown_id)[
                np.searchsorted(offsets, bounds, "right") - 1
            ]
            starts = bounds + self._has_added_space[first_ids]
            texts += [
                str(data[a:b], "utf-8", "replace") for a, b in zip(starts, bounds[1:])
            ]
        return pa.array(texts, pa.string())

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each run of whitespace markers."""
        first, second, third = _SPACE_MARK.encode()
        markers = np.flatnonzero(data[:-2] == first)
        markers = markers[(data[1:][markers] == second) & (data[2:][markers] == third)]
        return markers[(np.diff(markers, prepend=-4) > 3) & self._splits_at_spaces]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.utf8_length(words).to_numpy()
        chunks = balanced_slices(lengths, _INDEXED_CHARS)
        return pa.concat_arrays(
            [self._encode_slab(words[rows], lengths[rows]) for rows in chunks]
        )

    def _encode_slab(self, words: pa.Array, lengths: np.ndarray) -> pa.ListArray:
        data, word_offsets = flatten_text_bytes(words)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        symbols = np.insert(
            self._model.symbol_of.take(code_points, mode="clip"), np.cumsum(lengths), 0
        )
        starts, ids = find_best_segmentation(self._model, symbols)

        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        starts = char_offsets[lengths_to_offsets(symbols > 0)[starts]]
        is_unknown = ids == self._model.unknown
        if len(self._byte_ids):
            counts = np.where(is_unknown, np.diff(starts, append=len(data)), 1)
            starts = np.repeat(starts, counts) + positions_within_runs(counts)
            fallback_ids = self._byte_ids[data[starts]]
            ids = np.where(
                np.repeat(is_unknown, counts), fallback_ids, np.repeat(ids, counts)
            )
        else:
            is_repeated_unknown = is_unknown & np.append(False, is_unknown[:-1])
            keep_mask = ~is_repeated_unknown | np.isin(starts, word_offsets)
            starts, ids = starts[keep_mask], ids[keep_mask]
        return to_list_array(
            ids.astype(np.int32), np.searchsorted(starts, word_offsets)
        )


_load_codec = lru_cache(maxsize=2)(_Codec)


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
