"""Array-backed SentencePiece vocabulary and BPE validation of adjacent pieces."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

_NEG_INF = np.float32(-np.inf)
_PAIR_CACHE_SIZE = 1_048_573


class BpePairValidator:
    """Check whether byte-pair encoding (BPE) would leave two adjacent pieces unchanged.

    A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
    valid. Encoding therefore reduces to finding the unique lattice path of valid pairs.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores)
        shape = (self._size, max(map(len, ids)))
        # Merge history of each piece in isolation: first part, last part and next merge score.
        self._first = np.tile(np.arange(self._size, dtype=np.int32)[:, None], shape[1])
        self._last = self._first.copy()
        self._next = np.full(shape, _NEG_INF)
        self.reachable = {
            text: piece_id
            for text, piece_id in ids.items()
            if self._record_merges(text, ids, scores)
        }
        merges = {
            ids[text[:split]] * self._size + ids[text[split:]]: scores[piece_id]
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        merges[self._size**2] = _NEG_INF
        self._pairs = np.array(sorted(merges))
        self._pair_scores = np.array([merges[pair] for pair in sorted(merges)])
        self._answers = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of piece ids is valid, using a fixed-size result cache."""
        if self._answers is None:
            self._answers = np.full(_PAIR_CACHE_SIZE, -1)
        pairs = left.astype(np.int64) * self._size + right
        entries = self._answers[pairs % _PAIR_CACHE_SIZE]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            new_entries = new_pairs << 1 | self._replay(
                *np.divmod(new_pairs, self._size)
            )
            self._answers[new_pairs % _PAIR_CACHE_SIZE], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _record_merges(
        self, text: str, ids: Mapping[str, int], scores: np.ndarray
    ) -> bool:
        """Record a piece's merge history and return whether it is reachable from its characters.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        piece_id, parts = ids[text], list(text)
        if not all(part in ids for part in parts):
            return False
        for step in range(len(text) - 1):
            merge_scores = [
                scores[ids[a + b]] if a + b in ids else _NEG_INF
                for a, b in pairwise(parts)
            ]
            best_score = max(merge_scores)
            if best_score == _NEG_INF:
                return False
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            self._next[piece_id, step] = best_score
            index = merge_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return True

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both merge histories and reject pairs where a cross-boundary merge comes first."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            left_index = (left[pending], left_step)
            right_index = (right[pending], right_step)
            pairs = (
                self._last[left_index].astype(np.int64) * self._size
                + self._first[right_index]
            )
            row = np.searchsorted(self._pairs, pairs)
            boundary_score = np.where(
                self._pairs[row] == pairs, self._pair_scores[row], _NEG_INF
            )
            left_score = self._next[left_index]
            right_score = self._next[right_index]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > _NEG_INF
            )
            left_step = (left_step + (left_score >= right_score))[is_active]
            right_step = (right_step + (left_score < right_score))[is_active]
            pending = pending[is_active]
        return is_valid


class PieceModel:
    """Lookup arrays for matching a vocabulary's normal pieces, built from a text-to-id mapping.

    Characters map to compact symbol ids: 0 separates words and 1 is out of vocabulary.
    `merge_rule` is None for a unigram model, which selects the highest-scoring path instead.
    """

    def __init__(
        self, ids: Mapping[str, int], scores: np.ndarray, unknown: int, unigram: bool
    ):
        self.unknown = unknown
        self.scores = np.array(scores, np.float32)
        self.merge_rule = None if unigram else BpePairValidator(ids, self.scores)
        self.scores[unknown] = self.scores.min() - 10
        # Sort lexicographically so that consecutive searches probe the same suffixes.
        vocab = dict(sorted((ids if unigram else self.merge_rule.reachable).items()))

        symbols = {char: n for n, char in enumerate(sorted(set("".join(vocab))), 2)}
        self.symbol_of = np.ones(max(map(ord, symbols)) + 2, np.uint32)
        self.symbol_of[list(map(ord, symbols))] = list(symbols.values())
        self.is_piece = np.array([True, False, *(char in vocab for char in symbols)])

        self.pattern_ids = np.array(list(vocab.values()), np.int32)
        self.lengths = np.ones(len(scores), np.int64)
        self.lengths[self.pattern_ids] = list(map(len, vocab))
        self.patterns = np.zeros((len(vocab), self.lengths.max()), np.uint32)
        in_bounds = np.arange(self.lengths.max()) < self.lengths[self.pattern_ids, None]
        self.patterns[in_bounds] = [symbols[char] for char in "".join(vocab)]
