"""Batch encoding with the tokenizers library, deduplicating words so each is encoded only once."""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from questlens.llm.batches import (
    to_list_array,
    flatten_text_bytes,
    encode_by_word,
    balanced_slices,
    flatten,
    lengths_to_offsets,
)

_MAX_BATCH_BYTES = 200_000
_WORDS_PER_RUN = 64
_PUNCTUATION = b",.;:!?"


class BatchTokenizer:
    """Produces the same ids as `Tokenizer`, without special tokens, padding or truncation.

    Texts are pre-split into words only for byte-level tokenizers that split at the same boundaries.
    """

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(tokenizer_json)
        vocabulary = self._library.get_vocab()
        self.greatest_id = max(vocabulary.values())
        self._by_word = _supports_presplitting(config)
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.greatest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._by_word:
            return encode_by_word(texts, _find_safe_split_offsets, self._encode_words)
        return self._encode_spans(*flatten_text_bytes(texts))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating them at safe split points to amortize per-call overhead."""
        data, offsets = flatten_text_bytes(words)
        is_run_start = ~np.isin(offsets, _find_safe_split_offsets(data))
        is_run_start[::_WORDS_PER_RUN] = True
        ids, _ = flatten(self._encode_spans(data, offsets[is_run_start]))
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_spans(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for rows in balanced_slices(np.diff(offsets), _MAX_BATCH_BYTES):
            bounds = offsets[rows.start : rows.stop + 1].tolist()
            spans = [str(data[start:end], "utf-8") for start, end in pairwise(bounds)]
            encodings = self._library.encode_batch_fast(spans, add_special_tokens=False)
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)


def _find_safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Return a subset of the offsets where the byte-level regex splits regardless of context.

    These are before a space that follows a visible character, between an ASCII letter and common
    punctuation, and before an ASCII letter that follows a visible character and a newline.
    """

    def follows_visible_char(positions: np.ndarray) -> np.ndarray:
        """Check whether the previous character is visible ASCII or in U+00C0 to U+07FF."""
        last = data[positions - 1]
        lead = data[positions - 2]
        return (last > 0x20) & (last < 0x7F) | (lead >= 0xC3) & (lead <= 0xDF)

    def is_letter(positions: np.ndarray) -> np.ndarray:
        lowercased = data[positions] | 0x20
        return (lowercased >= ord("a")) & (lowercased <= ord("z"))

    candidates = np.flatnonzero(data[2:-1] <= max(_PUNCTUATION)) + 2
    chars = data[candidates]
    spaces = candidates[chars == ord(" ")]
    newlines = candidates[chars == ord("\n")]
    punctuation = candidates[np.isin(chars, list(_PUNCTUATION))]
    return np.concatenate(
        [
            spaces[follows_visible_char(spaces)],
            punctuation[is_letter(punctuation - 1)],
            newlines[follows_visible_char(newlines) & is_letter(newlines + 1)] + 1,
        ]
    )


def _supports_presplitting(config: dict) -> bool:
    """Check that a tokenizer covers all bytes, uses the default regex and has no extra rules."""

    def is_split_safe(token: dict) -> bool:
        uses_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not uses_context and set(token["content"].encode()).isdisjoint(
            b" \n" + _PUNCTUATION
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(map(is_split_safe, config["added_tokens"]))
    )
