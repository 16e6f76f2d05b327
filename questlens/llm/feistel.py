"""A keyed permutation of mixed-radix numbers, implemented with built-in Spark functions."""

import hashlib
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    expr,
    lit,
    pmod,
    position,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from questlens.functions.binding import let

_ROUNDS = 10

DIGITS_AND_LETTERS = (string.digits, string.ascii_lowercase)


@dataclass(frozen=True, repr=False)
class FeistelCipher:
    """An alternating Feistel network. Each `domain` has its own permutation for a given `key`.

    The two halves are the digits at even and odd indices. Each round shifts every digit in one
    half, modulo its radix, by a value derived from a keyed SHA-256 digest of the other half.
    """

    key: str
    domain: str
    inverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Apply the permutation to an array of two or more digits, each less than its radix."""
        subkey = hashlib.sha256(f"{self.domain}\0{self.key}".encode()).hexdigest()
        sign = -1 if self.inverse else 1

        def apply_round(state: Column, round_num: Column) -> Column:
            fixed_half = F.filter(state, lambda _, index: (index + round_num) % 2 == 1)
            hash_input = concat(array(round_num), radices, fixed_half).cast(
                "array<string>"
            )

            def shift_half(digest: Column) -> Column:
                def shift_digit(digit: Column, index: Column) -> Column:
                    offset = pmod(xxhash64(digest, index), radices[index]).cast("int")
                    shifted = pmod(digit + sign * offset, radices[index])
                    return when((index + round_num) % 2 == 0, shifted).otherwise(digit)

                return transform(state, shift_digit)

            return let(sha2(concat_ws(",", lit(subkey), hash_input), 256), shift_half)

        first, last = (_ROUNDS, 1) if self.inverse else (1, _ROUNDS)
        rounds = sequence(lit(first), lit(last))
        return aggregate(rounds, digits.cast("array<int>"), apply_round)

    def permute_text(
        self, text: Column, alphabets: Sequence[str] = DIGITS_AND_LETTERS
    ) -> Column:
        """Apply the permutation to text, preserving each character's alphabet and case.

        Characters outside the alphabets pass through unchanged. Neither they nor letter case
        affect the permutation.
        """
        cased = list(
            dict.fromkeys([*alphabets, *(alphabet.upper() for alphabet in alphabets)])
        )
        symbols = "".join(cased)
        radix_lookup = _int_array_literal(
            [len(alphabet) for alphabet in cased for _ in alphabet]
        )
        digit_lookup = _int_array_literal(
            [digit for alphabet in cased for digit in range(len(alphabet))]
        )

        def digit_to_symbol(pos: Column, digit: Column) -> Column:
            """Return the symbol for `digit` in the alphabet that contains position `pos`."""
            return substring(lit(symbols), pos - digit_lookup[pos - 1] + digit, 1)

        def substitute(positions: Column) -> Column:
            digits = transform(positions, lambda pos: digit_lookup[pos - 1])
            radices = transform(positions, lambda pos: radix_lookup[pos - 1])
            permuted = let(
                radices, lambda bound_radices: self.permute(digits, bound_radices)
            )
            return zip_with(positions, permuted, digit_to_symbol)

        matched_chars = regexp_extract_all(text, lit(f"[{symbols}]"), 0)
        positions = transform(matched_chars, lambda char: position(char, lit(symbols)))
        return interleave(split(text, f"[{symbols}]"), let(positions, substitute))


def interleave(parts: Column, separators: Column) -> Column:
    """Rejoin the `parts` of a split string, using `separators` in place of the original ones."""
    return concat_ws(
        "", zip_with(parts, separators, lambda part, sep: concat_ws("", part, sep))
    )


def _int_array_literal(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})")
