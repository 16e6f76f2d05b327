"""Format-preserving pseudonymization of personally identifiable information (PII).

A value that matches a known PII pattern and passes that type's validation is mapped, by a keyed
permutation, to another valid value of the same type. Equal values get equal pseudonyms across
documents regardless of punctuation, with no lookup table and no shuffle. The mapping is reversible
with the key.
"""

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    try_to_date,
    when,
)

from questlens.functions.binding import let
from questlens.llm.feistel import FeistelCipher, interleave

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Date formats and their regexes. An ambiguous date is parsed with the first matching format.
_DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "MMMM d, yyyy": _MONTH + r" [1-9]\d?, \d{4}",
    "d MMMM yyyy": r"[1-9]\d? " + _MONTH + r" \d{4}",
}
# The years 1900 to 2099 have 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)

_SECRET_LABEL_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_key)["']? ?[=:] ?["']?"""
)
_HEX_PRESERVING_ALPHABETS = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
)


def _permute_between(
    value: Column, prefix_pattern: str, suffix_pattern: str, permute: Callable
) -> Column:
    """Permute `value`, preserving the prefix and suffix that match the given patterns."""
    prefix, middle, suffix = (
        regexp_extract(value, f"^({prefix_pattern})(.*?)({suffix_pattern})$", group)
        for group in (1, 2, 3)
    )
    return concat(prefix, let(middle, permute), suffix)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    return _permute_between(value, "", r"\.[A-Za-z]+", cipher.permute_text)


def _pseudonymize_credential(value: Column, cipher: FeistelCipher) -> Column:
    prefix_pattern = f"AKIA|ASIA|{_SECRET_LABEL_PATTERN}"
    return _permute_between(
        value,
        prefix_pattern,
        "",
        lambda text: cipher.permute_text(text, _HEX_PRESERVING_ALPHABETS),
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    country_code_pattern = r"\+[17]|\+\d\d|1(?=(?:\D*\d){10})|"
    return _permute_between(value, country_code_pattern, "", cipher.permute_text)


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of `number` with the Luhn check digit of the preceding digits."""
    payload = left(number, length(number) - 1)
    digits = reverse(regexp_extract_all(payload, lit(r"\d"), 0)).cast("array<int>")
    weighted = transform(
        digits,
        lambda d, index: when(index % 2 == 1, d)
        .when(d < 5, 2 * d)
        .otherwise(2 * d - 9),
    )
    check_digit = pmod(
        aggregate(weighted, lit(0), lambda acc, digit: acc - digit), lit(10)
    )
    return concat(payload, check_digit.cast("string"))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    permuted = _permute_between(value, r"\d", r"\d", cipher.permute_text)
    return when(_with_luhn_digit(value) == value, let(permuted, _with_luhn_digit))


def _with_iban_check_digits(account: Column) -> Column:
    """Return `account` with its two ISO 7064 check digits recomputed."""
    country = left(account, lit(2))
    bban = substr(account, lit(5))
    symbols = regexp_extract_all(concat(bban, country, lit("00")), lit(r"\w"), 0)
    remainder = aggregate(
        transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int")),
        lit(0),
        lambda acc, value: (acc * when(value < 10, 10).otherwise(100) + value) % 97,
    )
    return concat(country, format_string("%02d", 98 - remainder), bban)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    permuted = _permute_between(value, r"\w{4}", "", cipher.permute_text)
    return when(
        _with_iban_check_digits(value) == value, let(permuted, _with_iban_check_digits)
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a valid SSN: area 1 to 899 excluding 666, with a nonzero group and serial."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return when(is_valid, let(cipher.permute(ranks, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    octets = split(value, r"\.").cast("array<int>")
    permuted = cipher.permute(octets, lit([256] * 4)).cast("array<string>")
    return when(array_max(octets) < 256, array_join(permuted, "."))


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    first_day, (n_blocks, block_days) = lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def parse_date(date_format: str, pattern: str) -> Column:
        day_offset = datediff(try_to_date(value, date_format), first_day)
        is_valid = value.rlike(f"^{pattern}$") & day_offset.between(
            0, n_blocks * block_days - 1
        )
        return when(
            is_valid, struct(day_offset.alias("day"), lit(date_format).alias("layout"))
        )

    def permute_date(parsed: Column) -> Column:
        digits = array(floor(parsed.day / block_days), parsed.day % block_days)
        permuted = cipher.permute(digits, lit([n_blocks, block_days]))
        day_offset = let(
            permuted, lambda new_digits: new_digits[0] * block_days + new_digits[1]
        )
        formatted = call_function(
            "date_format", date_add(first_day, day_offset), parsed.layout
        )
        return when(parsed.isNotNull(), formatted)

    return let(
        coalesce(*(parse_date(*layout) for layout in _DATE_LAYOUTS.items())),
        permute_date,
    )


class _PiiType(NamedTuple):
    """A PII type's regex (`shape`) and `pseudonym` function, which returns null if invalid."""

    shape: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


_PII_TYPES = {
    "email": _PiiType(
        r"[\p{L}\d][\p{L}\w.%+-]{0,63}+@(?:[A-Za-z\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "credential": _PiiType(
        r"(?:AKIA|ASIA)[A-Z\d]{16}|"
        + _SECRET_LABEL_PATTERN
        + r"(?=[\w/+-]{0,255}\d)[\w/+-]{8,256}+",
        _pseudonymize_credential,
    ),
    "iban": _PiiType(
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?", _pseudonymize_iban
    ),
    "card": _PiiType(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}", _pseudonymize_card
    ),
    "ssn": _PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ip": _PiiType(r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    "date": _PiiType(
        "|".join(dict.fromkeys(_DATE_LAYOUTS.values())), _pseudonymize_date
    ),
    "phone": _PiiType(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
        r"|\+[1-9](?:[ ()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
}

_ANY_PII_PATTERN = "|".join(pii_type.shape for pii_type in _PII_TYPES.values())
_CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z\d])(?:{_ANY_PII_PATTERN})(?!(?!T\d\d:)[A-Za-z\d]|\.\d)"
)
# Every PII match contains a digit or '@', and checking for those is much cheaper.
_PREFILTER_PATTERN = r"[\d@]"


def pseudonymize(documents: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Replace the PII in `text` with pseudonyms, and count the replacements in `n_pseudonyms`.

    Supports card numbers (Luhn), IBANs (mod 97), US social security numbers, IPv4 addresses,
    dates from 1900 to 2099, phone numbers, email addresses and labelled credentials. A card's
    first digit, country codes, top-level domains and non-ASCII letters are preserved. Values that
    fail validation are left unchanged. `inverse` restores the originals, except for dd/MM/yyyy
    dates whose pseudonym also parses as MM/dd/yyyy, and for leading zeros in IP addresses.

    The query plan contains subkeys, so plans and event logs are as sensitive as the key itself.

    Null text stays null with a count of 0, and long texts are not truncated. When matches overlap,
    the leftmost is used. Rows are processed independently, and empty input returns an empty
    DataFrame. Other columns pass through, except that `n_pseudonyms` is overwritten.
    """
    result = col("n_pseudonyms")
    with_result = documents.withColumn(
        "n_pseudonyms", pseudonymize_column(col("text"), key, inverse)
    )
    return with_result.withColumns(
        {"text": result["text"], "n_pseudonyms": result["count"]}
    )


def pseudonymize_column(text: Column, key: str, inverse: bool = False) -> Column:
    """Pseudonymize a column, returning a struct of the new `text` and the replacement `count`."""

    def pseudonymize_match(value: Column) -> Column:
        by_type = [
            when(
                value.rlike(f"^(?:{pattern})$"),
                replace(value, FeistelCipher(key, name, inverse)),
            )
            for name, (pattern, replace) in _PII_TYPES.items()
        ]
        return struct(value.alias("old"), coalesce(*by_type).alias("new"))

    def build_result(new_text: Column, count: Column) -> Column:
        return struct(new_text.alias("text"), count.cast("long").alias("count"))

    def replace_matches(matches: Column) -> Column:
        replacements = transform(matches, lambda match: coalesce(match.new, match.old))
        n_replaced = size(array_compact(matches.new))
        return build_result(
            interleave(split(text, _CANDIDATE_PATTERN), replacements), n_replaced
        )

    matches = transform(
        regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0), pseudonymize_match
    )
    return when(
        text.rlike(_PREFILTER_PATTERN), let(matches, replace_matches)
    ).otherwise(build_result(text, lit(0)))
