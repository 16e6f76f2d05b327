"""Strict, field-level JSON parsing that never raises on malformed input.

`from_json` alone is too permissive for telemetry. It ignores content after the first value, accepts
some invalid syntax, rewrites numbers (version 7.10 becomes 7.1), and returns the same text for an
object and for a string containing that object. The functions here address these gaps.

They take the name of a string column. Expressions are generated as SQL, because building their
hundreds of nodes through individual Column API calls would take longer than decoding a small batch.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, MapType, StructType

from questlens.schemas import TEXT, build_schema

_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'flaw')"
)

# Prefix added to keys and scalars before parsing to distinguish them from other values.
_TAG = "s"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)'
_NUMBER_TOKEN = (
    r"(?<![\d.])(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)

# To restore nested values, the string "x" is tagged as "sx|" and the number 1.50 as "s|1.50".
_TAGGED_NUMBER = rf'"{_TAG}\|([-+.\deE]++)"'
_TAGGED_STRING = rf'("){_TAG}((?:[^"\\|]++|\\.|\|(?!"))*+)\|"'

# An ASCII word either appears literally or has a character encoded with this escape prefix.
_ASCII_ESCAPE = r"\u00"

# `from_json` rewrites a number as either a Java double literal or one of three extreme values.
_JAVA_DOUBLE = r"\A-?\d++\.\d++(E-?\d++)?\z"
_REWRITTEN_EXTREMES = """'0', '"Infinity"', '"-Infinity"'"""
_NESTED_REWRITE_PATTERN = r"\d\.\d|Infinity|[:,\[]0"

# Maps a tagged value's first character to its JSON type. Any other character indicates a number.
_TYPE_BY_INITIAL = {
    _TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_object_sql(json_expr: str, data_type: DataType) -> str:
    """Build SQL that parses exactly one well-formed JSON object as `data_type`, or returns null.

    The input is wrapped as a map value between two sentinel keys set to its own hash. It cannot
    forge those keys, so it cannot close the map early or inject entries. The parser continues after
    an error within a field, whether a type mismatch or invalid syntax. Only in that case is the
    input reparsed with an empty schema, which fails only on invalid syntax.
    """
    wrapped_json = f"""concat('{{"sealed":{{"', seal, '":', {json_expr}, ',"', seal, '":null}}}}')"""

    def parse_as(value_type: DataType) -> str:
        wrapper_schema = build_schema(
            sealed=MapType(TEXT, value_type), flaw=TEXT
        ).simpleString()
        return f"from_json({wrapped_json}, '{wrapper_schema}', {_OPTIONS})"

    def is_valid(name: str) -> str:
        return f"{name}.flaw IS NULL AND map_keys({name}.sealed) = array(seal, seal)"

    is_object = f"{is_valid('read')} OR {_let_sql('bare', parse_as(build_schema()), is_valid('bare'))}"
    validated = f"if({is_object}, get(map_values(read.sealed), 0), NULL)"
    return _let_sql(
        "seal",
        f"string(xxhash64({json_expr}))",
        _let_sql("read", parse_as(data_type), validated),
    )


def _parse_tagged_sql(
    json_col: str, keys: Sequence[str], tag_template: str, untag: Callable[[str], str]
) -> str:
    """Build SQL that extracts a struct of `keys`, tagging strings and numbers by `tag_template`."""
    tagged = f"""regexp_replace({json_col}, r'{_STRING_TOKEN}|{_NUMBER_TOKEN}', '"{tag_template}"')"""
    tagged_keys = {
        key: tag_template.replace("$1", key).replace("$2", "") for key in keys
    }
    parsed = _parse_object_sql(
        tagged, build_schema(**{f"`{name}`": TEXT for name in tagged_keys.values()})
    )
    fields = ", ".join(
        f"{untag(f'tagged.`{name}`')} AS {key}" for key, name in tagged_keys.items()
    )
    return _let_sql("tagged", parsed, f"struct({fields})")


def _extract_scalars_sql(json_col: str, keys: Sequence[str]) -> str:
    def untag(value: str) -> str:
        return (
            f"CASE WHEN startswith({value}, '{_TAG}') THEN substr({value}, 2)"
            f" WHEN {value} IN ('true', 'false') THEN {value} END"
        )

    return _parse_tagged_sql(json_col, keys, f"{_TAG}$1$2", untag)


def _extract_raw_numbers_sql(json_col: str, keys: Sequence[str]) -> str:
    """Build SQL for a struct of the keys' numbers, objects and arrays, keeping numbers verbatim."""

    def untag(value: str) -> str:
        nested = (
            f"regexp_replace({value}, r'{_TAGGED_NUMBER}|{_TAGGED_STRING}', '$1$2$3$2')"
        )
        return (
            f"CASE WHEN NOT startswith({value}, '{_TAG}') THEN {nested}"
            f" WHEN NOT endswith({value}, '|') THEN substr({value}, 3) END"
        )

    return _parse_tagged_sql(json_col, keys, f"{_TAG}$1|$2", untag)


def _may_be_rewritten_sql(json_col: str, key: str, value: str) -> str:
    """Build SQL testing if a key's value may contain a rewritten number, cheapest checks first."""
    is_double = f"contains({value}, '.') AND {value} RLIKE r'{_JAVA_DOUBLE}'"
    scalar_match = f"{value} IN ({_REWRITTEN_EXTREMES}) OR {is_double}"
    is_nested = f"{value} >= '{{' OR {value} < '^' AND {value} >= '['"
    nested_match = f"({is_nested}) AND {value} RLIKE r'{_NESTED_REWRITE_PATTERN}'"
    is_unquoted = rf"""{json_col} RLIKE r'"{key}"\s*+:\s*+[-\d{{\[]'"""
    may_have_escaped_key = rf"{json_col} RLIKE r'\{_ASCII_ESCAPE}[3-7]'"
    return f"if(if({value} < ':', {scalar_match}, {nested_match}), {is_unquoted} OR {may_have_escaped_key}, false)"


def may_contain(json_col: str, word: str) -> Column:
    """Return false only if the JSON cannot contain `word`; a prefilter far cheaper than parsing."""
    if not re.fullmatch(r"\w+", word, re.ASCII):
        return lit(True)
    return col(json_col).contains(word) | col(json_col).contains(_ASCII_ESCAPE)


def extract_scalars(json_col: str, keys: Sequence[str]) -> Column:
    """Extract top-level scalars from a JSON object into a struct of strings.

    Each field is a string's content, or a number or boolean kept verbatim. It is null if the key is
    missing, if its value is null, an object or an array, or if `json_col` is not a JSON object.
    """
    return expr(_extract_scalars_sql(json_col, keys))


def parse_object(json_col: str, schema: StructType) -> Column:
    """Parse `json_col` with `schema`; return null unless it is exactly one well-formed JSON object.

    Integer fields require an in-range JSON integer. String fields receive a string's content or the
    JSON text of any other value. A missing or mismatched field is null without affecting the rest.
    Only the rare rows with an unquoted decimal in a string field are reparsed, to keep it verbatim.
    """
    parsed = _parse_object_sql(json_col, schema)
    string_fields = [field.name for field in schema if field.dataType == TEXT]
    if not string_fields:
        return expr(parsed)
    fields = ", ".join(
        (
            f"coalesce(written.{name}, parsed.{name}) AS {name}"
            if name in string_fields
            else f"parsed.{name}"
        )
        for name in schema.names
    )
    reparsed = _let_sql(
        "written",
        _extract_raw_numbers_sql(json_col, string_fields),
        f"struct({fields})",
    )
    needs_reparse = " OR ".join(
        _may_be_rewritten_sql(json_col, name, f"parsed.{name}")
        for name in string_fields
    )
    return expr(_let_sql("parsed", parsed, f"if({needs_reparse}, {reparsed}, parsed)"))


def object_shape(json_col: str, label_key: str) -> Column:
    """Summarize a JSON object's structure as a low-cardinality struct; null for other input.

    `keys` and `initials` feed `key_types`. `label` is the value of `label_key` if it is a string.
    """
    tagged = f"""regexp_replace({json_col}, r'{_STRING_TOKEN}', '"{_TAG}$1"')"""
    label = f"get(contents, int(array_position(keys, '{_TAG}{label_key}')) - 1)"
    shape = (
        "struct(keys, transform(contents, content -> substr(content, 1, 1)) AS initials,"
        f" if(startswith({label}, '{_TAG}'), substr({label}, 2), NULL) AS label)"
    )
    # Reverse the entries so that lookups find the last value of a duplicate key first.
    shape = _let_sql("contents", "reverse(map_values(entries))", shape)
    shape = _let_sql("keys", "reverse(map_keys(entries))", shape)
    entries = _parse_object_sql(tagged, MapType(TEXT, TEXT))
    return expr(_let_sql("entries", entries, f"if(entries IS NULL, NULL, {shape})"))


def key_types(shape: Column) -> Column:
    """Return an array of (key, json_type) for a shape, keeping the last of any duplicate keys."""
    keys, initials = shape["keys"], shape["initials"]
    type_by_initial = create_map(
        *[lit(item) for pair in _TYPE_BY_INITIAL.items() for item in pair]
    )

    def build_entry(key: Column, i: Column) -> Column:
        json_type = when(initials[i].isNull(), "null").otherwise(
            coalesce(type_by_initial[initials[i]], lit("number"))
        )
        entry = struct(substr(key, lit(2)).alias("key"), json_type.alias("json_type"))
        return when(array_position(keys, key) == i + 1, entry)

    return array_compact(transform(keys, build_entry))
