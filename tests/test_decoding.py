"""Tests for JSON, timestamp and amount parsing against Python. Malformed inputs are synthetic."""

import json
import random
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from questlens import schemas
from questlens.functions.fingerprint import event_fingerprint
from questlens.functions.json_text import (
    key_types,
    object_shape,
    parse_object,
    extract_scalars,
)
from questlens.functions.money import parse_amount
from questlens.functions.times import floor_time, format_time, parse_time, utc_date
from tests.builders import collect_dicts, make_event, make_df

TEXT_SCHEMA = schemas.build_schema(text=schemas.TEXT)
FIELDS_SCHEMA = schemas.build_schema(a=schemas.TEXT, n=schemas.INT)


def evaluate(spark, texts, column):
    df = make_df(spark, [{"text": text} for text in texts], TEXT_SCHEMA)
    return {
        row["text"]: row["value"]
        for row in collect_dicts(df.withColumn("value", column))
    }


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_scalar(value):
    if isinstance(value, bool):
        return json.dumps(value)
    return value if isinstance(value, str) else None


def expected_int(value):
    is_integer = isinstance(value, RawJsonNumber) and re.fullmatch(r"-?\d+", value)
    return int(value) if is_integer and -(2**31) <= int(value) < 2**31 else None


def expected_json_type(value):
    type_names = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    return type_names.get(type(value), "null")


def json_object_strategy(values):
    keys = st.sampled_from(['"a"', '"a"', '"A"', '"b"', '""', '"a\\"b"'])
    whitespace = st.sampled_from(["", " ", "\n\t"])
    entry = st.tuples(
        keys, whitespace, st.just(":"), whitespace, values, whitespace
    ).map("".join)
    return st.lists(entry, max_size=4).map(
        lambda entries: "{" + ",".join(entries) + "}"
    )


JSON_SCALARS = st.one_of(
    st.text('ab s"\\{}[]:,1.\né😀', max_size=6).map(json.dumps),
    st.from_regex(
        r"-?(0|[1-9][0-9]{0,20})(\.[0-9]{1,20})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
    ),
    st.sampled_from(
        ["true", "false", "null", "7", "2147483647", "2147483648", '"7"', '"true"']
    ),
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: json_object_strategy(inner)
    | st.lists(inner, max_size=2).map(lambda v: f"[{','.join(v)}]"),
    max_leaves=4,
)


@st.composite
def payloads(draw):
    suffix = draw(json_object_strategy(JSON_VALUES))[1:]
    text = f'{{"n":{draw(JSON_VALUES)}{"" if suffix == "}" else ","}{suffix}'
    pos = draw(st.integers(0, len(text)))
    return draw(
        st.sampled_from([text, text, text, text[:pos], text[pos:], text + text[pos:]])
    )


def assert_decoding_matches_python(spark, texts):
    decoded_col = struct(
        parse_object("text", FIELDS_SCHEMA).alias("fields"),
        extract_scalars("text", ["a"])["a"].alias("scalar"),
        key_types(object_shape("text", "a")).alias("types"),
    )
    for text, actual in evaluate(spark, texts, decoded_col).items():
        expected = parse_json_object(text)
        if expected is None:
            assert actual == {"fields": None, "scalar": None, "types": None}, text
            continue
        value = expected.get("a")
        assert actual["scalar"] == expected_scalar(value), text
        assert actual["fields"]["n"] == expected_int(expected.get("n")), text
        if isinstance(value, dict | list):
            assert parse_json_object(f'{{"a":{actual["fields"]["a"]}}}') == {
                "a": value
            }, text
        else:
            assert actual["fields"]["a"] == expected_scalar(value), text
        types = sorted((entry["key"], entry["json_type"]) for entry in actual["types"])
        assert types == sorted(
            (key, expected_json_type(value)) for key, value in expected.items()
        ), text


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(payloads(), min_size=25, max_size=25))
def test_generated_json_decoding_matches_python(spark, texts):
    assert_decoding_matches_python(spark, texts)


def test_corrupted_json_decoding_matches_python(spark):
    rng = random.Random(0)
    originals = [
        '{"a":[1,2.50,{"b":"x"}],"n":7}',
        r'{"a":"x\"y\u00e9","n":[3],"z":{"a":1e5}}',
        '{"n":"7", "a": -2.490 , "b":true}',
        '{"a":{"k":null},"n":{"q":1,"q":[]}}',
    ]

    def corrupt(text):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            noise = rng.choices('"\\{}[],: \txe01.-', k=2)
            text = text[:pos] + "".join(noise[: rng.randrange(3)]) + text[pos + 1 :]
        return text

    assert_decoding_matches_python(spark, {corrupt(text) for text in originals * 2000})


def test_returns_null_unless_input_is_a_single_valid_json_object(spark):
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        '[{"a":1}]',
        "{",
        '{"a":1',
        '{"a":"x',
    ]
    invalid += [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1},null',
    ]
    invalid += [
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\\q"}',
        '{"a":"\t"}',
    ]
    injections = [
        ",null]} junk",
        ',null],"x":[1',
        "}} junk",
        ',"x":1',
        '},"sealed":{"x":{"a":2}',
    ]
    invalid += [
        prefix + suffix
        for prefix in ('{"a":1}', '{"a":1,"n":"x"}')
        for suffix in injections
    ]
    assert set(
        evaluate(spark, invalid, parse_object("text", FIELDS_SCHEMA)).values()
    ) == {None}
    assert set(
        evaluate(spark, invalid, extract_scalars("text", ["a"])["a"]).values()
    ) == {None}


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    numbers = [
        "7.10",
        "1e2",
        "-0",
        "12345678901234.56785",
        "1E+999",
        "123456789012345678901234",
    ]
    expected = {f'{{"a": {number}, "n": 1}}': number for number in numbers}
    expected[r'{"\u0061" : 7.10}'] = "7.10"
    assert (
        evaluate(spark, expected, parse_object("text", FIELDS_SCHEMA)["a"]) == expected
    )


def test_numbers_in_nested_values_are_preserved_verbatim(spark):
    values = [
        '{"value":2.490,"item_id":7.10}',
        "[1e400,-0]",
        '{"v":{"w":[12345678901234.5678]}}',
    ]
    values += ['{"|7":"|7","":"","s|":["a|\\"|",1.50,"2.50",true,null]}']
    expected = {f'{{"n": 1, "a" : {value}}}': value for value in values}
    assert (
        evaluate(spark, expected, parse_object("text", FIELDS_SCHEMA)["a"]) == expected
    )


def test_extracts_value_after_very_long_string(spark):
    long_text = json.dumps(
        {"debug": {"a": 1, "trace": 'line "x"\n' * 100_000}, "a": 2.5}
    )
    actual = evaluate(
        spark, [long_text, long_text[:-50]], extract_scalars("text", ["a"])["a"]
    )
    assert list(actual.values()) == ["2.5", None]


def test_parse_time_accepts_only_valid_wire_format_timestamps(spark):
    valid = {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        "2024-02-29 23:59:59.007": datetime(2024, 2, 29, 23, 59, 59, 7000, tzinfo=UTC),
    }
    invalid = [
        "2026-02-29 00:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01 23:59:60",
        "2026-01-01",
    ]
    invalid += ["2026-01-01T00:00:00", "2026-01-01 00:00:00.5", "2026-01-01 00:00:00\n"]
    expected = valid | dict.fromkeys([*invalid, "", None])
    assert evaluate(spark, expected, parse_time("text")) == expected


def test_timestamps_are_truncated_and_formatted_in_utc(spark):
    ts = parse_time("text")
    formatted_col = array(
        format_time(ts), format_time(floor_time(ts, 3600)), utc_date(ts).cast("string")
    )
    expected = {
        "2026-03-08 02:30:00.999": [
            "2026-03-08 02:30:00",
            "2026-03-08 02:00:00",
            "2026-03-08",
        ],
        "1969-12-31 23:59:59.500": [
            "1969-12-31 23:59:59",
            "1969-12-31 23:00:00",
            "1969-12-31",
        ],
    }
    assert evaluate(spark, expected, formatted_col) == expected


def test_parse_amount_is_exact_and_rounds_half_away_from_zero(spark):
    valid = [
        "2.490",
        "249e-2",
        "+3",
        "-0.00005",
        "0.00004999",
        "12345678901234.56785",
        "1E-400",
    ]
    invalid = [
        "2,49",
        "$2.49",
        "NaN",
        "true",
        "",
        " 1",
        "1\n",
        "١٢",
        "1e14",
        "99999999999999.99995",
    ]
    invalid += ["1e999999999", None]
    expected = {
        text: Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP) for text in valid
    }
    expected |= dict.fromkeys(invalid) | dict.fromkeys(["1e-999999999", "0.0e10000"], 0)
    assert evaluate(spark, expected, parse_amount(col("text"))) == expected


def test_fingerprints_preserve_field_boundaries(spark):
    users = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        ("a:1:b", None),
    ]
    events = [
        make_event(user_id=user_id, username=username) for user_id, username in users
    ]
    assert make_df(spark, events * 2).select(
        event_fingerprint()
    ).distinct().count() == len(users)
