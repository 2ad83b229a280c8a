"""Tests for column functions and the JSON parser, using Python's implementations as the reference."""

import itertools
import json
import math
import uuid
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from millrace.functions import numbers, times
from millrace.functions.ids import uuid5
from millrace.functions.json import (
    BIGINT,
    EPOCH_MILLIS,
    INSTANT,
    INT,
    MONEY,
    STRING,
    TEXT,
    TEXT_MAP,
    canonical_json,
    object_field,
)
from millrace.functions.text import decode_utf8, strip
from millrace.operators.parse import with_json_fields
from tests.support import create_df, get_physical_plan, collect_sorted_rows

hypothesis_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def apply(spark, data_type, column_fn, values):
    df = create_df(spark, f"n int, value {data_type}", list(enumerate(values)))
    return [
        value
        for _, value in sorted(
            collect_sorted_rows(df.select("n", column_fn(col("value"))))
        )
    ]


def parse(spark, texts, fields):
    parsed_df = with_json_fields(
        create_df(spark, "n int, text string", list(enumerate(texts))), "text", fields
    )
    return sorted(parsed_df.toArrow().to_pylist(), key=lambda row: row["n"])


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (TEXT, {'"é "': "é ", "12": "12", "2.0": "2.0", "true": "true", "null": None}),
        (TEXT, {'{"b": [1, 2]}': '{"b":[1,2]}', '"first","value":"last"': "last"}),
        (
            TEXT,
            {
                text: text
                for text in (
                    "12345678.90",
                    "0.0005",
                    "1234567890123456789.5",
                    "-1E+400",
                    "[1,2.50]",
                )
            },
        ),
        (
            TEXT,
            {
                '"a\\":1.50,"': 'a":1.50,',
                '{"b": 1.10, "c": "\\\\", "d": 7}': '{"b":1.10,"c":"\\\\","d":7}',
            },
        ),
        (
            TEXT_MAP,
            {
                '{"a":12345678.90,"b":"0.50","c":3}': [
                    ("a", "12345678.90"),
                    ("b", "0.50"),
                    ("c", "3"),
                ]
            },
        ),
        (
            object_field({"a": TEXT, "b": MONEY}),
            {'{"a":1.10,"b":1e2}': {"a": "1.10", "b": Decimal(100)}, "1.5": None},
        ),
        (
            EPOCH_MILLIS,
            {
                '1500,"value":"x"': None,
                '"x","value":0': datetime(1970, 1, 1, tzinfo=UTC),
                '"15"': None,
            },
        ),
        (
            STRING,
            {
                '"first","value":{"a":1,"a":2}': None,
                '{"a":1,"a":2},"value":"{last"': "{last",
            },
        ),
        (STRING, {'"12"': "12", '""': "", "12": None, '["a"]': None, "null": None}),
        (INT, {"1": 1, '"1"': 1, "-7": -7}),
        (
            INT,
            {
                "2147483648": None,
                '" 1"': None,
                '"1\\n"': None,
                "1.5": None,
                "true": None,
            },
        ),
        (
            BIGINT,
            {
                "9223372036854775807": 2**63 - 1,
                '"-5"': -5,
                "9223372036854775808": None,
                '"n/a"': None,
            },
        ),
        (
            MONEY,
            {
                '"1.005"': Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "1e2": Decimal("100.00"),
                "0.00000001": Decimal("0.00"),
                '"9999999999.994"': Decimal("9999999999.99"),
                '"9999999999.995"': None,
                '"1e2"': None,
                '"12,50"': None,
                '".5"': None,
                "true": None,
                "[1]": None,
            },
        ),
        (
            EPOCH_MILLIS,
            {
                "1500": datetime(1970, 1, 1, 0, 0, 1, 500_000, UTC),
                "1.5": None,
                str(2**63 - 1): None,
            },
        ),
        (
            INSTANT,
            {
                '"2026-03-08T02:30:00.123999999Z"': datetime(
                    2026, 3, 8, 2, 30, 0, 123_000, UTC
                ),
                '"2026-03-08T02:30:00-05:30"': datetime(2026, 3, 8, 8, tzinfo=UTC),
                '"1969-12-31T23:59:59.9999Z"': datetime(
                    1969, 12, 31, 23, 59, 59, 999_000, UTC
                ),
                '"2026-02-30T00:00:00Z"': None,
                '"2026-03-08T24:00:00Z"': None,
                '"2026-03-08T02:30:00"': None,
                '"2026-03-08T02:30:00Z\\n"': None,
                "1772937000000": None,
            },
        ),
        (
            TEXT_MAP,
            {
                '{"a":1,"b":null,"a":"last"}': [("b", None), ("a", "last")],
                "{}": [],
                "[]": None,
                '"{\\"a\\":1}"': None,
                '{"a":"1"},"value":5': None,
                '5,"value":{"a":"1"}': [("a", "1")],
            },
        ),
    ],
)
def test_field_parses_or_returns_null_without_affecting_other_fields(
    spark, field, cases
):
    texts = [f'{{"left":"l","value":{value},"right":"r"}}' for value in cases]
    rows = parse(spark, texts, {"left": TEXT, "value": field, "right": TEXT})
    assert dict(zip(cases, (row["value"] for row in rows))) == cases
    assert {(row["well_formed"], row["left"], row["right"]) for row in rows} == {
        (True, "l", "r")
    }


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except (TypeError, ValueError):
        return False


def test_well_formed_requires_exactly_one_json_object(spark):
    # A synthetic record, deliberately corrupted at every position by truncation, deletion and insertion.
    valid_json = '{"a":"x\\ny","m":{"k":"v","n":[1,2]},"z":-1.5e3}'
    texts = [
        None,
        "",
        "null",
        "17",
        f"[{valid_json}]",
        f" {valid_json}\n",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        '{"a":NaN}',
        "{'a':1}",
    ]
    for position in range(len(valid_json) + 1):
        texts += [
            valid_json[:position],
            valid_json[position:],
            valid_json[:position] + valid_json[position + 1 :],
        ]
        texts += [
            valid_json[:position] + char + valid_json[position:]
            for char in '"\\{}[],:\t0x '
        ]
    for text, row in zip(texts, parse(spark, texts, {"a": TEXT, "m": TEXT_MAP})):
        assert row["well_formed"] == is_json_object(text), text
        assert row["a"] == (
            json.loads(text).get("a") if row["well_formed"] else None
        ), text


def test_rejects_extra_tokens_around_json_object(spark):
    tokens = [
        "",
        ",",
        "null",
        ",null",
        "]",
        "}",
        "]}",
        " junk",
        ',"x":[1',
        ',"items":[',
        "{}",
        ',{"a":"b"}',
    ]
    affixes = {"".join(sequence) for sequence in itertools.product(tokens, repeat=4)}
    texts = [
        text for affix in affixes for text in ('{"a":"x"}' + affix, affix + '{"a":"x"}')
    ]
    for text, row in zip(texts, parse(spark, texts, {"a": TEXT})):
        assert row["well_formed"] == is_json_object(text), text


def test_filtering_on_fields_does_not_reparse_json(spark):
    texts_df = spark.range(3).select(col("id").cast("string").alias("text"))
    parsed_df = with_json_fields(texts_df, "text", {"a": TEXT, "b": INT})
    assert get_physical_plan(parsed_df.filter("a = 'x' AND b > 1")).count(
        "from_json"
    ) == get_physical_plan(parsed_df).count("from_json")


@hypothesis_settings
@given(
    st.lists(
        st.dictionaries(
            st.text(max_size=3), st.none() | st.text(max_size=8), max_size=5
        ),
        min_size=20,
    )
)
def test_canonical_json_round_trips_with_keys_in_code_point_order(spark, maps):
    maps = [*maps, {"\U0001f600": "a", "\uff5e": "b"}]
    for entries, text in zip(
        maps, apply(spark, "map<string,string>", canonical_json, maps)
    ):
        assert list(json.loads(text).items()) == sorted(entries.items())


@hypothesis_settings
@given(st.lists(st.binary(max_size=6), min_size=50))
def test_decode_utf8_replaces_invalid_bytes_like_python(spark, contents):
    contents = [*contents, b"\xed\xa0\x80", b"\xf0\x9f\x98", b"\xc0\xaf"]
    assert apply(spark, "binary", decode_utf8, contents) == [
        content.decode(errors="replace") for content in contents
    ]


def test_uuid5_matches_python(spark):
    names = ["", *(f"docs/é😀.md:{n}" for n in range(100))]
    assert apply(spark, "string", uuid5, names) == [
        str(uuid.uuid5(uuid.NAMESPACE_URL, name)) for name in names
    ]


def test_strip_removes_only_unicode_whitespace(spark):
    assert apply(spark, "string", strip, ["\u00a0\n a b\u3000", "\ufeffa\u200b"]) == [
        "a b",
        "\ufeffa\u200b",
    ]


def test_integer_division_is_exact_for_64_bit_values(spark):
    values = [-7, -6, 0, 7, 2**62 + 1]
    assert apply(spark, "bigint", lambda n: numbers.floor_div(n, 3), values) == [
        n // 3 for n in values
    ]
    assert apply(spark, "bigint", lambda n: numbers.ceil_div(n, 3), values) == [
        -(-n // 3) for n in values
    ]


def test_vector_validation_requires_finite_nonzero_vector(spark):
    vectors = [
        [0, -1],
        [0, -0.0],
        [1],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [],
        None,
    ]
    validity_flags = apply(
        spark,
        "array<float>",
        lambda vector: numbers.is_finite_nonzero_vector(vector, 2),
        vectors,
    )
    assert [bool(flag) for flag in validity_flags] == [True] + [False] * 7


def test_time_functions_ignore_session_time_zone(spark):
    # In the session time zone, 02:30 on 2026-03-08 does not exist because it falls in the DST gap.
    timestamps = [
        datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    expected_hours = [datetime(2026, 3, 8, 2), datetime(1969, 12, 31, 23)]
    assert apply(spark, "timestamp", times.utc_date, timestamps) == [
        date(2026, 3, 8),
        date(1969, 12, 31),
    ]
    assert (
        apply(
            spark,
            "timestamp",
            lambda ts: times.truncate_to_period(ts, times.HOUR),
            timestamps,
        )
        == expected_hours
    )
    assert (
        apply(
            spark,
            "timestamp",
            lambda ts: times.truncate_ntz_to_hour(times.to_utc_ntz(ts)),
            timestamps,
        )
        == expected_hours
    )
