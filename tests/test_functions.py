"""Compare column expressions with Python's exact arithmetic and strict JSON parsing."""

import math
from datetime import datetime, time, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardwright.functions import money, payloads, times
from tests.builders import collect_rows
from tests.one_by_one import is_valid_json

hypothesis_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)

# Synthetic JSON that is deliberately malformed or unusual.
JSON_EDGE_CASES = [
    *[
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},"b":2',
        "1]",
        "1,2",
        "[1",
        "",
        " ",
        "[1,]",
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
    ],
    *[
        "NaN",
        "-Infinity",
        "01",
        "1.",
        ".5",
        "+1",
        '"a\tb"',
        '"\\x"',
        "﻿{}",
        "{}//c",
        "nul",
        "True",
    ],
    *[
        "null",
        " 1 ",
        "-0",
        "1e999",
        '"\\ud83d\\ude00"',
        '{"a":1,"a":2}',
        '{"":{"b":[],"b":0}}',
        "\n[]\t",
        "9" * 60,
    ],
]
JSON_TOKENS = ["{", "}", "[", "]", ",", ":", '"a"', '"', "1", "null", " "]
json_like_texts = st.lists(
    st.lists(st.sampled_from(JSON_TOKENS), max_size=6).map("".join),
    min_size=100,
    max_size=100,
)


def evaluate_expression(spark, expression, **columns):
    result_df = spark.createDataFrame(pa.table(columns)).select(
        expression.alias("result")
    )
    return [row["result"] for row in collect_rows(result_df)]


@hypothesis_settings
@example(JSON_EDGE_CASES)
@given(json_like_texts)
def test_is_malformed_matches_strict_json_parser(spark, texts):
    malformed = evaluate_expression(
        spark, payloads.is_malformed(col("text")), text=texts
    )
    assert dict(zip(texts, malformed)) == {
        text: not is_valid_json(text) for text in texts
    }


@hypothesis_settings
@example(JSON_EDGE_CASES)
@given(json_like_texts)
def test_object_fields_requires_entire_payload_to_be_valid_object(spark, texts):
    templates = [
        "%s",
        '{"a":%s}',
        '{"other":%s,"a":1}',
        '{"a":[%s],"b":1}',
        '{"a":1,%s}',
        '{"a":1%s',
    ]
    texts = [template % text for text in texts for template in templates]
    parsed = evaluate_expression(
        spark, payloads.object_fields(col("text"), ["a", "b"]).isNotNull(), text=texts
    )
    assert dict(zip(texts, parsed)) == {
        text: is_valid_json(text) and text.lstrip().startswith("{") for text in texts
    }


def test_extract_terminal_id_returns_first_string_field(spark):
    cases = {
        '{"atm_id": "first", "atm_id": "last"}': "last",
        '{"terminal_id": "gone", "terminal_id": 7, "device_id": "007"}': "007",
        '{"terminal\\u005fid": "caf\\u00e9"}': "café",
        '{"terminal_id": null, "teller_id": ""}': "",
        '{"Terminal_ID": "x", "inner": {"atm_id": "x"}}': None,
        '[{"atm_id": "x"}]': None,
        '"{\\"atm_id\\": \\"x\\"}"': None,
    }
    fields = payloads.object_fields(col("text"), payloads.TERMINAL_FIELDS)
    assert evaluate_expression(
        spark, payloads.extract_terminal_id(fields), text=list(cases)
    ) == list(cases.values())


@hypothesis_settings
@example(
    [
        (95125, 500000),
        (-201, 20000),
        (699_949_999_999, 999_999_999_999),
        (10**17, 1),
        (5, 0),
        (5, -1),
    ]
)
@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(1, 10**12 - 1)),
        min_size=100,
        max_size=100,
    )
)
def test_usage_rounds_half_away_from_zero_exactly(spark, cents):
    def compute_expected(balance, limit):
        magnitude = (
            Decimal(math.floor(Fraction(abs(balance) * 10_000, limit) + Fraction(1, 2)))
            / 100
        )
        return magnitude if balance >= 0 else -magnitude

    balances, limits = (
        [Decimal(pair[index]) / 100 for pair in cents] for index in (0, 1)
    )
    columns = {
        "balance": pa.array(balances, pa.decimal128(22, 2)),
        "limit": pa.array(limits, pa.decimal128(12, 2)),
    }
    actual = evaluate_expression(
        spark, money.usage_percent(col("balance"), col("limit")), **columns
    )
    assert actual == [
        compute_expected(*pair) if pair[1] > 0 else None for pair in cents
    ]


@hypothesis_settings
@example(
    [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59),
        datetime.max,
    ]
)
@given(st.lists(st.datetimes(), min_size=50, max_size=50))
def test_time_arithmetic_ignores_session_time_zone(spark, timestamps):
    def compute_expected(ts):
        since_epoch = ts - datetime(1970, 1, 1)
        day_boundary = (
            ts if ts.time() == time() else datetime.combine(ts.date(), time.max)
        )
        return [
            since_epoch // times.MICROSECOND,
            since_epoch // timedelta(minutes=5),
            day_boundary,
            ts,
        ]

    micros = times.epoch_micros("moment")
    bucket = times.time_bucket("moment", timedelta(minutes=5))
    day_boundary = times.ceil_to_day_boundary("moment")
    df = spark.createDataFrame([(ts,) for ts in timestamps], "moment timestamp_ntz")
    actual = collect_rows(
        df.select(micros, bucket, day_boundary, times.from_epoch_micros(micros))
    )
    assert [list(row.values()) for row in actual] == [
        compute_expected(ts) for ts in timestamps
    ]
