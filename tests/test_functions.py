"""Edge-case tests for column expressions."""

import csv
import io
import math
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_risk.functions import calendar, csv_text, values
from ledger_risk.schemas import BIGINT, DOUBLE, INT
from tests.support import table

NAN = float("nan")

few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)


def evaluate(spark, sql_type, inputs, expression):
    df = table(spark, f"x {sql_type}", [[value] for value in inputs])
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "function, sql_type, expected",
    [
        (
            calendar.day_index,
            "bigint",
            {0: 0, 23: 0, 24: 1, -1: -1, 719: 29, None: None},
        ),
        (calendar.hour_of_day, "bigint", {0: 0, 25: 1, -1: 23, None: None}),
        (
            calendar.is_weekend,
            "bigint",
            {119: 0, 120: 1, 167: 1, 168: 0, -1: 1, None: 0},
        ),
        (
            calendar.time_period,
            "bigint",
            {0: None, 24: None, None: None, 1: "Night", 6: "Night"},
        ),
        (
            calendar.time_period,
            "bigint",
            {7: "Morning", 12: "Morning", 13: "Afternoon"},
        ),
        (
            calendar.time_period,
            "bigint",
            {18: "Afternoon", 19: "Evening", -1: "Evening"},
        ),
        (
            values.counterparty_type,
            "string",
            {"M1": "M", " M": " ", "𝐌1": "𝐌", "": None},
        ),
        (
            values.is_round_amount,
            "double",
            {0.0: 1, -300.0: 1, 100.01: 0, NAN: 0, None: 0},
        ),
        (values.apply_threshold, "double", {0.5: 1, 0.499: 0, NAN: None, None: None}),
        (values.normalize_flag, "double", {1.0: 1, 0.0: 0, NAN: 0, None: 0}),
    ],
)
def test_boundary_values(spark, function, sql_type, expected):
    assert evaluate(spark, sql_type, expected, function) == list(expected.values())


def test_safe_divide_replaces_zero_denominator(spark):
    ratios = evaluate(
        spark, "bigint", [0, 4], lambda x: values.safe_divide(F.lit(2), x, 0.001)
    )
    assert ratios == [2000, 0.5]


def test_soft_vote_is_null_when_any_score_is_missing(spark):
    def vote_with_fixed_scores(x):
        return values.soft_vote([x, F.lit(0.25), F.lit(0.25)])

    assert evaluate(spark, "double", [1.0, NAN, None], vote_with_fixed_scores) == [
        0.5,
        None,
        None,
    ]


def test_sql_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\ and a \\' and \"more\""
    assert spark.sql(f"SELECT {values.sql_text(text)}").first()[0] == text


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é𝐌', max_size=6), min_size=2, max_size=5), min_size=20
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(rows)
    lines = buffer.getvalue().splitlines()
    parsed = evaluate(
        spark, "string", lines, lambda _: F.expr(csv_text.split_fields("x"))
    )
    assert parsed == rows + rows


def parse_exact_value(text, data_type):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if data_type == DOUBLE:
        return float(text) if math.isfinite(float(text)) else None
    number = Fraction(text)
    limit = 2**31 if data_type == INT else 2**63
    return int(number) if number.denominator == 1 and -limit <= number < limit else None


NUMERIC_EDGE_CASES = [
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808.0",
        "2147483648",
    ),
    *(
        "9007199254740993",
        "1.00000000000000000001",
        "1e-40",
        "1200e-2",
        "1200e-3",
        "0e99",
    ),
    *(
        "1.25e2",
        "1.25e1",
        "1e400",
        "1e19",
        " 1",
        "1\n",
        "1d",
        "Infinity",
        "0x10",
        "1_0",
        "+",
        ".",
    ),
]


@pytest.mark.parametrize("kind", [INT, BIGINT, DOUBLE], ids=str)
@few_examples
@given(
    st.lists(
        st.from_regex(r"[+-]?[015]{0,3}\.?[015]{0,3}(e[+-]?[0-4])?", fullmatch=True)
    )
)
def test_numeric_parsing_matches_exact_arithmetic(spark, kind, generated):
    texts = NUMERIC_EDGE_CASES + generated
    parsed = evaluate(
        spark, "string", texts, lambda _: F.expr(csv_text.parse_value("x", kind))
    )
    assert dict(zip(texts, parsed, strict=True)) == {
        text: parse_exact_value(text, kind) for text in texts
    }
