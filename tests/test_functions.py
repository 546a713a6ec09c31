"""Tests for column expressions: number parsing, CSV parsing, business keys and dates."""

from __future__ import annotations

import itertools
import math
import re

import pytest
from pyspark.sql.functions import col

from tests.rows import at, create_df
from tillroll.functions.csv_lines import BYTE_ORDER_MARK, split_fields, split_lines
from tillroll.functions.keys import unique_key
from tillroll.functions.periods import WEEK_TAGS, utc_epoch_day, week_tag
from tillroll.functions.text import normalize_text, parse

INTEGER_PATTERN = re.compile(r" *[+-]?[0-9]+ *")
DOUBLE_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
INTEGER_BIT_WIDTHS = {"int": 32, "bigint": 64}

# Synthetic inputs: every short string of characters significant to number parsers, plus longer edge cases.
SHORT_TEXTS = [
    "".join(chars)
    for length in range(5)
    for chars in itertools.product("01+-. \tedx,\x7f", repeat=length)
]
LONG_TEXTS = [
    *(
        str(sign * 2 ** (bits - 1) + offset)
        for bits in INTEGER_BIT_WIDTHS.values()
        for sign in (1, -1)
        for offset in (-1, 0)
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "inf",
        "1e999",
        "1e-999",
        "0x1p3",
        "0X1P3",
        "1.5f",
        "1_000",
        "12\n",
        "\x0012",
    ),
    *(
        "€12",
        "١٢",
        "1١1",
        "１２",
        "\u00a012",
        "0" * 40 + "7",
        "9" * 400,
        "  -12.50E+2  ",
        "n/a",
        None,
    ),
]


def evaluate_column(spark, column, texts):
    """Evaluate a column expression for each input string, exposed as the `text` column."""
    return [
        row[0]
        for row in create_df(spark, "text string", [(text,) for text in texts])
        .select(column)
        .collect()
    ]


def reference_parse_number(text: str | None, data_type: str) -> float | None:
    if data_type == "double":
        return (
            float(text)
            if DOUBLE_PATTERN.fullmatch(text or "") and math.isfinite(float(text))
            else None
        )
    limit = 2 ** (INTEGER_BIT_WIDTHS[data_type] - 1)
    return (
        int(text)
        if INTEGER_PATTERN.fullmatch(text or "") and -limit <= int(text) < limit
        else None
    )


@pytest.mark.parametrize("data_type", ["int", "bigint", "double"])
def test_number_parsing_follows_documented_grammar(spark, data_type):
    texts = SHORT_TEXTS + LONG_TEXTS
    parsed = dict(
        zip(texts, evaluate_column(spark, parse(col("text"), data_type), texts))
    )
    assert {
        text: number
        for text, number in parsed.items()
        if number != reference_parse_number(text, data_type)
    } == {}


def test_string_parsing_preserves_leading_zeros_and_spaces(spark):
    assert evaluate_column(
        spark, parse(col("text"), "string"), ["007", " A ", " ", ""]
    ) == ["007", " A ", " ", None]


def test_normalize_text_trims_spaces_and_uppercases(spark):
    assert evaluate_column(
        spark, normalize_text("text"), [" été ", "a\t", "  ", None]
    ) == ["ÉTÉ", "A\t", None, None]


def test_split_lines_splits_only_on_lf_or_crlf(spark):
    texts = [f"{BYTE_ORDER_MARK}a\r\nb\n\nc\rd", "a\n"]
    assert evaluate_column(spark, split_lines(col("text")), texts) == [
        ["a", "b", "", "c\rd"],
        ["a", ""],
    ]


def test_split_fields_unquotes_values_and_rejects_malformed_quoting(spark):
    expected_by_line = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        f'"{"x" * 50_000}",y': ["x" * 50_000, "y"],
        '"open,b': None,
        'in"side,b': None,
        '"a"b,c': None,
        ' "a",b': None,
    }
    assert evaluate_column(spark, split_fields(col("text")), expected_by_line) == list(
        expected_by_line.values()
    )


def test_unique_key_uppercases_preserves_blanks_and_skips_nulls(spark):
    df = create_df(
        spark,
        "year int, channel string, division string, gender string, category string",
        [
            (2024, "Online", "shoes", "Youth", " trail"),
            (None, "Shop", None, "", "été"),
            (None,) * 5,
        ],
    )
    keys = [row[0] for row in df.select(unique_key()).collect()]
    assert keys == ["2024_ONLINE_SHOES_YOUTH_ TRAIL", "SHOP__ÉTÉ", ""]


def test_week_tags_are_not_zero_padded(spark):
    assert (len(WEEK_TAGS), WEEK_TAGS[0], WEEK_TAGS[-1]) == (52, "W1", "W52")
    assert evaluate_column(spark, week_tag(col("text").cast("int")), ["07", None]) == [
        "W7",
        None,
    ]


def test_utc_epoch_day_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = create_df(
        session, "moment timestamp", [(at(0),), (at(23.9),), (at(0, microseconds=-1),)]
    )
    assert [row[0] for row in timestamps.select(utc_epoch_day("moment")).collect()] == [
        19783,
        19783,
        19782,
    ]
