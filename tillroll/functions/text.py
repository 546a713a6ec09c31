"""Strict parsing of exported text. Invalid values become null instead of failing the job."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql.functions import substring, trim, upper, when


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Other values, including whitespace-only strings, are unchanged."""
    return when(text != "", text)


def parse(text: Column, data_type: str) -> Column:
    """Parse text as 'string', 'int', 'bigint' or 'double', returning null for invalid or non-finite values.

    A number is an optional sign followed by ASCII digits, and may be padded with spaces. A double may
    also have a decimal point and an exponent.
    """
    if data_type == "string":
        return empty_to_null(text)
    trimmed = trim(text)
    number = trimmed.try_cast(data_type)
    # Spark's casts also accept surrounding tabs and line breaks, 'NaN', 'Infinity' and '1d'. Requiring a sign,
    # decimal point or digit at both ends rejects these far more cheaply than a regex would.
    is_valid = trimmed.between("+", ":") & substring(trimmed, -1, 1).between(".", "9")
    if data_type == "double":
        is_hexadecimal = text.contains("x") | text.contains("X")
        # Spark evaluates the cast just once if the condition itself references it twice, which `abs` would not do.
        is_valid &= ~is_hexadecimal & number.between(
            -sys.float_info.max, sys.float_info.max
        )
    return when(is_valid, number)


def is_padded(text: Column) -> Column:
    """Check whether the text starts or ends with a space."""
    return text.startswith(" ") | text.endswith(" ")


def normalize_text(text: str | Column) -> Column:
    """Trim and upper-case the text, returning null if the result is empty."""
    return empty_to_null(upper(trim(text)))
