"""Strict parsing of CSV text stored in a column.

Spark's CSV parser silently repairs stray quotes and requires one schema for all rows. Incoming
files each have their own schema, and lines with malformed quoting must be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches an RFC 4180 field. Possessive quantifiers keep matching linear on lines of any length.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
VALID_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
_OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
UNCLOSED_QUOTE_LINE_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"[^,]*+|[^",][^,]*+)?,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field. A mid-field quote does not count as an opening quote."""
    return line.contains('"') & line.rlike(UNCLOSED_QUOTE_LINE_PATTERN)


def split_lines(text: Column) -> Column:
    """Split file contents on LF or CRLF, stripping any leading byte-order mark."""
    body = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return split(replace(body, lit("\r\n"), lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(VALID_LINE_PATTERN), transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
