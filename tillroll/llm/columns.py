"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sha2,
    substring,
    transform,
    translate,
    unhex,
)

# Word delimiters: U+0020 and U+0009 to U+000D.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text: Column, length: int = 16) -> Column:
    """Return the first `length` bytes of the text's SHA-256. At 16 bytes, collisions are negligible at any practical scale."""
    return unhex(substring(sha2(text, 256), 1, 2 * length))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of where or how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, fields: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing columns of the same name and preserving all others."""
    temp_column = unused_column_name(df, "_result")
    return (
        df.withColumn(temp_column, struct_col)
        .withColumns({name: col(temp_column)[name] for name in fields})
        .drop(temp_column)
    )
