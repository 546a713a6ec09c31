"""Test documents. All texts are synthetic, and the unusual ones are deliberate edge cases."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.rows import create_df

SYLLABLES = (
    "an ble ca der en fi go hu ing jo ka lo men no or pre qui ra sto tion".split()
)
COMMON_WORDS = "the of and to in is that with".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate synthetic prose with twelve words per line."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return "\n".join(
        " ".join(generate_word() for _ in range(min(12, words - start)))
        for start in range(0, words, 12)
    )


def gibberish(seed: int, words: int = 120) -> str:
    """Generate words of typical length from random letters."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("QXZJKWV", k=6)) for _ in range(words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "word",
    "  Two  words ",
    "ÉCOLE école İstanbul ΟΔΟΣ ǅ",
    "no\xa0break em\x85next\x1cfile line",
    "漢字かな 😀🧿 \U0010fffd \x00 é ́",
    "<s> </s> <0x41> <|endoftext|> ▁mark▁▁ it's",
    "a a a a",
    "one line\r\none line\r\n \n \none line",
    "x" * 20_000,
    "left" + " " * 5000 + "right",
    prose(0, 30_000),
]
# The edge-case texts, plus a duplicate row, an id with two different texts, and rows with null ids.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(100, prose(1))] * 2,
    (100, prose(2)),
    (None, prose(2)),
    (None, None),
]


def documents(spark, rows) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows).coalesce(2)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names may collide or need quoting, each set to the sentinel value "mine"."""
    return df.withColumns(
        {name: lit("mine") for name in ("_result", "a.b", *column_names)}
    )


def assert_columns_preserved(rows: list, *column_names: str) -> None:
    assert {
        row[name] for row in rows for name in ("_result", "a.b", *column_names)
    } == {"mine"}
