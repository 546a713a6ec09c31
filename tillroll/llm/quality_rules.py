"""Quality rules applied as a short-circuit cascade, using only built-in expressions.

Each rule is timed on a sample, and the rules are ordered by documents rejected per second.
Evaluation stops at the first rule that rejects a document, so expensive rules run only on
documents that pass the cheap ones. The order never affects whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tillroll.llm.columns import WORD_PATTERN, let, text_or_empty, with_struct_fields
from tillroll.llm.inputs import read_corpus_table
from tillroll.storage.workspace import cached

SYMBOL_PATTERN = r"[#*$%&|<>]"
PHRASE_WORDS = 3
SAMPLE_ROWS = 1000
# Timings below this are indistinguishable from job startup noise.
MIN_RULE_SECONDS = 0.005

Measure = Callable[[Column, Column], Column]


def count_duplicate_lines(text: Column) -> Column:
    """Count the lines that duplicate an earlier line, ignoring lines without words."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by an n-gram of PHRASE_WORDS words that occurs more than once.

    Sorting packed (hash, position) keys finds a few candidates; sorting those by text rules out hash collisions.
    """

    def ngram_at(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(PHRASE_WORDS)]

    def pack_key(position: Column) -> Column:
        return shiftleft(F.hash(*ngram_at(position)).cast("long"), 32).bitwiseOR(
            position
        )

    def resolve_phrase(packed_key: Column) -> Column:
        position = packed_key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(position)).alias("phrase"), position.alias("place")
        )

    packed_keys = transform(sequence(lit(0), size(words) - PHRASE_WORDS), pack_key)
    candidates = _find_duplicates_by_key(
        packed_keys, lambda packed_key: shiftright(packed_key, 32)
    )
    repeats = _find_duplicates_by_key(
        transform(candidates, resolve_phrase), lambda candidate: candidate["phrase"]
    )
    covered = transform(
        repeats,
        lambda repeat: sequence(repeat["place"], repeat["place"] + (PHRASE_WORDS - 1)),
    )
    return when(
        size(words) > PHRASE_WORDS, size(array_distinct(flatten(covered)))
    ).otherwise(0)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. The values must sort by that key first."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), filter_adjacent_duplicates)


# Count metrics computed from a text and its array of words.
MEASURES: Mapping[str, Measure] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit(SYMBOL_PATTERN)),
    "n_dup_lines": lambda text, words: count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: count_repeated_phrase_words(words),
}


class Document:
    """The input to a rule: `text`, `words`, and any of MEASURES, looked up by name and computed on demand."""

    def __init__(
        self,
        text: Column,
        words: Column,
        precomputed: Mapping[str, Column] | None = None,
    ):
        self.text = text
        self.words = words
        self._known = precomputed or {}

    def __getitem__(self, measure: str) -> Column:
        if measure in self._known:
            return self._known[measure]
        return MEASURES[measure](self.text, self.words).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a document when true. A null result does not reject."""

    name: str
    rejects: Callable[[Document], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its runtime on the sample and its rejection rate among the sampled documents that reach it."""

    rule: Rule
    seconds: float
    rejection: float


TOO_SHORT = Rule("too_short", lambda doc: doc["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda doc: 100 * doc["n_repeat_words"] > 50 * doc["n_words"]
)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("many_symbols", lambda doc: 100 * doc["n_symbols"] > 10 * doc["n_words"]),
    Rule(
        "odd_word_length",
        lambda doc: ~try_divide(doc["word_chars"], doc["n_words"]).between(2, 12),
    ),
    Rule(
        "repeated_lines",
        lambda doc: 100 * doc["n_dup_lines"] > 50 * size(split(doc.text, "\n")),
    ),
)


def order_rules(
    rules: Sequence[Rule], seconds: Sequence[float], outcome_counts: Mapping[tuple, int]
) -> list[CascadeStep]:
    """Order the rules greedily by the number of remaining documents they reject per second.

    `outcome_counts` counts documents by their verdicts under all rules, so a rule gets no credit for
    documents an earlier one has rejected. Ties are broken by lower runtime, then by input order.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejected = {
            i: sum(count for verdicts, count in outcome_counts.items() if verdicts[i])
            for i in remaining
        }
        best = min(remaining, key=lambda i: (-rejected[i] / seconds[i], seconds[i]))
        steps.append(
            CascadeStep(
                rules[best],
                seconds[best],
                rejected[best] / max(sum(outcome_counts.values()), 1),
            )
        )
        outcome_counts = {
            verdicts: count
            for verdicts, count in outcome_counts.items()
            if not verdicts[best]
        }
        remaining.remove(best)
    return steps


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Profile the rules on a uniform sample of about `sample_rows` documents and order them.

    Sampling scans the texts once, so reuse the plan for later runs over similar data.
    For an empty table the rules keep their input order.
    """
    row_count = docs.count()
    if not row_count:
        return order_rules(rules, [MIN_RULE_SECONDS] * len(rules), {})
    texts = (
        docs.select(text)
        .sample(min(1.0, sample_rows / row_count), seed=0)
        .select(text_or_empty(text).alias("text"))
    )
    repartitioned = texts.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    with cached(
        repartitioned.withColumn("words", _extract_words(col("text")))
    ) as sample:
        verdicts = [rule.rejects(Document(col("text"), col("words"))) for rule in rules]
        outcome_counts = {
            tuple(row[0]): row[1]
            for row in sample.groupBy(array(*verdicts)).count().collect()
        }
        baseline, *seconds = (
            _time_expression(sample, column)
            for column in [col("text") == get("words", 0), *verdicts]
        )
    return order_rules(
        rules,
        [max(elapsed - baseline, MIN_RULE_SECONDS) for elapsed in seconds],
        outcome_counts,
    )


def apply_quality_rules(
    docs: DataFrame,
    cascade: Sequence[CascadeStep],
    text: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Add `kept`, `rejected_by` (the first rule that rejects, else null) and the MEASURES named in `report`.

    Reported measures are computed for every document and reused by the rules; the others only when
    the cascade reaches them. All rows are preserved, including duplicates and rows without an id, and
    existing columns with these names are replaced. A null text is treated as empty, so it has no words.
    """
    content = text_or_empty(text)

    def evaluate_document(words: Column) -> Column:
        def build_result(counts: Column) -> Column:
            precomputed = {name: counts[i] for i, name in enumerate(report)}
            reason = _first_rejection(cascade, Document(content, words, precomputed))
            return struct(
                *(count.alias(name) for name, count in precomputed.items()),
                reason.alias("rejected_by"),
            )

        return let(
            array(*(Document(content, words)[name] for name in report)), build_result
        )

    evaluated = with_struct_fields(
        docs, let(_extract_words(content), evaluate_document), [*report, "rejected_by"]
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def filter_by_quality_rules(
    docs: DataFrame, cascade: Sequence[CascadeStep], text: str = "text"
) -> DataFrame:
    """Return the rows that `apply_quality_rules` would mark as kept, with their columns unchanged."""
    content = text_or_empty(text)
    return docs.where(
        let(
            _extract_words(content),
            lambda words: _first_rejection(cascade, Document(content, words)),
        ).isNull()
    )


def document_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality measures and whether it passes the cascade."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    evaluated = apply_quality_rules(docs, plan_cascade(docs), report=list(MEASURES))
    base_failed = TOO_SHORT.rejects(evaluated) | REPEATED_PHRASES.rejects(evaluated)
    return evaluated.select(
        "doc_id", *MEASURES, base_failed.alias("base_failed"), "kept"
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _first_rejection(cascade: Sequence[CascadeStep], doc: Document) -> Column:
    """Return the name of the first rejecting rule, or null. CASE short-circuits, so later rules are skipped."""
    reason = when(lit(False), lit(""))
    for step in cascade:
        reason = reason.when(step.rule.rejects(doc), step.rule.name)
    return reason


def _time_expression(sample: DataFrame, column: Column) -> float:
    writer = sample.select(column).write.format("noop").mode("overwrite")
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time
