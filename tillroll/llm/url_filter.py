"""Allow or block pages by matching their URLs against a rule list of any size.

Each URL is expanded into lookup expressions: a suffix of its host followed by a prefix of its path.
These are equi-joined to the rules, using the first 32 bits of their SHA-256 as the join key.
Matches are verified against the full digest, and the rule with the highest precedence is selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    from_json,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillroll.llm.columns import (
    ascii_lower,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from tillroll.llm.inputs import read_corpus_table
from tillroll.operators.joins import lookup_join, salted_join
from tillroll.storage.workspace import materialize_and_clean_up

VERDICTS = ("allow", "block")
HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Maximum lengths of a rule's host (the DNS limit) and path. They bound the expansion of a URL.
MAX_RULE_HOST, MAX_RULE_PATH = 253, 2048

# The crawl policy as (host, path, verdict) tuples.
CRAWL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Convert a short list of (host, path, verdict) tuples to a DataFrame whose size Spark can estimate."""
    exploded = spark.range(1).select(
        explode(lit(list(map(list, rules))).cast("array<array<string>>")).alias("rule")
    )
    return exploded.select(
        *(
            col("rule")[i].alias(name)
            for i, name in enumerate(("host", "path", "verdict"))
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` (else null) and its `verdict` (else `default`).

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. Precedence is longest rule, then longest host, then block over allow.
    A rule without a path matches every path, rules with a null host or verdict are dropped, and duplicates
    are ignored. A rule that is malformed or exceeds MAX_RULE_HOST or MAX_RULE_PATH raises ValueError.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the path
    continues up to `?` or `#`. Both are empty for a null URL or one without `://`. Each input row yields
    one output row. Existing columns are preserved, except that those with an output name are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host, path = (
        regexp_extract(text_or_empty(url), HOST_PATH_PATTERN, group) for group in (1, 2)
    )
    address = struct(ascii_lower(host).alias("host"), path.alias("path"))
    best_matches = materialize_and_clean_up(
        pages.sparkSession,
        lambda: _find_best_matching_rules(
            pages.select(address.alias("address")), rules
        ),
    )

    join_key = unused_column_name(pages, "_address")
    match_column = unused_column_name(pages, "_winner")
    # Force a sort-merge join: the matches grow with the pages, but compress so well that Spark might broadcast them.
    joined = salted_join(
        pages.withColumn(join_key, address),
        best_matches.toDF(join_key, match_column).hint("merge"),
        [join_key],
        "left",
    )
    result = col(join_key).withField("rule", col(match_column)["rule"])
    result = result.withField(
        "verdict", coalesce(col(match_column)["verdict"], lit(default))
    )
    return with_struct_fields(joined, result, ["host", "path", "rule", "verdict"]).drop(
        join_key, match_column
    )


def _find_best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence rule as `winner` for each `address` that matches any rule."""
    rules = rules.select(
        ascii_lower(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    rules = rules.dropna()
    expression = concat("host", "path")
    # The fields are in order of precedence, and "block" sorts after "allow".
    precedence = struct(
        length(expression), length("host"), "verdict", expression.alias("rule")
    )
    entry = struct(
        sha2(expression, 256).alias("digest"), precedence.alias("precedence")
    )
    rules_by_prefix = rules.groupBy(_hash_prefix(sha2(expression, 256))).agg(
        collect_set(entry).alias("entries")
    )

    expanded = addresses.select(
        "address",
        explode(
            _build_lookup_expressions(col("address"), _collect_rule_shapes(rules))
        ).alias("text"),
    )
    candidates = lookup_join(
        expanded.select("*", _hash_prefix(sha2("text", 256))), rules_by_prefix, "prefix"
    )
    matches = candidates.select("address", "text", inline("entries")).where(
        col("digest") == sha2("text", 256)
    )
    return matches.groupBy("address").agg(F.max("precedence").alias("winner"))


def _collect_rule_shapes(rules: DataFrame) -> list[list[int]]:
    """Validate the rules and collect their distinct (host label count, path length) pairs. No other shape can match."""
    is_valid = (
        col("verdict").isin(*VERDICTS)
        & col("host").rlike(rf"\A[^/?#]{{1,{MAX_RULE_HOST}}}\z")
        & ((col("path") == "") | col("path").startswith("/"))
        & (length("path") <= MAX_RULE_PATH)
    )
    shape = when(is_valid, array(size(split("host", r"\.")), length("path")))
    shapes = [row[0] for row in rules.select(shape).distinct().collect()]
    if None in shapes:
        raise ValueError(
            f"not a usable rule: {rules.where(~is_valid).first().asDict()}"
        )
    return sorted(shapes)


def _build_lookup_expressions(address: Column, shapes: list[list[int]]) -> Column:
    def build_expression(shape: Column) -> Column:
        suffix = call_function("substring_index", address["host"], lit("."), -shape[0])
        return concat(suffix, left(address["path"], shape[1]))

    return array_distinct(
        transform(from_json(lit(str(shapes)), "array<array<int>>"), build_expression)
    )


def _hash_prefix(digest: Column) -> Column:
    return conv(substring(digest, 1, 8), 16, 10).cast("long").alias("prefix")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's verdict under the crawl policy, with the matching rule."""
    pages = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rule_table(spark, CRAWL_RULES)).drop("url")
