"""Reader for the four CSV exports used as input to report jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct

from tillroll.concurrency import run_concurrently
from tillroll.functions.csv_lines import has_unclosed_quote
from tillroll.sources import layouts
from tillroll.sources.layouts import Layout
from tillroll.sources.star import Star

# RFC 4180 with a header row. Leading and trailing whitespace in values is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MalformedRecordError(ValueError):
    """Raised when an export line has an unterminated quote, so line-by-line parsing would corrupt or lose data."""


@dataclass(frozen=True)
class Exports:
    """Locations of the CSV exports. Each name may be a file, a directory or a glob pattern.

    `options` are file system settings, such as credentials, that apply to these reads only.
    """

    base_path: str
    sales_file: str = "sales.csv"
    calendar_file: str = "calendar.csv"
    store_file: str = "store.csv"
    product_file: str = "product.csv"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


def read_exports(
    spark: SparkSession, exports: Exports, multi_line: bool = False
) -> Star:
    """Read the four exports and cast their columns. Columns are matched by header name, ignoring order and case.

    `multi_line` allows line breaks inside quoted values, but files can then no longer be split
    across tasks. Without it, the raw lines are first scanned for unterminated quotes, with the
    same parallelism and no CSV parsing. Raises `MalformedRecordError` if one is found.
    """
    files = {
        layouts.SALES: exports.sales_file,
        layouts.CALENDAR: exports.calendar_file,
        layouts.STORES: exports.store_file,
        layouts.PRODUCTS: exports.product_file,
    }

    def read_export(layout: Layout) -> DataFrame:
        path = f"{exports.base_path}/{files[layout]}"
        if not multi_line:
            _check_unterminated_quotes(spark.read.options(**exports.options).text(path))
        # With enforceSchema off, a file whose header differs from the first fails instead of misaligning columns.
        reader = spark.read.options(
            **CSV_DIALECT, **exports.options, multiLine=multi_line, enforceSchema=False
        )
        return layout.typed(layout.pick(reader.csv(path)))

    sales, *dimensions = run_concurrently(spark, read_export, files)
    return Star(_with_pushdown_barrier(sales, "storeId", "dateId"), *dimensions)


def _check_unterminated_quotes(lines_df: DataFrame) -> None:
    malformed_df = lines_df.where(has_unclosed_quote(col("value"))).select(
        "_metadata.file_path"
    )
    for (file_path,) in malformed_df.orderBy("file_path").take(1):
        raise MalformedRecordError(
            f"a line of {file_path} ends inside quotes; if values hold line breaks, use --multi-line"
        )


def _with_pushdown_barrier(df: DataFrame, *join_keys: str) -> DataFrame:
    """Pass the join keys through a generator to block predicate pushdown, leaving the data unchanged.

    Otherwise a join's not-null filter on the keys is pushed down to the raw strings and parses them a second time.
    """
    other_columns = [column for column in df.columns if column not in join_keys]
    return df.select(*other_columns, inline(array(struct(*join_keys)))).select(
        *df.columns
    )
