"""The business key that identifies a report row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, upper

STORE_ATTRIBUTES = ("channel", "country")
PRODUCT_ATTRIBUTES = ("division", "gender", "category")

# Business key hierarchy, from coarsest to finest level.
KEY_ATTRIBUTES = ("channel", *PRODUCT_ATTRIBUTES)
REPORT_GROUP_COLUMNS = ("year", *KEY_ATTRIBUTES)

# Leading report columns, in the order downstream consumers expect.
REPORT_HEADER_COLUMNS = ("uniqueKey", "year", *PRODUCT_ATTRIBUTES, "channel")
REPORT_HEADER_SCHEMA = "uniqueKey string, year int, division string, gender string, category string, channel string"


def unique_key() -> Column:
    """The levels upper-cased and joined with '_', skipping nulls: 2024_ONLINE_SHOES_YOUTH_TRAIL.

    Different spellings can share a key, so reports group by the levels and never by the key.
    """
    return concat_ws("_", col("year").cast("string"), *map(upper, KEY_ATTRIBUTES))
