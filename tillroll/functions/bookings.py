"""Exact encoding of amounts, so they can be added to a total and later retracted without rounding error.

Doubles accumulate rounding error, and no decimal type covers every double. Each amount is therefore stored
as a decimal with a `magnitude`: 0 below 1e12, otherwise the power of one million it is scaled by.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log

EXACT_AMOUNT_TYPE = "decimal(38, 12)"
UNIT_STEP = 1e6


def encode_exact_amount(amount: Column) -> dict[str, Column]:
    """Encode an amount as a `magnitude` and a decimal `netSales`. Only sum `netSales` within one magnitude."""
    magnitude = greatest(floor(log(UNIT_STEP, F.abs(amount))) - 1, lit(0)).cast("int")
    return {
        "magnitude": magnitude,
        "netSales": (amount / F.pow(UNIT_STEP, magnitude)).cast(EXACT_AMOUNT_TYPE),
    }


def decode_exact_amount() -> Column:
    """Decode `netSales` and `magnitude` back into a double."""
    return col("netSales") * F.pow(UNIT_STEP, "magnitude")
