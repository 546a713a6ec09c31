"""Detect point-of-sale change log entries that are inconsistent with a sale's history.

A merge applies each sale's latest entry without validating it. An inconsistent entry is
the only evidence of a lost message or of a till that reuses sale ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from tillroll.loading.corrections import is_insert, is_void
from tillroll.operators.joins import find_stored_by_key, flag_unmatched
from tillroll.operators.ordered import with_window_columns, lag_value
from tillroll.operators.sizing import materialize_if_large
from tillroll.sources.layouts import CHANGE_ORDER
from tillroll.sources.warehouse import Warehouse

CHANGE_ENTRY_COLUMNS = ("changeId", "changeType", "saleId", "storeId", "changedAt")


def find_suspicious_changes(changes: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each suspicious entry once, with its sale's `previousChangeId` and the first matching `finding`.

    * 'insert_after_void' and 'change_after_void': the previous entry voided the sale.
    * 'repeated_insert': it inserts a sale that is already loaded or has an earlier entry.
    * 'unknown_sale': it updates or voids a sale that is not loaded and has no earlier entry.
    * 'same_moment': it has the same timestamp as the previous entry, so only its id breaks the tie.
    """
    entries = materialize_if_large(changes.select(*CHANGE_ENTRY_COLUMNS).distinct())
    loaded_sale_ids = find_stored_by_key(sales.select("saleId"), entries, "saleId")
    flagged_df = materialize_if_large(
        flag_unmatched(entries, loaded_sale_ids, "saleId", "notLoaded")
    )
    lagged_df = with_window_columns(
        flagged_df,
        ["saleId"],
        CHANGE_ORDER,
        before=lag_value(struct("changeType", *CHANGE_ORDER)),
    )

    was_voided = is_void("before.changeType")
    is_new_sale = col("notLoaded") & isnull("before")
    finding = (
        when(was_voided & is_insert(), "insert_after_void")
        .when(was_voided, "change_after_void")
        .when(is_insert() & ~is_new_sale, "repeated_insert")
        .when(~is_insert() & is_new_sale, "unknown_sale")
        .when(col("changedAt") == col("before.changedAt"), "same_moment")
    )
    classified_df = lagged_df.select(
        *CHANGE_ENTRY_COLUMNS,
        col("before.changeId").alias("previousChangeId"),
        finding.alias("finding"),
    )
    return classified_df.where(isnotnull("finding"))


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find change log entries that contradict a sale's history, such as a correction after a void."""
    warehouse = Warehouse(spark, data_dir)
    return find_suspicious_changes(warehouse.sale_changes(), warehouse.sales())
