"""Streaming jobs for the tills' change log, whose events can be late, duplicated or out of order.

The jobs retain every event for deduplication. If bounded lateness is acceptable, pass the stateful jobs
`stream_df.withWatermark("changedAt", ...)`: older state is evicted and older events are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from tillroll.functions.bookings import (
    EXACT_AMOUNT_TYPE,
    encode_exact_amount,
    decode_exact_amount,
)
from tillroll.functions.measures import (
    COUNT_AND_MEASURES,
    MEASURES,
    sum_columns,
    totals,
)
from tillroll.functions.periods import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    utc_epoch_day,
    integer_divide,
)
from tillroll.loading.corrections import AppliedChangeLog, is_insert, is_void
from tillroll.operators.calendar import report_days
from tillroll.operators.joins import lookup_join
from tillroll.operators.star_join import joined_totals, join_days
from tillroll.sinks.stored_table import BucketSpec, StoredTable
from tillroll.sources.layouts import SALE_CHANGES
from tillroll.storage.workspace import materialize
from tillroll.streaming.base import StreamJob, deduplicate_stream


class CorrectedTotals(StreamJob):
    """Maintains weekly store totals of non-voided sales. Each change retracts the version it replaces."""

    reads = SALE_CHANGES
    schema = (
        "storeId bigint, year int, weekTag string, magnitude int, "
        f"liveSales bigint, netSales {EXACT_AMOUNT_TYPE}, salesUnits bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, calendar: DataFrame):
        super().__init__(spark, folder)
        self.days = report_days(calendar)
        self.applied = AppliedChangeLog(spark, f"{folder}/applied")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the totals before marking the changes as applied, so a replay computes the same deltas."""
        pending_df = self.applied.due(batch_df)
        deltas_df = pending_df.select(
            inline(
                array(
                    _change_delta("", taken_back=False),
                    _change_delta("before.", taken_back=True),
                )
            )
        )
        dated_deltas_df = join_days(deltas_df, self.days).select(
            *self.table.schema.names
        )
        weekly_groups = (
            self._booked()
            .unionByName(dated_deltas_df)
            .groupBy("storeId", "year", "weekTag", "magnitude")
        )
        self.table.overwrite(
            weekly_groups.agg(*totals("liveSales", *MEASURES)).where(
                col("liveSales") > 0
            ),
            batch_id,
        )
        self.applied.record(pending_df, batch_id)

    def appended_tables(self) -> dict[StoredTable, str]:
        """Return the applied change log table with its lookup key."""
        return {self.applied.table: "saleId"}

    def result(self) -> DataFrame:
        """Return the current totals, with amounts decoded to doubles to match other outputs."""
        decoded_df = self._booked().withColumn("netSales", decode_exact_amount())
        return decoded_df.groupBy("storeId", "year", "weekTag").agg(
            *totals("liveSales", *MEASURES)
        )

    def _booked(self) -> DataFrame:
        return self.table.read().fillna(0, "magnitude")


class RollingChannelSales(StreamJob):
    """Aggregates new sales per channel over sliding seven-day event-time windows starting at each UTC midnight."""

    reads = SALE_CHANGES
    schema = (
        "windowStart timestamp, windowEnd timestamp, channel string, "
        "salesRows bigint, netSales double, salesUnits bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, stores: DataFrame):
        super().__init__(spark, folder)
        self.stores = stores

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return deduplicated inserts. Later updates and voids do not retract them."""
        return deduplicate_stream(
            stream_df.where(is_insert()).select(
                "changeId", "storeId", "changedAt", *MEASURES
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the window totals, pre-aggregating by day so only daily totals are expanded into seven windows."""
        day_start = timestamp_micros(
            utc_epoch_day("changedAt") * lit(MICROS_PER_DAY)
        ).alias("day")
        store_daily_df = batch_df.groupBy("storeId", day_start).agg(
            count("*").alias("salesRows"), *sum_columns(*MEASURES)
        )
        channel_daily_df = joined_totals(
            materialize(store_daily_df),
            {"storeId": self.stores},
            ["day", "channel"],
            COUNT_AND_MEASURES,
        )
        windowed_df = channel_daily_df.withColumn(
            "window", window("day", "7 days", "1 day")
        )
        deltas_df = windowed_df.select("window.*", "channel", *COUNT_AND_MEASURES)
        window_groups = (
            self.table.read()
            .union(deltas_df)
            .groupBy("windowStart", "windowEnd", "channel")
        )
        self.table.overwrite(window_groups.agg(*totals(*COUNT_AND_MEASURES)), batch_id)


class QuickVoids(StreamJob):
    """Alerts on every void within 24 hours after an insert of the same sale, regardless of arrival order.

    A matching event can arrive at any time, so events are retained indefinitely in a table that is also
    used for deduplication. Each batch reads only the buckets for its sale IDs. There is no other state.
    """

    reads = SALE_CHANGES
    schema = (
        "insertChangeId bigint, deleteChangeId bigint, saleId bigint, "
        "storeId bigint, netSales double, secondsToVoid bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        event_schema = "changeId bigint, changeType string, saleId bigint, storeId bigint, netSales double, micros bigint"
        self.entries = StoredTable(
            spark, f"{folder}/entries", event_schema, BucketSpec.of_ids("saleId")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Alert on pairs with at least one new event. Events are stored last, so a replay finds the same pairs."""
        timestamped_df = batch_df.where(is_insert() | is_void()).withColumn(
            "micros", unix_micros("changedAt")
        )
        incoming_df = timestamped_df.select(*self.entries.schema.names)
        stored_df = self.entries.find(incoming_df).withColumn("isNew", lit(False))
        combined_df = incoming_df.withColumn("isNew", lit(True)).unionByName(stored_df)
        events_df = materialize(
            combined_df.groupBy(*incoming_df.columns).agg(every("isNew").alias("isNew"))
        )
        new_df = events_df.where("isNew")
        existing_df = events_df.where("not isNew")
        self.table.append(
            _match_quick_voids(new_df, events_df).union(
                _match_quick_voids(existing_df, new_df)
            ),
            batch_id,
        )
        self.entries.append(new_df, batch_id)

    def appended_tables(self) -> dict[StoredTable, str]:
        """Return the alert and event tables with their lookup keys."""
        return {self.table: "saleId", self.entries: "saleId"}


class StoreActivity(StreamJob):
    """Sessionizes each store's till activity. A gap of more than 24 hours ends a session.

    Spark's session windows would withhold a store's latest session and drop a late event that
    bridges two sessions, so sessions are stored in a table and merged with each batch.
    """

    reads = SALE_CHANGES
    schema = "storeId bigint, firstAt timestamp, lastAt timestamp, entries bigint, voids bigint"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return deduplicated events with a non-null store ID."""
        events_df = stream_df.where(isnotnull("storeId"))
        return deduplicate_stream(
            events_df.select(
                "changeId", "storeId", "changedAt", is_void().alias("isVoid")
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update sessions, pre-aggregating to one row per store and day since same-day events share a session."""
        store_daily_df = batch_df.groupBy(
            "storeId", utc_epoch_day("changedAt").alias("day")
        ).agg(
            F.min("changedAt").alias("firstAt"),
            F.max("changedAt").alias("lastAt"),
            count("*").alias("entries"),
            count_if("isVoid").alias("voids"),
        )
        self.table.overwrite(
            merge_sessions(self.table.read().unionByName(store_daily_df.drop("day"))),
            batch_id,
        )


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each store's sessions that overlap or are at most 24 hours apart."""
    store_window = Window.partitionBy("storeId").orderBy("firstAt", "lastAt")
    previous_end = F.max("lastAt").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions_df.withColumn(
        "starts", unix_micros("firstAt") - unix_micros(previous_end) > MICROS_PER_DAY
    )
    return (
        flagged_df.withColumn("spell", count_if("starts").over(store_window))
        .groupBy("storeId", "spell")
        .agg(
            F.min("firstAt").alias("firstAt"),
            F.max("lastAt").alias("lastAt"),
            *sum_columns("entries", "voids"),
        )
        .drop("spell")
    )


def _change_delta(prefix: str, taken_back: bool) -> Column:
    """Return the totals delta for the change columns under `prefix`, negated if `taken_back`, or null for a void."""
    magnitude, amount = encode_exact_amount(col(f"{prefix}netSales")).values()
    measures = {
        "liveSales": lit(1),
        "netSales": amount,
        "salesUnits": col(f"{prefix}salesUnits").cast("bigint"),
    }
    signed_measures = (
        (-measure if taken_back else measure).alias(name)
        for name, measure in measures.items()
    )
    delta = struct(
        f"{prefix}storeId",
        f"{prefix}dateId",
        magnitude.alias("magnitude"),
        *signed_measures,
    )
    return when(~is_void(f"{prefix}changeType"), delta)


def _match_quick_voids(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join inserts in `left_df` to voids of the same sale in `right_df` that follow within 24 hours."""
    epoch_day = utc_epoch_day(timestamp_micros("micros"))
    event = struct(*left_df.columns)
    inserts_df = left_df.where(is_insert()).select(
        "saleId", epoch_day.alias("day"), "changeId", event.alias("sale")
    )
    # Include the day in the join key so a void is compared only with inserts from the same or the previous day.
    candidate_days = explode(array(epoch_day, epoch_day - 1))
    voids_df = right_df.where(is_void()).select(
        "saleId", candidate_days.alias("day"), "changeId", event.alias("void")
    )

    delay_micros = col("void.micros") - col("sale.micros")
    matched_df = lookup_join(inserts_df, voids_df, ["saleId", "day"]).where(
        delay_micros.between(0, MICROS_PER_DAY)
    )
    return matched_df.select(
        col("sale.changeId").alias("insertChangeId"),
        col("void.changeId").alias("deleteChangeId"),
        "saleId",
        "sale.storeId",
        "sale.netSales",
        integer_divide(delay_micros, MICROS_PER_SECOND).alias("secondsToVoid"),
    )
