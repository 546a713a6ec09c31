"""Final weekly totals from a sales stream, with bounded lateness so that state for old weeks can be evicted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from tillroll.functions.keys import KEY_ATTRIBUTES
from tillroll.functions.measures import COUNT_AND_MEASURES, totals
from tillroll.functions.periods import MICROS_PER_DAY
from tillroll.operators.calendar import epoch_days, report_days
from tillroll.operators.star_join import joined_totals, join_days
from tillroll.sinks.stored_table import StoredTable
from tillroll.sources.layouts import SALE_HISTORY
from tillroll.sources.star import Dimensions
from tillroll.storage.workspace import materialize
from tillroll.streaming.base import StreamJob

DAYS_PER_WEEK, DAYS_OF_LATENESS = 7, 14
# Weekday of epoch day 0 (Thursday, 1 January 1970), where Sunday is 0.
EPOCH_WEEKDAY = 4
AGGREGATION_KEYS = ("weekStart", *KEY_ATTRIBUTES)


class ClosedWeeks(StreamJob):
    """Emits each week's final totals once, when the latest load time is at least 14 days past the week's end.

    Weeks start on Sunday, UTC. Sales loaded at or after their week's deadline go to the `late`
    table, as do out-of-order sales that arrive after their week has closed. Running totals are
    kept only for open weeks, in the `open` table.
    """

    reads = SALE_HISTORY
    schema = (
        "weekStart timestamp, channel string, division string, gender string, category string, "
        "salesRows bigint, netSales double, salesUnits bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, dimensions: Dimensions):
        super().__init__(spark, folder)
        self.described = {
            "storeId": dimensions.stores,
            "productId": dimensions.products,
        }
        self.open = StoredTable(spark, f"{folder}/open", self.schema)
        self.late = StoredTable(
            spark, f"{folder}/late", f"{SALE_HISTORY.schema}, weekStart timestamp"
        )
        self.clock = StoredTable(spark, f"{folder}/clock", "micros bigint")

        days_df = epoch_days(dimensions.calendar).join(
            report_days(dimensions.calendar), "dateId", "left_semi"
        )
        week_start_day = col("epochDay") - pmod(
            col("epochDay") + EPOCH_WEEKDAY, lit(DAYS_PER_WEEK)
        )
        self.days = days_df.select(
            "dateId",
            timestamp_micros(week_start_day * lit(MICROS_PER_DAY)).alias("weekStart"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Close expired weeks. Open weeks and the high-water mark are saved last, so a replay closes the same weeks."""
        loaded_at = unix_micros("loadedAt")
        deadline = (
            unix_micros("weekStart")
            + (DAYS_PER_WEEK + DAYS_OF_LATENESS) * MICROS_PER_DAY
        )
        load_times_df = self.clock.read().unionByName(
            batch_df.select(loaded_at.alias("loaded")), allowMissingColumns=True
        )
        previous_max, batch_max = (
            lit(micros).cast("bigint")
            for micros in load_times_df.groupBy().max("micros", "loaded").first()
        )
        high_water_mark = greatest(previous_max, batch_max)
        is_late = greatest(previous_max, loaded_at) >= deadline

        sales_df = join_days(batch_df, materialize(self.days.dropna()))
        weekly_df = self.open.read().unionByName(self._totals(sales_df.where(~is_late)))
        weekly_df = materialize(
            weekly_df.groupBy(*AGGREGATION_KEYS).agg(*totals(*COUNT_AND_MEASURES))
        )
        self.late.append(sales_df.where(is_late), batch_id)
        self.table.append(weekly_df.where(deadline <= high_water_mark), batch_id)
        self.open.overwrite(weekly_df.where(deadline > high_water_mark), batch_id)
        self.clock.overwrite(
            self.spark.range(1, numPartitions=1).select(
                high_water_mark.alias("micros")
            ),
            batch_id,
        )

    def appended_tables(self) -> dict[StoredTable, str]:
        """Return the tables of closed weeks and late sales with their lookup keys."""
        return {self.table: "weekStart", self.late: "weekStart"}

    def result(self) -> DataFrame:
        """Return the union of closed-week totals and late-sale totals, distinguished by the `late` flag."""
        closed_df = self.table.read().withColumn("late", lit(False))
        late_df = (
            self._totals(self.late.read())
            .fillna(0, COUNT_AND_MEASURES)
            .withColumn("late", lit(True))
        )
        return closed_df.unionByName(late_df).select(
            *AGGREGATION_KEYS, "late", *COUNT_AND_MEASURES
        )

    def _totals(self, sales_df: DataFrame) -> DataFrame:
        return joined_totals(
            sales_df.withColumn("salesRows", lit(1)),
            self.described,
            AGGREGATION_KEYS,
            COUNT_AND_MEASURES,
        )
