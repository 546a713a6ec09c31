"""Load the exports into a star schema in which every sale references exactly one date, store and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from tillroll.concurrency import run_concurrently
from tillroll.functions.measures import COUNT_AND_MEASURES, MEASURES, totals
from tillroll.operators.joins import lookup_join_null_safe
from tillroll.operators.latest import first_per_key
from tillroll.sinks.stored_table import StoredTable
from tillroll.sources.layouts import CALENDAR, PRODUCTS, SALES, STORES
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import materialize, new_folder, scratch_space

# The first column of each layout is the dimension's natural key.
DIMENSIONS = {"date": CALENDAR, "store": STORES, "product": PRODUCTS}
FACT_SCHEMA = "saleId bigint, netSales double, salesUnits int, dateKey bigint, storeKey bigint, productKey bigint"


class StarSchema:
    """Three dimension tables (`members`) and a `sales` fact table that references them by surrogate key (`memberKey`).

    Natural keys found in sales but not in their dimension get a `placeholder` member, as does the null key.
    Surrogate keys are stable across loads, and a placeholder is filled in when its attributes arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.sales = StoredTable(spark, f"{folder}/sales", FACT_SCHEMA)
        self.members = {
            name: StoredTable(
                spark,
                f"{folder}/{name}",
                f"memberKey bigint, placeholder boolean, {layout.schema}",
            )
            for name, layout in DIMENSIONS.items()
        }

    def load(self, exports: Star) -> None:
        """Overwrite the fact table with the exported sales. Dimensions load first, so a failure leaves no orphaned facts."""
        sources = dict(
            zip(DIMENSIONS, (exports.calendar, exports.stores, exports.products))
        )
        with scratch_space(self.spark):
            run_concurrently(
                self.spark,
                lambda name: self._enrol(name, sources[name], exports.sales),
                DIMENSIONS,
            )
            facts = exports.sales
            for name, layout in DIMENSIONS.items():
                key_lookup = (
                    self.members[name]
                    .read()
                    .select(layout.names[0], col("memberKey").alias(f"{name}Key"))
                )
                facts = lookup_join_null_safe(facts, key_lookup, layout.names[:1])
            self.sales.overwrite(facts)

    def summary(self) -> DataFrame:
        """Return every dimension member with its attributes as strings and its sales row count, amount and units."""
        foreign_keys = (
            struct(lit(name).alias("dimension"), col(f"{name}Key").alias("key"))
            for name in DIMENSIONS
        )
        facts = self.sales.read().select(
            inline(array(*foreign_keys)).alias("dimension", "memberKey"), *MEASURES
        )
        member_totals = facts.groupBy("dimension", "memberKey").agg(
            count("*").alias("salesRows"), *totals(*MEASURES)
        )
        days, stores, products = map(self._listed, DIMENSIONS)
        members = (
            days.union(stores)
            .union(products)
            .join(member_totals, ["dimension", "memberKey"], "left")
        )
        return members.fillna(0, COUNT_AND_MEASURES).select(
            *days.columns, *COUNT_AND_MEASURES
        )

    def _enrol(self, name: str, source: DataFrame, sales: DataFrame) -> None:
        natural_key, *attributes = DIMENSIONS[name].names
        existing = self.members[name].read()
        attribute_struct = struct(*attributes)
        candidates = existing.select(
            natural_key,
            "memberKey",
            when(~col("placeholder"), attribute_struct).alias("before"),
        )
        for incoming in (
            first_per_key(source, natural_key, attributes).select(
                natural_key, attribute_struct.alias("now")
            ),
            sales.select(natural_key).distinct(),
            self.spark.range(1).select(lit(None).alias(natural_key)),
        ):
            candidates = candidates.unionByName(incoming, allowMissingColumns=True)
        members = candidates.groupBy(natural_key).agg(
            *(F.max(column).alias(column) for column in ("memberKey", "before", "now"))
        )

        new_surrogate_key = (
            existing.agg(zeroifnull(F.max("memberKey"))).first()[0]
            + 1
            + monotonically_increasing_id()
        )
        # Materialize first so that the generated keys are deterministic across task retries.
        current = materialize(members).withColumn("now", coalesce("now", "before"))
        keyed = current.withColumns(
            {
                "memberKey": coalesce("memberKey", new_surrogate_key),
                "placeholder": isnull("now"),
            }
        )
        self.members[name].overwrite(
            keyed.select("memberKey", "placeholder", natural_key, "now.*")
        )

    def _listed(self, name: str) -> DataFrame:
        natural_key, *attributes = (
            col(column).cast("string") for column in DIMENSIONS[name].names
        )
        attribute_array = when(~col("placeholder"), array(*attributes)).alias(
            "attributes"
        )
        members = self.members[name].read()
        return members.select(
            lit(name).alias("dimension"),
            natural_key.alias("naturalKey"),
            *members.columns[:2],
            attribute_array,
        )


def star_schema_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the four exports into a star schema with stable surrogate keys, and return sales totals per dimension member."""
    tables = Warehouse(spark, data_dir)
    star_schema = StarSchema(spark, output or new_folder(spark, "star"))
    star_schema.load(
        tables.exported_dimensions().with_sales(SALES.typed(tables.raw_sales()))
    )
    return star_schema.summary()
