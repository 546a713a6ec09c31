"""Archive of the yearly report, partitioned so that a closed year can be rebuilt independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.functions.keys import (
    REPORT_HEADER_COLUMNS,
    REPORT_HEADER_SCHEMA,
    REPORT_GROUP_COLUMNS,
    unique_key,
)
from tillroll.functions.measures import MEASURES
from tillroll.operators.calendar import report_days
from tillroll.operators.star_join import star_totals
from tillroll.sources.star import Star
from tillroll.storage.files import Storage, staging_path_for, escape_glob

SCHEMA = f"{REPORT_HEADER_SCHEMA}, netSales double, salesUnits bigint"


class YearlyArchive:
    """Yearly totals stored as Parquet, partitioned by year."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, star: Star) -> None:
        """Write all years. Fails if the archive already exists."""
        _build_report(star, report_days(star.calendar)).write.partitionBy(
            "year"
        ).parquet(self.path)

    def rebuild(self, star: Star, year: int) -> None:
        """Overwrite one year's partition, backing up the previous version under `_replaced`.

        Other partitions are not modified, and sales files outside the year's range of
        date keys are skipped. If interrupted, rerun to recover.
        """
        days = report_days(star.calendar).where(col("year") == year)
        min_date_id, max_date_id = days.agg(F.min("dateId"), F.max("dateId")).first()
        partition_path = f"{self.path}/year={year}"
        staging_path = staging_path_for(partition_path)
        _build_report(
            star.where(col("dateId").between(min_date_id, max_date_id)), days
        ).drop("year").write.parquet(staging_path)

        storage = Storage(self.spark)
        if storage.exists(partition_path):
            backup_dir = f"{self.path}/_replaced/year={year}"
            storage.move(
                partition_path, f"{backup_dir}/{len(storage.names(backup_dir)):06d}"
            )
        storage.move(staging_path, partition_path)

    def read(self) -> DataFrame:
        """Read all years, using the latest backup for any partition left missing by an interrupted rebuild."""
        storage = Storage(self.spark)
        reader = self.spark.read.schema(SCHEMA)
        yearly = reader.parquet(escape_glob(self.path))
        for partition_name in set(storage.names(f"{self.path}/_replaced")) - set(
            storage.names(self.path)
        ):
            backup_dir = f"{self.path}/_replaced/{partition_name}"
            if partition_name.startswith("year=") and (
                versions := storage.names(backup_dir)
            ):
                latest_backup = reader.parquet(
                    escape_glob(f"{backup_dir}/{versions[-1]}")
                )
                yearly = yearly.unionByName(
                    latest_backup.withColumn(
                        "year", lit(int(partition_name.removeprefix("year=")))
                    )
                )
        return yearly.select(*REPORT_HEADER_COLUMNS, *MEASURES)


def _build_report(star: Star, days: DataFrame) -> DataFrame:
    return (
        star_totals(star, days, REPORT_GROUP_COLUMNS)
        .withColumn("uniqueKey", unique_key())
        .select(*REPORT_HEADER_COLUMNS, *MEASURES)
    )
