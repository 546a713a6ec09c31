"""Read and write report files in JSON, CSV, Parquet, ORC or any other format the session supports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, StructType

from tillroll.sources.exports import CSV_DIALECT
from tillroll.storage.files import Storage, escape_glob

NESTED_FORMATS = ("json", "parquet", "orc")
FLAT_FORMATS = (*NESTED_FORMATS, "csv")

# Disable the per-file record limit, which would split the caller's partitions across files.
NO_FILE_SPLIT_OPTIONS = {"maxRecordsPerFile": "0"}
WRITE_OPTIONS = {"csv": CSV_DIALECT, "json": {"ignoreNullFields": "false"}}
# Use a null marker that is never written, so missing values read as null and "" as an empty string.
READ_OPTIONS = {
    "csv": {**CSV_DIALECT, "multiLine": "true", "lineSep": "\n", "nullValue": "\uffff"}
}


class UnsupportedFormatError(ValueError):
    """Raised when the output format does not support the report's schema."""


@dataclass(frozen=True)
class ReportFiles:
    """A report's output directory and format. `options` are file system settings, such as credentials."""

    path: str
    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def check(self, spark: SparkSession, nested: bool) -> None:
        """Fail fast if a nested report targets CSV or the output path already exists."""
        if nested and self.format.lower() == "csv":
            raise UnsupportedFormatError(
                f"csv cannot hold a nested report; choose one of {', '.join(NESTED_FORMATS)}, or the flat sheet"
            )
        if Storage(spark, self.options).exists(self.path):
            raise FileExistsError(f"{self.path} already exists")

    def write(self, report: DataFrame, *partition_by: str) -> None:
        """Write one file per partition of the report. Never overwrites an existing path."""
        self.check(
            report.sparkSession,
            any(
                not isinstance(column.dataType, AtomicType) for column in report.schema
            ),
        )
        options = {
            **NO_FILE_SPLIT_OPTIONS,
            **WRITE_OPTIONS.get(self.format.lower(), {}),
            **self.options,
        }
        report.write.format(self.format).options(**options).partitionBy(
            *partition_by
        ).save(self.path)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Recursively read all files in the report directory."""
        options = {
            "recursiveFileLookup": "true",
            **READ_OPTIONS.get(self.format.lower(), {}),
            **self.options,
        }
        return (
            spark.read.format(self.format)
            .options(**options)
            .schema(schema)
            .load(escape_glob(self.path))
        )

    def deliver(self, report: DataFrame) -> DataFrame:
        """Write the report and read it back from the output files."""
        self.write(report)
        return self.read(report.sparkSession, report.schema)
