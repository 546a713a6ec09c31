"""Validate a table of job specifications without running them."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from tillroll.plans import spec
from tillroll.sources.warehouse import Warehouse

DECODED_SCHEMA = (
    "valid boolean, basePath string, salesFile string, calendarFile string, storeFile string, productFile string, "
    "divisions array<string>, granularity string, outputPath string, outputFormat string"
)

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(spec)


def decode_specs(specs: DataFrame) -> DataFrame:
    """Parse each `specText` and return its `specId`, a `valid` flag and the decoded fields.

    This uses the report job's own parser. Spark's JSON functions coerce numbers to strings
    and ignore trailing text, so they would accept specifications that the job rejects.
    """

    @udf(DECODED_SCHEMA, useArrow=True)
    def decode(spec_text):
        try:
            job_spec = spec.parse_spec(spec_text)
        except spec.InvalidSpecError:
            return {"valid": False}
        return {
            "valid": True,
            "basePath": job_spec.base_path,
            **dict(zip(spec.DEFAULT_FILES, job_spec.files)),
            "divisions": list(job_spec.divisions),
            "granularity": job_spec.granularity,
            "outputPath": job_spec.output_path,
            "outputFormat": job_spec.output_format,
        }

    return specs.select("specId", decode("specText").alias("decoded")).select(
        "specId", "decoded.*"
    )


def job_spec_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and decode the job specifications as the report job would, with defaults applied."""
    return decode_specs(Warehouse(spark, data_dir).job_specs())
