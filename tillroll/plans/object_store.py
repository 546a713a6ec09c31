"""Run the report job with its input, its output or both in S3-compatible buckets.

    {"input": {"S3Input": {"bucket": "exports", "prefix": "2025", "endpoint": "...", "region": "...",
                           "credentials": {"accessKey": "...", "secretKey": "...", "sessionToken": "..."}}},
     "granularity": {"Weekly": {}},
     "output": {"S3Output": {"bucket": "reports", "prefix": "weekly/2025", "format": "json"}}}

`LocalInput` and `LocalOutput` are also supported. File names and divisions are configured as
for local files. If `credentials` is omitted, the cluster's own identity is used. The cluster needs
Hadoop's S3A connector on its classpath.

Spark's default committer publishes files by renaming them, which on S3 is a slow, non-atomic
copy. The committer is configured per session, so add `spark-hadoop-cloud` to the classpath
and submit with `--conf spark.hadoop.fs.s3a.bucket.BUCKET.committer.magic.enabled=true`.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.report_job import ReportJob, RunOptions, read_spec
from tillroll.plans.spec import GRANULARITIES, InvalidSpecError, SpecSection
from tillroll.sinks.report_files import ReportFiles
from tillroll.sources.exports import Exports

BUCKET_NAME_PATTERN = re.compile(r"[a-z0-9][a-z0-9.-]{1,61}[a-z0-9]")
KEY_PROVIDER = "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
SESSION_PROVIDER = "org.apache.hadoop.fs.s3a.TemporaryAWSCredentialsProvider"


def parse_bucket_spec(spec_text: str | None) -> ReportJob:
    """Parse and validate a specification that may reference S3 buckets."""
    root = SpecSection.parse(spec_text)
    job = ReportJob(
        exports=_parse_exports(root),
        divisions=root.texts("divisions"),
        granularity=root.choice("granularity", GRANULARITIES),
        output=_parse_output(root),
        options=RunOptions.from_spec(root),
    )
    source = urlparse(job.exports.base_path)
    target = urlparse(job.output.path)
    if source.netloc == target.netloc and job.exports.options != job.output.options:
        raise InvalidSpecError(
            "specification.input and specification.output share a bucket but not its access"
        )
    return job


def run_bucket_job(spark: SparkSession, spec_path: str, **choices) -> DataFrame:
    """Run the S3 report job defined in the JSON file at `spec_path`, passing `choices` to `ReportJob.run`."""
    return parse_bucket_spec(read_spec(spark, spec_path)).run(spark, **choices)


def _parse_exports(root: SpecSection) -> Exports:
    input_type = root.choice("input", ("S3Input", "LocalInput"))
    source = root.section("input").section(input_type)
    if input_type == "LocalInput":
        return Exports(source.text("basePath"), *source.file_names())
    return Exports(
        _build_s3a_uri(source, default_prefix=""),
        *source.file_names(),
        options=_build_s3a_options(source),
    )


def _parse_output(root: SpecSection) -> ReportFiles:
    output_type = root.choice("output", ("S3Output", "LocalOutput"))
    target = root.section("output").section(output_type)
    if output_type == "LocalOutput":
        return ReportFiles(target.text("path"), target.text("format"))
    return ReportFiles(
        _build_s3a_uri(target), target.text("format"), _build_s3a_options(target)
    )


def _parse_bucket_name(location: SpecSection) -> str:
    name = location.text("bucket")
    if not BUCKET_NAME_PATTERN.fullmatch(name):
        raise InvalidSpecError(f"{location.place}.bucket is no bucket name")
    return name


def _build_s3a_uri(location: SpecSection, default_prefix: str | None = None) -> str:
    return f"s3a://{_parse_bucket_name(location)}/{location.text('prefix', default_prefix).strip('/')}".rstrip(
        "/"
    )


def _build_s3a_options(location: SpecSection) -> dict[str, str]:
    """Build per-bucket S3A options to pass to individual reads and writes.

    They are never set in the session configuration. Hadoop caches one client per bucket and process,
    so the first credentials an application uses for a bucket apply to all later access to it.
    """
    settings = {}
    for spec_key, config_key in (
        ("endpoint", "endpoint"),
        ("region", "endpoint.region"),
    ):
        if location.has(spec_key):
            settings[config_key] = location.text(spec_key)
    if location.has("credentials"):
        credentials = location.section("credentials")
        settings["access.key"] = credentials.text("accessKey")
        settings["secret.key"] = credentials.text("secretKey")
        settings["aws.credentials.provider"] = KEY_PROVIDER
        if credentials.has("sessionToken"):
            settings["session.token"] = credentials.text("sessionToken")
            settings["aws.credentials.provider"] = SESSION_PROVIDER
    return {
        f"fs.s3a.bucket.{_parse_bucket_name(location)}.{name}": value
        for name, value in settings.items()
    }
