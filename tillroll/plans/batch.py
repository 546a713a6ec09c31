"""Run a batch of report specifications against one set of tables."""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    count,
    lit,
    sort_array,
)

from tillroll.concurrency import iter_concurrently
from tillroll.functions.keys import REPORT_GROUP_COLUMNS
from tillroll.functions.measures import MEASURES, totals
from tillroll.operators.calendar import report_days
from tillroll.operators.joins import lookup_join
from tillroll.operators.star_join import star_totals
from tillroll.plans.spec import InvalidSpecError, JobSpec, parse_spec
from tillroll.reports.delivery import row_totals
from tillroll.reports.weekly import nest_weeks
from tillroll.reports.yearly import lay_out_years
from tillroll.sinks.report_files import FLAT_FORMATS, NESTED_FORMATS, ReportFiles
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.files import Storage, staging_path_for, escape_glob
from tillroll.storage.workspace import materialize, new_folder, scratch_space

OUTCOME_SCHEMA = "specId bigint, status string, reportRows bigint, netSales double, salesUnits bigint"
FORMATS = {"Weekly": NESTED_FORMATS, "Yearly": FLAT_FORMATS}
LAYOUTS = {"Weekly": nest_weeks, "Yearly": lay_out_years}
OUTCOME_FILE = "_outcome.json"


class ReportBatch:
    """Writes each report to its `report_folder` under `folder`/reports and logs outcomes under `folder`/log.

    A report and its outcome are written to a hidden staging directory, renamed into place and
    then logged. This makes the batch idempotent: a rerun keeps completed reports, retries incomplete
    ones and produces the same outcomes, regardless of where the first run stopped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._storage = Storage(spark)

    def run(self, specs: DataFrame, star: Star) -> DataFrame:
        """Run the specifications (`specId`, `specText`) in id order and return the outcome log.

        Each status is 'invalid', 'bad_format', 'path_exists' or 'written'.
        """
        accepted = self._screen(
            specs.select("specId", "specText").orderBy("specId").toLocalIterator()
        )
        if accepted:
            divisions = sorted(
                {division for _, spec in accepted for division in spec.divisions}
            )
            with scratch_space(self.spark):
                weekly_totals = _shared_totals(star, divisions)
                with closing(
                    iter_concurrently(
                        self.spark,
                        lambda request: self._draft(weekly_totals, *request),
                        accepted,
                    )
                ) as staged_reports:
                    for (staging_path, outcome), (_, spec) in zip(
                        staged_reports, accepted
                    ):
                        self._publish(staging_path, outcome, self._path(spec))
        return self.log()

    def log(self) -> DataFrame:
        """Return the outcomes logged so far."""
        reader = self.spark.read.schema(OUTCOME_SCHEMA)
        log_dir = f"{self.folder}/log"
        return reader.json(
            [escape_glob(log_dir)] if self._storage.exists(log_dir) else []
        )

    def _screen(
        self, requests: Iterable[tuple[int, str | None]]
    ) -> list[tuple[int, JobSpec]]:
        """Validate the requests, log outcomes known without writing a report, and return the specifications to run."""
        accepted: dict[str, tuple[int, JobSpec]] = {}
        for spec_id, spec_text in requests:
            if self._storage.exists(self._log_path(spec_id)):
                continue
            try:
                spec = parse_spec(spec_text)
            except InvalidSpecError:
                self._record({"specId": spec_id, "status": "invalid"})
                continue
            path = self._path(spec)
            if spec.output_format not in FORMATS[spec.granularity]:
                self._record({"specId": spec_id, "status": "bad_format"})
            elif path in accepted or self._storage.exists(path):
                self._record(self._outcome_at(path, spec_id))
            else:
                accepted[path] = (spec_id, spec)
        return list(accepted.values())

    def _draft(
        self, weekly_totals: DataFrame, spec_id: int, spec: JobSpec
    ) -> tuple[str, dict]:
        if spec.divisions:
            weekly_totals = weekly_totals.where(
                arrays_overlap("listedUnder", lit(list(spec.divisions)))
            )
        sink = ReportFiles(
            staging_path_for(f"{self.folder}/reports"), spec.output_format
        )
        written_df = sink.deliver(LAYOUTS[spec.granularity](weekly_totals))
        metrics = (
            row_totals(written_df)
            .agg(count("*").alias("reportRows"), *totals(*MEASURES))
            .first()
        )
        outcome = {"specId": spec_id, "status": "written", **metrics.asDict()}
        self._storage.create_text(f"{sink.path}/{OUTCOME_FILE}", json.dumps(outcome))
        return sink.path, outcome

    def _publish(self, staging_path: str, outcome: dict, target_path: str) -> None:
        try:
            self._storage.move(staging_path, target_path)
        except FileExistsError:
            outcome = self._outcome_at(target_path, outcome["specId"])
        self._record(outcome)

    def _outcome_at(self, path: str, spec_id: int) -> dict:
        """Return the stored outcome if this specification wrote `path` in an earlier run, otherwise 'path_exists'."""
        if self._storage.exists(f"{path}/{OUTCOME_FILE}"):
            stored_outcome = json.loads(
                self._storage.read_text(f"{path}/{OUTCOME_FILE}")
            )
            if stored_outcome["specId"] == spec_id:
                return stored_outcome
        return {"specId": spec_id, "status": "path_exists"}

    def _path(self, spec: JobSpec) -> str:
        return f"{self.folder}/reports/{report_folder(spec.output_path)}"

    def _log_path(self, spec_id: int) -> str:
        return f"{self.folder}/log/{spec_id}.json"

    def _record(self, outcome: dict) -> None:
        self._storage.create_text(
            self._log_path(outcome["specId"]), json.dumps(outcome)
        )


def report_folder(path: str) -> str:
    """Map a requested output path to a directory name. Directories for different paths never collide or nest.

    Short, simple names are unchanged. Any other path becomes a readable slug, a dot and a hash of the full path.
    """
    path = posixpath.normpath(path)
    if re.fullmatch("[a-z0-9][a-z0-9_-]{0,63}", path):
        return path
    slug = "-".join(re.findall("[a-z0-9]+", path.lower()))[:64] or "report"
    return f"{slug}.{hashlib.sha256(path.encode()).hexdigest()[:32]}"


def job_spec_batch_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all requested reports and log each outcome. Pass the same `output` to resume an interrupted run."""
    warehouse = Warehouse(spark, data_dir)
    return ReportBatch(spark, output or new_folder(spark, "batch")).run(
        warehouse.job_specs(), warehouse.star()
    )


def _shared_totals(star: Star, divisions: Sequence[str]) -> DataFrame:
    """Materialize weekly totals shared by all reports in a batch, so that sales are scanned only once.

    The totals are also grouped by `listedUnder`, the requested divisions that a product belongs to.
    """
    matching_products = star.products.where(col("division").isin(list(divisions)))
    product_divisions = matching_products.groupBy("productId").agg(
        sort_array(collect_set("division")).alias("listedUnder")
    )
    enriched_star = replace(
        star,
        products=lookup_join(star.products, product_divisions, "productId", "left"),
    )
    return materialize(
        star_totals(
            enriched_star,
            report_days(star.calendar),
            [*REPORT_GROUP_COLUMNS, "weekNumber", "listedUnder"],
        )
    )
