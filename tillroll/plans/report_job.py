"""The main report job: read a specification and four CSV exports, then write the report."""

from __future__ import annotations

import json
import warnings
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.calendar import unambiguous_days
from tillroll.operators.star_join import restrict_star_to_divisions
from tillroll.plans.spec import InvalidSpecError, SpecSection, parse_spec
from tillroll.quality.integrity import enforce_loss_threshold
from tillroll.reports.delivery import write_per_key
from tillroll.reports.weekly import with_retail_calendar, weekly_report
from tillroll.reports.yearly import yearly_report
from tillroll.session import default_settings
from tillroll.sinks.report_files import ReportFiles
from tillroll.sources.exports import Exports, read_exports
from tillroll.sources.star import Star
from tillroll.storage.files import Storage

REPORTS = {"Weekly": weekly_report, "Yearly": yearly_report}

# Maps each key in a specification's optional "options" object to its RunOptions field and type.
OPTION_MEMBERS = {
    "retailWeeks": ("retail_weeks", bool),
    "filePerKey": ("file_per_key", bool),
    "multiLine": ("multi_line", bool),
    "maxLost": ("max_lost", float),
}
LOSSES_FILE = "_losses.json"

# Disable cache compression: choosing an encoding for every column is slower than re-parsing the sales.
UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for a report job.

    `retail_weeks` reports on inferred retail years and weeks. `file_per_key` writes one
    file per business key. `multi_line` allows line breaks inside quoted values.
    If `max_lost` is set, the job first checks that at most this fraction of all sales has an
    unknown key or falls outside the report's weeks, and writes the counts alongside the report.
    """

    retail_weeks: bool = False
    file_per_key: bool = False
    multi_line: bool = False
    max_lost: float | None = None

    @classmethod
    def from_spec(cls, root: SpecSection) -> RunOptions:
        """Parse a specification's options. Invalid options are ignored with a warning and never fail validation."""
        raw_options = root.members.get("options")
        parsed_options = {}
        for key, value in (
            raw_options.items()
            if isinstance(raw_options, dict)
            else [("options", raw_options)]
        ):
            field, expected_type = OPTION_MEMBERS.get(key, (None, ()))
            if isinstance(value, expected_type):
                parsed_options[field] = value
            elif value is not None:
                warnings.warn(
                    f"the specification's {key} is no usable option and is ignored",
                    stacklevel=2,
                )
        return cls(**parsed_options)


@dataclass(frozen=True)
class ReportJob:
    """A report job's input, report settings and output location."""

    exports: Exports
    divisions: Sequence[str]
    granularity: str
    output: ReportFiles
    options: RunOptions = RunOptions()

    @classmethod
    def from_spec(cls, spec_text: str | None) -> ReportJob:
        """Build a job from a JSON specification. Raise `InvalidSpecError` if it is invalid."""
        spec = parse_spec(spec_text)
        options = RunOptions.from_spec(SpecSection.parse(spec_text))
        output = ReportFiles(spec.output_path, spec.output_format)
        return cls(
            Exports(spec.base_path, *spec.files),
            spec.divisions,
            spec.granularity,
            output,
            options,
        )

    def run(self, spark: SparkSession, **choices) -> DataFrame:
        """Write the report and return the written data. Fail without side effects if the output path exists.

        `choices` are `RunOptions` fields that override the specification's options.
        """
        options = replace(self.options, **choices)
        self.output.check(spark, nested=self.granularity == "Weekly")
        star = read_exports(spark, self.exports, options.multi_line)
        if options.retail_weeks:
            star = with_retail_calendar(
                replace(star, calendar=unambiguous_days(star.calendar))
            )
        with (
            nullcontext(star) if options.max_lost is None else _persisted_star(star)
        ) as star:
            loss_counts = (
                None
                if options.max_lost is None
                else enforce_loss_threshold(star, options.max_lost)
            )
            report = REPORTS[self.granularity](
                restrict_star_to_divisions(star, self.divisions)
            )
            written_df = (
                write_per_key(report, self.output)
                if options.file_per_key
                else self.output.deliver(report)
            )
        if loss_counts:
            Storage(spark, self.output.options).create_text(
                f"{self.output.path}/{LOSSES_FILE}", json.dumps(loss_counts)
            )
        return written_df


def read_spec(spark: SparkSession, spec_path: str) -> str:
    """Read a specification file from any file system accessible to Spark."""
    if not spec_path:
        raise InvalidSpecError("the path of a job specification is required")
    try:
        return Storage(spark).read_text(spec_path)
    except FileNotFoundError:
        raise InvalidSpecError(f"there is no specification at {spec_path}") from None
    except UnicodeDecodeError:
        raise InvalidSpecError(f"{spec_path} is not UTF-8 text") from None


def run_job(spark: SparkSession, spec_path: str, **choices) -> DataFrame:
    """Run the report job defined in the JSON file at `spec_path`, passing `choices` to `ReportJob.run`."""
    return ReportJob.from_spec(read_spec(spark, spec_path)).run(spark, **choices)


@contextmanager
def _persisted_star(star: Star) -> Iterator[Star]:
    """Persist the columns needed by the data loss check and the report, and unpersist them on exit.

    Uses DISK_ONLY so that the cached sales, however large, take no executor memory from the joins.
    """
    sales = star.sales.drop("saleId")
    calendar = star.calendar.drop("dayOfMonth")
    with default_settings(
        sales.sparkSession, UNCOMPRESSED_CACHE_SETTINGS
    ), ExitStack() as stack:
        for df in (sales, calendar, star.products):
            stack.callback(df.persist(StorageLevel.DISK_ONLY).unpersist)
        yield replace(star, sales=sales, calendar=calendar)
