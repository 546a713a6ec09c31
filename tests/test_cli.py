"""Tests for the command-line interface."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

import tillroll
from tests.comparison import assert_same_rows
from tests.rows import make_spec_json, write_parquet
from tillroll.catalog import JOBS, STREAMS
from tillroll.cli import main
from tillroll.loading.corrections import SalesTable
from tillroll.sinks.report_files import ReportFiles
from tillroll.sources.layouts import SALES
from tillroll.sources.warehouse import Warehouse

EXPORT_FILE_NAMES = {
    "raw_sales": "sales",
    "raw_calendar": "calendar",
    "raw_stores": "store",
    "products": "product",
}


def test_list_prints_every_job_with_description():
    repo_root = Path(tillroll.__file__).parents[1]
    output = subprocess.check_output(
        [sys.executable, "-m", "tillroll", "list"], cwd=repo_root, text=True
    )
    assert [line.partition(": ")[0] for line in output.splitlines()] == sorted(JOBS)


def test_report_writes_output_and_fails_if_it_exists(spark, odd_dir, tmp_path, capsys):
    for table, file_name in EXPORT_FILE_NAMES.items():
        ReportFiles(f"{tmp_path}/in/{file_name}.csv", "csv").write(
            spark.read.parquet(f"{odd_dir}/{table}.parquet")
        )
    (tmp_path / "spec.json").write_text(
        make_spec_json(tmp_path / "in", tmp_path / "out", file_format="parquet")
    )
    command = ["report", str(tmp_path / "spec.json"), "--multi-line", "--retail-weeks"]

    assert main(command) == 0
    assert (
        not spark.read.parquet(str(tmp_path / "out"))
        .where("dataRows[0].dataRow.W30 > 0")
        .isEmpty()
    )
    assert main(command) == 2
    assert "already exists" in capsys.readouterr().err


def test_report_requires_spec_argument():
    with pytest.raises(SystemExit, match="2"):
        main(["report"])


@pytest.mark.parametrize("job", ["store_ranking", "sale_files_ledger"])
def test_run_writes_job_result(spark, odd_dir, tmp_path, job):
    assert main(["run", job, odd_dir, str(tmp_path / "out")]) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), JOBS[job](spark, odd_dir)
    )


@pytest.mark.usefixtures("spark")
def test_run_prints_result_when_output_path_is_omitted(odd_dir, capsys):
    assert main(["run", "report_loss_reconciliation", odd_dir]) == 0
    assert "unknown_store" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_run_reports_missing_table(tmp_path, capsys):
    assert main(["run", "orphan_sales", str(tmp_path)]) == 2
    assert "sale_history.parquet" in capsys.readouterr().err


def test_stream_processes_available_files(spark, odd_dir, tmp_path):
    sale = (1, 2.0, 3, 4, 5, "006")
    write_parquet(tmp_path / "feed" / "first.parquet", SALES, [sale, sale])
    assert (
        main(
            [
                "stream",
                "sales_dedup",
                odd_dir,
                str(tmp_path / "feed"),
                str(tmp_path / "job"),
            ]
        )
        == 0
    )
    assert_same_rows(
        STREAMS["sales_dedup"](
            Warehouse(spark, odd_dir), str(tmp_path / "job")
        ).result(),
        [sale],
    )


def test_stream_compaction_preserves_deduplication_state(spark, odd_dir, tmp_path):
    sales = [(sale_id, 2.0, 3, 4, 5, "006") for sale_id in range(3)]
    command = [
        "stream",
        "sales_dedup",
        odd_dir,
        str(tmp_path / "feed"),
        str(tmp_path / "job"),
        "--compact",
    ]
    job = STREAMS["sales_dedup"](Warehouse(spark, odd_dir), str(tmp_path / "job"))
    write_parquet(tmp_path / "feed" / "first.parquet", SALES, sales[:2])
    assert main(command) == 0
    first_run_files = job.result().inputFiles()

    write_parquet(tmp_path / "feed" / "second.parquet", SALES, sales[1:])
    assert main(command) == 0
    assert set(first_run_files).isdisjoint(job.result().inputFiles())
    assert_same_rows(job.result(), sales)


@pytest.mark.usefixtures("spark")
def test_archive_is_created_and_rebuilt(odd_dir, tmp_path):
    command = ["archive", odd_dir, str(tmp_path / "archive")]
    assert main(command) == 0 and main([*command, "--rebuild", "2024"]) == 0
    assert len(list((tmp_path / "archive" / "_replaced").glob("year=2024/*"))) == 1


def test_compact_requires_existing_table_and_preserves_rows(spark, odd_dir, tmp_path):
    assert main(["compact", str(tmp_path)]) == 2
    sales = SalesTable(spark, str(tmp_path))
    sales.start_from(Warehouse(spark, odd_dir).sales())
    original_df = sales.table.read()
    assert main(["compact", str(tmp_path)]) == 0
    assert sales.table.version == 2
    assert_same_rows(sales.table.read(), original_df)
