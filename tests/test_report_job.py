"""End-to-end tests that generate report files from a job spec and CSV exports."""

from __future__ import annotations

import csv
import io
import json
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.rows import read_data_files, make_spec_json
from tests.work import measure_execution
from tillroll.functions.csv_lines import BYTE_ORDER_MARK
from tillroll.plans.object_store import run_bucket_job
from tillroll.plans.report_job import ReportJob, RunOptions, run_job
from tillroll.plans.spec import InvalidSpecError
from tillroll.quality.integrity import SalesLostError
from tillroll.reports.delivery import row_totals
from tillroll.sinks.report_files import ReportFiles, UnsupportedFormatError
from tillroll.sources.exports import MalformedRecordError, Exports, read_exports
from tillroll.sources.layouts import MissingColumnError

# Synthetic test data with some deliberately malformed values.
EXPORTS = {
    "sales.csv": (
        "saleId,netSales,salesUnits,storeId,dateId,productId\n"
        "1,10.50,1,7,100,001\n"
        "2, 2e1 ,+02, 007,101,001\n"
        "x,n/a,3.5,7,101,001\n"
        "saleId,netSales,salesUnits,storeId,dateId,productId\n"
        "4,99,9,7,100,1\n"
        "5,99,9,7,102,001\n"
        "6,-4,-1,8,100,002\n"
    ),
    "calendar.csv": (
        "datekey,datecalendarday,datecalendaryear,weeknumberofseason\r\n"
        "100,1,2024,2\r\n101,9,2024,3\r\n102,1,2024,53\r\n"
    ),
    "store.csv": f"{BYTE_ORDER_MARK}COUNTRY,note,StoreId,channel\r\nNL  ,,7,Shop\r\nDE,,8,\r\n",
    "product.csv": 'productid,division,gender,category\r\n001,SHOES,YOUTH, TRAIL\r\n002,GEAR,,"a ""b"", c "\r\n',
}
SHOES = ("2024_SHOP_SHOES_YOUTH_ TRAIL", "Shop", " TRAIL", 30.5, 3)
GEAR = ('2024_GEAR_A "B", C ', None, 'a "b", c ', -4.0, -1)


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "in").mkdir()
    for name, text in EXPORTS.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    return tmp_path


def write_spec(folder: Path, **overrides) -> str:
    (folder / "spec.json").write_text(
        make_spec_json(folder / "in", folder / "out", **overrides)
    )
    return str(folder / "spec.json")


def summary(report):
    return row_totals(report).select(
        "uniqueKey", "channel", "category", "netSales", "salesUnits"
    )


@pytest.mark.parametrize(
    ("granularity", "file_format"),
    [
        ("Weekly", "json"),
        ("Weekly", "parquet"),
        ("Weekly", "orc"),
        ("Yearly", "csv"),
        ("Yearly", "orc"),
    ],
)
def test_generates_report_from_exports(spark, folder, granularity, file_format):
    report = run_job(
        spark, write_spec(folder, granularity=granularity, file_format=file_format)
    )
    assert_same_rows(summary(report), [SHOES, GEAR])
    assert {Path(name).suffix for name in read_data_files(folder / "out")} == {
        f".{file_format}"
    }


def test_weekly_json_includes_every_week(spark, folder):
    run_job(spark, write_spec(folder, divisions=["SHOES"]))
    document = json.loads(b"".join(read_data_files(folder / "out").values()))
    weeks = {f"W{week}": 0.0 for week in range(1, 53)}
    assert document["dataRows"] == [
        {"dataRowId": "Net Sales", "dataRow": weeks | {"W2": 10.5, "W3": 20.0}},
        {"dataRowId": "Sales Units", "dataRow": weeks | {"W2": 1.0, "W3": 2.0}},
    ]


def test_yearly_csv_is_readable_by_standard_csv_parser(spark, folder):
    run_job(
        spark,
        write_spec(folder, granularity="Yearly", file_format="csv", divisions=["GEAR"]),
    )
    [content] = read_data_files(folder / "out").values()
    assert list(csv.reader(io.StringIO(content.decode()))) == [
        [
            "uniqueKey",
            "division",
            "gender",
            "category",
            "channel",
            "year",
            "Net Sales",
            "Sales (Units)",
        ],
        [GEAR[0], "GEAR", "", 'a "b", c ', "", "2024", "-4.0", "-1"],
    ]


def test_supports_custom_file_names_and_multiline_values(spark, folder):
    (folder / "in" / "articles.csv").write_text(
        'productid,division,gender,category\n002,GEAR,,"two\nlines"\n'
    )
    report = run_job(
        spark,
        write_spec(folder, files={"productFile": "articles.csv"}),
        multi_line=True,
    )
    assert_same_rows(
        summary(report), [("2024_GEAR_TWO\nLINES", None, "two\nlines", -4.0, -1)]
    )


@pytest.mark.parametrize(
    ("name", "line"),
    [
        ("product.csv", '003,GEAR,,"two\nlines"\n'),
        ("sales.csv", '7,"1""\n2",5,7,100,001\n'),
    ],
)
def test_multiline_value_raises_without_multiline_option(spark, folder, name, line):
    (folder / "in" / name).write_bytes((EXPORTS[name] + line).encode())
    with pytest.raises(
        MalformedRecordError, match=f"{name} ends inside quotes.*--multi-line"
    ):
        run_job(spark, write_spec(folder))
    assert not (folder / "out").exists()


def test_large_sales_file_with_single_line_quotes_is_splittable(spark, folder):
    (folder / "in" / "sales.csv").write_text(
        EXPORTS["sales.csv"] + '8,"1,5",1,7,100,5" nail\n' * 200
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    sales = read_exports(session, Exports(str(folder / "in"))).sales
    assert sales.rdd.getNumPartitions() > 3 and len(sales.collect()) == 207


def test_run_options_can_be_set_in_spec(spark, folder):
    (folder / "in" / "product.csv").write_text(
        EXPORTS["product.csv"] + '003,GEAR,,"two\nlines"\r\n', newline=""
    )
    options = {
        "retailWeeks": True,
        "filePerKey": True,
        "multiLine": True,
        "maxLost": 0.45,
    }
    with pytest.raises(SalesLostError):
        run_job(spark, write_spec(folder, options=options), max_lost=0.4)
    assert_same_rows(
        summary(run_job(spark, write_spec(folder, options=options))), [SHOES, GEAR]
    )
    assert len({Path(name).parent for name in read_data_files(folder / "out")}) == 2
    assert json.loads((folder / "out" / "_losses.json").read_text()) == {
        "salesRows": 7,
        "lostRows": 3,
    }


@pytest.mark.parametrize("options", [7, {"maxLost": "some"}, {"colour": True}])
def test_invalid_option_is_ignored_with_warning(options):
    with pytest.warns(UserWarning, match="no usable option"):
        assert (
            ReportJob.from_spec(make_spec_json(options=options)).options == RunOptions()
        )


def test_unmatched_division_filter_produces_empty_report(spark, folder):
    assert run_job(
        spark, write_spec(folder, file_format="parquet", divisions=["GARDEN"])
    ).isEmpty()
    assert spark.read.parquet(str(folder / "out")).columns[-1] == "dataRows"


def test_file_per_key_writes_separate_files(spark, folder):
    run_job(spark, write_spec(folder), file_per_key=True)
    keys = [
        json.loads(content)["uniqueKey"]
        for content in read_data_files(folder / "out").values()
    ]
    assert sorted(keys) == [GEAR[0], SHOES[0]]


def test_existing_output_is_not_overwritten(spark, folder):
    (folder / "out").mkdir()
    (folder / "out" / "part-0").write_text("earlier")
    with pytest.raises(FileExistsError):
        run_job(spark, write_spec(folder))
    assert read_data_files(folder / "out") == {"part-0": b"earlier"}


def test_spec_is_validated_before_reading_data(spark, tmp_path):
    with pytest.raises(InvalidSpecError, match="there is no specification"):
        run_job(spark, str(tmp_path / "absent.json"))
    with pytest.raises(InvalidSpecError, match="granularity"):
        run_job(spark, write_spec(tmp_path, granularity="Daily"))
    with pytest.raises(UnsupportedFormatError, match="csv cannot hold a nested report"):
        run_job(spark, write_spec(tmp_path, file_format="csv"))
    assert not (tmp_path / "out").exists()


def test_job_fails_when_lost_sales_exceed_threshold(spark, folder):
    with pytest.raises(
        SalesLostError,
        match="3 of 7 sales: 1 unknown_date, 1 bad_week, 1 unknown_product",
    ):
        run_job(spark, write_spec(folder), max_lost=0.4)
    assert not (folder / "out").exists()
    assert_same_rows(
        summary(run_job(spark, write_spec(folder, divisions=["GEAR"]), max_lost=0.45)),
        [GEAR],
    )


def test_lost_sales_check_does_not_rescan_exports(any_spark, folder):
    (folder / "in" / "sales.csv").write_text(
        EXPORTS["sales.csv"] + "8,1,1,7,100,001\n" * 3000
    )
    unsold_products = "".join(
        f"p{number},GEAR,ADULT,SWIM\r\n" for number in range(1000)
    )
    (folder / "in" / "product.csv").write_text(
        EXPORTS["product.csv"] + unsold_products, newline=""
    )
    metrics = measure_execution(
        any_spark,
        lambda: run_job(any_spark, write_spec(folder), multi_line=True, max_lost=0.1),
    )
    assert 4000 <= metrics.rows_read < 4200


def test_lost_sales_count_handles_null_and_duplicate_keys(any_spark, folder):
    # Synthetic test data: empty, truncated and duplicate sales, and dimension rows with duplicate or null keys.
    extra_lines = {
        "sales.csv": ",,,,,\n7,1\n8,1,1,,100,001\n9,1,1,7,100,\n6,-4,-1,8,100,002\n",
        "calendar.csv": ",1,2024,2\r\n",
        "store.csv": "DE,,8,\r\nFR,,,Shop\r\n",
        "product.csv": "001,SHOES,YOUTH, TRAIL\r\n,GEAR,,\r\n",
    }
    for name, lines in extra_lines.items():
        (folder / "in" / name).write_bytes((EXPORTS[name] + lines).encode())
    report = run_job(
        any_spark, write_spec(folder), retail_weeks=True, multi_line=True, max_lost=0.6
    )
    assert_same_rows(summary(report), [(*SHOES[:3], 61.0, 6), (*GEAR[:3], -16.0, -4)])
    assert json.loads((folder / "out" / "_losses.json").read_text()) == {
        "salesRows": 12,
        "lostRows": 7,
    }


def test_empty_sales_export_reports_no_lost_rows(spark, folder):
    (folder / "in" / "sales.csv").write_text(
        EXPORTS["sales.csv"].splitlines(keepends=True)[0]
    )
    assert run_job(spark, write_spec(folder), max_lost=0.0).isEmpty()
    assert json.loads((folder / "out" / "_losses.json").read_text()) == {
        "salesRows": 0,
        "lostRows": 0,
    }


def test_parsed_exports_are_cached_on_disk_and_unpersisted_even_on_failure(
    spark, folder, monkeypatch
):
    def get_memory_by_rdd() -> dict[int, int]:
        return {
            rdd_info.id(): rdd_info.memSize()
            for rdd_info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    memory_before = get_memory_by_rdd()
    memory_at_write = {}
    original_write = ReportFiles.write

    def record_memory_and_write(files, report):
        memory_at_write.update(get_memory_by_rdd())
        original_write(files, report)

    monkeypatch.setattr(ReportFiles, "write", record_memory_and_write)
    with pytest.raises(SalesLostError):
        run_job(spark, write_spec(folder), max_lost=0.4)
    assert get_memory_by_rdd().keys() <= memory_before.keys()
    run_job(spark, write_spec(folder), max_lost=0.45)
    assert {
        size for rdd_id, size in memory_at_write.items() if rdd_id not in memory_before
    } == {0}
    assert get_memory_by_rdd().keys() <= memory_before.keys()


def test_export_with_missing_column_is_rejected(spark, folder):
    (folder / "in" / "store.csv").write_text("storeid,country\n7,NL\n")
    with pytest.raises(MissingColumnError, match="store table lacks: channel"):
        run_job(spark, write_spec(folder))


def test_bucket_job_reads_and_writes_s3a_uris(spark, folder):
    # Simulate an object store with a Hadoop mount table that maps s3a:// URIs to two local directories.
    session = spark.newSession()
    session.conf.set(
        "fs.s3a.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    committer_factory = (
        "org.apache.hadoop.mapreduce.lib.output.FileOutputCommitterFactory"
    )
    session.conf.set("mapreduce.outputcommitter.factory.scheme.s3a", committer_factory)
    (folder / "out").mkdir()
    for bucket, name in {"exports": "in", "reports": "out"}.items():
        session.conf.set(
            f"fs.viewfs.mounttable.{bucket}.linkFallback", (folder / name).as_uri()
        )

    output_spec = {
        "S3Output": {"bucket": "reports", "prefix": "weekly", "format": "json"}
    }
    report = run_bucket_job(
        session,
        write_spec(
            folder, input={"S3Input": {"bucket": "exports"}}, output=output_spec
        ),
    )
    assert_same_rows(summary(report), [SHOES, GEAR])
    assert read_data_files(folder / "out" / "weekly")


def test_source_and_sink_options_are_passed_to_reader_and_writer(spark, folder):
    # Each directory is reachable only through a mount defined solely in its source or sink options.
    def get_mount_options(name: str) -> dict[str, str]:
        return {
            f"fs.viewfs.mounttable.{name}.link./data": (folder / name).as_uri(),
            **no_cache_options,
        }

    no_cache_options = {"fs.viewfs.impl.disable.cache": "true"}
    (folder / "out").mkdir()
    output = ReportFiles("viewfs://out/data/yearly", "json", get_mount_options("out"))
    report = ReportJob(
        Exports("viewfs://in/data", options=get_mount_options("in")),
        [],
        "Yearly",
        output,
    ).run(spark)
    assert_same_rows(summary(report), [SHOES, GEAR])
    assert read_data_files(folder / "out" / "yearly")
