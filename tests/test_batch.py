"""Tests for running a batch of job specs and resuming after a crash."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows
from tests.rows import PRODUCTS, read_data_files, create_df, make_spec_json, create_star
from tests.stops import stopped_before
from tillroll.plans.batch import ReportBatch, job_spec_batch_run, report_folder

SALES = [(1, 10.0, 1, 10, 1, "001"), (2, 5.0, 2, 12, 2, "003")]
NOT_WRITTEN = (None, None, None)

REQUESTS = {
    1: (make_spec_json(path="a", file_format="csv"), "bad_format", *NOT_WRITTEN),
    2: (make_spec_json(path="a"), "written", 3, 20.0, 5),
    3: (make_spec_json(path="a", granularity="Yearly"), "path_exists", *NOT_WRITTEN),
    4: ("{", "invalid", *NOT_WRITTEN),
    5: (
        make_spec_json(
            path="../b", granularity="Yearly", file_format="csv", divisions=["GEAR"]
        ),
        "written",
        2,
        10.0,
        4,
    ),
    6: (
        make_spec_json(path="c", granularity="Yearly", divisions=["GARDEN"]),
        "written",
        0,
        0.0,
        0,
    ),
    7: (make_spec_json(path="d", files={"salesFile": 1}), "invalid", *NOT_WRITTEN),
}
EXPECTED_OUTCOMES = [(spec_id, *outcome) for spec_id, (_, *outcome) in REQUESTS.items()]


def run_batch(spark, output_dir):
    specs = create_df(
        spark,
        "specId bigint, specText string",
        [(spec_id, REQUESTS[spec_id][0]) for spec_id in reversed(REQUESTS)],
    )
    star = create_star(
        spark, SALES, products=[*PRODUCTS, ("003", "EXTRAS", None, None)]
    )
    return ReportBatch(spark, str(output_dir)).run(specs, star)


def test_logs_every_spec_and_writes_only_accepted_reports(spark, tmp_path):
    assert_same_rows(run_batch(spark, tmp_path), EXPECTED_OUTCOMES)
    assert sorted(path.name for path in (tmp_path / "reports").iterdir()) == [
        "a",
        report_folder("../b"),
        "c",
    ]


@pytest.mark.parametrize("step", [r"/reports/b\.\w+$", "/log/5.json$"])
def test_batch_resumes_after_crash_with_same_outcomes(spark, tmp_path, step):
    with stopped_before(step):
        run_batch(spark, tmp_path)
    committed_files = read_data_files(tmp_path / "reports" / "a")
    assert committed_files

    assert_same_rows(run_batch(spark, tmp_path), EXPECTED_OUTCOMES)
    assert read_data_files(tmp_path / "reports" / "a") == committed_files


def test_distinct_paths_of_any_length_do_not_collide_or_nest(spark, tmp_path):
    paths = ["a/b", "a", "../c", "c", "d", "d/e", "D", "報" * 30, "報" * 300]
    spec_texts = [
        make_spec_json(path=path, granularity="Yearly") for path in [*paths, "./d/"]
    ]
    specs = create_df(spark, "specId bigint, specText string", enumerate(spec_texts))
    log = ReportBatch(spark, str(tmp_path)).run(specs, create_star(spark, SALES))
    assert [row.status for row in sorted(log.collect())] == ["written"] * len(paths) + [
        "path_exists"
    ]
    for path in paths:
        assert (
            b"".join(
                read_data_files(tmp_path / "reports" / report_folder(path)).values()
            ).count(b"\n")
            == 2
        )


def test_empty_batch_returns_empty_log(spark, empty_dir):
    assert job_spec_batch_run(spark, empty_dir).isEmpty()
