"""Tests for streaming jobs: late, duplicate and out-of-order rows, and recovery from worst-case crashes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows
from tests.rows import STORES, at, create_df, create_star, write_parquet
from tests.stops import SimulatedCrash, stopped_before
from tests.work import measure_execution
from tillroll.functions.csv_lines import BYTE_ORDER_MARK
from tillroll.reports.weekly import weekly_report
from tillroll.sources.feeds import validate_and_drop_headers
from tillroll.sources.layouts import PRODUCT_CHANGES, SALES
from tillroll.sources.star import Dimensions
from tillroll.streaming.base import StreamJob
from tillroll.streaming.changes import (
    CorrectedTotals,
    QuickVoids,
    RollingChannelSales,
    StoreActivity,
)
from tillroll.streaming.closed_weeks import ClosedWeeks
from tillroll.streaming.reclassified import ReclassifiedTotals, union_streams
from tillroll.streaming.sales import SalesDeduplicator, LiveWeeklyReport, SalesIntake


def make_change_event(
    change_id, operation, sale_id, hour, amount=None, store=10, day=1
) -> tuple:
    values = (
        (None, None, store, None, None)
        if operation == "delete"
        else (amount, 1, store, day, "001")
    )
    return change_id, operation, sale_id, *values, at(hour), at(999)


def dimensions(spark) -> Dimensions:
    star = create_star(spark, [], stores=[*STORES, STORES[2]])
    return Dimensions(star.calendar, star.stores, star.products)


def deliver(job: StreamJob, path: Path, batch) -> None:
    if isinstance(batch, str):
        path.parent.mkdir(exist_ok=True)
        path.write_text(f"{','.join(job.reads.names)}\n{batch}")
    else:
        write_parquet(path, job.reads, batch)


def run_with_simulated_crash(
    create_job, folder: Path, batches, stop_before: str | None = None
):
    """Process three batches, each with a new job instance, and return the final result.

    The second run crashes before writing to `stop_before` or, by default, after writing all
    output but before Spark commits the batch. The third run replays that batch.
    """
    feed_dir = folder / "feed"

    def run_batch(batch_id: int, job: StreamJob):
        deliver(job, feed_dir / f"batch-{batch_id}", batches[batch_id])
        return job.catch_up(job.watch(str(feed_dir)))

    first_job, second_job, third_job = (
        create_job(str(folder / "job")) for _ in batches
    )
    run_batch(0, first_job)
    if stop_before:
        with stopped_before(stop_before):
            run_batch(1, second_job)
    else:
        original_apply = second_job.apply

        def apply_and_crash(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise SimulatedCrash("stopped after the batch")

        second_job.apply = apply_and_crash
        with pytest.raises(StreamingQueryException, match="stopped after the batch"):
            run_batch(1, second_job)
    return run_batch(2, third_job)


def test_live_report_matches_batch_report(any_spark, tmp_path):
    batches = [
        [(1, 10.0, 1, 10, 2, "001"), (2, 7.0, 1, 12, 3, "003")],
        [(3, 2.5, 2, 11, 1, "002"), (4, 1.0, 1, 99, 1, "001")],
        [(1, 10.0, 1, 10, 2, "001"), (5, None, None, 12, 1, "001")],
    ]
    dims = dimensions(any_spark)
    live_report = run_with_simulated_crash(
        lambda folder: LiveWeeklyReport(any_spark, folder, dims), tmp_path, batches
    )
    all_sales = create_star(
        any_spark, [sale for batch in batches for sale in batch]
    ).sales
    assert_same_rows(live_report, weekly_report(dims.with_sales(all_sales)))


def test_ingestion_routes_each_row_exactly_once(spark, tmp_path):
    # Some rows are deliberately invalid.
    batches = [
        "1,5,1,12,1,001\n2,n/a,1,10,1,001\n",
        "3,6,1,10,1,001\n4,1,1,99,9,x\n",
        "5,2,1,99,1,x\n6,3,1,10,1,1\n",
    ]

    def create_job(folder: str) -> SalesIntake:
        return SalesIntake(spark, folder, dimensions(spark))

    assert_same_rows(
        run_with_simulated_crash(
            create_job, tmp_path, batches, stop_before="/quarantine/versions/"
        ),
        [
            (1, "accepted", 2, 11.0, 2),
            (1, "missing_value", 1, 0.0, 1),
            (9, "unknown_date", 1, 1.0, 1),
            (1, "unknown_store", 1, 2.0, 1),
            (1, "unknown_product", 1, 3.0, 1),
        ],
    )
    quarantined_df = create_job(str(tmp_path / "job")).quarantine.read()
    assert quarantined_df.where("saleId = 2").first().original.netSales == "n/a"


def test_file_with_bad_header_is_quarantined_while_other_files_load(spark, tmp_path):
    session = spark.newSession()
    feed_dir = tmp_path / "feed"
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    job = SalesIntake(session, str(tmp_path / "job"), dimensions(session))
    deliver(job, feed_dir / "with", "1,5,1,10,1,001\n" * 20)
    # The columns are deliberately reordered. Parsed by position, the row would look like a valid sale.
    (feed_dir / "reordered").write_text(
        "netSales,saleId,salesUnits,storeId,dateId,productId\n9,2,1,10,1,001\n"
    )
    job.catch_up(job.watch(str(feed_dir)))
    deliver(job, feed_dir / "after", "3,7,1,10,1,001\n")
    totals = job.catch_up(job.watch(str(feed_dir)))
    assert_same_rows(
        totals, [(1, "accepted", 21, 107.0, 21), (None, "bad_header", 1, 0.0, 0)]
    )
    [quarantined_row] = job.quarantine.read().collect()
    assert quarantined_row.faultyFile.endswith(
        "/reordered"
    ) and quarantined_row.original[:2] == ("9", "2")


def test_ingestion_reads_each_batch_once(spark, tmp_path):
    job = SalesIntake(spark, str(tmp_path / "job"), dimensions(spark))
    read_counts = []
    original_apply = job.apply
    job.apply = lambda df, batch_id: read_counts.append(
        measure_execution(spark, lambda: original_apply(df, batch_id)).rows_read
    )
    for name in ("one", "other"):
        deliver(job, tmp_path / "feed" / name, "1,5,1,10,1,001\n2,5,1,99,1,001\n" * 500)
    totals = job.catch_up(job.watch(str(tmp_path / "feed")))
    assert_same_rows(
        totals,
        [(1, "accepted", 1000, 5000.0, 1000), (1, "unknown_store", 1000, 5000.0, 1000)],
    )
    assert 2000 <= sum(read_counts) < 2200


@pytest.mark.parametrize("multi_line", [False, True])
def test_only_first_record_of_file_is_treated_as_header(
    any_spark, tmp_path, multi_line
):
    # Synthetic test data, deliberately malformed.
    header = ",".join(SALES.names) + "\n"
    sale = "1,5,1,10,1,001\n"
    files = {
        "empty": "",
        "bare": header,
        "marked": BYTE_ORDER_MARK + header.upper() + sale,
        "joined": header + sale + header + sale + ",,,,,\n" + "2,5\n",
        "headless": sale + " 3,5.0,1,10,1,001\n" + header,
    }
    (tmp_path / "feed").mkdir()
    for name, text in files.items():
        (tmp_path / "feed" / name).write_bytes(text.encode())
    job = SalesIntake(any_spark, str(tmp_path / "job"), dimensions(any_spark))
    job.catch_up(job.watch(str(tmp_path / "feed"), multi_line=multi_line))

    assert_same_rows(job.table.read(), [(1, 5.0, 1, 10, 1, "001")] * 3)
    select_exprs = (
        "saleId",
        "productId",
        "outcome",
        "original.saleId",
        "substring_index(faultyFile, '/', -1)",
    )
    assert_same_rows(
        job.quarantine.read().selectExpr(*select_exprs).collect(),
        [
            (None, "productId", "missing_value", "saleId", None),
            (None, None, "missing_value", None, None),
            (2, None, "missing_value", "2", None),
            (None, None, "bad_header", " 3", "headless"),
            (None, None, "bad_header", "saleId", "headless"),
        ],
    )


def test_headers_are_detected_when_not_provided(spark):
    sale = ("1", "5", "1", "10", "1", "001")
    records = [
        (*SALES.names, ("a", 0)),
        (*sale, ("a", 64)),
        (*sale, ("b", 0)),
        (*sale, ("b", 0)),
        (*sale, ("c", 64)),
    ]
    batch_df = create_df(
        spark, f"{SALES.text_schema}, source struct<file string, start bigint>", records
    ).coalesce(1)
    assert_same_rows(
        validate_and_drop_headers(batch_df, SALES),
        [(*sale, None), (*sale, "b"), (*sale, "c")],
    )


def test_deduplicates_sales_across_restarts(any_spark, tmp_path):
    sale = (1, 0.0, 1, 10, 1, "001")
    repriced = (1, 9.0, 1, 10, 1, "001")
    id_only = (2, *[None] * 5)
    null_id_sale = (None, *sale[1:])
    batches = [
        [sale, sale, null_id_sale],
        [repriced, id_only, null_id_sale],
        [(1, -0.0, *sale[2:]), repriced, id_only],
    ]
    deduplicated_df = run_with_simulated_crash(
        lambda folder: SalesDeduplicator(any_spark, folder), tmp_path, batches
    )
    assert_same_rows(
        deduplicated_df, [sale, repriced, id_only, null_id_sale, null_id_sale]
    )


def test_deduplicates_small_batch_against_large_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    existing_sales = [(key, 1.0, 1, 10, 1, "001") for key in range(0, 4000, 2)]
    new_sales = [(7, 1.0, 1, 10, 1, "001"), (8, 2.0, 1, 10, 1, "001")]
    job = SalesDeduplicator(session, str(tmp_path))
    for batch_id, sales in enumerate(
        [existing_sales, [existing_sales[3], *new_sales, existing_sales[900]]]
    ):
        job.apply(create_star(session, sales).sales, batch_id)
    assert_same_rows(job.result(), existing_sales + new_sales)


@pytest.mark.parametrize("stop_before", [None, "/applied/versions/"])
def test_corrections_retract_previous_values(spark, tmp_path, stop_before):
    batches = [
        [
            make_change_event(1, "insert", 1, 0, 1e18),
            make_change_event(2, "insert", 2, 0, 0.25),
            make_change_event(3, "insert", 3, 0, 4.0, store=11),
        ],
        [
            make_change_event(5, "update", 1, 2, 8.0, day=2),
            make_change_event(6, "delete", 3, 2),
            make_change_event(7, "delete", 4, 2),
        ],
        [
            make_change_event(4, "update", 1, 2, 99.0),
            make_change_event(2, "insert", 2, 0, 0.25),
            make_change_event(8, "insert", 4, 1, 99.0),
        ],
    ]
    calendar = dimensions(spark).calendar
    totals = run_with_simulated_crash(
        lambda folder: CorrectedTotals(spark, folder, calendar),
        tmp_path,
        batches,
        stop_before,
    )
    assert_same_rows(
        totals, [(10, 2024, "W3", 1, 0.25, 1), (10, 2024, "W4", 1, 8.0, 1)]
    )


def test_amounts_beyond_decimal_range_are_added_and_retracted_without_precision_loss(
    spark, tmp_path
):
    job = CorrectedTotals(spark, str(tmp_path), dimensions(spark).calendar)
    inserts = [
        make_change_event(key, "insert", key, 0, amount)
        for key, amount in enumerate([0.25, 1e26, 3e20, -1.7e308])
    ]
    batches = [
        inserts,
        [make_change_event(5, "delete", 3, 1)],
        [make_change_event(6, "delete", 1, 1), make_change_event(7, "delete", 2, 1)],
    ]
    for batch_id, (batch, active_count, amount) in enumerate(
        zip(batches, (4, 3, 1), (-1.7e308, 1.000003e26, 0.25))
    ):
        job.apply(create_df(spark, job.reads.schema, batch), batch_id)
        assert_same_rows(
            job.result(), [(10, 2024, "W3", active_count, amount, active_count)]
        )


def test_sale_counts_in_seven_windows_regardless_of_lateness(spark, tmp_path):
    on_time = make_change_event(1, "insert", 1, 24, 1.0)
    late = make_change_event(2, "insert", 2, 23.99, 2.0)
    batches = [
        [on_time],
        [make_change_event(3, "delete", 1, 2400), late],
        [on_time, late, make_change_event(4, "insert", 3, 0, 4.0, 99)],
    ]
    stores = dimensions(spark).stores
    windows = run_with_simulated_crash(
        lambda folder: RollingChannelSales(spark, folder, stores), tmp_path, batches
    )
    expected_totals = {
        -6: (1, 2.0, 1),
        **dict.fromkeys(range(-5, 1), (2, 3.0, 2)),
        1: (1, 1.0, 1),
    }
    assert_same_rows(
        windows,
        [
            (at(days=day), at(days=day + 7), "Shop", *row)
            for day, row in expected_totals.items()
        ],
    )


@pytest.mark.parametrize("stop_before", [None, "/entries/versions/"])
def test_voids_within_24_hours_alert_once_regardless_of_arrival_order(
    spark, tmp_path, stop_before
):
    batches = [
        [
            make_change_event(1, "insert", 1, 0, 5.0),
            make_change_event(2, "delete", 2, 30),
            make_change_event(3, "insert", 3, 100, None),
        ],
        [
            make_change_event(4, "delete", 1, 24),
            make_change_event(5, "delete", 1, 24.001),
            make_change_event(6, "insert", 2, 30, 6.0),
        ],
        [
            make_change_event(4, "delete", 1, 24),
            make_change_event(7, "delete", 3, 99),
            make_change_event(8, "delete", 3, 100.0005),
        ],
    ]
    alerts = run_with_simulated_crash(
        lambda folder: QuickVoids(spark, folder), tmp_path, batches, stop_before
    )
    assert_same_rows(
        alerts,
        [(1, 4, 1, 10, 5.0, 86_400), (6, 2, 2, 10, 6.0, 0), (3, 8, 3, 10, None, 1)],
    )


@pytest.mark.parametrize("kind", [CorrectedTotals, QuickVoids, SalesIntake])
def test_compaction_before_replay_does_not_change_result(spark, tmp_path, kind):
    dims = dimensions(spark)
    static_inputs = {
        CorrectedTotals: [dims.calendar],
        QuickVoids: [],
        SalesIntake: [dims],
    }[kind]
    job = kind(spark, str(tmp_path), *static_inputs)
    changes = [
        [
            make_change_event(1, "insert", 1, 0, 5.0),
            make_change_event(2, "insert", 2, 0, 7.0, store=99),
        ],
        [make_change_event(3, "delete", 1, 1)],
    ]
    batches = [
        create_df(spark, CorrectedTotals.reads.schema, batch) for batch in changes
    ]
    if kind is SalesIntake:
        batches = [
            batch.selectExpr(
                *(f"string({name}) AS {name}" for name in kind.reads.names)
            )
            for batch in batches
        ]

    job.apply(job.transform(batches[0]), 0)
    job.compact()
    assert {table.version for table in job.appended_tables()} == {2}
    for batch_id, batch in enumerate(batches):
        job.apply(job.transform(batch), batch_id)
    expected = {
        CorrectedTotals: [(99, 2024, "W3", 1, 7.0, 1)],
        QuickVoids: [(1, 3, 1, 10, 5.0, 3600)],
        SalesIntake: [
            (1, "accepted", 1, 5.0, 1),
            (1, "unknown_store", 1, 7.0, 1),
            (None, "missing_value", 1, 0.0, 0),
        ],
    }
    assert_same_rows(job.result(), expected[kind])


def test_late_event_merges_two_sessions(spark, tmp_path):
    batches = [
        [
            make_change_event(1, "insert", 1, 0),
            make_change_event(2, "delete", 1, 48),
            make_change_event(3, "insert", 2, 0, store=None),
        ],
        [
            make_change_event(4, "insert", 3, 72.001),
            make_change_event(2, "delete", 1, 48),
        ],
        [
            make_change_event(5, "update", 1, 24),
            make_change_event(4, "insert", 3, 72.001),
        ],
    ]
    sessions = run_with_simulated_crash(
        lambda folder: StoreActivity(spark, folder), tmp_path, batches
    )
    assert_same_rows(
        sessions, [(10, at(0), at(48), 3, 1), (10, at(72.001), at(72.001), 1, 0)]
    )


def test_watermark_evicts_old_events_from_state(spark, tmp_path):
    old = make_change_event(1, "insert", 1, 0)
    recent = make_change_event(2, "insert", 2, 1000)
    too_late = make_change_event(3, "insert", 3, 1)
    job = StoreActivity(spark, str(tmp_path / "job"))
    for batch_id, batch in enumerate([[old, recent], [old, recent, too_late]]):
        deliver(job, tmp_path / "feed" / f"batch-{batch_id}", batch)
        sessions = job.catch_up(
            job.watch(str(tmp_path / "feed")).withWatermark("changedAt", "10 days")
        )
    assert_same_rows(
        sessions, [(10, at(0), at(0), 1, 0), (10, at(1000), at(1000), 1, 0)]
    )
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "job" / "checkpoint")
    )
    assert [row.key.changeId for row in state_df.collect()] == [2]


@pytest.mark.parametrize("stop_before", ["/open/versions/", "/clock/versions/"])
def test_week_is_emitted_once_at_deadline_and_evicted_from_state(
    spark, tmp_path, stop_before
):
    # Day 1 is Monday, 1 January 2024. Its week starts the day before, and day 7 starts the next week.
    sunday, deadline = at(days=-61), at(days=-40)
    star = create_star(spark, [], calendar=[(day, day, 2024, 1) for day in range(1, 8)])
    loads = [
        [(1.0, 1, sunday), (2.0, 6, at(days=-40, microseconds=-1))],
        [(4.0, 7, deadline), (8.0, 1, deadline)],
        [(16.0, 1, sunday), (32.0, 7, at(days=-34))],
    ]
    batches = [
        [(1, amount, 1, 10, day, "001", loaded_at) for amount, day, loaded_at in load]
        for load in loads
    ]

    def create_job(folder: str) -> ClosedWeeks:
        return ClosedWeeks(
            spark, folder, Dimensions(star.calendar, star.stores, star.products)
        )

    group_key = (sunday, "Shop", "SHOES", "YOUTH", "TRAIL")
    weeks = run_with_simulated_crash(create_job, tmp_path, batches, stop_before)
    assert_same_rows(
        weeks, [(*group_key, False, 2, 3.0, 2), (*group_key, True, 2, 24.0, 2)]
    )
    open_weeks = create_job(str(tmp_path / "job")).open.read()
    assert_same_rows(open_weeks.select("weekStart", "netSales"), [(at(days=-54), 36.0)])


def test_product_change_reclassifies_earlier_sales_exactly_once(spark, tmp_path):
    def make_batch(sales, changes):
        change_rows = [
            (hour, product, division, None, None, None, at(hour))
            for product, division, hour in changes
        ]
        sales_df = create_star(
            spark, [(1, amount, 1, None, 1, product) for product, amount in sales]
        ).sales
        return union_streams(
            sales_df, create_df(spark, PRODUCT_CHANGES.schema, change_rows)
        )

    dims = dimensions(spark)
    job = ReclassifiedTotals(spark, str(tmp_path), dims.calendar, dims.products)
    job.apply(
        make_batch([("001", 1e20), ("002", 0.25), ("003", 2.0), ("new", 4.0)], []), 0
    )
    second_batch = make_batch(
        [("003", 8.0)], [("001", "GEAR", 5), ("003", "EXTRAS", 5), ("new", "EXTRAS", 6)]
    )
    with stopped_before("/products/versions/"):
        job.apply(second_batch, 1)
    job.apply(second_batch, 1)
    job.apply(
        make_batch([("new", 16.0), ("never known", 32.0)], [("001", "STALE", 4)]), 2
    )
    totals = job.result().select("division", "salesRows", "netSales")
    assert_same_rows(
        totals, [("SHOES", 1, 0.25), ("GEAR", 1, 1e20), ("EXTRAS", 4, 30.0)]
    )
