"""Tests for stored tables, the shared directory and scratch space."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.rows import create_df
from tests.stops import stopped_before
from tillroll.concurrency import run_concurrently
from tillroll.session import default_settings
from tillroll.sinks.stored_table import BucketSpec, StoredTable
from tillroll.storage.files import Storage
from tillroll.storage.workspace import (
    materialize,
    scratch_space,
    materialize_and_clean_up,
    shared_folder,
)

SCHEMA = "key int, value string"


def rows(spark, *values):
    return create_df(spark, SCHEMA, values).coalesce(1)


def files_of(table) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in table.inputFiles()}


def test_append_is_idempotent_per_batch_across_runs(spark, tmp_path):
    for batch_id in (0, 1, 1, 5, 2, 0):
        StoredTable(spark, str(tmp_path), SCHEMA).append(
            rows(spark, (batch_id, "x")), batch_id
        )
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert sorted(row.key for row in table.read().collect()) == [0, 1, 2, 5]
    assert (table.version, table.last_batch, table.is_done(3)) == (4, 5, False)


def test_consecutive_batch_ids_are_stored_as_one_range(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(3):
        table.overwrite(rows(spark, (batch_id, "x")), batch_id)
    assert json.loads(max((tmp_path / "versions").glob("*.json")).read_text())[
        "batches"
    ] == [[0, 2]]


def test_interrupted_overwrite_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(spark, (1, "old")))
    with stopped_before("/versions/"):
        table.overwrite(rows(spark, (1, "new")), batch=7)
    reopened = StoredTable(spark, str(tmp_path), SCHEMA)
    assert_same_rows(reopened.read(), [(1, "old")])
    assert not reopened.is_done(7)


def test_existing_read_keeps_snapshot_and_new_read_sees_latest_version(spark, tmp_path):
    writer, reader = (StoredTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    writer.append(rows(spark, (1, "old")))
    snapshot_df = reader.read()
    writer.overwrite(rows(spark, (1, "new")))
    assert_same_rows(snapshot_df, [(1, "old")])
    assert_same_rows(reader.read(), [(1, "new")])


def test_update_reads_and_rewrites_only_affected_buckets(any_spark, tmp_path):
    table = StoredTable(
        any_spark, str(tmp_path), SCHEMA, BucketSpec.of_ids("key", bits=4)
    )
    low_rows = [(1, "goes"), (2, "moves")]
    mid_rows = [(20, "stays"), (50, "stays"), (None, "stays")]
    high_rows = [(97, "goes")]
    table.append(rows(any_spark, *low_rows, *mid_rows, *high_rows, *high_rows))
    files_before = files_of(table.read())
    keys = create_df(any_spark, "key int", [(1,), (97,), (98,), (130,)])
    matched_rows = []
    affected_files = files_of(table.near(keys))
    assert {file.parent.name for file in affected_files} == {"keyBlock=0", "keyBlock=6"}

    def replace_rows(matched_df):
        matched_rows.extend(matched_df.collect())
        return rows(any_spark, (98, "new"), (130, "new"))

    table.rewrite(keys, replace_rows)
    assert_same_rows(matched_rows, [(1, "goes"), (97, "goes"), (97, "goes")])
    assert_same_rows(table.read(), [*mid_rows, (2, "moves"), (98, "new"), (130, "new")])
    assert files_before & files_of(table.read()) == files_before - affected_files


def test_replace_finds_rows_written_before_bucketing(spark, tmp_path):
    StoredTable(spark, str(tmp_path), SCHEMA).append(
        rows(spark, (1, "old"), (40, "old"))
    )
    table = StoredTable(spark, str(tmp_path), SCHEMA, BucketSpec.of_ids("key", bits=4))
    table.replace(rows(spark, (1, None)), rows(spark, (1, "new")))
    assert_same_rows(table.read(), [(1, "new"), (40, "old")])


def test_compaction_preserves_rows_and_range_partitions_files(spark_at_scale, tmp_path):
    table = StoredTable(spark_at_scale, str(tmp_path), "id bigint")
    table.append(spark_at_scale.range(500).repartition(7))
    table.compact("id")
    ranges = sorted(
        pq.read_table(file)["id"].to_pylist() for file in files_of(table.read())
    )
    assert len(ranges) > 1
    assert [key for keys in ranges for key in keys] == list(range(500))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    storage = Storage(spark)
    storage.create_text(str(tmp_path / "note"), "première")
    with pytest.raises(FileExistsError):
        storage.create_text(str(tmp_path / "note"), "second")
    assert storage.read_text(str(tmp_path / "note")) == "première"


def test_scratch_space_removes_only_its_own_tables(spark):
    persistent_files = files_of(materialize(spark.range(1)))
    with scratch_space(spark):
        temp_files = set().union(
            *map(
                files_of,
                run_concurrently(spark, materialize, [spark.range(1), spark.range(2)]),
            )
        )
        assert all(file.exists() for file in temp_files)
    assert temp_files and not any(file.exists() for file in temp_files)
    assert all(
        file.exists() and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in persistent_files
    )


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    temp_files = set()

    def compute():
        intermediate_df = materialize(spark.range(3))
        temp_files.update(files_of(intermediate_df))
        return intermediate_df.where("id > 0")

    assert_same_rows(materialize_and_clean_up(spark, compute), [(1,), (2,)])
    assert temp_files and not any(file.exists() for file in temp_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_respect_explicit_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("example.chosen", "theirs")
    with default_settings(session, {"example.chosen": "ours", "example.open": "ours"}):
        assert (
            session.conf.get("example.chosen"),
            session.conf.get("example.open"),
        ) == ("theirs", "ours")
    assert (
        session.conf.get("example.chosen"),
        session.conf.get("example.open", None),
    ) == ("theirs", None)
