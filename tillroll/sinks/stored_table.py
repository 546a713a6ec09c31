"""A versioned Parquet table with atomic commits, so readers never see a partial update."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillroll.operators.id_ranges import (
    id_or_min,
    range_partition_by_id,
    find_matching_ranges,
)
from tillroll.operators.joins import find_stored_by_key, lookup_join
from tillroll.operators.sizing import fits_broadcast
from tillroll.session import clone_session
from tillroll.storage.files import Storage, escape_glob
from tillroll.storage.workspace import materialize

BLOCK, RANGE = "keyBlock", "keyRange"
# Upper bound on the number of buckets or key ranges, regardless of table size or id distribution.
MAX_BUCKETS = 4096

# Only Spark's V2 Parquet reader answers count, min and max from file footers. Doing so
# per partition of a mixed-case partition column also requires case-sensitive names.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.caseSensitive": "true",
}
PARQUET_STATS_OPTIONS = {"parquet.column.statistics.enabled": "true"}


class BucketSpec(NamedTuple):
    """A table's bucketing scheme: the lookup `key` and the expression for a row's bucket `number`.

    The bucket number depends only on the key and must not change once the table has been written.
    """

    key: str
    number: Column

    @classmethod
    def of_ids(cls, key: str, bits: int = 24) -> BucketSpec:
        """Bucket by spans of 2^`bits` ids. Ids grow over time, so a batch hits few buckets even if some ids are old."""
        return cls(
            key, pmod(shiftright(col(key).cast("bigint"), bits), lit(MAX_BUCKETS))
        )

    @classmethod
    def of_hashes(cls, key: str, num_buckets: int = 8) -> BucketSpec:
        """Bucket by hash to distribute unordered keys evenly."""
        return cls(key, pmod(xxhash64(key), lit(num_buckets)))

    @classmethod
    def of_years(cls) -> BucketSpec:
        """Bucket business keys by their year prefix."""
        return cls(
            "uniqueKey",
            pmod(
                substring_index("uniqueKey", "_", 1).try_cast("int"), lit(MAX_BUCKETS)
            ),
        )


class TableVersion(NamedTuple):
    """Manifest of data directories, committed (first, last) batch ranges and (min, max) ids per compacted directory."""

    number: int = 0
    parts: Sequence[str] = ()
    batches: Sequence[Sequence[int]] = ()
    ranges: Mapping[str, Sequence[int]] = {}


class StoredTable:
    """Parquet directories under `data/`, with numbered manifests under `versions/` listing the active ones.

    An update writes new directories and then commits the next manifest, so an interrupted job leaves
    the table unchanged. The manifest also records committed batches, and updates for those
    are skipped. Only one writer at a time is supported, and updates never delete files.

    If `blocks` is set, each write creates one directory per bucket. Finding, replacing and rewriting keys
    then reads and writes only the matching buckets, or the matching key ranges after `compact_by_id`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        blocks: BucketSpec | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.blocks = blocks
        self._storage = Storage(spark)
        self._last_seen = TableVersion()

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits so far."""
        return self._current().number

    @property
    def last_batch(self) -> int | None:
        """The highest committed batch id, or None if no batch has been committed."""
        return max((last for _, last in self._current().batches), default=None)

    def is_done(self, batch: int | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and any(
            first <= batch <= last for first, last in self._current().batches
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later updates."""
        return self._read(self._current().parts)

    def count(self) -> int:
        """Return the row count from the Parquet footers."""
        return (
            StoredTable(
                clone_session(self.spark, AGGREGATE_PUSHDOWN_SETTINGS),
                self.path,
                self.schema,
            )
            .read()
            .count()
        )

    def near(self, lookup_df: DataFrame) -> DataFrame:
        """Read only the buckets and key ranges that may contain the keys in `lookup_df`."""
        return self._read(self._touched(self._current(), lookup_df))

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `lookup_df`."""
        return find_stored_by_key(self.near(lookup_df), lookup_df, self.blocks.key)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows to the table."""
        if not self.is_done(batch):
            base_version = self._current()
            self._commit(
                base_version,
                [*base_version.parts, *self._write(self._gathered(rows))],
                batch,
            )

    def overwrite(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the whole table with `rows`."""
        if not self.is_done(batch):
            self._commit(self._current(), self._write(self._gathered(rows)), batch)

    def mark_done(self, batch: int) -> None:
        """Commit a batch without changing any data."""
        if not self.is_done(batch):
            self._commit(self._current(), self._current().parts, batch)

    def replace(
        self, keys: DataFrame, rows: DataFrame, batch: int | None = None
    ) -> None:
        """Delete all rows matching `keys` and insert `rows`."""
        self.rewrite(keys, rows, batch)

    def rewrite(
        self,
        keys: DataFrame,
        update: Callable[[DataFrame], DataFrame] | DataFrame,
        batch: int | None = None,
    ) -> None:
        """Replace the rows matching `keys` with the result of applying `update` to exactly those rows.

        If the new rows do not depend on the existing ones, pass them as a DataFrame to skip that lookup.
        """
        if self.is_done(batch):
            return
        base_version = self._current()
        key = self.blocks.key
        keys = (
            keys.select(key)
            if fits_broadcast(keys.select(key))
            else materialize(keys.select(key).distinct())
        )
        affected_parts = self._touched(base_version, keys)
        existing_df = self._read(affected_parts)
        new_df = (
            update(
                lookup_join(existing_df, keys, key, "left_semi").select(
                    *self.schema.names
                )
            )
            if callable(update)
            else update
        )
        new_parts = self._write(
            self._placed(lookup_join(existing_df, keys, key, "left_anti")).union(
                self._gathered(new_df)
            )
        )
        self._commit(
            base_version,
            [*sorted(set(base_version.parts) - set(affected_parts)), *new_parts],
            batch,
        )

    def compact(self, key: str) -> None:
        """Compact the table into a few files sorted by key, so that later updates open fewer files."""
        # Use the input partition id as a tiebreaker, so that a skewed key can be spread across files.
        partitioned_df = self._placed(
            self.read().repartitionByRange(key, spark_partition_id())
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            [BLOCK, key] if self.blocks else key
        )
        self._commit(self._current(), self._write(sorted_df), None)

    def compact_by_id(self, max_files: int) -> None:
        """Compact an integer-keyed table into at most `max_files` evenly sized, sorted files and record their ranges.

        Each file gets its own directory. Beyond MAX_BUCKETS files, adjacent files share a directory and key range.
        """
        key = self.blocks.key
        path = self._storage.make_folder(f"{self.path}/data")
        sorted_df = range_partition_by_id(
            self.read(), key, max_files, RANGE, MAX_BUCKETS
        )
        sorted_df.write.mode("append").options(**PARQUET_STATS_OPTIONS).partitionBy(
            RANGE
        ).parquet(path)
        bounds = self._range_ends(path, sorted_df.schema)
        ranges = {
            f"{path.rpartition('/')[2]}/{RANGE}={range_id}": (min_id, max_id)
            for range_id, min_id, max_id in bounds
        }
        self._commit(self._current()._replace(ranges=ranges), sorted(ranges), None)

    def drop_replaced(self) -> list[str]:
        """Delete unreferenced directories written by this instance. Earlier snapshots may become unreadable.

        Unreferenced directories from other runs are returned rather than deleted.
        """
        data_dir = f"{self.path}/data"
        active_dirs = {
            f"{data_dir}/{part.partition('/')[0]}" for part in self._current().parts
        }
        self._storage.remove_own_folders(keep=active_dirs)
        return sorted(
            {f"{data_dir}/{name}" for name in self._storage.names(data_dir)}
            - active_dirs
        )

    def _block(self) -> Column:
        return coalesce(self.blocks.number, lit(-1)).alias(BLOCK)

    def _range_ends(self, path: str, schema: StructType) -> list[Row]:
        """Return (range id, min id, max id) for each key range in a compacted directory.

        Footers have no min/max for a row group whose ids are all null, so ranges with null ids are scanned.
        """
        key = self.blocks.key
        compacted_df = (
            clone_session(self.spark, AGGREGATE_PUSHDOWN_SETTINGS)
            .read.schema(schema)
            .parquet(escape_glob(path))
        )
        counts = compacted_df.groupBy(RANGE).agg(F.count("*"), F.count(key)).collect()
        has_nulls = col(RANGE).isin(
            [
                range_id
                for range_id, row_count, id_count in counts
                if id_count < row_count
            ]
        )
        footer_bounds = (
            compacted_df.where(~has_nulls).groupBy(RANGE).agg(F.min(key), F.max(key))
        )
        scanned_bounds = (
            compacted_df.where(has_nulls)
            .groupBy(RANGE)
            .agg(F.min(id_or_min(key)), F.max(id_or_min(key)))
        )
        return footer_bounds.union(scanned_bounds).collect()

    def _touched(self, version: TableVersion, lookup_df: DataFrame) -> list[str]:
        """Return the bucket and range directories for the lookup keys, plus any written before bucketing was set."""
        range_parts = find_matching_ranges(lookup_df, self.blocks.key, version.ranges)
        if len(version.parts) == len(version.ranges):
            return range_parts
        bucket_dirs = {
            "",
            *(
                f"{BLOCK}={bucket}"
                for (bucket,) in lookup_df.select(self._block()).distinct().collect()
            ),
        }
        return range_parts + [
            part for part in version.parts if part.partition("/")[2] in bucket_dirs
        ]

    def _placed(self, rows: DataFrame) -> DataFrame:
        return (
            rows.to(self.schema).select("*", self._block())
            if self.blocks
            else rows.to(self.schema)
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance a bucketed table's rows by bucket; otherwise every task would write a file to every bucket."""
        return (
            self._placed(rows).hint("rebalance", BLOCK)
            if self.blocks
            else self._placed(rows)
        )

    def _read(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        paths = (escape_glob(f"{self.path}/data/{part}") for part in parts)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame) -> list[str]:
        path = self._storage.make_folder(f"{self.path}/data")
        dir_name = path.rpartition("/")[2]
        writer = df.write.mode("append")
        if not self.blocks:
            writer.parquet(path)
            return [dir_name]
        writer.partitionBy(BLOCK).parquet(path)
        return [
            f"{dir_name}/{name}"
            for name in self._storage.names(path)
            if name.startswith(BLOCK)
        ]

    def _commit(
        self, base_version: TableVersion, parts: Sequence[str], batch: int | None
    ) -> None:
        ranges = {
            part: base_version.ranges[part]
            for part in parts
            if part in base_version.ranges
        }
        new_version = TableVersion(
            base_version.number + 1,
            parts,
            _add_batch_to_ranges(base_version.batches, batch),
            ranges,
        )
        self._storage.create_text(
            self._list_path(new_version.number), json.dumps(new_version._asdict())
        )
        self._last_seen = new_version

    def _current(self) -> TableVersion:
        if not self._last_seen.number or self._storage.exists(
            self._list_path(self._last_seen.number + 1)
        ):
            manifests = [
                name
                for name in self._storage.names(f"{self.path}/versions")
                if name.endswith(".json")
            ]
            if manifests:
                self._last_seen = TableVersion(
                    **json.loads(
                        self._storage.read_text(f"{self.path}/versions/{manifests[-1]}")
                    )
                )
        return self._last_seen

    def _list_path(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:012d}.json"


def _add_batch_to_ranges(
    ranges: Sequence[Sequence[int]], batch: int | None
) -> Sequence[Sequence[int]]:
    """Add a batch id to the committed ranges. A stream's ids are consecutive, so they always merge into one range."""
    if batch is None:
        return ranges
    if ranges and ranges[-1][1] == batch - 1:
        return [*ranges[:-1], (ranges[-1][0], batch)]
    return [*ranges, (batch, batch)]
