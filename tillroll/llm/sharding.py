"""Size-balanced sharding using fixed virtual slots.

Each record hashes to one of thousands of fixed slots, and a small versioned map assigns each slot
to a shard. Rebalancing or changing the number of shards updates a few map entries, so only the
records in those slots move.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    from_json,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.columns import text_or_empty
from tillroll.llm.inputs import read_corpus_table
from tillroll.operators.ordered import with_window_columns, row_number
from tillroll.storage.files import Storage
from tillroll.storage.workspace import materialize, new_folder

VIRTUAL_SLOTS = 4096
# Number of sub-partitions per slot whose rows are numbered independently.
STRIPES = 16
# Rebalancing stops once the largest and smallest shards differ by at most this fraction of the mean load.
TOLERANCE = 0.002


@dataclass(frozen=True)
class ShardingInput:
    """Rows to shard, with the names of their group, id and size columns.

    Rows with the same `group` share a slot, and therefore a shard, unless that slot alone exceeds the mean
    shard load; its rows are then salted by `id_column`. Null is a valid group or id; a null `size` counts as 0.
    """

    rows: DataFrame
    group: str
    id_column: str
    size: str


@dataclass(frozen=True)
class SlotMap:
    """One version of the layout: the slot-to-shard mapping, and the hot slots whose rows are salted."""

    version: int
    shards: int
    shard_of: list[int]
    spread: list[int]

    def virtual_slot(self, records: ShardingInput) -> Column:
        """Return the virtual slot of each record."""
        num_slots = lit(len(self.shard_of))
        base_slot = pmod(xxhash64(records.group), num_slots)
        salted_slot = pmod(xxhash64(records.group, records.id_column), num_slots)
        return (
            when(base_slot.isin(self.spread), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def moves_since(self, previous: SlotMap) -> list[tuple[int, int, int]]:
        """Return (slot, old shard, new shard) for every slot reassigned since `previous`."""
        entries = enumerate(zip(previous.shard_of, self.shard_of, strict=True))
        return [(slot, old, new) for slot, (old, new) in entries if old != new]


class SlotMapStore:
    """Versioned slot map storage, with one immutable, atomically written file per version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._storage = Storage(spark)
        self._folder = folder

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version. By default, return the latest one, or None if the store is empty."""
        if version is None:
            matches = (
                re.fullmatch(r"slots-(\d+)\.json", name)
                for name in self._storage.names(self._folder)
            )
            version = max((int(match[1]) for match in matches if match), default=None)
        return (
            None
            if version is None
            else SlotMap(**json.loads(self._storage.read_text(self._path(version))))
        )

    def rebalance(
        self, records: ShardingInput, shards: int, num_slots: int = VIRTUAL_SLOTS
    ) -> SlotMap:
        """Sum the bytes per slot over all records, rebalance the latest map and save the result.

        `num_slots` applies only to the first version; allow a few hundred per shard at the largest expected
        shard count. An unchanged map keeps its version. An empty table also produces a valid map.
        """
        current = self.load() or SlotMap(0, shards, [-1] * num_slots, [])
        if not 0 < shards <= len(current.shard_of):
            raise ValueError(
                f"{len(current.shard_of)} slots cannot fill {shards} shards"
            )
        updated = current
        loads = _compute_slot_loads(records, current)
        if hot_slots := set(
            np.flatnonzero(loads > loads.sum() / shards).tolist()
        ) - set(current.spread):
            updated = replace(current, spread=sorted({*current.spread, *hot_slots}))
            loads = _compute_slot_loads(records, updated)
        updated = replace(
            updated,
            shards=shards,
            shard_of=rebalance_slots(current.shard_of, loads, shards),
        )
        if updated != current:
            updated = replace(updated, version=current.version + 1)
            self._storage.create_text(
                self._path(updated.version), json.dumps(asdict(updated))
            )
        return updated

    def _path(self, version: int) -> str:
        return f"{self._folder}/slots-{version:06d}.json"


def rebalance_slots(shard_of: list[int], loads: np.ndarray, shards: int) -> list[int]:
    """Return a slot-to-shard mapping with near-equal shard loads, moving few slots.

    Slots without a valid shard are assigned, largest first, to the least loaded shard. The slot that best closes
    the gap then moves from the most to the least loaded shard, for as long as that helps. Ties go to the lowest index.
    """
    assignment = np.array(shard_of)
    is_assigned = (assignment >= 0) & (assignment < shards)
    shard_loads = np.bincount(assignment[is_assigned], loads[is_assigned], shards)
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -loads[slot]):
        assignment[slot] = shard_loads.argmin() if loads[slot] else slot % shards
        shard_loads[assignment[slot]] += loads[slot]

    while (
        gap := shard_loads.max() - shard_loads.min()
    ) > TOLERANCE * shard_loads.mean():
        source_shard = shard_loads.argmax()
        target_shard = shard_loads.argmin()
        candidates = np.flatnonzero(
            (assignment == source_shard) & (loads > 0) & (loads < gap)
        )
        if not len(candidates):
            break
        slot = candidates[np.abs(loads[candidates] - gap / 2).argmin()]
        assignment[slot] = target_shard
        shard_loads[[source_shard, target_shard]] += (-loads[slot], loads[slot])
    return assignment.tolist()


def assign_shards(records: ShardingInput, slot_map: SlotMap) -> DataFrame:
    """Add or replace `virtual_slot` and `shard` without a shuffle. All rows are preserved, including duplicates."""
    with_slots = records.rows.withColumn("virtual_slot", slot_map.virtual_slot(records))
    return with_slots.withColumn(
        "shard",
        _literal_array_lookup(slot_map.shard_of, col("virtual_slot")).cast("int"),
    )


def assign_shard_positions(records: ShardingInput, slot_map: SlotMap) -> DataFrame:
    """Add the `assign_shards` columns and `position`, a contiguous zero-based row index within each shard.

    Each slot is split into stripes by id. Stripes are numbered independently and offset by the row count of the
    shard's preceding stripes, so no task processes a whole shard or group. Duplicate rows get consecutive positions.
    """
    slot = slot_map.virtual_slot(records)
    stripe = slot * STRIPES + pmod(F.hash(records.id_column), lit(STRIPES))
    stripe_shards = np.repeat(slot_map.shard_of, STRIPES)
    counts = _totals(records, stripe, len(stripe_shards), count("*"))
    by_shard = np.argsort(stripe_shards, kind="stable")
    stripe_offsets = np.zeros_like(counts)
    prefix_sums = np.cumsum(counts[by_shard]) - counts[by_shard]
    stripe_offsets[by_shard] = (
        prefix_sums
        - prefix_sums[np.searchsorted(stripe_shards[by_shard], stripe_shards[by_shard])]
    )

    sort_key = struct(
        col(records.group).alias("group"), col(records.id_column).alias("id")
    )
    nested = records.rows.select(struct("*"), slot, stripe, sort_key).toDF(
        "row", "slot", "stripe", "order"
    )
    ranked = with_window_columns(nested, ["stripe"], ["order"], rank=row_number())
    slot = col("slot")
    row = (
        col("row")
        .withField("virtual_slot", slot)
        .withField("shard", _literal_array_lookup(slot_map.shard_of, slot).cast("int"))
    )
    position = (
        _literal_array_lookup(stripe_offsets.tolist(), col("stripe")) + col("rank") - 1
    )
    return ranked.select(row.withField("position", position).alias("row")).select(
        "row.*"
    )


def write_shards(records: ShardingInput, slot_map: SlotMap, path: str) -> None:
    """Write Parquet partitioned by `shard`, splitting large shards across tasks. Fails if the path exists."""
    assign_shards(records, slot_map).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a position in one of eight size-balanced shards, co-locating identical texts."""
    content = text_or_empty("text")
    manifest = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("content"),
    )
    records = ShardingInput(
        materialize(manifest), group="content", id_column="doc_id", size="size"
    )
    slot_map = SlotMapStore(spark, new_folder(spark, "slot-map")).rebalance(
        records, shards=8
    )
    return assign_shard_positions(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def _compute_slot_loads(records: ShardingInput, slot_map: SlotMap) -> np.ndarray:
    return _totals(
        records,
        slot_map.virtual_slot(records),
        len(slot_map.shard_of),
        F.sum(records.size),
    )


def _totals(
    records: ShardingInput, bucket: Column, num_buckets: int, agg_expr: Column
) -> np.ndarray:
    """Aggregate the rows by `bucket` into an array of length `num_buckets`, with 0 for empty buckets."""
    totals = np.zeros(num_buckets, np.int64)
    for bucket_id, total in records.rows.groupBy(bucket).agg(agg_expr).collect():
        totals[bucket_id] = total or 0
    return totals


def _literal_array_lookup(values: list[int], index: Column) -> Column:
    """Look up `values[index]`. Parsing the array from JSON yields one constant instead of thousands of expressions."""
    return from_json(lit(json.dumps(values)), "array<bigint>")[index]
