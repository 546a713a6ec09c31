"""Pack document chunks into training sequences using best-fit decreasing vector bin packing.

Each sequence has three capacity limits: tokens, documents and attention cost (the sum of its
squared chunk lengths). Chunks are processed longest first. Each is assigned to the best-fitting
sequence that stays within all three limits, or to a new sequence if none does.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.inputs import read_corpus_table, resolve_tokenizer_path
from tillroll.llm.tokens import tokenize_and_chunk
from tillroll.operators.sizing import shuffle_partitions
from tillroll.storage.workspace import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
# Target number of chunks per packing pool. Each pool leaves roughly one sequence half empty.
POOL_SIZE = 8192


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the heuristic used to choose among feasible sequences.

    `attention` defaults to `tokens` squared, the cost of one full-length chunk. If it is lower, limit
    chunks to `longest_piece`. The `weights` apply to tokens, documents and attention, each normalized
    by its capacity. `fit="norm"` minimizes the weighted norm of the residual capacity; `fit="dot"`
    maximizes the weighted dot product of the chunk's demand and the sequence's current load.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    fit: str = "norm"

    def __post_init__(self):
        if min(self.limits) < 1 or self.fit not in ("norm", "dot"):
            raise ValueError("capacities must be positive, and the fit 'norm' or 'dot'")

    @property
    def limits(self) -> tuple[int, int, int]:
        """The maximum tokens, documents and attention cost per sequence."""
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence ID and offset. Ties go to the earlier chunk and the earlier sequence."""
    if lengths.max(initial=0) > capacity.longest_piece or lengths.min(initial=0) < 0:
        raise ValueError(f"a piece must have from 0 to {capacity.longest_piece} tokens")
    limits = np.array(capacity.limits, float)
    weights = np.array(capacity.weights) / limits**2
    residual = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    num_sequences = 0

    for chunk_idx in np.argsort(-lengths, kind="stable"):
        length = float(lengths[chunk_idx])
        demand = np.array([length, 1.0, length * length])
        candidates = np.flatnonzero(residual[0, :num_sequences] >= length)
        slack = residual[:, candidates] - demand[:, None]
        fits = (slack >= 0).all(axis=0)
        if fits.any():
            costs = (
                weights @ (slack * slack)
                if capacity.fit == "norm"
                else (weights * demand) @ slack
            )
            sequence_id = candidates[np.where(fits, costs, np.inf).argmin()]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            sequence_id,
            limits[0] - residual[0, sequence_id],
        )
        residual[:, sequence_id] -= demand
    return sequence_ids, offsets


def pack_pieces(
    chunks_df: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Pack rows by `length`, adding or replacing `sequence_id` and `offset` (contiguous from 0).

    Every row, including duplicates, is assigned exactly once and keeps its other columns. A null length
    counts as 0, and a length that exceeds the capacity raises an error. Row IDs are materialized and
    hashed into pools of about `pool_size`, so a large source or duplicate group cannot skew a pool
    and task retries are deterministic. Packing uses only row IDs and lengths; the full rows are
    shuffled once, to join them with their assignments.
    """
    indexed_df = materialize(
        chunks_df.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("number")
        )
    )
    num_pools = max(1, round(indexed_df.count() / pool_size))

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        sequence_ids, offsets = pack_best_fit(table["length"].to_numpy(), capacity)
        sequence_ids = sequence_ids * num_pools + table["pool"][0].as_py()
        return pa.table(
            {"number": table["number"], "sequence": sequence_ids, "at": offsets}
        )

    pool_id = pmod(xxhash64("number"), lit(num_pools))
    length = zeroifnull(col("row.length").cast("long"))
    lengths_df = indexed_df.select(
        "number", pool_id.alias("pool"), length.alias("length")
    )
    # These rows are small but expensive to pack, so set the partition count explicitly instead of by data size.
    pools = lengths_df.repartition(shuffle_partitions(chunks_df), "pool").groupBy(
        "pool"
    )
    assignments_df = pools.applyInArrow(
        pack_pool, "number long, sequence long, at long"
    )
    packed_df = indexed_df.join(assignments_df.hint("shuffle_hash"), "number")
    row = (
        col("row")
        .withField("sequence_id", col("sequence"))
        .withField("offset", col("at"))
    )
    return packed_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with concatenated binary `ids` and chunk `lengths` for the attention mask."""
    parts_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids")))
    )
    ids = aggregate(
        array_compact("parts.ids"),
        lit(b""),
        lambda acc, chunk_ids: concat(acc, chunk_ids),
    )
    lengths = col("parts.length")
    return parts_df.toDF("sequence_id", "parts").select(
        "sequence_id", ids.alias("ids"), lengths.alias("lengths")
    )


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token ID checksum."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    capacity = SequenceCapacity()
    chunks_df = tokenize_and_chunk(
        docs_df, resolve_tokenizer_path(TOKENIZER_FILE), capacity.longest_piece, END_ID
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )
