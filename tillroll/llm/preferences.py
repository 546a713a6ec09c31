"""Build preference pairs for training: a shared prompt and two completions with loss masks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_position,
    arrow_udf,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillroll.llm.arrays import (
    apply_in_chunks,
    sizes_to_offsets,
    build_list_array,
    flatten_list_array,
)
from tillroll.llm.columns import text_or_empty
from tillroll.llm.pieces import PieceModel
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordered import with_window_columns, row_number
from tillroll.storage.workspace import materialize

TURN_BEGIN, TURN_END = "<s>", "</s>"
TURNS_PER_PART = 1024


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    model: PieceModel,
    trained_roles: Sequence[str] = ("assistant",),
    id_column: str = "conv_id",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Match two tables of turns (ID, `turn`, `role`, `text`) by ID, then render and tokenize each pair.

    The `prompt` is the longest common prefix of turns, compared by role and text, and has
    `shared_turns` turns. It is rendered and encoded once, into `prompt_ids`. The remaining turns form
    the `chosen` and `rejected` completions, each with `_ids` and a loss `_mask` that is 1 on the text
    and EOS tokens of `trained_roles` turns. A pair is `trainable` if both masks contain a 1.

    A turn is encoded as BOS, role, newline, text, EOS. Turns are encoded independently, so prompt and
    completion IDs concatenate to those of the full conversation. Text never produces a BOS or EOS ID,
    even if it contains the literal token strings.

    A pair normally yields one row, with `part` 0. To limit task skew, pairs longer than
    `turns_per_part` turns span multiple rows; concatenate each column in `part` order to rebuild them.

    Null roles and texts are treated as empty, and rows with a null ID are dropped. Turn numbers are
    used only for ordering (nulls last), with ties broken by role and text. Duplicate rows are removed.
    Identical conversations yield only a prompt, and a missing side is treated as empty.
    Other columns are dropped.
    """

    def prepare_side(turns_df: DataFrame, side: str) -> DataFrame:
        message = struct(
            text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
        )
        entry = struct(
            isnull("turn").alias("unnumbered"), "turn", message.alias("said")
        )
        return (
            turns_df.where(isnotnull(id_column))
            .select(id_column, lit(side), entry)
            .toDF("id", "side", "entry")
        )

    parts_df = _split_into_parts(
        prepare_side(chosen_df, "chosen").union(prepare_side(rejected_df, "rejected")),
        turns_per_part,
    )

    @arrow_udf("ids array<int>, mask array<tinyint>")
    def encode_udf(conversations: pa.Array) -> pa.Array:
        return _encode_turns(conversations, model, trained_roles)

    prefix_length = col("shared")
    sections_df = parts_df.select(
        "id",
        "part",
        "shared",
        F.slice("chosen", 1, prefix_length).alias("prompt"),
        *(
            F.slice(name, prefix_length + 1, size(name)).alias(name)
            for name in ("chosen", "rejected")
        ),
    )
    sections = ("prompt", "chosen", "rejected")
    return sections_df.withColumns(
        {f"{name}_tokens": encode_udf(name) for name in sections}
    ).select(
        col("id").alias(id_column),
        "part",
        prefix_length.alias("shared_turns"),
        *(_render_turns(col(name)).alias(name) for name in sections),
        col("prompt_tokens.ids").alias("prompt_ids"),
        *(
            col(f"{name}_tokens.{field}").alias(f"{name}_{field}")
            for name in sections[1:]
            for field in ("ids", "mask")
        ),
        (
            array_contains("chosen_tokens.mask", 1)
            & array_contains("rejected_tokens.mask", 1)
        ).alias("trainable"),
    )


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return both sides' turns and the `shared` prefix length per pair and `part` (0 if an earlier part diverged).

    Long pairs are detected by a count over the keys alone. All other pairs are aggregated in a single shuffle.
    """
    long_pairs_df = (
        turns_df.groupBy("id", "side").count().where(col("count") > turns_per_part)
    )
    long_pairs_df = materialize(long_pairs_df.select("id"))
    short_pairs_df = _gathered(
        lookup_join(turns_df, long_pairs_df, "id", "left_anti").withColumn(
            "part", lit(0).cast("long")
        )
    )
    if long_pairs_df.isEmpty():
        return short_pairs_df

    deduped_df = materialize(
        lookup_join(turns_df, long_pairs_df, "id", "left_semi").distinct()
    )
    numbered_df = with_window_columns(
        deduped_df, ["id", "side"], ["entry"], place=row_number()
    )
    parts_df = materialize(
        _gathered(
            numbered_df.withColumn("part", floor((col("place") - 1) / turns_per_part))
        )
    )
    divergence_df = (
        parts_df.where(col("chosen") != col("rejected"))
        .groupBy("id")
        .agg(F.min("part").alias("fork"))
    )
    prefix_length = when(col("fork") < col("part"), 0).otherwise(col("shared"))
    return short_pairs_df.unionByName(
        lookup_join(parts_df, divergence_df, "id", "left")
        .withColumn("shared", prefix_length)
        .drop("fork")
    )


def _gathered(turns_df: DataFrame) -> DataFrame:
    def collect_sorted_turns(side: str) -> Column:
        return sort_array(collect_set(when(col("side") == side, col("entry"))))[
            "said"
        ].alias(side)

    turn_matches = zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = (array_position(array_append(turn_matches, False), False) - 1).cast(
        "int"
    )
    return (
        turns_df.groupBy("id", "part")
        .agg(collect_sorted_turns("chosen"), collect_sorted_turns("rejected"))
        .withColumn("shared", prefix_length)
    )


def _render_turns(turns: Column) -> Column:
    def render_turn(turn: Column) -> Column:
        return concat(
            lit(TURN_BEGIN), turn["role"], lit("\n"), turn["text"], lit(TURN_END)
        )

    return concat_ws("", transform(turns, render_turn))


def _encode_turns(
    conversations: pa.Array, model: PieceModel, trained_roles: Sequence[str]
) -> pa.Array:
    roles, texts = (
        field.cast(pa.string()) for field in conversations.flatten().flatten()
    )
    headers = pc.binary_join_element_wise(roles, "", "\n")
    header_ids = apply_in_chunks(
        lambda chunk: model.encode(chunk, begin=True, continued=True), headers
    )
    body_ids = apply_in_chunks(
        lambda chunk: model.encode(chunk, end=True, continued=True), texts
    )

    interleave_idx = np.arange(2 * len(roles)).reshape(2, -1).T.ravel()
    ids, sizes = flatten_list_array(
        pa.concat_arrays([header_ids, body_ids]).take(interleave_idx)
    )
    loss_mask = np.zeros(len(sizes), np.int8)
    loss_mask[1::2] = pc.is_in(roles, pa.array(trained_roles, pa.string())).to_numpy(
        zero_copy_only=False
    )
    offsets = sizes_to_offsets(sizes)[
        2 * sizes_to_offsets(conversations.value_lengths().to_numpy())
    ]
    return pa.StructArray.from_arrays(
        [
            build_list_array(ids, offsets),
            build_list_array(np.repeat(loss_mask, sizes), offsets),
        ],
        ["ids", "mask"],
    )
