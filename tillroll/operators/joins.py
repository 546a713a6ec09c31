"""Skew-tolerant joins between a large DataFrame and a lookup table of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, FractionalType

from tillroll.operators.sizing import (
    fits_broadcast,
    fits_one_task,
    find_hot_keys,
    key_hash,
    with_accurate_size,
)
from tillroll.storage.workspace import materialize

# A Bloom filter has at most 2^19 64-bit words, which limits its broadcast to 8 MB of rows.
BLOOM_WORD_BITS = 19


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Return the equivalent of `df.join(lookup, on, how)` for an inner, left, left_semi or left_anti join.

    Broadcast `lookup` if it is small enough. Otherwise large inputs use `salted_join`, with `partitions` if given.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    if fits_one_task(df) and (how != "inner" or fits_one_task(lookup)):
        return df.join(lookup, keys, how)

    lookup = with_accurate_size(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how, partitions=partitions)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    even_rows: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Join with salting, spreading each key too large for one partition over as many as it needs.

    Hot keys are salted in `df` and, for inner joins, in `lookup` too. Set `even_rows` when
    `df` is known to have no hot keys, to skip its detection pass.
    `partitions` overrides the session's shuffle partition count and prevents Spark from coalescing them.
    """
    # Equal keys of different types hash differently, so their skew is left to adaptive query execution.
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        return df.join(lookup, keys, how)
    left_hot_keys = {} if even_rows else find_hot_keys(df, keys, partitions)
    right_hot_keys = find_hot_keys(lookup, keys, partitions) if how == "inner" else {}
    salt_cols = []
    if left_hot_keys:
        salt_cols.append("_rowSalt")
        df, lookup = _salt_hot_keys(df, lookup, keys, left_hot_keys, salt_cols[-1])
    if right_hot_keys:
        salt_cols.append("_tableSalt")
        lookup, df = _salt_hot_keys(lookup, df, keys, right_hot_keys, salt_cols[-1])
    if partitions:
        df, lookup = (
            side.repartition(partitions, *keys, *salt_cols) for side in (df, lookup)
        )
    return df.join(lookup, [*keys, *salt_cols], how).drop(*salt_cols)


def lookup_join_null_safe(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Run `lookup_join` with null-safe equality, so that null keys match each other."""
    key = struct(*on)
    keyed_lookup = lookup.withColumn("_key", key).drop(*on)
    return lookup_join(
        df.withColumn("_key", key), keyed_lookup, "_key", how, partitions
    ).drop("_key")


def filter_to_key_range(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Filter an input table to the min/max key range of `incoming`, so that its scan can skip files."""
    min_key, max_key = incoming.agg(F.min(key), F.max(key)).first()
    return stored.where(col(key).between(min_key, max_key))


def find_stored_by_key(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key appears in `incoming`, prefiltering large tables before any shuffle."""
    incoming_keys = incoming.select(key).distinct()
    if not fits_broadcast(incoming_keys) and not fits_one_task(stored):
        incoming_keys = materialize(incoming_keys)
        stored = prefilter_by_keys(stored, incoming_keys, key)
    return lookup_join(stored, incoming_keys, key, "left_semi")


def prefilter_by_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop all or most rows whose key is not in `lookup` ahead of a join, without shuffling `df`."""
    lookup_keys = lookup.select(key).distinct()
    if fits_broadcast(lookup_keys):
        return df.join(broadcast(lookup_keys), key, "left_semi")
    return flag_bloom_matches(df, lookup, key, "_maybe").where("_maybe").drop("_maybe")


def flag_bloom_matches(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true for all rows whose key is in `lookup` and a few false positives, without shuffling `df`.

    This uses a size-bounded blocked Bloom filter that sets three bits of one word per key. The
    false positive rate is about 1% at four million keys and rises beyond that.
    """

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        bit1, bit2, bit3 = (
            call_function(
                "shiftleft",
                lit(1).cast("bigint"),
                shiftright(hashed, offset).bitwiseAND(63).cast("int"),
            )
            for offset in (0, 6, 12)
        )
        return shiftrightunsigned(hashed, 64 - BLOOM_WORD_BITS), bit1.bitwiseOR(
            bit2
        ).bitwiseOR(bit3)

    word_index, mask = hash_to_word_and_mask(
        col(key).try_cast(df.select(key).schema[0].dataType)
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = hash_to_word_and_mask(col(key))
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return probed.withColumn(
        flag_col, col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def flag_unmatched(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true where the key is null or missing from `lookup`. Duplicate lookup keys add no rows."""
    lookup_keys = lookup.select(key).distinct().withColumn(flag_col, lit(False))
    return lookup_join(df, lookup_keys, key, "left").withColumn(
        flag_col, col(flag_col).isNull()
    )


def flag_mostly_unmatched(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Like `flag_unmatched`, but optimized for a low match rate: only rows that pass a Bloom filter are shuffled."""
    if fits_broadcast(lookup.select(key)) or fits_one_task(df):
        return flag_unmatched(df, lookup, key, flag_col)
    lookup_keys = materialize(lookup.select(key).distinct())
    probed = flag_bloom_matches(df, lookup_keys, key, flag_col)
    candidates = lookup_join(
        materialize(probed.where(flag_col).drop(flag_col)),
        lookup_keys.withColumn(flag_col, lit(False)),
        key,
        "left",
    )
    flagged = candidates.unionByName(
        probed.where(~col(flag_col)).drop(flag_col), allowMissingColumns=True
    )
    return flagged.withColumn(flag_col, col(flag_col).isNull())


def _salt_hot_keys(
    skewed: DataFrame,
    other: DataFrame,
    keys: list[str],
    hot_keys: Mapping[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of the skewed side, and replicate the other side's matching rows once per salt value."""
    hashed = key_hash(keys)
    num_salts_by_key = map_from_arrays(
        lit(list(hot_keys)), lit(list(hot_keys.values()))
    )
    num_salts = when(hashed.isin(list(hot_keys)), num_salts_by_key[hashed]).otherwise(1)
    # The row hash spreads rows within an input partition, and the partition id spreads identical rows. Salts must
    # be deterministic across task retries, so fractional columns are excluded: sums of doubles vary in their last bits.
    column_types = {
        f"`{field.name.replace('`', '``')}`": field.dataType for field in skewed.schema
    }
    hash_cols = (
        name
        for name, dtype in column_types.items()
        if isinstance(dtype, AtomicType) and not isinstance(dtype, FractionalType)
    )
    salted = skewed.withColumn(
        salt_col,
        pmod(F.hash(*hash_cols).cast("bigint") + spark_partition_id(), num_salts).cast(
            "int"
        ),
    )
    return salted, other.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
