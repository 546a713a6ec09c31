"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. A set with too many shingles that no other text has can link with nothing, and is set aside.
2. The rest put their shared shingles in order, rarest first. Linked sets must meet early in it.
   Sets that differ only in shingles of their own, like the pages of one template, go on as one.
3. Small sets enumerate the two-element subsets of that prefix, which few sets share even where
   single shingles are common. Large sets have too many subsets, and scan the inverted lists of single
   shingles instead. The boundary between them is the size at which the estimated cost is least.
4. Lists are bundled, so that a set travels once to all the partners of a bundle, and overlaps are
   counted there in tiles of bounded size. Pairs never become rows.
5. In a crowded bundle, the sets so close to its core that they must all link are counted and not compared.

Shingles, and in step 1 texts, are told apart by 64-bit hashes. Nothing else is approximate or capped,
and the sample that picks a core changes the work but never the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.arrays import (
    apply_in_chunks,
    sizes_to_offsets,
    build_list_array,
    flatten_list_array,
)
from tillroll.llm.columns import WORD_PATTERN, digest, unused_column_name, text_or_empty
from tillroll.llm.inputs import read_corpus_table
from tillroll.llm.links import (
    LINK_SUMMARY_SCHEMA,
    deal_into_tiles,
    get_prior_groups,
    collapse_exact_duplicates,
    overlap_counts,
    summarise_links,
    tile_blocks,
    with_components,
    summarise_clique_links,
)
from tillroll.llm.shingles import compute_shingle_hashes
from tillroll.operators.joins import lookup_join
from tillroll.operators.latest import top_n_per_group
from tillroll.session import default_settings
from tillroll.storage.workspace import materialize, materialize_and_clean_up

# A signature that is shuffled as a row costs about as much as scanning so many entries of a list.
ROW_COST = 500
# No larger set is worth enumerating. This bounds the histogram from which the boundary is chosen.
MAX_SIZE_BOUNDARY = 4096
# Each side of a tile holds about so many sets and shingles at most.
BLOCK_SETS, BLOCK_SHINGLES = 256, 500_000
# A bundle of more than so many blocks of sets is a crowd. About so many of its sets vote on its core.
CROWD_BLOCKS, CORE_VOTERS = 2, 24
# Every step ends in a written table, after which its shuffle files only take up the executors' disks.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Similarity:
    """Sets of `width`-word shingles link if 100 * intersection >= `percent` * union.

    `boundary` (by default chosen by cost) and `block_sets` change the work, never the result.
    """

    percent: int = 80
    width: int = 5
    boundary: int | None = None
    block_sets: int = BLOCK_SETS

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.width, self.block_sets) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and width and block_sets positive"
            )

    def needed(self, size: Column) -> Column:
        """The least overlap with which a set of this size links, and so the size of its smallest partner."""
        return ceil(size * self.percent / 100)


def find_similarity_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per row: its id, `n_shingles`, `component_id` (the smallest id that links reach) and `n_links`.

    Other columns are not carried over. A null text or one without words has an empty set and links
    with nothing. Every row is a document of its own, so a repeated row links with its repeats. A row
    without an id takes part too; `component_id` is null only where the whole class has none.
    """

    def per_row(rows: DataFrame, classes: DataFrame) -> DataFrame:
        linkable = classes.where(col("size") > 0).select(
            "digest", "component_id", "n_links"
        )
        component = coalesce("component_id", "id").alias("component")
        links = zeroifnull("n_links").alias("links")
        return lookup_join(rows.drop("shingles"), linkable, "digest", "left").select(
            "id", "size", component, links
        )

    return _run_similarity_join(docs, similarity, id_column, text, per_row).toDF(
        id_column, "n_shingles", "component_id", "n_links"
    )


def keep_one_per_class(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Of each class of `similarity_classes` the one row with the smallest id, with its columns unchanged.

    Exactly one row stays even if ids repeat or are null; the rows' contents then decide. Rows without words all stay.
    """
    key = unused_column_name(docs, "_digest")
    rank = unused_column_name(docs, "_rank")
    followers = _run_similarity_join(
        docs,
        similarity,
        id_column,
        text,
        lambda _, texts: texts.where("not leads").select("digest"),
    )
    has_words = text_or_empty(text).rlike(WORD_PATTERN)
    others = to_json(struct("*").dropFields(text))
    keyed = docs.where(has_words).withColumns(
        {rank: others, key: digest(text_or_empty(text))}
    )
    distinct = top_n_per_group(keyed, [key], [asc_nulls_last(id_column), rank], 1, rank)
    kept = distinct.join(
        followers, distinct[key] == followers["digest"], "left_anti"
    ).drop(key, rank)
    return kept.union(docs.where(~has_words))


def choose_size_boundary(
    subsets: np.ndarray, postings: np.ndarray, scans: np.ndarray, percent: int
) -> int:
    """The largest size that counts as small, given three costs summed over the sets of each size.

    Small sets pay for their subsets and large ones for their scans. Single shingles are posted by
    large sets and by the small ones that are large enough to link with them.
    """

    def from_size(costs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return costs.sum() - np.concatenate([[0], np.cumsum(costs)])[sizes]

    first_large = np.arange(len(subsets)) + 1
    first_posting = -(-first_large * percent // 100)
    return int(
        (
            np.cumsum(subsets)
            + from_size(postings, first_posting)
            + from_size(scans, first_large)
        ).argmin()
    )


def document_similarity_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of every document under links of 80% Jaccard similarity between five-word shingles."""
    return find_similarity_components(read_corpus_table(spark, sf_dir, "documents"))


def _run_similarity_join(
    docs: DataFrame,
    similarity: Similarity,
    id_column: str,
    text: str,
    shape: Callable[..., DataFrame],
) -> DataFrame:
    """Run the join and keep only what `shape` makes of the rows' sets and of the distinct texts' classes."""

    def compute() -> DataFrame:
        rows = materialize(
            _build_shingle_sets(
                docs.select(id_column, text_or_empty(text)).toDF("id", "text"),
                similarity,
            )
        )
        nodes = collapse_exact_duplicates(rows)
        summaries = _find_links(
            materialize(_sort_shingles_by_frequency(nodes, similarity)), similarity
        )
        return shape(rows, with_components(nodes.drop("shingles"), summaries))

    with default_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize_and_clean_up(docs.sparkSession, compute)


def _build_shingle_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Each row's `id`, `digest`, `size` and `shingles`, the last empty if it provably links with no other text.

    Finding one shingle of its own too many is proof, and most texts have several times that many.
    So they are looked for only in a slice of the hash range, twice the share that a link allows.
    A text that this does not clear goes on whole.
    """
    percent = similarity.percent
    width = similarity.width

    def in_slice(texts: pa.Array) -> pa.Array:
        shingles, sizes = flatten_list_array(compute_shingle_hashes(texts, width))
        inside = (shingles & 0xFFFF) * 100 < 2 * max(100 - percent, 5) << 16
        return build_list_array(
            shingles[inside], sizes_to_offsets(inside)[sizes_to_offsets(sizes)]
        )

    def unless_cleared(texts: pa.Array, own: pa.Array) -> pa.Array:
        shingles, sizes = flatten_list_array(compute_shingle_hashes(texts, width))
        sizes = sizes.astype(np.int64)
        may_link = 100 * (sizes - own.to_numpy()) >= percent * sizes
        remaining = build_list_array(
            shingles[np.repeat(may_link, sizes)], sizes_to_offsets(sizes * may_link)
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes), remaining], ["size", "shingles"]
        )

    @arrow_udf("array<long>")
    def sliced_shingles(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(in_slice, texts)

    @arrow_udf("size long, shingles array<long>")
    def whole_set(texts: pa.Array, own: pa.Array) -> pa.Array:
        return apply_in_chunks(unless_cleared, texts, own)

    keyed = docs.withColumn("key", xxhash64("text"))
    sightings = keyed.select(
        "key", explode_outer(sliced_shingles("text")).alias("shingle")
    ).dropna()
    holders = sightings.groupBy("shingle").agg(
        F.min("key").alias("key"), F.max("key").alias("last")
    )
    own = (
        holders.where(col("key") == col("last"))
        .groupBy("key")
        .agg(count("*").alias("own"))
    )
    found = whole_set("text", coalesce("own", lit(0)))
    rows = lookup_join(keyed, own, "key", "left").select(
        "id", digest(col("text")).alias("digest"), found.alias("set")
    )
    return rows.select("id", "digest", "set.*")


def _sort_shingles_by_frequency(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """The sets that share enough to link: their shared `shingles`, rarest first, and the length of their `prefix`.

    Linked sets have their first common shingle within both prefixes, and their second within one more.
    `entries` is the summed length of the prefix's inverted lists, and `outline` stands for size and shingles.
    """
    postings = nodes.select(
        "node", "size", "copies", explode("shingles").alias("shingle")
    )
    lengths = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    shared = sort_array(collect_list(struct("holders", "shingle"))).alias("shared")
    sets = (
        lookup_join(postings, lengths, "shingle")
        .groupBy("node", "size", "copies")
        .agg(shared)
    )
    sets = sets.withColumn(
        "prefix", (F.size("shared") - similarity.needed(col("size")) + 1).cast("int")
    )
    entries = aggregate(
        F.slice("shared.holders", 1, col("prefix")),
        lit(0.0),
        lambda total, more: total + more,
    )
    shingles = col("shared.shingle")
    outline = struct(
        xxhash64("size", shingles).alias("wide"),
        F.hash("size", shingles).alias("narrow"),
    )
    described = {"shingles": shingles, "entries": entries, "outline": outline}
    return sets.where(col("prefix") > 0).withColumns(described).drop("shared")


def _find_links(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The summaries of all links. Twins, the sets of one outline, have the same partners and are joined as one."""
    common = (
        F.first(name).alias(name) for name in ("size", "prefix", "shingles", "entries")
    )
    counts = (
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
        count("*").alias("twins"),
    )
    folded = materialize(sets.groupBy("outline").agg(*counts, *common))
    boundary = (
        _estimate_size_boundary(folded, similarity)
        if similarity.boundary is None
        else similarity.boundary
    )
    bundled = _assign_candidate_bundles(folded, similarity, boundary)
    cliques = materialize(_find_cliques(bundled, similarity))
    found = materialize(
        _verify_candidates(bundled, cliques, similarity).union(
            summarise_clique_links(cliques)
        )
    )

    overlap = F.size("shingles").cast("long")
    together = when(
        100 * overlap >= similarity.percent * (2 * col("size") - overlap), col("copies")
    )
    groups = folded.where(col("twins") > 1).select(
        "outline", "node", together.alias("together")
    )
    groups = groups.join(
        found.groupBy("node").agg(F.sum("links").alias("outer")), "node", "left"
    )
    twins = lookup_join(
        sets.select("outline", "node", "copies"),
        groups.withColumnRenamed("node", "root"),
        "outline",
    )
    inherited = when(col("node") != col("root"), col("outer"))
    links = zeroifnull(col("together") - col("copies")) + zeroifnull(inherited)
    return found.union(
        materialize(
            twins.select("node", "root", links.alias("links")).where(col("links") > 0)
        )
    )


def _estimate_size_boundary(sets: DataFrame, similarity: Similarity) -> int:
    prefix = col("prefix").cast("double")
    entries = col("entries")
    histogram = sets.groupBy(F.least("size", lit(MAX_SIZE_BOUNDARY + 1))).agg(
        count("*"),
        F.sum(prefix * (prefix + 1) / 2),
        F.sum(prefix),
        F.sum(entries),
        F.sum(entries * entries / 2),
    )
    sums = np.zeros((5, MAX_SIZE_BOUNDARY + 2))
    for size, *values in histogram.collect():
        sums[:, size] = values
    pairs, singles, scans, products = sums[1:, :-1]
    # If shingles were independent, a subset's list would be the product of two lengths over the number of sets.
    subsets = ROW_COST * pairs + products / max(sums[0].sum(), 1)
    return choose_size_boundary(subsets, ROW_COST * singles, scans, similarity.percent)


def _assign_candidate_bundles(
    sets: DataFrame, similarity: Similarity, boundary: int
) -> DataFrame:
    """The sets that share a signature with another, each with the `bundles` of those lists.

    A list joins the bundle of its member with the longest prefix. Near copies share many lists with
    much the same members, and so land in one bundle or a few.
    """
    size = col("size")
    least = similarity.needed(col("size"))
    # A set that links on a single shingle has no pair to offer, so it scans however small it is.
    scans = (size > boundary) | (least < 2)
    is_scanned = (
        scans
        | (size >= similarity.needed(lit(boundary + 1).cast("long")))
        | (similarity.needed(least) < 2)
    )
    rank = shiftleft(col("prefix").cast("long"), 40) + shiftrightunsigned(
        xxhash64("node"), 24
    )
    ranked = sets.withColumn("rank", rank)

    def posting(signature: Column, place: Column) -> Column:
        return struct(signature.alias("signature"), place.alias("skipped"))

    def pairs_ending(last: Column, place: Column) -> Column:
        return transform(
            F.slice("shingles", 1, place),
            lambda first: posting(xxhash64(first, last), place - 1),
        )

    prefix, longer = (F.slice("shingles", 1, col("prefix") + more) for more in (0, 1))
    singles = ranked.where(is_scanned).select(
        "*", scans.alias("seeks"), inline(transform(prefix, posting))
    )
    subsets = ranked.where(~scans).select(
        "*", lit(True), inline(flatten(transform(longer, pairs_ending)))
    )
    # If this is the first signature that a pair shares, the skipped shingles are lost to their overlap.
    # What is left allows partners up to the size `reach`.
    left = (F.size("shingles") - col("skipped")).cast("long")
    reach = floor(left * (100 + similarity.percent) / similarity.percent) - size
    postings = singles.union(subsets).select(
        "node", "rank", "seeks", "signature", "size", reach.alias("reach")
    )

    listed = _filter_candidate_postings(postings)
    bundles = listed.groupBy("node").agg(collect_set("bundle").alias("bundles"))
    return materialize(
        sets.select("node", "size", "copies", "shingles").join(bundles, "node")
    )


def _filter_candidate_postings(postings: DataFrame) -> DataFrame:
    """The postings, with the `bundle` of their list, that may have a partner of a fitting size in it."""
    lists = postings.groupBy("signature").agg(
        F.max("rank").alias("bundle"),
        count("*").alias("members"),
        bool_or("seeks").alias("sought"),
        *(
            end(name).alias(f"{end.__name__}_{name}")
            for name in ("size", "reach")
            for end in (F.min, F.max)
        ),
    )
    useful = lists.where((col("members") > 1) & col("sought")).drop("sought")
    listed = lookup_join(
        postings.select("node", "signature", "size", "reach"), useful, "signature"
    )

    def best_other(end: str, name: str) -> Column:
        the_other = col(f"min_{name}") + col(f"max_{name}") - col(name)
        return when(col("members") == 2, the_other).otherwise(col(f"{end}_{name}"))

    return listed.where(
        (best_other("min", "size") <= col("reach"))
        & (best_other("max", "reach") >= col("size"))
    )


def _find_cliques(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The sets that are close to the core of a crowd, each with the largest such crowd as its `clique`.

    A core is the shingles that most of a crowd's sets have. Sets that hold a and b of its c shingles share
    at least a + b - c. A set is close if its part of that, a - c / 2, is what a link needs for its own size.
    """

    def core_of(voters: pa.Table) -> pa.Table:
        shingles, votes = np.unique(
            flatten_list_array(voters["shingles"])[0], return_counts=True
        )
        core = shingles[2 * votes > len(voters)]
        return voters.select(["bundle", "members"])[:1].append_column(
            "core", build_list_array(core, [0, len(core)])
        )

    members = sets.select(
        "node", "size", "copies", "shingles", explode("bundles").alias("bundle")
    )
    counts = members.groupBy("bundle").agg(count("*").alias("members"))
    crowds = materialize(
        counts.where(col("members") > CROWD_BLOCKS * similarity.block_sets)
    )
    voters = lookup_join(members, crowds, "bundle").where(
        pmod(xxhash64("node"), col("members")) < CORE_VOTERS
    )
    cores = materialize(
        voters.groupBy("bundle").applyInArrow(
            core_of, "bundle long, members long, core array<long>"
        )
    )

    held = F.size(array_intersect("shingles", "core")).cast("long")
    is_close = (100 + similarity.percent) * (
        2 * held - F.size("core")
    ) >= 2 * similarity.percent * col("size")
    largest = max_by("bundle", struct("members", "bundle")).alias("clique")
    return (
        lookup_join(members, cores, "bundle")
        .where(is_close)
        .groupBy("node", "copies")
        .agg(largest)
    )


def _verify_candidates(
    sets: DataFrame, cliques: DataFrame, similarity: Similarity
) -> DataFrame:
    """The summaries of the links outside cliques. Sets that meet in several bundles are linked in the first."""
    percent = similarity.percent

    def compare_tile(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        blocks = tile_blocks(members["tile"][0].as_py())
        rows, columns = (
            np.flatnonzero(members["block"].to_numpy() == block) for block in blocks
        )
        shingles = members["shingles"]
        earlier = members["earlier"]
        sizes = members["size"].to_numpy()
        common = overlap_counts(shingles.take(rows), shingles.take(columns))
        linked = 100 * common >= percent * (sizes[rows, None] + sizes[columns] - common)
        if blocks[0] == blocks[1]:
            linked = np.triu(linked, 1)
        if linked.any():
            linked &= overlap_counts(earlier.take(rows), earlier.take(columns)) == 0
        left, right = np.nonzero(linked)
        return summarise_links(members, rows[left], columns[right])

    members = sets.join(cliques.drop("copies"), "node", "left").withColumn(
        "bundle", explode("bundles")
    )
    members = members.withColumn("earlier", get_prior_groups("bundles", "bundle")).drop(
        "bundles"
    )
    weight = F.least(
        greatest("size", lit(BLOCK_SHINGLES // similarity.block_sets)),
        lit(BLOCK_SHINGLES),
    )
    tiles = deal_into_tiles(members, "bundle", weight, BLOCK_SHINGLES)
    return tiles.groupBy("bundle", "tile").applyInArrow(
        compare_tile, LINK_SUMMARY_SCHEMA
    )
