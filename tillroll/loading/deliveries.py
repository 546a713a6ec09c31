"""Build a ledger of delivered sales files and load their lines regardless of column layout.

A delivery is a row of `fileId`, `fileName`, `receivedAt` and the full file contents in `csvText`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillroll.concurrency import run_concurrently
from tillroll.functions.csv_lines import split_fields, split_lines
from tillroll.functions.text import parse
from tillroll.operators.joins import (
    find_stored_by_key,
    lookup_join,
    filter_to_key_range,
)
from tillroll.operators.latest import filter_newer_entries
from tillroll.operators.ordered import group_sum, with_window_columns, row_number
from tillroll.operators.sizing import (
    bytes_per_task,
    fits_one_task,
    materialize_if_large,
    shuffle_partitions,
)
from tillroll.sinks.stored_table import BucketSpec, StoredTable
from tillroll.sources.layouts import SALES
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import (
    cached,
    materialize,
    new_folder,
    scratch_space,
    write_table,
)

DELIVERY_ORDER = ("receivedAt", "fileId")
LINES_PER_BLOCK = 20_000


def ledger(deliveries: DataFrame) -> DataFrame:
    """Number the deliveries per file name and label each as 'superseded', 'empty', 'copy' or 'current'.

    Duplicates are detected by SHA-256 digest, so file contents are never shuffled.
    """
    size_bytes = zeroifnull(octet_length("csvText")).cast("bigint").alias("sizeBytes")
    digest = sha2("csvText", 256).alias("digest")
    metadata = materialize_if_large(
        deliveries.select("fileName", *DELIVERY_ORDER, size_bytes, digest)
    )
    numbered = materialize_if_large(
        with_window_columns(
            metadata,
            ["fileName"],
            DELIVERY_ORDER,
            delivery=row_number(),
            last=group_sum(lit(1)),
        )
    )
    is_superseded = col("delivery") < col("last")
    earliest_file_id = F.min(struct(*DELIVERY_ORDER))["fileId"]
    originals = (
        numbered.where(~is_superseded)
        .groupBy("digest")
        .agg(earliest_file_id.alias("original"))
    )
    status = (
        when(is_superseded, "superseded")
        .when(col("sizeBytes") == 0, "empty")
        .when(col("fileId") != col("original"), "copy")
        .otherwise("current")
    )
    return lookup_join(numbered, originals, "digest", "left").select(
        "fileId",
        "fileName",
        col("delivery").cast("int"),
        status.alias("status"),
        when(status == "copy", col("original")).alias("copyOf"),
        "sizeBytes",
    )


def parse_deliveries(
    deliveries: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Parse each non-empty data line into a typed row, using the column positions in its file's header.

    A rejected line has a `reason` and keeps its raw `text`. A rejected file yields one such row, for line 1.
    """
    fields = col("fields")
    # The arrays are never empty, but a non-outer explode makes Spark check that by re-splitting each file many times.
    rows = _split_into_blocks(deliveries, lines_per_block).select(
        "*", posexplode_outer("lines").alias("offset", "text")
    )
    rows = rows.withColumn("offset", col("block") * lines_per_block + col("offset"))
    rows = rows.where(
        isnotnull("fileReason") | ((col("offset") > 0) & (col("text") != ""))
    )
    line_reason = when(fields.isNull(), "bad_quoting").when(
        size(fields) != col("width"), "wrong_field_count"
    )
    rows = rows.withColumn("fields", split_fields(col("text")))
    rows = rows.withColumn("reason", coalesce("fileReason", line_reason))
    return rows.select(
        "fileName",
        "fileId",
        (col("offset") + 1).alias("lineNumber"),
        *(
            parse(get(fields, col("positions")[index]), field.data_type).alias(
                field.name
            )
            for index, field in enumerate(SALES.fields)
        ),
        "reason",
        when(isnotnull("reason"), col("text")).alias("text"),
    )


class FileLoader:
    """Keeps the `sales` and `quarantine` tables in sync with the latest delivery of each file name."""

    def __init__(self, spark: SparkSession, folder: str):
        lineage_schema = "fileName string, fileId bigint, lineNumber int"
        self.spark = spark
        file_buckets = BucketSpec.of_ids("fileId", bits=14)
        loaded_schema = "fileName string, receivedAt timestamp, fileId bigint"
        self.sales = StoredTable(
            spark, f"{folder}/sales", f"{lineage_schema}, {SALES.schema}", file_buckets
        )
        self.quarantine = StoredTable(
            spark,
            f"{folder}/quarantine",
            f"{lineage_schema}, reason string, text string",
            file_buckets,
        )
        self.loaded = StoredTable(
            spark, f"{folder}/loaded", loaded_schema, BucketSpec.of_hashes("fileName")
        )

    def load(self, deliveries: DataFrame) -> None:
        """Load deliveries newer than those already loaded, replacing all rows with the same file name.

        The `loaded` table is updated last, so an interrupted run can safely be retried with the
        same deliveries or a superset of them.
        """
        incoming = deliveries.select("fileName", *DELIVERY_ORDER)
        with scratch_space(self.spark):
            pending = materialize(
                filter_newer_entries(
                    incoming, self.loaded.read(), "fileName", DELIVERY_ORDER
                )
            )
            if pending.isEmpty():
                return
            # An interrupted run may have written any delivery of these file names.
            stale_file_ids = (
                find_stored_by_key(incoming, pending, "fileName")
                .select("fileId")
                .union(pending.select("before.fileId"))
            )
            stale_file_ids = materialize(stale_file_ids.dropna())
            with cached(
                parse_deliveries(
                    find_stored_by_key(
                        filter_to_key_range(deliveries, pending, "fileId"),
                        pending,
                        "fileId",
                    )
                )
            ) as lines:
                is_rejected = isnotnull("reason")
                rows_by_table = {
                    self.sales: lines.where(~is_rejected),
                    self.quarantine: lines.where(is_rejected),
                }
                run_concurrently(
                    self.spark,
                    lambda table: table.replace(stale_file_ids, rows_by_table[table]),
                    rows_by_table,
                )
            self.loaded.replace(pending, pending)


def sale_files_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a ledger that shows which delivered files are current, superseded, empty or duplicates."""
    return write_table(
        ledger(Warehouse(spark, data_dir).sale_files()),
        output or new_folder(spark, "ledger"),
    )


def sale_files_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the latest delivery of each sales file. Reruns with the same `output` are incremental."""
    loader = FileLoader(spark, output or new_folder(spark, "ingest"))
    loader.load(Warehouse(spark, data_dir).sale_files())
    return loader.sales.read().drop("fileName")


def _split_into_blocks(deliveries: DataFrame, lines_per_block: int) -> DataFrame:
    """Split files into `lines`, chunking and repartitioning any file that is too large for one task.

    Smaller files stay in a single `block`, numbered 0, and are not shuffled.
    """
    if fits_one_task(deliveries):
        return _opened(deliveries).withColumn("block", lit(0))
    is_large = zeroifnull(octet_length("csvText")) > bytes_per_task(deliveries)
    small_files = _opened(deliveries.where(~is_large)).withColumn("block", lit(0))

    large_files = _opened(deliveries.where(is_large)).withColumnRenamed(
        "lines", "allLines"
    )
    block_starts = sequence(lit(1), size("allLines"), lit(lines_per_block))
    slices = transform(
        block_starts, lambda start: F.slice("allLines", start, lines_per_block)
    )
    blocks = large_files.select("*", posexplode(slices).alias("block", "lines")).drop(
        "allLines"
    )
    return small_files.unionByName(
        blocks.repartition(shuffle_partitions(blocks), "fileId", "block")
    )


def _opened(deliveries: DataFrame) -> DataFrame:
    """Split each file into `lines` and parse its header for the field count (`width`) and sales column `positions`.

    A rejected file has a `fileReason` and keeps only its first line.
    """
    header, lines = col("header"), col("lines")
    files = deliveries.withColumn("lines", split_lines(coalesce("csvText", lit(""))))
    files = files.withColumn(
        "header", transform(split_fields(lines[0]), lambda name: lower(name))
    )
    required_columns = lit([field.stored for field in SALES.fields])
    matched_columns = F.filter(
        header, lambda name: array_contains(required_columns, name)
    )
    is_valid_header = sort_array(matched_columns) == sort_array(required_columns)
    file_reason = when(lines == lit([""]), "empty_file").when(
        ~is_valid_header.eqNullSafe(True), "bad_header"
    )
    return files.select(
        "fileName",
        "fileId",
        file_reason.alias("fileReason"),
        size(header).alias("width"),
        transform(
            required_columns, lambda name: array_position(header, name).cast("int") - 1
        ).alias("positions"),
        when(file_reason.isNull(), lines).otherwise(array(lines[0])).alias("lines"),
    )
