"""Contiguous shards of equal byte size, cut from a global prefix sum.

Rows are ordered by content hash, then id.  Sizes are summed per cell (equal
texts, split by id so that a very common text is many cells) and per partition
of cells; a running sum over the few partition totals, then within partitions
and cells, gives every row its global byte and row offset without ever sorting
the table in one place.  Shards are cut at equal byte targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import checkpointed, keyed_text, read_text_table

PARTITION_BITS = 12
CELLS_PER_TEXT = 256


def _offsets(total: str, order: list, *by: str):
    """Sum of ``total`` over the rows before this one."""
    window = Window.partitionBy(*by).orderBy(*order)
    return F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col(total)


def assign_byte_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Per row of ``docs``: (doc_id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 bytes plus one (null text: one).  ``slot``
    counts a shard's rows from 0.  Equal texts stay in one shard unless the
    group is larger than both the largest row and a hundredth of a shard; such
    a group is cut where the target falls.  So a shard misses its target by at
    most that much.  Null ids and repeated rows are placed like any other row; an
    empty table gives no rows; other columns are ignored.
    """
    content = F.col("text").cast("binary")
    rows = keyed_text(docs).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("content_hash"),
        F.pmod(F.xxhash64("doc_id"), F.lit(CELLS_PER_TEXT)).alias("cell"))

    cells = (rows.groupBy("content_hash", "cell")
             .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.max("size").alias("largest"))
             .withColumn("part", F.shiftrightunsigned("content_hash", 64 - PARTITION_BITS)))
    parts = (cells.groupBy("part").agg(F.sum("bytes").alias("part_bytes"), F.sum("rows").alias("part_rows"),
                                       F.max("largest").alias("part_largest"))
             .withColumn("one", F.lit(1)))
    whole = Window.partitionBy("one")
    parts = parts.select("part", _offsets("part_bytes", ["part"], "one").alias("part_byte"),
                         _offsets("part_rows", ["part"], "one").alias("part_row"),
                         F.sum("part_bytes").over(whole).alias("all_bytes"),
                         F.max("part_largest").over(whole).alias("largest_row"))
    in_text = Window.partitionBy("part", "content_hash")
    cells = (cells.join(F.broadcast(parts), "part")
             .withColumn("cell_byte", F.col("part_byte") + _offsets("bytes", ["content_hash", "cell"], "part"))
             .withColumn("cell_row", F.col("part_row") + _offsets("rows", ["content_hash", "cell"], "part"))
             .withColumn("text_byte", F.min("cell_byte").over(in_text))
             .withColumn("text_bytes", F.sum("bytes").over(in_text))
             .select("content_hash", "cell", "cell_byte", "cell_row", "text_byte", "text_bytes", "all_bytes",
                     "largest_row"))

    order = ["doc_id", "size"]
    placed = (rows.withColumn("row_byte", _offsets("size", order, "content_hash", "cell"))
              .withColumn("row_row", F.row_number().over(Window.partitionBy("content_hash", "cell").orderBy(*order)) - 1)
              .join(cells, ["content_hash", "cell"]))
    slack = F.greatest(F.col("largest_row"), F.col("all_bytes") / (100 * shards))
    start = F.when(F.col("text_bytes") <= slack, F.col("text_byte")).otherwise(F.col("cell_byte") + F.col("row_byte"))
    sharded = checkpointed(placed.select(
        "doc_id", "size", "text_crc32", F.floor(start * shards / F.col("all_bytes")).cast("int").alias("shard"),
        (F.col("cell_row") + F.col("row_row")).alias("place")))
    first = sharded.groupBy("shard").agg(F.min("place").alias("first_place"))
    return sharded.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of 16 and its slot there, shards being equal in bytes."""
    sharded = assign_byte_shards(read_text_table(spark, root, "documents"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
