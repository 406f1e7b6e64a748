"""Interleaving sources to target weights by proportional-fair scheduling.

Each source is a stream of equal blocks.  Block k of a source with weight w is
released at slot k / w and due at slot (k + 1) / w; taking the released block
that is due first keeps every source within one block of its target at every
moment.  When a source runs out, the others share its weight from there on.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_text_table

BLOCK_BYTES = 64 << 10
#: Bytes of a source that are put in order together.
CELL_BYTES = 16 << 20


def schedule(blocks: list[int], weights: list[float]) -> np.ndarray:
    """The slot of every block, stream after stream: earliest deadline first among released blocks.

    The clock is the number of slots given to the streams still running, over
    their weights; so those share the weight of the streams that have run out.
    """
    floor = 1e-12 * sum(weights) or 1.0          # a stream of no weight fills the end
    weights = [max(w, floor) for w in weights]
    first = np.concatenate([[0], np.cumsum(blocks, dtype=np.int64)])
    slots, starts = np.zeros(first[-1], np.int64), first.tolist()
    coming = [(0.0, s) for s, n in enumerate(blocks) if n]      # (release, stream)
    ready, done = [], [0] * len(blocks)
    running = summed = math.fsum(weights[s] for _, s in coming)
    given = 0
    for now in range(len(slots)):
        given += 1
        clock = given / running * (1 - 1e-12)    # a release at the very end of the slot is too late
        while coming and (coming[0][0] < clock or not ready):
            _, s = heapq.heappop(coming)
            heapq.heappush(ready, ((done[s] + 1) / weights[s], s))
        _, s = heapq.heappop(ready)
        slots[starts[s] + done[s]] = now
        done[s] += 1
        if done[s] < blocks[s]:
            heapq.heappush(coming, (done[s] / weights[s], s))
        else:
            given, running = given - done[s], running - weights[s]
            if running < summed / 2:             # sum anew before rounding errors weigh
                running = summed = math.fsum(weights[s] for _, s in coming + ready) or 1.0
    return slots


def _placed(docs: DataFrame, weights: dict | None, temperature: float, block_bytes: int) -> DataFrame:
    """(row, stream, block, slot, offset) for every row of ``docs``, whose columns are the fields of ``row``."""
    source = F.coalesce(F.col("source").cast("string"), F.lit("\0null"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), source.alias("source"), size.alias("size"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("n")).toArrow().sort_by("source")
    sizes = totals["n"].to_numpy()
    target = sizes ** float(temperature)
    target /= target.sum() or 1.0
    if weights:
        target = np.array([weights.get(name, w) for name, w in zip(totals["source"].to_pylist(), target)], float)
    blocks = -(-sizes // block_bytes)
    first = np.concatenate([[0], np.cumsum(blocks)])
    shared = docs.sparkSession.sparkContext.broadcast((first, schedule(blocks.tolist(), target.tolist())))
    streams = docs.sparkSession.createDataFrame(pa.table({
        "source": totals["source"], "stream": np.arange(len(sizes)), "cells": -(-sizes // CELL_BYTES)}))
    rows = rows.join(F.broadcast(streams), "source").withColumn("cell", F.pmod(F.xxhash64("id"), F.col("cells")))

    cells = rows.groupBy("stream", "cell").agg(F.sum("size").alias("bytes"))
    running = Window.partitionBy("stream").orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = cells.withColumn("before", F.sum("bytes").over(running) - F.col("bytes"))
    # First cells start at 0 and are left out, so sources of one cell add no row.
    later = cells.where("before > 0").select("stream", "cell", "before")

    @F.pandas_udf("long")
    def slot(stream: pd.Series, block: pd.Series) -> pd.Series:
        first, slots = shared.value
        return pd.Series(slots[first[stream] + block])

    in_cell = Window.partitionBy("stream", "cell").orderBy(F.xxhash64("id"), "id", "size")
    start = (F.sum("size").over(in_cell.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
             + F.coalesce("before", F.lit(0)))
    placed = (rows.join(later, ["stream", "cell"], "left")
              .withColumn("start", start).withColumn("block", F.floor(F.col("start") / block_bytes)))
    return placed.select("row", "stream", "block", slot("stream", "block").alias("slot"), (F.col("start") % block_bytes).alias("offset"))


def interleave(docs: DataFrame, weights: dict | None = None, temperature: float = 0.5,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with (_stream, _block, _slot, _offset): sorted by _slot and _offset the sources are mixed.

    ``weights`` gives each source's target share of bytes; a source without one
    gets its bytes to the power ``temperature``, scaled alike.  Every row stays,
    null texts count one byte, and null sources are a source of their own.  Rows
    of a source are taken in an order by id hash; repeated rows follow each other;
    an empty table gives no rows.  Columns of ``docs`` with one of the four names
    give way to the new ones; all others stay as they are.
    """
    new = ["stream", "block", "slot", "offset"]
    return _placed(docs, weights, temperature, block_bytes).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c[1:] not in new or c[0] != "_"],
        *[F.col(c).alias("_" + c) for c in new])


def mixed_rows(docs: DataFrame, weights: dict | None = None) -> DataFrame:
    """``docs``, with all its columns as they are, in mixed order: written files follow each other in the order of the slots."""
    mixed = _placed(docs, weights, 0.5, BLOCK_BYTES)
    return mixed.repartitionByRange("slot", "offset").sortWithinPartitions("slot", "offset").select("row.*")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Every document's block and slot in the mixed stream of all sources."""
    docs = read_text_table(spark, root, "documents").select("doc_id", "source", "text")
    return interleave(docs).select("doc_id", "source", F.col("_block").alias("block"), F.col("_slot").alias("slot"),
                                   F.col("_offset").alias("block_offset"))
