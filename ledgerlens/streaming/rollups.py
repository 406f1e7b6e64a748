"""Streaming rollups: per-key history features kept current as rows arrive.

Rows arrive as files in a folder (or a single Parquet dataset) and are read
with Structured Streaming's file source.  Each rollup is an ordinary
streaming ``groupBy`` whose running aggregates live in the state store under
the query's checkpoint folder, so a stop and restart resumes from the last
committed batch: no row is lost or counted twice.

Output mode is *update*: after every micro-batch only the keys that changed
are written, to ``<output>/batch_id=<n>``.  A batch that is replayed after a
failure overwrites its own folder, so the write is idempotent.  The current
table is the newest row per key over all batch folders
(``current_table``), one shuffle on the key.

* Instalments: the per-applicant payment statistics of the batch job, with
  the distinct-version count taken as the size of the version set
  (streaming does not accept distinct aggregates).
* Monthly bureau statuses: the state is one row per (credit, status) with
  its month bounds and row count.  The per-credit table is built from it when
  read, with one share column for every status seen so far, so a status that
  first arrives late, or a month that arrives late for a credit, changes the
  credit's one row.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import col
from ledgerlens.operators.encode import indicator_names, vocabulary
from ledgerlens.plans import history as hist
from ledgerlens.session import is_file
from ledgerlens.sources.schemas import schema_of
from ledgerlens.sources.tables import nan_as_null

BATCH_COLUMN = "batch_id"


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving rows of one table (declared schema, NaN read as null) from a file or folder.

    The file source watches folders; a single stored file is read as its
    folder restricted to that file name.
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        path = posixpath.dirname(path)
    return nan_as_null(reader.parquet(path))


class BatchFolders:
    """A foreachBatch sink writing each micro-batch to its own folder, idempotently."""

    def __init__(self, output: str):
        self.output = output

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(self.output, f"{BATCH_COLUMN}={batch_id}"))


def run_update_stream(aggregated: DataFrame, output: str, checkpoint: str, name: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start an update-mode query into ``BatchFolders``; with ``available_now`` wait for it to finish."""
    writer = (aggregated.writeStream.queryName(name).outputMode("update")
              .foreachBatch(BatchFolders(output)).option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def current_table(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The newest row per key over all written batches (without the batch column)."""
    written = spark.read.parquet(output)
    values = [c for c in written.columns if c not in (*keys, BATCH_COLUMN)]
    newest = written.groupBy(*[col(k) for k in keys]).agg(
        F.max_by(F.struct(*[col(c) for c in values]), col(BATCH_COLUMN)).alias("_row"))
    return newest.select(*[col(k) for k in keys], *[F.col(f"_row.`{c}`").alias(c) for c in values])


# ---------------------------------------------------------------- instalments

def installment_stream(payments: DataFrame) -> DataFrame:
    """The streaming aggregate behind the per-applicant payment features."""
    return hist.installment_features(payments, vocab={}, streaming=True)


def installment_table(spark: SparkSession, output: str) -> DataFrame:
    """Current per-applicant payment features, columns in the batch job's order."""
    return current_table(spark, output, [hist.KEY])


# ---------------------------------------------------------------- monthly bureau statuses

def status_stream(balance: DataFrame) -> DataFrame:
    """State per (credit, status): first and last month and the number of rows."""
    rows = balance.where(col("SK_ID_BUREAU").isNotNull())
    return rows.groupBy("SK_ID_BUREAU", "STATUS").agg(
        F.min("MONTHS_BALANCE").alias("month_min"), F.max("MONTHS_BALANCE").alias("month_max"),
        F.count(F.lit(1)).alias("rows"))


def balance_table(spark: SparkSession, output: str) -> DataFrame:
    """Current per-credit rollup built from the (credit, status) state."""
    state = current_table(spark, output, ["SK_ID_BUREAU", "STATUS"])
    statuses = vocabulary(state, ["STATUS"])["STATUS"]
    names = indicator_names("STATUS", statuses)
    total = F.sum("rows")
    shares = []
    for value in statuses:
        shares.append((F.sum(F.when(col("STATUS").eqNullSafe(F.lit(value)), col("rows")).otherwise(0))
                       / total).alias(f"{names.get(value, 'STATUS_' + value)}_MEAN"))
    shares.append((F.sum(F.when(col("STATUS").isNull(), col("rows")).otherwise(0)) / total).alias("STATUS_nan_MEAN"))
    return state.groupBy("SK_ID_BUREAU").agg(
        F.min("month_min").alias("MONTHS_BALANCE_MIN"), F.max("month_max").alias("MONTHS_BALANCE_MAX"),
        total.cast("long").alias("MONTHS_BALANCE_SIZE"), *shares)

