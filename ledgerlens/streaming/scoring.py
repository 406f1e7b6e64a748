"""Scoring applicants as they arrive, with the saved level-0 model.

Arriving scoring-set rows are read with Structured Streaming's file source.
Each micro-batch is coded with the level-0 vocabulary that was fixed when the
model was trained (a text value never seen then gets the code one past the
largest, which no training value has) and scored with the saved model, so an
applicant gets the same probability as in batch scoring.

Scores go to ``<output>/batch_id=<n>`` through ``foreachBatch``; a batch
replayed after a stop overwrites its own folder, and the query's checkpoint
commits the source offsets after the write, so a restart scores every
arriving row exactly once.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import col
from ledgerlens.operators import model as gbt
from ledgerlens.operators.encode import code_expressions, unseen_codes
from ledgerlens.plans import applicant as app
from ledgerlens.plans.matrix import FeatureMatrix
from ledgerlens.session import path_exists
from ledgerlens.streaming.rollups import BATCH_COLUMN, read_stream

KEY = "SK_ID_CURR"
LABEL = "TARGET"


def code_arriving(rows: DataFrame, matrix: FeatureMatrix) -> DataFrame:
    """Arriving scoring rows shaped and coded like the scoring part of the training matrix."""
    exprs = code_expressions(matrix.codes, unseen_code=unseen_codes(matrix.codes))
    label_type = dict((f.name, f.dataType) for f in matrix.frame.schema.fields)[LABEL]
    marked = rows.withColumn(LABEL, F.lit(app.SCORING_LABEL).cast(label_type))
    out = []
    for c in matrix.frame.columns:
        if c in exprs:
            out.append(exprs[c].alias(c))
        elif c in marked.columns:
            out.append(col(c))
        else:
            out.append(F.lit(None).cast(matrix.frame.schema[c].dataType).alias(c))
    return marked.select(*out)


class ScoreBatches:
    """A foreachBatch sink: code, score and write each micro-batch to its own folder."""

    def __init__(self, spark: SparkSession, matrix: FeatureMatrix, fitted: gbt.FittedModel, output: str):
        self.spark = spark
        self.matrix = matrix
        self.fitted = fitted
        self.output = output

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        scored = gbt.predict(self.spark, self.fitted, code_arriving(batch, self.matrix), [KEY])
        scored.write.mode("overwrite").parquet(posixpath.join(self.output, f"{BATCH_COLUMN}={batch_id}"))


def keep_scoring(spark: SparkSession, source: str, work: str, matrix: FeatureMatrix, fitted: gbt.FittedModel,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Score the scoring-set rows arriving in ``source``; resumes from the checkpoint under ``work``."""
    rows = read_stream(spark, source, "application_test", max_files_per_trigger)
    writer = (rows.writeStream.queryName("score_arriving_applicants")
              .foreachBatch(ScoreBatches(spark, matrix, fitted, posixpath.join(work, "output")))
              .option("checkpointLocation", posixpath.join(work, "checkpoint")))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def scored_so_far(spark: SparkSession, work: str) -> DataFrame:
    """(SK_ID_CURR, pred) for every row scored by the stream under ``work``."""
    output = posixpath.join(work, "output")
    if not path_exists(spark, output):
        return spark.createDataFrame([], f"{KEY} bigint, pred double")
    return spark.read.schema(f"{KEY} bigint, pred double, {BATCH_COLUMN} long").parquet(output).select(KEY, "pred")
