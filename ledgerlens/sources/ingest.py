"""Ingest: read raw extracts with declared schemas, check keys, store them as tables.

Ingest keeps every value exactly as stored (NaN, sentinels such as 365243,
blanks, case).  Cleaning happens later, in the feature recipes, which read
through ``tables.read_table``.

* ``ingest_applicants`` stacks the labelled and the scoring extract and
  refuses to write anything when an applicant id occurs twice.
* ``ingest_history_tables`` stores the six history extracts with all rows
  and reports, per table, repeated rows and rows whose parent key is missing
  or points at no parent.  The checks are grouped aggregates and anti-joins
  on the key, so they run distributed at any size.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import schema_of
from ledgerlens.sources.tables import table_path

KEY = "SK_ID_CURR"
LABEL = "TARGET"
SCORING_LABEL = 2

# History table -> (parent key, parent tables).
HISTORY_PARENTS = {
    "bureau": (KEY, ["application_train", "application_test"]),
    "bureau_balance": ("SK_ID_BUREAU", ["bureau"]),
    "previous_application": (KEY, ["application_train", "application_test"]),
    "pos_cash_balance": (KEY, ["application_train", "application_test"]),
    "installments_payments": (KEY, ["application_train", "application_test"]),
    "credit_card_balance": (KEY, ["application_train", "application_test"]),
}


class DuplicateKeyError(ValueError):
    """An id that must be unique occurs more than once."""


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One extract with its declared schema, values as stored (NaN kept)."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def stack_raw(train: DataFrame, scoring: DataFrame) -> DataFrame:
    """Labelled and scoring rows by column name; scoring rows get TARGET 2, missing columns null."""
    label_type = train.schema[LABEL].dataType
    marked = scoring.withColumn(LABEL, F.lit(SCORING_LABEL).cast(label_type))
    stacked = train.unionByName(marked, allowMissingColumns=True)
    order = list(train.columns) + [c for c in marked.columns if c not in train.columns]
    return stacked.select(*[F.col(f"`{c}`") for c in order])


def repeated_keys(df: DataFrame, key: str) -> list:
    """Up to ten ids that occur more than once (one grouped pass)."""
    return [r[0] for r in df.groupBy(key).count().where(F.col("count") > 1).limit(10).collect()]


def ingest_applicants_to(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Check ids, write the stacked applicant table to ``target`` and return it as stored."""
    stacked = stack_raw(read_raw(spark, root, "application_train"), read_raw(spark, root, "application_test"))
    repeats = repeated_keys(stacked, KEY)
    if repeats:
        raise DuplicateKeyError(f"{KEY} occurs more than once over both applicant tables, e.g. {repeats}")
    stacked.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def history_report(spark: SparkSession, root: str, name: str, table: DataFrame) -> DataFrame:
    """(table_name, rows_read, repeated_rows, null_parent_rows, orphan_rows) for one history table."""
    key, parents = HISTORY_PARENTS[name]
    parent_keys = None
    for parent in parents:
        keys = read_raw(spark, root, parent).select(key)
        parent_keys = keys if parent_keys is None else parent_keys.unionByName(keys)
    parent_keys = parent_keys.where(F.col(key).isNotNull()).distinct()
    counts = table.agg(F.count(F.lit(1)).alias("rows_read"),
                       F.count_if(F.col(key).isNull()).alias("null_parent_rows"))
    distinct_rows = table.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    orphans = table.select(key).where(F.col(key).isNotNull()) \
        .join(parent_keys, key, "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))
    # Three one-row aggregates, combined by a constant grouping key rather than a cross product.
    tagged = [frame.select(F.lit(name).alias("table_name"), F.lit(metric).alias("metric"),
                           F.col(metric).cast("long").alias("value"))
              for frame, metric in ((counts, "rows_read"), (counts, "null_parent_rows"),
                                    (distinct_rows, "distinct_rows"), (orphans, "orphan_rows"))]
    long = tagged[0]
    for t in tagged[1:]:
        long = long.unionByName(t)

    def pick(metric: str):
        return F.sum(F.when(F.col("metric") == metric, F.col("value")))

    return long.groupBy("table_name").agg(
        pick("rows_read").alias("rows_read"),
        (pick("rows_read") - pick("distinct_rows")).alias("repeated_rows"),
        pick("null_parent_rows").alias("null_parent_rows"),
        pick("orphan_rows").alias("orphan_rows"))


def ingest_history_to(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write each history table below ``target`` with all rows kept; return the six-row report."""
    reports = None
    for name in HISTORY_PARENTS:
        path = posixpath.join(target, f"{name}.parquet")
        read_raw(spark, root, name).write.mode("errorifexists").parquet(path)
        # The report reads the stored copy, so it describes exactly what was written.
        stored = spark.read.schema(schema_of(name)).parquet(path)
        report = history_report(spark, root, name, stored)
        reports = report if reports is None else reports.unionByName(report)
    return reports
