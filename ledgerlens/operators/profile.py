"""Table profiles: missing cells, distinct values, storage-type plans, category catalogs.

Each profile reads every table once with one aggregate (or one unpivot plus
a distinct for exact distinct counts) and returns a long table with one row
per (table_name, column_name).  Per-table results are stacked with
``unionByName``, so profiling many tables is still a single Spark job graph.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType, NumericType, ShortType,
                               StringType)

from ledgerlens.functions.columns import col

FLOAT_MAX = 3.4028234663852886e38

# Integer storage types from narrowest to widest, with their ranges.
INTEGER_LADDER = [("tinyint", -(2 ** 7), 2 ** 7 - 1), ("smallint", -(2 ** 15), 2 ** 15 - 1),
                  ("int", -(2 ** 31), 2 ** 31 - 1), ("bigint", -(2 ** 63), 2 ** 63 - 1)]
INTEGER_TYPES = (ByteType, ShortType, IntegerType, LongType)


def type_name(dtype) -> str:
    return dtype.simpleString()


def _rows_from_struct_array(df: DataFrame, items: list[Column]) -> DataFrame:
    return df.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, data_type, row_count, null_count): one pass per table."""
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
        items = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                          F.lit(type_name(f.dataType)).alias("data_type"),
                          F.col("_rows").cast("long").alias("row_count"),
                          F.col(f"n{i}").cast("long").alias("null_count"))
                 for i, f in enumerate(fields)]
        frames.append(_rows_from_struct_array(agg, items))
    return _union(frames)


def _as_text(field) -> Column:
    c = col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # Adding 0.0 folds -0.0 into 0.0, so both count as one value.
        c = c + F.lit(0.0).cast(field.dataType)
    return c.cast("string")


def distinct_values(tables: Mapping[str, DataFrame], only_text: bool = False) -> DataFrame:
    """Distinct (table_name, column_name, value) over non-null cells, values as text."""
    frames = []
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if not only_text or isinstance(f.dataType, StringType)]
        if not fields:
            continue
        texts = df.select(*[_as_text(f).alias(f.name) for f in fields])
        long = texts.unpivot([], [f.name for f in fields], "column_name", "value") \
            .where(F.col("value").isNotNull()).withColumn("table_name", F.lit(name))
        frames.append(long.select("table_name", "column_name", "value"))
    return _union(frames).distinct()


def column_catalog(spark: SparkSession, tables: Mapping[str, DataFrame], only_text: bool = False) -> DataFrame:
    """(table_name, column_name, data_type, position) from the schemas (metadata only)."""
    rows = []
    for name, df in tables.items():
        for i, f in enumerate(df.schema.fields):
            if not only_text or isinstance(f.dataType, StringType):
                rows.append((name, f.name, type_name(f.dataType), i))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, position int")


def distinct_profile(spark: SparkSession, tables: Mapping[str, DataFrame], only_text: bool = False) -> DataFrame:
    """(table_name, column_name, distinct_count): exact distinct non-null values."""
    counts = distinct_values(tables, only_text).groupBy("table_name", "column_name") \
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    catalog = column_catalog(spark, tables, only_text)
    return catalog.join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"))


def distinct_profile_approx(tables: Mapping[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """(table_name, column_name, distinct_estimate) from HLL sketches, one pass per table.

    ``lg_config_k = 14`` gives about 0.8% relative standard error; small
    counts are exact because the sketch keeps a list of hashes until it fills.
    """
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        sketches = []
        for i, f in enumerate(fields):
            c = col(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType)) or not isinstance(
                    f.dataType, (StringType, IntegerType, LongType)):
                c = _as_text(f)
            elif isinstance(f.dataType, (ByteType, ShortType)):
                c = c.cast("long")
            sketches.append(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)), F.lit(0))
                            .alias(f"d{i}"))
        agg = df.agg(*sketches)
        items = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                          F.col(f"d{i}").cast("long").alias("distinct_estimate"))
                 for i, f in enumerate(fields)]
        frames.append(_rows_from_struct_array(agg, items))
    return _union(frames)


def downcast_plan(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Narrowest type holding each numeric column's range; columns with nulls keep theirs."""
    frames = []
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if isinstance(f.dataType, NumericType)]
        if not fields:
            continue
        agg = df.agg(*[F.min(col(f.name)).alias(f"lo{i}") for i, f in enumerate(fields)],
                     *[F.max(col(f.name)).alias(f"hi{i}") for i, f in enumerate(fields)],
                     *[F.count_if(col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
        items = []
        for i, f in enumerate(fields):
            source = type_name(f.dataType)
            lo, hi, nulls = F.col(f"lo{i}"), F.col(f"hi{i}"), F.col(f"n{i}")
            if isinstance(f.dataType, INTEGER_TYPES):
                target = F.lit(source)
                for tname, tlo, thi in reversed(INTEGER_LADDER):
                    target = F.when((lo >= F.lit(tlo)) & (hi <= F.lit(thi)), F.lit(tname)).otherwise(target)
            elif isinstance(f.dataType, (FloatType, DoubleType)):
                fits = (lo >= F.lit(-FLOAT_MAX)) & (hi <= F.lit(FLOAT_MAX))
                target = F.when(fits, F.lit("float")).otherwise(F.lit("double"))
            else:
                target = F.lit(source)
            target = F.when((nulls > 0) | lo.isNull(), F.lit(source)).otherwise(target)
            items.append(F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                                  F.lit(source).alias("source_type"), target.alias("target_type"),
                                  (target != F.lit(source)).alias("narrowed")))
        frames.append(_rows_from_struct_array(agg, items))
    return _union(frames)


def dictionary_encode_plan(spark: SparkSession, tables: Mapping[str, DataFrame],
                           max_ratio: float = 0.5) -> DataFrame:
    """Text columns worth coding as integers: no nulls and distinct <= max_ratio * rows."""
    text_tables = {n: df for n, df in tables.items()
                   if any(isinstance(f.dataType, StringType) for f in df.schema.fields)}
    nulls = null_profile({n: df.select(*[col(f.name) for f in df.schema.fields
                                         if isinstance(f.dataType, StringType)])
                          for n, df in text_tables.items()})
    distinct = distinct_profile(spark, text_tables, only_text=True)
    joined = nulls.join(distinct, ["table_name", "column_name"], "inner")
    has_null = F.col("null_count") > 0
    return joined.select("table_name", "column_name", "row_count", "distinct_count", has_null.alias("has_null"),
                         (~has_null & (F.col("distinct_count") <= F.lit(max_ratio) * F.col("row_count")))
                         .alias("encoded"))


def one_hot_vocabulary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per text column and value, plus the missing-value indicator of each column."""
    frames = []
    for name, df in tables.items():
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not texts:
            continue
        long = df.select(*[col(c) for c in texts]).unpivot([], texts, "column_name", "value")
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        # Distinct values of one column: a bounded window for the column's row total.
        rows = F.sum("_n").over(Window.partitionBy("column_name"))
        counts = counts.withColumn("_rows", rows)
        present = counts.where(F.col("value").isNotNull()).select(
            F.lit(name).alias("table_name"), "column_name", "value",
            F.concat(F.col("column_name"), F.lit("_"), F.col("value")).alias("indicator_name"),
            (F.col("_n") / F.col("_rows")).alias("row_share"))
        missing = counts.select("column_name").distinct().select(
            F.lit(name).alias("table_name"), "column_name", F.lit(None).cast("string").alias("value"),
            F.concat(F.col("column_name"), F.lit("_nan")).alias("indicator_name"),
            F.lit(None).cast("double").alias("row_share"))
        frames.append(present.unionByName(missing))
    return _union(frames)


def category_catalog(df: DataFrame, max_values: int = 100_000) -> DataFrame:
    """(feature, values, types) per text column: sorted distinct values, a trailing null if any."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    long = df.select(*[col(c) for c in texts]).unpivot([], texts, "feature", "value")
    per_value = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    catalog = per_value.groupBy("feature").agg(
        F.sort_array(F.collect_list(F.col("value"))).alias("_values"),
        F.max(F.col("value").isNull().cast("int")).alias("_has_null"),
        F.count(F.col("value")).alias("types"))
    values = F.when(F.col("_has_null") == 1, F.concat(F.col("_values"), F.array(F.lit(None).cast("string")))) \
        .otherwise(F.col("_values"))
    guard = F.when(F.col("types") > max_values, F.raise_error(F.lit("too many categories for a catalog")))
    return catalog.select("feature", F.coalesce(guard, values).alias("values"), F.col("types").cast("long"))
