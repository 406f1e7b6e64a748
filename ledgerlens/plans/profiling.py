"""Profiling jobs over the nine applicant and history tables.

Each job takes ``(spark, root)`` and returns one row per table column (or per
column value).  They feed storage decisions (narrow types, dictionary
coding) and data-quality checks (missing cells, distinct values).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import col
from ledgerlens.operators import profile
from ledgerlens.operators.encode import code_table, replace_by_codes
from ledgerlens.session import fresh_path
from ledgerlens.sources.schemas import ALL_TABLES
from ledgerlens.sources.tables import read_table


def all_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in ALL_TABLES}


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, row count and missing cells of every column of every table."""
    return profile.null_profile(all_tables(spark, root))


def distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-missing values of every column of every table."""
    return profile.distinct_profile(spark, all_tables(spark, root))


def distinct_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct estimates of every column, one pass per table."""
    return profile.distinct_profile_approx(all_tables(spark, root))


def downcast_plan(spark: SparkSession, root: str) -> DataFrame:
    """The narrowest type that holds each numeric column's range."""
    return profile.downcast_plan(all_tables(spark, root))


def dictionary_encode_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which text columns are worth coding as integers."""
    return profile.dictionary_encode_plan(spark, all_tables(spark, root))


def one_hot_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Indicator columns one-hot encoding creates for every text column of every table."""
    return profile.one_hot_vocabulary(all_tables(spark, root))


def previous_category_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values and their number for each text column of earlier applications."""
    return profile.category_catalog(read_table(spark, root, "previous_application"))


def compact_table(df: DataFrame, types: dict[str, str], sizes: dict[str, int], path: str) -> DataFrame:
    """Write ``df`` to ``path`` in narrow types, with the value lists of coded columns beside it.

    ``types`` maps numeric columns to their new type, ``sizes`` the text columns
    to code to their distinct values.  Returns (column_name, stored_type,
    row_count, null_count, changed_values), the last from a cast there and back.
    """
    narrow = df.select(*[col(c).cast(types[c]).alias(c) if c in types else col(c) for c in df.columns])
    replace_by_codes(narrow, sizes).write.parquet(f"{path}/rows")
    if sizes:
        code_table(df, list(sizes)).select("column_name", "code", "value").write.parquet(f"{path}/values")
    stored = df.sparkSession.read.parquet(f"{path}/rows")
    kept = stored.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    source = dict(df.dtypes)
    changed = df.agg(*[F.count_if(~col(c).eqNullSafe(col(c).cast(types[c]).cast(source[c]))).alias(f"c{i}")
                       if types.get(c, source[c]) != source[c] else F.lit(0).cast("long").alias(f"c{i}")
                       for i, c in enumerate(df.columns)])
    # Two single rows side by side: one report row per column.
    one = kept.withColumn("_one", F.lit(1)).join(changed.withColumn("_one", F.lit(1)), "_one")
    names = {f.name: profile.type_name(f.dataType) for f in stored.schema.fields}
    report = F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(names[c]).alias("stored_type"), F.col("n").alias("row_count"),
        F.col(f"n{i}").alias("null_count"), F.col(f"c{i}").alias("changed_values")) for i, c in enumerate(df.columns)]))
    return one.select(report)


def compact_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store all tables in narrow types with repetitive text coded; report the precision that costs."""
    types: dict = {}
    for r in downcast_plan(spark, root).collect():
        types.setdefault(r["table_name"], {})[r["column_name"]] = r["target_type"]
    sizes: dict = {}
    for r in dictionary_encode_plan(spark, root).where("encoded").collect():
        sizes.setdefault(r["table_name"], {})[r["column_name"]] = r["distinct_count"]
    path = fresh_path(spark, "tables", "compact")
    reports = [compact_table(df, types.get(name, {}), sizes.get(name, {}), f"{path}/{name}")
               .select(F.lit(name).alias("table_name"), "*") for name, df in all_tables(spark, root).items()]
    return reduce(DataFrame.unionAll, reports)
