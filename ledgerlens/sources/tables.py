"""Readers for the applicant and credit-history tables.

Tables are read from a folder holding one dataset per table, Parquet
(``<folder>/<name>.parquet``) or CSV extracts with a header row
(``<folder>/<name>.csv``), with the declared schema.  Floating NaN is read as SQL
null, so that every aggregate skips it the way a missing value is skipped, and so
that NaN never compares above every number.

In CSV extracts, columns are matched by header name and an empty field is
missing.  Fields may be quoted, with doubled quotes, commas and line breaks
inside.  A line that has too many or too few fields, or a value that is not of its
column's type, is malformed: reading a table stops there, and ``sources.extracts``
imports the good lines and sets such lines aside.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from ledgerlens.session import path_exists
from ledgerlens.sources.schemas import schema_of


FORMATS = ("parquet", "csv")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return posixpath.join(root, f"{name}.{fmt}")


def stored_format(spark: SparkSession, root: str, name: str) -> str:
    """'parquet' when a Parquet dataset exists for the table, else 'csv' when a CSV extract does."""
    for fmt in FORMATS:
        if path_exists(spark, table_path(root, name, fmt)):
            return fmt
    raise FileNotFoundError(f"no {' or '.join(FORMATS)} data for {name} below {root}")


def has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field goes on in the next line: only then must each file be read in one piece."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: StructType, malformed: str | None = None) -> DataFrame:
    """A CSV extract with a header row, columns matched by name and read as the declared types.

    A malformed line stops the read.  With ``malformed``, a further column of that
    name holds the text of each malformed line and is null for good ones.
    """
    options = {"header": True, "quote": '"', "escape": '"', "columnPruning": False,
               "multiLine": has_quoted_breaks(spark, path), "mode": "PERMISSIVE" if malformed else "FAILFAST"}
    found = spark.read.options(**options).csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{path} lacks declared columns {missing}")
    kept = list(schema.fields)
    declared = StructType([schema[c] if c in schema.names else StructField(c, StringType()) for c in found])
    if malformed:
        options["columnNameOfCorruptRecord"] = malformed
        kept.append(StructField(malformed, StringType()))
        declared.add(kept[-1])
    rows = spark.read.options(**options).schema(declared).csv(path)
    return rows.select(*[F.col(f"`{f.name}`") for f in kept])


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by null in every float or double column."""
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None, columns: list[str] | None = None,
               fmt: str | None = None) -> DataFrame:
    """Read one table with its declared schema; optionally only some columns.

    ``fmt`` is 'parquet' or 'csv'; by default Parquet, or the CSV extract when
    only that exists.
    """
    schema = schema or schema_of(name)
    fmt = fmt or stored_format(spark, root, name)
    if fmt == "csv":
        df = read_csv(spark, table_path(root, name, "csv"), schema)
    else:
        df = spark.read.schema(schema).parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return nan_as_null(df)
