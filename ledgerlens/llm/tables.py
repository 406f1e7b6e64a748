"""Reading the text tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root, fresh_path

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def keyed_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", more: Sequence[Column] = ()) -> DataFrame:
    """Only (doc_id, text) and ``more``, null text as empty, so other columns can never clash with an operator's own."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(column, ASCII_UPPER, ASCII_UPPER.lower())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back: lineage ends at the files."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the shared folder, for small rows that several steps read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
