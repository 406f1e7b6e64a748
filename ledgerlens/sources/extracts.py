"""Import of raw CSV extracts: good lines become typed tables, malformed ones go to a quarantine.

Below the target folder each table gets ``<name>.parquet``, which the other jobs
can read, and, if it has malformed lines, ``rejected/<name>.parquet`` with each
line's text (``rejected_line``) beside the values that could be read from it.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.profile import distinct_profile, null_profile
from ledgerlens.sources.schemas import schema_of
from ledgerlens.sources.tables import read_csv, table_path

REJECTED = "rejected_line"
#: Extracts imported at the same time, so that the last tasks of one don't leave the other cores idle.
SIDE_BY_SIDE = 4
#: The file that a line was read from.
FILE = "_metadata.file_path"


def rejected_lines(lines: DataFrame, files: Sequence[str]) -> DataFrame:
    """The malformed ones of ``lines``, which are in ``files``; Spark opens no others."""
    return lines.where(F.col(FILE).isin(*files) & F.col(REJECTED).isNotNull())


def import_extract(spark: SparkSession, extracts: str, target: str, name: str) -> int:
    """Store one extract below ``target`` and return how many lines were rejected.

    The malformed lines are counted while the good ones are written; only files
    that hold some are parsed again, to set those lines aside.
    """
    lines = read_csv(spark, table_path(extracts, name, "csv"), schema_of(name), malformed=REJECTED)
    seen, bad = Observation(f"rejected lines of {name}"), F.col(REJECTED).isNotNull()
    counted = lines.observe(seen, F.count_if(bad).alias("rejected"), F.to_json(F.collect_set(F.when(bad, F.col(FILE)))).alias("files"))
    counted.where(~bad).drop(REJECTED).write.parquet(table_path(target, name))
    rejected = seen.get["rejected"]
    if rejected:
        rejected_lines(lines, json.loads(seen.get["files"])).write.parquet(table_path(posixpath.join(target, "rejected"), name))
    return rejected


def import_extracts(spark: SparkSession, extracts: str, target: str, names: Sequence[str]) -> DataFrame:
    """Import the named extracts and profile the stored tables.

    One row per table and column: data_type, row_count, null_count, distinct_count
    and the table's rejected_lines.
    """
    with ThreadPoolExecutor(max_workers=SIDE_BY_SIDE) as pool:
        rejected = list(zip(names, pool.map(lambda name: import_extract(spark, extracts, target, name), names)))
    tables = {name: spark.read.schema(schema_of(name)).parquet(table_path(target, name)) for name in names}
    return (null_profile(tables).join(distinct_profile(spark, tables), ["table_name", "column_name"])
            .join(spark.createDataFrame(rejected, "table_name string, rejected_lines long"), "table_name")
            .select("table_name", "column_name", "data_type", "row_count", "null_count", "distinct_count", "rejected_lines"))
