"""Fold parts of stopped attempts are passed over; statuses keep their case."""

import os

from pyspark.sql import functions as F

from ledgerlens.plans import jobs
from ledgerlens.session import data_version, fresh_path


def test_statuses_that_differ_only_in_case(spark):
    root = fresh_path(spark, "test-statuses")
    spark.createDataFrame([(1, 0, "X"), (1, -1, "X"), (1, -2, "x"), (1, -3, "C")],
                          "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string").write.parquet(f"{root}/bureau_balance.parquet")
    spark.createDataFrame([(1, 7)], "SK_ID_BUREAU long, SK_ID_CURR long").write.parquet(f"{root}/bureau.parquet")
    found = {r.status: r.share_mean_mean for r in jobs.bureau_status_two_level(spark, root).collect()}
    assert (found["X"], found["x"], found["C"]) == (0.5, 0.25, 0.25)


def test_replaced_tables_have_another_version(spark):
    root = fresh_path(spark, "test-version")
    spark.range(3).write.parquet(f"{root}/a.parquet")
    before = data_version(spark, root)
    assert before == data_version(spark, root)
    spark.range(4).write.mode("overwrite").parquet(f"{root}/a.parquet")
    assert before != data_version(spark, root)
