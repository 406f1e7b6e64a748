"""CSV extracts read with the declared schema give the same rows as the Parquet tables."""

import os
import tempfile

import pytest

from compare import assert_same, spark_rows
from ledgerlens.plans import jobs
from ledgerlens.sources.tables import read_table, stored_format

TABLES = ["application_train", "application_test", "bureau", "bureau_balance", "previous_application",
          "pos_cash_balance", "installments_payments", "credit_card_balance", "sample_submission"]


@pytest.fixture(scope="module")
def csv_root(spark, odd_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "extracts")
    for name in TABLES:
        table = read_table(spark, odd_dir, name)
        # Columns written in reverse order: the reader must match them by header name.
        table.select(*reversed(table.columns)).write.option("header", True).csv(os.path.join(root, f"{name}.csv"))
    return root


@pytest.mark.parametrize("name", TABLES)
def test_csv_extract_reads_as_the_parquet_table(spark, odd_dir, csv_root, name):
    assert stored_format(spark, csv_root, name) == "csv"
    from_csv = read_table(spark, csv_root, name)
    from_parquet = read_table(spark, odd_dir, name)
    assert from_csv.schema == from_parquet.schema
    assert_same(spark_rows(from_csv), spark_rows(from_parquet))


def test_jobs_run_on_csv_extracts(spark, odd_dir, csv_root):
    assert_same(spark_rows(jobs.installment_features(spark, csv_root)),
                spark_rows(jobs.installment_features(spark, odd_dir)), ["SK_ID_CURR"])


def test_missing_table_is_reported(spark):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(FileNotFoundError):
        read_table(spark, empty, "bureau")
