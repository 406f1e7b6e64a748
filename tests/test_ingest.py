"""Ingest keeps every row as stored, matches its reference SQL and refuses repeated applicant ids."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck_for, duck_rows, spark_rows
from ledgerlens.plans import jobs, reference_sql
from ledgerlens.session import path_exists
from ledgerlens.sources import ingest


@pytest.mark.parametrize("name,key", [("ingest_applicants", ["SK_ID_CURR"]),
                                      ("ingest_history_tables", ["table_name"])])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ingest_matches_reference_sql(spark, sf001, odd_dir, name, key, which):
    root = sf001 if which == "sf0.01" else odd_dir
    result = getattr(jobs, name)(spark, root)
    assert_same(spark_rows(result), duck_rows(duck_for(root), reference_sql(name)), key)


def test_repeated_applicant_id_fails_and_writes_nothing(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    train = pq.read_table(os.path.join(sf0001, "application_train.parquet"))
    test = pq.read_table(os.path.join(sf0001, "application_test.parquet"))
    # Made up for the test: the first scoring row takes the id of a labelled applicant.
    ids = test.column("SK_ID_CURR").to_pylist()
    ids[0] = train.column("SK_ID_CURR")[0].as_py()
    test = test.set_column(test.schema.get_field_index("SK_ID_CURR"), "SK_ID_CURR",
                           pc.cast(pc.cast(ids, "int64"), test.schema.field("SK_ID_CURR").type))
    pq.write_table(train, os.path.join(work, "application_train.parquet"))
    pq.write_table(test, os.path.join(work, "application_test.parquet"))
    target = os.path.join(work, "stored")
    with pytest.raises(ingest.DuplicateKeyError):
        ingest.ingest_applicants_to(spark, work, target)
    assert not path_exists(spark, target)


def test_history_tables_are_written_with_all_rows(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r["table_name"]: r for r in ingest.ingest_history_to(spark, odd_dir, work).collect()}
    for name in ingest.HISTORY_PARENTS:
        stored = spark.read.parquet(os.path.join(work, f"{name}.parquet")).count()
        assert stored == report[name]["rows_read"] == pq.read_metadata(
            os.path.join(odd_dir, f"{name}.parquet")).num_rows
