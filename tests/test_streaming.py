"""Streams fed in several deliveries, with stops between them, end equal to the batch rollups."""

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import assert_same, spark_rows
from ledgerlens.plans import jobs
from ledgerlens.streaming import jobs as streams

CASES = {
    "installments_payments": (jobs.installment_features, streams.keep_installment_features,
                              streams.current_installment_features, ["SK_ID_CURR"]),
    "bureau_balance": (jobs.bureau_balance_per_credit, streams.keep_bureau_balance,
                       streams.current_bureau_balance, ["SK_ID_BUREAU"]),
}


def deliveries(table, pieces, seed):
    """Rows in a shuffled order cut into ``pieces`` slices, so months arrive out of order."""
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    size = -(-len(order) // pieces)
    return [table.take(order[i:i + size]) for i in range(0, len(order), size)]


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_with_restarts_and_resent_rows_equals_batch(spark, odd_dir, name):
    batch_job, keep, current, key = CASES[name]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = os.path.join(work, "tables")
    source = os.path.join(root, f"{name}.parquet")
    os.makedirs(source)
    table = pq.read_table(os.path.join(odd_dir, f"{name}.parquet"))
    parts = deliveries(table, 5, seed=7)
    # The first slice is delivered twice, as a re-sent file: its rows must count twice.
    parts.append(parts[0])
    state = os.path.join(work, "stream")
    for start, stop in ((0, 2), (2, 3), (3, len(parts))):
        for i in range(start, stop):
            pq.write_table(parts[i], os.path.join(source, f"part-{i:03d}.parquet"))
        keep(spark, source, state, max_files_per_trigger=1)
    expected = batch_job(spark, root)
    assert_same(spark_rows(current(spark, state)), spark_rows(expected), key)


def test_rerun_without_new_files_changes_nothing(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "in")
    os.makedirs(source)
    pq.write_table(pq.read_table(os.path.join(odd_dir, "bureau_balance.parquet")), os.path.join(source, "a.parquet"))
    state = os.path.join(work, "stream")
    streams.keep_bureau_balance(spark, source, state)
    first = spark_rows(streams.current_bureau_balance(spark, state))
    streams.keep_bureau_balance(spark, source, state)
    assert_same(spark_rows(streams.current_bureau_balance(spark, state)), first, ["SK_ID_BUREAU"])
