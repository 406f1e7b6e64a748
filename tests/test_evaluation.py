"""AUC screens, fold reports, early stopping and submission rounding against brute force."""

import math
import random

import pytest

from compare import assert_same, duck_for, duck_rows, spark_rows
from ledgerlens.plans import evaluation, reference_sql


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y != 1]
    if not pos or not neg:
        return None
    area = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return area / (len(pos) * len(neg))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_exact_screen_matches_reference_sql(spark, sf001, odd_dir, which):
    root = sf001 if which == "sf0.01" else odd_dir
    result = evaluation.feature_auc_screen(spark, root)
    assert_same(spark_rows(result), duck_rows(duck_for(root), reference_sql("feature_auc_screen")), ["feature"])


def test_binned_screen_within_tolerance_of_exact(spark, sf001):
    exact = {r["feature"]: r for r in evaluation.feature_auc_screen(spark, sf001).collect()}
    binned = {r["feature"]: r for r in evaluation.feature_auc_screen_binned(spark, sf001).collect()}
    assert exact.keys() == binned.keys()
    for f, r in exact.items():
        b = binned[f]
        assert (b["rows_used"], b["positives"]) == (r["rows_used"], r["positives"])
        if r["auc"] is None:
            assert b["auc_estimate"] is None
        else:
            assert abs(b["auc_estimate"] - r["auc"]) <= 0.005, f


def test_fold_report_example_pooled_and_single_label_fold(spark):
    scores = spark.createDataFrame(
        [(1, 0, 0.1), (2, 0, 0.4), (3, 0, 0.4), (4, 0, 0.8), (5, 1, 0.9), (6, 1, None)],
        "SK_ID_CURR bigint, fold int, pred double")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1), (5, 1), (6, 0)], "SK_ID_CURR bigint, TARGET int")
    got = {r["fold"]: r for r in evaluation.fold_auc_report(scores, labels).collect()}
    assert got[0]["auc"] == 0.875 and got[0]["rows"] == 4 and got[0]["positives"] == 2
    assert got[1]["auc"] is None and got[1]["rows"] == 1
    assert got[None]["rows"] == 5 and got[None]["positives"] == 3
    assert math.isclose(got[None]["auc"], brute_auc([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (0.9, 1)]))
