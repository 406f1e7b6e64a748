"""Profiling jobs against their reference SQL, plus the sketch-based estimate's error bound."""

import pytest

from compare import assert_same, duck_for, duck_rows, spark_rows
from ledgerlens.plans import profiling, reference_sql

KEYED = {
    "null_profile": ["table_name", "column_name"],
    "distinct_profile": ["table_name", "column_name"],
    "downcast_plan": ["table_name", "column_name"],
    "dictionary_encode_plan": ["table_name", "column_name"],
    "one_hot_vocabulary": ["table_name", "column_name", "indicator_name"],
    "previous_category_catalog": ["feature"],
}


@pytest.mark.parametrize("name", sorted(KEYED))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_profile_matches_reference_sql(spark, sf001, odd_dir, name, which):
    root = sf001 if which == "sf0.01" else odd_dir
    result = getattr(profiling, name)(spark, root)
    assert_same(spark_rows(result), duck_rows(duck_for(root), reference_sql(name)), KEYED[name])


def test_distinct_estimates_within_bounds(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in profiling.distinct_profile(spark, sf001).collect()}
    approx = {(r[0], r[1]): r[2] for r in profiling.distinct_profile_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n, k
        else:
            assert abs(approx[k] - n) <= 0.08 * n, (k, n, approx[k])
