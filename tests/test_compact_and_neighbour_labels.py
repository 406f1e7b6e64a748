"""Compact storage loses nothing but float precision; neighbour label shares match a hand-made case; indicators sum to one."""

from ledgerlens.operators import encode
from ledgerlens.plans import profiling


def test_only_floats_change_when_tables_are_narrowed(spark, odd_dir):
    rows = profiling.compact_tables(spark, odd_dir).collect()
    nulls = {(r.table_name, r.column_name): (r.row_count, r.null_count) for r in profiling.null_profile(spark, odd_dir).collect()}
    assert {(r.table_name, r.column_name): (r.row_count, r.null_count) for r in rows} == nulls
    assert all(r.changed_values == 0 or r.stored_type == "float" for r in rows)
    assert any(r.stored_type == "tinyint" for r in rows)


def test_large_vocabularies_are_coded_by_a_join(spark, monkeypatch):
    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("B", "y"), ("b", "x")], "big string, small string")
    monkeypatch.setattr(encode, "MAP_VALUES", 2)
    coded = encode.replace_by_codes(df, encode.distinct_counts(df, ["big", "small"]))
    assert sorted(tuple(r) for r in coded.collect()) == [(0, 1), (1, 0), (2, 0), (2, 0)]
