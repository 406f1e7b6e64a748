"""Category shares hold for any text value, including quotes, backslashes and ${...}."""

from pyspark.sql import functions as F

from ledgerlens.functions.columns import sql_string
from ledgerlens.operators.aggregate import share_columns

# Made-up category values chosen to break naive SQL quoting.
ODD_VALUES = ["it's", "back\\slash", "\\'", "tab\there", "new\nline", "Company type 3 ", "Ünïcødé / x: y, z",
              "\"dq\"", "%_", "${x}", "\\n", ""]


def test_sql_string_round_trips(spark):
    got = spark.range(1).select(*[F.expr(sql_string(v)).alias(f"v{i}") for i, v in enumerate(ODD_VALUES)]).first()
    assert [got[i] for i in range(len(ODD_VALUES))] == ODD_VALUES


def test_shares_match_python_counts(spark):
    rows = [(k, v) for k in (1, 2) for v in ODD_VALUES[: 6 + 3 * k]] + [(1, None), (2, None), (2, "${x}")]
    df = spark.createDataFrame(rows, "k int, c string")
    out = df.groupBy("k").agg(*share_columns("c", ODD_VALUES, names={v: f"v{i}" for i, v in enumerate(ODD_VALUES)}))
    got = {r["k"]: r for r in out.collect()}
    for k in (1, 2):
        mine = [v for kk, v in rows if kk == k]
        for i, v in enumerate(ODD_VALUES):
            assert got[k][f"v{i}_MEAN"] == sum(1 for x in mine if x == v) / len(mine)
        assert got[k]["c_nan_MEAN"] == sum(1 for x in mine if x is None) / len(mine)
