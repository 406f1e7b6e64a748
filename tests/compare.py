"""Compare a Spark result with a DuckDB result as multisets of rows.

Rows are fetched as Python values (``collect`` and ``fetchall``) so that SQL
null and floating NaN stay distinct.  Doubles compare with a relative
tolerance of 1e-9; infinities and NaN compare exactly.
"""

import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (str, bool)) or isinstance(b, (str, bool)):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, "NaN" if math.isnan(v) else f"{round(float(v), 6):+.6e}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def spark_rows(df):
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(spark_result, duck_result, key=None):
    scols, a = spark_result
    dcols, b = duck_result
    assert scols == dcols, (scols, dcols)
    assert len(a) == len(b), (len(a), len(b))
    if key:
        idx = [scols.index(k) for k in key]
        def kf(r):
            return _sort_key([r[i] for i in idx])
    else:
        kf = _sort_key
    a.sort(key=kf)
    b.sort(key=kf)
    bad = [(ra, rb) for ra, rb in zip(a, b) if not all(_close(x, y) for x, y in zip(ra, rb))]
    assert not bad, f"{len(bad)} rows differ; first: spark={bad[0][0]} duck={bad[0][1]}"


TABLES = ["application_train", "application_test", "sample_submission", "bureau", "bureau_balance",
          "previous_application", "pos_cash_balance", "installments_payments", "credit_card_balance"]


def duck_for(root: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
