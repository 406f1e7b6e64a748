"""Column helpers that fix how missing values, zero divisors and ties behave.

Each rule lives in one helper so that every feature gets it right:

* ``ratio``: ``x / y`` is null when either side is null or both are 0, and
  +inf or -inf by the sign of ``x`` when only ``y`` is 0 (IEEE division), or
  null for every zero divisor with ``on_zero="null"``.
* ``clamp``: a missing value stays missing; a missing bound leaves it alone.
* ``gt_flag``: 1 when strictly above the threshold, else 0 (missing gives 0).
* ``row_mean`` / ``row_std``: over the non-missing cells of a row, with the
  sample (n - 1) divisor for the spread.
* ``positive_gap``: ``a - b`` floored at 0, and 0 when either is missing.
* ``round_half_even``: scale, round half to even, scale back.
* ``differs_from``: inequality that keeps missing values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(name_or_col) -> Column:
    """A Column from a name (quoted, so names may hold spaces or dots)."""
    if isinstance(name_or_col, Column):
        return name_or_col
    return F.col(f"`{name_or_col}`")


def ratio(num, den, on_zero: str = "inf") -> Column:
    """``num / den`` with the zero-divisor rule described in the module doc."""
    x = col(num).cast("double")
    y = col(den).cast("double")
    if on_zero == "inf":
        at_zero = F.when(x > 0, F.lit(INF)).when(x < 0, F.lit(-INF))
    elif on_zero == "null":
        at_zero = F.lit(None).cast("double")
    else:
        raise ValueError("on_zero must be 'inf' or 'null'")
    return F.when(y == 0, at_zero).otherwise(F.try_divide(x, y))


def clamp(value, lo, hi) -> Column:
    """Clip ``value`` to ``[lo, hi]``; null values and null bounds pass through."""
    v = col(value)
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(v < lo_c, lo_c).when(v > hi_c, hi_c).otherwise(v)


def gt_flag(value, threshold) -> Column:
    """1 when ``value > threshold``, else 0; a missing value gives 0."""
    return F.when(col(value) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def non_null_count(cols: Iterable) -> Column:
    cols = list(cols)
    total = F.lit(0)
    for c in cols:
        total = total + col(c).isNotNull().cast("int")
    return total


def row_mean(cols: Iterable) -> Column:
    """Mean of the non-missing values in a row; null when all are missing."""
    cols = list(cols)
    n = non_null_count(cols)
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(col(c).cast("double"), F.lit(0.0))
    return F.when(n > 0, total / n)


def row_std(cols: Iterable) -> Column:
    """Sample standard deviation of the non-missing values; null below two."""
    cols = list(cols)
    n = non_null_count(cols)
    mean = row_mean(cols)
    squares = F.lit(0.0)
    for c in cols:
        squares = squares + F.coalesce(F.pow(col(c).cast("double") - mean, 2), F.lit(0.0))
    return F.when(n > 1, F.sqrt(squares / (n - 1)))


def row_null_count(cols: Iterable) -> Column:
    """Number of missing cells among ``cols``."""
    total = F.lit(0)
    for c in cols:
        total = total + col(c).isNull().cast("int")
    return total


def positive_gap(a, b) -> Column:
    """``a - b`` floored at 0; 0 when either side is missing."""
    return F.greatest(col(a) - col(b), F.lit(0).cast("double"))


def round_half_even(value, digits: int = 4) -> Column:
    """Round by scaling: ``rint(x * 10^d) / 10^d`` (half to even on the scaled value)."""
    scale = float(10 ** digits)
    return F.rint(col(value) * F.lit(scale)) / F.lit(scale)


def differs_from(value, other) -> Column:
    """True unless ``value`` equals ``other``; a missing value differs."""
    return ~col(value).eqNullSafe(F.lit(other))


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A SQL string literal holding ``value`` exactly.

    Backslash and quote are escaped, and ``$`` is written as a unicode escape so
    that variable substitution in SQL text never rewrites a ``${...}`` value.
    """
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return "'" + escaped + "'"
