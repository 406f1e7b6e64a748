"""Group-by rollups driven by an aggregation spec.

A spec maps a column to the statistics wanted for it, e.g.
``{"AMT_PAYMENT": ["min", "max", "mean", "sum"]}``.  Output columns are named
``<prefix><column>_<FUNC>``.  The statistics follow these rules:

* ``min``, ``max``, ``mean`` skip missing values and are null when none is left;
* ``sum`` of a group whose values are all missing is 0, while a group that has
  no row at all (an absent segment) stays null;
* ``var`` is the sample variance, null below two values;
* ``size`` counts every row, missing values included;
* ``nunique`` counts distinct non-missing values (as the size of the value
  set when ``distinct_as_set`` is on, which streaming aggregation accepts).

Rows whose group key is missing form no group.  Several specs, category shares
and segment-restricted specs are evaluated in a single ``agg`` so each rollup
is one shuffle on the key, with map-side partial aggregation absorbing keys
that hold a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import col, quote, sql_string

FUNCS = ("min", "max", "mean", "sum", "var", "size", "nunique")


def stat(func: str, x: Column, where: Column | None = None, distinct_as_set: bool = False) -> Column:
    """One statistic of ``x``, optionally restricted to rows where ``where`` holds."""
    func = func.lower()
    if where is not None:
        x = F.when(where, x)
        present = F.count_if(where)
    else:
        present = None
    if func == "min":
        return F.min(x)
    if func == "max":
        return F.max(x)
    if func == "mean":
        return F.avg(x)
    if func == "var":
        return F.var_samp(x)
    if func == "nunique":
        return F.size(F.collect_set(x)).cast("long") if distinct_as_set else F.count_distinct(x)
    if func == "sum":
        zero = F.lit(0)
        if present is None:
            return F.coalesce(F.sum(x), zero)
        return F.when(present > 0, F.coalesce(F.sum(x), zero))
    if func == "size":
        if present is None:
            return F.count(F.lit(1))
        return F.when(present > 0, present)
    raise ValueError(f"unknown statistic {func!r}; expected one of {FUNCS}")


def spec_columns(spec: Mapping[str, Sequence[str]], prefix: str = "",
                 where: Column | None = None,
                 sources: Mapping[str, Column] | None = None,
                 distinct_as_set: bool = False) -> list[Column]:
    """Aggregate expressions for a spec, named ``<prefix><col>_<FUNC>``."""
    out = []
    for name, funcs in spec.items():
        x = (sources or {}).get(name, col(name))
        for func in funcs:
            out.append(stat(func, x, where, distinct_as_set).alias(f"{prefix}{name}_{func.upper()}"))
    return out


def share_columns(column: str, values: Iterable[str], prefix: str = "",
                  null_category: bool = True, suffix: str = "_MEAN",
                  names: Mapping[str, str] | None = None) -> list[Column]:
    """Per-group share of rows holding each value (and missing, if asked).

    Each share is one SQL expression, so a column with hundreds of values costs
    one call per value on the driver rather than several.
    """
    out = []
    c = quote(column)
    for value in values:
        label = (names or {}).get(value, f"{column}_{value}")
        share = F.expr(f"avg(CAST({c} <=> {sql_string(value)} AS DOUBLE))")
        out.append(share.alias(f"{prefix}{label}{suffix}"))
    if null_category:
        out.append(F.expr(f"avg(CAST({c} IS NULL AS DOUBLE))").alias(f"{prefix}{column}_nan{suffix}"))
    return out


def aggregate_spec(df: DataFrame, key: str | Sequence[str], spec: Mapping[str, Sequence[str]],
                   prefix: str = "", extra: Sequence[Column] = (),
                   segments: Mapping[str, Column] | None = None,
                   segment_spec: Mapping[str, Sequence[str]] | None = None,
                   distinct_as_set: bool = False) -> DataFrame:
    """Group ``df`` by ``key`` and evaluate the spec, extras and segments in one pass.

    ``segments`` maps an output prefix to a row predicate; ``segment_spec``
    (default: ``spec``) is evaluated once per segment on the matching rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    grouped = df.where(_all_present(keys))
    exprs = spec_columns(spec, prefix, distinct_as_set=distinct_as_set) + list(extra)
    for seg_prefix, predicate in (segments or {}).items():
        exprs += spec_columns(segment_spec or spec, seg_prefix, where=predicate, distinct_as_set=distinct_as_set)
    return grouped.groupBy(*[col(k) for k in keys]).agg(*exprs)


def group_count(out: str) -> Column:
    """Rows per group, repeats included."""
    return F.count(F.lit(1)).alias(out)


def aggregate_all(df: DataFrame, key: str, funcs: Sequence[str], prefix: str,
                  exclude: Iterable[str] = ()) -> list[Column]:
    """Spec columns applying ``funcs`` to every column except the key and ``exclude``."""
    skip = {key, *exclude}
    spec = {f.name: list(funcs) for f in df.schema.fields if f.name not in skip}
    return spec_columns(spec, prefix)


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & col(k).isNotNull()
    return cond
