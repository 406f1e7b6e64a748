"""Category vocabularies, one-hot indicators, sort-order codes and target codes.

Vocabularies are small, bounded tables (one row per distinct category of a
text column).  They are computed with one distributed ``distinct`` over an
unpivoted view of the text columns and then either broadcast or brought to
the driver to build column expressions; ``max_values`` guards the size so a
free-text column is never mistaken for a category.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.functions.columns import col

NAN_TEXT = "nan"
DEFAULT_MAX_VALUES = 100_000

# Up to this many values a column is coded through a literal map, beyond it through a join.
MAP_VALUES = 10_000


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in exclude]


def value_table(df: DataFrame, columns: Sequence[str], fill_null: str | None = None) -> DataFrame:
    """Distinct (column_name, value, rows) over the text columns, one pass.

    With ``fill_null``, a missing value is read as that text; otherwise missing
    values are left out.
    """
    if not columns:
        raise ValueError("no text columns")
    long = df.select(*[col(c) for c in columns]).unpivot([], list(columns), "column_name", "value")
    if fill_null is not None:
        long = long.withColumn("value", F.coalesce(F.col("value"), F.lit(fill_null)))
    else:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def vocabulary(df: DataFrame, columns: Sequence[str], fill_null: str | None = None,
               max_values: int = DEFAULT_MAX_VALUES) -> dict[str, list[str]]:
    """Sorted distinct values per text column, brought to the driver (bounded)."""
    if not columns:
        return {}
    values = value_table(df, columns, fill_null).select("column_name", "value")
    rows = values.limit(max_values + 1).collect()
    if len(rows) > max_values:
        raise ValueError(f"more than {max_values} categories; not a categorical column set")
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        vocab[r["column_name"]].append(r["value"])
    return {c: sorted(v, key=_code_point_key) for c, v in vocab.items()}


def _code_point_key(text: str):
    # Spark orders strings by their UTF-8 bytes, which is code-point order.
    return text.encode("utf-8")


def indicator_names(column: str, values: Sequence[str]) -> dict[str, str]:
    """``<column>_<value>`` per value; names equal up to case get a numeric suffix."""
    names: dict[str, str] = {}
    seen: dict[str, int] = {f"{column}_{NAN_TEXT}".lower(): 1}
    for v in values:
        name = f"{column}_{v}"
        low = name.lower()
        if low in seen:
            seen[low] += 1
            name = f"{name}_{seen[low]}"
        else:
            seen[low] = 1
        names[v] = name
    return names


def one_hot_columns(column: str, values: Sequence[str], null_category: bool = True) -> list[Column]:
    """0/1 indicator columns for each value, and ``<column>_nan`` for missing."""
    c = col(column)
    names = indicator_names(column, values)
    out = [c.eqNullSafe(F.lit(v)).cast("int").alias(names[v]) for v in values]
    if null_category:
        out.append(c.isNull().cast("int").alias(f"{column}_{NAN_TEXT}"))
    return out


def one_hot(df: DataFrame, columns: Sequence[str] | None = None, null_category: bool = True,
            vocab: Mapping[str, Sequence[str]] | None = None) -> tuple[DataFrame, list[str]]:
    """Replace text columns by indicator columns; returns the frame and new names."""
    columns = list(columns) if columns is not None else text_columns(df)
    vocab = dict(vocab) if vocab is not None else vocabulary(df, columns)
    keep = [col(f.name) for f in df.schema.fields if f.name not in columns]
    new_cols: list[Column] = []
    for c in columns:
        new_cols += one_hot_columns(c, vocab.get(c, []), null_category)
    out = df.select(*keep, *new_cols)
    new_names = out.columns[len(keep):]
    return out, new_names


def code_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort-order codes: (column_name, value, code, rows), missing read as 'nan'.

    Codes run 0..k-1 per column in code-point order of the value.  The window
    runs over the distinct values only, partitioned by column.
    """
    values = value_table(df, columns, fill_null=NAN_TEXT)
    w = Window.partitionBy("column_name").orderBy("value")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def code_expressions(codes: Mapping[str, Mapping[str, int]], unseen_code: Mapping[str, int] | None = None
                     ) -> dict[str, Column]:
    """Column expressions mapping text to codes through literal maps."""
    out = {}
    for column, mapping in codes.items():
        keys = list(mapping.keys())
        m = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(int(mapping[k])))])
        text = F.coalesce(col(column), F.lit(NAN_TEXT))
        code = m[text]
        if unseen_code is not None:
            code = F.coalesce(code, F.lit(int(unseen_code[column])))
        out[column] = code.cast("int")
    return out


def unseen_codes(codes: Mapping[str, Mapping[str, int]]) -> dict[str, int]:
    """Per coded column, a code no known value has: one past the largest."""
    return {c: (max(m.values()) + 1 if m else 0) for c, m in codes.items()}


def collect_codes(table: DataFrame, max_values: int = DEFAULT_MAX_VALUES) -> dict[str, dict[str, int]]:
    rows = table.select("column_name", "value", "code").limit(max_values + 1).collect()
    if len(rows) > max_values:
        raise ValueError(f"more than {max_values} categories; not a categorical column set")
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["column_name"], {})[r["value"]] = r["code"]
    return out


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Distinct non-missing values per text column: one number each, whatever the size of the columns."""
    if not columns:
        return {}
    counts = value_table(df, columns).groupBy("column_name").count().collect()
    return dict.fromkeys(columns, 0) | {r["column_name"]: r["count"] for r in counts}


def replace_by_codes(df: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Replace text columns without missing values by their sort-order codes.

    ``sizes`` names the columns with their distinct values.  Small vocabularies
    become literal maps; a larger one stays a table that the rows are joined with.
    """
    small = [c for c, n in sizes.items() if n <= MAP_VALUES]
    exprs = code_expressions(collect_codes(code_table(df, small), MAP_VALUES * len(small))) if small else {}
    out = df.select(*[exprs[c].alias(c) if c in exprs else col(c) for c in df.columns])
    for c in sizes:
        if c not in exprs and sizes[c] > MAP_VALUES:
            codes = code_table(df, [c]).select(F.col("value").alias(c), F.col("code").alias("_code"))
            out = out.join(codes, c, "left").select(*[F.col("_code").alias(c) if x == c else col(x) for x in df.columns])
    return out


def nominal_metadata(name: str, num_values: int) -> dict:
    """ML attribute metadata marking a coded column as categorical."""
    return {"ml_attr": {"type": "nominal", "num_vals": int(num_values), "name": name}}


def mark_categorical(df: DataFrame, distinct_codes: Mapping[str, int], max_distinct: int = 50,
                     num_values: Mapping[str, int] | None = None) -> tuple[DataFrame, dict[str, bool]]:
    """Attach nominal metadata to coded columns with fewer than ``max_distinct`` codes."""
    marks = {c: n < max_distinct for c, n in distinct_codes.items()}
    cols = []
    for f in df.schema.fields:
        if marks.get(f.name):
            k = (num_values or distinct_codes)[f.name]
            cols.append(col(f.name).alias(f.name, metadata=nominal_metadata(f.name, k)))
        else:
            cols.append(col(f.name))
    return df.select(*cols), marks


def target_code_table(labelled: DataFrame, column: str, label: str, k: float = 1.0, f: float = 1.0,
                      by: Sequence[str] = ()) -> DataFrame:
    """Smoothed label mean per category (and per ``by`` group, e.g. a fold).

    ``w = 1 / (1 + exp(-(n - k) / f))``, ``code = w * mean + (1 - w) * prior``,
    where ``prior`` is the mean label of the rows fitted on.  Returns
    (by..., column, code); ``target_prior`` gives the prior for unseen values.
    """
    grouped = labelled.groupBy(*[col(b) for b in by], col(column)).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(col(label).cast("double")).alias("_m"))
    if by:
        # One prior per group of ``by`` (a handful of folds): a bounded broadcast.
        grouped = grouped.join(F.broadcast(target_prior(labelled, label, by)), list(by), "inner")
        prior = F.col("prior")
    else:
        prior = F.lit(global_prior(labelled, label))
    return grouped.select(*[col(b) for b in by], col(column),
                          smoothed_rate(F.col("_n"), F.col("_m"), prior, k, f).alias("code"))


def smoothed_rate(n: Column, mean: Column, prior: Column, k: float = 1.0, f: float = 1.0) -> Column:
    """A category's mean label, drawn to the prior where the category has few rows."""
    w = F.lit(1.0) / (F.lit(1.0) + F.exp(-(n - F.lit(k)) / F.lit(f)))
    return w * mean + (F.lit(1.0) - w) * prior


def global_prior(labelled: DataFrame, label: str) -> float | None:
    """Mean label over all labelled rows (one number, computed in one pass)."""
    return labelled.agg(F.avg(col(label).cast("double"))).first()[0]


def target_prior(labelled: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean label per ``by`` group (a single row when ``by`` is empty)."""
    return labelled.groupBy(*[col(b) for b in by]).agg(F.avg(col(label).cast("double")).alias("prior"))
