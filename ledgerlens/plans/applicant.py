"""Level-1 applicant features: cleaning, crosses, codes, ratios and peer statistics.

The order of the steps matters and is kept: training columns are clipped to
the scoring set's range before the unknown categories are filtered and the
tables stacked; the employment placeholder is nulled after clipping, and the
missing-cell count is taken before any feature is derived.

Only bounded things reach the driver: per-column min/max of the scoring set,
one prior, and distinct counts of the peer-group keys (used to decide whether
a peer table may be broadcast).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlens.functions.columns import clamp, col, differs_from, gt_flag, ratio, row_mean, row_null_count, row_std
from ledgerlens.operators.encode import global_prior, smoothed_rate, target_code_table
from ledgerlens.session import checkpoint_root

KEY = "SK_ID_CURR"
LABEL = "TARGET"
SCORING_LABEL = 2
EMPLOYED_SENTINEL = 365243

# Labelled applicants with these exact values are left out of training.
EXCLUDED_VALUES = {"CODE_GENDER": "XNA", "NAME_INCOME_TYPE": "Maternity leave",
                   "NAME_FAMILY_STATUS": "Unknown"}

# Crossed categories: output name -> the two texts joined with no separator.
CROSSES = {
    "HOME_OWNER_TYPE": ("FLAG_OWN_REALTY", "NAME_HOUSING_TYPE"),
    "OCC_TYPE_GENDER": ("CODE_GENDER", "OCCUPATION_TYPE"),
    "HOME_OWNER_GENDER": ("CODE_GENDER", "FLAG_OWN_REALTY"),
}

EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]

# Ratio features: output name -> (numerator, denominator); "1+CNT_CHILDREN" is built in code.
RATIOS = {
    "annuity_income_percentage": ("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    "car_to_birth_ratio": ("OWN_CAR_AGE", "DAYS_BIRTH"),
    "car_to_employ_ratio": ("OWN_CAR_AGE", "DAYS_EMPLOYED"),
    "children_ratio": ("CNT_CHILDREN", "CNT_FAM_MEMBERS"),
    "credit_to_annuity_ratio": ("AMT_CREDIT", "AMT_ANNUITY"),
    "credit_to_goods_ratio": ("AMT_CREDIT", "AMT_GOODS_PRICE"),
    "days_employed_percentage": ("DAYS_EMPLOYED", "DAYS_BIRTH"),
    "income_per_child": ("AMT_INCOME_TOTAL", "1+CNT_CHILDREN"),
    "income_per_person": ("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
    "payment_rate": ("AMT_ANNUITY", "AMT_CREDIT"),
    "phone_to_birth_ratio": ("DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH"),
    "phone_to_employ_ratio": ("DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED"),
}

# Peer mean of the first external score (the name is kept although it says annuity).
PEER_MEAN = ("ANNUITY_GROUPED", ["NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "REG_CITY_NOT_WORK_CITY"],
             "EXT_SOURCE_1")

# Peer-statistic grid: measures x key sets x functions; a name is measure + keys + function.
GRID_MEASURES = ["AMT_ANNUITY", "AMT_CREDIT", "AMT_INCOME_TOTAL", "AMT_REQ_CREDIT_BUREAU_YEAR",
                 "DAYS_BIRTH", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
GRID_KEY_SETS = [["OCCUPATION_TYPE"],
                 ["CODE_GENDER", "NAME_EDUCATION_TYPE"],
                 ["FLAG_OWN_REALTY", "NAME_HOUSING_TYPE"],
                 ["CODE_GENDER", "ORGANIZATION_TYPE"],
                 ["NAME_EDUCATION_TYPE", "OCCUPATION_TYPE"],
                 ["CODE_GENDER", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "REG_CITY_NOT_WORK_CITY"]]
GRID_FUNCS = ["mean", "max", "min"]

# Flags: output name -> (column, threshold); 1 when strictly above.
FLAGS = {"previous_employment": ("DAYS_EMPLOYED", -2000), "retirement_age": ("DAYS_BIRTH", -14000)}

# Document flags dropped from the level-1 table.
DROPPED_DOCUMENTS = ["FLAG_DOCUMENT_10", "FLAG_DOCUMENT_12", "FLAG_DOCUMENT_13", "FLAG_DOCUMENT_14",
                     "FLAG_DOCUMENT_15", "FLAG_DOCUMENT_16", "FLAG_DOCUMENT_17", "FLAG_DOCUMENT_19",
                     "FLAG_DOCUMENT_2", "FLAG_DOCUMENT_20", "FLAG_DOCUMENT_21", "FLAG_DOCUMENT_4",
                     "FLAG_DOCUMENT_7", "FLAG_DOCUMENT_9"]

# Peer tables with at most this many rows are broadcast; bigger ones are shuffle-joined.
BROADCAST_ROWS = 1_000_000

# Bound on the number of folds, for sizing tables that hold one row per fold and category.
MAX_FOLDS = 100


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def scoring_ranges(scoring: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """Min and max of each column over the scoring set (one pass, bounded result)."""
    if not columns:
        return {}
    row = scoring.agg(*[F.min(col(c)).alias(f"lo_{i}") for i, c in enumerate(columns)],
                      *[F.max(col(c)).alias(f"hi_{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(columns)}


def clip_to_range(df: DataFrame, ranges: Mapping[str, tuple]) -> DataFrame:
    """Clamp each listed column to its (lo, hi); nulls and missing bounds pass through."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        if name in ranges:
            lo, hi = ranges[name]
            t = types[name]
            cols.append(clamp(name, F.lit(lo).cast(t), F.lit(hi).cast(t)).cast(t).alias(name))
        else:
            cols.append(col(name))
    return df.select(*cols)


def clip_to_scoring(train: DataFrame, scoring: DataFrame, key: str = KEY) -> DataFrame:
    """Clamp every numeric training column to the scoring set's range (key and label excluded)."""
    columns = [c for c in numeric_columns(scoring, exclude=[key, LABEL]) if c in train.columns]
    return clip_to_range(train, scoring_ranges(scoring, columns))


def exclude_values(df: DataFrame, values: Mapping[str, str] = EXCLUDED_VALUES) -> DataFrame:
    """Drop rows equal to any listed value; rows with a missing value stay."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & differs_from(name, value)
    return df.where(cond)


def stack_tables(train: DataFrame, scoring: DataFrame, label: str = LABEL,
                 marker: int = SCORING_LABEL) -> DataFrame:
    """Union by column name, duplicates kept; scoring rows get ``label = marker``."""
    labelled_type = dict((f.name, f.dataType) for f in train.schema.fields)[label]
    marked = scoring.withColumn(label, F.lit(marker).cast(labelled_type))
    stacked = train.unionByName(marked, allowMissingColumns=True)
    order = [c for c in train.columns] + [c for c in marked.columns if c not in train.columns]
    return stacked.select(*[col(c) for c in order])


def split_labelled(stacked: DataFrame, label: str = LABEL, marker: int = SCORING_LABEL) -> DataFrame:
    """Tag rows as 'train' or 'scoring'; the label moves out of the features."""
    is_scoring = col(label) == F.lit(marker)
    features = [col(c) for c in stacked.columns if c not in (KEY, label)]
    return stacked.select(col(KEY), F.when(is_scoring, F.lit("scoring")).otherwise(F.lit("train")).alias("part"),
                          F.when(~is_scoring, col(label)).alias("label"), *features)


def null_sentinel(df: DataFrame, column: str, value) -> DataFrame:
    return df.withColumn(column, F.when(col(column) != F.lit(value), col(column)).cast(
        dict((f.name, f.dataType) for f in df.schema.fields)[column]))


def fitted_rows(stacked: DataFrame) -> DataFrame:
    """Rows that peer statistics and codes are taken from: all but the excluded labelled ones."""
    scoring = stacked.where(col(LABEL) == F.lit(SCORING_LABEL))
    return exclude_values(stacked.where(col(LABEL) != F.lit(SCORING_LABEL))).unionAll(scoring)


def cleaned_stack(train: DataFrame, scoring: DataFrame, clip: bool = True, every_row: bool = False) -> DataFrame:
    """Clip (optional), filter (unless ``every_row``), stack, null the employment placeholder and count nulls."""
    if clip:
        train = clip_to_scoring(train, scoring)
    stacked = stack_tables(train if every_row else exclude_values(train), scoring)
    stacked = null_sentinel(stacked, "DAYS_EMPLOYED", EMPLOYED_SENTINEL)
    return stacked.withColumn("TT_NULLCOUNT", row_null_count(stacked.columns).cast("int"))


def cross_columns() -> list[Column]:
    return [F.concat(col(a), col(b)).alias(name) for name, (a, b) in CROSSES.items()]


def ratio_columns() -> list[Column]:
    out = []
    for name, (num, den) in RATIOS.items():
        den_col = (F.lit(1) + col("CNT_CHILDREN")) if den == "1+CNT_CHILDREN" else col(den)
        out.append(ratio(num, den_col).alias(name))
    return out


def row_stat_columns() -> list[Column]:
    return [row_mean(EXT_SOURCES).alias("ext_sources_mean"), row_std(EXT_SOURCES).alias("ext_sources_std")]


def flag_columns() -> list[Column]:
    return [gt_flag(c, t).alias(name) for name, (c, t) in FLAGS.items()]


def key_cardinalities(df: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """Approximate distinct counts (plus one for missing) of key columns, one pass."""
    keys = list(dict.fromkeys(keys))
    row = df.agg(*[F.approx_count_distinct(col(k), 0.05).alias(f"k{i}") for i, k in enumerate(keys)]).first()
    return {k: int(row[f"k{i}"] * 1.1) + 2 for i, k in enumerate(keys)}


def peer_join(df: DataFrame, stats: DataFrame, keys: Sequence[str], cardinality: Mapping[str, int]) -> DataFrame:
    """Left-join a peer table on its keys; broadcast it when its row bound is small."""
    bound = 1
    for k in keys:
        bound *= cardinality[k]
    right = F.broadcast(stats) if bound <= BROADCAST_ROWS else stats
    return df.join(right, list(keys), "left")


def group_stat_table(df: DataFrame, keys: Sequence[str], exprs: Sequence[Column]) -> DataFrame:
    """Statistics per peer group; rows with any missing key form no group."""
    present = F.lit(True)
    for k in keys:
        present = present & col(k).isNotNull()
    return df.where(present).groupBy(*[col(k) for k in keys]).agg(*exprs)


def peer_grid(source: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """For each key set of the grid its peer groups with mean, max and min of every measure.

    One aggregation reads ``source`` for all key sets; its small result is kept, so
    that the joins that follow don't repeat it.  Rows with any missing key form no group.
    """
    checkpoint_root(source.sparkSession)
    funcs, every = {"mean": F.avg, "max": F.max, "min": F.min}, list(dict.fromkeys(k for keys in GRID_KEY_SETS for k in keys))
    stats = source.groupingSets([[col(k) for k in keys] for keys in GRID_KEY_SETS], *[col(k) for k in every]).agg(
        F.grouping_id().alias("_set"),
        *[funcs[func](col(measure)).alias(f"{measure} {func}") for func in GRID_FUNCS for measure in GRID_MEASURES]).checkpoint()
    grid = {}
    for keys in GRID_KEY_SETS:
        # Each grouping column has a bit, the first one the highest; it is set when the column is not in the set.
        own = sum(2 ** i for i, k in enumerate(reversed(every)) if k not in keys)
        groups = stats.where(F.col("_set") == own).dropna(subset=keys)
        grid[tuple(keys)] = groups.select(*[col(k) for k in keys], *[
            F.col(f"{measure} {func}").alias(measure + "_".join(keys) + func) for func in GRID_FUNCS for measure in GRID_MEASURES])
    return grid


def grid_names() -> list[str]:
    names = []
    for func in GRID_FUNCS:
        for measure in GRID_MEASURES:
            for keys in GRID_KEY_SETS:
                names.append(measure + "_".join(keys) + func)
    return names


def add_peer_features(df: DataFrame, grid: bool = True, source: DataFrame | None = None) -> DataFrame:
    """ANNUITY_GROUPED and (optionally) the 144-column peer grid, taken over ``source`` (default: all rows)."""
    source = df if source is None else source
    all_keys = list(PEER_MEAN[1]) + [k for ks in GRID_KEY_SETS for k in ks]
    card = key_cardinalities(df, all_keys)
    name, keys, measure = PEER_MEAN
    out = peer_join(df, group_stat_table(source, keys, [F.avg(col(measure)).alias(name)]), keys, card)
    if grid:
        for keys, stats in peer_grid(source).items():
            out = peer_join(out, stats, keys, card)
        ordered = [c for c in df.columns] + [name] + grid_names()
        out = out.select(*[col(c) for c in ordered])
    return out


def add_target_code(df: DataFrame, column: str = "ORGANIZATION_TYPE", label: str = LABEL,
                    folds: DataFrame | None = None, out: str | None = None,
                    source: DataFrame | None = None) -> DataFrame:
    """Add ``<column>_enc1``: the smoothed default rate of the category.

    Fitted on labelled rows only.  With ``folds`` (key, fold), a labelled row
    gets the code fitted on the other folds; scoring rows get the code fitted
    on every labelled row.  Unseen and missing values get the prior.
    ``source`` holds the rows to fit on, if not all.
    """
    out = out or f"{column}_enc1"
    labelled = (df if source is None else source).where(col(label) != F.lit(SCORING_LABEL)).select(col(KEY), col(column), col(label))
    full = target_code_table(labelled, column, label)
    prior = global_prior(labelled, label)
    if folds is None:
        coded = peer_join(df, full.withColumnRenamed("code", out), [column], key_cardinalities(df, [column]))
        return coded.select(*[col(c) for c in df.columns], F.coalesce(col(out), F.lit(prior)).alias(out))
    return add_out_of_fold_code(df, labelled, folds, column, label, out, full, prior)


def fold_counts(labelled: DataFrame, column: str, label: str = LABEL) -> DataFrame:
    """(fold, column, n, s): labelled rows and defaults per fold and category."""
    return labelled.groupBy("fold", col(column)).agg(
        F.count(F.lit(1)).alias("n"), F.sum(col(label).cast("double")).alias("s"))


def codes_without(counts: DataFrame, column: str, held_out: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Smoothed default rates that leave a fold out, from per-fold counts: (codes, priors).

    ``codes`` has (target_fold, column, code) and ``priors`` (target_fold, prior);
    both are fitted on all folds but ``target_fold`` and, if given, ``held_out``.
    """
    targets = [r["fold"] for r in counts.select("fold").distinct().collect()]
    used = counts if held_out is None else counts.where(F.col("fold") != held_out)
    # Every count serves each of the other folds: a few copies of a table with one row per fold and category.
    others = used.withColumn("target_fold", F.explode(F.array(*[F.lit(t) for t in targets]))) \
        .where(F.col("fold") != F.col("target_fold"))
    priors = others.groupBy("target_fold").agg((F.sum("s") / F.sum("n")).alias("prior"))
    grouped = others.groupBy("target_fold", col(column)).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    codes = grouped.join(F.broadcast(priors), "target_fold").select(
        "target_fold", col(column), smoothed_rate(F.col("n"), F.col("s") / F.col("n"), F.col("prior")).alias("code"))
    return codes, priors


def add_out_of_fold_code(df: DataFrame, labelled: DataFrame, folds: DataFrame, column: str, label: str,
                         out: str, full: DataFrame, prior: float) -> DataFrame:
    counts = fold_counts(labelled.join(folds.select(KEY, "fold"), KEY, "inner"), column, label)
    codes, priors = codes_without(counts, column)
    card = key_cardinalities(df, [column]) | {"target_fold": MAX_FOLDS}
    staged = df.join(folds.select(KEY, F.col("fold").alias("target_fold")), KEY, "left")
    staged = peer_join(staged, codes.withColumnRenamed("code", "_oof"), ["target_fold", column], card)
    staged = staged.join(F.broadcast(priors.withColumnRenamed("prior", "_prior")), "target_fold", "left")
    staged = peer_join(staged, full.withColumnRenamed("code", "_full"), [column], card)
    value = F.when(F.col("target_fold").isNotNull(), F.coalesce(F.col("_oof"), F.col("_prior"))) \
        .otherwise(F.coalesce(F.col("_full"), F.lit(prior)))
    return staged.select(*[col(c) for c in df.columns], F.col("target_fold").alias("fold"), value.alias(out))


def application_features(train: DataFrame, scoring: DataFrame, grid: bool = True,
                         every_row: bool = False) -> DataFrame:
    """The level-1 applicant table (one row per kept applicant).

    ``every_row`` keeps the excluded labelled applicants too; statistics over
    other rows still leave them out.
    """
    stacked = cleaned_stack(train, scoring, every_row=every_row)
    base = stacked.select(*[col(c) for c in stacked.columns], *cross_columns())
    coded = add_target_code(base, source=fitted_rows(base) if every_row else None)
    derived = coded.select(*[col(c) for c in coded.columns], *row_stat_columns(), *ratio_columns())
    peers = add_peer_features(derived, grid=grid, source=fitted_rows(derived) if every_row else None)
    flagged = peers.select(*[col(c) for c in peers.columns], *flag_columns())
    return flagged.drop(*DROPPED_DOCUMENTS)
