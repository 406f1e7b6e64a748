"""Per-applicant rollups of the five credit-history tables.

Each builder turns a one-to-many history table into one row per applicant
(``SK_ID_CURR``) in a single ``groupBy``: numeric statistics from an
aggregation spec, the share of rows in each category of every text column
(a missing category included), optional segment-restricted statistics, and a
row count.  The bureau pair is rolled up twice: months to credit, then credit
to applicant, with the per-credit statuses averaged without weights.

Shuffles: one per table on the applicant key (two for the bureau pair, whose
first rollup is on the credit key).  The blocks come out hash-partitioned on
``SK_ID_CURR``, so attaching them to the applicants reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import col, positive_gap, ratio
from ledgerlens.operators.aggregate import aggregate_spec, group_count, share_columns, spec_columns
from ledgerlens.operators.encode import indicator_names, text_columns, vocabulary

KEY = "SK_ID_CURR"

# What tells one instalment from another, and the amount below which nothing is open any more.
INSTALMENT = ["SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
SETTLED = 0.0005
DAY_SENTINEL = 365243

# Statistics per column, in output order (bureau, per applicant).
BUREAU_SPEC = {
    "DAYS_CREDIT": ["mean", "var"],
    "DAYS_CREDIT_ENDDATE": ["mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "CREDIT_DAY_OVERDUE": ["mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM_LIMIT": ["mean", "sum"],
    "AMT_ANNUITY": ["max", "mean"],
    "CNT_CREDIT_PROLONG": ["sum"],
    "MONTHS_BALANCE_MIN": ["min"],
    "MONTHS_BALANCE_MAX": ["max"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
}

# Statistics per column for earlier applications at the same lender.
PREVIOUS_SPEC = {
    "AMT_ANNUITY": ["max", "mean"],
    "AMT_APPLICATION": ["min", "mean"],
    "AMT_CREDIT": ["min", "max", "mean"],
    "APP_CREDIT_PERC": ["min", "max", "mean"],
    "AMT_DOWN_PAYMENT": ["min", "max", "mean"],
    "AMT_GOODS_PRICE": ["min", "max", "mean"],
    "HOUR_APPR_PROCESS_START": ["min", "max", "mean"],
    "RATE_DOWN_PAYMENT": ["min", "max", "mean"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
}

# Day columns of earlier applications that use the 365243 "no date" placeholder.
PREVIOUS_DAY_COLUMNS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
                        "DAYS_LAST_DUE", "DAYS_TERMINATION"]

# Statistics per column for monthly cash-loan snapshots.
POS_SPEC = {
    "MONTHS_BALANCE": ["max", "mean", "size"],
    "SK_DPD": ["max", "mean"],
    "SK_DPD_DEF": ["max", "mean"],
}

# Statistics per column for instalment payments.
INSTALLMENT_SPEC = {
    "NUM_INSTALMENT_VERSION": ["nunique"],
    "DPD": ["max", "mean", "sum"],
    "DBD": ["max", "mean", "sum"],
    "PAYMENT_PERC": ["mean", "sum", "var"],
    "PAYMENT_DIFF": ["mean", "sum", "var"],
    "AMT_INSTALMENT": ["max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DAYS_ENTRY_PAYMENT": ["max", "mean", "sum"],
}

# Statistics applied to every credit-card column.
CARD_FUNCS = ["min", "max", "mean", "sum", "var"]


def _shares(df: DataFrame, columns: Sequence[str], prefix: str, null_category: bool,
            vocab: Mapping[str, Sequence[str]] | None = None) -> list:
    vocab = vocab if vocab is not None else vocabulary(df, columns)
    out = []
    for c in columns:
        values = vocab.get(c, [])
        out += share_columns(c, values, prefix, null_category, names=indicator_names(c, values))
    return out


def installment_rows(payments: DataFrame) -> DataFrame:
    """Per payment: paid share, unpaid amount, days late (DPD) and early (DBD)."""
    return payments.select(
        *[col(c) for c in payments.columns],
        ratio("AMT_PAYMENT", "AMT_INSTALMENT").alias("PAYMENT_PERC"),
        (col("AMT_INSTALMENT") - col("AMT_PAYMENT")).alias("PAYMENT_DIFF"),
        positive_gap("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT").alias("DPD"),
        positive_gap("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT").alias("DBD"),
    )


def settled_instalments(payments: DataFrame) -> DataFrame:
    """One row per instalment: its payments, what is still open, when it was settled and how late.

    Rows alike in all columns are re-sent copies and count once.  A row without a
    day or an amount is no payment.  An instalment is settled on the first day at
    which less than SETTLED of it is open.  All steps group by the instalment, so
    the rows are shuffled once.
    """
    paid = col("DAYS_ENTRY_PAYMENT").isNotNull() & col("AMT_PAYMENT").isNotNull()
    rows = payments.repartition(*[col(k) for k in INSTALMENT]).distinct().select(
        *[col(k) for k in INSTALMENT], F.when(paid, col("DAYS_ENTRY_PAYMENT")).alias("day"), F.when(paid, col("AMT_PAYMENT")).alias("amount"))
    until_day = Window.partitionBy(*[col(k) for k in INSTALMENT]).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("settled", F.col("amount").isNotNull() & (col("AMT_INSTALMENT") - F.sum("amount").over(until_day) < SETTLED))
    totals = rows.groupBy(*[col(k) for k in INSTALMENT]).agg(
        F.count("amount").alias("payments"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("paid"),
        F.min(F.when(F.col("settled"), F.col("day"))).alias("settled_day"))
    still_open = col("AMT_INSTALMENT") - F.col("paid")
    return totals.select(
        *[col(k) for k in INSTALMENT], "payments", "paid", F.when(still_open < SETTLED, 0.0).otherwise(still_open).alias("open_amount"),
        "settled_day", F.when(F.col("settled_day").isNotNull(), F.greatest(F.col("settled_day") - col("DAYS_INSTALMENT"), F.lit(0.0))).alias("days_late"))


def installment_features(payments: DataFrame, null_category: bool = True,
                         vocab: Mapping[str, Sequence[str]] | None = None,
                         streaming: bool = False) -> DataFrame:
    """INSTAL_ block: 23 payment statistics, category shares and INSTAL_COUNT.

    ``streaming`` builds the same statistics from aggregates that streaming
    accepts; a streaming input needs ``vocab`` when it has text columns.
    """
    rows = installment_rows(payments)
    shares = _shares(rows, text_columns(payments), "INSTAL_", null_category, vocab)
    return aggregate_spec(rows, KEY, INSTALLMENT_SPEC, "INSTAL_",
                          extra=[*shares, group_count("INSTAL_COUNT")], distinct_as_set=streaming)


def pos_features(pos: DataFrame, null_category: bool = True,
                 vocab: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """POS_ block: month and days-past-due statistics, status shares, POS_COUNT."""
    shares = _shares(pos, text_columns(pos), "POS_", null_category, vocab)
    return aggregate_spec(pos, KEY, POS_SPEC, "POS_", extra=[*shares, group_count("POS_COUNT")])


def previous_rows(previous: DataFrame) -> DataFrame:
    """Earlier applications with the day placeholder nulled and APP_CREDIT_PERC added."""
    cols = []
    for c in previous.columns:
        if c in PREVIOUS_DAY_COLUMNS:
            cols.append(F.when(col(c) != DAY_SENTINEL, col(c)).alias(c))
        else:
            cols.append(col(c))
    return previous.select(*cols, ratio("AMT_APPLICATION", "AMT_CREDIT").alias("APP_CREDIT_PERC"))


def previous_features(previous: DataFrame, null_category: bool = True,
                      vocab: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """PREV_ block plus APPROVED_ and REFUSED_ segment statistics."""
    rows = previous_rows(previous)
    shares = _shares(rows, text_columns(previous), "PREV_", null_category, vocab)
    status = col("NAME_CONTRACT_STATUS")
    return aggregate_spec(rows, KEY, PREVIOUS_SPEC, "PREV_", extra=shares,
                          segments={"APPROVED_": status == "Approved", "REFUSED_": status == "Refused"})


def card_features(cards: DataFrame, null_category: bool = True,
                  vocab: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """CC_ block: five statistics of every column (indicators included), CC_COUNT."""
    texts = text_columns(cards)
    vocab = vocab if vocab is not None else vocabulary(cards, texts)
    indicators = []
    for c in texts:
        values = vocab.get(c, [])
        names = indicator_names(c, values)
        indicators += [col(c).eqNullSafe(F.lit(v)).cast("int").alias(names[v]) for v in values]
        if null_category:
            indicators.append(col(c).isNull().cast("int").alias(f"{c}_nan"))
    rows = cards.select(*[col(c) for c in cards.columns if c not in texts], *indicators).drop("SK_ID_PREV")
    spec = {c: CARD_FUNCS for c in rows.columns if c != KEY}
    return aggregate_spec(rows, KEY, spec, "CC_", extra=[group_count("CC_COUNT")])


def balance_per_credit(balance: DataFrame, null_category: bool = True,
                       vocab: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Months to credit: first and last month, month count and status shares."""
    texts = text_columns(balance)
    shares = _shares(balance, texts, "", null_category, vocab)
    spec = {"MONTHS_BALANCE": ["min", "max", "size"]}
    return aggregate_spec(balance, "SK_ID_BUREAU", spec, "", extra=shares)


def bureau_features(bureau: DataFrame, balance: DataFrame, null_category: bool = True,
                    vocab: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """BURO_ block with ACTIVE_ and CLOSED_ segments, from credits and their months."""
    per_credit = balance_per_credit(balance, null_category, vocab)
    share_cols = [c for c in per_credit.columns if c.endswith("_MEAN")]
    credits = bureau.join(per_credit, "SK_ID_BUREAU", "left").drop("SK_ID_BUREAU")
    bureau_shares = _shares(bureau, text_columns(bureau), "BURO_", null_category, vocab)
    balance_shares = spec_columns({c: ["mean"] for c in share_cols}, "BURO_")
    state = col("CREDIT_ACTIVE")
    return aggregate_spec(credits, KEY, BUREAU_SPEC, "BURO_", extra=[*bureau_shares, *balance_shares],
                          segments={"ACTIVE_": state == "Active", "CLOSED_": state == "Closed"})


def history_counts(applicants: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per applicant in each history table; null (not 0) where there are none."""
    out = applicants.select(col(KEY))
    for name, df in tables.items():
        counts = df.where(col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, KEY, "left")
    return out


def join_features(parent: DataFrame, blocks: Sequence[DataFrame], key: str = KEY) -> DataFrame:
    """Attach one-row-per-key blocks with left joins; absent keys get nulls."""
    out = parent
    for block in blocks:
        out = out.join(block, key, "left")
    return out


def category_shares(history: DataFrame, table_name: str) -> DataFrame:
    """(SK_ID_CURR, table_name, column_name, value, rows, share) for every text value an applicant's rows hold."""
    texts = text_columns(history)
    known = history.where(col(KEY).isNotNull())
    rows = known.select(KEY, *[col(c) for c in texts]).unpivot([KEY], texts, "column_name", "value") \
        .groupBy(KEY, "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = known.groupBy(KEY).agg(F.count(F.lit(1)).alias("_all"))
    return rows.join(totals, KEY).select(KEY, F.lit(table_name).alias("table_name"), "column_name", "value", "rows",
                                         (F.col("rows") / F.col("_all")).alias("share"))


def score_factors(applicants: DataFrame, bureau: DataFrame, balance: DataFrame, cards: DataFrame) -> DataFrame:
    """Credit-score factors of every row of ``applicants`` (SK_ID_CURR, inquiries).

    A month is late when its status is one of the five days-past-due buckets.
    A card counts with its latest month.  Where an applicant has no credits or
    cards, counts are 0 and the rest is null.
    """
    late = balance.where(col("STATUS").isin("1", "2", "3", "4", "5")).groupBy("SK_ID_BUREAU").agg(
        (-F.max("MONTHS_BALANCE")).alias("_since"))
    age = -col("DAYS_CREDIT")
    credits = bureau.join(late, "SK_ID_BUREAU", "left").groupBy(KEY).agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(col("DAYS_CREDIT") >= -365).alias("recent_trades"),
        F.count_distinct("CREDIT_TYPE").alias("trade_types"),
        F.count_if((col("CREDIT_DAY_OVERDUE") > 0) | F.col("_since").isNotNull()).alias("late_trades"),
        F.min("_since").alias("months_since_late"), F.min(age).alias("age_min"), F.max(age).alias("age_max"),
        F.avg(age).alias("age_mean"), F.stddev_samp(age).alias("age_std"))
    latest = cards.groupBy(KEY, "SK_ID_PREV").agg(
        F.max(F.struct("MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL")).alias("m"))
    owed, limit = F.sum("m.AMT_BALANCE"), F.sum("m.AMT_CREDIT_LIMIT_ACTUAL")
    held = latest.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("cards"), F.avg("m.AMT_BALANCE").alias("card_balance_mean"),
        (limit - owed).alias("card_available"), F.when(limit != 0, owed / limit).alias("card_utilisation"))
    counts = ["trades", "recent_trades", "trade_types", "late_trades", "cards"]
    return join_features(applicants, [credits, held]).fillna(0, counts).select(
        KEY, "trades", "recent_trades", "trade_types", "late_trades", "months_since_late", "age_min", "age_max",
        "age_mean", "age_std", "inquiries", "cards", "card_balance_mean", "card_available", "card_utilisation")
