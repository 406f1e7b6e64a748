"""Ready-to-run feature jobs: each reads the tables below a folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is a folder holding one
Parquet dataset per table (``application_train.parquet``, ``bureau.parquet``,
...).  Jobs are lazy unless a step must be: a job that writes a table or
validates keys runs those steps before returning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import col, row_null_count
from ledgerlens.operators.aggregate import aggregate_spec, share_columns, stat
from ledgerlens.operators import split
from ledgerlens.operators.encode import NAN_TEXT, code_table, text_columns, vocabulary
from ledgerlens.plans import applicant as app
from ledgerlens.plans import history as hist
from ledgerlens.session import fresh_path
from ledgerlens.sources import ingest
from ledgerlens.sources.extracts import import_extracts
from ledgerlens.sources.schemas import ALL_TABLES
from ledgerlens.sources.tables import read_table

KEY = "SK_ID_CURR"


def _applicants(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "application_train"), read_table(spark, root, "application_test")


def stacked_applicants(spark: SparkSession, root: str) -> DataFrame:
    train, scoring = _applicants(spark, root)
    return app.stack_tables(train, scoring)


# ---------------------------------------------------------------- instalments

def installment_features(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: how late and how completely earlier instalments were paid."""
    return hist.installment_features(read_table(spark, root, "installments_payments"))


def installment_row_features(spark: SparkSession, root: str) -> DataFrame:
    """Per payment row: paid share, unpaid amount, days late and days early."""
    return hist.installment_rows(read_table(spark, root, "installments_payments"))


def settle_instalments(spark: SparkSession, root: str) -> DataFrame:
    """Per instalment: its part payments added up, what is still open, and how late it was settled."""
    return hist.settled_instalments(read_table(spark, root, "installments_payments"))


def applicant_instalment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every applicant with its payment features; nulls where it has no payment."""
    applicants = stacked_applicants(spark, root).select(KEY, "TARGET")
    return hist.join_features(applicants, [installment_features(spark, root)])


# ---------------------------------------------------------------- applicants

def stack_train_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Labelled and scoring applicants in one table; scoring rows get label 2."""
    return stacked_applicants(spark, root)


def split_labelled(spark: SparkSession, root: str) -> DataFrame:
    """The stacked table split back into train and scoring parts, label moved out."""
    return app.split_labelled(stacked_applicants(spark, root))


def exclude_unknown_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Labelled applicants without the unknown gender, income type or family status."""
    return app.exclude_values(read_table(spark, root, "application_train"))


def clip_to_scoring_range(spark: SparkSession, root: str) -> DataFrame:
    """Training columns clamped to the range each takes in the scoring set."""
    train, scoring = _applicants(spark, root)
    return app.clip_to_scoring(train, scoring)


def _sentinel_stack(spark: SparkSession, root: str, filtered: bool) -> DataFrame:
    train, scoring = _applicants(spark, root)
    if filtered:
        train = app.exclude_values(train)
    stacked = app.stack_tables(train, scoring)
    return app.null_sentinel(stacked, "DAYS_EMPLOYED", app.EMPLOYED_SENTINEL)


def applicant_null_count(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells per applicant after the filter and the employment placeholder."""
    stacked = _sentinel_stack(spark, root, filtered=True)
    return stacked.select(KEY, row_null_count(stacked.columns).cast("int").alias("TT_NULLCOUNT"))


def category_crosses(spark: SparkSession, root: str) -> DataFrame:
    """Three crossed categories per applicant."""
    return stacked_applicants(spark, root).select(KEY, *app.cross_columns())


def applicant_row_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of the external scores, and the employment and age flags."""
    stacked = _sentinel_stack(spark, root, filtered=False)
    return stacked.select(KEY, *app.row_stat_columns(), *app.flag_columns())


def applicant_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Twelve money, household and time ratios per applicant."""
    stacked = _sentinel_stack(spark, root, filtered=False)
    order = ["annuity_income_percentage", "credit_to_annuity_ratio", "payment_rate", "credit_to_goods_ratio",
             "children_ratio", "income_per_child", "income_per_person", "car_to_birth_ratio",
             "car_to_employ_ratio", "phone_to_birth_ratio", "phone_to_employ_ratio", "days_employed_percentage"]
    return stacked.select(KEY, *app.ratio_columns()).select(KEY, *order)


def organization_target_code(spark: SparkSession, root: str) -> DataFrame:
    """Organisation type replaced by its smoothed default rate (fitted on labelled rows)."""
    stacked = stacked_applicants(spark, root).select(KEY, "TARGET", "ORGANIZATION_TYPE")
    return app.add_target_code(stacked).select(KEY, "ORGANIZATION_TYPE", "ORGANIZATION_TYPE_enc1")


def organization_target_code_oof(spark: SparkSession, root: str) -> DataFrame:
    """The smoothed organisation default rate computed out of fold."""
    stacked = stacked_applicants(spark, root).select(KEY, "TARGET", "ORGANIZATION_TYPE")
    folds = assign_folds(spark, root).select(KEY, "fold")
    coded = app.add_target_code(stacked, folds=folds)
    return coded.select(KEY, F.col("fold").cast("int").alias("fold"), "ORGANIZATION_TYPE_enc1")


def peer_mean_ext_source(spark: SparkSession, root: str) -> DataFrame:
    """Mean first external score of each applicant's peer group."""
    stacked = _sentinel_stack(spark, root, filtered=True)
    name, keys, measure = app.PEER_MEAN
    card = app.key_cardinalities(stacked, keys)
    stats = app.group_stat_table(stacked, keys, [F.avg(col(measure)).alias(name)])
    return app.peer_join(stacked.select(KEY, *keys), stats, keys, card).select(KEY, name)


def application_features_l1(spark: SparkSession, root: str) -> DataFrame:
    """The level-1 applicant table."""
    train, scoring = _applicants(spark, root)
    return app.application_features(train, scoring)


# ---------------------------------------------------------------- codes

def label_codes(spark: SparkSession, root: str) -> DataFrame:
    """Sort-order integer code of every value of every applicant text column."""
    stacked = stacked_applicants(spark, root)
    return code_table(stacked, text_columns(stacked)).select("column_name", "value", "code", "rows")


def categorical_marking(spark: SparkSession, root: str) -> DataFrame:
    """Which coded applicant text columns have fewer than 50 codes."""
    stacked = stacked_applicants(spark, root)
    codes = code_table(stacked, text_columns(stacked))
    counts = codes.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_codes"))
    return counts.withColumn("is_categorical", F.col("distinct_codes") < 50)


def default_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Labelled applicants and their default rate per text column and value."""
    train = read_table(spark, root, "application_train")
    texts = text_columns(train)
    long = train.select("TARGET", *texts).unpivot(["TARGET"], texts, "column_name", "value")
    out = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("applicants"), F.sum((F.col("TARGET") == 1).cast("long")).alias("defaults"))
    return out.withColumn("default_rate", F.col("defaults") / F.col("applicants"))


# ---------------------------------------------------------------- history blocks

def bureau_balance_per_credit(spark: SparkSession, root: str) -> DataFrame:
    """Per outside credit: first and last month, month count and status shares."""
    return hist.balance_per_credit(read_table(spark, root, "bureau_balance"))


def bureau_status_two_level(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant and status: unweighted mean over its credits of the status share."""
    balance = read_table(spark, root, "bureau_balance")
    bureau = read_table(spark, root, "bureau", columns=["SK_ID_BUREAU", KEY])
    statuses = vocabulary(balance, ["STATUS"])["STATUS"]
    # Columns are named by place: Spark takes names that differ only in case for one.
    shares = share_columns("STATUS", statuses, suffix="", names={s: f"share{i}" for i, s in enumerate(statuses)})
    per_credit = aggregate_spec(balance, "SK_ID_BUREAU", {}, extra=shares)
    names = [f"share{i}" for i in range(len(statuses))] + ["STATUS_nan"]
    labels = statuses + [NAN_TEXT]
    credits = bureau.join(per_credit, "SK_ID_BUREAU", "left")
    means = credits.where(col(KEY).isNotNull()).groupBy(KEY).agg(
        *[F.avg(col(n)).alias(f"s{i}") for i, n in enumerate(names)])
    pairs = F.explode(F.array(*[F.struct(F.lit(lbl).alias("status"), F.col(f"s{i}").alias("share_mean_mean"))
                                for i, lbl in enumerate(labels)]))
    return means.select(KEY, pairs.alias("p")).select(KEY, "p.status", "p.share_mean_mean")


def bureau_active_closed_debt(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant and state Active / Closed: credits, summed and mean debt."""
    bureau = read_table(spark, root, "bureau")
    debt = col("AMT_CREDIT_SUM_DEBT")
    exprs = []
    for i, seg in enumerate(["Active", "Closed"]):
        where = col("CREDIT_ACTIVE") == F.lit(seg)
        exprs += [F.count_if(where).alias(f"c{i}"), stat("sum", debt, where).alias(f"s{i}"),
                  stat("mean", debt, where).alias(f"m{i}")]
    grouped = bureau.where(col(KEY).isNotNull()).groupBy(KEY).agg(*exprs)
    pairs = F.explode(F.array(*[F.struct(F.lit(seg).alias("segment"), F.col(f"c{i}").cast("long").alias("credits"),
                                         F.col(f"s{i}").cast("double").alias("debt_sum"),
                                         F.col(f"m{i}").alias("debt_mean"))
                                for i, seg in enumerate(["Active", "Closed"])]))
    return grouped.select(KEY, pairs.alias("p")).select(KEY, "p.*")


def _history_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in
            ["bureau", "bureau_balance", "previous_application", "pos_cash_balance",
             "installments_payments", "credit_card_balance"]}


def history_blocks(spark: SparkSession, root: str) -> list[DataFrame]:
    """The five per-applicant history blocks, in attachment order."""
    t = _history_tables(spark, root)
    return [hist.bureau_features(t["bureau"], t["bureau_balance"]),
            hist.previous_features(t["previous_application"]),
            hist.pos_features(t["pos_cash_balance"]),
            hist.installment_features(t["installments_payments"]),
            hist.card_features(t["credit_card_balance"])]


def applicant_history_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per applicant in each history table; null where there are none."""
    applicants = stacked_applicants(spark, root).select(KEY)
    t = _history_tables(spark, root)
    tables = {"BURO_COUNT": t["bureau"], "PREV_COUNT": t["previous_application"],
              "POS_COUNT": t["pos_cash_balance"], "INSTAL_COUNT": t["installments_payments"],
              "CC_COUNT": t["credit_card_balance"]}
    return hist.history_counts(applicants, {k: v.select(KEY) for k, v in tables.items()})


def applicant_history_join(spark: SparkSession, root: str) -> DataFrame:
    """Every applicant with the five history blocks attached."""
    applicants = stacked_applicants(spark, root).select(KEY, "TARGET")
    return hist.join_features(applicants, history_blocks(spark, root))


def pos_features(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: how long and how far behind its earlier cash and consumer loans ran."""
    return hist.pos_features(read_table(spark, root, "pos_cash_balance"), null_category=False,
                             vocab={"NAME_CONTRACT_STATUS": []})


def applicant_category_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant, the share of its history rows that hold each category value, missing included."""
    shares = [hist.category_shares(read_table(spark, root, name), name) for name in
              ["bureau", "previous_application", "pos_cash_balance", "credit_card_balance"]]
    return reduce(DataFrame.unionAll, shares)


def credit_score_factors(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: number, age, mix and arrears of credits, recent openings, inquiries, card utilisation."""
    applicants = stacked_applicants(spark, root).select(KEY, col("AMT_REQ_CREDIT_BUREAU_YEAR").alias("inquiries"))
    return hist.score_factors(applicants, *[read_table(spark, root, t) for t in
                                            ["bureau", "bureau_balance", "credit_card_balance"]])


# ---------------------------------------------------------------- slices and splits

def first_rows_by_key(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """A repeatable first slice of payment rows in key order (a top-n report)."""
    payments = read_table(spark, root, "installments_payments")
    order = [F.asc_nulls_first(c) for c in
             ["SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "NUM_INSTALMENT_VERSION",
              "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT"]]
    top = payments.orderBy(*order).limit(n)
    # n rows at most: a bounded window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rn"), *payments.columns)


def assign_folds(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Labelled applicants shuffled into ``k`` folds of near-equal size."""
    train = read_table(spark, root, "application_train", columns=[KEY, "TARGET"])
    return split.assign_folds(train, KEY, k, seed).select(KEY, "TARGET", "fold")


def stratified_holdout(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 32) -> DataFrame:
    """A validation holdout with the same default share as the rest."""
    train = read_table(spark, root, "application_train", columns=[KEY, "TARGET"])
    return split.stratified_split(train, KEY, "TARGET", test_size, seed).select(KEY, "TARGET", "holdout")


def null_day_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """The five day columns of earlier applications with the no-date placeholder nulled."""
    previous = read_table(spark, root, "previous_application")
    return hist.previous_rows(previous).select("SK_ID_PREV", *hist.PREVIOUS_DAY_COLUMNS)


# ---------------------------------------------------------------- ingest

def ingest_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Stacked applicant table as stored in the shared work folder; fails on a repeated id."""
    return ingest.ingest_applicants_to(spark, root, fresh_path(spark, "tables", "applicants"))


def ingest_history_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the six history tables with all rows; report repeats, missing and orphan parent keys."""
    return ingest.ingest_history_to(spark, root, fresh_path(spark, "tables", "history"))


def import_csv_extracts(spark: SparkSession, extracts: str) -> DataFrame:
    """Import the nine CSV extracts of the folder ``extracts`` as typed tables; report columns and rejected lines."""
    return import_extracts(spark, extracts, fresh_path(spark, "tables", "imported"), ALL_TABLES)
