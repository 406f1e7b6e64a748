"""Evaluation jobs: single-column AUC screens and score-table reports.

The screens rank every numeric applicant column by how well its raw value
separates defaulters.  The exact screen unpivots the columns into one long
(feature, value, label) table and runs one grouped exact-AUC plan over all
features at once; the binned screen replaces each value by its
approximate-quantile bin first, so the grouped table stays at most
features x bins rows however many applicants there are.

The report functions take score tables (fold scores, scoring-set scores,
learning curves) as DataFrames, so the same code serves the fitted models of
``scoring`` and any other scorer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import col
from ledgerlens.operators import metrics
from ledgerlens.plans import applicant as app
from ledgerlens.plans import scoring
from ledgerlens.sources.tables import read_table

KEY = "SK_ID_CURR"
LABEL = "TARGET"
SCREEN_BINS = 2000


def screen_columns(train: DataFrame) -> list[str]:
    """Numeric applicant columns, the key and the label excluded."""
    return app.numeric_columns(train, exclude=[KEY, LABEL])


def feature_auc_screen(spark: SparkSession, root: str) -> DataFrame:
    """(feature, rows_used, positives, auc): exact AUC of every numeric applicant column."""
    train = read_table(spark, root, "application_train")
    return metrics.feature_auc_screen(train, screen_columns(train), LABEL).withColumnRenamed("rows", "rows_used")


def feature_auc_screen_binned(spark: SparkSession, root: str) -> DataFrame:
    """As ``feature_auc_screen`` with AUC from quantile bins: exact counts, AUC within 0.005."""
    train = read_table(spark, root, "application_train")
    return metrics.feature_auc_screen(train, screen_columns(train), LABEL, binned=True, bins=SCREEN_BINS) \
        .withColumnRenamed("rows", "rows_used")


# ---------------------------------------------------------------- reports over score tables

def fold_auc_report(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """(fold, rows, positives, auc) per fold and pooled (fold null) for (SK_ID_CURR, fold, pred) rows."""
    labelled = scores.join(labels.select(KEY, col(LABEL).alias("label")), KEY, "inner")
    return metrics.auc_by_fold(labelled, "pred", "label").select(
        col("fold").cast("int").alias("fold"), "rows", "positives", "auc")


def fold_average(fold_scores: DataFrame) -> DataFrame:
    """(SK_ID_CURR, pred_mean, folds): the mean of each id's non-null fold scores and its row count."""
    return scoring.average_scores(fold_scores)


def submission_table(spark: SparkSession, template: DataFrame, scores: DataFrame, name: str) -> DataFrame:
    """Scores rounded half to even to 4 decimals in the template, written as CSV, read back."""
    path = scoring.write_submission(spark, scoring.attach_scores(template, scores), name)
    return scoring.read_submission(spark, path)


def early_stopping_report(curve: DataFrame, patience: int = 50) -> DataFrame:
    """(fold, best_round, best_auc, stopped_round) from a (fold, round, split, auc) curve."""
    return metrics.best_iteration(curve, patience=patience, by=["fold"], split="valid").select(
        col("fold").cast("int").alias("fold"), "best_round", "best_auc", "stopped_round")
