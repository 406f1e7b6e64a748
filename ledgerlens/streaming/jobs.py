"""Streaming jobs over arriving history rows and arriving applicants.

Each ``keep_*`` function runs one query over everything that has arrived in
``source`` (a folder that receives files, or one Parquet dataset) and stops;
calling it again with the same ``work`` folder resumes from the committed
offsets and state, so it can be scheduled after each delivery or run
continuously with ``available_now=False``.  Arriving scoring-set applicants
are scored by ``streaming.scoring`` with the saved level-0 model.  The ``*_stream`` jobs run it over
a whole stored table in a new work folder and return the current table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import scoring as batch_scoring
from ledgerlens.session import fresh_path
from ledgerlens.sources.tables import table_path
from ledgerlens.streaming import rollups
from ledgerlens.streaming.scoring import keep_scoring, scored_so_far


def _folders(work: str) -> tuple[str, str]:
    return posixpath.join(work, "output"), posixpath.join(work, "checkpoint")


def keep_installment_features(spark: SparkSession, source: str, work: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """Fold arriving payment rows into the per-applicant features stored under ``work``."""
    output, checkpoint = _folders(work)
    payments = rollups.read_stream(spark, source, "installments_payments", max_files_per_trigger)
    return rollups.run_update_stream(rollups.installment_stream(payments), output, checkpoint,
                                     "installment_features", available_now)


def current_installment_features(spark: SparkSession, work: str) -> DataFrame:
    return rollups.installment_table(spark, _folders(work)[0])


def keep_bureau_balance(spark: SparkSession, source: str, work: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Fold arriving monthly status rows into the per-credit state stored under ``work``."""
    output, checkpoint = _folders(work)
    balance = rollups.read_stream(spark, source, "bureau_balance", max_files_per_trigger)
    return rollups.run_update_stream(rollups.status_stream(balance), output, checkpoint,
                                     "bureau_balance", available_now)


def current_bureau_balance(spark: SparkSession, work: str) -> DataFrame:
    return rollups.balance_table(spark, _folders(work)[0])


# ---------------------------------------------------------------- jobs over stored tables

def installment_features_stream(spark: SparkSession, root: str) -> DataFrame:
    """Payment features kept by the stream over the whole instalment table."""
    work = fresh_path(spark, "streams", "installment_features")
    keep_installment_features(spark, table_path(root, "installments_payments"), work)
    return current_installment_features(spark, work)


def bureau_balance_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-credit status rollup kept by the stream over the whole monthly status table."""
    work = fresh_path(spark, "streams", "bureau_balance")
    keep_bureau_balance(spark, table_path(root, "bureau_balance"), work)
    return current_bureau_balance(spark, work)


def score_arriving_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Scoring-set applicants scored as they arrive, with the saved level-0 model and its codes."""
    held = batch_scoring.holdout_model(spark, root)
    work = fresh_path(spark, "streams", "score_arriving_applicants")
    keep_scoring(spark, table_path(root, "application_test"), work, held.matrix, held.fitted)
    return scored_so_far(spark, work)
