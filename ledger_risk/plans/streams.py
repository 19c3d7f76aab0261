"""Backfill jobs that replay a stored table through a streaming query and return its output.

For live data, call ``Table.watch`` on a landing directory and pass the stream to the same
functions in ``streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_risk.domain import TEST
from ledger_risk.models.detector import fit_detector
from ledger_risk.models.families import Boosted
from ledger_risk.operators import ensemble
from ledger_risk.operators.labels import filter_splits
from ledger_risk.plans.evaluation import ensemble_threshold
from ledger_risk.plans.features import feature_matrix_from_transactions
from ledger_risk.plans.training import DEFAULT_BOOSTED, load_or_train_detector
from ledger_risk.runtime import run_concurrently, materialize
from ledger_risk.sources.outputs import Output, resolve_job_location
from ledger_risk.sources.tables import LABELS, ROSTER, SAVED_FLAGS, SCORES, TRANSACTIONS
from ledger_risk.streaming import accounts, flags
from ledger_risk.streaming.replay import replay_as_stream


def stream_ingest_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append transactions exactly once to a table partitioned by split and day or to quarantine."""
    location = resolve_job_location(spark, output, "ingest")
    txns = replay_as_stream(spark, TRANSACTIONS, data_dir, location)
    return accounts.ingest_transactions(txns, location).wait()


def stream_daily_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each account's daily transaction counts."""
    location = resolve_job_location(spark, output, "daily_counts")
    txns = replay_as_stream(spark, TRANSACTIONS, data_dir, location)
    return accounts.keep_daily_counts(txns, location).wait()


def stream_trailing_week(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each account's activity over sliding seven-day windows."""
    location = resolve_job_location(spark, output, "trailing_weeks")
    txns = replay_as_stream(spark, TRANSACTIONS, data_dir, location)
    return accounts.keep_trailing_weeks(txns, location).wait()


def stream_account_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each account's twelve summary metrics."""
    location = resolve_job_location(spark, output, "account_summaries")
    txns = replay_as_stream(spark, TRANSACTIONS, data_dir, location)
    return accounts.keep_account_summaries(txns, location).wait()


def stream_ending_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each account's latest balance, handling out-of-order transactions."""
    location = resolve_job_location(spark, output, "ending_balances")
    txns = replay_as_stream(spark, TRANSACTIONS, data_dir, location)
    return accounts.keep_ending_balances(txns, location).wait()


def stream_flag_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply flags and their corrections to the roster as they arrive."""
    location = resolve_job_location(spark, output, "roster_flags")
    flag_updates = replay_as_stream(spark, SAVED_FLAGS, data_dir, location)
    return flags.start_roster_flag_stream(
        flag_updates, ROSTER.read(spark, data_dir), location
    ).wait()


def stream_ensemble_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert for each test account whose ensemble score reaches the threshold."""
    location = resolve_job_location(spark, output, "alerts")
    threshold = ensemble_threshold(spark, data_dir)
    return flags.start_alert_stream(
        replay_as_stream(spark, SCORES, data_dir, location), threshold, location
    ).wait()


def stream_score_accounts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Boosted = DEFAULT_BOOSTED,
) -> DataFrame:
    """Incrementally score the test accounts with a saved model, adding batch scores to compare.

    ``batch_score`` is the same model's score when the full month is processed in one batch, and
    ``val_roc_auc`` is the model's ROC AUC on the validation split.
    """
    location = resolve_job_location(spark, output, "live_scores")
    labels = LABELS.read(spark, data_dir)
    matrix = materialize(feature_matrix_from_transactions(spark, data_dir))
    detector = load_or_train_detector(
        Output(spark, f"{location}/model"),
        lambda: fit_detector(matrix, labels, "boosted", settings),
    )
    all_scores = detector.score(matrix)
    val_scores = ensemble.labelled_val_scores(all_scores, labels)
    txns = replay_as_stream(spark, TRANSACTIONS, data_dir, location)
    stream_scores, calibration = run_concurrently(
        spark,
        [
            flags.start_scoring_stream(txns, detector, location).wait,
            lambda: ensemble.calibrate(val_scores, {"boosted": F.col("score")}),
        ],
    )
    batch_scores = filter_splits(all_scores, TEST).selectExpr(
        "account_id", "score AS batch_score"
    )
    val_roc_auc = F.lit(calibration.scorecard.first().roc_auc).cast("double")
    return stream_scores.join(batch_scores, "account_id", "left").withColumn(
        "val_roc_auc", val_roc_auc
    )
