"""Jobs that evaluate and ensemble stored model scores.

Thresholds are always selected on the validation split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.domain import MODEL_NAMES, TEST
from ledger_risk.operators import ensemble, evaluation
from ledger_risk.operators.ensemble import ENSEMBLE, Calibration
from ledger_risk.operators.labels import filter_splits
from ledger_risk.sources.tables import LABELS, SCORES


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-model confusion counts and F1 at the default threshold, plus ROC and PR AUC."""
    return evaluation.evaluate_at(_sweep_thresholds(spark, data_dir), MODEL_NAMES)


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and F1 at every distinct score threshold."""
    return evaluation.f1_by_threshold(_sweep_thresholds(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes F1 for each model."""
    return evaluation.best_threshold(_sweep_thresholds(spark, data_dir), MODEL_NAMES)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by actual and predicted class at each model's best threshold."""
    return evaluation.confusion_matrix(
        evaluation.scorecard(_sweep_thresholds(spark, data_dir), MODEL_NAMES)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 at each model's best threshold."""
    scorecard = evaluation.scorecard(_sweep_thresholds(spark, data_dir), MODEL_NAMES)
    return evaluation.classification_report(scorecard)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of each model's precision-recall curve."""
    return evaluation.pr_curve(_sweep_thresholds(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC curve, dropping redundant intermediate points."""
    return evaluation.roc_curve(_sweep_thresholds(spark, data_dir))


def model_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PR, ROC and F1 curves of each model and the ensemble in one table."""
    score_exprs = ensemble.member_scores() | {ENSEMBLE: ensemble.mean_score()}
    counts = evaluation.threshold_counts(
        evaluation.unpivot_scores(_load_val_scores(spark, data_dir), score_exprs)
    )
    return evaluation.all_curves(counts, list(score_exprs))


def approx_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC, PR AUC and best threshold without sorting the scores."""
    counts = evaluation.approx_threshold_counts(_load_member_scores(spark, data_dir))
    return evaluation.scorecard(counts, MODEL_NAMES).selectExpr(
        "model_name",
        "tp + fp + fn + tn AS accounts",
        "tp + fn AS positives",
        "roc_auc",
        "pr_auc",
        "threshold",
        "f1",
    )


def member_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's vote for each account, using that model's best threshold."""
    calibration = ensemble.calibrate(
        _load_val_scores(spark, data_dir), ensemble.member_scores()
    )
    return ensemble.member_votes(SCORES.read(spark, data_dir), calibration.thresholds)


def calibrate_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best threshold for the models' mean probability, with confusion counts and F1."""
    calibration = _calibrate_mean_score(spark, data_dir)
    calibration.report()
    return calibration.scorecard.select("threshold", *evaluation.CELLS, "f1")


def predict_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the test accounts whose mean probability is at or above the ensemble threshold."""
    test_scores = filter_splits(SCORES.read(spark, data_dir), TEST)
    return ensemble.predict_ensemble(test_scores, ensemble_threshold(spark, data_dir))


def ensemble_threshold(spark: SparkSession, data_dir: str) -> float:
    """Return the threshold selected by :func:`calibrate_ensemble`."""
    return _calibrate_mean_score(spark, data_dir).thresholds[ENSEMBLE]


def _calibrate_mean_score(spark: SparkSession, data_dir: str) -> Calibration:
    return ensemble.calibrate(
        _load_val_scores(spark, data_dir), {ENSEMBLE: ensemble.mean_score()}
    )


def _load_val_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensemble.labelled_val_scores(
        SCORES.read(spark, data_dir), LABELS.read(spark, data_dir)
    )


def _load_member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.unpivot_scores(
        _load_val_scores(spark, data_dir), ensemble.member_scores()
    )


def _sweep_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_counts(_load_member_scores(spark, data_dir))
