"""Ensembling of model probabilities. Score tables have a ``<model>_score`` column per model."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import MODEL_NAMES, VAL
from ledger_risk.functions.values import apply_threshold, normalize_flag, soft_vote
from ledger_risk.operators import evaluation
from ledger_risk.operators.labels import filter_splits
from ledger_risk.runtime import create_literal_df

log = logging.getLogger(__name__)

ENSEMBLE = "ensemble"


@dataclass(frozen=True)
class Calibration:
    """Each model's optimal threshold and a small DataFrame of its ``evaluation.scorecard``."""

    thresholds: Mapping[str, float]
    scorecard: DataFrame

    def report(self) -> None:
        """Log each model's threshold, F1, confusion counts, AUCs and per-class metrics."""
        if not log.isEnabledFor(logging.INFO):
            return
        report_rows = evaluation.classification_report(self.scorecard).collect()
        for model_row in self.scorecard.drop("sweep_f1").collect():
            for row in [
                model_row,
                *(row for row in report_rows if row.model_name == model_row.model_name),
            ]:
                metrics = (
                    (
                        f"{name}={value:.4f}"
                        if isinstance(value, float)
                        else f"{name}={value}"
                    )
                    for name, value in row.asDict().items()
                    if name != "model_name" and value is not None
                )
                log.info("%s on val: %s", model_row.model_name, " ".join(metrics))


def member_scores(models: Sequence[str] = MODEL_NAMES) -> dict[str, Column]:
    """Map each model name to its score column."""
    return {name: F.col(f"{name}_score") for name in models}


def mean_score(models: Sequence[str] = MODEL_NAMES) -> Column:
    """Return the mean of the models' probabilities, or null if any is missing."""
    return soft_vote(list(member_scores(models).values()))


def labelled_val_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate the stored validation scores by account and inner join them to their labels."""
    val_scores_df = (
        filter_splits(scores, VAL).drop("split_name").dropDuplicates(["account_id"])
    )
    return val_scores_df.join(
        filter_splits(labels, VAL).select("account_id", "fraudster"), "account_id"
    )


def calibrate(labelled_df: DataFrame, score_cols: Mapping[str, Column]) -> Calibration:
    """Choose the F1-optimal threshold for each score column on labelled accounts."""
    counts = evaluation.threshold_counts(
        evaluation.unpivot_scores(labelled_df, score_cols)
    )
    scorecard = evaluation.scorecard(counts, list(score_cols))
    rows = sorted(
        scorecard.collect(), key=lambda row: list(score_cols).index(row.model_name)
    )
    return Calibration(
        {row.model_name: row.threshold for row in rows},
        create_literal_df(labelled_df.sparkSession, rows, scorecard.schema),
    )


def member_votes(scores: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Return each model's vote at its own threshold and the number of positive votes.

    Votes show where the models disagree. They do not affect the final predictions.
    """
    vote_cols = {
        f"{name}_vote": apply_threshold(score, thresholds[name])
        for name, score in member_scores(list(thresholds)).items()
    }
    vote_count_sql = " + ".join(f"coalesce({name}, 0)" for name in vote_cols)
    votes_df = (
        scores.withColumns(vote_cols)
        .select("split_name", "account_id", *vote_cols)
        .distinct()
    )
    return votes_df.selectExpr("*", f"{vote_count_sql} AS votes")


def flag_accounts(
    scored_df: DataFrame, threshold: float, flag_col: str = "fraudster"
) -> DataFrame:
    """Add the threshold and a flag: 1 if ``score >= threshold``, 0 if it is lower or missing."""
    return scored_df.withColumns(
        {
            "threshold": F.lit(threshold),
            flag_col: normalize_flag(apply_threshold(F.col("score"), threshold)),
        }
    )


def predict_ensemble(scores: DataFrame, threshold: float) -> DataFrame:
    """Return one row per account with its mean probability, the threshold and the fraud flag."""
    mean_scores_df = scores.select("account_id", mean_score().alias("score"))
    return flag_accounts(mean_scores_df.dropDuplicates(["account_id"]), threshold)
