"""Exact curves, AUCs, thresholds and classification reports for multiple models at once.

All metrics derive from :func:`threshold_counts`, which sweeps the distinct scores of each model.
Its input has one row per model and account: ``model_name``, ``score`` and ``fraudster``. An account
is flagged when ``score >= threshold``, and F1 refers to the fraud class.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import DEFAULT_THRESHOLD, EPSILON
from ledger_risk.functions.values import to_sql_string_list
from ledger_risk.operators.slicing import add_running_columns, with_bucket
from ledger_risk.runtime import materialize

CELLS = ("tp", "fp", "fn", "tn")


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


_F1 = _safe_divide_sql("2 * tp", "2 * tp + fp + fn")

# The previous curve point is the cumulative count minus this row's, so neither AUC needs a lag.
_PRECISION_BEFORE = (
    "coalesce(try_divide(tp - positives, flagged - positives - negatives), 1D)"
)
_PAIRS = "double(sum(positives)) * sum(negatives)"
ROC_AUC = f"try_divide(sum(negatives * (tp - positives / 2)), {_PAIRS}) AS roc_auc"
_PR_AUC = f"""
    IF({_PAIRS} > 0,
       sum(positives * (precision_rate + {_PRECISION_BEFORE}) / 2) / sum(positives),
       NULL) AS pr_auc"""


def unpivot_scores(accounts: DataFrame, score_cols: Mapping[str, Column]) -> DataFrame:
    """Unpivot scores to one row per labelled account and model, dropping null and NaN scores."""
    score_structs = [
        F.struct(F.lit(name), score.alias("score"))
        for name, score in score_cols.items()
    ]
    long_df = accounts.select(
        F.inline(F.array(*score_structs)).alias("model_name", "score"), "fraudster"
    )
    return long_df.where("score IS NOT NULL AND NOT isnan(score)")


def threshold_counts(scores: DataFrame) -> DataFrame:
    """Return one row of metrics per model and distinct score, using that score as the threshold.

    ``positives`` and ``negatives`` count accounts with exactly that score. ``flagged``, the four
    confusion counts, ``precision_rate``, ``recall_rate`` and ``f1`` result from flagging all scores
    at or above it. ``repeats_step`` is true if the next lower score has the same class counts.
    """
    return _sweep_thresholds(_count_classes(scores, "score"))


def approx_threshold_counts(scores: DataFrame, num_quantiles: int = 2000) -> DataFrame:
    """Like :func:`threshold_counts`, with at most about ``2 * num_quantiles`` thresholds per model.

    The thresholds are quantiles of the positive-class scores and the lowest scores between them, so
    recall changes by about ``1 / num_quantiles`` between exact points for any score distribution.
    The counts at each threshold are exact, and only sketches and bin counts are shuffled.
    """
    scores = materialize(scores)
    percentiles_sql = f"from_json('{[i / num_quantiles for i in range(num_quantiles + 1)]}', 'array<double>')"
    quantile_rows = (
        scores.where("fraudster = 1")
        .groupBy("model_name")
        .agg(
            F.expr(f"percentile_approx(score, {percentiles_sql}, {10 * num_quantiles})")
        )
        .collect()
    )
    # A second edge just above each quantile puts tied scores in their own bin.
    bin_edges = {
        (name, edge)
        for name, quantiles in quantile_rows
        for quantile in quantiles
        for edge in (quantile, math.nextafter(quantile, math.inf))
    }
    json_edges = [
        json.dumps({"model_name": name, "score": edge})
        for name, edge in sorted(bin_edges)
    ]
    binned_df = with_bucket(scores, "bin", "struct(model_name, score)", json_edges)
    return _sweep_thresholds(_count_classes(binned_df, "bin"))


def f1_by_threshold(counts: DataFrame) -> DataFrame:
    """Return the confusion counts and F1 at every candidate threshold."""
    return counts.selectExpr("model_name", "threshold", "flagged", *CELLS, "f1")


def pr_curve(counts: DataFrame) -> DataFrame:
    """Return the full precision-recall curve, including the endpoint at recall 0, precision 1."""
    return _with_start_point(counts, {"precision_rate": "1D", "recall_rate": "0D"})


def roc_curve(counts: DataFrame) -> DataFrame:
    """Return the ROC curve from the origin, dropping intermediate points between equal steps.

    If a class is absent, its rate is null at every point.
    """
    points_df = counts.where(
        "flagged = positives + negatives OR NOT repeats_step"
    ).selectExpr(
        "*", "try_divide(fp, fp + tn) AS fpr", "try_divide(tp, tp + fn) AS tpr"
    )
    return _with_start_point(points_df, {"fpr": "0 * fpr", "tpr": "0 * tpr"})


def evaluate_at(
    counts: DataFrame, models: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion counts and F1 at ``threshold``, plus ROC AUC and PR AUC.

    PR AUC uses the trapezoidal rule and is not average precision. Both AUCs are null if a class
    is absent.
    """
    is_flagged = f"threshold >= {float(threshold)!r}D"
    metrics_df = _aggregate_by_model(
        counts,
        models,
        f"coalesce(sum(positives) FILTER (WHERE {is_flagged}), 0) AS tp",
        f"coalesce(sum(negatives) FILTER (WHERE {is_flagged}), 0) AS fp",
        f"coalesce(sum(positives) FILTER (WHERE NOT {is_flagged}), 0) AS fn",
        f"coalesce(sum(negatives) FILTER (WHERE NOT {is_flagged}), 0) AS tn",
        ROC_AUC,
        _PR_AUC,
    )
    return metrics_df.selectExpr(
        "model_name", *CELLS, f"{_F1} AS f1", "roc_auc", "pr_auc"
    )


def scorecard(counts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute each model's confusion counts and F1 at its best threshold, plus ROC AUC and PR AUC.

    Ties resolve to the lowest threshold, and a model without scores gets the default threshold.
    ``sweep_f1`` is the epsilon-smoothed F1 used to compare thresholds.
    """
    best_sql = f"max_by(struct(threshold, f1, {', '.join(CELLS)}), struct(f1, -threshold)) AS best"
    return (
        _aggregate_by_model(counts, models, best_sql, ROC_AUC, _PR_AUC)
        .selectExpr(
            "model_name",
            f"coalesce(best.threshold, {DEFAULT_THRESHOLD}D) AS threshold",
            "coalesce(best.f1, 0D) AS sweep_f1",
            *(f"coalesce(best.{cell}, 0) AS {cell}" for cell in CELLS),
            "roc_auc",
            "pr_auc",
        )
        .selectExpr("*", f"{_F1} AS f1")
    )


def all_curves(counts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return all PR, ROC and F1 curve points with each model's AUCs, marking its best threshold."""
    scorecard_df = (
        scorecard(counts, models)
        .withColumnRenamed("threshold", "best")
        .drop("f1", *CELLS)
    )
    return counts.join(F.broadcast(scorecard_df), "model_name").selectExpr(
        "model_name",
        "threshold",
        "flagged",
        *CELLS,
        "precision_rate",
        "recall_rate",
        "try_divide(fp, fp + tn) AS fpr",
        "f1",
        "threshold = best AS is_best",
        "roc_auc",
        "pr_auc",
        "flagged + fn + tn AS accounts",
        "tp + fn AS positives",
    )


def best_threshold(counts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each model's F1-optimal threshold and the number of accounts it flags."""
    return scorecard(counts, models).selectExpr(
        "model_name", "threshold", "sweep_f1 AS f1", "tp + fp AS flagged"
    )


def confusion_matrix(cells: DataFrame) -> DataFrame:
    """Unpivot the confusion counts into four rows per model, including zero counts."""
    return cells.selectExpr(
        "model_name",
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, accounts)",
    )


def classification_report(cells: DataFrame) -> DataFrame:
    """Build five report rows per model: both classes, accuracy, and macro and weighted averages."""
    total = "(tp + fp + fn + tn)"
    class_0_f1 = _safe_divide_sql("2 * tn", "2 * tn + fp + fn")
    class_0 = [
        _safe_divide_sql("tn", "tn + fn"),
        _safe_divide_sql("tn", "tn + fp"),
        class_0_f1,
    ]
    class_1 = [
        _safe_divide_sql("tp", "tp + fp"),
        _safe_divide_sql("tp", "tp + fn"),
        _F1,
    ]
    metric_pairs = list(zip(class_0, class_1, strict=True))
    report = {
        "class_0": [*class_0, "tn + fp"],
        "class_1": [*class_1, "tp + fn"],
        "accuracy": ["NULL", "NULL", _safe_divide_sql("tp + tn", total), total],
        "macro_avg": [*(f"({a} + {b}) / 2" for a, b in metric_pairs), total],
        "weighted_avg": [
            *(
                _safe_divide_sql(f"{a} * (tn + fp) + {b} * (tp + fn)", total)
                for a, b in metric_pairs
            ),
            total,
        ],
    }
    rows_sql = ", ".join(
        f"'{name}', {', '.join(values)}" for name, values in report.items()
    )
    return cells.selectExpr(
        "model_name",
        f"stack({len(report)}, {rows_sql}) AS (report_row, precision_rate, recall_rate, f1, support)",
    )


def _count_classes(scores: DataFrame, group_col: str) -> DataFrame:
    return scores.groupBy("model_name", group_col).agg(
        F.expr("min(score) AS threshold"),
        F.expr("count_if(fraudster = 1) AS positives"),
        F.expr("count_if(fraudster != 1) AS negatives"),
    )


def _sweep_thresholds(steps: DataFrame) -> DataFrame:
    cumulative_df = add_running_columns(
        materialize(steps),
        ["model_name"],
        ("threshold",),
        running={"positives_up_to": "positives", "negatives_up_to": "negatives"},
        totals={"all_positives": "positives", "all_negatives": "negatives"},
        previous={"lower_positives": "positives", "lower_negatives": "negatives"},
    )
    return cumulative_df.selectExpr(
        "model_name",
        "threshold",
        "positives",
        "negatives",
        "positives <=> lower_positives AND negatives <=> lower_negatives AS repeats_step",
        "positives_up_to - positives AS fn",
        "negatives_up_to - negatives AS tn",
        "all_positives - fn AS tp",
        "all_negatives - tn AS fp",
        "tp + fp AS flagged",
        "tp / flagged AS precision_rate",
        "coalesce(try_divide(tp, all_positives), 1D) AS recall_rate",
        f"IF(tp = 0, 0D, 2 * precision_rate * recall_rate"
        f" / (precision_rate + recall_rate + {EPSILON}D)) AS f1",
    )


def _aggregate_by_model(
    counts: DataFrame, models: Sequence[str], *aggregates: str
) -> DataFrame:
    """Aggregate by model, padding with null rows so that every model appears in the result."""
    models_df = counts.sparkSession.sql(
        f"SELECT explode(array({to_sql_string_list(models)})) AS model_name"
    )
    padded_df = counts.unionByName(models_df, allowMissingColumns=True)
    return padded_df.groupBy("model_name").agg(*map(F.expr, aggregates))


def _with_start_point(counts: DataFrame, start: Mapping[str, str]) -> DataFrame:
    """Select curve points. Each model's top score also emits a start point with ``flagged = 0``."""
    point_sql = f"struct(threshold, flagged, {', '.join(start)})"
    rates_sql = ", ".join(f"{value} AS {name}" for name, value in start.items())
    start_sql = f"struct(double(NULL) AS threshold, 0L AS flagged, {rates_sql})"
    return counts.selectExpr(
        "model_name",
        f"inline(IF(flagged = positives + negatives, array({start_sql}, {point_sql}), array({point_sql})))",
    )
