"""Tests for curves and thresholds on small examples, and for the approximate threshold sweep."""

import pytest

from ledger_risk.operators import evaluation
from ledger_risk.plans import evaluation as jobs
from tests.support import collect_records, table

TIED_SCORES = [(0.9, 1), (0.9, 0), (0.8, 1), (0.6, 0), (0.4, 1), (0.2, 0)]


def compute_threshold_counts(spark, labelled_scores):
    rows = [("m", score, label) for score, label in labelled_scores]
    scores = table(spark, "model_name string, score double, fraudster int", rows)
    return evaluation.threshold_counts(scores)


def test_tied_scores_share_one_threshold(spark):
    points = (
        evaluation.f1_by_threshold(compute_threshold_counts(spark, TIED_SCORES))
        .orderBy("flagged")
        .collect()
    )
    assert [(p.threshold, p.tp, p.fp) for p in points] == [
        (0.9, 1, 1),
        (0.8, 2, 1),
        (0.6, 2, 2),
        (0.4, 3, 2),
        (0.2, 3, 3),
    ]
    assert [p.f1 for p in points] == pytest.approx([0.4, 2 / 3, 4 / 7, 0.75, 2 / 3])


def test_scorecard(spark):
    metrics = evaluation.scorecard(
        compute_threshold_counts(spark, TIED_SCORES), ["m"]
    ).first()
    assert (
        metrics.threshold,
        metrics.tp,
        metrics.fp,
        metrics.fn,
        metrics.tn,
        metrics.f1,
    ) == (0.4, 3, 2, 0, 1, 0.75)
    assert (metrics.roc_auc, metrics.pr_auc) == pytest.approx(
        (0.6111, 0.6278), abs=1e-4
    )


def test_f1_tie_selects_lowest_threshold(spark):
    counts = compute_threshold_counts(spark, [(0.9, 1), (0.7, 0), (0.5, 0), (0.3, 1)])
    assert evaluation.best_threshold(counts, ["m"]).first().threshold == 0.3


def test_score_equal_to_threshold_is_flagged(spark):
    metrics = evaluation.evaluate_at(
        compute_threshold_counts(spark, TIED_SCORES), ["m"], threshold=0.8
    ).first()
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn) == (2, 1, 1, 2)


def test_roc_curve_drops_intermediate_points(spark):
    counts = compute_threshold_counts(
        spark, [(0.9, 1), (0.8, 1), (0.7, 1), (0.6, 0), (0.5, 0), (0.4, 0)]
    )
    curve = evaluation.roc_curve(counts).orderBy("flagged").collect()
    assert [point.threshold for point in curve] == [None, 0.9, 0.7, 0.4]


def test_tpr_and_auc_are_null_without_positive_labels(spark):
    counts = compute_threshold_counts(spark, [(0.9, 0), (0.1, 0)])
    metrics = evaluation.scorecard(counts, ["m"]).first()
    assert (metrics.threshold, metrics.f1, metrics.roc_auc, metrics.pr_auc) == (
        0.1,
        0,
        None,
        None,
    )
    roc = evaluation.roc_curve(counts).orderBy("flagged").collect()
    assert [(point.fpr, point.tpr) for point in roc] == [
        (0, None),
        (0.5, None),
        (1, None),
    ]
    pr = evaluation.pr_curve(counts).orderBy("flagged").collect()
    assert [point.recall_rate for point in pr] == [0, 1, 1]


def test_approximate_sweep_is_within_tolerance_across_score_distributions(spark):
    distributions = {
        "spread": "signal",
        "saturated": "1 - 1e-9 * (1 - signal)",
        "coarse": "round(signal, 1)",
        "mostly zero": "IF(id % 3 = 0, signal, 0D)",
    }
    scores = (
        spark.range(60_000)
        .selectExpr("id", "int(rand(1) < 0.15) AS fraudster", "rand(2) AS noise")
        .selectExpr("*", "pow(noise, IF(fraudster = 1, 0.3, 2)) AS signal")
        .selectExpr(
            "fraudster", *(f"{sql} AS `{name}`" for name, sql in distributions.items())
        )
        .unpivot("fraudster", list(distributions), "model_name", "score")
    )
    approx_counts = evaluation.approx_threshold_counts(scores)
    assert approx_counts.count() < 4 * 4100

    def collect_scorecards(counts):
        return (
            evaluation.scorecard(counts, list(distributions))
            .orderBy("model_name")
            .collect()
        )

    for approx, exact in zip(
        collect_scorecards(approx_counts),
        collect_scorecards(evaluation.threshold_counts(scores)),
    ):
        assert approx.roc_auc == pytest.approx(exact.roc_auc, abs=0.001)
        assert approx.pr_auc == pytest.approx(exact.pr_auc, abs=0.005)
        assert approx.f1 == pytest.approx(exact.f1, abs=0.002)
        model_scores = scores.where(scores.model_name == approx.model_name)
        assert (
            model_scores.where(model_scores.score >= approx.threshold).count()
            == approx.tp + approx.fp
        )


def test_approximate_metrics_are_exact_for_small_inputs(spark, awkward_dir):
    exact_by_model = {
        row.model_name: row
        for row in jobs.evaluate_scores(spark, awkward_dir).collect()
    }
    for approx in jobs.approx_score_metrics(spark, awkward_dir).collect():
        row = exact_by_model.pop(approx.model_name)
        assert (approx.accounts, approx.positives) == (sum(row[1:5]), row.tp + row.fn)
        assert (approx.roc_auc, approx.pr_auc) == pytest.approx(
            (row.roc_auc, row.pr_auc)
        )
    assert not exact_by_model


def test_approximate_metrics_on_empty_input(spark, empty_dir):
    rows = collect_records(
        jobs.approx_score_metrics(spark, empty_dir).drop("model_name")
    )
    assert [list(row.values()) for row in rows] == [[0, 0, None, None, 0.5, 0]] * 3


def test_calibration_logs_per_class_metrics(spark, tiny_dir, caplog):
    with caplog.at_level("INFO", "ledger_risk"):
        jobs.calibrate_ensemble(spark, tiny_dir)
    assert "ensemble on val: report_row=class_1 precision_rate=" in caplog.text
