"""Tests for grid search, model training and detector persistence, using held-out accounts."""

import inspect
import json
from dataclasses import replace
from pathlib import Path
from statistics import fmean
from unittest.mock import PropertyMock, patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import Observation, Row
from pyspark.sql import functions as F

from ledger_risk.cli import JOBS
from ledger_risk.domain import MODEL_NAMES
from ledger_risk.models import fitting, search
from ledger_risk.models.detector import Detector, fit_detector, train_detector
from ledger_risk.models.families import (
    FULL_GRIDS,
    BalancedBoosted,
    Boosted,
    Forest,
    find_shared_fit_settings,
)
from ledger_risk.models.fitting import truncate_to_first_trees, with_scores
from ledger_risk.operators.labels import ClassCounts
from ledger_risk.plans import detection, features, preparation_sql, training, trial_runs
from ledger_risk.runtime import materialize, session_settings
from ledger_risk.sources.outputs import Output
from ledger_risk.sources.tables import LABELS
from tests.support import (
    assert_same_rows,
    f1_at_threshold,
    collect_records,
    reference_roc_auc,
    run_jobs,
    run_sql,
    table,
)

SMALL_FOREST = Forest(trees=5, depth=3)
SMALL_BOOSTED = Boosted(trees=3, depth=2)

TRAINING_JOBS = [
    trial_runs.train_forest,
    trial_runs.train_boosted,
    trial_runs.train_boosted_balanced,
    trial_runs.train_ensemble,
]


def make_training_data(spark, negatives, positives, separation=8):
    rng = np.random.default_rng(10)
    labels = rng.permutation([0] * negatives + [1] * positives).tolist()
    feature_vectors = [
        rng.normal(separation * label, size=3).tolist() for label in labels
    ]
    rows = [(f"C{i}", i, label, feature_vectors[i]) for i, label in enumerate(labels)]
    schema = "account_id string, row_pos long, fraudster int, features array<double>"
    return table(spark, schema, rows)


@pytest.fixture(scope="module")
def matrix(spark, sample_dir):
    return materialize(features.feature_matrix(spark, sample_dir))


@pytest.fixture(scope="module")
def outcomes(spark, sample_dir):
    other_jobs = [
        trial_runs.grid_search,
        trial_runs.feature_importance,
        training.resampled_fold_scores,
    ]
    return run_jobs(
        spark, sample_dir, [training.score_accounts, *TRAINING_JOBS, *other_jobs]
    )


def test_full_grid_sizes_and_distinct_fit_counts():
    assert [len(FULL_GRIDS[name]) for name in MODEL_NAMES] == [12, 24, 24]
    fits_per_grid = [
        {find_shared_fit_settings(candidate, grid) for candidate in grid}
        for grid in FULL_GRIDS.values()
    ]
    assert [len(distinct_fits) for distinct_fits in fits_per_grid] == [12, 12, 4]


def test_hyperparameters_are_passed_to_classifiers(spark):
    forest = Forest(trees=200, depth=None, min_split_rows=5).classifier()
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
        200,
        30,
        42,
    )
    assert BalancedBoosted(depth=10, max_leaves=50).classifier().getMaxDepth() == 6
    fit_counts = ClassCounts(6, 2)
    train_counts = ClassCounts(10, 2)
    assert Boosted(weight_positives=True).class_weights(
        fit_counts, train_counts
    ) == pytest.approx((1, 5))
    assert BalancedBoosted().class_weights(fit_counts, train_counts) == pytest.approx(
        (2 / 3, 2)
    )


@pytest.mark.parametrize("job", TRAINING_JOBS)
def test_tuned_models_detect_held_out_fraud(outcomes, job):
    val = outcomes[job.__name__].result().to_pydict()
    scores, labels, [threshold] = val["score"], val["fraudster"], set(val["threshold"])
    member_scores = [val[name] for name in val if name.endswith("_score")] or [scores]

    assert scores == pytest.approx(np.mean(member_scores, axis=0))
    for model_scores in [*member_scores, scores]:
        assert 0 <= min(model_scores) <= max(model_scores) <= 1
        assert reference_roc_auc(model_scores, labels) >= 0.8
    assert val["flag"] == [int(score >= threshold) for score in scores]
    assert (
        f1_at_threshold(threshold, scores, labels)
        == max(f1_at_threshold(t, scores, labels) for t in scores)
        >= 0.55
    )


def test_grid_search_reports_per_fold_metrics_for_best_candidate(outcomes, sample_dir):
    results = [Row(**row) for row in outcomes["grid_search"].result().to_pylist()]
    fold_sizes_sql = f"SELECT fold, count(*), sum(fraudster) FROM ({preparation_sql.STRATIFIED_FOLDS})"
    folds = [
        tuple(row.values())
        for row in run_sql(f"{fold_sizes_sql} GROUP BY 1 ORDER BY 1", sample_dir)
    ]
    for name in MODEL_NAMES:
        rows = [row for row in results if row.model_name == name]
        assert [(row.fold, row.held_out, row.positives) for row in rows] == folds
        assert [row.f1 for row in rows] == [
            2 * r.tp / (r.tp + r.fp + r.positives) for r in rows
        ]
        assert (
            rows[0].mean_f1
            == fmean(row.f1 for row in rows)
            == max(rows[0].candidate_f1s)
            >= 0.4
        )
    assert "depth=3" in rows[0].best_settings


def test_jobs_default_to_full_grids():
    job_params = (inspect.signature(job).parameters for job in JOBS.values())
    assert all(
        params["grids"].default is FULL_GRIDS
        for params in job_params
        if "grids" in params
    )


def test_scores_are_independent_of_core_count(spark):
    train = make_training_data(spark, 8000, 1500, separation=1)
    scores = []
    for cores in (2, 5):
        with (
            patch.object(
                SparkContext, "defaultParallelism", PropertyMock(return_value=cores)
            ),
            session_settings(spark, {"spark.sql.shuffle.partitions": cores}),
        ):
            model = search.TrainingData(train.repartition(cores)).fit(SMALL_FOREST)
        scores.append(
            [row.score for row in with_scores(train, {"score": model}).collect()]
        )
    assert scores[0] == scores[1]
    assert len(set(scores[0])) > 10


def test_deep_forest_fits_all_rows_with_capped_partition_count(spark):
    with (
        patch.object(fitting, "_PARTITION_ROWS", 10),
        patch.object(search, "fit", wraps=search.fit) as fit_spy,
    ):
        data = search.TrainingData(make_training_data(spark, 90, 30))
        scored = data.out_of_fold_scores(Forest(trees=2))
    fit_inputs = [call.args[1].rows for call in fit_spy.call_args_list]
    assert [(df.count(), df.rdd.getNumPartitions()) for df in fit_inputs] == [
        (120, 4)
    ] * 3
    assert (scored.count(), scored.rdd.getNumPartitions()) == (120, 4 * 3)


def test_fits_on_same_data_reuse_vector_conversion(spark):
    with patch.object(
        fitting, "array_to_vector", wraps=fitting.array_to_vector
    ) as to_vector_spy:
        data = search.TrainingData(make_training_data(spark, 20, 10))
        models = [data.fit(Boosted(trees=trees, depth=1)) for trees in (1, 2)]
    assert to_vector_spy.call_count == 1
    assert [model.numFeatures for model in models] == [3, 3]


def test_max_fit_rows_limits_training_sample_but_not_scoring(spark):
    with session_settings(spark, {search.MAX_FIT_ROWS_SETTING: 150}):
        data = search.TrainingData(make_training_data(spark, 900, 300))
    with patch.object(search, "fit", wraps=search.fit) as fit_spy:
        scored = data.out_of_fold_scores(SMALL_BOOSTED).collect()
    assert all(70 < call.args[1].rows.count() < 130 for call in fit_spy.call_args_list)
    assert len(scored) == 1200
    assert fmean(round(row.score) == row.fraudster for row in scored) > 0.95


def test_untuned_model_meets_minimum_validation_roc_auc(outcomes, sample_dir):
    scored = outcomes["score_accounts"].result().to_pylist()
    scores = {
        row["account_id"]: row["score"] for row in scored if row["split_name"] == "val"
    }
    labels = run_sql("FROM account_labels WHERE split_name = 'val'", sample_dir)
    labelled_scores = [
        (scores[r["account_id"]], r["fraudster"])
        for r in labels
        if r["account_id"] in scores
    ]
    assert reference_roc_auc(*zip(*labelled_scores, strict=True)) >= 0.8


def test_feature_importance_covers_all_ensemble_features(outcomes):
    importances = outcomes["feature_importance"].result().to_pydict()
    val = outcomes["train_ensemble"].result().to_pydict()
    assert len(set(importances["feature_name"])) == 61
    assert set(importances["accounts"]) == {len(val["score"])}
    assert importances["base_f1"][0] == f1_at_threshold(
        val["threshold"][0], val["score"], val["fraudster"]
    )
    assert importances["base_roc_auc"][0] == pytest.approx(
        reference_roc_auc(val["score"], val["fraudster"])
    )


def test_held_out_fold_does_not_leak_into_training_or_oversampling(spark):
    data = search.TrainingData(make_training_data(spark, 45, 15))
    with (
        patch.object(search, "fit", wraps=search.fit) as fit_spy,
        patch.object(
            search, "neighbours_by_fold", wraps=search.neighbours_by_fold
        ) as neighbours_spy,
    ):
        scored = data.out_of_fold_scores(SMALL_FOREST).collect()
    assert neighbours_spy.call_count == 1
    fold_by_account = {row.account_id: row.fold for row in scored}

    assert len(scored) == len(fold_by_account) == 60
    training_folds = []
    for call in fit_spy.call_args_list:
        rows = call.args[1].rows.collect()
        assert sum(row.fraudster for row in rows) == len(rows) / 2 == 30
        used_accounts = {
            a
            for row in rows
            for a in (row.account_id, row.base_id, row.neighbour_id)
            if a
        }
        training_folds.append(
            sorted({fold_by_account[account] for account in used_accounts})
        )
    assert sorted(training_folds) == [[0, 1], [0, 2], [1, 2]]


def test_out_of_fold_scores_meet_minimum_roc_auc(outcomes, sample_dir):
    scored = outcomes["resampled_fold_scores"].result()
    folds_sql = (
        f"SELECT account_id, fold, fraudster FROM ({preparation_sql.STRATIFIED_FOLDS})"
    )
    assert_same_rows(scored.drop("score").to_pylist(), run_sql(folds_sql, sample_dir))
    scored = scored.to_pydict()
    assert reference_roc_auc(scored["score"], scored["fraudster"]) >= 0.8


def test_equivalent_candidates_share_fits_and_ties_select_first(spark):
    first_candidate = BalancedBoosted(trees=2, depth=2, max_leaves=50, min_leaf_rows=1)
    data = search.TrainingData(make_training_data(spark, 20, 10))
    with patch.object(search, "fit", wraps=search.fit) as fit_spy:
        tuned = data.tune(
            "balanced",
            [first_candidate, replace(first_candidate, max_leaves=31, trees=3)],
        )
    expected_settings = replace(first_candidate, max_leaves=4)
    assert (tuned.settings, tuned.candidate_f1s, fit_spy.call_count) == (
        expected_settings,
        [1, 1],
        3 + 1,
    )


def test_truncated_boosted_model_matches_model_with_fewer_trees(spark):
    train = make_training_data(spark, 20, 10)
    data = search.TrainingData(train)
    truncated = truncate_to_first_trees(
        data.fit(replace(SMALL_BOOSTED, trees=6)), SMALL_BOOSTED.trees
    )
    scored = with_scores(
        train, {"cut": truncated, "short": data.fit(SMALL_BOOSTED)}
    ).collect()
    assert [row.cut for row in scored] == [row.short for row in scored]


@pytest.mark.parametrize("positives", [0, 2])
@pytest.mark.parametrize(
    "first", [SMALL_FOREST, replace(SMALL_BOOSTED, weight_positives=True)]
)
def test_tuning_falls_back_to_first_candidate_with_too_few_positives(
    spark, first, positives
):
    train = make_training_data(spark, 8, positives)
    tuned = search.TrainingData(train).tune("model", [first, replace(first, trees=9)])
    assert (tuned.settings, tuned.folds) == (first, ())
    assert all(
        0 <= row.score <= 1
        for row in with_scores(train, {"score": tuned.model}).collect()
    )


def test_forest_scoring_succeeds_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    train = make_training_data(spark, 8, 8)
    model = search.TrainingData(train).fit(SMALL_FOREST)
    assert len(with_scores(train.repartition(2), {"score": model}).collect()) == 16


def test_training_without_labels_raises(spark):
    with pytest.raises(ValueError, match="no labelled train accounts"):
        search.TrainingData(make_training_data(spark, 0, 0))


def test_scores_are_independent_of_val_labels_test_rows_and_partitioning(
    spark, sample_dir, matrix
):
    grids = {"forest": [SMALL_FOREST], "boosted": [SMALL_BOOSTED]}
    labels = LABELS.read(spark, sample_dir)
    flipped_labels = labels.selectExpr(
        "* EXCEPT (fraudster)",
        "IF(split_name = 'val', 1 - fraudster, fraudster) AS fraudster",
    )
    repartitioned = matrix.where("split_name != 'test'").repartition(5, "features")
    expected, actual = (
        collect_records(train_detector(*inputs, grids).val_scores.drop("fraudster"))
        for inputs in [(matrix, labels), (repartitioned, flipped_labels)]
    )
    assert_same_rows(actual, expected)


def test_saved_detector_reproduces_scores_and_validates_features(
    spark, sample_dir, matrix, tmp_path
):
    output = Output(spark, f"{tmp_path}/models/untuned")
    detector = fit_detector(
        matrix, LABELS.read(spark, sample_dir), "boosted", SMALL_BOOSTED
    )
    detector.save(output)
    with patch.object(search, "fit") as fit_mock:
        scored = training.score_accounts(spark, sample_dir, str(tmp_path))
    fit_mock.assert_not_called()
    assert_same_rows(
        collect_records(scored),
        collect_records(detector.score(matrix).select(*scored.columns)),
    )
    with pytest.raises(ValueError, match="no threshold chosen on val"):
        detection.flag_month(spark, sample_dir, output.location)

    metadata = json.loads(Path(output.location, "detector.json").read_text())
    assert metadata["features"][0]["name"] == "num_transactions"
    reordered_scaler = replace(detector.scaler, features=detector.scaler.features[::-1])
    replace(detector, scaler=reordered_scaler).save(output)
    with pytest.raises(ValueError, match="other features"):
        Detector.load(spark, output.location)
