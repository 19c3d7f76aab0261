"""Jobs for model tuning, training and scoring.

Tuning uses the full hyperparameter grids by default; see ``trial_runs`` for quick smoke tests.
Each model is saved separately under the output location as ``models/<name>``.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_risk.domain import ACCOUNT_KEY, SEED, TEST, TRAIN, VAL
from ledger_risk.models.detector import Detector, Training, fit_detector, train_detector
from ledger_risk.models.families import FULL_GRIDS, Boosted, Forest, Grids
from ledger_risk.models.importance import PERMUTATIONS, permutation_importance
from ledger_risk.models.search import TrainingData
from ledger_risk.operators.ensemble import ENSEMBLE, flag_accounts
from ledger_risk.operators.labels import filter_splits
from ledger_risk.plans.evaluation import model_curves
from ledger_risk.plans.features import feature_matrix
from ledger_risk.plans.preparation import align_labels
from ledger_risk.runtime import run_concurrently, materialize, create_literal_df
from ledger_risk.schemas import BIGINT, DOUBLE, DOUBLE_ARRAY, INT, STRING, build_schema
from ledger_risk.sources.outputs import Output
from ledger_risk.sources.tables import LABELS

log = logging.getLogger(__name__)

DEFAULT_FOREST = Forest()
DEFAULT_BOOSTED = Boosted()

_SEARCH_RESULTS = build_schema(
    model_name=STRING,
    fold=INT,
    held_out=BIGINT,
    positives=BIGINT,
    tp=BIGINT,
    fp=BIGINT,
    f1=DOUBLE,
    mean_f1=DOUBLE,
    best_settings=STRING,
    candidate_f1s=DOUBLE_ARRAY,
)


def train_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grids: Grids = FULL_GRIDS,
) -> DataFrame:
    """Tune a random forest on oversampled train accounts, then score and flag the val accounts."""
    return _train_family(spark, data_dir, output, "forest", grids)


def train_boosted(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grids: Grids = FULL_GRIDS,
) -> DataFrame:
    """Tune depth-limited boosted trees, then score and flag the val accounts."""
    return _train_family(spark, data_dir, output, "boosted", grids)


def train_boosted_balanced(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grids: Grids = FULL_GRIDS,
) -> DataFrame:
    """Tune size-limited, class-balanced boosted trees, then score and flag the val accounts."""
    return _train_family(spark, data_dir, output, "balanced", grids)


def train_ensemble(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grids: Grids = FULL_GRIDS,
) -> DataFrame:
    """Tune all model families, then flag the val accounts by mean predicted probability."""
    return _train_and_flag(spark, data_dir, output, ENSEMBLE, grids)


def store_tuned_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grids: Grids = FULL_GRIDS,
) -> DataFrame:
    """Save each family's best model separately, then reload it to score and flag val and test."""
    matrix = materialize(feature_matrix(spark, data_dir))
    labels = LABELS.read(spark, data_dir)
    detector = train_detector(matrix, labels, grids).detector
    accounts = materialize(
        filter_splits(matrix, VAL, TEST).join(labels, list(ACCOUNT_KEY), "left")
    )

    def save_and_score(name: str) -> DataFrame:
        model_output = get_model_output(spark, output, name)
        detector.member(name).save(model_output)
        loaded_model = Detector.load(spark, model_output.location)
        scored_df = loaded_model.score(accounts).withColumn("model_name", F.lit(name))
        scores = scored_df.select("model_name", *ACCOUNT_KEY, "fraudster", "score")
        flags = flag_accounts(scores, loaded_model.calibrated_threshold(), "flag")
        settings = json.dumps(loaded_model.report[name]["settings"])
        return flags.withColumn("fitted_settings", F.lit(settings))

    prediction_dfs = run_concurrently(
        spark, (partial(save_and_score, name) for name in grids)
    )
    return reduce(DataFrame.union, prediction_dfs)


def trained_model_curves(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grids: Grids = FULL_GRIDS,
) -> DataFrame:
    """Train the three models and return evaluation curves on val for each and for the ensemble.

    Publishes the ``val_scores`` data directory, from which ``model_curves`` reproduces the curves.
    """
    scores_output = Output.of_job(spark, output, "val_scores")
    with scores_output.publish() as path:
        tune(spark, data_dir, grids).write_val_scores(path)
    return model_curves(spark, scores_output.location)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    grids: Grids = FULL_GRIDS,
    permutations: int = PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Compute permutation feature importance as the ensemble's drop in F1 and ROC AUC on val."""
    result = tune(spark, data_dir, grids)
    return permutation_importance(
        result.detector, result.val_accounts, permutations, seed
    )


def grid_search(
    spark: SparkSession, data_dir: str, grids: Grids = FULL_GRIDS
) -> DataFrame:
    """Return each family's best hyperparameters, their fold metrics and all candidates' mean F1."""
    data = TrainingData(align_labels(spark, data_dir, [TRAIN]))
    results = run_concurrently(
        spark, (partial(data.search, *family) for family in grids.items())
    )
    rows = [
        (
            name,
            *fold,
            fold.f1,
            max(result.candidate_f1s),
            str(result.settings),
            result.candidate_f1s,
        )
        for name, result in zip(grids, results, strict=True)
        for fold in result.folds
    ]
    return create_literal_df(spark, rows, _SEARCH_RESULTS)


def resampled_fold_scores(
    spark: SparkSession, data_dir: str, settings: Forest = DEFAULT_FOREST
) -> DataFrame:
    """Compute out-of-fold random forest scores for the train accounts.

    Each account is scored by a model trained without it or any synthetic row derived from it.
    """
    return TrainingData(align_labels(spark, data_dir, [TRAIN])).out_of_fold_scores(
        settings
    )


def score_accounts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Boosted = DEFAULT_BOOSTED,
) -> DataFrame:
    """Predict each account's fraud probability with the saved model, training it if missing."""
    matrix = materialize(feature_matrix(spark, data_dir))
    detector = load_or_train_detector(
        get_model_output(spark, output, "untuned"),
        lambda: fit_detector(matrix, LABELS.read(spark, data_dir), "boosted", settings),
    )
    return detector.score(matrix).select(*ACCOUNT_KEY, "score")


def tune(spark: SparkSession, data_dir: str, grids: Grids) -> Training:
    """Tune and train a detector using the train and val splits in ``data_dir``."""
    matrix = materialize(feature_matrix(spark, data_dir, [TRAIN, VAL]))
    return train_detector(matrix, LABELS.read(spark, data_dir), grids)


def get_model_output(spark: SparkSession, output: str | None, name: str) -> Output:
    """Return the output location for the named model."""
    return Output.of_job(spark, output, f"models/{name}")


def load_or_train_detector(
    output: Output, train_fn: Callable[[], Detector]
) -> Detector:
    """Load the detector from ``output``, first training and saving one if none exists."""
    if not output.is_complete():
        train_fn().save(output)
    else:
        log.info("Using the model stored at %s", output.location)
    return Detector.load(output.spark, output.location)


def _train_family(
    spark: SparkSession, data_dir: str, output: str | None, name: str, grids: Grids
) -> DataFrame:
    return _train_and_flag(spark, data_dir, output, name, {name: grids[name]}).drop(
        f"{name}_score"
    )


def _train_and_flag(
    spark: SparkSession, data_dir: str, output: str | None, name: str, grids: Grids
) -> DataFrame:
    result = tune(spark, data_dir, grids)
    if output:
        result.detector.save(get_model_output(spark, output, name))
    scores = result.val_scores.drop("split_name", "row_pos")
    return flag_accounts(scores, result.detector.threshold, "flag")
