"""The trained detector: a scaler, ensemble members and a threshold on their mean probability."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.domain import TRAIN, VAL
from ledger_risk.models.families import FULL_GRIDS, Grids, Settings
from ledger_risk.models.fitting import Classifier, with_scores
from ledger_risk.models.search import TrainingData
from ledger_risk.operators import ensemble
from ledger_risk.operators.ensemble import ENSEMBLE
from ledger_risk.operators.labels import align_labels, filter_splits
from ledger_risk.operators.scaling import FeatureScale, Scaler, fit_scaler
from ledger_risk.operators.slicing import add_running_columns
from ledger_risk.runtime import run_concurrently, materialize
from ledger_risk.schemas import FEATURE_NAMES
from ledger_risk.sources import filesystem
from ledger_risk.sources.outputs import Output
from ledger_risk.sources.tables import LABELS, SCORES

_METADATA_FILE = "detector.json"
_CLASSIFIERS = {
    model_class.__name__: model_class for model_class in get_args(Classifier)
}


@dataclass(frozen=True)
class Detector:
    """The scaler, models and threshold used to score and flag a feature matrix.

    ``report`` records each model's hyperparameters and validation metrics so flags can be audited.
    An uncalibrated detector has no ``threshold``, so it can score accounts but not flag them.
    """

    scaler: Scaler
    members: Mapping[str, Classifier]
    threshold: float | None = None
    report: Mapping[str, Mapping] = field(default_factory=dict)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Replace unscaled ``features`` by each member's probability and their mean, ``score``."""
        return self.score_standardised(self.scaler.apply(features_df))

    def score_standardised(self, scaled_df: DataFrame) -> DataFrame:
        """Like :meth:`score`, but for features already standardised by this detector's scaler."""
        scored_df = with_scores(
            scaled_df, {f"{name}_score": model for name, model in self.members.items()}
        )
        return scored_df.drop("features").withColumn(
            "score", ensemble.mean_score(list(self.members))
        )

    def calibrated_threshold(self) -> float:
        """Return the threshold chosen on the validation set, or raise if there is none."""
        if self.threshold is None:
            raise ValueError(
                "This model has no threshold chosen on val, so it cannot flag."
            )
        return self.threshold

    def member(self, name: str) -> Detector:
        """Return one ensemble member as a standalone detector with its own threshold."""
        report = self.report[name]
        members = {name: self.members[name]}
        return Detector(self.scaler, members, report["threshold"], {name: report})

    def save(self, output: Output) -> None:
        """Publish the detector, overwriting any existing one."""
        with output.publish() as path:
            self.write(output.spark, path)

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the models to a new directory, then the scaler, feature order and threshold."""
        metadata = {
            "threshold": self.threshold,
            "members": {
                name: type(model).__name__ for name, model in self.members.items()
            },
            "report": self.report,
            "features": [feature._asdict() for feature in self.scaler.features],
        }
        save_tasks = (
            partial(model.save, f"{path}/{name}")
            for name, model in self.members.items()
        )
        run_concurrently(spark, save_tasks)
        filesystem.create_text_file(
            spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Detector:
        """Load a stored detector. One that expects other features is refused."""
        if not filesystem.exists(spark, f"{path}/{_METADATA_FILE}"):
            raise FileNotFoundError(f"No model is stored at {path}")
        metadata = json.loads(filesystem.read_text(spark, f"{path}/{_METADATA_FILE}"))
        scaler = Scaler(
            tuple(FeatureScale(**feature) for feature in metadata["features"])
        )
        if tuple(feature.name for feature in scaler.features) != FEATURE_NAMES:
            raise ValueError(f"The detector at {path} was trained on other features")
        members = {
            name: _CLASSIFIERS[class_name].load(f"{path}/{name}")
            for name, class_name in metadata["members"].items()
        }
        return cls(scaler, members, metadata["threshold"], metadata["report"])


@dataclass(frozen=True)
class Training:
    """A trained detector with the labelled, standardised validation accounts and their scores."""

    detector: Detector
    val_accounts: DataFrame
    val_scores: DataFrame

    def write_val_scores(self, path: str) -> None:
        """Write the validation scores and labels as a data directory for the evaluation jobs."""
        # Labels from multiple deliveries have a composite sort key, so renumber the rows.
        scores_df = self.val_scores.withColumnRenamed("row_pos", "place")
        numbered_df = add_running_columns(
            scores_df, ["split_name"], ["place"], position="row_pos"
        )
        for table in (SCORES, LABELS):
            numbered_df.to(table.schema).write.parquet(table.location(path))


def standardise(
    features_df: DataFrame, labels_df: DataFrame, *, strict: bool = False
) -> tuple[Scaler, DataFrame]:
    """Fit the scaler on all training accounts, then scale and filter to labelled accounts."""
    scaler = fit_scaler(features_df)
    return scaler, align_labels(scaler.apply(features_df), labels_df, strict=strict)


def train_detector(
    features_df: DataFrame,
    labels_df: DataFrame,
    grids: Grids = FULL_GRIDS,
    *,
    strict: bool = False,
) -> Training:
    """Tune one model per grid on the training set, then calibrate the threshold of their mean.

    The validation set determines only the threshold, and the test set has no influence. The logged
    validation metrics are somewhat optimistic because the threshold is chosen on the same accounts.
    ``features_df`` is read twice, so it should be materialized.
    """
    scaler, labelled_df = standardise(features_df, labels_df, strict=strict)
    data = TrainingData(filter_splits(labelled_df, TRAIN))
    tuned_models = run_concurrently(
        data.spark, (partial(data.tune, *family) for family in grids.items())
    )
    tuned_by_name = dict(zip(grids, tuned_models, strict=True))
    members = {name: tuned.model for name, tuned in tuned_by_name.items()}
    val_df = filter_splits(labelled_df, VAL)
    val_scores_df = materialize(Detector(scaler, members).score_standardised(val_df))
    score_columns = ensemble.member_scores(list(members))
    if len(members) > 1:
        score_columns[ENSEMBLE] = ensemble.mean_score(list(members))
    calibration = ensemble.calibrate(val_scores_df, score_columns)
    calibration.report()
    threshold = calibration.thresholds[next(reversed(score_columns))]
    report = {row.model_name: row.asDict() for row in calibration.scorecard.collect()}
    for name, tuned in tuned_by_name.items():
        report[name] |= {
            "settings": asdict(tuned.settings),
            "candidate_f1s": tuned.candidate_f1s,
        }
    return Training(Detector(scaler, members, threshold, report), val_df, val_scores_df)


def fit_detector(
    features_df: DataFrame, labels_df: DataFrame, name: str, settings: Settings
) -> Detector:
    """Fit a scaler and a single model with fixed hyperparameters, using only training labels."""
    scaler, train_df = standardise(features_df, filter_splits(labels_df, TRAIN))
    model = TrainingData(train_df).fit(settings)
    report = {name: {"settings": asdict(settings.effective())}}
    return Detector(scaler, {name: model}, report=report)
