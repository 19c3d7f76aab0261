"""Jobs that prepare training data from the feature matrix and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.domain import TRAIN, VAL
from ledger_risk.models.detector import standardise
from ledger_risk.operators import labels, oversampling, scaling
from ledger_risk.operators.labels import filter_splits
from ledger_risk.plans.features import feature_matrix
from ledger_risk.runtime import materialize
from ledger_risk.sources.tables import LABELS


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler on the train split and return each feature's mean and scale."""
    return scaling.fit_scaler(feature_matrix(spark, data_dir, [TRAIN])).statistics(
        spark
    )


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features of all splits using the train split's statistics."""
    matrix = materialize(feature_matrix(spark, data_dir))
    return scaling.fit_scaler(matrix).apply(matrix)


def align_labels(
    spark: SparkSession,
    data_dir: str,
    splits: Sequence[str] = (TRAIN, VAL),
    strict: bool = False,
) -> DataFrame:
    """Join each label in ``splits`` to its account's standardised features."""
    matrix = materialize(feature_matrix(spark, data_dir, sorted({TRAIN, *splits})))
    split_labels = filter_splits(LABELS.read(spark, data_dir), *splits)
    _, labelled_df = standardise(matrix, split_labels, strict=strict)
    return labelled_df


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the train accounts to three stratified cross-validation folds, without shuffling."""
    folds_df = labels.assign_stratified_folds(_load_train_labels(spark, data_dir))
    return folds_df.select("account_id", "row_pos", "fraudster", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and positive-class weights per train account to offset class imbalance."""
    weighted_df = labels.class_weights(_load_train_labels(spark, data_dir))
    return weighted_df.select(
        "account_id", "fraudster", "balanced_weight", "positive_weight"
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest same-class neighbours of each minority-class train account."""
    return oversampling.minority_neighbours(align_labels(spark, data_dir, [TRAIN]))


def approx_minority_neighbours(
    spark: SparkSession, data_dir: str, recall: float = 0.96
) -> DataFrame:
    """Approximate the results of :func:`minority_neighbours` for very large minority classes."""
    return oversampling.minority_neighbours(
        align_labels(spark, data_dir, [TRAIN]), recall=recall
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train accounts plus synthetic minority rows (SMOTE) that balance the classes."""
    return oversampling.smote(align_labels(spark, data_dir, [TRAIN]))


def _load_train_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_splits(LABELS.read(spark, data_dir), TRAIN)
