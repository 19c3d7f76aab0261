"""Smoke-test versions of the tuning jobs, using the quick grids to run in seconds, not minutes.

Each runs the job of the same name end to end on all rows, with two small candidates per model
family. Use them to check new inputs and settings before running the expensive full grid search.
"""

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.models.families import QUICK_GRIDS
from ledger_risk.plans import detection, training


def detect_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.detect_accounts(spark, data_dir, grids=QUICK_GRIDS)


def detect_accounts_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.detect_accounts_from_files(spark, data_dir, grids=QUICK_GRIDS)


def detect_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.detect_with_stored_model(spark, data_dir, grids=QUICK_GRIDS)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.grid_search(spark, data_dir, grids=QUICK_GRIDS)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.train_forest(spark, data_dir, grids=QUICK_GRIDS)


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.train_boosted(spark, data_dir, grids=QUICK_GRIDS)


def train_boosted_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.train_boosted_balanced(spark, data_dir, grids=QUICK_GRIDS)


def train_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.train_ensemble(spark, data_dir, grids=QUICK_GRIDS)


def store_tuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.store_tuned_models(spark, data_dir, grids=QUICK_GRIDS)


def trained_model_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.trained_model_curves(spark, data_dir, grids=QUICK_GRIDS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.feature_importance(spark, data_dir, grids=QUICK_GRIDS)
