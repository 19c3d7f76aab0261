"""MLlib integration for fitting a classifier and scoring with it."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_risk.models.families import Settings
from ledger_risk.operators.labels import ClassCounts, weight_by_label
from ledger_risk.operators.oversampling import smote
from ledger_risk.runtime import get_int_setting, materialize

Classifier = GBTClassificationModel | RandomForestClassificationModel

FIT_PARTITIONS_SETTING = "spark.ledger_risk.fitPartitions"

# Each level of each tree runs a job over all partitions, so overhead dominates on small partitions.
_LEAST_PARTITIONS = 2
_PARTITION_ROWS = 20_000

# Each partition shuffles one histogram per node, and each scoring task loads all nodes. A deep
# forest's node count grows with its row count, so it needs large partitions to amortise that cost.
_LEAST_DEEP_PARTITIONS = 4
_DEEP_PARTITION_ROWS = 200_000

# Declares two classes even if a fit sees only one, so that there is always a fraud probability.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class FitDataset:
    """Training rows with ``fraudster`` and MLlib ``vector`` columns, and their class counts."""

    rows: DataFrame
    counts: ClassCounts

    @classmethod
    def arrange(
        cls, rows: DataFrame, counts: ClassCounts, *key_columns: str, deep: bool = False
    ) -> FitDataset:
        """Repartition and sort rows deterministically by ``key_columns``, then materialize them.

        MLlib's random draws depend on partition and row position, so the layout affects results.
        The partition count comes from the row count or explicit setting, never from the hardware.
        """
        num_rows = sum(counts)
        if not num_rows:
            raise ValueError("There are no labelled train accounts to fit a model on.")
        default_partitions = choose_num_partitions(num_rows, deep)
        num_partitions = get_int_setting(
            rows.sparkSession, FIT_PARTITIONS_SETTING, default_partitions
        )
        sorted_df = rows.repartition(num_partitions, *key_columns).sortWithinPartitions(
            *key_columns
        )
        # Each fit reads the rows several times, so convert to vectors before materializing.
        return cls(
            materialize(sorted_df.withColumn("vector", _vector()).drop("features")),
            counts,
        )

    @classmethod
    def oversampled(
        cls,
        train_df: DataFrame,
        counts: ClassCounts,
        neighbours: DataFrame,
        seed: int,
        deep: bool,
    ) -> FitDataset:
        """Build a dataset oversampled with SMOTE, given the minority class's ``neighbours``."""
        oversampled_df = smote(
            train_df, seed=seed, counts=counts, neighbours=neighbours
        )
        majority_count = max(counts)
        counts = (
            ClassCounts(majority_count, majority_count) if min(counts) > 1 else counts
        )
        return cls.arrange(
            oversampled_df, counts, "account_id", "base_id", "gap", deep=deep
        )


def choose_num_partitions(rows: int, deep: bool = False) -> int:
    """Return the partition count for this many rows. A ``deep`` forest uses fewer partitions."""
    default_partitions = max(_LEAST_PARTITIONS, math.ceil(rows / _PARTITION_ROWS))
    deep_partitions = max(
        _LEAST_DEEP_PARTITIONS, math.ceil(rows / _DEEP_PARTITION_ROWS)
    )
    return min(default_partitions, deep_partitions) if deep else default_partitions


def fit(settings: Settings, data: FitDataset, train_counts: ClassCounts) -> Classifier:
    """Fit one candidate. ``train_counts`` covers all training rows; ``data`` may be a subset."""
    train_df = data.rows.select(
        F.col("vector").alias("features"),
        F.col("fraudster").cast("double").alias("label", metadata=_BINARY_LABEL),
        weight_by_label(settings.class_weights(data.counts, train_counts)).alias(
            "weight"
        ),
    )
    model = settings.classifier().setWeightCol("weight").fit(train_df)
    if isinstance(model, RandomForestClassificationModel):
        # Clear the training summary: it references the session and would be serialized with every
        # scoring task, which fails once the session has used an Observation.
        model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return _configure_for_scoring(model)


def truncate_to_first_trees(model: Classifier, trees: int) -> Classifier:
    """Truncate a boosted model to its first ``trees``. Any model of that size is returned as is."""
    weights = model.treeWeights
    if trees == len(weights):
        return model
    # PySpark cannot build this model from trees, so call MLlib's public JVM constructor.
    gateway = SparkSession.active().sparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    all_trees = model._java_obj.trees()
    first_trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, trees)
    first_weights = gateway.new_array(gateway.jvm.double, trees)
    for index in range(trees):
        first_trees[index], first_weights[index] = all_trees[index], weights[index]
    java_model = ml.classification.GBTClassificationModel(
        model.uid, first_trees, first_weights
    )
    return _configure_for_scoring(GBTClassificationModel(java_model))


def with_scores(accounts: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Add each model's fraud probability as a column named after its key, without a shuffle."""
    scored_df = accounts.withColumn("_vector", _vector())
    for column, model in models.items():
        fraud_probability = vector_to_array(F.col("probability"))[1]
        scored_df = (
            model.transform(scored_df)
            .withColumn(column, fraud_probability)
            .drop("probability")
        )
    return scored_df.drop("_vector")


def _configure_for_scoring(model: Classifier) -> Classifier:
    return model.setFeaturesCol("_vector").setRawPredictionCol("").setPredictionCol("")


def _vector() -> Column:
    # Casting to float removes rounding noise from distributed sums that could change a tree split.
    return array_to_vector(F.col("features").cast("array<float>"))
