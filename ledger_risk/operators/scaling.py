"""Standardise features using statistics fitted on the train split only.

MLlib's scaler divides by the sample standard deviation and zeroes out features that are constant in
train. This one uses the population standard deviation and only centres constant features, so
changes in them remain visible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_risk.domain import TRAIN
from ledger_risk.operators.matrix import explode_features
from ledger_risk.runtime import create_literal_df
from ledger_risk.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FEATURE_NAMES,
    STRING,
    build_schema,
)

_STATISTICS_SCHEMA = build_schema(
    feature_name=STRING,
    accounts=BIGINT,
    mean_value=DOUBLE,
    scale_value=DOUBLE,
    is_constant=BOOLEAN,
)


class FeatureScale(NamedTuple):
    """Fitted statistics for one feature."""

    name: str
    accounts: int
    mean: float
    scale: float
    is_constant: bool


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of every feature, in matrix order. Empty if train had no rows."""

    features: tuple[FeatureScale, ...]

    def apply(self, matrix: DataFrame) -> DataFrame:
        """Standardise each entry of ``features`` as ``(value - mean) / scale``, without a shuffle."""
        if not self.features:
            return matrix.where("false")
        means = double_array_sql([feature.mean for feature in self.features])
        scales = double_array_sql([feature.scale for feature in self.features])
        scaled_sql = (
            f"transform(features, (value, i) -> (value - {means}[i]) / {scales}[i])"
        )
        snapped_sql = f"transform({scaled_sql}, value -> {snap_to_zero_sql('value')})"
        return matrix.withColumn("features", F.expr(snapped_sql))

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics, one row per feature."""
        return create_literal_df(spark, self.features, _STATISTICS_SCHEMA)


def fit_scaler(
    matrix: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES
) -> Scaler:
    """Fit each feature's mean and population stddev on all train rows, labelled or not."""
    statistics = (
        explode_features(matrix.where(f"split_name = '{TRAIN}'"))
        .groupBy("feature_index")
        .agg(
            F.count("*"),
            F.avg("value"),
            F.stddev_pop("value"),
            F.min("value"),
            F.max("value"),
        )
        .collect()
    )
    return Scaler(
        tuple(
            (
                FeatureScale(feature_names[index], account_count, min_value, 1.0, True)
                if min_value == max_value
                else FeatureScale(
                    feature_names[index], account_count, mean, stddev or 1.0, False
                )
            )
            for index, account_count, mean, stddev, min_value, max_value in sorted(
                statistics
            )
        )
    )


def snap_to_zero_sql(value_sql: str) -> str:
    """Build SQL that zeroes out the floating-point error left by subtracting the mean."""
    return f"IF(abs({value_sql}) <= 1e-9, 0D, {value_sql})"


def double_array_sql(values: Sequence[float]) -> str:
    """Format ``values`` as a Spark SQL array of doubles without losing precision."""
    return f"array({', '.join(f'{value!r}D' for value in values)})"
