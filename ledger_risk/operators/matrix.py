"""The model input: one ``features`` array per account, ordered as ``schemas.FEATURE_NAMES``."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledger_risk.domain import ACCOUNT_KEY
from ledger_risk.functions.values import to_sql_string_list
from ledger_risk.operators.features import (
    DEFAULT_RULES,
    FeatureRules,
    account_features,
    features_with_summary,
    fill_missing,
)
from ledger_risk.schemas import (
    ENGINEERED_FEATURES,
    FEATURE_NAMES,
    OVERLAP_SUFFIX,
    SUMMARY_METRICS,
)

log = logging.getLogger(__name__)


def feature_matrix(
    txns: DataFrame,
    summaries: DataFrame | None = None,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the feature matrix: 12 summary metrics followed by 49 engineered features.

    If ``summaries`` is provided, it is used as is. Otherwise the metrics are derived from ``txns``.
    """
    if summaries is None:
        return pack_derived_features(features_with_summary(txns, rules))
    return pack_features(
        merge_summary(summaries, account_features(txns, rules)), FEATURE_NAMES
    )


def merge_summary(summaries: DataFrame, features: DataFrame) -> DataFrame:
    """Full outer join summaries and features, filling the missing side with zeros."""
    return fill_missing(
        summaries.join(
            suffix_overlapping_columns(summaries, features), list(ACCOUNT_KEY), "full"
        )
    )


def suffix_overlapping_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Suffix non-key columns of ``right`` that are also in ``left``, ignoring case like Spark."""
    left_columns = {name.lower() for name in left.columns} - set(ACCOUNT_KEY)
    overlapping = [name for name in right.columns if name.lower() in left_columns]
    if overlapping:
        log.info(
            "Columns found in both the summaries and the features: %s",
            ", ".join(overlapping),
        )
    return right.withColumnsRenamed(
        {name: name + OVERLAP_SUFFIX for name in overlapping}
    )


def pack_features(accounts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assemble the named columns into a ``features`` array."""
    feature_exprs = ", ".join(f"double({name})" for name in names)
    return accounts.selectExpr(*ACCOUNT_KEY, f"array({feature_exprs}) AS features")


def pack_derived_features(accounts: DataFrame) -> DataFrame:
    """Convert the result of ``features_with_summary`` into the model input."""
    return pack_features(accounts, SUMMARY_METRICS + ENGINEERED_FEATURES)


def unpack_features(
    matrix: DataFrame, names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Expand the ``features`` array into named columns."""
    feature_exprs = (f"features[{index}] AS {name}" for index, name in enumerate(names))
    return matrix.selectExpr("* EXCEPT (features)", *feature_exprs)


def explode_features(matrix: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per account and feature: ``keep_columns``, ``feature_index`` and ``value``."""
    return matrix.selectExpr(
        *keep_columns, "posexplode(features) AS (feature_index, value)"
    )


def feature_name(names: Sequence[str] = FEATURE_NAMES) -> str:
    """Return SQL that maps ``feature_index`` from :func:`explode_features` to ``feature_name``."""
    return f"array({to_sql_string_list(names)})[feature_index] AS feature_name"
