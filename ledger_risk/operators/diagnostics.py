"""Feature matrix diagnostics: class separation, and drift across splits and months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import ACCOUNT_KEY, TRAIN
from ledger_risk.functions.values import to_sql_string_list
from ledger_risk.operators import evaluation
from ledger_risk.operators.labels import filter_splits
from ledger_risk.operators.matrix import feature_name, explode_features
from ledger_risk.operators.scaling import Scaler, double_array_sql, snap_to_zero_sql
from ledger_risk.schemas import FEATURE_NAMES

# Changes within this tolerance count as equal, so redundant features tie despite rounding error.
_CHANGE_TIE_TOLERANCE = 1e-6


def feature_separation(matrix: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each feature's class means and univariate ROC AUC on the train split."""
    labelled_df = matrix.join(filter_splits(labels, TRAIN), list(ACCOUNT_KEY))
    feature_scores_df = explode_features(labelled_df, "fraudster").toDF(
        "fraudster", "model_name", "score"
    )
    feature_indices_df = matrix.sparkSession.sql(
        f"SELECT explode(sequence(0, {len(FEATURE_NAMES) - 1})) AS model_name"
    )
    return (
        evaluation.threshold_counts(feature_scores_df)
        .unionByName(feature_indices_df, allowMissingColumns=True)
        .groupBy(F.col("model_name").alias("feature_index"))
        .agg(
            F.expr(
                "try_divide(sum(threshold * positives), sum(positives)) AS fraud_mean"
            ),
            F.expr(
                "try_divide(sum(threshold * negatives), sum(negatives)) AS other_mean"
            ),
            F.expr(evaluation.ROC_AUC),
        )
        .selectExpr(feature_name(), "fraud_mean", "other_mean", "roc_auc")
    )


def feature_drift(standardised_df: DataFrame) -> DataFrame:
    """Compute each standardised feature's mean, standard deviation and range per non-train split.

    On train, the mean is 0 and the standard deviation is 1.
    """
    return (
        explode_features(
            standardised_df.where(f"split_name != '{TRAIN}'"), "split_name"
        )
        .groupBy("split_name", "feature_index")
        .agg(
            F.expr("count(*) AS accounts"),
            F.expr(f"{snap_to_zero_sql('avg(value)')} AS mean_shift"),
            F.expr(f"{snap_to_zero_sql('stddev_pop(value)')} AS spread_ratio"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
        .selectExpr(
            "split_name", feature_name(), "* EXCEPT (split_name, feature_index)"
        )
    )


def behaviour_change(
    first_month_df: DataFrame, later_month_df: DataFrame, scaler: Scaler
) -> DataFrame:
    """Compare each account's features across two months, in train standard deviations.

    ``distance`` is the Euclidean norm of the change. ``top_feature`` has the largest absolute
    change, with ties broken by feature order, and ``top_change`` is its signed change. All three
    are null unless the account appears in both months, as reported by ``seen_in``.
    """
    scales_sql = double_array_sql(
        [f.scale for f in scaler.features] or [1.0] * len(FEATURE_NAMES)
    )
    scaled_changes_sql = (
        f"transform(later, (value, i) -> (value - first[i]) / {scales_sql}[i])"
    )
    is_top_sql = f"transform(changes, change -> abs(change) >= greatest - {_CHANGE_TIE_TOLERANCE})"
    txn_count_idx = FEATURE_NAMES.index("total_transactions")
    return (
        first_month_df.selectExpr("account_id", "features AS first")
        .join(
            later_month_df.selectExpr("account_id", "features AS later"),
            "account_id",
            "full",
        )
        .selectExpr(
            "*",
            "IF(first IS NULL, 'later', IF(later IS NULL, 'first', 'both')) AS seen_in",
            f"transform({scaled_changes_sql}, change -> {snap_to_zero_sql('change')}) AS changes",
        )
        .selectExpr(
            "*", "greatest(array_max(changes), -array_min(changes)) AS greatest"
        )
        .selectExpr("*", f"int(array_position({is_top_sql}, true)) - 1 AS top")
        .selectExpr(
            "account_id",
            "seen_in",
            f"bigint(first[{txn_count_idx}]) AS first_transactions",
            f"bigint(later[{txn_count_idx}]) AS later_transactions",
            "sqrt(aggregate(changes, 0D, (total, change) -> total + change * change)) AS distance",
            f"get(array({to_sql_string_list(FEATURE_NAMES)}), top) AS top_feature",
            "get(changes, top) AS top_change",
        )
    )
