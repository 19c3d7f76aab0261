"""Jobs that compute account features from transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.domain import ACCOUNT_KEY, DAYS_PER_MONTH, HOURS_PER_DAY
from ledger_risk.operators import features, matrix, profiles, summary, transactions
from ledger_risk.operators.labels import filter_splits
from ledger_risk.schemas import ENGINEERED_FEATURES
from ledger_risk.sources.outputs import resolve_job_location
from ledger_risk.sources.tables import FIRST_MONTH, TRANSACTIONS, MonthlyTables
from ledger_risk.sources.versions import VersionStore
from ledger_risk.streaming.feature_store import FeatureStore

_FIRST_HOUR_OF_LAST_DAY = (DAYS_PER_MONTH - 1) * HOURS_PER_DAY


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each transaction's time features, counterparty type and round-amount flag."""
    return transactions.time_features(TRANSACTIONS.read(spark, data_dir)).select(
        "txn_seq",
        *ACCOUNT_KEY,
        "day_index",
        "hour_of_day",
        "time_period",
        "is_weekend",
        "external_type",
        "is_round_amount",
    )


def recent_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers from each split's last seven days for investigators to review."""
    recent_txns = transactions.filter_recent(TRANSACTIONS.read(spark, data_dir))
    transfers = transactions.filter_action(
        transactions.clean_account_txns(recent_txns), "TRANSFER"
    )
    return transfers.select(
        "txn_seq", *ACCOUNT_KEY, "txn_hour", "external_id", "amount"
    )


def account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each account's transactions by time, with the gap and balance change per step."""
    return transactions.account_timeline(TRANSACTIONS.read(spark, data_dir))


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, exact median, stddev, min and max of each account's amounts."""
    return profiles.amount_profile(TRANSACTIONS.read(spark, data_dir))


def action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's counts and ratios by action, and its cash-in to cash-out ratio."""
    return profiles.action_mix(TRANSACTIONS.read(spark, data_dir))


def counterparty_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's distinct counterparties and its transactions by counterparty type."""
    return profiles.counterparty_mix(TRANSACTIONS.read(spark, data_dir))


def overdraft_and_round_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's unauthorized overdraft rate and round-amount rate."""
    return profiles.overdraft_and_round_rates(TRANSACTIONS.read(spark, data_dir))


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's activity by time of day and its weekend transaction rate."""
    return profiles.time_of_day_profile(TRANSACTIONS.read(spark, data_dir))


def transfer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distinct transfer recipient count and mean transfer amount."""
    return profiles.transfer_profile(TRANSACTIONS.read(spark, data_dir))


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each account's transactions in its split's last week."""
    return profiles.recent_activity(TRANSACTIONS.read(spark, data_dir))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per account and active day."""
    return profiles.daily_counts(TRANSACTIONS.read(spark, data_dir))


def daily_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's max and mean daily transaction counts, active days and density."""
    return profiles.daily_velocity(TRANSACTIONS.read(spark, data_dir))


def mean_gap_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean hours between each account's consecutive transactions."""
    return profiles.mean_gap_hours(TRANSACTIONS.read(spark, data_dir))


def balance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and volatility of each account's balance."""
    return profiles.balance_profile(TRANSACTIONS.read(spark, data_dir))


def balance_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's mean absolute balance change between consecutive transactions."""
    return profiles.balance_velocity(TRANSACTIONS.read(spark, data_dir))


def ending_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's closing balance and the transaction that produced it."""
    return profiles.ending_balance(TRANSACTIONS.read(spark, data_dir)).drop("txn_count")


def approx_amount_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's median amount in bounded memory."""
    return profiles.approx_amount_median(TRANSACTIONS.read(spark, data_dir))


def approx_unique_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's distinct counterparty and recipient counts in bounded memory."""
    return profiles.approx_unique_counterparties(TRANSACTIONS.read(spark, data_dir))


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each account's twelve summary metrics from its transactions."""
    return summary.account_summary(TRANSACTIONS.read(spark, data_dir))


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 49 behavioural features for each account."""
    return features.account_features(TRANSACTIONS.read(spark, data_dir))


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    splits: Sequence[str] = (),
    month: MonthlyTables = FIRST_MONTH,
) -> DataFrame:
    """Build the 61-feature model input: the supplied summaries, then the engineered features.

    Pass ``splits`` to read only those splits. A filter on the result cannot be pushed down through
    the outer join.
    """
    inputs = [
        table.read(spark, data_dir) for table in (month.transactions, month.summaries)
    ]
    return matrix.feature_matrix(
        *(filter_splits(df, *splits) if splits else df for df in inputs)
    )


def feature_matrix_from_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 61-feature model input from transactions when no summaries are supplied."""
    return matrix.feature_matrix(TRANSACTIONS.read(spark, data_dir))


def refresh_account_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff_hour: int = _FIRST_HOUR_OF_LAST_DAY,
) -> DataFrame:
    """Store features for transactions before ``cutoff_hour``, then incrementally merge the rest."""
    txns = TRANSACTIONS.read(spark, data_dir)
    store = FeatureStore(
        VersionStore(spark, resolve_job_location(spark, output, "feature_store"))
    )
    store.merge(txns.where(f"txn_hour < {cutoff_hour}"), "first")
    store.merge(txns.where(f"txn_hour >= {cutoff_hour} OR txn_hour IS NULL"), "second")
    seen_in_expr = (
        "IF(first_delivery = last_delivery, first_delivery, 'both') AS seen_in"
    )
    return store.table.read().selectExpr(
        *ACCOUNT_KEY, seen_in_expr, *ENGINEERED_FEATURES
    )
