"""Per-account behavioural features, computed with a single shuffle of the transactions.

After the shuffle, each account's rows are sorted by time, by amount and by counterparty. Window
functions mark day boundaries, median positions and first occurrences, which turns peaks, medians
and distinct counts into simple aggregates. Sorts spill to disk, so no account has to fit in memory.

Skewed accounts are materialized by one extra scan, filtered on their ids, and all further work on
them reads that copy. They are partitioned into time slices across many tasks, and the few features
that are not additive across slices are computed separately.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import (
    ACCOUNT_KEY,
    ACTIONS,
    COUNTERPARTY_TYPES,
    DAYS_PER_WEEK,
    SINGLE_TRANSACTION_GAP_HOURS,
    ROUND_UNIT,
    TIME_ORDER_COLUMNS,
)
from ledger_risk.functions.calendar import day_index
from ledger_risk.operators import profiles, summary
from ledger_risk.operators.profiles import Aggregates, aggregate_by_account
from ledger_risk.operators.slicing import SO_FAR, WHOLE_GROUP, SlicedGroups
from ledger_risk.operators.transactions import (
    IS_TRANSFER,
    clean_account_txns,
    is_recent,
    collect_split_stats,
    slice_skewed_accounts,
    time_features,
    with_lag_columns,
)
from ledger_risk.runtime import materialize
from ledger_risk.schemas import ENGINEERED_FEATURES


@dataclass(frozen=True)
class FeatureRules:
    """Configurable feature parameters. None of them changes the output schema."""

    round_unit: float = ROUND_UNIT
    recent_days: int = DAYS_PER_WEEK
    lone_gap_hours: float = SINGLE_TRANSACTION_GAP_HOURS


DEFAULT_RULES = FeatureRules()

_MARKER_AGGREGATES = {
    "unique_externals": "count_if(opens_counterparty)",
    "unique_transfer_recipients": f"count_if(opens_counterparty AND {IS_TRANSFER})",
    "max_daily_transactions": "max(place_in_day)",
    "avg_daily_transactions": "try_divide(count(txn_hour), count_if(opens_day))",
    "days_active": "count_if(opens_day)",
    # Rows with a null hour sort last, but set the ending balance only if all hours are null.
    "ending_balance": "max_by(new_balance, IF(txn_hour IS NULL, -1 / step_no, step_no))",
}


def account_features(
    txns: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    latest_days: Mapping[str, int] | None = None,
) -> DataFrame:
    """Compute the 49 features for every account. Undefined values default to 0.

    The recency window ends on each split's latest day. Pass ``latest_days`` when ``txns`` contains
    only a subset of a split's accounts.
    """
    return _compute_features(txns, rules, latest_days, {}).selectExpr(
        *ACCOUNT_KEY, *ENGINEERED_FEATURES
    )


def features_with_summary(
    txns: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    latest_days: Mapping[str, int] | None = None,
) -> DataFrame:
    """Compute the 49 features and 12 summary metrics in one pass. ``max_amount`` is shared."""
    peak_aggs = {"max_freq_h": "max(place_in_hour)", "max_freq_d": "max(place_in_day)"}
    return _compute_features(
        txns, rules, latest_days, {**summary.build_base_aggs(), **peak_aggs}
    )


def fill_missing(accounts: DataFrame) -> DataFrame:
    """Replace nulls and NaNs in numeric columns with 0."""
    return accounts.na.fill(0)


def attach_features(base_df: DataFrame, *feature_dfs: DataFrame) -> DataFrame:
    """Left join per-account features onto ``base_df``, filling missing numeric values with 0."""
    return fill_missing(
        reduce(
            lambda acc, df: acc.join(df, list(ACCOUNT_KEY), "left"),
            feature_dfs,
            base_df,
        )
    )


def _compute_features(
    txns: DataFrame,
    rules: FeatureRules,
    latest_days: Mapping[str, int] | None,
    extra_aggs: Aggregates,
) -> DataFrame:
    row_count = None
    if latest_days is None:
        row_count, latest_days = collect_split_stats(txns)
    aggregates = {
        **profiles.VOLUME_AGGS,
        **profiles.AMOUNT_AGGS,
        **profiles.build_count_and_ratio_aggs("txn_action", ACTIONS),
        **profiles.build_count_and_ratio_aggs(
            "external_type", COUNTERPARTY_TYPES, "count_external"
        ),
        **profiles.RATE_AGGS,
        **profiles.TIMING_AGGS,
        **profiles.BALANCE_AGGS,
        **profiles.VELOCITY_AGGS,
        **profiles.RECENCY_AGGS,
        **profiles.TRANSFER_AMOUNT_AGGS,
        **profiles.mean_gap(rules.lone_gap_hours),
        **_MARKER_AGGREGATES,
        **extra_aggs,
    }
    is_recent_col = is_recent(latest_days, rules.recent_days)

    def aggregate_features(accounts: SlicedGroups) -> DataFrame:
        enriched_df = time_features(_with_window_markers(accounts), rules.round_unit)
        return aggregate_by_account(
            enriched_df.withColumn("is_recent", is_recent_col), aggregates
        )

    regular_accounts, skewed_accounts = slice_skewed_accounts(
        clean_account_txns(txns), row_count
    ).apart(store=True)
    features_df = aggregate_features(regular_accounts)
    if skewed_accounts:
        # Dropping the non-additive columns also prunes their sorts from the query plan.
        non_additive_df = _aggregate_large_accounts(skewed_accounts.rows)
        additive_df = aggregate_features(skewed_accounts).drop(
            *set(non_additive_df.columns) - set(ACCOUNT_KEY)
        )
        features_df = features_df.union(
            attach_features(additive_df, non_additive_df).selectExpr(
                *features_df.columns
            )
        )
    return features_df.withColumns(
        {
            "cash_in_to_out_ratio": profiles.cash_in_to_out_ratio(),
            "transaction_density": profiles.transaction_density(),
        }
    )


def _with_window_markers(accounts: SlicedGroups) -> DataFrame:
    """Add marker columns from time, amount and counterparty windows that share one shuffle."""
    by_time = accounts.window(TIME_ORDER_COLUMNS)
    by_amount = accounts.window(["amount"])
    # Transfers sort first, so a counterparty's first row shows whether it received a transfer.
    by_counterparty = accounts.window(["external_id", f"NOT {IS_TRANSFER}"])

    def period_row_number_sql(is_period_start: str) -> str:
        first_step = (
            f"max(IF({is_period_start}, step_no, NULL)) OVER ({by_time} {SO_FAR})"
        )
        return f"IF(txn_hour IS NOT NULL, step_no - {first_step} + 1, NULL)"

    day = day_index(F.col("txn_hour"))
    previous_day = day_index(F.col("previous_hour"))
    return (
        with_lag_columns(accounts)
        .withColumn("opens_day", day.isNotNull() & ~day.eqNullSafe(previous_day))
        .selectExpr(
            "*",
            f"{period_row_number_sql('opens_day')} AS place_in_day",
            f"{period_row_number_sql('txn_hour IS DISTINCT FROM previous_hour')} AS place_in_hour",
        )
        .selectExpr(
            "*",
            f"bigint(row_number() OVER ({by_amount})) AS amount_rank",
            f"count(amount) OVER ({by_amount} {WHOLE_GROUP}) AS known_amounts",
            "external_id IS NOT NULL AND external_id IS DISTINCT FROM"
            f" lag(external_id) OVER ({by_counterparty}) AS opens_counterparty",
        )
    )


def _aggregate_large_accounts(txns: DataFrame) -> DataFrame:
    """Compute distinct counts, median and peaks for skewed accounts using map-side aggregation."""
    counterparties_df = txns.groupBy(*ACCOUNT_KEY, "external_id").agg(
        F.expr(f"bool_or({IS_TRANSFER}) AS is_recipient")
    )
    distinct_count_aggs = {
        "unique_externals": "count(external_id)",
        "unique_transfer_recipients": "count(IF(is_recipient, external_id, NULL))",
    }
    amount_counts_df = txns.groupBy(*ACCOUNT_KEY, "amount").agg(
        F.expr("count(amount) AS copies")
    )
    ranked_df = slice_skewed_accounts(materialize(amount_counts_df)).scan(
        ["amount"],
        running={"amount_rank": "copies"},
        totals={"known_amounts": "copies"},
    )
    return attach_features(
        aggregate_by_account(counterparties_df, distinct_count_aggs),
        aggregate_by_account(ranked_df, profiles.MEDIAN_AGGS),
        summary.roll_up_transactions(txns).selectExpr(
            *ACCOUNT_KEY,
            "max_freq_h",
            "max_freq_d",
            "max_freq_d AS max_daily_transactions",
        ),
    )
