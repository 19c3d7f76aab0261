"""Account profiles: groups of related features, each with one row per account.

Use these when only a few features are needed. Features are defined as named aggregates so that
``operators.features`` can compute all of them in one pass. Undefined values default to 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import (
    ACCOUNT_KEY,
    ACTIONS,
    COUNTERPARTY_TYPES,
    DAYS_PER_WEEK,
    SINGLE_TRANSACTION_GAP_HOURS,
    ZERO_WITHDRAWALS_DENOMINATOR,
    ROUND_UNIT,
    TIME_PERIODS,
)
from ledger_risk.functions.values import safe_divide, sql_text
from ledger_risk.operators.transactions import (
    IS_TRANSFER,
    clean_account_txns,
    is_recent,
    collect_split_stats,
    slice_skewed_accounts,
    time_features,
    with_day_index,
    with_lag_columns,
)

Aggregates = Mapping[str, str]

VOLUME_AGGS = {"total_transactions": "count(*)"}

# Requires each amount's rank within its account (or the highest rank among its duplicates) and the
# non-null amount count. Ranks come from a sort, which can spill to disk, so the exact median does
# not buffer values in memory.
MEDIAN_AGGS = {"median_transaction_amount": """
        (min(IF(2 * amount_rank >= known_amounts, amount, NULL))
         + min(IF(2 * amount_rank > known_amounts, amount, NULL))) / 2"""}

AMOUNT_AGGS = {
    "avg_transaction_amount": "avg(amount)",
    **MEDIAN_AGGS,
    "std_transaction_amount": "stddev_samp(amount)",
    "max_amount": "max(amount)",
    "min_amount": "min(amount)",
}

RATE_AGGS = {
    "overdraft_rate": "avg(unauthorized_overdraft)",
    "round_amount_rate": "sum(is_round_amount) / count(*)",
}

BALANCE_AGGS = {
    "avg_old_balance": "avg(old_balance)",
    "avg_new_balance": "avg(new_balance)",
    "balance_volatility": "stddev_samp(new_balance)",
}

VELOCITY_AGGS = {
    "balance_velocity": (
        "IF(count(new_balance) = count(*), avg(abs(new_balance - previous_balance)), 0)"
    )
}

RECENCY_AGGS = {
    "last_week_transactions": "count_if(is_recent)",
    "last_week_transaction_ratio": "count_if(is_recent) / count(*)",
}

TRANSFER_AMOUNT_AGGS = {"avg_transfer_amount": f"avg(IF({IS_TRANSFER}, amount, NULL))"}


def build_count_and_ratio_aggs(
    column: str, values: Sequence[str], prefix: str = "count"
) -> Aggregates:
    """Build aggregates for each value's row count and its ratio to the account's total rows.

    Values are passed explicitly rather than inferred so that every split has the same schema.
    """
    counts = {
        f"{prefix}_{value.lower()}": f"count_if({column} = {sql_text(value)})"
        for value in values
    }
    return counts | {
        f"ratio_{name}": f"{count} / count(*)" for name, count in counts.items()
    }


TIMING_AGGS = {
    **build_count_and_ratio_aggs("time_period", list(TIME_PERIODS)),
    "weekend_transaction_rate": "sum(is_weekend) / count(*)",
}


def mean_gap(single_txn_gap_hours: float) -> Aggregates:
    """Build the mean gap aggregate. Gaps sum to the total time span, so no sort is needed."""
    return {"avg_time_between_transactions": f"""
            CASE WHEN count(*) = 1 THEN double({single_txn_gap_hours})
                 WHEN count(txn_hour) = count(*)
                 THEN (max(txn_hour) - min(txn_hour)) / (count(*) - 1) END"""}


def cash_in_to_out_ratio() -> Column:
    """Return the ratio of deposit count to withdrawal count. Requires both count columns."""
    return safe_divide(
        F.col("count_cash_in"), F.col("count_cash_out"), ZERO_WITHDRAWALS_DENOMINATOR
    )


def transaction_density() -> Column:
    """Return the number of transactions per active day. Requires both count columns."""
    return safe_divide(F.col("total_transactions"), F.col("days_active"), 1)


def aggregate_by_account(df: DataFrame, aggregates: Aggregates) -> DataFrame:
    """Compute the given aggregates per account, replacing null results with 0."""
    return df.groupBy(*ACCOUNT_KEY).agg(
        *(F.expr(f"coalesce({sql}, 0) AS `{name}`") for name, sql in aggregates.items())
    )


def amount_profile(txns: DataFrame) -> DataFrame:
    """Compute each account's row count and amount mean, exact median, sample stddev, min and max."""
    ranked = slice_skewed_accounts(clean_account_txns(txns)).scan(
        ["amount", "txn_seq"],
        position="amount_rank",
        totals={"known_amounts": "int(amount IS NOT NULL)"},
    )
    return aggregate_by_account(ranked, VOLUME_AGGS | AMOUNT_AGGS)


def action_counts(txns: DataFrame, actions: Sequence[str] = ACTIONS) -> DataFrame:
    """Compute counts and ratios for the given actions. Other actions count only in the total."""
    return aggregate_by_account(
        clean_account_txns(txns),
        VOLUME_AGGS | build_count_and_ratio_aggs("txn_action", actions),
    )


def action_mix(txns: DataFrame) -> DataFrame:
    """Compute counts and ratios for the five actions, plus the deposit-to-withdrawal ratio."""
    return action_counts(txns).withColumn(
        "cash_in_to_out_ratio", cash_in_to_out_ratio()
    )


def counterparty_mix(
    txns: DataFrame, types: Sequence[str] = COUNTERPARTY_TYPES
) -> DataFrame:
    """Compute the exact distinct counterparty count, and counts and ratios by counterparty type."""
    return aggregate_by_account(
        time_features(clean_account_txns(txns)),
        {
            "unique_externals": "count(DISTINCT external_id)",
            **build_count_and_ratio_aggs("external_type", types, "count_external"),
        },
    )


def overdraft_and_round_rates(
    txns: DataFrame, round_unit: float = ROUND_UNIT
) -> DataFrame:
    """Compute each account's rate of insufficient-funds refusals and rate of round amounts."""
    return aggregate_by_account(
        time_features(clean_account_txns(txns), round_unit), RATE_AGGS
    )


def time_of_day_profile(txns: DataFrame) -> DataFrame:
    """Compute counts and ratios by time of day, plus the weekend transaction rate."""
    return aggregate_by_account(time_features(clean_account_txns(txns)), TIMING_AGGS)


def transfer_profile(txns: DataFrame) -> DataFrame:
    """Compute the exact distinct count of transfer recipients and the mean transfer amount."""
    recipient_count_sql = f"count(DISTINCT IF({IS_TRANSFER}, external_id, NULL))"
    return aggregate_by_account(
        clean_account_txns(txns),
        {"unique_transfer_recipients": recipient_count_sql, **TRANSFER_AMOUNT_AGGS},
    )


def recent_activity(txns: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Compute each account's count and ratio of transactions in the last ``days`` days.

    The window ends on the latest day of the split, not of the account.
    """
    _, latest_days = collect_split_stats(txns)
    df = clean_account_txns(txns).withColumn("is_recent", is_recent(latest_days, days))
    return aggregate_by_account(df, RECENCY_AGGS)


def daily_counts(txns: DataFrame) -> DataFrame:
    """Count transactions per account and active day."""
    dated_txns = with_day_index(
        txns.where("account_id IS NOT NULL AND txn_hour IS NOT NULL")
    )
    return dated_txns.groupBy(*ACCOUNT_KEY, "day_index").agg(
        F.expr("count(*) AS txn_count")
    )


def trailing_weeks(txns: DataFrame) -> DataFrame:
    """Compute rolling seven-day transaction and round-amount counts per account and ``end_day``."""
    dated_txns = time_features(
        txns.where("account_id IS NOT NULL AND txn_hour IS NOT NULL")
    )
    end_days = f"sequence(day_index, day_index + {DAYS_PER_WEEK - 1})"
    return (
        dated_txns.groupBy(*ACCOUNT_KEY, "day_index")
        .agg(
            F.expr("count(*) AS txn_count"),
            F.expr("sum(is_round_amount) AS round_count"),
        )
        # Repartition before the explode so each daily row is shuffled once instead of seven times.
        .repartition(*ACCOUNT_KEY)
        .selectExpr("*", f"explode({end_days}) AS end_day")
        .groupBy(*ACCOUNT_KEY, "end_day")
        .agg(
            F.expr("sum(txn_count) AS txn_count"),
            F.expr("sum(round_count) AS round_count"),
        )
    )


def daily_velocity(txns: DataFrame) -> DataFrame:
    """Compute each account's max and mean daily count, active days and transaction density.

    Rows with a null hour count only toward the density.
    """
    daily_totals = (
        with_day_index(clean_account_txns(txns))
        .groupBy(*ACCOUNT_KEY, "day_index")
        .agg(F.expr("count(*) AS txn_count"))
    )
    daily_count_sql = "IF(day_index IS NOT NULL, txn_count, NULL)"
    velocity = aggregate_by_account(
        daily_totals,
        {
            "total_transactions": "sum(txn_count)",
            "max_daily_transactions": f"max({daily_count_sql})",
            "avg_daily_transactions": f"avg({daily_count_sql})",
            "days_active": "count(day_index)",
        },
    )
    with_density = velocity.withColumn("transaction_density", transaction_density())
    return with_density.drop("total_transactions")


def mean_gap_hours(
    txns: DataFrame, single_txn_gap_hours: float = SINGLE_TRANSACTION_GAP_HOURS
) -> DataFrame:
    """Compute the mean hours between each account's consecutive transactions.

    Accounts with one transaction get ``single_txn_gap_hours``; others get 0 if any hour is null.
    """
    return aggregate_by_account(
        clean_account_txns(txns), mean_gap(single_txn_gap_hours)
    )


def balance_profile(txns: DataFrame) -> DataFrame:
    """Compute the mean old and new balance and the sample stddev of the new balance per account."""
    return aggregate_by_account(clean_account_txns(txns), BALANCE_AGGS)


def balance_velocity(txns: DataFrame) -> DataFrame:
    """Compute the mean absolute change between consecutive balances, or 0 if any is null."""
    return aggregate_by_account(
        with_lag_columns(slice_skewed_accounts(clean_account_txns(txns))), VELOCITY_AGGS
    )


def ending_balance(
    txns: DataFrame, ties: Literal["last", "first"] = "last"
) -> DataFrame:
    """Return each account's row count and closing balance. Supports streaming input.

    The closing balance comes from the row with the latest non-null hour. ``ties`` selects the last
    or first row of that hour in arrival order (``txn_seq``).
    """
    tiebreaker = {"last": "txn_seq", "first": "~txn_seq"}[ties]
    closing_row_sql = (
        f"max(struct(txn_hour, {tiebreaker} AS tie, txn_seq, new_balance)) AS closing"
    )
    return (
        clean_account_txns(txns)
        .groupBy(*ACCOUNT_KEY[::-1])
        .agg(F.expr("count(*) AS txn_count"), F.expr(closing_row_sql))
        .selectExpr(
            *ACCOUNT_KEY,
            "txn_count",
            "closing.txn_hour AS last_hour",
            "closing.txn_seq AS last_txn_seq",
            "coalesce(closing.new_balance, 0) AS ending_balance",
        )
    )


def approx_amount_median(txns: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate median amounts with mergeable sketches (relative rank error <= ``1 / accuracy``)."""
    return aggregate_by_account(
        clean_account_txns(txns),
        {
            "amount_count": "count(amount)",
            "median_amount": f"percentile_approx(amount, 0.5, {accuracy})",
        },
    )


def approx_unique_counterparties(txns: DataFrame, log2_entries: int = 13) -> DataFrame:
    """Estimate distinct counterparty and transfer recipient counts with mergeable theta sketches.

    Counts up to ``2 ** log2_entries`` are exact; larger ones have about 1% error. A sketch retains
    the smallest hashes, so estimates are unaffected by row order or duplicates.
    """

    def approx_distinct_sql(condition: str) -> str:
        # Hash the ID first: sketches ignore the empty string, which is a valid counterparty.
        id_hash_sql = (
            f"IF(external_id IS NOT NULL AND {condition}, xxhash64(external_id), NULL)"
        )
        return f"theta_sketch_estimate(theta_sketch_agg({id_hash_sql}, {log2_entries}))"

    return aggregate_by_account(
        clean_account_txns(txns),
        {
            **VOLUME_AGGS,
            "unique_externals": approx_distinct_sql("true"),
            "unique_transfer_recipients": approx_distinct_sql(IS_TRANSFER),
        },
    )
