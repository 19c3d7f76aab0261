"""The twelve standard summary metrics of an account, derived from its transactions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import ACCOUNT_KEY, OUTGOING_ACTIONS
from ledger_risk.functions.values import to_sql_string_list
from ledger_risk.operators.profiles import Aggregates, aggregate_by_account
from ledger_risk.operators.transactions import (
    IS_REFUSED,
    clean_account_txns,
    slice_skewed_accounts,
    with_day_index,
)

# A task holds aggregation state for every hour and day of its accounts, about 500 bytes per
# transaction. This far exceeds the shuffle bytes that Spark would use to size the partitions.
_PARTITION_ROWS = 250_000

# Maps each cash flow metric to its aggregate function and the actions it covers.
_FLOW_METRIC_SPECS = {
    "total_in": ("sum", ["CASH_IN"]),
    "total_out": ("sum", OUTGOING_ACTIONS),
    "max_in": ("max", ["CASH_IN"]),
    "max_cash_out": ("max", ["CASH_OUT"]),
    "max_debit": ("max", ["DEBIT"]),
    "max_payment": ("max", ["PAYMENT"]),
    "max_transfer": ("max", ["TRANSFER"]),
}


def build_flow_aggs(include_refused: bool = False) -> Aggregates:
    """Build aggregates for total and maximum amounts by action.

    Refused transactions are excluded by default because they moved no money.
    """
    predicate = "true" if include_refused else f"NOT {IS_REFUSED}"
    return {
        name: f"{agg_func}(IF({predicate} AND txn_action IN ({to_sql_string_list(actions)}), amount, NULL))"
        for name, (agg_func, actions) in _FLOW_METRIC_SPECS.items()
    }


def build_base_aggs(include_refused: bool = False) -> Aggregates:
    """Build the ten single-level aggregates: every metric except the two peak frequencies."""
    return {
        "num_transactions": "count(*)",
        "avg_amount": "avg(amount)",
        "max_amount": "max(amount)",
        **build_flow_aggs(include_refused),
    }


def build_merge_aggs() -> Aggregates:
    """Build aggregates that merge partial account summaries, which must include ``amount_count``.

    Peak frequencies are correct only if each partial summary counted complete hours and days.
    """
    weighted_mean_sql = "try_divide(sum(avg_amount * amount_count), sum(amount_count))"
    return {
        **{name: f"sum({name})" for name in ("num_transactions", "amount_count")},
        **{name: f"max({name})" for name in ("max_amount", "max_freq_h", "max_freq_d")},
        **{
            name: f"{agg_func}({name})"
            for name, (agg_func, _) in _FLOW_METRIC_SPECS.items()
        },
        "avg_amount": weighted_mean_sql,
    }


def account_summary(txns: DataFrame, include_refused: bool = False) -> DataFrame:
    """Compute volume, inflow, outflow, maximum amounts by action and peak frequencies per account.

    Non-skewed accounts are shuffled once into fixed-size partitions and rolled up within them.
    Skewed accounts are instead partially aggregated before each level's shuffle, so no single task
    receives all their rows.
    """
    cleaned_txns = clean_account_txns(txns)
    row_count = cleaned_txns.count()
    non_skewed, skewed = slice_skewed_accounts(cleaned_txns, row_count).apart()
    summary = roll_up_transactions(
        _repartition_by_account(non_skewed.rows, row_count), include_refused
    )
    return (
        summary.union(roll_up_transactions(skewed.rows, include_refused))
        if skewed
        else summary
    )


def roll_up_transactions(txns: DataFrame, include_refused: bool = False) -> DataFrame:
    """Aggregate cleaned transactions by hour, then by day, then by account."""
    hourly_aggs = {
        "txn_count": "count(*)",
        "amount_count": "count(amount)",
        "amount_sum": "sum(amount)",
        "max_amount": "max(amount)",
        **build_flow_aggs(include_refused),
    }
    flow_aggs = {
        name: f"{agg_func}({name})"
        for name, (agg_func, _) in _FLOW_METRIC_SPECS.items()
    }
    daily_aggs = {
        **{
            name: f"sum({name})" for name in ("txn_count", "amount_count", "amount_sum")
        },
        "max_amount": "max(max_amount)",
        **flow_aggs,
        "max_freq_h": "max(IF(txn_hour IS NOT NULL, txn_count, NULL))",
    }
    account_aggs = {
        "num_transactions": "sum(txn_count)",
        "avg_amount": "try_divide(sum(amount_sum), sum(amount_count))",
        "max_amount": "max(max_amount)",
        **flow_aggs,
        "max_freq_h": "max(max_freq_h)",
        "max_freq_d": "max(IF(day_index IS NOT NULL, txn_count, NULL))",
    }
    hourly_summary = _aggregate_by_account_period(txns, "txn_hour", hourly_aggs)
    daily_summary = _aggregate_by_account_period(
        with_day_index(hourly_summary), "day_index", daily_aggs
    )
    return aggregate_by_account(daily_summary, account_aggs)


def _repartition_by_account(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition by account, letting Spark coalesce partitions only if all rows fit one task."""
    if row_count <= _PARTITION_ROWS:
        return df.repartition(*ACCOUNT_KEY)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, math.ceil(row_count / _PARTITION_ROWS)), *ACCOUNT_KEY
    )


def _aggregate_by_account_period(
    df: DataFrame, period_column: str, aggregates: Aggregates
) -> DataFrame:
    return df.groupBy(*ACCOUNT_KEY, period_column).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
