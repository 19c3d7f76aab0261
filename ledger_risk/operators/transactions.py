"""Row-level work on transactions: cleaning, derived columns, filters and each account's history."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import (
    ACCOUNT_KEY,
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    ROUND_UNIT,
    TIME_ORDER_COLUMNS,
)
from ledger_risk.functions import calendar
from ledger_risk.functions.values import (
    counterparty_type,
    is_round_amount,
    nan_to_null,
    sql_text,
)
from ledger_risk.operators.slicing import SlicedGroups, slice_skewed_groups

log = logging.getLogger(__name__)

IS_TRANSFER = "txn_action = 'TRANSFER'"
IS_REFUSED = "(unauthorized_overdraft <=> 1)"

_MONEY_COLUMNS = ("amount", "old_balance", "new_balance")


def with_overdraft_flag(txns: DataFrame) -> DataFrame:
    """Supply the optional overdraft column as unknown, with a warning, if the input lacks it."""
    if "unauthorized_overdraft" in txns.columns:
        return txns
    log.warning(
        "The transactions have no unauthorized_overdraft column; overdraft rates are 0."
    )
    return txns.selectExpr("*", "int(NULL) AS unauthorized_overdraft")


def replace_nan_with_null(txns: DataFrame) -> DataFrame:
    """Turn NaN amounts and balances into nulls, which aggregates skip."""
    return txns.withColumns({name: nan_to_null(F.col(name)) for name in _MONEY_COLUMNS})


def clean_account_txns(txns: DataFrame) -> DataFrame:
    """The cleaned transactions that belong to an account. Repeated and refused ones stay."""
    return replace_nan_with_null(with_overdraft_flag(txns)).where(
        "account_id IS NOT NULL"
    )


def slice_skewed_accounts(
    rows: DataFrame, row_count: int | None = None
) -> SlicedGroups:
    """Find the accounts with too many rows for one task."""
    # The id leads because sorts compare a prefix of their first key before anything else.
    return slice_skewed_groups(rows, ACCOUNT_KEY[::-1], row_count)


def with_day_index(txns: DataFrame) -> DataFrame:
    """Add ``day_index``, the day of the month counted from 0."""
    return txns.withColumn("day_index", calendar.day_index(F.col("txn_hour")))


def time_features(txns: DataFrame, round_unit: float = ROUND_UNIT) -> DataFrame:
    """Add each row's day, clock hour, period, weekend flag, counterparty type and roundness."""
    hour = F.col("txn_hour")
    return txns.withColumns(
        {
            "day_index": calendar.day_index(hour),
            "hour_of_day": calendar.hour_of_day(hour),
            "time_period": calendar.time_period(hour),
            "is_weekend": calendar.is_weekend(hour),
            "external_type": counterparty_type(F.col("external_id")),
            "is_round_amount": is_round_amount(F.col("amount"), round_unit),
        }
    )


def filter_action(txns: DataFrame, action: str) -> DataFrame:
    """The transactions of exactly one kind."""
    return txns.where(f"txn_action = {sql_text(action)}")


def collect_split_stats(txns: DataFrame) -> tuple[int, dict[str, int]]:
    """The number of rows, and the latest day of each split that has a known hour."""
    latest_day = calendar.day_index(F.max("txn_hour"))
    splits = txns.groupBy("split_name").agg(F.count("*"), latest_day).collect()
    latest_days = {split: day for split, _, day in splits if day is not None}
    return sum(count for _, count, _ in splits), latest_days


def is_recent(latest_days: Mapping[str, int], days: int = DAYS_PER_WEEK) -> Column:
    """Whether a row lies in the last ``days`` of its split. A file scan can apply this test."""
    tests = [
        f"split_name = {sql_text(split)} AND txn_hour >= {(day - days + 1) * HOURS_PER_DAY}"
        for split, day in sorted(latest_days.items())
    ]
    return F.expr(" OR ".join(tests) or "false")


def filter_recent(txns: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """The transactions of each split's last ``days``, counted back from its latest day."""
    _, latest_days = collect_split_stats(txns)
    return txns.where(is_recent(latest_days, days))


def with_lag_columns(accounts: SlicedGroups) -> DataFrame:
    """Add each row's place in its account's history, and the hour and balance before it."""
    return accounts.scan(
        TIME_ORDER_COLUMNS,
        position="step_no",
        previous={"previous_hour": "txn_hour", "previous_balance": "new_balance"},
    )


def account_timeline(txns: DataFrame) -> DataFrame:
    """Number each account's transactions in time order, with the changes since the one before."""
    return with_lag_columns(slice_skewed_accounts(clean_account_txns(txns))).selectExpr(
        "txn_seq",
        *ACCOUNT_KEY,
        "txn_hour",
        "step_no",
        "txn_hour - previous_hour AS gap_hours",
        "new_balance - previous_balance AS balance_change",
    )
