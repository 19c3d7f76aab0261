"""Reconcile flags with the roster, the ordered list of accounts that a report must cover.

The final report has exactly the roster's rows, including duplicates, each with a flag of 0 or 1.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_risk.functions.values import normalize_flag
from ledger_risk.operators.ensemble import flag_accounts
from ledger_risk.operators.slicing import look_up, add_running_columns
from ledger_risk.runtime import materialize

log = logging.getLogger(__name__)


def get_latest_flags(
    saved_flags: DataFrame,
    keys: Sequence[str] = ("account_id",),
    order_by: str = "row_pos",
) -> DataFrame:
    """Return each account's latest flag, even if null, and its number of ``updates``.

    Corrections are appended to the flag file, so the latest record takes precedence. Supports
    streaming input.
    """
    return (
        saved_flags.where("account_id IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr(f"max_by(fraudster, {order_by}) AS fraudster"),
            F.expr("count(*) AS updates"),
        )
    )


def join_to_roster(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop the roster's own flag and left join the account columns onto each roster row."""
    return look_up(roster.drop("fraudster"), accounts, ["account_id"])


def fill_missing_flags(flags: DataFrame) -> DataFrame:
    """Fill null flags with 0 and mark them as ``defaulted``."""
    flag = F.col("fraudster")
    return flags.withColumns(
        {"fraudster": normalize_flag(flag), "defaulted": flag.isNull()}
    )


def reconcile(roster: DataFrame, saved_flags: DataFrame | None) -> DataFrame:
    """Assign each roster row its latest saved flag, or keep its own if ``saved_flags`` is None."""
    flags = (
        roster
        if saved_flags is None
        else join_to_roster(roster, get_latest_flags(saved_flags))
    )
    return fill_missing_flags(flags).select(
        "row_pos", "account_id", "fraudster", "defaulted"
    )


def reconcile_batches(
    rosters: DataFrame, predictions: DataFrame, predicted_batches: DataFrame
) -> DataFrame:
    """Reconcile multiple batches as in :func:`reconcile`; some may have no predictions."""
    join_keys = ("batch_id", "account_id")
    latest_flags = get_latest_flags(predictions, join_keys, "line_no").selectExpr(
        *join_keys, "fraudster AS predicted"
    )
    flags = (
        look_up(rosters, latest_flags, join_keys)
        .join(
            predicted_batches.selectExpr("batch_id", "true AS listed"),
            "batch_id",
            "left",
        )
        .selectExpr(
            "batch_id",
            "row_pos",
            "account_id",
            "listed IS NOT NULL AS has_predictions",
            "IF(listed, predicted, fraudster) AS fraudster",
        )
    )
    return fill_missing_flags(flags)


def flag_roster(roster: DataFrame, scores: DataFrame, threshold: float) -> DataFrame:
    """Flag roster rows by account ``score``. Unscored accounts default to 0 with a warning."""
    scored = join_to_roster(roster, scores.select("account_id", "score"))
    flags = materialize(
        flag_accounts(scored, threshold).selectExpr(
            *(name for name in roster.columns if name != "fraudster"),
            "score IS NOT NULL AS scored",
            "score",
            "threshold",
            "fraudster",
        )
    )
    unscored_count = flags.where("NOT scored").select("account_id").distinct().count()
    if unscored_count:
        log.warning(
            "%d roster accounts have no score and are not flagged.", unscored_count
        )
    return flags


def missing_accounts(roster: DataFrame, known_accounts: DataFrame) -> DataFrame:
    """Return roster accounts not in ``known_accounts``, with their row count and first position."""
    roster_accounts = roster.groupBy("account_id").agg(
        F.expr("count(*) AS roster_rows"), F.expr("min(row_pos) AS first_row_pos")
    )
    return roster_accounts.join(
        known_accounts.select("account_id").distinct(), "account_id", "anti"
    )


def preview_rows(flags: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows in roster order."""
    return flags.orderBy("row_pos").limit(num_rows)


def flag_summary(filled_flags: DataFrame) -> DataFrame:
    """Return the total, defaulted and flagged row counts and the percentage flagged.

    Expects the output of :func:`fill_missing_flags`.
    """
    return filled_flags.selectExpr(
        "count(*) AS total_rows",
        "count_if(defaulted) AS missing_flags",
        "count_if(fraudster = 1) AS flagged",
        "try_divide(100 * count_if(fraudster = 1), count(*)) AS flagged_pct",
    )


def find_flag_file_violations(roster: DataFrame, saved_flags: DataFrame) -> DataFrame:
    """Validate a flag file against the roster row by row and return the violations."""
    columns = ("row_pos", "account_id", "fraudster")
    expected = roster.selectExpr("true AS on_roster", *columns)
    combined = expected.union(saved_flags.selectExpr("false", *columns))
    row_pairs = (
        add_running_columns(combined, ["on_roster"], ["row_pos"], position="row_no")
        .groupBy("row_no")
        .agg(
            F.expr("bool_and(on_roster) AS is_missing"),
            F.expr("bool_and(NOT on_roster) AS is_extra"),
            F.expr("max(IF(on_roster, account_id, NULL)) AS roster_account_id"),
            F.expr("max(IF(on_roster, NULL, account_id)) AS saved_account_id"),
            F.expr("max(IF(on_roster, NULL, fraudster)) AS saved_flag"),
        )
    )
    violation_sql = """
        CASE WHEN is_missing THEN 'missing_row'
             WHEN is_extra THEN 'extra_row'
             WHEN (saved_account_id = roster_account_id) IS NOT TRUE THEN 'wrong_account'
             WHEN (saved_flag IN (0, 1)) IS NOT TRUE THEN 'bad_flag'
        END AS problem"""
    checked = row_pairs.selectExpr(
        "row_no", violation_sql, "roster_account_id", "saved_account_id"
    )
    return checked.where("problem IS NOT NULL")


def diff_flags(before: DataFrame, updates: DataFrame, after: DataFrame) -> DataFrame:
    """Return each account in a merged flag table with its old flag, new flag and merge outcome."""
    previous_flags = before.selectExpr(
        "account_id", "fraudster AS previous_flag", "true AS was_stored"
    )
    outcome_sql = """
        CASE WHEN was_stored IS NULL THEN 'inserted'
             WHEN in_run IS NULL THEN 'kept'
             WHEN previous_flag = fraudster THEN 'unchanged'
             ELSE 'updated'
        END AS outcome"""
    return (
        after.join(previous_flags, "account_id", "left")
        .join(updates.selectExpr("account_id", "true AS in_run"), "account_id", "left")
        .selectExpr(
            "account_id",
            "previous_flag",
            "coalesce(fraudster, 0) AS fraudster",
            outcome_sql,
        )
    )
