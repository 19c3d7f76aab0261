"""Data quality checks to run on the inputs before training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import (
    ACCOUNT_KEY,
    ACTIONS,
    COUNTERPARTY_TYPES,
    DAYS_PER_MONTH,
    EXPECTED_COUNTERPARTY,
    HOURS_PER_DAY,
    MONEY_TOLERANCE,
    OUTGOING_ACTIONS,
    TEST,
)
from ledger_risk.functions.values import counterparty_type, to_sql_string_list
from ledger_risk.operators.profiles import aggregate_by_account
from ledger_risk.operators.slicing import look_up
from ledger_risk.operators.transactions import (
    IS_REFUSED,
    clean_account_txns,
    filter_action,
    slice_skewed_accounts,
    with_lag_columns,
    with_overdraft_flag,
)
from ledger_risk.runtime import spool
from ledger_risk.schemas import SUMMARY_METRICS


def transaction_quality(txns: DataFrame) -> DataFrame:
    """Count duplicate rows and rows with missing or invalid values in each split."""
    expected_type_cases = " ".join(
        f"WHEN '{a}' THEN '{t}'" for a, t in EXPECTED_COUNTERPARTY.items()
    )
    validation_rules = {
        "no_account": "account_id IS NOT NULL",
        "bad_hour": f"txn_hour >= 0 AND txn_hour < {DAYS_PER_MONTH * HOURS_PER_DAY}",
        "bad_action": f"txn_action IN ({to_sql_string_list(ACTIONS)})",
        "bad_external": "expected_type IS NULL OR startswith(external_id, expected_type)",
        "bad_amount": "nanvl(amount, NULL) >= 0",
        "no_balance": "nanvl(old_balance + new_balance, NULL) IS NOT NULL",
        "no_overdraft_flag": "unauthorized_overdraft IS NOT NULL",
    }
    records_df = with_overdraft_flag(txns).drop("txn_seq")
    return (
        records_df.groupBy(*records_df.columns)
        .agg(F.expr("count(*) AS copies"))
        .selectExpr("*", f"CASE txn_action {expected_type_cases} END AS expected_type")
        .groupBy("split_name")
        .agg(
            F.expr("sum(copies) AS txn_count"),
            *(
                F.expr(f"sum(IF({rule}, 0, copies)) AS {name}")
                for name, rule in validation_rules.items()
            ),
            F.expr("sum(copies - 1) AS repeated_rows"),
        )
    )


def vocabulary_audit(txns: DataFrame) -> DataFrame:
    """Count each action and counterparty type per split, with zeros where a value is absent.

    The feature schema is fixed, so unknown categories only surface in this audit.
    """
    splits = [row.split_name for row in txns.select("split_name").distinct().collect()]
    field_cols = ("field_name", "field_value")
    usage_df = (
        txns.withColumn("external_type", counterparty_type(F.col("external_id")))
        .unpivot(list(ACCOUNT_KEY), ["txn_action", "external_type"], *field_cols)
        .where("field_value IS NOT NULL")
        .groupBy("split_name", *field_cols)
        .agg(
            F.expr(
                "struct(count(*) AS txns, count(DISTINCT account_id) AS accounts) AS usage"
            )
        )
        .groupBy(*field_cols)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(split_name, usage))) AS by_split"
            )
        )
    )
    is_known_sql = f"""
        IF(field_name = 'txn_action',
           field_value IN ({to_sql_string_list(ACTIONS)}),
           field_value IN ({to_sql_string_list(COUNTERPARTY_TYPES)})) AS is_known"""
    explode_splits_sql = f"explode(cast(array({to_sql_string_list(splits)}) AS array<string>)) AS split_name"
    return usage_df.selectExpr("*", explode_splits_sql).selectExpr(
        "split_name",
        *field_cols,
        "coalesce(by_split[split_name].txns, 0) AS txn_count",
        "coalesce(by_split[split_name].accounts, 0) AS accounts",
        is_known_sql,
    )


def input_coverage(
    txns: DataFrame, summaries: DataFrame, labels: DataFrame, roster: DataFrame
) -> DataFrame:
    """Count accounts per split, grouped by which of the four inputs they appear in."""
    inputs = {
        "has_txns": txns,
        "has_summary": summaries,
        "has_label": labels,
        "on_roster": roster.withColumn("split_name", F.lit(TEST)),
    }
    account_sources_df = reduce(
        DataFrame.union,
        (
            df.selectExpr(*ACCOUNT_KEY, f"{i} AS input")
            for i, df in enumerate(inputs.values())
        ),
    )
    return (
        account_sources_df.where("account_id IS NOT NULL")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *(
                F.expr(f"bool_or(input = {i}) AS {name}")
                for i, name in enumerate(inputs)
            ),
            F.expr("count_if(input = 0) AS txn_count"),
        )
        .groupBy("split_name", *inputs)
        .agg(F.expr("count(*) AS accounts"), F.expr("sum(txn_count) AS txn_count"))
    )


def summary_reconciliation(supplied_df: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Report absolute differences between supplied and derived summaries by split and metric."""
    diffs_sql = ", ".join(
        f"'{name}', abs(nanvl(double(supplied.{name}), NULL) - derived.{name})"
        for name in SUMMARY_METRICS
    )
    return (
        supplied_df.alias("supplied")
        .join(derived_df.alias("derived"), list(ACCOUNT_KEY))
        .selectExpr(
            "split_name", f"stack({len(SUMMARY_METRICS)}, {diffs_sql}) AS (metric, gap)"
        )
        .groupBy("split_name", "metric")
        .agg(
            F.expr("count(gap) AS compared"),
            F.expr(f"count_if(gap > {MONEY_TOLERANCE}D) AS differing"),
            F.expr("avg(gap) AS mean_gap"),
            F.expr("max(gap) AS max_gap"),
        )
    )


def balance_audit(txns: DataFrame) -> DataFrame:
    """Count rows per account whose balances are inconsistent with the amount or previous row."""
    expected_balance = f"""
        CASE WHEN {IS_REFUSED} THEN old_balance
             WHEN txn_action = 'CASH_IN' THEN old_balance + amount
             WHEN txn_action IN ({to_sql_string_list(OUTGOING_ACTIONS)}) THEN old_balance - amount END"""
    return aggregate_by_account(
        with_lag_columns(slice_skewed_accounts(clean_account_txns(txns))),
        {
            "txn_count": "count(*)",
            "wrong_sums": f"count_if(abs(new_balance - {expected_balance}) > {MONEY_TOLERANCE}D)",
            "chain_breaks": f"count_if(abs(old_balance - previous_balance) > {MONEY_TOLERANCE}D)",
        },
    )


def split_leakage(txns: DataFrame) -> DataFrame:
    """Aggregate transfers by sender and recipient split. Cross-split transfers indicate leakage."""
    transfer_pairs_df = (
        filter_action(txns, "TRANSFER")
        .where("account_id IS NOT NULL AND external_id IS NOT NULL")
        .groupBy(F.col("split_name").alias("from_split"), "account_id", "external_id")
        .agg(
            F.expr("count(*) AS transfers"),
            F.expr("sum(nanvl(amount, NULL)) AS amount"),
        )
    )
    account_splits_df = txns.selectExpr(
        "account_id AS external_id", "split_name AS home"
    ).distinct()
    return (
        look_up(spool(transfer_pairs_df), account_splits_df, ["external_id"])
        .groupBy("from_split", F.expr("coalesce(home, 'outside') AS to_split"))
        .agg(
            F.expr("sum(transfers) AS transfers"),
            F.expr("count(DISTINCT account_id) AS senders"),
            F.expr("count(DISTINCT external_id) AS recipients"),
            F.expr("coalesce(sum(amount), 0) AS total_amount"),
        )
    )
