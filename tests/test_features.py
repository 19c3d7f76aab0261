"""Tests for hand-computed features of three synthetic accounts and invariants on larger inputs."""

import math
import random
from unittest.mock import PropertyMock, patch

import pytest
from pyspark import SparkContext

from ledger_risk import schemas
from ledger_risk.operators import (
    evaluation,
    features,
    matrix,
    profiles,
    slicing,
    summary,
    transactions,
)
from ledger_risk.operators.audits import summary_reconciliation
from ledger_risk.operators.features import FeatureRules
from ledger_risk.operators.slicing import LARGE_GROUP_SETTING
from ledger_risk.plans import audits
from ledger_risk.plans import features as jobs
from ledger_risk.runtime import session_settings
from ledger_risk.sources.tables import TRANSACTIONS
from tests.support import (
    assert_same_rows,
    collect_by_account,
    physical_plan,
    collect_records,
    table,
)

TXNS = [
    (0, "train", "C1", 0, "CASH_IN", None, 1000.0, 0.0, 1000.0, 0),
    (1, "train", "C1", 6, "PAYMENT", "M1", 50.0, 1000.0, 950.0, 0),
    (2, "train", "C1", 7, "TRANSFER", "C2", 200.0, 950.0, 750.0, 0),
    (3, "train", "C1", 132, "TRANSFER", "C2", 150.0, 750.0, 600.0, 0),
    (4, "train", "C1", 547, "DEBIT", "B1", 700.0, 600.0, 600.0, 1),
    (5, "train", "C1", 570, "CASH_OUT", None, 60.0, 600.0, 540.0, 0),
    (6, "train", "C2", 157, "CASH_IN", None, 250.5, 0.0, 250.5, 0),
    (7, "train", "C3", 719, "PAYMENT", "M1", 0.0, 80.0, 80.0, 0),
    (8, "train", "C3", 719, "PAYMENT", "M2", 30.0, 80.0, 50.0, 0),
]

EXPECTED_FEATURES = {
    "total_transactions": (6, 1, 2),
    "unique_externals": (3, 0, 2),
    "avg_transaction_amount": (360, 250.5, 15),
    "median_transaction_amount": (175, 250.5, 15),
    "std_transaction_amount": (395.2215, 0, 21.2132),
    "max_amount_trans": (1000, 250.5, 30),
    "min_amount": (50, 250.5, 0),
    "count_transfer": (2, 0, 0),
    "ratio_count_payment": (1 / 6, 0, 1),
    "cash_in_to_out_ratio": (1, 1000, 0),
    "count_external_c": (2, 0, 0),
    "ratio_count_external_m": (1 / 6, 0, 1),
    "overdraft_rate": (1 / 6, 0, 0),
    "count_night": (1, 0, 0),
    "count_morning": (2, 0, 0),
    "count_afternoon": (1, 1, 0),
    "count_evening": (1, 0, 2),
    "weekend_transaction_rate": (1 / 6, 1, 0),
    "balance_volatility": (195.4482, 0, 21.2132),
    "balance_velocity": (92, 0, 30),
    "max_daily_transactions": (3, 1, 2),
    "avg_daily_transactions": (1.5, 1, 2),
    "days_active": (4, 1, 1),
    "transaction_density": (1.5, 1, 2),
    "round_amount_rate": (0.5, 0, 0.5),
    "last_week_transactions": (1, 0, 2),
    "last_week_transaction_ratio": (1 / 6, 0, 1),
    "avg_time_between_transactions": (114, 24, 0),
    "avg_old_balance": (650, 0, 80),
    "avg_new_balance": (740, 250.5, 65),
    "ending_balance": (540, 250.5, 50),
    "unique_transfer_recipients": (1, 0, 0),
    "avg_transfer_amount": (175, 0, 0),
    "total_in": (1000, 250.5, 0),
    "total_out": (460, 0, 30),
    "max_debit": (0, 0, 0),
    "max_transfer": (200, 0, 0),
    "max_freq_h": (1, 1, 2),
    "max_freq_d": (3, 1, 2),
}


@pytest.fixture(scope="module")
def txns(spark):
    return table(spark, schemas.TRANSACTIONS, TXNS)


def get_column_values(rows_by_account, column):
    return [row[column] for _, row in sorted(rows_by_account.items())]


def test_features_match_hand_computed_values(txns):
    accounts = collect_by_account(matrix.unpack_features(matrix.feature_matrix(txns)))
    for name, expected in EXPECTED_FEATURES.items():
        assert get_column_values(accounts, name) == pytest.approx(
            expected, abs=1e-4
        ), name


def test_custom_feature_rules_override_defaults(txns):
    rules = FeatureRules(round_unit=50, recent_days=8, lone_gap_hours=720)
    accounts = collect_by_account(features.account_features(txns, rules))
    assert get_column_values(accounts, "round_amount_rate") == [5 / 6, 0, 0.5]
    assert get_column_values(accounts, "last_week_transactions") == [2, 0, 2]
    assert get_column_values(accounts, "avg_time_between_transactions") == [114, 720, 0]


def test_ending_balance_can_break_ties_by_first_row(txns):
    accounts = collect_by_account(profiles.ending_balance(txns, ties="first"))
    assert get_column_values(accounts, "ending_balance") == [540, 250.5, 80]


def test_summary_can_include_refused_transactions(txns):
    c1_summary = collect_by_account(
        summary.account_summary(txns, include_refused=True)
    )["C1"]
    assert (c1_summary["total_out"], c1_summary["max_debit"]) == (1160, 700)


def test_custom_actions_determine_count_columns(txns):
    accounts = collect_by_account(profiles.action_counts(txns, ["PAYMENT", "CARD FEE"]))
    assert get_column_values(accounts, "count_payment") == [1, 0, 2]
    assert get_column_values(accounts, "ratio_count_card fee") == [0, 0, 0]


def test_lookback_window_is_relative_to_end_of_split(txns):
    assert sorted(
        row.txn_seq for row in transactions.filter_recent(txns).collect()
    ) == [5, 7, 8]


def test_feature_matrix_fills_unmatched_accounts_with_zeros(spark, txns, caplog):
    summary_rows = [
        (account, "train", 9, *[9.0] * 9, 9, 9) for account in ("C1", "C2", "C4")
    ]
    caplog.set_level("INFO", "ledger_risk")
    accounts = collect_by_account(
        matrix.feature_matrix(txns, table(spark, schemas.SUMMARIES, summary_rows))
    )
    assert accounts["C1"]["features"][:13] == [9] * 12 + [6]
    assert accounts["C3"]["features"][:13] == [0] * 12 + [2]
    assert accounts["C4"]["features"] == [9] * 12 + [0] * 49
    assert "both the summaries and the features: max_amount" in caplog.text


@pytest.mark.parametrize("job", [jobs.account_features, jobs.overdraft_and_round_rates])
def test_overdraft_column_is_optional(spark, txns, tmp_path, caplog, job):
    txns.drop("unauthorized_overdraft").write.parquet(TRANSACTIONS.location(tmp_path))
    assert get_column_values(
        collect_by_account(job(spark, str(tmp_path))), "overdraft_rate"
    ) == [0, 0, 0]
    assert "no unauthorized_overdraft column" in caplog.text


def test_missing_required_column_raises(spark, txns, tmp_path):
    txns.drop("amount").write.parquet(TRANSACTIONS.location(tmp_path))
    with pytest.raises(ValueError, match="lacks the columns amount"):
        jobs.account_features(spark, str(tmp_path))


def test_features_are_independent_of_partitioning_and_other_splits(spark, awkward_dir):
    all_txns = TRANSACTIONS.read(spark, awkward_dir)
    val_txns = (
        all_txns.where("split_name = 'val'")
        .repartition(5)
        .sortWithinPartitions("amount")
    )
    assert_same_rows(
        collect_records(features.account_features(val_txns)),
        [
            row
            for row in collect_records(features.account_features(all_txns))
            if row["split_name"] == "val"
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.account_features,
        jobs.account_summary,
        jobs.feature_matrix_from_transactions,
    ],
)
def test_plan_has_one_shuffle_and_no_python_udfs(spark, tiny_dir, job):
    plan = physical_plan(job(spark, tiny_dir))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


@pytest.fixture
def long_ledger(spark):
    """Yield 600,000 synthetic payments with default parallelism and shuffle partitions set to 1."""
    with (
        patch.object(SparkContext, "defaultParallelism", PropertyMock(return_value=1)),
        session_settings(spark, {"spark.sql.shuffle.partitions": 1}),
    ):
        yield spark.range(600_000).selectExpr(
            "'train' AS split_name",
            "'C' || id % 20000 AS account_id",
            "id DIV 20000 AS txn_hour",
            "'PAYMENT' AS txn_action",
            "0 AS unauthorized_overdraft",
            *(f"2D AS {name}" for name in ("amount", "old_balance", "new_balance")),
        ).checkpoint()


def test_summary_partition_count_scales_with_input_size(long_ledger):
    partitions = summary.account_summary(long_ledger).rdd.glom().collect()
    txn_counts = [
        sum(row.num_transactions for row in partition) for partition in partitions
    ]
    assert {
        (row.total_out, row.max_freq_d) for partition in partitions for row in partition
    } == {(60, 24)}
    assert sum(txn_counts) == 600_000
    assert max(txn_counts) <= 250_000


def test_reconciliation_preserves_repartitioning_of_large_input(spark, long_ledger):
    supplied_summaries = table(
        spark, schemas.SUMMARIES, [("C1", "train", 31, *[2.0] * 9, 1, 24)]
    )
    reconciliation = summary_reconciliation(
        supplied_summaries, summary.account_summary(long_ledger)
    )
    max_diffs = {row.metric: row.max_gap for row in reconciliation.collect()}
    assert (
        max_diffs["num_transactions"],
        max_diffs["total_out"],
        max_diffs["max_freq_d"],
    ) == (1, 58, 0)
    assert ", 3), REPARTITION_BY_NUM" in physical_plan(reconciliation)


UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": 10_000}


def pushed_filters(df, table_name):
    """Return the pushed-down filters for each scan of the table in the physical plan."""
    scans = [
        line
        for line in physical_plan(df).splitlines()
        if f"{table_name}.parquet" in line
    ]
    return [scan.partition("PushedFilters")[2] for scan in scans]


def test_skewed_account_adds_one_scan_with_account_id_pushdown(spark, sample_dir):
    with (
        session_settings(spark, {LARGE_GROUP_SETTING: 2000, **UNTRUNCATED_PLAN_CONF}),
        patch.object(slicing, "spool", wraps=slicing.spool) as spool_spy,
    ):
        result = jobs.account_features(spark, sample_dir)
        [spool_call] = spool_spy.call_args_list
        [filters] = pushed_filters(spool_call.args[0], "bank_txns")
        assert "EqualTo(account_id," in filters
        assert len(pushed_filters(result, "bank_txns")) == 1
    assert_same_rows(
        collect_records(result),
        collect_records(jobs.account_features(spark, sample_dir)),
    )


def test_feature_separation_reads_only_train_split(spark, tiny_dir):
    with (
        session_settings(spark, UNTRUNCATED_PLAN_CONF),
        patch.object(
            evaluation, "materialize", wraps=evaluation.materialize
        ) as materialize_spy,
    ):
        audits.feature_separation(spark, tiny_dir)
        for name in ("bank_txns", "supplied_summaries"):
            scans = pushed_filters(materialize_spy.call_args.args[0], name)
            assert scans and all(
                "EqualTo(split_name,train)" in filters for filters in scans
            )


def test_profile_scan_prunes_unused_columns(spark, tiny_dir):
    plan = physical_plan(jobs.time_of_day_profile(spark, tiny_dir))
    assert (
        "ReadSchema: struct<split_name:string,account_id:string,txn_hour:bigint>"
        in plan
    )


def test_approximate_median_is_within_rank_tolerance(spark):
    rng = random.Random(2)
    amounts = {
        f"C{n}": [rng.lognormvariate(3, 2) for _ in range(n)]
        for n in (0, 1, 2, 3, 30_000)
    }
    rows = [
        (0, "train", account, 0, None, None, amount, None, None, None)
        for account, valid_amounts in amounts.items()
        for amount in [*valid_amounts, None, math.nan]
    ]
    txns = table(spark, schemas.TRANSACTIONS, rows).repartition(7)
    estimates = collect_by_account(profiles.approx_amount_median(txns))
    for account, valid_amounts in amounts.items():
        count = len(valid_amounts)
        ordered = sorted(valid_amounts) or [0]
        lower = ordered[max(1, int(0.49 * count)) - 1]
        upper = ordered[min(count, int(0.51 * count) + 1) - 1]
        assert estimates[account]["amount_count"] == count
        assert lower <= estimates[account]["median_amount"] <= upper


def test_approximate_counterparty_count_is_exact_at_low_cardinality(spark, awkward_dir):
    approx = jobs.approx_unique_counterparties(spark, awkward_dir)
    exact = jobs.account_features(spark, awkward_dir).select(*approx.columns)
    assert_same_rows(collect_records(approx), collect_records(exact))


def test_approximate_counterparty_count_ignores_duplicates_at_high_cardinality(spark):
    txns = spark.range(100_000).selectExpr(
        "'train' AS split_name",
        "'C1' AS account_id",
        "IF(id % 2 = 0, 'TRANSFER', 'PAYMENT') AS txn_action",
        "'C' || id AS external_id",
        *(f"0D AS {name}" for name in ("amount", "old_balance", "new_balance")),
    )
    baseline = profiles.approx_unique_counterparties(txns).first()
    with_duplicates = profiles.approx_unique_counterparties(
        txns.union(txns).repartition(3)
    ).first()
    assert (
        baseline[3:]
        == with_duplicates[3:]
        == pytest.approx((100_000, 50_000), rel=0.05)
    )
