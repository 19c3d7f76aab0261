"""Tests for audits and reports using small synthetic datasets and hand-calculated results."""

import math
import random
from collections import deque

import pytest

from ledger_risk import schemas
from ledger_risk.operators import audits, diagnostics, patterns, transactions
from ledger_risk.operators.scaling import FeatureScale, Scaler
from ledger_risk.plans import audits as audit_jobs
from ledger_risk.plans import evaluation, flags, ingestion
from ledger_risk.schemas import FEATURE_NAMES
from tests.support import assert_same_rows, collect_records, table, write_data_folder

NAN = math.nan


def make_transaction(
    account_id,
    hour=0,
    action="TRANSFER",
    to=None,
    amount=1.0,
    split="train",
    **overrides,
):
    values = {
        "split_name": split,
        "account_id": account_id,
        "txn_hour": hour,
        "txn_action": action,
    }
    defaults = {"old_balance": 0.0, "new_balance": 0.0, "unauthorized_overdraft": 0}
    return (*values.values(), to, amount, *(defaults | overrides).values())


def add_sequence_numbers(rows):
    return [(seq, *values) for seq, values in enumerate(rows)]


def make_transactions_df(spark, *rows):
    return table(spark, schemas.TRANSACTIONS, add_sequence_numbers(rows))


def assert_rows(actual_df, *expected_rows):
    expected_df = table(
        actual_df.sparkSession, actual_df.schema.toNullable(), expected_rows
    )
    assert_same_rows(collect_records(actual_df), collect_records(expected_df))


def make_feature_matrix(spark, *rows):
    """Build a feature DataFrame from (split, account, *features) rows, zero-padding each vector."""
    padded = [
        (s, a, [*map(float, values), *[0.0] * (61 - len(values))])
        for s, a, *values in rows
    ]
    return table(
        spark, "split_name string, account_id string, features array<double>", padded
    )


def test_transaction_quality(spark):
    txns_df = make_transactions_df(
        spark,
        *[make_transaction("C1", 719, to="C2")] * 3,
        make_transaction("C1", to="C2", amount=NAN),
        make_transaction("C1", to="C2", amount=None),
        make_transaction(None, 720, "transfer", amount=0.0),
        make_transaction(
            "C1",
            None,
            "PAYMENT",
            "B1",
            -1.0,
            new_balance=NAN,
            unauthorized_overdraft=None,
        ),
    )
    assert_rows(
        audits.transaction_quality(txns_df), ("train", 7, 1, 2, 1, 1, 3, 1, 1, 2)
    )


def test_vocabulary_audit(spark):
    txns_df = make_transactions_df(
        spark,
        make_transaction("C1", to="m1"),
        make_transaction("C1", to=""),
        make_transaction(None, 0, "FEE", split="val"),
    )
    assert_rows(
        audits.vocabulary_audit(txns_df),
        ("train", "txn_action", "TRANSFER", 2, 1, True),
        ("val", "txn_action", "TRANSFER", 0, 0, True),
        ("train", "txn_action", "FEE", 0, 0, False),
        ("val", "txn_action", "FEE", 1, 0, False),
        ("train", "external_type", "m", 1, 1, False),
        ("val", "external_type", "m", 0, 0, False),
    )


def test_input_coverage_and_missing_accounts(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        bank_txns=add_sequence_numbers(
            [
                make_transaction("C1"),
                make_transaction("C1"),
                make_transaction(None),
                make_transaction("C2", split="test"),
            ]
        ),
        supplied_summaries=[("C3", "test", *[None] * 12)],
        account_labels=[("C1", "train", 1, 0)],
        account_roster=[
            (9, "C1", None),
            (4, "C1", None),
            (5, "C2", None),
            (6, "C3", None),
        ],
    )
    assert_rows(
        audit_jobs.input_coverage(spark, data_dir),
        ("train", True, False, True, False, 1, 2),
        ("test", False, False, False, True, 1, 0),
        ("test", True, False, False, True, 1, 1),
        ("test", False, True, False, True, 1, 0),
    )
    assert_rows(flags.missing_accounts(spark, data_dir), ("C1", 2, 4))


def test_balance_audit_and_timeline(spark):
    txns_df = make_transactions_df(
        spark,
        make_transaction(
            "C1", None, "FEE", amount=5.0, old_balance=70.0, new_balance=NAN
        ),
        make_transaction(
            "C1",
            9,
            amount=500.0,
            old_balance=70.0,
            new_balance=70.0,
            unauthorized_overdraft=1,
        ),
        make_transaction(
            "C1", 2, "CASH_IN", amount=100.0, old_balance=0.0, new_balance=100.0
        ),
        make_transaction(
            "C1", 2, "DEBIT", amount=30.0, old_balance=100.0, new_balance=60.0
        ),
    )
    assert_rows(audits.balance_audit(txns_df), ("train", "C1", 4, 1, 1))
    assert_rows(
        transactions.account_timeline(txns_df).drop("split_name", "account_id"),
        (2, 2, 1, None, None),
        (3, 2, 2, 0, -40),
        (1, 9, 3, 7, 10),
        (0, None, 4, None, None),
    )


def test_summary_reconciliation(spark, tmp_path):
    supplied = [("C1", 1, 10.004), ("C2", 4, NAN), ("C3", 9, 9.0)]
    data_dir = write_data_folder(
        tmp_path,
        bank_txns=add_sequence_numbers(
            [make_transaction("C1", amount=10.0), make_transaction("C2", amount=20.0)]
        ),
        supplied_summaries=[
            (a, "train", n, mean, *[None] * 10) for a, n, mean in supplied
        ],
    )
    result_df = audit_jobs.summary_reconciliation(spark, data_dir).drop("split_name")
    assert_rows(
        result_df.where("metric IN ('num_transactions', 'avg_amount', 'max_in')"),
        ("num_transactions", 2, 1, 1.5, 3),
        ("avg_amount", 1, 0, 0.004, 0.004),
        ("max_in", 0, 0, None, None),
    )


def test_split_leakage_counts_recipient_in_each_of_its_splits(spark):
    txns_df = make_transactions_df(
        spark,
        make_transaction("C1", to="C2", amount=10.0),
        make_transaction("C1", to="C2", amount=NAN),
        make_transaction("C1", to="", amount=3.0),
        make_transaction("C2", action="DEBIT", to="C1", split="val"),
        make_transaction("C2", split="test"),
    )
    assert_rows(
        audits.split_leakage(txns_df),
        ("train", "val", 2, 1, 1, 10),
        ("train", "test", 2, 1, 1, 10),
        ("train", "outside", 1, 1, 1, 3),
    )


def test_feature_separation_counts_ties_as_half(spark):
    samples = {"C1": (3, 1), "C2": (2, 1), "C3": (2, 0), "C4": (1, 0), "C5": (4, 0)}
    features_df = make_feature_matrix(
        spark, ("val", "C1", 99), *(("train", a, v) for a, (v, _) in samples.items())
    )
    labels_df = table(
        spark, schemas.LABELS, [(a, "train", 0, y) for a, (_, y) in samples.items()]
    )
    assert_rows(
        diagnostics.feature_separation(features_df, labels_df),
        (FEATURE_NAMES[0], 2.5, 7 / 3, 3.5 / 6),
        *((name, 0, 0, 0.5) for name in FEATURE_NAMES[1:]),
    )


def test_feature_drift(spark):
    features_df = make_feature_matrix(
        spark, ("train", "C1", 9), ("val", "C2", -1), ("val", "C3", 5)
    )
    assert_rows(
        diagnostics.feature_drift(features_df),
        ("val", FEATURE_NAMES[0], 2, 2, 3, -1, 5),
        *(("val", name, 2, 0, 0, 0, 0) for name in FEATURE_NAMES[1:]),
    )


def test_behaviour_change(spark):
    first_df = make_feature_matrix(
        spark, ("test", "gone"), ("test", "same", 7), ("test", "moved", 0, 4, 0)
    )
    new_account_row = ("test", "new", *[0] * 12, 5)
    later_df = make_feature_matrix(
        spark, new_account_row, ("test", "same", 7), ("test", "moved", 2, 0, 4)
    )
    scaler = Scaler(
        tuple(FeatureScale(name, 9, 100.0, 2.0, False) for name in FEATURE_NAMES)
    )
    assert_rows(
        diagnostics.behaviour_change(first_df, later_df, scaler),
        ("gone", "first", 0, None, None, None, None),
        ("new", "later", None, 5, None, None, None),
        ("same", "both", 0, 0, 0, FEATURE_NAMES[0], 0),
        ("moved", "both", 0, 0, 3, FEATURE_NAMES[1], -2),
    )


def test_structuring_watchlist(spark):
    txns_df = make_transactions_df(
        spark,
        make_transaction("C4", 1, to="C1", amount=200.0, new_balance=10.0),
        make_transaction("C4", 2, to="C2", amount=0.0, new_balance=-20.0),
        *(make_transaction(account_id, amount=100.0) for account_id in ("C3", "C2")),
        *(make_transaction("C1", amount=amount) for amount in (100.0, 100.0, 150.0)),
        make_transaction("C1", amount=NAN, split="val"),
    )
    assert_rows(
        patterns.structuring_watchlist(txns_df, size=2),
        ("train", 1, "C4", 2, 1, 2, 30),
        ("train", 2, "C2", 1, 1, 0, 0),
        ("val", 1, "C1", 1, 0, 0, 0),
    )


def test_fanout_uses_24_hour_window_and_counts_empty_string_recipient(spark):
    fanout_transfers = [
        (10, "A"),
        (10, "A"),
        (20, ""),
        (33, "B"),
        (34, "C"),
        (34, None),
    ]
    txns_df = make_transactions_df(
        spark,
        *(
            make_transaction("C1", hour, to=recipient)
            for hour, recipient in fanout_transfers
        ),
        *(
            make_transaction("C2", hour, to=recipient)
            for hour, recipient in [(0, "A"), (24, "B"), (None, "C")]
        ),
        make_transaction("C2", 1, "PAYMENT", "M1"),
    )
    fanout_df = patterns.quick_transfer_fanout(txns_df)
    assert_rows(fanout_df, ("train", "C1", 3, 10, 4), ("train", "C2", 1, 0, 1))


def test_mutual_transfers_and_exposure(spark):
    txns_df = make_transactions_df(
        spark,
        make_transaction("C2", to="C1", amount=5.0),
        make_transaction("C1", to="C2", amount=7.0),
        make_transaction("C1", to="C2", amount=1.0),
        make_transaction("C3", to="C2", amount=NAN),
        make_transaction("C1", to="C4", amount=2.0),
        make_transaction("C4", to="C1", amount=9.0, unauthorized_overdraft=1),
    )
    assert_rows(patterns.mutual_transfers(txns_df), ("C1", "C2", 3, 8, 5))
    labels = [("C1", "train", 1, 1), ("C3", "train", 2, 0), ("C2", "val", 3, 1)]
    assert_rows(
        patterns.counterparty_exposure(txns_df, table(spark, schemas.LABELS, labels)),
        ("C1", 2, 2, 14, 0, 0, None),
        ("C2", 3, 2, 8, 2, 1, 0.5),
        ("C4", 1, 1, 2, 1, 1, 1),
    )


def cash(account_id, *cash_flows):
    return [
        make_transaction(
            account_id, h, "CASH_IN" if a > 0 else "CASH_OUT", amount=abs(a)
        )
        for h, a in cash_flows
    ]


def test_pass_through_counts_only_remaining_balance_of_recent_deposits(spark):
    txns_df = make_transactions_df(
        spark,
        *cash("old money", (0, 1), (1, -1000), (500, 999)),
        *cash("out first", (5, -50), (5, 50)),
        *cash("a day", (0, 100), (23, -10), (24, -10)),
        *cash("oldest first", (0, 100), (20, 100), (21, -120), (30, -500)),
        *cash("no deposit", (0, -5)),
    )
    assert_rows(
        patterns.pass_through_accounts(txns_df).drop("split_name"),
        ("old money", 1000, 1, 0.001),
        ("out first", 50, 0, 0),
        ("a day", 100, 10, 0.1),
        ("oldest first", 200, 200, 1),
    )


@pytest.mark.parametrize("within_hours", [1, 24])
def test_pass_through_matches_fifo_reference_when_hour_spans_slices(
    spark, as_if_huge, within_hours
):
    rng = random.Random(12)
    flows_by_account = {}
    expected = []
    for account_id in ("C1", "C2", "C3"):
        hours = [rng.choice([40, rng.randrange(900)]) for _ in range(200)]
        flows_by_account[account_id] = [(hour, rng.uniform(-90, 100)) for hour in hours]
        deposits, total_matched = deque(), 0.0
        for hour, amount in sorted(
            flows_by_account[account_id], key=lambda flow: flow[0]
        ):
            if amount > 0:
                deposits.append([hour, amount])
            while amount < 0 and deposits:
                matched = min(-amount, deposits[0][1]) * (
                    hour - deposits[0][0] < within_hours
                )
                total_matched, amount, deposits[0][1] = (
                    total_matched + matched,
                    amount + matched,
                    deposits[0][1] - matched,
                )
                if amount < 0:
                    deposits.popleft()
        total_deposited = sum(
            max(amount, 0) for _, amount in flows_by_account[account_id]
        )
        expected.append(
            (
                "train",
                account_id,
                total_deposited,
                total_matched,
                total_matched / total_deposited,
            )
        )
    txns_df = make_transactions_df(
        spark,
        *(
            row
            for account_id, flows in flows_by_account.items()
            for row in cash(account_id, *flows)
        ),
    )
    assert_rows(patterns.pass_through_accounts(txns_df, within_hours), *expected)


@pytest.fixture(scope="module")
def scored_dir(tmp_path_factory):
    """Write model scores and validation labels to a temporary data directory.

    The optimal validation thresholds are 0.5, 0.75 and 0.25 for the individual
    models, and 0.5 for the ensemble mean.
    """
    scores = [
        ("V1", "val", 1.0, 1.0, 0.25),
        ("V2", "val", 0.75, 0.0, 0.0),
        ("V3", "val", 0.5, 0.75, 0.25),
        ("V4", "val", 0.25, 0.0, 0.0),
        ("V5", "val", 0.0, NAN, 0.0),
        ("T1", "test", 0.5, 0.5, 0.5),
        ("T2", "test", 0.25, 1.0, 0.125),
        ("T3", "test", 1.0, None, 1.0),
    ]
    labels = [(f"V{n}", "val", n, int(n in (1, 3))) for n in range(1, 6)]
    data_dir = tmp_path_factory.mktemp("scored")
    return write_data_folder(
        data_dir, model_scores=scores + scores[1::4], account_labels=labels
    )


def test_confusion_matrix_and_classification_report(spark, scored_dir):
    confusion_df, report_df = (
        job(spark, scored_dir).where("model_name = 'forest'").drop("model_name")
        for job in (evaluation.confusion_matrix, evaluation.classification_report)
    )
    assert_rows(confusion_df, (0, 0, 2), (0, 1, 1), (1, 0, 0), (1, 1, 2))
    assert_rows(
        report_df,
        ("class_0", 1, 2 / 3, 0.8, 3),
        ("class_1", 2 / 3, 1, 0.8, 2),
        ("accuracy", None, None, 0.8, 5),
        ("macro_avg", 5 / 6, 5 / 6, 0.8, 5),
        ("weighted_avg", 13 / 15, 0.8, 0.8, 5),
    )


def test_votes_and_ensemble_flags(spark, scored_dir):
    assert_rows(
        evaluation.member_votes(spark, scored_dir).where("split_name = 'test'"),
        ("test", "T1", 1, 0, 1, 2),
        ("test", "T2", 0, 1, 0, 1),
        ("test", "T3", 1, None, 1, 2),
    )
    assert_rows(
        evaluation.predict_ensemble(spark, scored_dir),
        ("T1", 0.5, 0.5, 1),
        ("T2", 1.375 / 3, 0.5, 0),
        ("T3", None, 0.5, 0),
    )


def test_read_predictions(spark, tmp_path, caplog):
    lines_by_number = {7: "Fraudster,AccountID", 9: "1.0,C2", 12: "yes,C3", 15: ",C1"}
    lines = [(1, "predictions.csv", *row) for row in lines_by_number.items()] + [
        (2, "roster.csv", 1, "x")
    ]
    result_df = ingestion.read_predictions(
        spark, write_data_folder(tmp_path, csv_lines=lines[::-1])
    )
    assert_rows(result_df, (1, 1, "C2", 1), (1, 2, "C1", None))
    assert "2/predictions.csv" in caplog.text
