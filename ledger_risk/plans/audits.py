"""Data quality jobs that validate inputs and features before they are used by a model."""

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.domain import TEST, TRAIN
from ledger_risk.operators import audits, diagnostics, scaling
from ledger_risk.plans.features import account_summary, feature_matrix
from ledger_risk.plans.preparation import apply_scaler
from ledger_risk.sources.tables import (
    LABELS,
    LATER_MONTH,
    ROSTER,
    SUMMARIES,
    TRANSACTIONS,
)


def input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that have transactions, a summary, a label and a roster row."""
    tables = (TRANSACTIONS, SUMMARIES, LABELS, ROSTER)
    return audits.input_coverage(*(table.read(spark, data_dir) for table in tables))


def transaction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, out-of-range and duplicate transaction values in each split."""
    return audits.transaction_quality(TRANSACTIONS.read(spark, data_dir))


def vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each split's actions and counterparty types, marking those in the feature vocabulary."""
    return audits.vocabulary_audit(TRANSACTIONS.read(spark, data_dir))


def balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's balances that are inconsistent with the amount or previous balance."""
    return audits.balance_audit(TRANSACTIONS.read(spark, data_dir))


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the supplied summaries with the same metrics recomputed from transactions."""
    supplied_summaries = SUMMARIES.read(spark, data_dir)
    return audits.summary_reconciliation(
        supplied_summaries, account_summary(spark, data_dir)
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers that cross between the train, val and test splits."""
    return audits.split_leakage(TRANSACTIONS.read(spark, data_dir))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each individual feature separates fraudsters from other train accounts."""
    labels = LABELS.read(spark, data_dir)
    return diagnostics.feature_separation(
        feature_matrix(spark, data_dir, [TRAIN]), labels
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift in val and test relative to train."""
    return diagnostics.feature_drift(apply_scaler(spark, data_dir))


def account_behaviour_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test accounts that are new or missing in the later month, and feature change for the rest."""
    return diagnostics.behaviour_change(
        feature_matrix(spark, data_dir, [TEST]),
        feature_matrix(spark, data_dir, [TEST], LATER_MONTH),
        scaling.fit_scaler(feature_matrix(spark, data_dir, [TRAIN])),
    )
