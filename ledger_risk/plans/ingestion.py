"""Ingestion jobs for raw CSV deliveries.

``data_dir`` is either a directory of delivery directories or a data directory with a table of raw
lines. Malformed lines never fail a job. Each job writes them, with the rejection reason, to
``quarantine`` under its output location and logs a warning with the count.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_risk.domain import ACCOUNT_KEY
from ledger_risk.operators import matrix
from ledger_risk.runtime import run_concurrently
from ledger_risk.sources.deliveries import (
    FILE_KEYS,
    LABEL_FILES,
    PREDICTION_FILES,
    ROSTER_NAME,
    SUMMARY_FILES,
    TRANSACTION_FILES,
    Deliveries,
    FileSpec,
    get_input_file_specs,
    get_roster_file_spec,
)
from ledger_risk.sources.outputs import Output, read_with_matching_schema, write_table

log = logging.getLogger(__name__)


def read_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the transaction files as typed rows with their batch ID and line number."""
    return _read(spark, data_dir, TRANSACTION_FILES, output).transactions()


def read_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the account summary files as typed rows with their batch ID and line number."""
    return _read(spark, data_dir, SUMMARY_FILES, output).rows(SUMMARY_FILES)


def read_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the label files as typed rows, numbered in the order used for fold assignment."""
    return _read(spark, data_dir, LABEL_FILES, output).numbered_rows(LABEL_FILES)


def read_roster(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    roster_name: str = ROSTER_NAME,
) -> DataFrame:
    """Read each delivery's roster of accounts to report on, numbered in file order."""
    roster_spec = get_roster_file_spec(roster_name)
    return (
        _read(spark, data_dir, roster_spec, output)
        .numbered_rows(roster_spec)
        .drop("split_name")
    )


def read_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the predictions saved by previous runs and report deliveries that have none."""
    deliveries = _read(spark, data_dir, PREDICTION_FILES, output)
    deliveries.report_missing_files([PREDICTION_FILES])
    return deliveries.numbered_rows(PREDICTION_FILES).drop("split_name")


def rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine all malformed lines and return them with their rejection reasons."""
    return quarantine(spark, Deliveries.at(spark, data_dir), output)


def load_splits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    roster_name: str = ROSTER_NAME,
) -> DataFrame:
    """Load each delivery's nine files into typed tables and return per-file reconciliation counts.

    The four tables and the quarantine are published atomically, so reruns never duplicate rows.
    """
    specs = get_input_file_specs(roster_name)
    splits_output = Output.of_job(spark, output, "splits")
    deliveries = Deliveries.at(spark, data_dir, specs)
    deliveries.store()
    typed_dfs = {spec.name: deliveries.rows(spec) for spec in specs}
    with splits_output.publish() as path:
        run_concurrently(
            spark,
            [
                *(
                    partial(write_table, typed_dfs[n], f"{path}/{n}", "split_name")
                    for n in typed_dfs
                ),
                lambda: write_table(deliveries.rejected_lines(), f"{path}/quarantine"),
                lambda: deliveries.report_missing_files(specs),
            ],
        )
    quarantine_df = read_with_matching_schema(
        deliveries.rejected_lines(), f"{splits_output.location}/quarantine"
    )
    loaded_dfs = (
        read_with_matching_schema(df, f"{splits_output.location}/{name}").selectExpr(
            "batch_id", f"'{name}' AS kind", "split_name"
        )
        for name, df in typed_dfs.items()
    )
    source_keys = ["batch_id", "kind", "split_name"]
    loaded_counts = (
        reduce(DataFrame.union, loaded_dfs)
        .groupBy(*source_keys)
        .agg(F.expr("count(*) AS loaded"))
    )
    rejected_counts = quarantine_df.groupBy(*FILE_KEYS).agg(
        F.expr("count(*) AS rejected")
    )
    return (
        deliveries.files()
        .join(deliveries.line_counts(), FILE_KEYS)
        .join(rejected_counts, FILE_KEYS, "left")
        .join(loaded_counts, source_keys, "left")
        .selectExpr(
            *FILE_KEYS,
            "kind",
            "split_name",
            "data_lines",
            "empty_lines",
            "coalesce(rejected, 0) AS rejected",
            "coalesce(loaded, 0) AS loaded",
            "absent_columns",
        )
    )


def feature_matrix_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature matrix built from raw transactions and summaries, partitioned by split."""
    deliveries = Deliveries.at(spark, data_dir, [TRANSACTION_FILES, SUMMARY_FILES])
    deliveries.store()
    matrix_output = Output.of_job(spark, output, "feature_matrix")
    features, _ = run_concurrently(
        spark,
        [
            lambda: matrix_output.replace_table(
                build_matrix_from_deliveries(deliveries), "split_name"
            ),
            lambda: quarantine(spark, deliveries, output),
        ],
    )
    return features


def quarantine(
    spark: SparkSession, deliveries: Deliveries, output: str | None
) -> DataFrame:
    """Write the deliveries' malformed lines to quarantine and log a warning if there are any.

    The directory is named after the file types, so jobs that read other types do not overwrite it.
    """
    dir_name = "-".join(spec.name for spec in deliveries.kinds)
    quarantine_output = Output.of_job(spark, output, f"quarantine/{dir_name}")
    quarantine_df = quarantine_output.replace_table(deliveries.rejected_lines())
    if count := quarantine_df.count():
        log.warning(
            "%d unreadable lines were set aside in %s",
            count,
            quarantine_output.location,
        )
    return quarantine_df


def build_matrix_from_deliveries(deliveries: Deliveries) -> DataFrame:
    """Build one feature matrix from all deliveries, sequencing input rows by batch and line."""
    txns = deliveries.transactions().selectExpr(
        "*", "struct(batch_id, line_no) AS txn_seq"
    )
    summaries = _get_latest_per_account(deliveries.rows(SUMMARY_FILES)).drop(
        "batch_id", "line_no"
    )
    return matrix.feature_matrix(txns, summaries)


def read_latest_labels(deliveries: Deliveries) -> DataFrame:
    """Return the latest valid label per account. ``row_pos`` orders labels by batch and line."""
    labels = _get_latest_per_account(
        deliveries.rows(LABEL_FILES).where("fraudster IN (0, 1)")
    )
    return labels.selectExpr(
        *ACCOUNT_KEY, "struct(batch_id, line_no) AS row_pos", "fraudster"
    )


def _read(
    spark: SparkSession, data_dir: str, kind: FileSpec, output: str | None
) -> Deliveries:
    deliveries = Deliveries.at(spark, data_dir, [kind])
    deliveries.store()
    quarantine(spark, deliveries, output)
    return deliveries


def _get_latest_per_account(rows: DataFrame) -> DataFrame:
    value_cols = ", ".join(name for name in rows.columns if name not in ACCOUNT_KEY)
    return (
        rows.where("account_id IS NOT NULL")
        .groupBy(*ACCOUNT_KEY[::-1])
        .agg(F.expr(f"max_by(struct({value_cols}), struct(batch_id, line_no)) AS last"))
        .select(*ACCOUNT_KEY, "last.*")
    )
