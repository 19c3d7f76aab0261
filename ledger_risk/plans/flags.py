"""Jobs that reconcile, validate and publish flag files. None of them trains a model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.domain import TEST
from ledger_risk.operators import ensemble, roster
from ledger_risk.operators.labels import filter_splits
from ledger_risk.plans import evaluation
from ledger_risk.runtime import run_concurrently, materialize
from ledger_risk.sources import filesystem, flag_files
from ledger_risk.sources.deliveries import (
    PREDICTION_FILES,
    ROSTER_NAME,
    Deliveries,
    get_roster_file_spec,
)
from ledger_risk.sources.keyed_table import KeyedTable
from ledger_risk.sources.outputs import Output, resolve_job_location
from ledger_risk.sources.tables import (
    ROSTER,
    SAVED_FLAGS,
    SCORES,
    SUMMARIES,
    TRANSACTIONS,
)
from ledger_risk.sources.versions import VersionStore

log = logging.getLogger(__name__)


def finalize_flags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    earlier: str | None = None,
) -> DataFrame:
    """Reconcile a previous run's flags with the roster, default missing flags to 0 and publish.

    Reads the flag file at ``earlier`` if given, otherwise the saved flags in ``data_dir``.
    """
    flags = materialize(_load_reconciled_flags(spark, data_dir, earlier))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "First roster rows before: %s",
            _format_preview(ROSTER.read(spark, data_dir)),
        )
        log.info("First roster rows after: %s", _format_preview(flags))
    _log_summary_and_publish(flags, output)
    return flags


def finalize_flag_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    roster_name: str = ROSTER_NAME,
) -> DataFrame:
    """Reconcile each delivery's roster with its predictions file, if any, and publish the flags."""
    roster_spec = get_roster_file_spec(roster_name)
    deliveries = Deliveries.at(spark, data_dir, [roster_spec, PREDICTION_FILES])
    deliveries.report_missing_files([PREDICTION_FILES])
    flags = materialize(
        roster.reconcile_batches(
            deliveries.numbered_rows(roster_spec),
            deliveries.rows(PREDICTION_FILES),
            deliveries.batches_with(PREDICTION_FILES),
        )
    )
    _log_summary_and_publish(flags, output, deliveries.batches_with(roster_spec))
    return flags


def write_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the reconciled flag file and return its lines as they were written."""
    flags_output = Output.of_job(spark, output, "flags")
    flag_files.publish_flags(
        materialize(_load_reconciled_flags(spark, data_dir)), flags_output
    )
    return flag_files.read_flag_lines(spark, flags_output.location)


def flag_roster_from_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag and publish the roster from stored test scores, calibrating on the validation split."""
    threshold = evaluation.ensemble_threshold(spark, data_dir)
    scores = ensemble.predict_ensemble(
        filter_splits(SCORES.read(spark, data_dir), TEST), threshold
    )
    flags = roster.flag_roster(ROSTER.read(spark, data_dir), scores, threshold)
    flag_files.publish_flags(flags, Output.of_job(spark, output, "flags"))
    return flags.drop("score", "threshold")


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, defaulted and flagged rows after reconciliation, with the percentage flagged."""
    return roster.flag_summary(_load_reconciled_flags(spark, data_dir))


def preview_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the reconciled flag file for review before publishing."""
    return roster.preview_rows(_load_reconciled_flags(spark, data_dir))


def missing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster accounts that cannot be scored because they have no data in the test split."""
    txn_accounts, summary_accounts = (
        filter_splits(table.read(spark, data_dir), TEST).select("account_id")
        for table in (TRANSACTIONS, SUMMARIES)
    )
    return roster.missing_accounts(
        ROSTER.read(spark, data_dir), txn_accounts.union(summary_accounts)
    )


def validate_flag_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where the saved flags do not match the roster or the flag is not 0 or 1."""
    violations = materialize(
        roster.find_flag_file_violations(
            ROSTER.read(spark, data_dir), SAVED_FLAGS.read(spark, data_dir)
        )
    )
    if count := violations.count():
        log.warning("The flag file is not valid: %d rows have a problem.", count)
    else:
        log.info("The flag file is valid.")
    return violations


def upsert_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the ensemble's flags into the current flags table and return the diff.

    A new table is seeded with the saved flags.
    """
    columns = ["account_id", "fraudster"]
    new_flags = materialize(
        evaluation.predict_ensemble(spark, data_dir).select(*columns)
    )
    version_store = VersionStore(
        spark, resolve_job_location(spark, output, "current_flags")
    )
    table = KeyedTable(version_store, ["account_id"], new_flags.schema)
    if version_store.current() is None:
        table.upsert(
            roster.get_latest_flags(SAVED_FLAGS.read(spark, data_dir)).select(*columns)
        )
    previous_flags = table.read()
    table.upsert(new_flags)
    return roster.diff_flags(previous_flags, new_flags, table.read())


def _load_reconciled_flags(
    spark: SparkSession, data_dir: str, earlier: str | None = None
) -> DataFrame:
    if earlier:
        file_exists = filesystem.exists(spark, earlier)
        saved_flags = flag_files.read_flag_file(spark, earlier) if file_exists else None
    else:
        saved_flags = (
            SAVED_FLAGS.read(spark, data_dir)
            if SAVED_FLAGS.exists(spark, data_dir)
            else None
        )
    if saved_flags is None:
        log.warning(
            "Found no saved flags in %s; the roster keeps its own.", earlier or data_dir
        )
    return roster.reconcile(ROSTER.read(spark, data_dir), saved_flags)


def _format_preview(flags: DataFrame) -> str:
    return "; ".join(
        f"{r.account_id},{r.fraudster}" for r in roster.preview_rows(flags).collect()
    )


def _log_summary_and_publish(
    flags: DataFrame, output: str | None, batches: DataFrame | None = None
) -> None:
    spark = flags.sparkSession
    summary, _ = run_concurrently(
        spark,
        [
            roster.flag_summary(flags).first,
            lambda: flag_files.publish_flags(
                flags, Output.of_job(spark, output, "flags"), batches
            ),
        ],
    )
    if summary.missing_flags:
        log.warning("%d missing flags were filled with 0.", summary.missing_flags)
    flagged_pct = summary.flagged_pct or 0
    log.info(
        "%d of %d rows are flagged (%.2f%%).",
        summary.flagged,
        summary.total_rows,
        flagged_pct,
    )
