"""End-to-end detection jobs, from inputs to flag file, and batch inference on later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.domain import TEST
from ledger_risk.models.detector import Detector, train_detector
from ledger_risk.models.families import FULL_GRIDS, Grids
from ledger_risk.operators.ensemble import ENSEMBLE
from ledger_risk.operators.labels import filter_splits
from ledger_risk.operators.roster import flag_roster
from ledger_risk.plans import ingestion, training
from ledger_risk.plans.features import feature_matrix
from ledger_risk.runtime import run_concurrently, materialize
from ledger_risk.sources.deliveries import ROSTER_NAME, Deliveries, get_input_file_specs
from ledger_risk.sources.flag_files import publish_flags, read_flag_file, write_flags
from ledger_risk.sources.outputs import Output
from ledger_risk.sources.tables import (
    FIRST_MONTH,
    LABELS,
    LATER_MONTH,
    ROSTER,
    MonthlyTables,
)


def detect_accounts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grids: Grids = FULL_GRIDS,
    strict: bool = False,
) -> DataFrame:
    """Build the features, tune the ensemble, choose its threshold and flag the roster.

    Atomically publishes ``detection``, which contains ``flags``, ``model`` and ``val_scores``.
    """
    labels = LABELS.read(spark, data_dir)
    roster = ROSTER.read(spark, data_dir)
    matrix = materialize(feature_matrix(spark, data_dir))
    return _run_detection(matrix, labels, roster, None, output, grids, strict)


def detect_accounts_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grids: Grids = FULL_GRIDS,
    strict: bool = False,
    roster_name: str = ROSTER_NAME,
) -> DataFrame:
    """Run detection on the combined raw CSV deliveries and flag each delivery's roster.

    Publishes ``quarantine`` and ``detection``, the latter with one flag file per roster file.
    """
    *_, roster_spec = file_specs = get_input_file_specs(roster_name)
    deliveries = Deliveries.at(spark, data_dir, file_specs)
    deliveries.store()
    matrix, roster, *_ = run_concurrently(
        spark,
        [
            lambda: materialize(ingestion.build_matrix_from_deliveries(deliveries)),
            lambda: deliveries.numbered_rows(roster_spec).drop("split_name"),
            lambda: ingestion.quarantine(spark, deliveries, output),
            lambda: deliveries.report_missing_files(file_specs),
        ],
    )
    labels = ingestion.read_latest_labels(deliveries)
    batches = deliveries.batches_with(roster_spec)
    return _run_detection(matrix, labels, roster, batches, output, grids, strict)


def detect_with_stored_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grids: Grids = FULL_GRIDS,
) -> DataFrame:
    """Train and save the ensemble on the first month, then reload it to flag the later month."""
    model_output = training.get_model_output(spark, output, ENSEMBLE)
    training.tune(spark, data_dir, grids).detector.save(model_output)
    return flag_month(spark, data_dir, model_output.location, output, month=LATER_MONTH)


def flag_month(
    spark: SparkSession,
    data_dir: str,
    model: str,
    output: str | None = None,
    roster_file: str | None = None,
    month: MonthlyTables = FIRST_MONTH,
) -> DataFrame:
    """Flag a month's roster with the detector stored at ``model``, and publish it as ``flags``.

    Runs inference only and reads no labels. Uses the ``roster_file`` CSV if given, otherwise the
    month's roster table. Fails if the model is missing or has no threshold calibrated on the
    validation split.
    """
    detector = Detector.load(spark, model)
    threshold = detector.calibrated_threshold()
    if roster_file:
        roster = read_flag_file(spark, roster_file)
    else:
        roster = month.roster.read(spark, data_dir)
    scores = detector.score(feature_matrix(spark, data_dir, [TEST], month))
    flags = flag_roster(roster, materialize(scores), threshold)
    publish_flags(flags, Output.of_job(spark, output, "flags"))
    return flags


def _run_detection(
    matrix: DataFrame,
    labels: DataFrame,
    roster: DataFrame,
    batches: DataFrame | None,
    output: str | None,
    grids: Grids,
    strict: bool,
) -> DataFrame:
    spark = matrix.sparkSession
    training_result = train_detector(matrix, labels, grids, strict=strict)
    detector = training_result.detector
    flags = flag_roster(
        roster, detector.score(filter_splits(matrix, TEST)), detector.threshold
    )
    with Output.of_job(spark, output, "detection").publish() as output_dir:
        run_concurrently(
            spark,
            [
                lambda: write_flags(flags, f"{output_dir}/flags", batches),
                lambda: detector.write(spark, f"{output_dir}/model"),
                lambda: training_result.write_val_scores(f"{output_dir}/val_scores"),
            ],
        )
    return flags
