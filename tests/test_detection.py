"""End-to-end tests of the detection pipeline, run through the CLI."""

import csv
import json
import os
from pathlib import Path
from statistics import fmean, median
from unittest.mock import patch

import pytest

from ledger_risk import cli
from ledger_risk.domain import MODEL_NAMES
from ledger_risk.models import search
from ledger_risk.models.detector import Detector
from ledger_risk.models.families import Boosted
from ledger_risk.plans import detection, evaluation, features_sql, ingestion_sql
from tests.support import f1_at_threshold, reference_roc_auc, run_sql


def run_cli_job(spark, job, data_dir, output, *options):
    arguments = cli.parse_arguments(
        [job, "--input", data_dir, "--output", str(output), *options]
    )
    return sorted(cli.run(spark, arguments).collect())


def read_output_flags(flags_dir):
    parts = sorted(Path(flags_dir).glob("*.csv"))
    header, *rows = csv.reader(
        "".join(part.read_text("utf-8") for part in parts).splitlines()
    )
    assert header == ["AccountID", "Fraudster"]
    return [(account or None, int(flag)) for account, flag in rows]


def assert_flags_match_scores(flags, matrix_sql, data_dir):
    test_accounts = run_sql(
        f"SELECT account_id FROM ({matrix_sql}) WHERE split_name = 'test'", data_dir
    )
    [threshold] = {row.threshold for row in flags}
    for row in flags:
        assert (
            row.scored
            == ({"account_id": row.account_id} in test_accounts)
            == (row.score is not None)
        )
        assert row.fraudster == int(row.scored and row.score >= threshold)


def test_detection_from_tables(spark, sample_dir, tmp_path, caplog):
    with caplog.at_level("INFO", "ledger_risk"):
        flags = run_cli_job(
            spark, "detect_accounts", sample_dir, tmp_path, "--grid", "quick"
        )

    output_dir = f"{tmp_path}/detection"
    roster = run_sql(
        "SELECT row_pos, account_id FROM account_roster ORDER BY 1", sample_dir
    )
    assert [row[:2] for row in flags] == [tuple(row.values()) for row in roster]
    assert_flags_match_scores(flags, features_sql.FEATURE_MATRIX, sample_dir)
    assert read_output_flags(f"{output_dir}/flags") == [
        (r.account_id, r.fraudster) for r in flags
    ]
    report = Detector.load(spark, f"{output_dir}/model").report
    assert report["ensemble"]["threshold"] == flags[0].threshold
    assert (
        run_cli_job(
            spark, "flag_month", sample_dir, tmp_path, "--model", f"{output_dir}/model"
        )
        == flags
    )
    forest_metrics = report["forest"]
    curve = evaluation.pr_curve(spark, f"{output_dir}/val_scores").where(
        "model_name = 'forest'"
    )
    [best_point] = [
        point
        for point in curve.collect()
        if point.threshold == forest_metrics["threshold"]
    ]
    assert best_point.precision_rate == forest_metrics["tp"] / (
        forest_metrics["tp"] + forest_metrics["fp"]
    )

    scored = [row for row in flags if row.scored]
    assert 0.05 <= fmean(row.fraudster for row in scored) <= 0.35
    profiles = run_sql(features_sql.AMOUNT_PROFILE, sample_dir)
    avg_amounts = {row["account_id"]: row["avg_transaction_amount"] for row in profiles}
    unflagged_median, flagged_median = (
        median(
            avg_amounts.get(row.account_id, 0)
            for row in scored
            if row.fraudster == flag
        )
        for flag in (0, 1)
    )
    assert flagged_median >= 1.3 * unflagged_median
    for report in (
        "forest: best settings",
        "boosted on val: threshold=",
        "ensemble on val:",
    ):
        assert report in caplog.text
    assert "roster accounts have no score" in caplog.text


def test_detection_from_raw_files(spark, awkward_dir, tmp_path):
    flags = run_cli_job(
        spark, "detect_accounts_from_files", awkward_dir, tmp_path, "--grid", "quick"
    )

    roster = run_sql(ingestion_sql.READ_ROSTER, awkward_dir)
    assert [row[:3] for row in flags] == sorted(
        tuple(row.values())[:3] for row in roster
    )
    assert_flags_match_scores(
        flags, ingestion_sql.FEATURE_MATRIX_FROM_FILES, awkward_dir
    )
    for batch_id in {row.batch_id for row in flags}:
        batch_flags = [
            (row.account_id, row.fraudster) for row in flags if row.batch_id == batch_id
        ]
        assert (
            read_output_flags(f"{tmp_path}/detection/flags/batch_id={batch_id}")
            == batch_flags
        )


def test_flag_rate_from_raw_files_is_within_expected_range(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    flags = run_cli_job(
        spark, "detect_accounts_from_files", data_dir, tmp_path, "--grid", "quick"
    )
    assert 0.05 <= fmean(row.fraudster for row in flags if row.scored) <= 0.35


def test_flags_are_not_published_when_model_write_fails(spark, tiny_dir, tmp_path):
    with patch.object(Detector, "write", side_effect=OSError), pytest.raises(OSError):
        detection.detect_accounts(
            spark, tiny_dir, str(tmp_path), {"boosted": [Boosted(trees=1)]}
        )
    assert not (tmp_path / "detection").exists()


def test_saved_model_flags_later_month_without_retraining(spark, sample_dir, tmp_path):
    flags = run_cli_job(
        spark, "detect_with_stored_model", sample_dir, tmp_path, "--grid", "quick"
    )
    roster = run_sql(
        "SELECT row_pos, account_id FROM later_roster ORDER BY 1", sample_dir
    )
    assert [row[:2] for row in flags] == [tuple(row.values()) for row in roster]
    accounts_sql = "SELECT account_id, split_name FROM later_txns UNION BY NAME FROM later_summaries"
    assert_flags_match_scores(flags, accounts_sql, sample_dir)
    assert 0.05 <= fmean(row.fraudster for row in flags if row.scored) <= 0.35
    assert read_output_flags(tmp_path / "flags") == [
        (row.account_id, row.fraudster) for row in flags
    ]

    (month_dir := tmp_path / "april").mkdir()
    for name in ("later_txns.parquet", "later_summaries.parquet"):
        (month_dir / name).symlink_to(Path(sample_dir, name))
    expected_flags = [(row.account_id, row.fraudster) for row in flags[::-3]]
    (month_dir / "watch.txt").write_text(
        "AccountID\n" + "".join(f"{a}\n" for a, _ in expected_flags)
    )
    options = ["--later-month", "--roster-file", f"{month_dir}/watch.txt", "--model"]
    with patch.object(search, "fit", side_effect=AssertionError):
        run_cli_job(
            spark,
            "flag_month",
            str(month_dir),
            tmp_path,
            *options,
            f"{tmp_path}/models/ensemble",
        )
    assert read_output_flags(tmp_path / "flags") == expected_flags
    with pytest.raises(FileNotFoundError, match="No model"):
        run_cli_job(
            spark,
            "flag_month",
            str(month_dir),
            tmp_path,
            *options,
            f"{tmp_path}/models/forest",
        )


def test_tuned_models_are_saved_and_usable_standalone(spark, sample_dir, tmp_path):
    rows = run_cli_job(
        spark, "store_tuned_models", sample_dir, tmp_path, "--grid", "quick"
    )
    for name in MODEL_NAMES:
        model_rows = [row for row in rows if row.model_name == name]
        [(threshold, settings)] = {
            (row.threshold, row.fitted_settings) for row in model_rows
        }
        labelled = [
            (row.score, row.fraudster)
            for row in model_rows
            if row.fraudster is not None
        ]
        val = list(zip(*labelled, strict=True))
        assert (
            f1_at_threshold(threshold, *val)
            == max(f1_at_threshold(score, *val) for score in val[0])
            >= 0.55
        )
        assert all(row.flag == (row.score >= threshold) for row in model_rows)
    assert json.loads(settings)["depth"] == 3

    flags = run_cli_job(
        spark,
        "flag_month",
        sample_dir,
        tmp_path,
        "--model",
        f"{tmp_path}/models/{name}",
    )
    expected = {
        (row.account_id, row.score, row.flag)
        for row in model_rows
        if row.split_name == "test"
    }
    assert {
        (row.account_id, row.score, row.fraudster) for row in flags if row.scored
    } <= expected


def test_trained_model_curves_match_saved_validation_scores(
    spark, sample_dir, tmp_path
):
    points = run_cli_job(
        spark, "trained_model_curves", sample_dir, tmp_path, "--grid", "quick"
    )
    assert (
        run_cli_job(spark, "model_curves", f"{tmp_path}/val_scores", tmp_path) == points
    )

    scores, labels = (
        spark.read.parquet(str(path)) for path in tmp_path.glob("val_scores/*.parquet")
    )
    val = scores.join(labels, "account_id").toArrow().to_pydict()
    member_scores = {name: val[f"{name}_score"] for name in MODEL_NAMES}
    ensemble_scores = [
        (a + b + c) / 3 for a, b, c in zip(*member_scores.values(), strict=True)
    ]
    for name, model_scores in (member_scores | {"ensemble": ensemble_scores}).items():
        curve = [point for point in points if point.model_name == name]
        assert [point.threshold for point in curve] == sorted(set(model_scores))
        f1s = [
            f1_at_threshold(point.threshold, model_scores, val["fraudster"])
            for point in curve
        ]
        assert [point.f1 for point in curve] == pytest.approx(f1s)
        assert [point.f1 for point in curve if point.is_best] == pytest.approx(
            [max(f1s)]
        )
        assert curve[0].roc_auc == pytest.approx(
            reference_roc_auc(model_scores, val["fraudster"])
        )
        assert (curve[0].flagged, curve[0].accounts, curve[0].fpr) == (
            len(model_scores),
            len(model_scores),
            1,
        )


def test_strict_mode_fails_before_writing_output(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="have no features"):
        run_cli_job(spark, "detect_accounts", awkward_dir, tmp_path, "--strict")
    assert not list(tmp_path.iterdir())


def test_publishing_job_requires_output_argument(capsys):
    assert cli.parse_arguments(["action_mix", "--input", "data"]).output is None
    with pytest.raises(SystemExit):
        cli.parse_arguments(["finalize_flags", "--input", "data"])
    assert "--output" in capsys.readouterr().err
