"""Tests for finalizing, validating and upserting flags on synthetic rosters."""

import pytest

from ledger_risk import schemas
from ledger_risk.operators import roster
from ledger_risk.plans import flags
from ledger_risk.sources import flag_files
from tests.support import collect_by_account, table, write_data_folder, write_parquet

ROSTER = [(10, "C3", None), (20, "C9", 1), (30, "C1", 0), (40, "C3", 1)]


@pytest.fixture(autouse=True)
def reports(caplog):
    caplog.set_level("INFO", "ledger_risk")


def test_finalize_uses_latest_saved_flag_and_preserves_roster_order(
    spark, tmp_path, caplog
):
    saved_flags = [
        (1, "C1", 0),
        (9, "C1", 1),
        (2, "C3", 1),
        (3, "C3", None),
        (4, "C2", 1),
        (5, None, 1),
    ]
    data_dir = write_data_folder(
        tmp_path / "in", account_roster=ROSTER, saved_flags=saved_flags
    )

    result = flags.finalize_flags(spark, data_dir, str(tmp_path / "out"))

    assert [row.defaulted for row in sorted(result.collect())] == [
        True,
        True,
        False,
        True,
    ]
    output_flags = flag_files.read_flag_file(spark, f"{tmp_path}/out/flags")
    assert sorted(output_flags.collect()) == [
        (1, "C3", 0),
        (2, "C9", 0),
        (3, "C1", 1),
        (4, "C3", 0),
    ]
    assert "before: C3,None; C9,1; C1,0; C3,1" in caplog.text
    assert "3 missing flags were filled with 0" in caplog.text
    assert "1 of 4 rows are flagged (25.00%)" in caplog.text


def test_finalize_falls_back_to_roster_flags_without_saved_flags(
    spark, tmp_path, caplog
):
    write_parquet(tmp_path / "account_roster.parquet", schemas.FLAGS, ROSTER)
    result = flags.finalize_flags(spark, str(tmp_path))
    assert [row.fraudster for row in sorted(result.collect())] == [0, 1, 0, 1]
    assert "no saved flags" in caplog.text


def test_finalizing_published_flags_is_idempotent(spark, tiny_dir, tmp_path):
    first_run = flags.finalize_flags(spark, tiny_dir, str(tmp_path))
    second_run = flags.finalize_flags(
        spark, tiny_dir, str(tmp_path), earlier=f"{tmp_path}/flags"
    )
    assert sorted(second_run.collect()) == sorted(
        (*row[:3], False) for row in first_run.collect()
    )


def test_unscored_accounts_are_counted_once_and_not_flagged(spark, caplog):
    rows = [("C1", 0.4), ("C9", 0.39), ("C2", 1.0)]
    scores = table(spark, "account_id string, score double", rows)
    result = roster.flag_roster(table(spark, schemas.FLAGS, ROSTER), scores, 0.4)
    assert [row.fraudster for row in sorted(result.collect())] == [0, 0, 1, 0]
    assert "1 roster accounts have no score" in caplog.text


def test_validation_reports_each_violation_type(spark):
    account_roster = table(spark, schemas.FLAGS, ROSTER)
    saved_flags = table(
        spark, schemas.FLAGS, [(1, "C3", 2), (2, None, 1), (3, "C1", 0)]
    )
    violations = sorted(
        row[:2]
        for row in roster.find_flag_file_violations(
            account_roster, saved_flags
        ).collect()
    )
    assert violations == [(1, "bad_flag"), (2, "wrong_account"), (4, "missing_row")]


def test_valid_flag_file_has_no_violations(spark, tmp_path, caplog):
    saved_flags = [(position // 10, account, 0) for position, account, _ in ROSTER]
    data_dir = write_data_folder(
        tmp_path, account_roster=ROSTER, saved_flags=saved_flags
    )
    assert flags.validate_flag_file(spark, data_dir).count() == 0
    assert "The flag file is valid" in caplog.text


def test_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        collect_by_account(flags.upsert_flags(spark, awkward_dir, tmp_path))
        for _ in range(2)
    )
    assert {r["outcome"] for r in first_run.values()} == {
        "inserted",
        "updated",
        "unchanged",
        "kept",
    }
    assert {r["outcome"] for r in second_run.values()} == {"unchanged", "kept"}
    assert {account: row["fraudster"] for account, row in second_run.items()} == {
        account: row["fraudster"] for account, row in first_run.items()
    }
