"""Tests for reading CSV deliveries from disk. All data is synthetic, including malformed lines."""

import gzip
from itertools import groupby

import pytest

from ledger_risk.plans import flags, ingestion, ingestion_sql
from ledger_risk.runtime import session_settings
from ledger_risk.sources.deliveries import TRANSACTION_FILES, Deliveries
from ledger_risk.sources.text_files import read_delivery_folders
from tests.support import assert_same_rows, physical_plan, collect_records, run_sql


@pytest.fixture(scope="module")
def delivered(awkward_dir, tmp_path_factory):
    """Write the edge-case lines to CSV files and return the root folder and the expected rows."""
    root = tmp_path_factory.mktemp("month 7 + more")
    source_rows = run_sql(
        "SELECT * FROM csv_lines ORDER BY batch_id, file_name, line_no", awkward_dir
    )
    expected = []
    for (batch, name), lines in groupby(
        source_rows, lambda row: (row["batch_id"], row["file_name"])
    ):
        lines = [{**line, "line_no": line_no} for line_no, line in enumerate(lines, 1)]
        folder = root / f"delivery_{batch}" / ("set_2" if "val" in name else "")
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(line["line_text"] + "\n" for line in lines), "utf-8"
        )
        expected += lines
    return str(root), expected


def test_preserves_line_numbers_across_file_splits(spark, delivered):
    root, expected = delivered
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": 150_000,
        "spark.sql.files.openCostInBytes": 0,
    }
    with session_settings(spark, small_splits_conf):
        assert_same_rows(collect_records(read_delivery_folders(spark, root)), expected)


def test_load_splits_is_idempotent(spark, delivered, awkward_dir, tmp_path, caplog):
    expected = run_sql(ingestion_sql.LOAD_SPLITS, awkward_dir)
    for _ in range(2):
        assert_same_rows(
            collect_records(ingestion.load_splits(spark, delivered[0], tmp_path)),
            expected,
        )

    folder = f"{tmp_path}/splits"
    loaded_count = sum(
        file["loaded"] for file in expected if file["kind"] == "transactions"
    )
    assert spark.read.parquet(f"{folder}/transactions").count() == loaded_count
    rejected_count = sum(file["rejected"] for file in expected)
    assert spark.read.parquet(f"{folder}/quarantine").count() == rejected_count
    assert "1 expected files are missing: 10/x_val.csv" in caplog.text


def test_reads_unnumbered_delivery_with_bom_and_gzip(spark, tmp_path, caplog):
    (tmp_path / "x_train.csv").write_bytes(
        '﻿Hour,AccountID\r\n7,"C,1"\r\n\r\n1.5,C2'.encode()
    )
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "x_val.csv.gz").write_bytes(
        gzip.compress(b"AccountID,Hour\nC3,NaN\n")
    )
    (tmp_path / "notes.csv").write_text("not,part\nof,it\n")

    rows = ingestion.read_transactions(spark, str(tmp_path)).collect()

    assert sorted(row[:5] for row in rows) == [
        (0, "train", 2, "C,1", 7),
        (0, "val", 2, "C3", None),
    ]
    assert "2 transaction files have no UnauthorizedOverdraft column" in caplog.text


def test_rejects_duplicate_file_names_in_a_delivery(spark, tmp_path):
    for folder in ("old", "new"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "roster.csv").write_text("AccountID,Fraudster\n")
    with pytest.raises(ValueError, match="several roster.csv files"):
        ingestion.read_roster(spark, str(tmp_path))


def test_lines_are_split_once_and_never_shuffled(spark, tiny_dir):
    txns = Deliveries.at(spark, tiny_dir, [TRANSACTION_FILES]).transactions()
    plan = physical_plan(txns.where("amount > 0 AND txn_hour > 5"))
    assert plan.count("split(line_text") == 1
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    "job, name, header",
    [
        (ingestion.read_transactions, "x_val.csv", "AccountID,Hour"),
        (ingestion.read_summaries, "x_val_aggregated.csv", "AccountID,MaxIn"),
        (ingestion.read_labels, "y_val.csv", "AccountID,Fraudster"),
        (ingestion.read_roster, "roster.csv", "AccountID,Fraudster"),
    ],
)
def test_readers_quarantine_malformed_lines(spark, tmp_path, caplog, job, name, header):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / name).write_text(f"{header}\nC1,1\nC2,one\nC3\n")
    assert [
        row.account_id for row in job(spark, f"{tmp_path}/in", tmp_path).collect()
    ] == ["C1"]
    [folder] = (tmp_path / "quarantine").glob("[a-z]*")
    rejected_df = spark.read.parquet(str(folder)).select(
        "line_no", "reason", "line_text"
    )
    assert sorted(rejected_df.collect()) == [
        (3, "bad_number", "C2,one"),
        (4, "field_count", "C3"),
    ]
    assert "2 unreadable lines" in caplog.text


def test_writes_flag_file_per_roster_regardless_of_name_or_contents(spark, tmp_path):
    files = {
        "batch_1/list.csv": "C2,1\nC1,\nC3,1\nC1,0\n",
        "batch_1/predictions.csv": "C1,0\nC2,0\nC9,1\nC1,1.0\n",
        "batch_2/list.csv": "C1,1\nC2,\n",
        "batch_3/list.csv": "cut short\n",
    }
    for name, lines in files.items():
        (path := tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"AccountID,Fraudster\n{lines}")
    flags.finalize_flag_files(
        spark, f"{tmp_path}/in", str(tmp_path), roster_name="list.csv"
    )
    for batch, lines in {
        1: "C2,0\nC1,1\nC3,0\nC1,1\n",
        2: "C1,1\nC2,0\n",
        3: "",
    }.items():
        part_files = sorted(tmp_path.glob(f"flags/batch_id={batch}/*.csv"))
        assert (
            "".join(part.read_text() for part in part_files)
            == f"AccountID,Fraudster\n{lines}"
        )
