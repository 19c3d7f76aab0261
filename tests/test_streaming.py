"""Tests that streaming jobs match batch results in any arrival order and recover from failures."""

import random
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from ledger_risk import schemas
from ledger_risk.models.detector import fit_detector
from ledger_risk.models.families import Boosted
from ledger_risk.operators.features import features_with_summary
from ledger_risk.plans import evaluation, features, streams, streams_sql
from ledger_risk.sources.keyed_table import KeyedTable
from ledger_risk.sources.tables import LABELS, ROSTER, SAVED_FLAGS, SCORES, TRANSACTIONS
from ledger_risk.sources.versions import VersionStore
from ledger_risk.streaming import accounts, feature_store, flags
from ledger_risk.streaming.feature_store import FeatureStore
from tests.support import (
    assert_same_rows,
    collect_by_account,
    physical_plan,
    collect_records,
    run_sql,
    table,
    write_parquet,
)


class LandingZone:
    """A landing directory that receives a table's rows in two randomly ordered batches."""

    def __init__(self, spark, source, data_dir, landing_dir):
        rows = source.read(spark, data_dir).collect()
        random.Random(11).shuffle(rows)
        self._halves = [rows[::2], rows[1::2]]
        self._spark = spark
        self._source = source
        self._folder = landing_dir

    def deliver(self):
        """Write the next batch and return a streaming DataFrame over the directory."""
        path = self._folder / f"{len(self._halves)}.parquet"
        write_parquet(path, self._source.schema, self._halves.pop())
        return self._source.watch(self._spark, str(self._folder), 1)


def remove_first_commit(location):
    """Delete checkpoint commit files to simulate a crash just after the first batch is written."""
    commits = list(Path(location).rglob("checkpoint/commits/*0*"))
    assert commits
    for commit in commits:
        commit.unlink()


def roster_flags(spark, data_dir):
    roster_df = ROSTER.read(spark, data_dir)
    return lambda stream, location: flags.start_roster_flag_stream(
        stream, roster_df, location
    )


def alerts(spark, data_dir):
    threshold = evaluation.ensemble_threshold(spark, data_dir)
    return lambda stream, location: flags.start_alert_stream(
        stream, threshold, location
    )


JOBS = {
    "STREAM_INGEST_TRANSACTIONS": (
        TRANSACTIONS,
        lambda *_: accounts.ingest_transactions,
    ),
    "STREAM_DAILY_COUNTS": (TRANSACTIONS, lambda *_: accounts.keep_daily_counts),
    "STREAM_TRAILING_WEEK": (TRANSACTIONS, lambda *_: accounts.keep_trailing_weeks),
    "STREAM_ACCOUNT_SUMMARY": (
        TRANSACTIONS,
        lambda *_: accounts.keep_account_summaries,
    ),
    "STREAM_ENDING_BALANCE": (TRANSACTIONS, lambda *_: accounts.keep_ending_balances),
    "STREAM_FLAG_UPDATES": (SAVED_FLAGS, roster_flags),
    "STREAM_ENSEMBLE_ALERTS": (SCORES, alerts),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_after_replay_and_late_data(
    spark, awkward_dir, tmp_path, name
):
    source, job_factory = JOBS[name]
    start_job = job_factory(spark, awkward_dir)
    location = str(tmp_path / "job")
    landing = LandingZone(spark, source, awkward_dir, tmp_path / "landing")

    assert start_job(landing.deliver(), location).wait().count() > 0
    remove_first_commit(location)
    sink_df = start_job(landing.deliver(), location).wait()

    assert_same_rows(
        collect_records(sink_df), run_sql(getattr(streams_sql, name), awkward_dir)
    )


def test_running_job_updates_sink_as_files_arrive(spark, awkward_dir, tmp_path):
    landing = LandingZone(spark, TRANSACTIONS, awkward_dir, tmp_path / "landing")
    job = accounts.keep_daily_counts(
        landing.deliver(), str(tmp_path / "job"), "100 milliseconds"
    )
    try:
        job.queries[0].processAllAvailable()
        landing.deliver()
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    sink_df = KeyedTable.at(spark, f"{tmp_path}/job/table").read()
    assert_same_rows(
        collect_records(sink_df), run_sql(streams_sql.STREAM_DAILY_COUNTS, awkward_dir)
    )


def test_rerunning_completed_backfill_is_idempotent(spark, tiny_dir, tmp_path):
    streams.stream_ending_balance(spark, tiny_dir, str(tmp_path))
    rerun_df = streams.stream_ending_balance(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        collect_records(rerun_df), run_sql(streams_sql.STREAM_ENDING_BALANCE, tiny_dir)
    )


@pytest.mark.parametrize("files, is_copied", [(1, True), (6, False)])
def test_backfill_runs_in_three_micro_batches(
    spark, tiny_dir, tmp_path, files, is_copied
):
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "out"
    txns_df = TRANSACTIONS.read(spark, tiny_dir)
    txns_df.repartition(files).write.parquet(TRANSACTIONS.location(data_dir))

    counts_df = streams.stream_daily_counts(spark, data_dir, str(output_dir))

    assert_same_rows(
        collect_records(counts_df), run_sql(streams_sql.STREAM_DAILY_COUNTS, tiny_dir)
    )
    assert len(list(VersionStore(spark, f"{output_dir}/daily_counts/table"))) == 3
    assert (output_dir / "daily_counts" / "replayed").exists() == is_copied


def test_scoring_recovers_from_crash_between_feature_and_score_writes(
    spark, awkward_dir, tmp_path
):
    matrix_df = features.feature_matrix_from_transactions(spark, awkward_dir)
    detector = fit_detector(
        matrix_df, LABELS.read(spark, awkward_dir), "boosted", Boosted(trees=5)
    )
    landing = LandingZone(spark, TRANSACTIONS, awkward_dir, tmp_path / "landing")
    location = str(tmp_path / "job")

    with patch.object(KeyedTable, "upsert", side_effect=OSError("made-up outage")):
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            flags.start_scoring_stream(landing.deliver(), detector, location).wait()
    sink_df = flags.start_scoring_stream(landing.deliver(), detector, location).wait()

    batch_df = detector.score(matrix_df.where("split_name = 'test'")).select(
        "account_id", "score"
    )
    assert_same_rows(
        collect_records(sink_df.drop("total_transactions")), collect_records(batch_df)
    )


def test_streamed_scores_equal_batch_scores(spark, sample_dir):
    rows = streams.stream_score_accounts(spark, sample_dir).collect()
    count_sql = "SELECT account_id, count(*) AS n FROM bank_txns WHERE split_name = 'test' GROUP BY 1"
    expected = {row["account_id"]: row["n"] for row in run_sql(count_sql, sample_dir)}
    expected.pop(None, None)
    assert {row.account_id: row.total_transactions for row in rows} == expected
    assert [row.score for row in rows] == pytest.approx(
        [row.batch_score for row in rows], abs=1e-6
    )
    assert rows[0].val_roc_auc >= 0.8


def make_deposits_df(spark, *rows):
    txn_rows = [
        (n, "test", a, h, "CASH_IN", None, 1.0 + n, 0.0, 5.0 * n, 0) for n, a, h in rows
    ]
    return table(spark, schemas.TRANSACTIONS, txn_rows)


def test_merge_rewrites_only_changed_accounts(spark, tmp_path):
    first_df = make_deposits_df(
        spark, (1, "idle", 0), (2, "fading", 250), (3, "busy", 400), (4, "calm", 399)
    )
    second_df = make_deposits_df(
        spark, (3, "busy", 400), (5, "busy", 30), (6, "new", 480)
    )
    store = FeatureStore(VersionStore(spark, str(tmp_path)))
    store.merge(first_df, "first")
    with patch.object(KeyedTable, "write_version", side_effect=OSError), pytest.raises(
        OSError
    ):
        store.merge(second_df, "second")
    store.merge(second_df, "second")

    assert set(collect_by_account(store.table.last_written())) == {
        "busy",
        "new",
        "fading",
    }
    expected_df = features_with_summary(first_df.union(second_df).distinct())
    assert_same_rows(
        collect_records(store.table.read().select(*expected_df.columns)),
        collect_records(expected_df),
    )

    store.merge(second_df, "second")
    assert store.table.last_written().count() == 0


def test_single_account_merge_prunes_other_buckets(spark, tmp_path):
    store = FeatureStore(VersionStore(spark, str(tmp_path)), buckets=16)
    store.merge(
        make_deposits_df(spark, *((n, f"C{n % 50}", n) for n in range(200))), "first"
    )
    [history_dir] = tmp_path.glob("v*/transactions")
    bucket = (
        spark.read.parquet(str(history_dir)).where("account_id = 'C7'").first().bucket
    )
    other_files = [
        f
        for f in history_dir.glob("*/*.parquet")
        if f.parent.name != f"bucket={bucket}"
    ]
    assert len(other_files) > 10
    for file in other_files:
        file.write_text("made-up damage, which fails any job that opens this file")

    store.merge(make_deposits_df(spark, (500, "C7", 3)), "second")
    [row] = store.table.last_written().collect()
    assert (row.account_id, row.total_transactions, row.first_delivery) == (
        "C7",
        5,
        "first",
    )


def test_transaction_history_is_compacted(spark, tmp_path):
    store = FeatureStore(VersionStore(spark, str(tmp_path)), buckets=1)
    rows = [(n, "C1", 5 - n) for n in range(5)]
    with patch.object(feature_store, "spool", wraps=feature_store.spool) as spool_spy:
        for n, row in enumerate(rows):
            store.merge(make_deposits_df(spark, row, rows[0]).distinct(), str(n))
    parts = {Path(file).parents[1] for file in spool_spy.call_args.args[0].inputFiles()}
    assert sorted(part.name for part in parts) == ["merged-1", "transactions"]
    expected_df = features_with_summary(make_deposits_df(spark, *rows))
    assert_same_rows(
        collect_records(store.table.read().select(*expected_df.columns)),
        collect_records(expected_df),
    )


def test_summary_state_stores_one_row_of_counts_per_account_day(
    spark, tiny_dir, tmp_path
):
    streams.stream_account_summary(spark, tiny_dir, str(tmp_path))
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/account_summaries/checkpoint"
    )
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {"bigint"}
    assert state_df.count() == len(run_sql(streams_sql.STREAM_DAILY_COUNTS, tiny_dir))


def test_ingest_limits_files_per_day_regardless_of_input_partitions(
    spark, tiny_dir, tmp_path
):
    TRANSACTIONS.read(spark, tiny_dir).repartition(8).write.parquet(
        f"{tmp_path}/landing"
    )
    txn_stream = TRANSACTIONS.watch(spark, f"{tmp_path}/landing")
    accounts.ingest_transactions(txn_stream, str(tmp_path), files_per_day=2).wait()
    assert (
        max(
            Counter(
                file.parent for file in tmp_path.glob("table/**/*.parquet")
            ).values()
        )
        <= 2
    )


def test_skewed_roster_account_uses_broadcast_join(spark, tmp_path, as_if_huge):
    roster_df = table(
        spark, schemas.FLAGS, [(n, f"C{n * (n % 3)}", None) for n in range(90)]
    )
    write_parquet(
        tmp_path / "landing" / "1.parquet", schemas.FLAGS, [(1, "C0", 1), (2, "C1", 1)]
    )
    flag_stream = SAVED_FLAGS.watch(spark, f"{tmp_path}/landing")
    with patch.object(
        KeyedTable, "upsert", autospec=True, side_effect=KeyedTable.upsert
    ) as upsert_spy:
        sink_df = flags.start_roster_flag_stream(
            flag_stream, roster_df, f"{tmp_path}/job"
        ).wait()
    assert "BroadcastHashJoin" in physical_plan(upsert_spy.call_args.args[1])
    assert sink_df.where("fraudster = 1").count() == 31
