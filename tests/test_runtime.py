"""Tests for the shared directory, spool cleanup, broadcast threshold and concurrent actions."""

from unittest.mock import MagicMock

import pytest

from ledger_risk import runtime
from ledger_risk.runtime import session_settings
from ledger_risk.sources import filesystem
from tests.support import physical_plan, list_spool_folders


def make_session_without_shared_folder(master):
    spark = MagicMock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_spool_writes_to_shared_dir(spark):
    files = runtime.spool(spark.range(3)).inputFiles()
    assert files and all(
        runtime.get_shared_dir(spark).split(":")[-1] in file for file in files
    )


def test_delete_spools_accepts_only_spooled_dataframes(spark):
    spooled_df = runtime.spool(spark.range(3))
    file = spooled_df.inputFiles()[0]
    with pytest.raises(KeyError):
        runtime.delete_spools(spark.read.parquet(file))
    assert filesystem.exists(spark, file)
    runtime.delete_spools(spooled_df)
    assert not filesystem.exists(spark, file)


def test_self_cleaning_keeps_only_result_spool(spark):
    @runtime.self_cleaning
    def double_ids(df):
        runtime.delete_spools(runtime.spool(df))
        return runtime.spool(df).selectExpr("2 * id AS id")

    input_df = runtime.spool(spark.range(3))
    before = list_spool_folders(spark)
    result_df = runtime.self_cleaning(lambda df: double_ids(double_ids(df)))(input_df)
    assert sorted(row.id for row in result_df.collect()) == [0, 4, 8]
    assert (
        before < list_spool_folders(spark)
        and len(list_spool_folders(spark) - before) == 1
    )


def test_self_cleaning_does_not_take_ownership_of_returned_input(spark):
    input_df = runtime.spool(spark.range(3))
    identity = runtime.self_cleaning(lambda df: df)
    assert (
        runtime.self_cleaning(lambda: identity(input_df).count())()
        == input_df.count()
        == 3
    )


def test_self_cleaning_deletes_spools_on_failure(spark):
    before = list_spool_folders(spark)
    with pytest.raises(ZeroDivisionError):
        runtime.self_cleaning(lambda: runtime.spool(spark.range(3)).count() / 0)()
    assert list_spool_folders(spark) == before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_session_without_shared_folder(master))


def test_local_session_gets_default_checkpoint_dir():
    spark = make_session_without_shared_folder("local[2]")
    shared_dir = runtime.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


@pytest.mark.parametrize("rows, is_broadcast", [(1000, True), (10**9, False)])
def test_broadcasts_only_tables_within_threshold(spark, rows, is_broadcast):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = spark.range(10).join(
            runtime.broadcast_if_small(spark.range(rows), rows), "id"
        )
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, [spark.range(n).count for n in (5, 1, 3)]
    ) == [5, 1, 3]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
