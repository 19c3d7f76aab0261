"""Backfill by replaying a stored table through a streaming job in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.sources.tables import InputTable
from ledger_risk.sources.versions import VersionStore

_MIN_ROWS_PER_TASK = 25_000


def replay_as_stream(
    spark: SparkSession,
    table: InputTable,
    data_dir: str,
    location: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream a stored table in about ``num_batches`` batches, for the job at ``location``.

    A batch consists of whole files. A table with enough files is read in place. Otherwise it is
    first copied into smaller staging files, which a resumed job reuses.
    """
    folder = table.location(data_dir)
    df = table.read(spark, data_dir)
    staging = VersionStore(spark, f"{location}/replayed")
    if staging.current() or len(df.inputFiles()) < max(num_batches, 2):
        folder = _write_replay_files(df, staging, num_batches)
    num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return table.watch(spark, folder, math.ceil(num_files / num_batches)).select(
        *df.columns
    )


def _write_replay_files(df: DataFrame, staging: VersionStore, num_batches: int) -> str:
    """Write enough files for every batch to use the cluster's parallelism, without shuffling."""
    if staging.current() is None:
        rows_per_batch = math.ceil(df.count() / num_batches)
        num_cores = staging.spark.sparkContext.defaultParallelism
        num_tasks = max(1, min(num_cores, rows_per_batch // _MIN_ROWS_PER_TASK))
        with staging.publish() as folder:
            df.write.option(
                "maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)
            ).parquet(folder)
    return staging.current_folder()
