"""Streaming sinks that write to tables with exactly-once semantics.

A job stores its checkpoint and tables under one location, and resumes when restarted there.
Without an ``interval`` a job processes the available data and stops; with one it keeps running.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledger_risk.sources.keyed_table import KeyedTable
from ledger_risk.sources.versions import VersionStore


@dataclass(frozen=True)
class StreamJob:
    """A handle to running queries, with a function that reads their stored result at any time."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait until the job stops and return the stored result. A failed query stops the rest."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job. It can be resumed later."""
        for query in self.queries:
            query.stop()


def build_stream_writer(
    df: DataFrame, location: str, interval: str | None
) -> DataStreamWriter:
    """Return a writer configured with the job's checkpoint location and trigger."""
    writer = df.writeStream.option("checkpointLocation", f"{location}/checkpoint")
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def append_to_table(
    df: DataFrame, location: str, interval: str | None, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append a stream to a Parquet table, whose commit log hides the files of a failed batch."""
    table_path = f"{location}/table"
    writer = build_stream_writer(df, location, interval).partitionBy(*partition_by)
    return StreamJob(
        [writer.format("parquet").start(table_path)],
        lambda: df.sparkSession.read.schema(df.schema)
        .parquet(table_path)
        .select(*df.columns),
    )


def accumulate_into_table(
    df: DataFrame,
    location: str,
    interval: str | None,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Apply ``aggregate`` to each batch and add the result to a keyed table's running totals.

    The stream itself is stateless, so it needs no state eviction and never drops late rows.
    """
    schema = aggregate(df).schema.toNullable()
    sum_exprs = {name: f"sum({name})" for name in schema.names if name not in keys}
    table = KeyedTable(
        _get_table_versions(df.sparkSession, location), keys, schema, sum_exprs
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            table.upsert(aggregate(batch), batch_id)

    writer = build_stream_writer(df, location, interval)
    return StreamJob([writer.foreachBatch(apply_batch).start()], table.read)


def upsert_into_table(
    aggregated: DataFrame,
    location: str,
    interval: str | None,
    keys: Sequence[str],
    *,
    to_rows: Callable[[DataFrame], DataFrame] = lambda changed: changed,
    combine: Mapping[str, str] | None = None,
    initial: DataFrame | None = None,
) -> StreamJob:
    """Upsert the changed groups of a streaming aggregate into a keyed table after each batch.

    ``to_rows`` converts changed groups into table rows, and ``initial`` seeds a new table.
    Version numbers derive from batch IDs, so a replayed batch is detected and not applied again.
    """
    spark = aggregated.sparkSession
    schema = (to_rows(aggregated) if initial is None else initial).schema.toNullable()
    table = KeyedTable(
        _get_table_versions(spark, location), keys, schema, combine or {}
    )
    if initial is not None and not table.has_batch(0):
        table.upsert(initial, 0)

    def apply_batch(changed: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id + 1):
            # The batch must still run to commit the aggregation state.
            changed.write.format("noop").mode("append").save()
        else:
            table.upsert(to_rows(changed), batch_id + 1)

    writer = build_stream_writer(aggregated, location, interval).outputMode("update")
    return StreamJob([writer.foreachBatch(apply_batch).start()], table.read)


def _get_table_versions(spark: SparkSession, location: str) -> VersionStore:
    return VersionStore(spark, f"{location}/table")
