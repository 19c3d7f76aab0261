"""Atomically replace outputs at a fixed location.

New output is staged in a sibling ``_unfinished`` directory and moved into place once fully written.
The previous output is archived in ``_superseded``; nothing is deleted. An output is committed by
its ``_COMPLETE`` marker, which is written last so the protocol also works on object stores, where a
rename is a copy. A failure during staging leaves the existing output unchanged, and a rerun after
any failure produces one complete output. Concurrent writers to a location are not supported.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.runtime import new_work_dir
from ledger_risk.sources import filesystem

COMPLETE_MARKER = "_COMPLETE"

# Distinguishes directories published by this module, even partially, from unrelated ones.
_STAGED = "_STAGED"


@dataclass(frozen=True)
class Output:
    """An output directory whose contents are replaced atomically."""

    spark: SparkSession
    location: str

    @classmethod
    def of_job(cls, spark: SparkSession, output_dir: str | None, name: str) -> Output:
        """Return the output at the path given by :func:`resolve_job_location`."""
        return cls(spark, resolve_job_location(spark, output_dir, name))

    def is_complete(self) -> bool:
        """Return whether a committed output exists at the location."""
        return filesystem.exists(self.spark, f"{self.location}/{COMPLETE_MARKER}")

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a staging directory and commit it as the output if the block succeeds."""
        spark, location = self.spark, self.location
        target_exists = filesystem.exists(spark, location)
        if target_exists and not filesystem.exists(spark, f"{location}/{_STAGED}"):
            raise FileExistsError(f"{location} exists and is not an earlier output")
        parent, _, name = location.rstrip("/").rpartition("/")
        dir_name = f"{name}-{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"{parent or '.'}/_unfinished/{dir_name}"
        archive_dir = f"{parent or '.'}/_superseded/{dir_name}"
        yield staging_dir
        filesystem.create_text_file(spark, f"{staging_dir}/{_STAGED}", "")
        if target_exists:
            filesystem.rename_dir(spark, location, archive_dir)
        filesystem.rename_dir(spark, staging_dir, location)
        filesystem.create_text_file(spark, f"{location}/{COMPLETE_MARKER}", "")

    def replace_table(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Publish ``rows`` as Parquet and return the stored table."""
        with self.publish() as staging_dir:
            write_table(rows, staging_dir, *partition_by)
        return read_with_matching_schema(rows, self.location)


def resolve_job_location(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``output_dir/name``, or a new work directory if ``output_dir`` is not set."""
    return f"{output_dir}/{name}" if output_dir else new_work_dir(spark, name)


def write_table(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and read them back."""
    rows.write.parquet(folder, partitionBy=list(partition_by) or None)
    return read_with_matching_schema(rows, folder)


def read_with_matching_schema(rows: DataFrame, folder: str) -> DataFrame:
    """Read the Parquet table in ``folder``, which may be empty, using the schema of ``rows``."""
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(folder)
        .selectExpr(*rows.columns)
    )
