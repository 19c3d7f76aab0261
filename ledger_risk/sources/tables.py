"""Typed input tables, each stored as a Parquet file or directory in a shared data directory."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledger_risk import schemas
from ledger_risk.sources import filesystem


@dataclass(frozen=True)
class InputTable:
    """An input table's name, declared schema and optional columns."""

    name: str
    schema: StructType
    optional_columns: tuple[str, ...] = ()

    def location(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the table exists in ``data_dir``."""
        return filesystem.exists(spark, self.location(data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table using its declared schema.

        The Parquet reader silently fills missing columns with nulls, so the stored columns are
        validated first. Missing optional columns are omitted; missing required ones raise an error.
        """
        location = self.location(data_dir)
        stored_cols = set(spark.read.parquet(location).columns)
        missing_cols = set(self.schema.names) - stored_cols - set(self.optional_columns)
        if missing_cols:
            raise ValueError(
                f"{location} lacks the columns {', '.join(sorted(missing_cols))}"
            )
        read_schema = StructType(
            [field for field in self.schema if field.name in stored_cols]
        )
        return spark.read.schema(read_schema).parquet(location)

    def watch(
        self,
        spark: SparkSession,
        source_dir: str,
        max_files_per_trigger: int | None = None,
    ) -> DataFrame:
        """Stream the Parquet files arriving in ``source_dir`` using this table's schema."""
        reader = spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source_dir)


TRANSACTIONS = InputTable(
    "bank_txns", schemas.TRANSACTIONS, ("unauthorized_overdraft",)
)
SUMMARIES = InputTable("supplied_summaries", schemas.SUMMARIES)
LABELS = InputTable("account_labels", schemas.LABELS)
ROSTER = InputTable("account_roster", schemas.FLAGS)
SAVED_FLAGS = InputTable("saved_flags", schemas.FLAGS)
SCORES = InputTable("model_scores", schemas.SCORES)
CSV_LINES = InputTable("csv_lines", schemas.LINES)


class MonthlyTables(NamedTuple):
    """The input tables used to build features and flag accounts for one month."""

    transactions: InputTable
    summaries: InputTable
    roster: InputTable


FIRST_MONTH = MonthlyTables(TRANSACTIONS, SUMMARIES, ROSTER)
LATER_MONTH = MonthlyTables(
    replace(TRANSACTIONS, name="later_txns"),
    replace(SUMMARIES, name="later_summaries"),
    replace(ROSTER, name="later_roster"),
)
