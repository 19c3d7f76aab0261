"""A merge-on-read Parquet table, for deployments without a table format that supports upserts.

Each upsert writes only the changed rows as a new version, and reads return the latest row per key.
The table is periodically compacted into a full snapshot to limit how many versions a read merges.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledger_risk.runtime import create_literal_df
from ledger_risk.sources import filesystem
from ledger_risk.sources.versions import VersionStore

_CHANGES = "changes"
_WHOLE = "whole"
_DEFINITION = "table.json"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table with one row per key.

    ``combine`` maps columns to SQL aggregates that accumulate upserted values instead of
    overwriting them. Without a ``schema``, the table cannot be read until it has been written.
    """

    versions: VersionStore
    keys: Sequence[str]
    schema: StructType | None = None
    combine: Mapping[str, str] = field(default_factory=dict)
    max_layers: int = 12

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> KeyedTable:
        """Open an existing table using the keys and merge rules in its metadata."""
        versions = VersionStore(spark, location)
        metadata_json = filesystem.read_text(
            spark, f"{versions.current_folder()}/{_DEFINITION}"
        )
        return cls(versions, **json.loads(metadata_json))

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        layers = self._layers()
        if layers:
            return self._merge(layers)
        if self.schema is None:
            raise FileNotFoundError(
                f"No complete table is stored at {self.versions.location}"
            )
        return create_literal_df(self.versions.spark, [], self.schema)

    def last_written(self) -> DataFrame:
        """Read the latest version, which includes every row changed by the last upsert."""
        return self._layers()[0]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        current = self.versions.current()
        return current is not None and current.number >= batch_id

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Atomically insert or update rows. ``changes`` must not contain duplicate keys."""
        with self.versions.publish(batch_id) as version_dir:
            self.write_version(changes, version_dir)

    def write_version(self, changes: DataFrame, version_dir: str) -> None:
        """Write an upsert to ``version_dir``, for the caller to commit along with other data."""
        layers = self._layers()
        if len(layers) < self.max_layers:
            changes.write.parquet(f"{version_dir}/{_CHANGES}")
        else:
            self._merge([changes, *layers]).write.parquet(f"{version_dir}/{_WHOLE}")
        metadata_json = json.dumps({"keys": self.keys, "combine": self.combine})
        filesystem.create_text_file(
            self.versions.spark, f"{version_dir}/{_DEFINITION}", metadata_json
        )

    def _layers(self) -> list[DataFrame]:
        """Load versions, newest first, back to and including the latest full snapshot."""
        spark = self.versions.spark
        schema = self.schema
        layers = []
        for version in self.versions:
            is_snapshot = filesystem.exists(spark, f"{version.folder}/{_WHOLE}")
            data_dir = f"{version.folder}/{_WHOLE if is_snapshot else _CHANGES}"
            layers.append(spark.read.load(data_dir, "parquet", schema))
            schema = layers[-1].schema
            if is_snapshot:
                break
        return layers

    def _merge(self, layers: Sequence[DataFrame]) -> DataFrame:
        if len(layers) == 1:
            return layers[0]
        columns = layers[0].columns
        ranked_dfs = (
            layer.selectExpr(*columns, f"{age} AS _age")
            for age, layer in enumerate(layers)
        )
        aggs = (
            f"{self.combine.get(name, f'min_by({name}, _age)')} AS {name}"
            for name in columns
            if name not in self.keys
        )
        merged_df = (
            reduce(DataFrame.union, ranked_dfs)
            .groupBy(*self.keys)
            .agg(*map(F.expr, aggs))
        )
        return merged_df.selectExpr(*columns)
