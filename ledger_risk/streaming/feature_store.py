"""A persisted feature table that is updated incrementally, one delivery at a time.

Medians, distinct counts and velocities cannot be updated from their previous values, so the store
also keeps the transactions, bucketed by account. A delivery reads only the affected buckets and
recomputes only its own accounts. When it advances a split's latest day, only the two last-week
features are recomputed for the other accounts.

Each delivery appends a segment to the history, and every few segments of one generation are
compacted into one of the next, so the segment count is logarithmic in the number of deliveries.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledger_risk import schemas
from ledger_risk.domain import ACCOUNT_KEY
from ledger_risk.operators.features import (
    DEFAULT_RULES,
    FeatureRules,
    features_with_summary,
)
from ledger_risk.operators.slicing import look_up
from ledger_risk.operators.transactions import (
    is_recent,
    collect_split_stats,
    with_overdraft_flag,
)
from ledger_risk.runtime import (
    broadcast_if_small,
    self_cleaning,
    get_shuffle_partitions,
    spool,
)
from ledger_risk.schemas import INT, STRING, build_schema
from ledger_risk.sources import filesystem
from ledger_risk.sources.keyed_table import KeyedTable
from ledger_risk.sources.outputs import write_table
from ledger_risk.sources.versions import VersionStore

_STATE = "state.json"
_HISTORY = StructType(
    [*schemas.TRANSACTIONS, *build_schema(turn=INT, delivery=STRING, bucket=INT)]
)
_PARTS_TO_MERGE = 4


class _HistorySegment(NamedTuple):
    """A transaction history folder, relative to the store, and its ``txn_seq`` range."""

    folder: str
    generation: int
    first_seq: int
    last_seq: int


class _StoreState(NamedTuple):
    buckets: int
    turn: int
    latest_days: dict[str, int]
    parts: list[_HistorySegment]


class FeatureStore:
    """Stores each account's features, summary metrics, and first and last delivery names.

    ``buckets`` defaults to the session's shuffle partition count and is fixed at store creation.
    """

    def __init__(
        self,
        versions: VersionStore,
        rules: FeatureRules = DEFAULT_RULES,
        buckets: int | None = None,
    ):
        self.table = KeyedTable(versions, ACCOUNT_KEY)
        self._spark = versions.spark
        self._versions = versions
        self._rules = rules
        self._buckets = buckets or get_shuffle_partitions(versions.spark)

    @self_cleaning
    def merge(
        self, delivery: DataFrame, name: str, batch_id: int | None = None
    ) -> None:
        """Append a delivery's transactions and update the features in a single version.

        Rows whose ``txn_seq`` is already stored are skipped, so merging a delivery is idempotent.
        """
        state = self._state()
        rows = self._not_yet_in(state.parts, with_overdraft_flag(delivery)).select(
            *schemas.TRANSACTIONS.names,
            F.lit(state.turn).alias("turn"),
            F.lit(name).alias("delivery"),
            F.expr(f"int(pmod(xxhash64(account_id), {state.buckets})) AS bucket"),
        )
        with self._versions.publish(batch_id) as folder:
            version = folder.rpartition("/")[2]
            new_txns = self._write(rows, f"{version}/transactions")
            row_count, delivery_days = collect_split_stats(new_txns)
            latest_days = state.latest_days | {
                split: max(day, state.latest_days.get(split, day))
                for split, day in delivery_days.items()
            }
            stats = new_txns.selectExpr(
                "min(txn_seq)", "max(txn_seq)", "collect_set(bucket)"
            )
            *seq_range, buckets = stats.first()
            affected_keys, history = (
                broadcast_if_small(new_txns.select(*ACCOUNT_KEY).distinct(), row_count),
                [],
            )
            if state.parts:
                bucket_txns = self._read(state.parts).where(
                    F.col("bucket").isin(buckets)
                )
                history = [
                    spool(
                        look_up(bucket_txns, affected_keys, ACCOUNT_KEY[::-1], "semi")
                    )
                ]
            changes = self._recomputed(
                reduce(DataFrame.unionByName, history, new_txns), latest_days
            )
            if state.parts and latest_days != state.latest_days:
                changes = changes.unionByName(
                    self._recounted(state.parts, affected_keys, latest_days)
                )
            self.table.write_version(changes, folder)

            new_parts = (
                [_HistorySegment(f"{version}/transactions", 0, *seq_range)]
                if row_count
                else []
            )
            parts = self._compacted([*state.parts, *new_parts], version)
            new_state = _StoreState(state.buckets, state.turn + 1, latest_days, parts)
            filesystem.create_text_file(
                self._spark, f"{folder}/{_STATE}", json.dumps(new_state._asdict())
            )

    def _recomputed(self, rows: DataFrame, latest_days: Mapping[str, int]) -> DataFrame:
        agg_exprs = {
            "first_delivery": "min_by(delivery, turn)",
            "last_delivery": "max_by(delivery, turn)",
        }
        deliveries = rows.groupBy(*ACCOUNT_KEY).agg(
            *(F.expr(sql).alias(n) for n, sql in agg_exprs.items())
        )
        return features_with_summary(rows, self._rules, latest_days).join(
            deliveries, list(ACCOUNT_KEY)
        )

    def _recounted(
        self,
        parts: Sequence[_HistorySegment],
        affected_keys: DataFrame,
        latest_days: Mapping[str, int],
    ) -> DataFrame:
        """Return updated rows for accounts outside the delivery whose last-week count dropped."""
        recent_counts = (
            self._read(parts)
            .where(is_recent(latest_days, self._rules.recent_days))
            .groupBy(*ACCOUNT_KEY)
            .agg(F.expr("count(*) AS recent"))
        )
        return (
            self.table.read()
            .join(affected_keys, list(ACCOUNT_KEY), "anti")
            .join(recent_counts, list(ACCOUNT_KEY), "left")
            .where("last_week_transactions != coalesce(recent, 0)")
            .selectExpr(
                "* EXCEPT (recent, last_week_transactions, last_week_transaction_ratio)",
                "coalesce(recent, 0) AS last_week_transactions",
                "coalesce(recent, 0) / total_transactions AS last_week_transaction_ratio",
            )
        )

    def _not_yet_in(
        self, parts: Sequence[_HistorySegment], delivery: DataFrame
    ) -> DataFrame:
        """Drop already stored rows. Deliveries rarely overlap, so this seldom reads a segment."""
        if not parts:
            return delivery
        range_exprs = ("coalesce(min(txn_seq), 0)", "coalesce(max(txn_seq), 0)")
        min_seq, max_seq = delivery.selectExpr(*range_exprs).first()
        overlapping = [
            part
            for part in parts
            if part.first_seq <= max_seq and min_seq <= part.last_seq
        ]
        if not overlapping:
            return delivery
        stored = self._read(overlapping).where(
            F.col("txn_seq").between(min_seq, max_seq)
        )
        return delivery.join(stored.select("txn_seq"), "txn_seq", "anti")

    def _compacted(
        self, parts: list[_HistorySegment], version: str
    ) -> list[_HistorySegment]:
        older = parts[:-_PARTS_TO_MERGE]
        newest = parts[-_PARTS_TO_MERGE:]
        if (
            len(newest) < _PARTS_TO_MERGE
            or newest[0].generation != newest[-1].generation
        ):
            return parts
        generation = newest[0].generation + 1
        min_seq = min(p.first_seq for p in newest)
        max_seq = max(p.last_seq for p in newest)
        merged = _HistorySegment(
            f"{version}/merged-{generation}", generation, min_seq, max_seq
        )
        self._write(self._read(newest), merged.folder)
        return self._compacted([*older, merged], version)

    def _write(self, rows: DataFrame, folder: str) -> DataFrame:
        location = f"{self._versions.location}/{folder}"
        return write_table(rows.hint("rebalance", "bucket"), location, "bucket")

    def _read(self, parts: Sequence[_HistorySegment]) -> DataFrame:
        reader = self._spark.read.schema(_HISTORY)
        root = self._versions.location
        return reduce(
            DataFrame.union, (reader.parquet(f"{root}/{part.folder}") for part in parts)
        )

    def _state(self) -> _StoreState:
        current = self._versions.current()
        if current is None:
            return _StoreState(self._buckets, 0, {}, [])
        state_json = filesystem.read_text(self._spark, f"{current.folder}/{_STATE}")
        state = _StoreState(**json.loads(state_json))
        return state._replace(parts=[_HistorySegment(*part) for part in state.parts])
