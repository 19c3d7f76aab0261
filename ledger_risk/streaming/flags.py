"""Streaming jobs that keep scores, alerts and flags up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledger_risk.domain import TEST
from ledger_risk.models.detector import Detector
from ledger_risk.operators.ensemble import predict_ensemble
from ledger_risk.operators.labels import filter_splits
from ledger_risk.operators.matrix import pack_derived_features
from ledger_risk.operators.roster import get_latest_flags
from ledger_risk.operators.slicing import slice_skewed_groups
from ledger_risk.runtime import broadcast_if_small, materialize
from ledger_risk.schemas import BIGINT, DOUBLE, FEATURE_NAMES, STRING, build_schema
from ledger_risk.sources.keyed_table import KeyedTable
from ledger_risk.sources.versions import VersionStore
from ledger_risk.streaming.feature_store import FeatureStore
from ledger_risk.streaming.sinks import (
    StreamJob,
    append_to_table,
    build_stream_writer,
    upsert_into_table,
)

_SCORES_SCHEMA = build_schema(
    account_id=STRING, total_transactions=BIGINT, score=DOUBLE
)


def start_roster_flag_stream(
    flags: DataFrame, roster: DataFrame, location: str, interval: str | None = None
) -> StreamJob:
    """Maintain each roster row's flag: its account's latest by position, defaulting to 0."""
    roster_keys = roster.select("row_pos", "account_id")
    sliced_roster = slice_skewed_groups(roster_keys, ["account_id"])

    def to_roster_rows(changed: DataFrame) -> DataFrame:
        changed = materialize(changed)
        return sliced_roster.look_up(
            broadcast_if_small(changed, changed.count()), "inner"
        ).selectExpr(
            "row_pos", "account_id", "coalesce(fraudster, 0) AS fraudster", "updates"
        )

    return upsert_into_table(
        get_latest_flags(flags),
        location,
        interval,
        ["row_pos", "account_id"],
        to_rows=to_roster_rows,
        initial=roster_keys.selectExpr("*", "0 AS fraudster", "0L AS updates"),
    )


def start_alert_stream(
    scores: DataFrame, threshold: float, location: str, interval: str | None = None
) -> StreamJob:
    """Append one alert per test account whose mean probability reaches the threshold."""
    flagged = predict_ensemble(filter_splits(scores, TEST), threshold).where(
        "fraudster = 1"
    )
    return append_to_table(flagged.drop("fraudster"), location, interval)


def start_scoring_stream(
    txns: DataFrame, detector: Detector, location: str, interval: str | None = None
) -> StreamJob:
    """Maintain each test account's fraud probability over its full transaction history.

    The detector must have been trained on summaries derived from transactions. Each batch rescores
    only the accounts whose features changed.
    """
    spark = txns.sparkSession
    store = FeatureStore(VersionStore(spark, f"{location}/features"))
    table = KeyedTable(
        VersionStore(spark, f"{location}/table"), ["account_id"], _SCORES_SCHEMA
    )
    txn_count_expr = f"bigint(features[{FEATURE_NAMES.index('total_transactions')}]) AS total_transactions"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if not store.table.has_batch(batch_id):
            store.merge(batch, str(batch_id), batch_id)
        if not table.has_batch(batch_id):
            changed = pack_derived_features(store.table.last_written()).selectExpr(
                "*", txn_count_expr
            )
            table.upsert(
                detector.score(changed).select(*_SCORES_SCHEMA.names), batch_id
            )

    writer = build_stream_writer(filter_splits(txns, TEST), location, interval)
    return StreamJob([writer.foreachBatch(apply_batch).start()], table.read)
