"""Maintain account-level tables from a stream of transactions.

Transactions can arrive days late and must still be included, so there is no watermark. Additive
counts accumulate in the target table and are stateless. The other jobs keep a few values per
account or period in the state store, which lasts only as long as the month's checkpoint. All
aggregates use map-side partial aggregation, so a hot account key does not overload a task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import ACCOUNT_KEY, DAYS_PER_MONTH, HOURS_PER_DAY
from ledger_risk.functions.calendar import hour_of_day
from ledger_risk.operators import profiles
from ledger_risk.operators.summary import build_merge_aggs, build_base_aggs
from ledger_risk.operators.transactions import (
    clean_account_txns,
    with_day_index,
    with_overdraft_flag,
    replace_nan_with_null,
)
from ledger_risk.runtime import get_shuffle_partitions
from ledger_risk.schemas import SUMMARY_METRICS
from ledger_risk.streaming.sinks import (
    StreamJob,
    accumulate_into_table,
    append_to_table,
    upsert_into_table,
)


def ingest_transactions(
    txns: DataFrame,
    location: str,
    interval: str | None = None,
    files_per_day: int | None = None,
) -> StreamJob:
    """Append transactions to a table partitioned by split and day, quarantining null account IDs.

    A single query writes both the ``quarantined=false`` and ``quarantined=true`` partitions;
    quarantined rows are not partitioned by day. Each micro-batch adds at most ``files_per_day``
    files per split and day, which defaults to 1/30 of the shuffle partition count.
    """
    num_files = files_per_day or math.ceil(
        get_shuffle_partitions(txns.sparkSession) / DAYS_PER_MONTH
    )
    partition_cols = ("quarantined", "split_name", "day_index")
    partitioned_txns = (
        with_day_index(replace_nan_with_null(with_overdraft_flag(txns)))
        .withColumn("quarantined", F.isnull("account_id"))
        .withColumn("day_index", F.expr("IF(quarantined, NULL, day_index)"))
        .repartition(*partition_cols, F.pmod(F.xxhash64("txn_seq"), F.lit(num_files)))
    )
    job = append_to_table(partitioned_txns, location, interval, partition_cols)
    return StreamJob(job.queries, lambda: with_day_index(job.read()))


def keep_daily_counts(
    txns: DataFrame, location: str, interval: str | None = None
) -> StreamJob:
    """Maintain transaction counts per account and active day."""
    return accumulate_into_table(
        txns, location, interval, (*ACCOUNT_KEY, "day_index"), profiles.daily_counts
    )


def keep_trailing_weeks(
    txns: DataFrame, location: str, interval: str | None = None
) -> StreamJob:
    """Maintain rolling 7-day transaction and round-amount counts per account and ``end_day``."""
    return accumulate_into_table(
        txns, location, interval, (*ACCOUNT_KEY, "end_day"), profiles.trailing_weeks
    )


def keep_ending_balances(
    txns: DataFrame, location: str, interval: str | None = None
) -> StreamJob:
    """Maintain each account's latest balance. Late rows with an earlier hour don't overwrite it."""
    return upsert_into_table(
        profiles.ending_balance(txns), location, interval, ACCOUNT_KEY
    )


def keep_account_summaries(
    txns: DataFrame, location: str, interval: str | None = None
) -> StreamJob:
    """Maintain the twelve summary metrics for each account.

    Ten are merged into the target table on each micro-batch, and are stored as null until they have
    input values. Only the peak frequencies need streaming state: one row of hourly counts per
    account and active day. Counts never decrease, so each peak is the maximum value emitted so far.
    """
    clean_txns = clean_account_txns(txns)
    hour_cols = [f"hour_{hour}" for hour in range(HOURS_PER_DAY)]
    hour_expr = hour_of_day(F.col("txn_hour"))
    daily_frequencies = (
        with_day_index(clean_txns.where("txn_hour IS NOT NULL"))
        .groupBy(*ACCOUNT_KEY, "day_index")
        .agg(
            *(
                F.count_if(hour_expr == hour).alias(name)
                for hour, name in enumerate(hour_cols)
            )
        )
        .withColumns(
            {"in_hour": F.greatest(*hour_cols), "in_day": sum(map(F.col, hour_cols))}
        )
        .select(*ACCOUNT_KEY, "in_hour", "in_day")
    )
    batch_aggs = {
        **build_base_aggs(),
        "num_transactions": "count_if(in_day IS NULL)",
        "amount_count": "count(amount)",
        "max_freq_h": "max(in_hour)",
        "max_freq_d": "max(in_day)",
    }
    metrics = [F.expr(sql).alias(name) for name, sql in batch_aggs.items()]
    job = upsert_into_table(
        clean_txns.unionByName(daily_frequencies, allowMissingColumns=True),
        location,
        interval,
        ACCOUNT_KEY,
        to_rows=lambda batch_df: batch_df.groupBy(*ACCOUNT_KEY).agg(*metrics),
        combine=build_merge_aggs(),
    )
    return StreamJob(
        job.queries,
        lambda: job.read().select(*ACCOUNT_KEY, *SUMMARY_METRICS).na.fill(0),
    )
