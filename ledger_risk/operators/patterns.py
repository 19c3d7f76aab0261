"""Reports on known laundering patterns, for investigators. None of them needs a model."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_risk.domain import ACCOUNT_KEY, HOURS_PER_DAY, SPLITS, TRAIN
from ledger_risk.operators import profiles
from ledger_risk.operators.features import attach_features
from ledger_risk.operators.labels import filter_splits
from ledger_risk.operators.slicing import look_up, add_running_columns
from ledger_risk.operators.transactions import (
    IS_REFUSED,
    clean_account_txns,
    filter_action,
    time_features,
)
from ledger_risk.runtime import broadcast_if_small, materialize, spool


def structuring_watchlist(txns: DataFrame, size: int = 100) -> DataFrame:
    """Return the top ``size`` accounts in each split, ranked by round-amount rate.

    Ranking needs only counts. The more expensive features, distinct recipients and balance
    velocity, are computed only for accounts on the watchlist.
    """
    clean_txns = clean_account_txns(txns)
    rates = profiles.aggregate_by_account(
        time_features(clean_txns), profiles.VOLUME_AGGS | profiles.RATE_AGGS
    )
    rates = materialize(
        rates.select(*ACCOUNT_KEY, "total_transactions", "round_amount_rate")
    )
    order = (F.desc("round_amount_rate"), F.desc("total_transactions"), "account_id")
    # Each task keeps only its local top N per split, for any size, which avoids a full sort.
    top_accounts = reduce(
        DataFrame.union,
        (filter_splits(rates, s).orderBy(*order).limit(size) for s in SPLITS),
    )
    rank = F.row_number().over(Window.partitionBy("split_name").orderBy(*order))
    watchlist = materialize(top_accounts.withColumn("list_rank", rank))
    watchlist_keys = broadcast_if_small(
        watchlist.select(*ACCOUNT_KEY), watchlist.count()
    )
    watchlist_txns = materialize(
        clean_txns.join(watchlist_keys, list(ACCOUNT_KEY), "semi")
    )
    enriched = attach_features(
        watchlist,
        profiles.transfer_profile(watchlist_txns),
        profiles.balance_velocity(watchlist_txns),
    )
    return enriched.select(
        "split_name",
        "list_rank",
        "account_id",
        "total_transactions",
        "round_amount_rate",
        "unique_transfer_recipients",
        "balance_velocity",
    )


def quick_transfer_fanout(
    txns: DataFrame, window_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Find each account's sliding window of ``window_hours`` with the most distinct recipients.

    Windows start in an hour that has a transfer, and ties go to the earliest. Each transfer falls
    in the windows that start in a contiguous range of hours, and counts as a new recipient in those
    that start after the previous transfer to that recipient. A running sum of deltas at the range
    boundaries gives the counts for all windows without a self-join. Both window specifications
    operate on hourly aggregates, regardless of how many transfers an account makes.
    """
    account_key_sql = ", ".join(ACCOUNT_KEY[::-1])
    hourly_transfers = (
        filter_action(txns, "TRANSFER")
        .dropna(subset=["account_id", "txn_hour", "external_id"])
        .groupBy(*ACCOUNT_KEY, "external_id", "txn_hour")
        .agg(F.expr("count(*) AS sent"))
        .selectExpr(
            "*",
            f"txn_hour - {window_hours - 1} AS first_start",
            f"lag(txn_hour) OVER (PARTITION BY {account_key_sql}, external_id ORDER BY txn_hour) AS before",
        )
    )
    deltas = hourly_transfers.selectExpr(
        *ACCOUNT_KEY,
        """stack(4,
                 first_start,                        0,  sent, false,
                 greatest(first_start, before + 1),  1,    0L, false,
                 txn_hour,                           0,    0L, true,
                 txn_hour + 1,                      -1, -sent, false
           ) AS (start_hour, recipients, transfers, starts_span)""",
    )
    running_window = f"OVER (PARTITION BY {account_key_sql} ORDER BY start_hour ROWS UNBOUNDED PRECEDING)"
    return (
        deltas.groupBy(*ACCOUNT_KEY, "start_hour")
        .agg(
            F.expr("sum(recipients) AS recipients"),
            F.expr("sum(transfers) AS transfers"),
            F.expr("bool_or(starts_span) AS starts_span"),
        )
        .selectExpr(
            *ACCOUNT_KEY,
            "starts_span",
            f"""struct(sum(recipients) {running_window} AS peak_recipients,
                       start_hour,
                       sum(transfers) {running_window} AS transfers) AS span""",
        )
        .where("starts_span")
        .groupBy(*ACCOUNT_KEY[::-1])
        .agg(
            F.expr(
                "max_by(span, struct(span.peak_recipients, -span.start_hour)) AS widest"
            )
        )
        .select(*ACCOUNT_KEY, "widest.*")
    )


def pass_through_accounts(
    txns: DataFrame, within_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Measure how much of each account's deposits is quickly transferred or withdrawn.

    Each transfer or withdrawal is matched FIFO against the remainder of earlier deposits that are
    less than ``within_hours`` old. ``passed_on`` is the total matched and ``pass_through_rate`` is
    its share of the deposits. Transactions within an hour are processed in delivery order.

    Rows are first aggregated by account and hour to reduce skew from high-volume accounts. For any
    split point in an hour, the matched amount is at most the unmatched deposits at the start of the
    hour, plus the deposits before that point, plus the outflows after it. The matched amount equals
    the minimum of these bounds (the minimum cut).
    """
    hour_key = (*ACCOUNT_KEY[::-1], "txn_hour")
    flows = (
        _filter_successful_txns(txns)
        .where(
            "txn_hour IS NOT NULL AND txn_action IN ('CASH_IN', 'CASH_OUT', 'TRANSFER')"
        )
        .selectExpr(
            *hour_key,
            "~txn_seq AS backwards",
            "IF(txn_action = 'CASH_IN', amount, 0) AS inflow",
            "IF(txn_action = 'CASH_IN', 0, amount) AS outflow",
        )
    )
    suffix_sums = {"later_in": "inflow", "later_out": "outflow"}
    lookback_window = f"""
        PARTITION BY {", ".join(ACCOUNT_KEY[::-1])} ORDER BY txn_hour
        RANGE BETWEEN {within_hours - 1} PRECEDING AND 1 PRECEDING"""
    recent_deposits_sql = (
        f"coalesce(sum(came_in) OVER ({lookback_window}), 0)"
        if within_hours > 1
        else "0D"
    )
    hourly_flows = (
        add_running_columns(
            flows,
            hour_key,
            ["backwards"],
            running=suffix_sums,
            totals={"all_in": "inflow"},
        )
        .groupBy(*hour_key)
        .agg(
            F.expr("max(all_in) AS came_in"),
            F.expr("sum(outflow) AS went_out"),
            F.expr("min(least(all_in - later_in + later_out, all_in)) AS narrowest"),
        )
        .selectExpr("*", f"{recent_deposits_sql} AS young")
    )
    carryover_sql = "least(s.waiting, h.young)"
    matched_sql = f"least(h.went_out, {carryover_sql} + h.narrowest)"
    fifo_totals_sql = f"""
        aggregate(sort_array(collect_list(struct(txn_hour, came_in, went_out, narrowest, young))),
                  struct(0D AS passed_on, 0D AS waiting, 0D AS aged),
                  (s, h) -> struct(s.passed_on + {matched_sql} AS passed_on,
                                   {carryover_sql} + h.came_in - {matched_sql} AS waiting,
                                   s.aged + (s.waiting - {carryover_sql}) AS aged)) AS cash"""
    return (
        hourly_flows.groupBy(*ACCOUNT_KEY[::-1])
        .agg(F.expr(fifo_totals_sql), F.expr("max(came_in) > 0 AS has_deposits"))
        .where("has_deposits")
        .select(*ACCOUNT_KEY, "cash.*")
        .selectExpr(
            *ACCOUNT_KEY, "passed_on + waiting + aged AS deposited", "passed_on"
        )
        .selectExpr("*", "passed_on / deposited AS pass_through_rate")
    )


def mutual_transfers(txns: DataFrame) -> DataFrame:
    """Find pairs of accounts that send money to each other, which obscures the source of funds.

    The smaller id is ``account_id``. Both directions share a grouping key, so no join is needed.
    """
    amounts = [
        F.expr(f"sum(IF(account_id {op} external_id, amount, NULL))") for op in "<>"
    ]
    return (
        filter_action(_filter_successful_txns(txns), "TRANSFER")
        .where("account_id != external_id")
        .groupBy(
            F.least("account_id", "external_id"),
            F.greatest("account_id", "external_id"),
        )
        .agg(F.count("*"), *amounts)
        .toDF("account_id", "partner_id", "transfers", "sent", "received")
        .dropna()
    )


def counterparty_exposure(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each counterparty's volume and the fraud rate among its train-labelled customers."""
    customers = (
        txns.where("account_id IS NOT NULL AND external_id IS NOT NULL")
        .groupBy("external_id", "account_id")
        .agg(
            F.expr("count(*) AS txn_count"),
            F.expr("sum(nanvl(amount, NULL)) AS amount"),
        )
    )
    train_labels = filter_splits(labels, TRAIN).select("account_id", "fraudster")
    return (
        look_up(spool(customers), train_labels, ["account_id"])
        .groupBy("external_id")
        .agg(
            F.expr("sum(txn_count) AS txn_count"),
            F.expr("count(*) AS accounts"),
            F.expr("coalesce(sum(amount), 0) AS total_amount"),
            F.expr("count(fraudster) AS labelled_accounts"),
            F.expr("count_if(fraudster = 1) AS fraud_accounts"),
        )
        .selectExpr("*", "try_divide(fraud_accounts, labelled_accounts) AS fraud_share")
    )


def _filter_successful_txns(txns: DataFrame) -> DataFrame:
    return clean_account_txns(txns).where(f"amount > 0 AND NOT {IS_REFUSED}")
