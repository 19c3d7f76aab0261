"""DuckDB SQL equivalents of the jobs in ``plans.features``, written for clarity, not scale."""

from ledger_risk.schemas import ENGINEERED_FEATURES, SUMMARY_METRICS

CLEAN_TRANSACTIONS = """
SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount,
                  if(isnan(old_balance), NULL, old_balance) AS old_balance,
                  if(isnan(new_balance), NULL, new_balance) AS new_balance),
       floor(txn_hour / 24)::BIGINT AS day_index,
       ((txn_hour % 24 + 24) % 24)::INTEGER AS hour_of_day,
       CASE WHEN hour_of_day BETWEEN 1 AND 6 THEN 'Night'
            WHEN hour_of_day BETWEEN 7 AND 12 THEN 'Morning'
            WHEN hour_of_day BETWEEN 13 AND 18 THEN 'Afternoon'
            WHEN hour_of_day >= 19 THEN 'Evening' END AS time_period,
       coalesce((day_index % 7 + 7) % 7 IN (5, 6), false)::INTEGER AS is_weekend,
       nullif(left(external_id, 1), '') AS external_type,
       coalesce(amount % 100 = 0, false)::INTEGER AS is_round_amount,
       coalesce(unauthorized_overdraft = 1, false) AS refused,
       coalesce(day_index > max(floor(txn_hour / 24)) OVER (PARTITION BY split_name) - 7, false)
           AS is_recent
FROM bank_txns"""

CLEAN_ACCOUNT_TXNS = (
    f"SELECT * FROM ({CLEAN_TRANSACTIONS}) WHERE account_id IS NOT NULL"
)

TXNS_WITH_LAGS = f"""
SELECT *,
       row_number() OVER history AS step_no,
       lag(txn_hour) OVER history AS previous_hour,
       lag(new_balance) OVER history AS previous_balance
FROM ({CLEAN_ACCOUNT_TXNS})
WINDOW history AS (PARTITION BY split_name, account_id ORDER BY txn_hour NULLS LAST, txn_seq)"""

_ROWS_WITH_PEAKS = f"""
SELECT *,
       count(txn_hour) OVER (PARTITION BY split_name, account_id, txn_hour) AS rows_in_hour,
       count(txn_hour) OVER (PARTITION BY split_name, account_id, day_index) AS rows_in_day
FROM ({TXNS_WITH_LAGS})"""


def _aggregate_by_account_sql(*agg_exprs: str) -> str:
    select_list = ",".join(agg_exprs)
    return f"SELECT split_name, account_id, {select_list} FROM ({_ROWS_WITH_PEAKS}) GROUP BY 1, 2"


def _count_and_ratio_sql(column: str, prefix: str, *values: str) -> str:
    counts = {
        f"{prefix}_{v.lower()}": f"count(*) FILTER ({column} = '{v}')" for v in values
    }
    ratios = {f"ratio_{name}": f"{count} / count(*)" for name, count in counts.items()}
    return ", ".join(f"{sql} AS {name}" for name, sql in (counts | ratios).items())


_VOLUME_AGGS = "count(*) AS total_transactions"
_AMOUNT_AGGS = """
    coalesce(avg(amount), 0) AS avg_transaction_amount,
    coalesce(median(amount), 0) AS median_transaction_amount,
    coalesce(stddev_samp(amount), 0) AS std_transaction_amount,
    coalesce(max(amount), 0) AS max_amount,
    coalesce(min(amount), 0) AS min_amount"""
_ACTION_AGGS = f"""
    {_count_and_ratio_sql("txn_action", "count", "CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")},
    count_cash_in / if(count_cash_out = 0, 0.001::DOUBLE, count_cash_out) AS cash_in_to_out_ratio"""
_COUNTERPARTY_AGGS = f"""
    count(DISTINCT external_id) AS unique_externals,
    {_count_and_ratio_sql("external_type", "count_external", "B", "C", "M")}"""
_RATE_AGGS = """
    coalesce(avg(unauthorized_overdraft), 0) AS overdraft_rate,
    avg(is_round_amount) AS round_amount_rate"""
_TIMING_AGGS = f"""
    {_count_and_ratio_sql("time_period", "count", "Night", "Morning", "Afternoon", "Evening")},
    avg(is_weekend) AS weekend_transaction_rate"""
_TRANSFER_AGGS = """
    count(DISTINCT external_id) FILTER (txn_action = 'TRANSFER') AS unique_transfer_recipients,
    coalesce(avg(amount) FILTER (txn_action = 'TRANSFER'), 0) AS avg_transfer_amount"""
_RECENCY_AGGS = """
    count(*) FILTER (is_recent) AS last_week_transactions,
    avg(is_recent::INTEGER) AS last_week_transaction_ratio"""
_DAILY_AGGS = """
    max(rows_in_day) AS max_daily_transactions,
    count(day_index) / greatest(count(DISTINCT day_index), 1) AS avg_daily_transactions,
    count(DISTINCT day_index) AS days_active,
    count(*) / greatest(days_active, 1) AS transaction_density"""
_GAP_AGGS = """
    CASE WHEN count(*) = 1 THEN 24
         WHEN bool_or(txn_hour IS NULL) THEN 0
         ELSE avg(txn_hour - previous_hour) END AS avg_time_between_transactions"""
_BALANCE_AGGS = """
    coalesce(avg(old_balance), 0) AS avg_old_balance,
    coalesce(avg(new_balance), 0) AS avg_new_balance,
    coalesce(stddev_samp(new_balance), 0) AS balance_volatility"""
_VELOCITY_AGGS = """
    CASE WHEN count(*) = 1 OR bool_or(new_balance IS NULL) THEN 0
         ELSE avg(abs(new_balance - previous_balance)) END AS balance_velocity"""
_LATEST_FIRST = "ORDER BY txn_hour DESC NULLS LAST, txn_seq DESC"
_ENDING_BALANCE_AGG = (
    f"coalesce(first(new_balance {_LATEST_FIRST}), 0) AS ending_balance"
)
_LAST_TXN_AGGS = f"""
    first(txn_hour {_LATEST_FIRST}) AS last_hour,
    first(txn_seq {_LATEST_FIRST}) AS last_txn_seq,
    {_ENDING_BALANCE_AGG}"""

TIME_FEATURES = f"""
SELECT txn_seq, split_name, account_id, day_index, hour_of_day, time_period, is_weekend,
       external_type, is_round_amount
FROM ({CLEAN_TRANSACTIONS})"""

RECENT_TRANSFERS = f"""
SELECT txn_seq, split_name, account_id, txn_hour, external_id, amount
FROM ({CLEAN_ACCOUNT_TXNS})
WHERE is_recent AND txn_action = 'TRANSFER'"""

ACCOUNT_TIMELINE = f"""
SELECT txn_seq, split_name, account_id, txn_hour, step_no,
       txn_hour - previous_hour AS gap_hours,
       new_balance - previous_balance AS balance_change
FROM ({TXNS_WITH_LAGS})"""

DAILY_COUNTS = f"""
SELECT split_name, account_id, day_index, count(*) AS txn_count
FROM ({CLEAN_ACCOUNT_TXNS})
WHERE day_index IS NOT NULL
GROUP BY ALL"""

AMOUNT_PROFILE = _aggregate_by_account_sql(_VOLUME_AGGS, _AMOUNT_AGGS)
ACTION_MIX = _aggregate_by_account_sql(_VOLUME_AGGS, _ACTION_AGGS)
COUNTERPARTY_MIX = _aggregate_by_account_sql(_COUNTERPARTY_AGGS)
OVERDRAFT_AND_ROUND_RATES = _aggregate_by_account_sql(_RATE_AGGS)
TIME_OF_DAY_PROFILE = _aggregate_by_account_sql(_TIMING_AGGS)
TRANSFER_PROFILE = _aggregate_by_account_sql(_TRANSFER_AGGS)
RECENT_ACTIVITY = _aggregate_by_account_sql(_RECENCY_AGGS)
DAILY_VELOCITY = _aggregate_by_account_sql(_DAILY_AGGS)
MEAN_GAP_HOURS = _aggregate_by_account_sql(_GAP_AGGS)
BALANCE_PROFILE = _aggregate_by_account_sql(_BALANCE_AGGS)
BALANCE_VELOCITY = _aggregate_by_account_sql(_VELOCITY_AGGS)
ENDING_BALANCE = _aggregate_by_account_sql(_LAST_TXN_AGGS)
ENDING_BALANCE_WITH_COUNT = _aggregate_by_account_sql(
    "count(*) AS txn_count", _LAST_TXN_AGGS
)

ACCOUNT_SUMMARY = _aggregate_by_account_sql("""
    count(*) AS num_transactions,
    coalesce(avg(amount), 0) AS avg_amount,
    coalesce(max(amount), 0) AS max_amount,
    coalesce(sum(amount) FILTER (NOT refused AND txn_action = 'CASH_IN'), 0) AS total_in,
    coalesce(sum(amount) FILTER (
        NOT refused AND txn_action IN ('CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
    ), 0) AS total_out,
    coalesce(max(amount) FILTER (NOT refused AND txn_action = 'CASH_IN'), 0) AS max_in,
    coalesce(max(amount) FILTER (NOT refused AND txn_action = 'CASH_OUT'), 0) AS max_cash_out,
    coalesce(max(amount) FILTER (NOT refused AND txn_action = 'DEBIT'), 0) AS max_debit,
    coalesce(max(amount) FILTER (NOT refused AND txn_action = 'PAYMENT'), 0) AS max_payment,
    coalesce(max(amount) FILTER (NOT refused AND txn_action = 'TRANSFER'), 0) AS max_transfer,
    max(rows_in_hour) AS max_freq_h,
    max(rows_in_day) AS max_freq_d""")

_ALL_PROFILES = _aggregate_by_account_sql(
    _VOLUME_AGGS,
    _AMOUNT_AGGS,
    _ACTION_AGGS,
    _COUNTERPARTY_AGGS,
    _RATE_AGGS,
    _TIMING_AGGS,
    _TRANSFER_AGGS,
    _RECENCY_AGGS,
    _DAILY_AGGS,
    _GAP_AGGS,
    _BALANCE_AGGS,
    _VELOCITY_AGGS,
    _ENDING_BALANCE_AGG,
)

ACCOUNT_FEATURES = f"""
SELECT split_name, account_id, {", ".join(ENGINEERED_FEATURES)} FROM ({_ALL_PROFILES})"""


def _feature_matrix_sql(summaries: str) -> str:
    columns = [f"s.{name}" for name in SUMMARY_METRICS] + [
        f"f.{n}" for n in ENGINEERED_FEATURES
    ]
    feature_exprs = ", ".join(
        f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, 0)" for name in columns
    )
    return f"""
SELECT split_name, account_id, [{feature_exprs}] AS features
FROM {summaries} s FULL JOIN ({ACCOUNT_FEATURES}) f USING (split_name, account_id)"""


FEATURE_MATRIX = _feature_matrix_sql("supplied_summaries")
FEATURE_MATRIX_FROM_TRANSACTIONS = _feature_matrix_sql(f"({ACCOUNT_SUMMARY})")

_ACCOUNT_DELIVERY_PRESENCE = _aggregate_by_account_sql("""
    CASE count(*) FILTER (txn_hour < 696) WHEN count(*) THEN 'first' WHEN 0 THEN 'second'
         ELSE 'both' END AS seen_in""")

REFRESH_ACCOUNT_FEATURES = f"""
SELECT * FROM ({_ACCOUNT_DELIVERY_PRESENCE}) JOIN ({ACCOUNT_FEATURES}) USING (split_name, account_id)"""
