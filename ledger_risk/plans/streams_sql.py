"""DuckDB SQL equivalents of ``plans.streams``: the final results, computed in a single batch."""

from ledger_risk.plans import features_sql
from ledger_risk.plans.evaluation_sql import PREDICT_ENSEMBLE
from ledger_risk.plans.flags_sql import LATEST_FLAGS

STREAM_DAILY_COUNTS = features_sql.DAILY_COUNTS
STREAM_ACCOUNT_SUMMARY = features_sql.ACCOUNT_SUMMARY
STREAM_ENDING_BALANCE = features_sql.ENDING_BALANCE_WITH_COUNT

STREAM_INGEST_TRANSACTIONS = f"""
SELECT txn_seq, split_name, account_id, txn_hour, txn_action, external_id, amount, old_balance,
       new_balance, unauthorized_overdraft, day_index, account_id IS NULL AS quarantined
FROM ({features_sql.CLEAN_TRANSACTIONS})"""

STREAM_TRAILING_WEEK = f"""
SELECT split_name, account_id, end_day, count(*) AS txn_count,
       sum(is_round_amount)::BIGINT AS round_count
FROM (
    SELECT *, unnest(range(day_index, day_index + 7)) AS end_day FROM ({features_sql.CLEAN_ACCOUNT_TXNS})
)
GROUP BY ALL"""

STREAM_FLAG_UPDATES = f"""
SELECT row_pos, account_id, coalesce(flag, 0) AS fraudster, coalesce(updates, 0) AS updates
FROM account_roster LEFT JOIN ({LATEST_FLAGS}) USING (account_id)"""

STREAM_ENSEMBLE_ALERTS = f"""
SELECT account_id, score, threshold FROM ({PREDICT_ENSEMBLE}) WHERE fraudster = 1"""
