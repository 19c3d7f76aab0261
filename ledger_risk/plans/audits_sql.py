"""DuckDB SQL equivalents of the jobs in ``plans.audits``."""

from ledger_risk.plans.features_sql import (
    CLEAN_ACCOUNT_TXNS,
    ACCOUNT_SUMMARY,
    CLEAN_TRANSACTIONS,
    FEATURE_MATRIX,
    TXNS_WITH_LAGS,
)
from ledger_risk.plans.preparation_sql import FEATURE_LIST, SCALING_CTES
from ledger_risk.schemas import FEATURE_NAMES, SUMMARY_METRICS

_OUTGOING_ACTIONS_SQL = "'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'"

INPUT_COVERAGE = """
SELECT split_name, txns IS NOT NULL AS has_txns, summary IS NOT NULL AS has_summary,
       label IS NOT NULL AS has_label, listed IS NOT NULL AS on_roster,
       count(*) AS accounts, coalesce(sum(txns), 0)::BIGINT AS txn_count
FROM (SELECT split_name, account_id, count(*) AS txns FROM bank_txns GROUP BY ALL)
FULL JOIN (SELECT split_name, account_id, 1 AS summary FROM supplied_summaries)
    USING (split_name, account_id)
FULL JOIN (SELECT split_name, account_id, 1 AS label FROM account_labels)
    USING (split_name, account_id)
FULL JOIN (SELECT DISTINCT 'test' AS split_name, account_id, 1 AS listed FROM account_roster)
    USING (split_name, account_id)
WHERE account_id IS NOT NULL
GROUP BY ALL"""

TRANSACTION_QUALITY = f"""
SELECT split_name, count(*) AS txn_count,
       count(*) - count(account_id) AS no_account,
       count(*) FILTER (txn_hour IS NULL OR txn_hour NOT BETWEEN 0 AND 719) AS bad_hour,
       count(*) FILTER (coalesce(txn_action, '') NOT IN ('CASH_IN', {_OUTGOING_ACTIONS_SQL})) AS bad_action,
       count(*) FILTER (
           txn_action = 'DEBIT' AND coalesce(external_id, '') NOT LIKE 'B%'
           OR txn_action = 'PAYMENT' AND coalesce(external_id, '') NOT LIKE 'M%'
           OR txn_action = 'TRANSFER' AND coalesce(external_id, '') NOT LIKE 'C%'
       ) AS bad_external,
       count(*) FILTER (amount IS NULL OR isnan(amount) OR amount < 0) AS bad_amount,
       count(*) FILTER (
           old_balance IS NULL OR isnan(old_balance) OR new_balance IS NULL OR isnan(new_balance)
       ) AS no_balance,
       count(*) - count(unauthorized_overdraft) AS no_overdraft_flag,
       count(*) - count(DISTINCT (account_id, txn_hour, txn_action, external_id, amount,
                                  old_balance, new_balance, unauthorized_overdraft))
           AS repeated_rows
FROM bank_txns
GROUP BY split_name"""

VOCABULARY_AUDIT = f"""
WITH used AS (
    UNPIVOT (SELECT split_name, account_id, txn_seq, txn_action, external_type
             FROM ({CLEAN_TRANSACTIONS}))
    ON txn_action, external_type INTO NAME field_name VALUE field_value
),
expected AS (
    SELECT unnest((SELECT list(DISTINCT split_name) FROM bank_txns)) AS split_name, *
    FROM (SELECT DISTINCT field_name, field_value FROM used)
)
SELECT split_name, field_name, field_value,
       count(txn_seq) AS txn_count, count(DISTINCT account_id) AS accounts,
       if(field_name = 'txn_action', field_value IN ('CASH_IN', {_OUTGOING_ACTIONS_SQL}),
          field_value IN ('B', 'C', 'M')) AS is_known
FROM expected LEFT JOIN used USING (split_name, field_name, field_value)
GROUP BY ALL"""

BALANCE_AUDIT = f"""
SELECT split_name, account_id, count(*) AS txn_count,
       count(*) FILTER (abs(new_balance - expected) > 0.005) AS wrong_sums,
       count(*) FILTER (abs(old_balance - previous_balance) > 0.005) AS chain_breaks
FROM (
    SELECT *, CASE WHEN refused THEN old_balance
                   WHEN txn_action = 'CASH_IN' THEN old_balance + amount
                   WHEN txn_action IN ({_OUTGOING_ACTIONS_SQL}) THEN old_balance - amount END AS expected
    FROM ({TXNS_WITH_LAGS})
)
GROUP BY ALL"""

_METRIC_DIFFS = ", ".join(
    f"abs(s.{name} - d.{name})::DOUBLE" for name in SUMMARY_METRICS
)

SUMMARY_RECONCILIATION = f"""
WITH gaps AS (
    SELECT split_name, unnest({list(SUMMARY_METRICS)}) AS metric, unnest([{_METRIC_DIFFS}]) AS raw_gap
    FROM supplied_summaries s JOIN ({ACCOUNT_SUMMARY}) d USING (split_name, account_id)
)
SELECT split_name, metric, count(gap) AS compared, count(*) FILTER (gap > 0.005) AS differing,
       avg(gap) AS mean_gap, max(gap) AS max_gap
FROM (SELECT *, if(isnan(raw_gap), NULL, raw_gap) AS gap FROM gaps)
GROUP BY ALL"""

SPLIT_LEAKAGE = f"""
SELECT t.split_name AS from_split, coalesce(home.split_name, 'outside') AS to_split,
       count(*) AS transfers, count(DISTINCT t.account_id) AS senders,
       count(DISTINCT external_id) AS recipients, coalesce(sum(amount), 0) AS total_amount
FROM ({CLEAN_ACCOUNT_TXNS}) t
LEFT JOIN (SELECT DISTINCT split_name, account_id FROM bank_txns) home
    ON home.account_id = t.external_id
WHERE txn_action = 'TRANSFER' AND external_id IS NOT NULL
GROUP BY ALL"""

# ROC AUC is computed from the rank sum of the positive class (Mann-Whitney U).
FEATURE_SEPARATION = f"""{SCALING_CTES},
ranked AS (
    SELECT feature_name, value, fraudster,
           rank() OVER (PARTITION BY feature_name ORDER BY value)
               + (count(*) OVER (PARTITION BY feature_name, value) - 1) / 2 AS mid_rank
    FROM entries JOIN account_labels USING (split_name, account_id)
    WHERE split_name = 'train'
)
SELECT feature_name,
       avg(value) FILTER (fraudster = 1) AS fraud_mean,
       avg(value) FILTER (fraudster = 0) AS other_mean,
       (avg(mid_rank) FILTER (fraudster = 1) - (sum(fraudster) + 1) / 2)
           / nullif(sum(1 - fraudster), 0) AS roc_auc
FROM (SELECT unnest({FEATURE_LIST}) AS feature_name) LEFT JOIN ranked USING (feature_name)
GROUP BY feature_name"""

FEATURE_DRIFT = f"""{SCALING_CTES}
SELECT split_name, feature_name, count(*) AS accounts, avg(value) AS mean_shift,
       stddev_pop(value) AS spread_ratio, min(value) AS min_value, max(value) AS max_value
FROM scaled
WHERE split_name <> 'train'
GROUP BY ALL"""

_LATER_MATRIX = FEATURE_MATRIX.replace("bank_txns", "later_txns").replace(
    "supplied_", "later_"
)
_VOLUME_FEATURE_INDEX = FEATURE_NAMES.index("total_transactions") + 1

ACCOUNT_BEHAVIOUR_CHANGE = f"""{SCALING_CTES},
months AS MATERIALIZED (
    SELECT account_id, a.features AS earlier, b.features AS later
    FROM (FROM ({FEATURE_MATRIX}) WHERE split_name = 'test') a
    FULL JOIN (FROM ({_LATER_MATRIX}) WHERE split_name = 'test') b USING (account_id)
),
changes AS (
    SELECT account_id, feature_name, place, gap / coalesce(scale_value, 1) AS exact,
           if(abs(exact) <= 1e-9, 0, exact) AS change
    FROM (SELECT account_id, unnest({FEATURE_LIST}) AS feature_name,
                 generate_subscripts(later, 1) AS place, unnest(later) - unnest(earlier) AS gap
          FROM months)
    LEFT JOIN scaler USING (feature_name)
),
moves AS (
    SELECT account_id, sqrt(sum(change * change)) AS distance,
           arg_min(feature_name, place) FILTER (abs(change) >= most - 1e-6) AS top_feature,
           arg_min(change, place) FILTER (abs(change) >= most - 1e-6) AS top_change
    FROM (SELECT *, max(abs(change)) OVER (PARTITION BY account_id) AS most FROM changes)
    GROUP BY ALL
)
SELECT account_id, if(earlier IS NULL, 'later', if(later IS NULL, 'first', 'both')) AS seen_in,
       earlier[{_VOLUME_FEATURE_INDEX}]::BIGINT AS first_transactions,
       later[{_VOLUME_FEATURE_INDEX}]::BIGINT AS later_transactions, distance, top_feature, top_change
FROM months JOIN moves USING (account_id)"""
