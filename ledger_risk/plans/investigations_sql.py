"""DuckDB SQL equivalents of ``plans.investigations``. The graph is traversed one hop at a time."""

from ledger_risk.plans.features_sql import ACCOUNT_FEATURES, CLEAN_ACCOUNT_TXNS

STRUCTURING_WATCHLIST = f"""
SELECT split_name,
       (row_number() OVER (
           PARTITION BY split_name
           ORDER BY round_amount_rate DESC, total_transactions DESC, account_id
       ))::INTEGER AS list_rank,
       account_id, total_transactions, round_amount_rate, unique_transfer_recipients,
       balance_velocity
FROM ({ACCOUNT_FEATURES})
QUALIFY list_rank <= 100"""

QUICK_TRANSFER_FANOUT = f"""
WITH sent AS (
    SELECT * FROM ({CLEAN_ACCOUNT_TXNS})
    WHERE txn_action = 'TRANSFER' AND txn_hour IS NOT NULL AND external_id IS NOT NULL
),
starts AS (SELECT DISTINCT split_name, account_id, txn_hour AS start_hour FROM sent),
spans AS (
    SELECT split_name, account_id, count(DISTINCT external_id) AS peak_recipients, start_hour,
           count(*) AS transfers
    FROM starts JOIN sent USING (split_name, account_id)
    WHERE txn_hour BETWEEN start_hour AND start_hour + 23
    GROUP BY ALL
)
SELECT * FROM spans
QUALIFY row_number() OVER (
    PARTITION BY split_name, account_id ORDER BY peak_recipients DESC, start_hour
) = 1"""

_SUCCESSFUL_TXNS = (
    f"SELECT * FROM ({CLEAN_ACCOUNT_TXNS}) WHERE amount > 0 AND NOT refused"
)

PASS_THROUGH_ACCOUNTS = f"""
WITH moved AS ({_SUCCESSFUL_TXNS} AND txn_hour IS NOT NULL),
flows AS (
    SELECT split_name, account_id, txn_hour, txn_seq,
           if(txn_action = 'CASH_IN', amount, 0) AS inflow, amount - inflow AS outflow,
           (SELECT coalesce(sum(d.amount), 0) FROM moved d
            WHERE d.split_name = m.split_name AND d.account_id = m.account_id
              AND d.txn_action = 'CASH_IN' AND d.txn_hour BETWEEN m.txn_hour - 23 AND m.txn_hour
              AND (d.txn_hour < m.txn_hour OR d.txn_seq < m.txn_seq)) AS young
    FROM moved m
    WHERE txn_action IN ('CASH_IN', 'CASH_OUT', 'TRANSFER')
)
SELECT split_name, account_id, sum(inflow) AS deposited,
       list_reduce(
           list([inflow, outflow, young] ORDER BY txn_hour, txn_seq),
           lambda cash, flow: [cash[1] + least(cash[2], flow[3], flow[2]),
                               greatest(least(cash[2], flow[3]) - flow[2], 0) + flow[1]],
           [0, 0]::DOUBLE[])[1] AS passed_on,
       passed_on / deposited AS pass_through_rate
FROM flows
GROUP BY split_name, account_id
HAVING deposited > 0"""

MUTUAL_TRANSFERS = f"""
WITH one_way AS (
    SELECT account_id, external_id, count(*) AS transfers, sum(amount) AS amount
    FROM ({_SUCCESSFUL_TXNS} AND txn_action = 'TRANSFER')
    GROUP BY ALL
)
SELECT a.account_id, b.account_id AS partner_id, a.transfers + b.transfers AS transfers,
       a.amount AS sent, b.amount AS received
FROM one_way a JOIN one_way b ON a.external_id = b.account_id AND b.external_id = a.account_id
WHERE a.account_id < b.account_id"""

COUNTERPARTY_EXPOSURE = f"""
SELECT external_id, count(*) AS txn_count, count(DISTINCT account_id) AS accounts,
       coalesce(sum(amount), 0) AS total_amount,
       count(DISTINCT account_id) FILTER (fraudster IS NOT NULL) AS labelled_accounts,
       count(DISTINCT account_id) FILTER (fraudster = 1) AS fraud_accounts,
       fraud_accounts / nullif(labelled_accounts, 0) AS fraud_share
FROM ({CLEAN_ACCOUNT_TXNS})
LEFT JOIN (SELECT account_id, fraudster FROM account_labels WHERE split_name = 'train')
    USING (account_id)
WHERE external_id IS NOT NULL
GROUP BY external_id"""

_GRAPH_CTES = f"""
WITH RECURSIVE accounts AS (SELECT DISTINCT account_id FROM bank_txns WHERE account_id IS NOT NULL),
links AS (
    SELECT DISTINCT account_id AS sender, external_id AS recipient
    FROM ({CLEAN_ACCOUNT_TXNS})
    WHERE txn_action = 'TRANSFER' AND NOT refused AND external_id IN (FROM accounts)
)"""

TRANSFER_NETWORKS = f"""{_GRAPH_CTES},
both_ways AS (SELECT * FROM links UNION SELECT recipient, sender FROM links),
members (account_id, network_id) USING KEY (account_id) AS (
    SELECT account_id, account_id FROM accounts
    UNION ALL
    SELECT recipient, min(m.network_id)
    FROM members m
    JOIN both_ways ON sender = m.account_id
    JOIN recurring.members known ON known.account_id = recipient
    WHERE m.network_id < known.network_id
    GROUP BY recipient
),
networks AS (
    SELECT network_id, count(DISTINCT account_id) AS network_size,
           count(DISTINCT split_name)::INTEGER AS network_splits
    FROM members JOIN bank_txns USING (account_id)
    GROUP BY network_id
)
SELECT account_id, network_id, network_size, network_splits
FROM members JOIN networks USING (network_id)"""

FRAUD_PROXIMITY = f"""{_GRAPH_CTES},
reached (account_id, hops, source_id) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id
    FROM accounts JOIN account_labels USING (account_id)
    WHERE split_name = 'train' AND fraudster = 1
    UNION ALL
    SELECT recipient, min(hops) + 1, min(source_id)
    FROM reached JOIN links ON sender = account_id
    WHERE recipient NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY recipient
)
SELECT * FROM accounts LEFT JOIN reached USING (account_id)"""
