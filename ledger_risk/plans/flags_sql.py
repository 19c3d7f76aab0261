"""DuckDB SQL equivalents of the jobs in ``plans.flags``."""

from ledger_risk.plans.evaluation_sql import PREDICT_ENSEMBLE
from ledger_risk.plans.ingestion_sql import READ_PREDICTIONS, READ_ROSTER

LATEST_FLAGS = """
SELECT account_id, first(fraudster ORDER BY row_pos DESC) AS flag, count(*) AS updates
FROM saved_flags
WHERE account_id IS NOT NULL
GROUP BY account_id"""

FINALIZE_FLAGS = f"""
SELECT row_pos, account_id, coalesce(flag, 0) AS fraudster, flag IS NULL AS defaulted
FROM account_roster LEFT JOIN ({LATEST_FLAGS}) USING (account_id)"""

PREVIEW_FLAGS = f"{FINALIZE_FLAGS} ORDER BY row_pos LIMIT 5"

FINALIZE_FLAG_FILES = f"""
WITH latest AS (
    SELECT batch_id, account_id, first(fraudster ORDER BY row_pos DESC) AS predicted
    FROM ({READ_PREDICTIONS})
    GROUP BY ALL
),
looked_up AS (
    SELECT *, batch_id IN (SELECT batch_id FROM csv_lines WHERE file_name = 'predictions.csv')
                  AS has_predictions
    FROM ({READ_ROSTER}) LEFT JOIN latest USING (batch_id, account_id)
)
SELECT batch_id, row_pos, account_id, has_predictions,
       coalesce(flag, 0) AS fraudster, flag IS NULL AS defaulted
FROM (SELECT *, if(has_predictions, predicted, fraudster) AS flag FROM looked_up)"""

WRITE_FLAGS = f"""
SELECT 1::BIGINT AS line_no, 'AccountID,Fraudster' AS line_text
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY row_pos),
       if(regexp_matches(account_id, '[,"]'), '"' || replace(account_id, '"', '""') || '"',
          account_id) || ',' || fraudster
FROM ({FINALIZE_FLAGS})"""

FLAG_ROSTER_FROM_SCORES = f"""
SELECT row_pos, account_id, score IS NOT NULL AS scored, coalesce(p.fraudster, 0) AS fraudster
FROM account_roster LEFT JOIN ({PREDICT_ENSEMBLE}) p USING (account_id)"""

FLAG_SUMMARY = f"""
SELECT count(*) AS total_rows, count(*) FILTER (defaulted) AS missing_flags,
       count(*) FILTER (fraudster = 1) AS flagged, 100 * avg(fraudster) AS flagged_pct
FROM ({FINALIZE_FLAGS})"""

MISSING_ACCOUNTS = """
SELECT account_id, count(*) AS roster_rows, min(row_pos) AS first_row_pos
FROM account_roster
ANTI JOIN (SELECT * FROM bank_txns WHERE split_name = 'test') USING (account_id)
ANTI JOIN (SELECT * FROM supplied_summaries WHERE split_name = 'test') USING (account_id)
GROUP BY account_id"""

VALIDATE_FLAG_FILE = """
SELECT row_no,
       CASE WHEN s.row_pos IS NULL THEN 'missing_row'
            WHEN r.row_pos IS NULL THEN 'extra_row'
            WHEN r.account_id IS DISTINCT FROM s.account_id THEN 'wrong_account'
            WHEN s.fraudster IS NULL OR s.fraudster NOT IN (0, 1) THEN 'bad_flag' END AS problem,
       r.account_id AS roster_account_id, s.account_id AS saved_account_id
FROM (SELECT *, row_number() OVER (ORDER BY row_pos) AS row_no FROM account_roster) r
FULL JOIN (SELECT *, row_number() OVER (ORDER BY row_pos) AS row_no FROM saved_flags) s
USING (row_no)
WHERE problem IS NOT NULL"""

UPSERT_FLAGS = f"""
SELECT account_id, flag AS previous_flag, coalesce(run.fraudster, flag, 0) AS fraudster,
       CASE WHEN updates IS NULL THEN 'inserted' WHEN run.fraudster IS NULL THEN 'kept'
            WHEN flag = run.fraudster THEN 'unchanged' ELSE 'updated' END AS outcome
FROM ({LATEST_FLAGS}) FULL JOIN ({PREDICT_ENSEMBLE}) run USING (account_id)"""
