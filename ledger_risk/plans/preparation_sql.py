"""DuckDB SQL equivalents of ``plans.preparation``. Nearest neighbours are found by brute force."""

from ledger_risk.plans.features_sql import FEATURE_MATRIX
from ledger_risk.schemas import FEATURE_NAMES

FEATURE_LIST = str(list(FEATURE_NAMES))

SCALING_CTES = f"""
WITH entries AS MATERIALIZED (
    SELECT split_name, account_id, unnest({FEATURE_LIST}) AS feature_name,
           generate_subscripts(features, 1) AS place, unnest(features) AS value
    FROM ({FEATURE_MATRIX})
),
scaler AS (
    SELECT feature_name, count(*) AS accounts, avg(value) AS mean_value,
           if(min(value) = max(value), 1, stddev_pop(value)) AS scale_value,
           min(value) = max(value) AS is_constant
    FROM entries
    WHERE split_name = 'train'
    GROUP BY ALL
),
scaled AS (
    SELECT split_name, account_id, feature_name, place, (value - mean_value) / scale_value AS value
    FROM entries JOIN scaler USING (feature_name)
)"""

FIT_SCALER = f"{SCALING_CTES} SELECT * FROM scaler"

APPLY_SCALER = f"""{SCALING_CTES}
SELECT split_name, account_id, list(value ORDER BY place) AS features FROM scaled GROUP BY ALL"""

ALIGN_LABELS = f"""
SELECT split_name, account_id, row_pos, fraudster, features
FROM account_labels JOIN ({APPLY_SCALER}) USING (split_name, account_id)"""

STRATIFIED_FOLDS = """
WITH train AS (
    SELECT *, min(row_pos) OVER (PARTITION BY fraudster) AS class_start,
           row_number() OVER (PARTITION BY fraudster ORDER BY row_pos) AS nth
    FROM account_labels
    WHERE split_name = 'train'
),
dealt AS (
    SELECT fraudster, ((row_number() OVER (ORDER BY class_start, nth) - 1) % 3)::INTEGER AS fold
    FROM train
),
seats AS (SELECT *, row_number() OVER (PARTITION BY fraudster ORDER BY fold) AS nth FROM dealt)
SELECT account_id, row_pos, fraudster, fold FROM train JOIN seats USING (fraudster, nth)"""

CLASS_WEIGHTS = """
SELECT account_id, fraudster,
       count(*) OVER ()
           / (count(DISTINCT fraudster) OVER () * count(*) OVER (PARTITION BY fraudster))
           AS balanced_weight,
       if(fraudster = 0, 1, sum(1 - fraudster) OVER () / (sum(fraudster) OVER () + 1e-10))
           AS positive_weight
FROM account_labels
WHERE split_name = 'train'"""

MINORITY_NEIGHBOURS = f"""
WITH train AS MATERIALIZED (SELECT * FROM ({ALIGN_LABELS}) WHERE split_name = 'train'),
minority AS (
    SELECT * FROM train WHERE fraudster = (SELECT (2 * sum(fraudster) <= count(*))::INT FROM train)
),
pairs AS (
    SELECT a.account_id, b.account_id AS neighbour_id,
           list_distance(a.features, b.features) AS distance
    FROM minority a JOIN minority b ON a.account_id <> b.account_id
)
SELECT account_id,
       (row_number() OVER (PARTITION BY account_id ORDER BY distance, neighbour_id))::INTEGER
           AS neighbour_rank,
       neighbour_id, distance
FROM pairs
QUALIFY neighbour_rank <= 5"""
