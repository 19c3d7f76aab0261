"""DuckDB SQL equivalents of the jobs in ``plans.evaluation``."""

SCORED_CTES = """
WITH scores AS (
    SELECT DISTINCT split_name, account_id,
           if(isnan(forest_score), NULL, forest_score) AS forest,
           if(isnan(boosted_score), NULL, boosted_score) AS boosted,
           if(isnan(balanced_score), NULL, balanced_score) AS balanced,
           (forest + boosted + balanced) / 3 AS ensemble
    FROM model_scores
),
models (model_name) AS (VALUES ('forest'), ('boosted'), ('balanced'), ('ensemble')),
usable AS (
    SELECT model_name, score, fraudster
    FROM (UNPIVOT scores ON forest, boosted, balanced, ensemble INTO NAME model_name VALUE score)
    JOIN account_labels USING (split_name, account_id)
    WHERE split_name = 'val'
),
steps AS (
    SELECT model_name, score AS threshold,
           count(*) FILTER (fraudster = 1) AS positives,
           count(*) FILTER (fraudster = 0) AS negatives
    FROM usable
    GROUP BY ALL
),
counts AS (
    SELECT *,
           (sum(positives) OVER downwards)::BIGINT AS tp,
           (sum(negatives) OVER downwards)::BIGINT AS fp,
           (sum(positives) OVER (PARTITION BY model_name))::BIGINT - tp AS fn,
           (sum(negatives) OVER (PARTITION BY model_name))::BIGINT - fp AS tn
    FROM steps
    WINDOW downwards AS (PARTITION BY model_name ORDER BY threshold DESC)
),
sweep AS (
    SELECT *, tp + fp AS flagged, tp / flagged AS p, if(tp + fn = 0, 1, tp / (tp + fn)) AS r,
           if(tp = 0, 0, 2 * p * r / (p + r + 1e-10)) AS f1
    FROM counts
),
best AS (
    SELECT model_name, coalesce(threshold, 0.5) AS threshold, coalesce(f1, 0) AS f1,
           coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp,
           coalesce(fn, 0) AS fn, coalesce(tn, 0) AS tn
    FROM models LEFT JOIN sweep s USING (model_name)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY s.f1 DESC, s.threshold) = 1
)"""

_MEMBER_FILTER = "model_name <> 'ensemble'"
_F1 = "if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1"

EVALUATE_SCORES = f"""{SCORED_CTES},
trapezoids AS (
    SELECT model_name, tp + fn > 0 AND fp + tn > 0 AS has_both,
           (r - lag(r, 1, 0) OVER downwards) * (p + lag(p, 1, 1) OVER downwards) / 2 AS pr,
           (fp - lag(fp, 1, 0) OVER downwards) / (fp + tn) * (r + lag(r, 1, 0) OVER downwards) / 2
               AS roc
    FROM sweep
    WINDOW downwards AS (PARTITION BY model_name ORDER BY threshold DESC)
),
areas AS (
    SELECT model_name, sum(roc) AS roc_auc, sum(pr) AS pr_auc
    FROM trapezoids
    WHERE has_both
    GROUP BY ALL
),
cells AS (
    SELECT model_name,
           count(*) FILTER (score >= 0.5 AND fraudster = 1) AS tp,
           count(*) FILTER (score >= 0.5 AND fraudster = 0) AS fp,
           count(*) FILTER (score < 0.5 AND fraudster = 1) AS fn,
           count(*) FILTER (score < 0.5 AND fraudster = 0) AS tn
    FROM models LEFT JOIN usable USING (model_name)
    GROUP BY ALL
)
SELECT model_name, tp, fp, fn, tn, {_F1}, roc_auc, pr_auc
FROM cells LEFT JOIN areas USING (model_name)
WHERE {_MEMBER_FILTER}"""

F1_BY_THRESHOLD = f"""{SCORED_CTES}
SELECT model_name, threshold, flagged, tp, fp, fn, tn, f1 FROM sweep WHERE {_MEMBER_FILTER}"""

BEST_THRESHOLD = f"""{SCORED_CTES}
SELECT model_name, threshold, f1, tp + fp AS flagged FROM best WHERE {_MEMBER_FILTER}"""

CONFUSION_MATRIX = f"""{SCORED_CTES}
SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([tn, fp, fn, tp]) AS accounts
FROM best
WHERE {_MEMBER_FILTER}"""

CLASSIFICATION_REPORT = f"""{SCORED_CTES},
classes AS (
    SELECT model_name, unnest(['class_0', 'class_1']) AS report_row, unnest([tn, tp]) AS correct,
           unnest([tn + fn, tp + fp]) AS predicted, unnest([tn + fp, tp + fn]) AS support
    FROM best
    WHERE {_MEMBER_FILTER}
),
rates AS (
    SELECT *, correct / greatest(predicted, 1) AS p, correct / greatest(support, 1) AS r,
           if(correct = 0, 0, 2 * p * r / (p + r)) AS f,
           support / greatest(sum(support) OVER (PARTITION BY model_name), 1) AS weight
    FROM classes
)
SELECT model_name, report_row, p AS precision_rate, r AS recall_rate, f AS f1, support FROM rates
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(r * weight), sum(support)::BIGINT
FROM rates GROUP BY 1
UNION ALL
SELECT model_name, 'macro_avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM rates GROUP BY 1
UNION ALL
SELECT model_name, 'weighted_avg', sum(p * weight), sum(r * weight), sum(f * weight),
       sum(support)::BIGINT
FROM rates GROUP BY 1"""

PR_CURVE = f"""{SCORED_CTES}
SELECT model_name, threshold, flagged, p AS precision_rate, r AS recall_rate
FROM sweep WHERE {_MEMBER_FILTER}
UNION
SELECT model_name, NULL, 0, 1, 0 FROM sweep WHERE {_MEMBER_FILTER}"""

ROC_CURVE = f"""{SCORED_CTES},
points AS (
    SELECT model_name, threshold, flagged, fp / nullif(fp + tn, 0) AS fpr,
           tp / nullif(tp + fn, 0) AS tpr
    FROM sweep
    WHERE {_MEMBER_FILTER}
    WINDOW downwards AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY row_number() OVER downwards = 1
        OR [positives, negatives] IS DISTINCT FROM lead([positives, negatives]) OVER downwards
)
SELECT * FROM points UNION SELECT model_name, NULL, 0, 0 * fpr, 0 * tpr FROM points"""


def _best_threshold_sql(model_name: str) -> str:
    return f"(SELECT threshold FROM best WHERE model_name = '{model_name}')"


MEMBER_VOTES = f"""{SCORED_CTES},
voted AS (
    SELECT split_name, account_id,
           (forest >= {_best_threshold_sql("forest")})::INTEGER AS forest_vote,
           (boosted >= {_best_threshold_sql("boosted")})::INTEGER AS boosted_vote,
           (balanced >= {_best_threshold_sql("balanced")})::INTEGER AS balanced_vote
    FROM scores
)
SELECT *, list_sum([0, forest_vote, boosted_vote, balanced_vote])::INTEGER AS votes FROM voted"""

CALIBRATE_ENSEMBLE = f"""{SCORED_CTES}
SELECT threshold, tp, fp, fn, tn, {_F1} FROM best WHERE model_name = 'ensemble'"""

PREDICT_ENSEMBLE = f"""{SCORED_CTES}
SELECT *, coalesce(score >= threshold, false)::INTEGER AS fraudster
FROM (
    SELECT account_id, ensemble AS score, {_best_threshold_sql("ensemble")} AS threshold
    FROM scores
    WHERE split_name = 'test'
)"""
