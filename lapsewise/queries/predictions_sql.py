"""DuckDB SQL equivalents of the ``predictions`` queries."""

from lapsewise.functions.rules import AT_RISK_ACTION, LOYAL_ACTION
from lapsewise.queries.inputs_sql import OUTCOMES, SCORES, utc_period

_LATEST_FIRST = "ORDER BY scored_at DESC, prediction_id DESC"

ROC_AUC = f"""
    SELECT model_version, count(*) FILTER (outcome = 1) AS n_pos,
           count(*) FILTER (outcome = 0) AS n_neg,
           (sum(mid_rank * outcome) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
          FROM ({OUTCOMES}) WINDOW by_score AS (PARTITION BY model_version ORDER BY proba))
    GROUP BY model_version
"""

CONFUSION_MATRIX = f"""
    SELECT model_version, cell // 2 AS actual, cell % 2 AS predicted,
           count(*) FILTER (outcome = cell // 2 AND (proba > 0.5) = (cell % 2 = 1)) AS n_rows
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM ({OUTCOMES})) GROUP BY model_version, cell
"""

CLASSIFICATION_REPORT = f"""
    WITH counts AS (
        SELECT model_version, class, count(*) FILTER (outcome = class) AS support,
               count(*) FILTER (predicted = class) AS named,
               count(*) FILTER (predicted = class AND outcome = class) AS hits
        FROM (SELECT *, CAST(proba > 0.5 AS INTEGER) AS predicted, unnest([0, 1]) AS class
              FROM ({OUTCOMES}))
        GROUP BY model_version, class
    ), classes AS (
        SELECT *, if(hits > 0, hits / named, 0) AS p, if(hits > 0, hits / support, 0) AS r,
               if(hits > 0, 2 * p * r / (p + r), 0) AS f1
        FROM counts
    )
    SELECT model_version, if(class = 0, 'fidele', 'a risque') AS label, p AS "precision",
           r AS recall, f1, support
    FROM classes
    UNION ALL
    SELECT model_version, 'accuracy', NULL, NULL, sum(hits) / sum(support),
           CAST(sum(support) AS BIGINT)
    FROM classes GROUP BY model_version
    UNION ALL
    SELECT model_version, 'macro avg', avg(p), avg(r), avg(f1), CAST(sum(support) AS BIGINT)
    FROM classes GROUP BY model_version
    UNION ALL
    SELECT model_version, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
           weighted_avg(f1, support), CAST(sum(support) AS BIGINT)
    FROM classes GROUP BY model_version
"""

THRESHOLD_SWEEP = f"""
    SELECT model_version, threshold_pct,
           count(*) FILTER (proba >= threshold_pct / 100) AS n_flagged,
           count(*) FILTER (proba >= threshold_pct / 100 AND outcome = 1) AS n_caught,
           n_caught / nullif(n_flagged, 0) AS "precision",
           n_caught / nullif(sum(outcome), 0) AS recall,
           (n_flagged - n_caught) / nullif(sum(1 - outcome), 0) AS false_alarm_rate
    FROM (SELECT *, CAST(unnest(range(101)) AS INTEGER) AS threshold_pct FROM ({OUTCOMES}))
    GROUP BY model_version, threshold_pct
"""

RISK_DECILE_LIFT = f"""
    SELECT *, churn_rate * sum(n_rows) OVER version / nullif(sum(n_churn) OVER version, 0) AS lift,
           sum(n_churn) OVER (version ORDER BY decile)
               / nullif(sum(n_churn) OVER version, 0) AS cumulative_recall
    FROM (SELECT model_version, CAST(1 + 10 * (place - 1) // size AS INTEGER) AS decile,
                 count(*) AS n_rows, count(*) FILTER (outcome = 1) AS n_churn,
                 avg(proba) AS mean_proba, avg(outcome) AS churn_rate
          FROM (SELECT *, row_number() OVER (peers ORDER BY proba DESC, prediction_id) AS place,
                       count(*) OVER peers AS size
                FROM ({OUTCOMES}) WINDOW peers AS (PARTITION BY model_version))
          GROUP BY model_version, decile)
    WINDOW version AS (PARTITION BY model_version)
"""

SCORE_CALIBRATION = f"""
    SELECT model_version, count(*) AS n_rows, avg(proba) AS mean_proba, avg(outcome) AS churn_rate,
           avg(proba - outcome) AS bias, avg((proba - outcome) ^ 2) AS brier,
           1 - brier / nullif(var_pop(outcome), 0) AS brier_skill
    FROM ({OUTCOMES}) GROUP BY model_version
"""

RETENTION_ACTIONS = f"""
    SELECT user_id, prediction_id, CAST(printf('%.3f', proba) AS DOUBLE) AS probabilite_churn,
           proba >= 0.5 AS a_risque,
           if(a_risque, $${AT_RISK_ACTION}$$, $${LOYAL_ACTION}$$) AS action_recommandee
    FROM ({SCORES}) WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id {_LATEST_FIRST}) = 1
"""

RETENTION_SHORTLIST = f"""
    SELECT week_start, CAST(row_number() OVER by_risk AS INTEGER) AS risk_rank, user_id, proba
    FROM (SELECT *, {utc_period("week", "scored_at")} AS week_start
          FROM ({SCORES}) WHERE user_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY week_start, user_id {_LATEST_FIRST}) = 1)
    WHERE proba >= 0.5 WINDOW by_risk AS (PARTITION BY week_start ORDER BY proba DESC, user_id)
    QUALIFY risk_rank <= 50
"""
