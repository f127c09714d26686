"""DuckDB SQL equivalents of the ``churn`` queries."""

from lapsewise.queries.inputs_sql import (
    DATASET,
    HISTORIES,
    PURCHASES,
    SEGMENT_TEMPLATE,
    build_features_sql,
)
from lapsewise.schemas import FEATURES

_CORRELATIONS = ", ".join(
    f"nullif(corr({x}, churn), 'NaN') AS corr_{x}" for x in FEATURES
)
_CHURN_AGGS = "count(*) AS n_rows, count(*) FILTER (churn = 1) AS n_churn, avg(churn) AS churn_rate"

CHURN_DATASET = DATASET

LAST_ORDER_LABELS = f"""
    SELECT user_id, order_id, order_number AS last_no, gap AS dernier_ecart,
           CAST(coalesce(gap >= 30, false) AS INTEGER) AS churn
    FROM ({HISTORIES}) WHERE is_last
"""

SCORING_FEATURES = build_features_sql(f"SELECT user_id, gap FROM ({HISTORIES})")

CHURN_RULE_SENSITIVITY = f"""
    WITH last_orders AS (
        SELECT user_id, gap, count(gap) FILTER (NOT is_last) OVER (PARTITION BY user_id) AS n_gaps
        FROM ({HISTORIES}) QUALIFY is_last
    ), settings AS (
        SELECT lapse_days, unnest([1, 2, 5, 10]) AS min_gaps
        FROM (SELECT unnest([14, 21, 28, 30]) AS lapse_days)
    )
    SELECT lapse_days, min_gaps, count(user_id) AS n_rows,
           count(*) FILTER (gap >= lapse_days) AS n_churn, n_churn / nullif(n_rows, 0) AS churn_rate
    FROM settings LEFT JOIN last_orders ON n_gaps >= min_gaps GROUP BY lapse_days, min_gaps
"""

CHURN_EXPLORATION = f"""
    SELECT statistic, amount
    FROM (SELECT CAST(COLUMNS(*) AS DOUBLE)
          FROM (SELECT count(*) AS n_rows, count(*) FILTER (churn = 0) AS n_churn_0,
                       count(*) FILTER (churn = 1) AS n_churn_1, avg(churn) AS churn_rate,
                       {_CORRELATIONS}
                FROM ({DATASET})))
    UNPIVOT INCLUDE NULLS (amount FOR statistic IN (COLUMNS(*)))
"""

CADENCE_HISTOGRAM = f"""
    WITH points AS (
        SELECT churn, CAST(round(100 * cadence_moy) AS BIGINT) AS cents FROM ({DATASET})
    ), bins AS (
        SELECT churn, count(*) AS class_size, if(min(cents) = max(cents), 50, 0) AS margin,
               min(cents) - margin AS start, max(cents) + margin - start AS span,
               CAST(unnest(range(1, 41)) AS INTEGER) AS bin
        FROM points GROUP BY churn
    )
    SELECT bins.churn, bin, (40 * start + span * (bin - 1)) / 4000 AS lo,
           (40 * start + span * bin) / 4000 AS hi, count(cents) AS n_rows,
           count(cents) / class_size / (span / 4000) AS density
    FROM bins LEFT JOIN points ON points.churn = bins.churn
         AND 40 * (cents - start) >= span * (bin - 1)
         AND 40 * (cents - start) < span * bin + CAST(bin = 40 AS INTEGER)
    GROUP BY bins.churn, bin, start, span, class_size
"""

CHURN_BY_SEGMENT = f"""
    SELECT {SEGMENT_TEMPLATE.format(days="cadence_moy", gaps=1)} AS segment, {_CHURN_AGGS},
           sum(churn) / nullif(sum(sum(churn)) OVER (), 0) AS churner_share
    FROM ({DATASET}) GROUP BY segment
"""

CHURN_BY_FIRST_BASKET = f"""
    WITH dataset AS ({DATASET})
    SELECT rayon, {_CHURN_AGGS}, avg(churn) / (SELECT nullif(avg(churn), 0) FROM dataset) AS lift
    FROM (SELECT DISTINCT user_id, rayon FROM ({PURCHASES}) WHERE order_number = 1)
    JOIN dataset USING (user_id) GROUP BY rayon
"""

SEGMENT_RULE_BACKTEST = f"""
    SELECT {SEGMENT_TEMPLATE.format(days="days", gaps="gaps")} AS segment, count(*) AS n_orders,
           count(DISTINCT user_id) AS nb_clients, count(*) FILTER (gap >= 30) AS n_lapses,
           n_lapses / n_orders AS lapse_rate
    FROM (SELECT user_id, gap, sum(gap) OVER earlier AS days, count(*) OVER earlier AS gaps
          FROM ({HISTORIES}) WHERE gap IS NOT NULL
          WINDOW earlier AS (PARTITION BY user_id ORDER BY CAST(order_number AS BIGINT)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    WHERE gaps > 0 GROUP BY segment
"""

ORDER_RETENTION_CURVE = """
    SELECT reach AS order_number,
           CAST(sum(count(*)) OVER (ORDER BY reach DESC) AS BIGINT) AS n_reached,
           count(*) AS n_stopped, n_reached / sum(count(*)) OVER () AS reached_share,
           n_stopped / n_reached AS stop_rate
    FROM (SELECT max(order_number) AS reach FROM raw_orders
          WHERE user_id IS NOT NULL AND order_number >= 1 GROUP BY user_id)
    GROUP BY reach
"""
