"""DuckDB SQL equivalents of the ``streams`` output tables after all input is processed."""

from lapsewise.queries.inputs_sql import (
    VALIDATED_MESSAGES,
    EVENTS,
    FINAL_STATE,
    STATE_SEGMENT,
    build_features_sql,
    utc_period,
)
from lapsewise.queries.monitoring_sql import drift_level, request_drift_sql

ORDER_STREAM_INGEST = FINAL_STATE

STREAM_SEGMENT_COUNTS = f"""
    SELECT {STATE_SEGMENT} AS segment, count(*) AS nb_clients
    FROM ({FINAL_STATE}) WHERE nb_intervalles > 0 GROUP BY segment
"""

STREAM_INGEST_COUNTS = f"""
    SELECT *, CAST(sum(n_valid) OVER (ORDER BY hour_start) AS BIGINT) AS total_valid,
           CAST(sum(n_invalid) OVER (ORDER BY hour_start) AS BIGINT) AS total_invalid
    FROM (SELECT to_timestamp(3600 * floor(epoch(received_at) / 3600)) AS hour_start,
                 count(*) - count(raison) AS n_valid, count(raison) AS n_invalid
          FROM ({VALIDATED_MESSAGES}) GROUP BY hour_start)
"""

STREAM_SCORING_FEATURES = build_features_sql(
    f"SELECT user_id, days_since_prior_order FROM ({EVENTS})"
)

STREAM_UNIQUE_ORDERS = f"""
    SELECT user_id, order_number, message_id, received_at, days_since_prior_order,
           count(*) OVER copies AS n_copies
    FROM ({EVENTS}) WINDOW copies AS (PARTITION BY user_id, order_number)
    QUALIFY row_number() OVER (copies ORDER BY received_at, message_id) = 1
"""

STREAM_LAPSE_ALERTS = f"""
    SELECT user_id, received_at AS silent_since, received_at + INTERVAL 720 HOURS AS lapsed_at,
           lead(received_at) OVER (PARTITION BY user_id ORDER BY received_at) AS returned_at
    FROM (SELECT DISTINCT user_id, received_at FROM ({EVENTS}))
    QUALIFY coalesce(returned_at, max(received_at) OVER ()) >= lapsed_at
"""

STREAM_DRIFT_MONITOR = f"""
    SELECT period AS week_start, feature, n_values AS n_requests, psi, {drift_level("psi")} AS etat
    FROM ({request_drift_sql(utc_period("week", "received_at"))})
"""
