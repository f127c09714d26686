"""DuckDB SQL equivalents of the ``cadence`` queries."""

from lapsewise.queries.inputs_sql import (
    VALIDATED_MESSAGES,
    EVENTS,
    FINAL_STATE,
    STATE_COLUMNS,
    STATE_ENTRIES,
    STATE_SEGMENT,
    rounded_ratio,
    utc_period,
)
from lapsewise.queries.mart_sql import DIM_CUSTOMER

_MEAN_GAP = rounded_ratio("somme_jours", "nb_intervalles", 1)

EVENT_VALIDATION = (
    f"SELECT * EXCLUDE (received_at, payload) FROM ({VALIDATED_MESSAGES})"
)

LATE_EVENT_REPORT = f"""
    SELECT user_id, count(*) AS n_events, count(*) FILTER (behind > 0) AS n_late,
           max(behind) AS max_behind
    FROM (SELECT user_id, max(order_number) OVER earlier - order_number AS behind
          FROM ({EVENTS})
          WINDOW earlier AS (PARTITION BY user_id ORDER BY epoch_us(received_at)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    GROUP BY user_id HAVING n_late > 0
"""

REJECT_REASONS_DAILY = f"""
    SELECT {utc_period("day", "received_at")} AS day, raison, count(*) AS n_messages,
           min(message_id) AS first_message_id,
           count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
    FROM ({VALIDATED_MESSAGES}) GROUP BY day, raison QUALIFY raison IS NOT NULL
"""

ORDERS_TO_RESEND = f"""
    SELECT DISTINCT ON (user_id, order_number) * EXCLUDE (eval_set)
    FROM raw_orders AS o ANTI JOIN ({EVENTS}) USING (user_id, order_number)
    WHERE user_id IS NOT NULL AND order_number >= 1
      AND coalesce(days_since_prior_order, 0) BETWEEN 0 AND 365
      AND NOT EXISTS (FROM cadence_state AS s
                      WHERE s.user_id = o.user_id
                        AND coalesce(derniere_order_number, nb_commandes) >= order_number)
    ORDER BY order_id, order_dow NULLS FIRST, order_hour_of_day NULLS FIRST,
             days_since_prior_order NULLS FIRST
"""

CUSTOMER_STATE_MERGE = f"""
    WITH entries AS (
        SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM ({STATE_ENTRIES})
    )
    SELECT month_start, user_id,
           if(bool_or(month IS DISTINCT FROM month_start), 'update', 'insert') AS change_type,
           {STATE_COLUMNS}
    FROM (SELECT DISTINCT month AS month_start, user_id FROM entries WHERE month IS NOT NULL)
    JOIN entries USING (user_id)
    WHERE month IS NULL OR month <= month_start GROUP BY month_start, user_id
"""

CUSTOMER_CADENCE = f"""
    SELECT user_id, nb_commandes, derniere_order_number, {_MEAN_GAP} AS cadence_moy_jours,
           {STATE_SEGMENT} AS segment, derniere_maj
    FROM cadence_state
"""

STATE_WAREHOUSE_RECONCILE = f"""
    SELECT user_id, nb_warehouse, nb_stream, cadence_warehouse, cadence_stream,
           CASE WHEN nb_warehouse IS NULL THEN 'stream_only'
                WHEN nb_stream IS NULL THEN 'warehouse_only'
                WHEN nb_warehouse <> nb_stream THEN 'differs'
                WHEN cadence_warehouse IS DISTINCT FROM cadence_stream THEN 'differs'
                ELSE 'equal' END AS status
    FROM ({DIM_CUSTOMER}) AS warehouse(user_id, nb_warehouse, cadence_warehouse)
    FULL JOIN (SELECT user_id, nb_commandes AS nb_stream, {_MEAN_GAP} AS cadence_stream
               FROM ({FINAL_STATE})) USING (user_id)
    WHERE user_id IS NOT NULL
"""

SEGMENT_REFRESH = f"""
    SELECT {STATE_SEGMENT} AS segment, count(*) AS nb_clients,
           (SELECT count(*) FROM cadence_state) AS n_tracked,
           (SELECT count(raison) FROM ({VALIDATED_MESSAGES})) AS n_invalid
    FROM cadence_state
    WHERE nb_intervalles > 0 AND (SELECT min(somme_jours) FROM cadence_state) >= 0 GROUP BY segment
"""

ORDERS_TO_SEGMENTS = f"""
    WITH sent AS (
        SELECT user_id, days_since_prior_order AS gap,
               coalesce(order_number, 0) >= 1 AND coalesce(gap, 0) BETWEEN 0 AND 365 AS is_valid
        FROM raw_orders WHERE user_id IS NOT NULL
    ), state AS (
        SELECT sum(gap) AS somme_jours, count(gap) AS nb_intervalles
        FROM sent WHERE is_valid GROUP BY user_id
    )
    SELECT {STATE_SEGMENT} AS segment, count(*) AS nb_clients,
           (SELECT count(*) FROM state) AS n_tracked,
           (SELECT count(*) FROM sent WHERE is_valid) AS n_valid,
           (SELECT count(*) FROM sent WHERE NOT is_valid) AS n_invalid
    FROM state WHERE nb_intervalles > 0 GROUP BY segment
"""

SEGMENT_TRANSITIONS = f"""
    SELECT coalesce(earlier, 'absent') AS segment_before, segment_after, count(*) AS nb_clients,
           count(*) / sum(count(*)) OVER (PARTITION BY earlier) AS share
    FROM (SELECT user_id, coalesce({STATE_SEGMENT}, 'none') AS segment_after FROM ({FINAL_STATE}))
    LEFT JOIN (SELECT user_id, coalesce({STATE_SEGMENT}, 'none') AS earlier FROM cadence_state)
    USING (user_id) GROUP BY earlier, segment_after
"""

SEGMENT_HISTORY_DAILY = f"""
    WITH entries AS ({STATE_ENTRIES})
    SELECT as_of, {STATE_SEGMENT} AS segment, count(*) AS nb_clients
    FROM (SELECT as_of, {STATE_COLUMNS}
          FROM (SELECT DISTINCT day AS as_of FROM entries WHERE day IS NOT NULL)
          JOIN entries ON coalesce(day, DATE '-infinity') <= as_of GROUP BY as_of, user_id)
    WHERE nb_intervalles > 0 GROUP BY as_of, segment
"""

SEGMENT_RETURN_CURVE = f"""
    WITH copies AS (
        SELECT user_id, order_number, {utc_period("day", "received_at")} AS day FROM ({EVENTS})
    ), waits AS (
        SELECT coalesce({STATE_SEGMENT}, 'none') AS segment,
               lead(day) OVER (PARTITION BY user_id ORDER BY day) AS back_on,
               CAST(coalesce(back_on, (SELECT max(day) FROM copies)) - day AS INTEGER) AS waited
        FROM (SELECT DISTINCT user_id, min(day) AS day FROM copies GROUP BY user_id, order_number)
        LEFT JOIN cadence_state USING (user_id)
    ), steps AS (
        SELECT segment, days, count(*) AS n_waiting,
               count(back_on) FILTER (waited = days) AS n_returned
        FROM (SELECT DISTINCT segment, waited AS days FROM waits WHERE back_on IS NOT NULL)
        JOIN waits USING (segment) WHERE waited >= days GROUP BY segment, days
    )
    SELECT *, product(1 - n_returned / n_waiting) OVER so_far AS still_silent
    FROM steps WINDOW so_far AS (PARTITION BY segment ORDER BY days)
"""
