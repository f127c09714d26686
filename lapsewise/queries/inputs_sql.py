"""DuckDB SQL fragments shared across queries. Input tables are registered as views."""

# Cadence segments, with thresholds on the mean number of days between orders.
SEGMENT_TEMPLATE = (
    "CASE WHEN {days} <= 10 * {gaps} THEN 'frequent' "
    "WHEN {days} <= 25 * {gaps} THEN 'regulier' ELSE 'a risque' END"
)
STATE_SEGMENT = (
    "CASE WHEN nb_intervalles > 0 THEN "
    f"{SEGMENT_TEMPLATE.format(days='somme_jours', gaps='nb_intervalles')} END"
)

# Map the order hour to a time-of-day bucket.
TIME_OF_DAY = """
    CASE WHEN order_hour_of_day BETWEEN 5 AND 11 THEN 'Matin'
         WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'Après-midi'
         WHEN order_hour_of_day BETWEEN 18 AND 22 THEN 'Soir' ELSE 'Nuit' END
"""


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a ratio rounded half away from zero to ``scale`` decimal places.

    Uses integer arithmetic because DuckDB's ``/`` performs floating-point division.
    """
    dividend = f"CAST(({numerator}) * 1000000 AS HUGEINT)"
    divisor = f"(1000000 * CAST(nullif({denominator}, 0) AS HUGEINT))"
    magnitude = (
        f"(2 * {10**scale} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"CAST(sign({dividend}) * sign({divisor}) * ({magnitude}) AS DOUBLE) / {10**scale}"


def build_features_sql(gaps_sql: str) -> str:
    """Build SQL that aggregates ``(user_id, gap)`` rows into the five features per customer.

    Customers with fewer than two non-null gaps are excluded.
    """
    return f"""
        SELECT user_id, count(gap) AS nb_commandes,
               {rounded_ratio("sum(gap)", "count(gap)", 2)} AS cadence_moy,
               CAST(round(CAST(stddev_pop(gap) AS DECIMAL(28, 11)), 2) AS DOUBLE) AS cadence_std,
               CAST(max(gap) AS DOUBLE) AS cadence_max, CAST(min(gap) AS DOUBLE) AS cadence_min
        FROM ({gaps_sql}) AS gaps(user_id, gap) GROUP BY user_id HAVING count(gap) >= 2
    """


def utc_period(unit: str, timestamp: str) -> str:
    """Build SQL that truncates a timestamp to the start date of its UTC day, week or month."""
    return f"CAST(date_trunc('{unit}', make_timestamp(epoch_us({timestamp}))) AS DATE)"


def strict_json(text: str) -> str:
    """Build SQL that returns ``text`` if it is valid JSON and null otherwise.

    Also rejects unquoted NaN and Infinity, which DuckDB's ``json_valid`` accepts.
    """
    has_non_finite = rf"regexp_matches({text}, ':\s*-?(NaN|Infinity)\s*[,}}]')"
    return f"CASE WHEN json_valid({text}) AND NOT {has_non_finite} THEN {text} END"


JSON_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"
REORDER_RATE = rounded_ratio("100 * sum(reordered)", "count(reordered)", 1)

CATALOGUE = """
    SELECT product_id, product_name AS nom_produit, aisle AS rayon, department AS departement
    FROM products LEFT JOIN aisles USING (aisle_id) LEFT JOIN departments USING (department_id)
"""

LINES = (
    "SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train"
)
FACTS = f"SELECT * FROM ({LINES}) JOIN raw_orders USING (order_id)"
PURCHASES = f"SELECT * FROM ({FACTS}) JOIN ({CATALOGUE}) USING (product_id)"

HISTORIES = """
    SELECT user_id, order_id, order_number, days_since_prior_order AS gap,
           rank() OVER (PARTITION BY user_id ORDER BY order_number DESC) = 1 AS is_last
    FROM raw_orders WHERE user_id IS NOT NULL AND order_number IS NOT NULL
"""

DATASET = f"""
    SELECT features.*, CAST(coalesce(gap >= 30, false) AS INTEGER) AS churn
    FROM ({build_features_sql(f"SELECT user_id, gap FROM ({HISTORIES}) WHERE NOT is_last")}) AS features
    JOIN ({HISTORIES}) USING (user_id) WHERE is_last
"""

VALIDATED_MESSAGES = f"""
    WITH documents AS (
        SELECT *, {strict_json("text")} AS doc
        FROM (SELECT *, try(decode(payload)) AS text FROM order_messages)
    ), members AS (
        SELECT *,
               CASE WHEN json_type(doc, '$.user_id') LIKE '%BIGINT'
                    THEN TRY_CAST(doc ->> '$.user_id' AS BIGINT) END AS customer,
               CASE WHEN json_type(doc, '$.order_number') LIKE '%BIGINT'
                    THEN TRY_CAST(doc ->> '$.order_number' AS BIGINT) END AS number,
               coalesce(json_type(doc, '$.days_since_prior_order'), 'NULL') AS gap_type,
               doc ->> '$.days_since_prior_order' AS gap
        FROM documents
    ), verdicts AS (
        SELECT *, CASE WHEN doc IS NULL THEN 'JSON illisible'
                       WHEN customer IS NULL THEN 'user_id invalide'
                       WHEN coalesce(number, 0) < 1 THEN 'order_number invalide'
                       WHEN gap_type = 'NULL' THEN NULL
                       WHEN gap_type NOT IN {JSON_NUMBER}
                         OR TRY_CAST(gap AS DOUBLE) NOT BETWEEN 0 AND 365
                       THEN 'ecart en jours hors bornes' END AS raison
        FROM members
    )
    SELECT message_id, received_at, payload, raison,
           CASE WHEN raison IS NULL THEN customer END AS user_id,
           CASE WHEN raison IS NULL THEN number END AS order_number,
           CASE WHEN raison IS NULL THEN CAST(gap AS DECIMAL(18, 6)) END AS days_since_prior_order
    FROM verdicts
"""

EVENTS = f"SELECT * FROM ({VALIDATED_MESSAGES}) WHERE raison IS NULL"

STATE_ENTRIES = f"""
    SELECT *, CAST(NULL AS DATE) AS day FROM cadence_state
    UNION ALL
    SELECT user_id, 1, order_number, coalesce(days_since_prior_order, 0),
           CAST(days_since_prior_order IS NOT NULL AS INTEGER), received_at,
           {utc_period("day", "received_at")}
    FROM ({EVENTS})
"""

STATE_COLUMNS = """
    CAST(sum(nb_commandes) AS BIGINT) AS nb_commandes,
    max(derniere_order_number) AS derniere_order_number,
    CAST(sum(somme_jours) AS DECIMAL(28, 6)) AS somme_jours,
    CAST(sum(nb_intervalles) AS BIGINT) AS nb_intervalles, max(derniere_maj) AS derniere_maj
"""

FINAL_STATE = f"SELECT user_id, {STATE_COLUMNS} FROM ({STATE_ENTRIES}) GROUP BY user_id"

VALIDATED_REQUESTS = rf"""
    WITH documents AS (
        SELECT *, {strict_json("request_body")} AS doc,
               ['nb_commandes', 'cadence_moy', 'cadence_std', 'cadence_max', 'cadence_min'] AS names
        FROM predict_requests
    ), members AS (
        SELECT *, [
            CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                  AND isfinite(TRY_CAST(text AS DOUBLE)) THEN CAST(text AS DOUBLE) END
            FOR text IN [json_extract_string(doc, '$.' || name) FOR name IN names]
        ] AS numbers
        FROM documents
    ), verdicts AS (
        SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'body'
                       WHEN numbers[1] IS DISTINCT FROM TRY_CAST(numbers[1] AS BIGINT) THEN names[1]
                       ELSE names[list_position([x IS NULL FOR x IN numbers], true)] END AS problem
        FROM members
    )
    SELECT request_id, received_at, problem, CAST(kept[1] AS BIGINT) AS nb_commandes,
           kept[2] AS cadence_moy, kept[3] AS cadence_std, kept[4] AS cadence_max,
           kept[5] AS cadence_min
    FROM (SELECT *, CASE WHEN problem IS NULL THEN numbers END AS kept FROM verdicts)
"""

REQUESTS = f"SELECT * FROM ({VALIDATED_REQUESTS}) WHERE problem IS NULL"

SCORES = (
    "SELECT * FROM past_predictions WHERE NOT isnan(proba) AND proba BETWEEN 0 AND 1"
)
OUTCOMES = f"{SCORES} AND outcome IN (0, 1)"
