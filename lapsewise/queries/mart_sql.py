"""DuckDB SQL equivalents of the ``mart`` queries."""

from lapsewise.queries.inputs_sql import (
    CATALOGUE,
    FACTS,
    LINES,
    TIME_OF_DAY,
    rounded_ratio,
)
from lapsewise.queries.sales_sql import PRODUCT_REORDER_STATS, SALES_ORDER

_TIME_SLOT = "100 * CAST(order_dow AS BIGINT) + order_hour_of_day"
_MEAN_GAP = rounded_ratio(
    "sum(days_since_prior_order)", "count(days_since_prior_order)", 1
)

DIM_PRODUCT = CATALOGUE

DIM_CUSTOMER = f"""
    SELECT user_id, count(*) AS nb_commandes, {_MEAN_GAP} AS cadence_moy_jours
    FROM raw_orders GROUP BY user_id
"""

DIM_TIME = f"""
    SELECT {_TIME_SLOT} AS id_temps, order_dow AS jour_semaine, order_hour_of_day AS heure,
           {TIME_OF_DAY} AS moment_journee
    FROM raw_orders GROUP BY order_dow, order_hour_of_day
"""

FACT_ORDER_LINES = f"""
    SELECT order_id, user_id, product_id, {_TIME_SLOT} AS id_temps, order_number,
           days_since_prior_order, add_to_cart_order, reordered
    FROM ({FACTS})
"""

STAR_SCHEMA_BUILD = f"""
    SELECT CAST(row_number() OVER ({SALES_ORDER}) AS INTEGER) AS rang, *,
           (SELECT count(*) FROM ({FACTS})) AS lignes_table_de_faits
    FROM ({PRODUCT_REORDER_STATS}) QUALIFY rang <= 10
"""

MART_KEY_CHECK = f"""
    SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS problem,
           count(*) AS n_rows
    FROM (SELECT 'dim_produit' AS table_name, product_id AS key_value FROM ({DIM_PRODUCT})
          UNION ALL SELECT 'dim_client', user_id FROM ({DIM_CUSTOMER})
          UNION ALL SELECT 'dim_temps', id_temps FROM ({DIM_TIME}))
    GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1
"""

MART_UNMATCHED_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{target_name}' AS refers_to, count(*) AS n_rows,
           count(*) - count(id) AS n_null, count(id) FILTER (NOT found) AS n_unmatched,
           count(DISTINCT id) FILTER (NOT found) AS n_unmatched_ids
    FROM (SELECT {key} AS id, EXISTS (FROM {target_sql} AS t WHERE t.{key} = s.{key}) AS found
          FROM {table} AS s)
    """
    for table, key, target_name, target_sql in [
        ("order_products_prior", "order_id", "raw_orders", "raw_orders"),
        ("order_products_train", "order_id", "raw_orders", "raw_orders"),
        ("order_products_prior", "product_id", "products", "products"),
        ("order_products_train", "product_id", "products", "products"),
        ("products", "aisle_id", "aisles", "aisles"),
        ("products", "department_id", "departments", "departments"),
        ("raw_orders", "order_id", "lines", f"({LINES})"),
    ]
)

ORDER_SEQUENCE_AUDIT = """
    SELECT user_id, count(*) AS n_orders,
           count(*) FILTER (coalesce(order_number, 0) < 1) AS n_unnumbered,
           count(*) FILTER (order_number >= 1 AND copy > 1) AS n_repeated,
           greatest(max(order_number), 0)
               - count(*) FILTER (order_number >= 1 AND copy = 1) AS n_missing,
           count(*) FILTER (order_number > 1 AND days_since_prior_order IS NULL) AS n_null_gaps,
           count(*) FILTER (days_since_prior_order NOT BETWEEN 0 AND 365) AS n_bad_gaps
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, order_number) AS copy FROM raw_orders)
    WHERE user_id IS NOT NULL GROUP BY user_id
    HAVING n_unnumbered + n_repeated + n_missing + n_null_gaps + n_bad_gaps > 0
"""
