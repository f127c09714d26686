"""DuckDB SQL equivalents of the queries in ``sales``."""

from lapsewise.queries.inputs_sql import (
    FACTS,
    LINES,
    PURCHASES,
    REORDER_RATE,
    STATE_SEGMENT,
    TIME_OF_DAY,
)

SALES_ORDER = "ORDER BY nb_achats DESC, nom_produit NULLS LAST, rayon NULLS LAST"

_BASKET_AGGS = f"""
    count(*) AS nb_achats, count(DISTINCT order_id) AS nb_commandes,
    count(*) / count(DISTINCT order_id) AS basket_size, {REORDER_RATE} AS taux_reachat_pct
"""

PRODUCT_REORDER_STATS = f"""
    SELECT nom_produit, rayon, count(*) AS nb_achats, {REORDER_RATE} AS taux_reachat_pct
    FROM ({PURCHASES}) GROUP BY nom_produit, rayon
"""

DEPARTMENT_AISLE_TOTALS = f"""
    SELECT CASE grouping(departement, rayon) WHEN 0 THEN 'aisle' WHEN 1 THEN 'department'
                ELSE 'total' END AS grain,
           departement, rayon, count(*) AS nb_achats, count(DISTINCT order_id) AS nb_commandes,
           count(DISTINCT user_id) AS nb_clients, {REORDER_RATE} AS taux_reachat_pct
    FROM ({PURCHASES}) GROUP BY ROLLUP (departement, rayon) HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_AISLE = f"""
    SELECT rayon, CAST(row_number() OVER (PARTITION BY rayon {SALES_ORDER}) AS INTEGER) AS rang,
           nom_produit, nb_achats, nb_achats / sum(nb_achats) OVER (PARTITION BY rayon) AS share,
           taux_reachat_pct
    FROM ({PRODUCT_REORDER_STATS}) QUALIFY rang <= 3
"""

TOP_PRODUCTS_PER_SEGMENT = f"""
    SELECT segment, CAST(row_number() OVER (PARTITION BY segment {SALES_ORDER}) AS INTEGER) AS rang,
           nom_produit, rayon, nb_achats,
           nb_achats / sum(nb_achats) OVER (PARTITION BY segment) AS share
    FROM (SELECT {STATE_SEGMENT} AS segment, nom_produit, rayon, count(*) AS nb_achats
          FROM ({PURCHASES}) JOIN cadence_state USING (user_id)
          WHERE nb_intervalles > 0 GROUP BY ALL)
    QUALIFY rang <= 10
"""

PURCHASES_BY_TIME_OF_DAY = f"""
    SELECT order_dow AS jour_semaine, {TIME_OF_DAY} AS moment_journee, {_BASKET_AGGS}
    FROM ({FACTS}) GROUP BY jour_semaine, moment_journee
"""

REORDER_BY_GAP = f"""
    SELECT CASE WHEN days_since_prior_order >= 0
                THEN CAST(least(floor(days_since_prior_order), 30) AS INTEGER) END AS gap_days,
           {_BASKET_AGGS}
    FROM ({FACTS}) GROUP BY gap_days
"""

CUSTOMER_BASKET_PROFILE = f"""
    SELECT user_id, count(DISTINCT order_id) AS nb_commandes, count(*) AS nb_achats,
           count(DISTINCT product_id) AS n_products, {REORDER_RATE} AS taux_reachat_pct,
           first(product_id ORDER BY times DESC, product_id) AS favourite_product_id,
           max(times) AS favourite_count
    FROM (SELECT *, count(product_id) OVER (PARTITION BY user_id, product_id) AS times
          FROM ({FACTS}))
    WHERE user_id IS NOT NULL GROUP BY user_id
"""

PRODUCT_REPURCHASE_CADENCE = f"""
    WITH gaps AS (
        SELECT user_id, order_number, max(days_since_prior_order) AS gap
        FROM raw_orders WHERE days_since_prior_order BETWEEN 0 AND 365 GROUP BY ALL
    ), repurchases AS (
        SELECT *, lead(earlier) OVER (PARTITION BY user_id, product_id ORDER BY earlier) AS later
        FROM (SELECT DISTINCT user_id, product_id, order_number AS earlier FROM ({FACTS})
              WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND order_number >= 1)
        QUALIFY later IS NOT NULL
    ), intervals AS (
        SELECT r.user_id, product_id,
               CASE WHEN count(gap) = later - earlier THEN CAST(sum(gap) AS DOUBLE) END AS days
        FROM repurchases AS r LEFT JOIN gaps AS g
          ON g.user_id = r.user_id AND order_number > earlier AND order_number <= later
        GROUP BY r.user_id, product_id, earlier, later
    )
    SELECT product_id, count(*) AS n_repurchases, count(DISTINCT user_id) AS nb_clients,
           count(days) AS n_intervals, avg(days) AS mean_days, median(days) AS median_days
    FROM intervals GROUP BY product_id
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
        FROM (SELECT DISTINCT order_id, product_id FROM ({LINES}) WHERE product_id IS NOT NULL)
    ), pairs AS (
        SELECT a.product_id, b.product_id AS companion_id, count(*) AS n_together,
               count(*) / a.baskets AS confidence,
               confidence / (b.baskets / (SELECT count(DISTINCT order_id) FROM items)) AS lift
        FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
        GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
    )
    SELECT product_id, CAST(row_number() OVER best_first AS INTEGER) AS rang, * EXCLUDE (product_id)
    FROM pairs WINDOW best_first AS (PARTITION BY product_id ORDER BY n_together DESC, companion_id)
    QUALIFY rang <= 10
"""
