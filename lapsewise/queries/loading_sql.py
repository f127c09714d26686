"""DuckDB SQL equivalents of the ``loading`` queries. Assumes CSV quotes enclose whole fields."""

from lapsewise.queries.inputs_sql import (
    DATASET,
    FACTS,
    FINAL_STATE,
    PURCHASES,
    rounded_ratio,
)
from lapsewise.queries.mart_sql import DIM_CUSTOMER
from lapsewise.schemas import ORDERS, PRODUCTS, RAW_TABLES, RawTable
from lapsewise.sources.tables import input_name

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'


def _parsed_records_sql(table: RawTable) -> str:
    """Build SQL that parses a table's CSV records into typed columns and flags malformed rows."""
    pattern = "^" + ",".join([_FIELD_PATTERN] * len(table.columns)) + r"\z"
    select_exprs = []
    error_conditions = [f"NOT regexp_matches(csv_text, '{pattern}')"]
    for name, dtype in table.columns.items():
        text = (
            f"""CASE WHEN cut.{name} LIKE '"%' THEN replace(cut.{name}[2:-2], '""', '"') """
            f"ELSE nullif(cut.{name}, '') END"
        )
        select_exprs.append(f"TRY_CAST({text} AS {dtype}) AS {name}")
        error_conditions.append(
            f"({text} IS NOT NULL AND TRY_CAST({text} AS {dtype}) IS NULL)"
        )
        if dtype.endswith("int"):
            error_conditions.append(
                rf"NOT regexp_full_match(coalesce({text}, '0'), ' *[+-]?\d+ *')"
            )
    return f"""
        SELECT record_id, delivery_id, file_name, line_no, {", ".join(select_exprs)},
               line_no <> 1 AND ({" OR ".join(error_conditions)}) AS is_bad
        FROM (SELECT *, regexp_extract(csv_text, '{pattern}', {list(table.columns)}) AS cut
              FROM incoming_csv WHERE file_name = '{table.file_name}')
    """


def _accepted_records_sql(table: RawTable) -> str:
    return f"""
        SELECT record_id, delivery_id, {", ".join(table.columns)}
        FROM ({_parsed_records_sql(table)}) WHERE line_no <> 1
        QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY delivery_id)
    """


RAW_CSV_LOAD = " UNION ALL ".join(f"""
    SELECT delivery_id, file_name, count(*) FILTER (line_no <> 1) AS n_records,
           CASE WHEN bool_or(is_bad) THEN 0 ELSE n_records END AS n_loaded,
           min(line_no) FILTER (is_bad) AS first_bad_line
    FROM ({_parsed_records_sql(table)}) GROUP BY delivery_id, file_name
    """ for table in RAW_TABLES)

CSV_ORDERS_LOAD = _accepted_records_sql(ORDERS)

CSV_PRODUCTS_LOAD = _accepted_records_sql(PRODUCTS)

_UPDATED_TABLE_CTES = ", ".join(f"""
    {input_name(table)} AS (
        FROM main.{input_name(table)}
        UNION ALL SELECT {", ".join(table.columns)} FROM ({_accepted_records_sql(table)})
    )""" for table in RAW_TABLES)

WAREHOUSE_DELIVERY_UPDATE = f"""
    WITH {_UPDATED_TABLE_CTES}
    SELECT user_id,
           (SELECT count(*) FROM ({_accepted_records_sql(ORDERS)}) WHERE user_id = c.user_id) AS n_new_orders,
           nb_commandes, cadence_moy_jours,
           (SELECT count(*) FROM ({FACTS}) WHERE user_id = c.user_id) AS n_fact_rows,
           (SELECT count(*) FROM ({PURCHASES}) WHERE user_id = c.user_id) AS n_purchases, churn
    FROM ({DIM_CUSTOMER}) AS c
    LEFT JOIN (SELECT user_id, max(churn) AS churn FROM ({DATASET}) GROUP BY ALL) USING (user_id)
    WHERE user_id IS NOT NULL
"""

WAREHOUSE_CUSTOMER_OVERVIEW = f"""
    SELECT user_id, c.nb_commandes, coalesce(n, 0) AS nb_achats, derniere_order_number,
           {rounded_ratio("somme_jours", "nb_intervalles", 1)} AS cadence_moy_jours,
           derniere_maj, churn
    FROM ({DIM_CUSTOMER}) AS c FULL JOIN ({FINAL_STATE}) USING (user_id)
    LEFT JOIN (SELECT user_id, count(*) AS n FROM ({FACTS}) GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT user_id, max(churn) AS churn FROM ({DATASET}) GROUP BY ALL) USING (user_id)
    WHERE user_id IS NOT NULL
"""
