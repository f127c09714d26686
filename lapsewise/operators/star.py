"""Star schema: product, customer and time dimensions, and a fact table at order line grain.

No data cleaning happens here. Duplicates and nulls pass through, and ``audits`` reports them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from lapsewise.functions.arithmetic import rounded_mean
from lapsewise.functions.rules import time_of_day, time_slot
from lapsewise.schemas import (
    AISLES,
    DEPARTMENTS,
    GAP,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    TRAIN_LINES,
)

PRODUCT_DIMENSION = "dim_produit"
CUSTOMER_DIMENSION = "dim_client"
TIME_DIMENSION = "dim_temps"
FACT_TABLE = "fait_commande_produit"

PRIMARY_KEYS = {
    PRODUCT_DIMENSION: "product_id",
    CUSTOMER_DIMENSION: "user_id",
    TIME_DIMENSION: "id_temps",
}


def build_product_dimension(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Enrich each product with its aisle and department names, which are null if unmatched."""
    return (
        products.join(aisles, "aisle_id", "left")
        .join(departments, "department_id", "left")
        .select(
            "product_id",
            col("product_name").alias("nom_produit"),
            col("aisle").alias("rayon"),
            col("department").alias("departement"),
        )
    )


def build_customer_dimension(orders: DataFrame) -> DataFrame:
    """Compute each customer's order count and mean days between orders."""
    return orders.groupBy("user_id").agg(
        count("*").alias("nb_commandes"),
        rounded_mean(col(GAP), 1).alias("cadence_moy_jours"),
    )


def build_time_dimension(orders: DataFrame) -> DataFrame:
    """Return each distinct weekday and hour in which an order was placed, with its time of day."""
    weekday = col("order_dow")
    hour = col("order_hour_of_day")
    slots = orders.select(weekday, hour).distinct()
    return slots.select(
        time_slot(weekday, hour).alias("id_temps"),
        weekday.alias("jour_semaine"),
        hour.alias("heure"),
        time_of_day(hour).alias("moment_journee"),
    )


def union_order_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Union the prior and train order lines without deduplicating."""
    return prior.unionByName(train)


def build_fact_table(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich each line with its order's customer, time slot, number and gap; drop orphan lines.

    This is a plain join of two scans, so adaptive query execution handles skew from large orders.
    """
    return lines.join(orders, "order_id").select(
        "order_id",
        "user_id",
        "product_id",
        time_slot(col("order_dow"), col("order_hour_of_day")).alias("id_temps"),
        "order_number",
        GAP,
        "add_to_cart_order",
        "reordered",
    )


def build_star_schema(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the four mart tables, keyed by name, from the six raw tables."""
    orders = raw_tables[ORDERS.name]
    catalogue = [raw_tables[table.name] for table in (PRODUCTS, AISLES, DEPARTMENTS)]
    return {
        PRODUCT_DIMENSION: build_product_dimension(*catalogue),
        CUSTOMER_DIMENSION: build_customer_dimension(orders),
        TIME_DIMENSION: build_time_dimension(orders),
        FACT_TABLE: build_fact_table(
            union_order_lines(
                raw_tables[PRIOR_LINES.name], raw_tables[TRAIN_LINES.name]
            ),
            orders,
        ),
    }
