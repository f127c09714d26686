"""Sales and reorder queries."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import purchases, subscriptions
from lapsewise.operators.segments import get_customer_segments
from lapsewise.queries.inputs import QueryInputs


def product_reorder_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count and reorder rate of each product sold, by name and aisle."""
    inputs = QueryInputs(spark, data_dir)
    return purchases.aggregate_product_sales(inputs.facts(), inputs.catalogue())


def product_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of buyers and repeat buyers per product."""
    return purchases.estimate_distinct_buyers(QueryInputs(spark, data_dir).facts())


def department_aisle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases, orders, customers and reorder rate by aisle, department and overall."""
    inputs = QueryInputs(spark, data_dir)
    return purchases.rollup_department_aisle_totals(
        inputs.facts(), inputs.catalogue(), inputs.lines().count()
    )


def top_products_per_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per aisle, with their share of its purchases."""
    inputs = QueryInputs(spark, data_dir)
    return purchases.get_top_products_per_aisle(inputs.facts(), inputs.catalogue())


def top_products_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per customer cadence segment."""
    inputs = QueryInputs(spark, data_dir)
    return purchases.get_top_products_per_segment(
        inputs.lines(),
        inputs.orders(),
        inputs.catalogue(),
        get_customer_segments(inputs.state()),
    )


def purchases_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, basket size and reorder rate by weekday and time of day."""
    inputs = QueryInputs(spark, data_dir)
    return purchases.aggregate_baskets_by_time_of_day(inputs.lines(), inputs.orders())


def reorder_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket size and reorder rate by days since the previous order."""
    inputs = QueryInputs(spark, data_dir)
    return purchases.aggregate_baskets_by_gap(inputs.lines(), inputs.orders())


def customer_basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's volume, variety, reorder rate and top product, to tailor offers."""
    inputs = QueryInputs(spark, data_dir)
    return purchases.build_basket_profiles(inputs.lines(), inputs.orders())


def product_repurchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days between repeat purchases of each product, to set its delivery interval."""
    inputs = QueryInputs(spark, data_dir)
    return subscriptions.compute_repurchase_cadences(inputs.lines(), inputs.orders())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-purchased products per product, to build subscription bundles."""
    return subscriptions.find_co_purchased_products(
        QueryInputs(spark, data_dir).lines()
    )
