"""Star schema queries and data quality checks on their inputs."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import audits, star
from lapsewise.plans.building import build_mart, build_sanity_report
from lapsewise.queries.inputs import QueryInputs
from lapsewise.sources.tables import read_raw_tables
from lapsewise.sources.warehouse import Warehouse


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, then read back its top ten products and fact table row count."""
    return build_sanity_report(
        build_mart(read_raw_tables(spark, data_dir), Warehouse.temporary(spark))
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its aisle and department names."""
    return QueryInputs(spark, data_dir).catalogue()


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count and mean days between orders."""
    return star.build_customer_dimension(QueryInputs(spark, data_dir).orders())


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct order weekday and hour with its time-of-day bucket."""
    return star.build_time_dimension(QueryInputs(spark, data_dir).orders())


def fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with their customer, time key, order number and days since prior order."""
    return QueryInputs(spark, data_dir).facts()


def mart_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the dimension tables."""
    inputs = QueryInputs(spark, data_dir)
    return audits.key_violations(
        {
            star.PRODUCT_DIMENSION: inputs.catalogue(),
            star.CUSTOMER_DIMENSION: star.build_customer_dimension(inputs.orders()),
            star.TIME_DIMENSION: star.build_time_dimension(inputs.orders()),
        }
    )


def mart_unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with unmatched join keys, which the mart drops or keeps with null names."""
    inputs = QueryInputs(spark, data_dir)
    return audits.unmatched_rows(
        {name: inputs.table(name) for name in audits.LINKED_TABLES}
    )


def order_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose features are distorted by missing or duplicate orders or invalid gaps."""
    return audits.sequence_faults(QueryInputs(spark, data_dir).orders())
