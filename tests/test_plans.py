"""Physical plan checks for problems that would otherwise only show up at scale."""

import re

import pytest
from pyspark.sql.functions import col, shiftright

from lapsewise.operators import purchases
from lapsewise.operators.deliveries import parse_valid_rows
from lapsewise.operators.features import build_labelled_features
from lapsewise.operators.star import build_fact_table
from lapsewise.plans.building import load_deliveries
from lapsewise.queries import cadence, churn, mart, monitoring, predictions, sales
from lapsewise.runtime.scratch import create_scratch_dir, get_checkpoint_dir
from lapsewise.schemas import AISLES, ORDERS, PRIOR_LINES
from lapsewise.sources.csv_files import read_csv
from lapsewise.sources.tables import read_table
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def plan(spark, shop, capsys):
    def explain_query(query):
        query(spark, shop).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        mart.fact_order_lines,
        mart.mart_unmatched_rows,
        sales.department_aisle_totals,
        sales.customer_basket_profile,
        cadence.segment_history_daily,
        churn.churn_by_first_basket,
        churn.churn_rule_sensitivity,
        predictions.threshold_sweep,
        monitoring.request_validation,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_broadcast(plan, query):
    assert not re.search("Python|Pandas|Cartesian|Broadcast", plan(query))


@pytest.fixture
def crowded(spark):
    """Return orders and lines with one-third duplicates, in a session with low skew thresholds."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(name, value)
    ids = session.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )

    def make_table(layout):
        return ids.select(
            *[ids["id"].cast(dtype).alias(n) for n, dtype in layout.columns.items()]
        )

    return make_table(ORDERS).withColumn(
        "user_id", shiftright("user_id", 3)
    ), make_table(PRIOR_LINES)


def test_aqe_splits_skewed_joins(crowded, capsys, monkeypatch):
    monkeypatch.setattr(purchases, "materialize", lambda df: df)
    orders, lines = crowded
    unskewed_orders = orders.where("order_id > 0")
    ids = orders.sparkSession.range(60_000)
    name_exprs = [
        f"string(id % 7) AS {name}" for name in ("nom_produit", "rayon", "departement")
    ]
    catalogue = ids.selectExpr("id AS product_id", *name_exprs)
    segments = ids.selectExpr("id AS user_id", "string(id % 3) AS segment")
    unskewed_lines = ids.selectExpr(
        "id AS order_id", "id AS product_id", "1 AS reordered"
    )
    records = lines.selectExpr(
        "order_id AS record_id",
        "order_id AS delivery_id",
        "'aisles.csv' AS file_name",
        "2 AS line_no",
        "if(order_id % 2 = 0, '1,tea', 'bad') AS csv_text",
    )
    for joined in (
        build_labelled_features(orders),
        build_fact_table(lines, unskewed_orders),
        purchases.get_top_products_per_segment(
            unskewed_lines, orders, catalogue, segments
        ),
        purchases.rollup_department_aisle_totals(
            lines.withColumn("user_id", col("order_id")), catalogue
        ),
        purchases.build_basket_profiles(
            lines, ids.selectExpr("id AS order_id", "id AS user_id")
        ),
        parse_valid_rows(records, AISLES),
    ):
        joined.collect()
        joined.explain()
        assert "skew=true" in capsys.readouterr().out


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_churn_dataset_shuffles_full_rows_only_above_duplicate_threshold(
    spark, shop, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_text = get_final_plan(
        build_labelled_features(read_table(session, shop, "raw_orders")), capsys
    )
    assert plan_text.count("FileScan") == 2 and plan_text.count("- Exchange") == 5
    _, shuffle_input_plan = plan_text.split("REPARTITION_BY_COL")
    assert re.search(r"Filter .*n_last#\w+ > 10000", shuffle_input_plan)


def test_plain_csv_lines_are_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "aisles.csv").write_text('id,name\n1,tea\n2,"a, b"\n')
    plan_text = get_final_plan(read_csv(spark, str(tmp_path), AISLES), capsys)
    assert plan_text.count("FileScan") == 1 and "- Exchange" not in plan_text


def test_delivered_records_are_read_once(spark, shop, warehouse):
    records = read_table(spark, shop, "incoming_csv")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    load_deliveries(records.mapInArrow(count_rows, records.schema), warehouse)
    assert rows_read.value == records.count()


def test_filtering_on_validation_result_does_not_reparse_json(plan):
    baseline_parse_count = plan(cadence.event_validation).count("from_json")
    assert (
        0 < plan(cadence.segment_transitions).count("from_json") == baseline_parse_count
    )


def test_last_orders_are_found_without_a_window(plan):
    plan_text = plan(churn.last_order_labels)
    assert "Window" not in plan_text and "partial_max" in plan_text
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(order_number)]" in plan_text


def test_rank_limit_is_applied_before_shuffle(plan):
    assert re.search(
        r"row_number\(\), 50, Partial", plan(predictions.retention_shortlist)
    )


def test_basket_profiles_scan_each_table_once(plan):
    assert plan(sales.customer_basket_profile).count("ReadSchema") == 3


def test_product_sales_prune_orders_scan_to_order_id(plan):
    assert "ReadSchema: struct<order_id:bigint>" in plan(sales.product_reorder_stats)


def test_materialized_results_survive_executor_loss(spark, shop):
    deciles = predictions.risk_decile_lift(spark, shop)
    expected = deciles.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows_equal(deciles, expected)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first != second and first.startswith(get_checkpoint_dir(spark))
