"""End-to-end tests for the warehouse CLI."""

from pathlib import Path

from lapsewise.cli import main
from lapsewise.queries import cadence_sql, churn_sql, inputs_sql, mart_sql
from lapsewise.schemas import RAW_TABLES
from lapsewise.sources.csv_files import write_csv
from lapsewise.sources.tables import read_raw_tables
from lapsewise.sources.warehouse import ML, REPORTS, SEGMENT_SUMMARY
from lapsewise.streaming.orders import LIVE_FEATURES
from lapsewise.streaming.scoring import RESPONSES
from tests.support import assert_matches_sql, collect_sorted_rows, fetch_sql_rows


def test_pipeline_from_csv_to_retention_actions(spark, shop, tmp_path, warehouse):
    csv_dir = str(tmp_path / "csv")
    topic = str(tmp_path / "topic")
    requests_path = f"{shop}/predict_requests.parquet"
    sources = read_raw_tables(spark, shop)
    for table in RAW_TABLES:
        write_csv(sources[table.name], csv_dir, table)

    def run_cli(*args):
        return main([*args, "--warehouse", warehouse.root])

    assert run_cli("rebuild", "--csv", csv_dir) == 0
    assert run_cli("refresh-segments") == 1
    for args in [
        ("export", "--topic", topic),
        ("consume", "--topic", topic),
        ("follow-orders", "features", "--topic", topic),
        ("refresh-segments",),
        ("explore",),
        ("train", "--trees", "5", "--max-depth", "2", "--sample", "300"),
        ("retrain", "--trees", "5", "--max-depth", "2"),
        ("promotions",),
        ("maintain",),
        ("score-customers",),
        ("explain-risks",),
        ("score-requests", "--requests", requests_path),
        ("follow-requests", "answers", "--requests", requests_path),
        ("check-drift", "--requests", requests_path),
    ]:
        assert run_cli(*args) == 0

    segments_sql = f"SELECT segment, nb_clients FROM ({cadence_sql.ORDERS_TO_SEGMENTS})"
    assert_matches_sql(
        warehouse.live(SEGMENT_SUMMARY).read().drop("calcule_le"), shop, segments_sql
    )
    histogram_df = warehouse.read(REPORTS, "cadence_histogram")
    assert_matches_sql(histogram_df, shop, churn_sql.CADENCE_HISTOGRAM)
    n_accepted = warehouse.read(ML, "request_answers").filter("accepted").count()
    assert warehouse.live(RESPONSES).read().count() == n_accepted > 0
    assert warehouse.read(ML, "customer_risk").count() > 0
    assert warehouse.live(LIVE_FEATURES).read().count() > 0
    assert Path(warehouse.path(REPORTS, "drift_report.json")).exists()


def test_deliveries_state_and_archive_can_be_queried_in_sql(
    spark, shop, tmp_path, warehouse
):
    statement = """
        SELECT (SELECT sum(nb_commandes) FROM dim_client) AS loaded_orders,
               (SELECT count(*) FROM stream.client_cadence) AS tracked_customers
    """
    for args in [
        ("load-deliveries", "--records", f"{shop}/incoming_csv.parquet"),
        ("add-deliveries", "--records", f"{shop}/incoming_csv.parquet"),
        ("adopt-state", "--state", f"{shop}/cadence_state.parquet"),
        ("merge-archive", "--topic", f"{shop}/order_messages.parquet"),
        ("sql", statement, "--output", str(tmp_path / "out")),
    ]:
        assert main([*args, "--warehouse", warehouse.root]) == 0
    n_customers = len(fetch_sql_rows(shop, inputs_sql.FINAL_STATE))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (2, n_customers)
    ]


def test_lists_and_runs_queries(spark, shop, tmp_path, capsys):
    main(["queries"])
    assert "dim_time" in capsys.readouterr().out
    main(["query", "dim_time", "--data", shop, "--output", str(tmp_path / "out")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), shop, mart_sql.DIM_TIME
    )
