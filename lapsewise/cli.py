"""Command-line interface with one subcommand per job, for manual and scheduled runs."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lapsewise.models.forest import DEFAULT_FOREST, ForestSettings
from lapsewise.operators.events import validate_messages, select_valid_events
from lapsewise.operators.promotion import TOLERANCE
from lapsewise.operators.requests import validate_requests, filter_valid_requests
from lapsewise.operators.sampling import capped_samples
from lapsewise.plans import building, cadence, exporting, reporting, scoring, training
from lapsewise.plans.naming import open_warehouse
from lapsewise.queries.catalog import discover_queries
from lapsewise.runtime.session import build_session
from lapsewise.schemas import ORDERS, RAW_TABLES, REQUEST_SCHEMA
from lapsewise.sources.reports import read_decisions
from lapsewise.sources.topics import open_topic, stream_folder
from lapsewise.sources.warehouse import (
    CHURN_DATASET,
    CUSTOMER_STATE,
    DEAD_LETTERS,
    ML,
    RAW,
    REPORTS,
    SEGMENT_SUMMARY,
    Warehouse,
)
from lapsewise.streaming import consumer, lapses, orders
from lapsewise.streaming.drift import WEEKLY_DRIFT, start_drift_monitor
from lapsewise.streaming.runner import await_job
from lapsewise.streaming.scoring import (
    RESPONSES,
    LIVE_RISK,
    REJECTED_REQUESTS,
    start_customer_risk,
    start_request_scoring,
)

log = logging.getLogger(__name__)

_ORDER_JOBS = {
    "traffic": orders.start_hourly_traffic,
    "unique-orders": orders.start_unique_orders,
    "features": orders.start_features,
    "lapses": lapses.start_lapse_alerts,
    "risk": start_customer_risk,
}
_REQUEST_JOBS = {"answers": start_request_scoring, "drift": start_drift_monitor}
_STREAM_TABLES = (
    CUSTOMER_STATE,
    DEAD_LETTERS,
    SEGMENT_SUMMARY,
    cadence.STATE_CHANGES,
    cadence.MERGED_MESSAGES,
    consumer.BATCH_COUNTS,
    orders.HOURLY_TRAFFIC,
    orders.UNIQUE_ORDERS,
    orders.LIVE_FEATURES,
    lapses.ACTIVITY,
    lapses.ALERTS,
    LIVE_RISK,
    RESPONSES,
    REJECTED_REQUESTS,
    WEEKLY_DRIFT,
)

_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--csv": {"required": True, "help": "folder that holds the six CSV files"},
    "--records": {"required": True, "help": "Parquet table of delivered CSV records"},
    "--state": {
        "required": True,
        "help": "Parquet table of customer state kept elsewhere",
    },
    "--topic": {"required": True, "help": "a folder, or kafka://SERVERS/NAME"},
    "--requests": {"required": True, "help": "Parquet folder of scoring requests"},
    "--every": {"help": 'keep running, with a batch every e.g. "1 minute"'},
    "--live-segments": {
        "action": "store_true",
        "help": "also keep the segment summary current",
    },
    "--trees": {"type": int, "default": DEFAULT_FOREST.trees},
    "--max-depth": {"type": int, "default": DEFAULT_FOREST.max_depth},
    "--sample": {
        "type": int,
        "help": "train on a random sample of this size, for a quick trial",
    },
    "--tolerance": {
        "type": float,
        "default": TOLERANCE,
        "help": "AUC that a challenger may lose",
    },
    "--data": {"required": True, "help": "folder of input tables, each NAME.parquet"},
    "--output": {
        "help": "new folder for the result as Parquet; without it, show the first rows"
    },
    "statement": {"help": "a query in Spark SQL"},
    "order_job": {"choices": _ORDER_JOBS},
    "request_job": {"choices": _REQUEST_JOBS},
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
}
_TRAINING_OPTIONS = ("--warehouse", "--trees", "--max-depth", "--sample")

_COMMAND_OPTIONS: dict[Callable[[Namespace], None], tuple[str, ...]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit status 1 if a quality gate fails."""
    parser = ArgumentParser(
        prog="lapsewise", description="Customer-retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMAND_OPTIONS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapsewise").setLevel(logging.INFO)
    try:
        args.run(args)
    except cadence.QualityGateError as exc:
        log.error("quality gate failed: %s", exc)
        return 1
    return 0


def _register_command(*options: str):
    def register(handler: Callable[[Namespace], None]):
        _COMMAND_OPTIONS[handler] = options
        return handler

    return register


@_register_command("--csv", "--warehouse")
def rebuild(args: Namespace) -> None:
    """Rebuild the raw, mart and ml layers from CSV files, keeping the stream layer."""
    building.rebuild(args.csv, _open_warehouse(args)).show(truncate=False)


@_register_command("--records", "--warehouse")
def load_deliveries(args: Namespace) -> None:
    """Rebuild the warehouse from valid delivered files and show the rejected files."""
    warehouse = _open_warehouse(args)
    files_df = building.load_deliveries(
        warehouse.spark.read.parquet(args.records), warehouse
    )
    files_df.dropna(subset="first_bad_line").show(truncate=False)
    raw_tables = {table.name: warehouse.read(RAW, table.name) for table in RAW_TABLES}
    building.derive_layers(raw_tables, warehouse).show(truncate=False)


@_register_command("--records", "--warehouse")
def add_deliveries(args: Namespace) -> None:
    """Incrementally load new, valid delivered files and show the rejected files."""
    warehouse = _open_warehouse(args)
    files_df = building.add_deliveries(
        warehouse.spark.read.parquet(args.records), warehouse
    )
    files_df.dropna(subset="first_bad_line").show(truncate=False)


@_register_command("statement", "--warehouse", "--output")
def sql(args: Namespace) -> None:
    """Run a SQL query over tables such as mart.dim_client or stream.client_cadence."""
    warehouse = open_warehouse(build_session(), args.warehouse, short_names=True)
    _write_or_show(warehouse.spark.sql(args.statement), args)


@_register_command("--warehouse", "--topic")
def export(args: Namespace) -> None:
    """Publish the warehouse's orders to a topic."""
    exporting.export_orders(
        _open_warehouse(args).read(RAW, ORDERS.name), open_topic(args.topic)
    )


@_register_command("--state", "--warehouse")
def adopt_state(args: Namespace) -> None:
    """Bootstrap the customer state from an external table, unless it is already populated."""
    warehouse = _open_warehouse(args)
    cadence.adopt_state(warehouse.spark.read.parquet(args.state), warehouse)


@_register_command("--topic", "--warehouse", "--every", "--live-segments")
def consume(args: Namespace) -> None:
    """Validate order messages, quarantine invalid ones and update the customer state."""
    warehouse = _open_warehouse(args)
    update = (
        consumer.update_state_and_summary
        if args.live_segments
        else consumer.update_state
    )
    batch_handlers = (consumer.quarantine, update, consumer.keep_totals)
    messages_df = open_topic(args.topic).stream(warehouse.spark)
    await_job(
        consumer.start_consumer(messages_df, warehouse, args.every, batch_handlers)
    )


@_register_command("--topic", "--warehouse")
def merge_archive(args: Namespace) -> None:
    """Backfill the customer state from archived messages that have not been merged yet."""
    warehouse = _open_warehouse(args)
    messages_df = open_topic(args.topic).read(warehouse.spark)
    cadence.merge_archive(
        select_valid_events(validate_messages(messages_df)), warehouse
    )


@_register_command("order_job", "--topic", "--warehouse", "--every")
def follow_orders(args: Namespace) -> None:
    """Run a streaming job that updates a derived table from the order topic."""
    warehouse = _open_warehouse(args)
    messages_df = open_topic(args.topic).stream(warehouse.spark)
    await_job(_ORDER_JOBS[args.order_job](messages_df, warehouse, args.every))


@_register_command("request_job", "--requests", "--warehouse", "--every")
def follow_requests(args: Namespace) -> None:
    """Run a streaming job that scores incoming requests or monitors them for drift."""
    warehouse = _open_warehouse(args)
    requests_df = stream_folder(warehouse.spark, args.requests, REQUEST_SCHEMA)
    await_job(_REQUEST_JOBS[args.request_job](requests_df, warehouse, args.every))


@_register_command("--warehouse")
def refresh_segments(args: Namespace) -> None:
    """Validate the customer state, then overwrite the segment summary."""
    warehouse = _open_warehouse(args)
    state_df, rejected_df = (
        warehouse.live(spec).read() for spec in (CUSTOMER_STATE, DEAD_LETTERS)
    )
    cadence.refresh_segments(state_df, rejected_df, warehouse)
    warehouse.live(SEGMENT_SUMMARY).read().show(truncate=False)


@_register_command("--warehouse")
def maintain(args: Namespace) -> None:
    """Compact the stream tables and list obsolete directories. Run only with no active writers."""
    for table in map(_open_warehouse(args).live, _STREAM_TABLES):
        if table.exists():
            table.compact()
            for obsolete_dir in table.retired_folders():
                print(obsolete_dir)


@_register_command("--warehouse")
def explore(args: Namespace) -> None:
    """Profile the churn dataset and show summary statistics."""
    warehouse = _open_warehouse(args)
    reporting.explore(warehouse.read(ML, CHURN_DATASET), warehouse).statistics.show(
        truncate=False
    )


@_register_command(*_TRAINING_OPTIONS)
def train(args: Namespace) -> None:
    """Train, evaluate and deploy the churn model."""
    warehouse = _open_warehouse(args)
    training.train_and_compare(
        _load_training_data(args, warehouse), warehouse, _build_forest_settings(args)
    )
    for report in (training.CLASSIFICATION_REPORT, training.CONFUSION_MATRIX):
        warehouse.read(REPORTS, report).show(truncate=False)


@_register_command(*_TRAINING_OPTIONS, "--tolerance")
def retrain(args: Namespace) -> None:
    """Train a challenger and promote it if its AUC reaches the champion's minus the tolerance."""
    warehouse = _open_warehouse(args)
    training_df = _load_training_data(args, warehouse)
    champion_metrics = warehouse.models().champion_metrics()
    training.retrain(
        training_df,
        champion_metrics,
        warehouse,
        _build_forest_settings(args),
        args.tolerance,
    ).show(truncate=False)


@_register_command("--warehouse", "--output")
def promotions(args: Namespace) -> None:
    """Show the model promotion log in chronological order."""
    warehouse = _open_warehouse(args)
    history_df = read_decisions(warehouse.spark, warehouse.path(REPORTS))
    _write_or_show(history_df.orderBy("model_id", "entry_no"), args)


@_register_command("--warehouse")
def score_customers(args: Namespace) -> None:
    """Compute a churn probability and recommended action for every customer."""
    warehouse = _open_warehouse(args)
    scoring.score_customers(warehouse.read(RAW, ORDERS.name), warehouse)


@_register_command("--warehouse")
def explain_risks(args: Namespace) -> None:
    """Report the features that drive each at-risk customer's churn score."""
    warehouse = _open_warehouse(args)
    scoring.explain_risks(warehouse.read(RAW, ORDERS.name), warehouse)


@_register_command("--requests", "--warehouse")
def score_requests(args: Namespace) -> None:
    """Score a table of requests and store the responses."""
    warehouse = _open_warehouse(args)
    scoring.score_and_store_requests(
        warehouse.spark.read.parquet(args.requests), warehouse
    )


@_register_command("--requests", "--warehouse")
def check_drift(args: Namespace) -> None:
    """Compare scoring requests with the churn dataset and write the drift report."""
    warehouse = _open_warehouse(args)
    current_df = filter_valid_requests(
        validate_requests(warehouse.spark.read.parquet(args.requests))
    )
    drift_df = reporting.report_drift(
        warehouse.read(ML, CHURN_DATASET), current_df, warehouse
    )
    drift_df.show(truncate=False)


@_register_command()
def queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:29}{query_fn.__doc__}")


@_register_command("name", "--data", "--output")
def query(args: Namespace) -> None:
    """Run a built-in query over a directory of input tables."""
    _write_or_show(discover_queries()[args.name](build_session(), args.data), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _build_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(trees=args.trees, max_depth=args.max_depth)


def _load_training_data(args: Namespace, warehouse: Warehouse) -> DataFrame:
    churn_df = warehouse.read(ML, CHURN_DATASET)
    return (
        capped_samples(churn_df, [args.sample]).drop("cap") if args.sample else churn_df
    )
