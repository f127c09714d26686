"""Weekly feature drift monitoring, updated as scoring requests arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.periods import utc_week
from lapsewise.operators.drift import Baseline
from lapsewise.operators.requests import validate_requests, filter_valid_requests
from lapsewise.runtime.files import Files
from lapsewise.schemas import FEATURES
from lapsewise.sources.live_table import BatchMark, TableSpec
from lapsewise.sources.warehouse import CHURN_DATASET, ML, Warehouse
from lapsewise.streaming.runner import start_job

WEEKLY_DRIFT = TableSpec(
    "weekly_drift",
    "week_start date, feature string, n_requests bigint, psi double, etat string",
)


def start_drift_monitor(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Measure weekly feature drift in the requests against the warehouse's churn dataset.

    The state holds fifty bin counts per week. These are only valid for the original bin edges,
    so the baseline is computed on the first run and persisted with the checkpoint.
    """
    checkpoint = warehouse.checkpoint(WEEKLY_DRIFT.name)
    baseline = _get_or_create_baseline(warehouse, f"{checkpoint}/baseline.json")
    group_cols = ["week_start"]

    def write_drift(bin_counts: DataFrame, _: BatchMark) -> None:
        drift = baseline.index(bin_counts.repartition("feature"), group_cols)
        warehouse.live(WEEKLY_DRIFT).replace(
            drift.withColumnRenamed("n_values", "n_requests")
        )

    valid_requests = filter_valid_requests(validate_requests(requests)).withColumn(
        *group_cols, utc_week("received_at")
    )
    return start_job(
        baseline.binning.count(valid_requests, group_cols),
        checkpoint,
        write_drift,
        "complete",
        every,
    )


def _get_or_create_baseline(warehouse: Warehouse, path: str) -> Baseline:
    fs = Files(warehouse.spark)
    if not fs.exists(path):
        baseline = Baseline.of(warehouse.read(ML, CHURN_DATASET), FEATURES)
        fs.publish_json(path, baseline.to_document())
    return Baseline.from_document(fs.read_json(path))
