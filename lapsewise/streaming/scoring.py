"""Streaming model scoring. Each job loads the champion model once, at startup."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from lapsewise.operators.events import validate_messages, select_valid_events
from lapsewise.operators.features import build_current_features
from lapsewise.operators.requests import validate_requests, filter_valid_requests
from lapsewise.schemas import RESPONSE_SCHEMA, FEATURE_SCHEMA, REQUEST_SCHEMA
from lapsewise.sources.live_table import BatchMark, TableSpec
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming.orders import start_upserts
from lapsewise.streaming.runner import cached, start_job

RESPONSES = TableSpec(
    "request_answers", f"request_id bigint, received_at timestamp, {RESPONSE_SCHEMA}"
)
REJECTED_REQUESTS = TableSpec("refused_requests", f"{REQUEST_SCHEMA}, problem string")
LIVE_RISK = TableSpec(
    "customer_risk",
    f"user_id bigint, {FEATURE_SCHEMA}, {RESPONSE_SCHEMA}",
    keys=("user_id",),
)


def start_request_scoring(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Score each valid request once, and quarantine invalid ones with their validation error."""
    model = warehouse.models().load()

    def score_batch(batch: DataFrame, token: BatchMark) -> None:
        with cached(batch):
            warehouse.live(RESPONSES).write(
                model.advise(filter_valid_requests(batch)), token
            )
            warehouse.live(REJECTED_REQUESTS).write(
                batch.dropna(subset="problem"), token
            )

    rejected_body = when(col("problem").isNotNull(), col("request_body"))
    validated_requests = validate_requests(requests).withColumn(
        "request_body", rejected_body
    )
    return start_job(
        validated_requests,
        warehouse.checkpoint(RESPONSES.name),
        score_batch,
        "append",
        every,
    )


def start_customer_risk(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Rescore a customer whenever one of their orders arrives."""
    features = build_current_features(select_valid_events(validate_messages(messages)))
    return start_upserts(
        warehouse.models().load().advise(features), LIVE_RISK, warehouse, every
    )
