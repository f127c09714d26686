"""Input tables and derived DataFrames shared across queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators.evaluation import filter_valid_predictions
from lapsewise.operators.events import validate_messages, select_valid_events
from lapsewise.operators.features import build_labelled_features
from lapsewise.operators.requests import validate_requests, filter_valid_requests
from lapsewise.operators.star import (
    build_fact_table,
    union_order_lines,
    build_product_dimension,
)
from lapsewise.runtime.scratch import materialize
from lapsewise.sources.tables import read_table, stream_table


@dataclass(frozen=True)
class QueryInputs:
    """Query inputs read from a data directory. All methods are lazy except ``stored_dataset``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(self.spark, self.data_dir, name)

    def orders(self) -> DataFrame:
        """Read the order history."""
        return self.table("raw_orders")

    def lines(self) -> DataFrame:
        """Return the union of the prior and train order lines."""
        return union_order_lines(
            self.table("order_products_prior"), self.table("order_products_train")
        )

    def catalogue(self) -> DataFrame:
        """Build the product dimension."""
        return build_product_dimension(
            *map(self.table, ("products", "aisles", "departments"))
        )

    def facts(self) -> DataFrame:
        """Build the order line fact table."""
        return build_fact_table(self.lines(), self.orders())

    def state(self) -> DataFrame:
        """Read the initial customer state, before any messages are applied."""
        return self.table("cadence_state")

    def checked_messages(self) -> DataFrame:
        """Return every order message with its validation result."""
        return validate_messages(self.table("order_messages"))

    def events(self) -> DataFrame:
        """Return the valid order events."""
        return select_valid_events(self.checked_messages())

    def checked_requests(self) -> DataFrame:
        """Return every scoring request with its validation result."""
        return validate_requests(self.table("predict_requests"))

    def requests(self) -> DataFrame:
        """Return the valid scoring requests."""
        return filter_valid_requests(self.checked_requests())

    def outcomes(self) -> DataFrame:
        """Return the valid past predictions that have a known outcome."""
        return filter_valid_predictions(self.table("past_predictions"))

    def dataset(self) -> DataFrame:
        """Build the labelled churn dataset."""
        return build_labelled_features(self.orders())

    def stored_dataset(self) -> DataFrame:
        """Materialize the churn dataset for operators that read it several times."""
        return materialize(self.dataset())
