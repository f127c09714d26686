"""Column names and table schemas shared across the library."""

from collections.abc import Mapping
from dataclasses import dataclass

GAP = "days_since_prior_order"
GAP_TYPE = "decimal(18,6)"

# Feature columns, in the order the model expects, and the label column.
FEATURES = ("nb_commandes", "cadence_moy", "cadence_std", "cadence_max", "cadence_min")
LABEL = "churn"

FEATURE_SCHEMA = (
    "nb_commandes bigint, cadence_moy double, cadence_std double, "
    "cadence_max double, cadence_min double"
)
RESPONSE_SCHEMA = (
    "probabilite_churn double, a_risque boolean, action_recommandee string"
)
MESSAGE_SCHEMA = (
    "message_id bigint, received_at timestamp, message_key string, payload binary"
)
REQUEST_SCHEMA = "request_id bigint, received_at timestamp, request_body string"


@dataclass(frozen=True)
class RawTable:
    """A raw-layer table and its source CSV file, with columns in file order."""

    name: str
    file_name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


_LINE_COLUMNS = {
    "order_id": "bigint",
    "product_id": "bigint",
    "add_to_cart_order": "int",
    "reordered": "int",
}

AISLES = RawTable("aisles", "aisles.csv", {"aisle_id": "bigint", "aisle": "string"})
DEPARTMENTS = RawTable(
    "departments",
    "departments.csv",
    {"department_id": "bigint", "department": "string"},
)
PRODUCTS = RawTable(
    "products",
    "products.csv",
    {
        "product_id": "bigint",
        "product_name": "string",
        "aisle_id": "bigint",
        "department_id": "bigint",
    },
)
ORDERS = RawTable(
    "orders",
    "orders.csv",
    {
        "order_id": "bigint",
        "user_id": "bigint",
        "eval_set": "string",
        "order_number": "int",
        "order_dow": "int",
        "order_hour_of_day": "int",
        GAP: GAP_TYPE,
    },
)
PRIOR_LINES = RawTable(
    "order_products_prior", "order_products__prior.csv", _LINE_COLUMNS
)
TRAIN_LINES = RawTable(
    "order_products_train", "order_products__train.csv", _LINE_COLUMNS
)

RAW_TABLES = (AISLES, DEPARTMENTS, PRODUCTS, ORDERS, PRIOR_LINES, TRAIN_LINES)
