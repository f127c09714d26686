"""Test queries on small synthetic datasets against manually calculated results."""

import json
import math
from datetime import date

import pytest

from lapsewise.queries.catalog import discover_queries
from lapsewise.runtime.literals import literal_table
from lapsewise.schemas import FEATURES
from lapsewise.sources.tables import INPUT_SCHEMAS
from tests.support import (
    assert_rows_equal,
    day,
    make_event_payload,
    exact,
    make_order_rows,
)

# Products 1 and 4 share a name, product 3 is duplicated, and product 5 has an unknown aisle ID.
CATALOGUE = {
    "aisles": [(1, "tea"), (2, "fruit")],
    "departments": [(1, "food")],
    "products": [
        (1, "green", 1, 1),
        (2, "black", 1, 1),
        *[(3, "apple", 2, 1)] * 2,
        (4, "green", 1, 1),
        (5, None, 9, None),
    ],
}

# Order 21 is duplicated, 30 has a null customer ID, 40 has no lines, and 99 has only an orphan line.
SALES_INPUTS = CATALOGUE | {
    "raw_orders": [
        (10, 1, "prior", 1, 0, 8, None),
        (11, 1, "prior", 2, 0, 12, exact(7.5)),
        (12, 1, "train", 3, 1, 23, exact(30)),
        (20, 2, "prior", 1, 0, 11, None),
        *[(21, 2, "train", 3, None, 18, exact(400))] * 2,
        (30, None, "prior", 1, 1, 4, exact(-1)),
        (40, 3, "test", 0, 0, 104, None),
    ],
    "order_products_prior": [
        *[(10, 1, 1, 0), (10, 3, 2, 0), (11, 1, 1, 1), (11, 2, 2, 0)],
        *[(20, 4, 1, 0), (20, None, 2, None), (30, 5, 1, None), (99, 1, 1, 1)],
    ],
    "order_products_train": [(12, 1, 1, 1), (12, 77, 2, 0), (21, 4, 1, 1)],
    "cadence_state": [(1, 3, 3, exact(20), 2, None), (2, 2, 2, exact(25.5), 1, None)],
}
SALES_RESULTS = {
    "dim_product": [
        *[
            (1, "green", "tea", "food"),
            (2, "black", "tea", "food"),
            (4, "green", "tea", "food"),
        ],
        *[(3, "apple", "fruit", "food")] * 2,
        (5, None, None, None),
    ],
    "fact_order_lines": [
        *[(10, 1, 1, 8, 1, None, 1, 0), (10, 1, 3, 8, 1, None, 2, 0)],
        *[(11, 1, 1, 12, 2, exact(7.5), 1, 1), (11, 1, 2, 12, 2, exact(7.5), 2, 0)],
        *[(12, 1, 1, 123, 3, 30, 1, 1), (12, 1, 77, 123, 3, 30, 2, 0)],
        *[(20, 2, 4, 11, 1, None, 1, 0), (20, 2, None, 11, 1, None, 2, None)],
        *[(21, 2, 4, None, 3, 400, 1, 1)] * 2,
        (30, None, 5, 104, 1, -1, 1, None),
    ],
    "star_schema_build": [
        (1, "green", "tea", 6, 66.7, 11),
        (2, "apple", "fruit", 2, 0, 11),
        (3, "black", "tea", 1, 0, 11),
        (4, None, None, 1, None, 11),
    ],
    "mart_key_check": [
        ("dim_produit", 3, "repeated_key", 2),
        ("dim_client", None, "null_key", 1),
        ("dim_temps", None, "null_key", 1),
        ("dim_temps", 104, "repeated_key", 2),
    ],
    "mart_unmatched_rows": [
        ("order_products_prior", "raw_orders", 8, 0, 1, 1),
        ("order_products_prior", "products", 8, 1, 0, 0),
        ("order_products_train", "raw_orders", 3, 0, 0, 0),
        ("order_products_train", "products", 3, 0, 1, 1),
        ("products", "aisles", 6, 0, 1, 1),
        ("products", "departments", 6, 1, 0, 0),
        ("raw_orders", "lines", 8, 0, 1, 1),
    ],
    "order_sequence_audit": [(2, 3, 0, 1, 1, 0, 2), (3, 1, 1, 0, 0, 0, 0)],
    "product_reorder_stats": [
        ("green", "tea", 6, 66.7),
        ("apple", "fruit", 2, 0),
        ("black", "tea", 1, 0),
        (None, None, 1, None),
    ],
    "department_aisle_totals": [
        ("aisle", "food", "tea", 7, 5, 2, 57.1),
        ("aisle", "food", "fruit", 2, 1, 1, 0),
        ("aisle", None, None, 1, 1, 0, None),
        ("department", "food", None, 9, 5, 2, 44.4),
        ("department", None, None, 1, 1, 0, None),
        ("total", None, None, 10, 6, 2, 44.4),
    ],
    "top_products_per_aisle": [
        ("tea", 1, "green", 6, 6 / 7, 66.7),
        ("tea", 2, "black", 1, 1 / 7, 0),
        ("fruit", 1, "apple", 2, 1, 0),
        (None, 1, None, 1, 1, None),
    ],
    "top_products_per_segment": [
        ("frequent", 1, "green", "tea", 3, 3 / 6),
        ("frequent", 2, "apple", "fruit", 2, 2 / 6),
        ("frequent", 3, "black", "tea", 1, 1 / 6),
        ("a risque", 1, "green", "tea", 3, 1),
    ],
    "purchases_by_time_of_day": [
        (0, "Matin", 4, 2, 2, 0),
        (0, "Après-midi", 2, 1, 2, 50),
        (1, "Nuit", 3, 2, 1.5, 50),
        (None, "Soir", 2, 1, 2, 100),
    ],
    "reorder_by_gap": [(None, 5, 3, 5 / 3, 0), (7, 2, 1, 2, 50), (30, 4, 2, 2, 75)],
    "customer_basket_profile": [(1, 3, 6, 4, 33.3, 1, 3), (2, 2, 4, 1, 66.7, 4, 3)],
    "product_repurchase_cadence": [
        (1, 2, 1, 2, 18.75, 18.75),
        (4, 1, 1, 0, None, None),
    ],
    "products_bought_together": [
        *[
            (1, rank, other, 1, 1 / 4, 7 / 4)
            for rank, other in enumerate((2, 3, 77), start=1)
        ],
        *[(other, 1, 1, 1, 1, 7 / 4) for other in (2, 3, 77)],
    ],
}

# The state has a null max order number for customer 2 and no rows for customers 4 and 5.
# Customer 1's third order arrives a day after the fourth, which is then redelivered on day 5.
TOPIC_INPUTS = {
    "cadence_state": [
        (1, 2, 2, exact(10), 1, None),
        (2, 3, None, exact(52), 2, None),
        (3, 1, 1, exact(0), 0, None),
    ],
    "order_messages": [
        (0, day(0), None, make_event_payload(1, 4, 20)),
        (1, day(0), None, b"{"),
        (2, day(1), None, make_event_payload(1, 3, 0)),
        (3, day(1), None, make_event_payload(4, 1)),
        (4, day(1), None, make_event_payload("4", 1)),
        (5, day(1), None, make_event_payload(3, 2, 26)),
        (6, day(5), None, make_event_payload(1, 4, 20)),
        (7, day(5), None, make_event_payload(4, 2, 4)),
    ],
    "raw_orders": make_order_rows(
        {1: [None, 10, 0, 20], 2: [None, 26, 26, 9], 3: [None, 26], 5: [None, 400]}
    ),
}
TOPIC_RESULTS = {
    "late_event_report": [(1, 3, 1, 1)],
    "reject_reasons_daily": [
        (date(2026, 1, 1), "JSON illisible", 1, 1, 1 / 2),
        (date(2026, 1, 2), "user_id invalide", 1, 4, 1 / 4),
    ],
    "orders_to_resend": [(204, 2, 4, 1, 10, 9), (501, 5, 1, 1, 10, None)],
    "state_warehouse_reconcile": [
        (1, 4, 5, 10, 12.5, "differs"),
        (2, 4, 3, 20.3, 26, "differs"),
        (3, 2, 2, 26, 26, "equal"),
        (4, None, 2, None, 4, "stream_only"),
        (5, 2, None, 400, None, "warehouse_only"),
    ],
    "segment_transitions": [
        ("frequent", "regulier", 1, 1),
        ("a risque", "a risque", 1, 1),
        ("none", "a risque", 1, 1),
        ("absent", "frequent", 1, 1),
    ],
    "segment_history_daily": [
        *[(date(2026, 1, 1), *size) for size in [("regulier", 1), ("a risque", 1)]],
        *[(date(2026, 1, 2), *size) for size in [("frequent", 1), ("a risque", 2)]],
        *[(date(2026, 1, 6), *size) for size in [("frequent", 1), ("regulier", 1)]],
        (date(2026, 1, 6), "a risque", 2),
    ],
    "segment_return_curve": [("frequent", 1, 2, 1, 1 / 2), ("none", 4, 2, 1, 1 / 2)],
}

# Customers 1 and 3 churn. Customer 4 has only one inter-order gap before the last order.
CHURN_INPUTS = CATALOGUE | {
    "raw_orders": make_order_rows(
        {
            1: [None, 10, 10, 30],
            2: [None, 20, 30, 25, 14],
            3: [None, 26, 30, 30],
            4: [None, 5, 21],
            5: [None, 4, 6, None],
        }
    ),
    "order_products_prior": [
        (101, 1, 1, 0),
        (101, 2, 2, 0),
        (101, 3, 3, 0),
        (201, 1, 1, 0),
    ],
    "order_products_train": [(302, 3, 1, 0), (401, 3, 1, 0)],
    "predict_requests": [
        (request_id, day(0), json.dumps(dict(zip(FEATURES, values))))
        for request_id, values in enumerate(
            [(2, 28, 0, 6, 4), (4, 4.9, 9, 31, 26), (0.5, 0, 0, 0, 0)]
        )
    ],
}
CHURN_RESULTS = {
    "churn_by_segment": [
        ("frequent", 2, 1, 1 / 2, 1 / 2),
        ("regulier", 1, 0, 0, 0),
        ("a risque", 1, 1, 1, 1 / 2),
    ],
    "churn_by_first_basket": [("tea", 2, 1, 1 / 2, 1), ("fruit", 1, 1, 1, 2)],
    "churn_rule_sensitivity": [
        *[(days, 1, 5, n, n / 5) for days, n in [(14, 4), (21, 3), (28, 2), (30, 2)]],
        *[(days, 2, 4, n, n / 4) for days, n in [(14, 3), (21, 2), (28, 2), (30, 2)]],
        *[
            (days, min_gaps, 0, 0, None)
            for days in (14, 21, 28, 30)
            for min_gaps in (5, 10)
        ],
    ],
    "segment_rule_backtest": [
        ("frequent", 4, 3, 1, 1 / 4),
        ("regulier", 3, 1, 1, 1 / 3),
        ("a risque", 2, 1, 2, 1),
    ],
    "order_retention_curve": [
        (3, 5, 1, 1, 1 / 5),
        (4, 4, 3, 4 / 5, 3 / 4),
        (5, 1, 1, 1 / 5, 1),
    ],
    "request_range_check": [
        ("nb_commandes", 2, 3, 2, 0, 1),
        ("cadence_moy", 5, 28, 2, 1, 0),
        ("cadence_std", 0, 4.08, 2, 0, 1),
        ("cadence_max", 6, 30, 2, 0, 1),
        ("cadence_min", 4, 26, 2, 0, 0),
    ],
}

# Day 4 is a Monday. Each training run has a slightly lower AUC than the previous one.
MODEL_INPUTS = {
    "past_predictions": [
        (1, "v", 1, day(0), 0.9, 1),
        (2, "v", 1, day(1), 0.4, 0),
        (3, "v", 2, day(0), 0.5, 0),
        (4, "v", 3, day(4), 0.5, 1),
        (5, "v", None, day(31), 1.0, None),
        (6, "v", 2, day(2), math.nan, 1),
    ],
    "training_runs": [
        (9, 7, day(0), ' "odd",\nsource ', 0.7, '{"auc": 0.7}'),
        (2, 7, day(40), "", 0.695, '{"auc": 0.695}'),
        (3, 7, day(40), None, 0.68804, '{"auc": 0.688}'),
        (1, 7, day(40.000001), "entrepot", 0.65625, '{"auc": 0.6563}'),
        (5, 7, day(70), "entrepot", math.nan, None),
    ],
}
# January's scores are split 25/50/25% across three bins. February's only score is in the last bin.
FEBRUARY_PSI = sum(
    (q - p) * math.log(q / p) for p, q in [(0.25, 1e-6), (0.5, 1e-6), (0.25, 1)]
)
MODEL_RESULTS = {
    "risk_decile_lift": [
        ("v", 1, 1, 1, 0.9, 1, 2, 1 / 2),
        ("v", 3, 1, 0, 0.5, 0, 0, 1 / 2),
        ("v", 6, 1, 1, 0.5, 1, 2, 1),
        ("v", 8, 1, 0, 0.4, 0, 0, 1),
    ],
    "retention_shortlist": [
        (date(2025, 12, 29), 1, 2, 0.5),
        (date(2026, 1, 5), 1, 3, 0.5),
    ],
    "score_calibration": [("v", 4, 0.575, 0.5, 0.075, 0.1675, 0.33)],
    "score_drift": [
        (date(2026, 1, 1), 4, 3 / 4, 0, "stable"),
        (date(2026, 2, 1), 1, 1, FEBRUARY_PSI, "FORTE"),
    ],
    "champion_slide": [
        (7, "tolerant", 4, 3, 3, 0.68804, 0.7, 0.01196),
        (7, "strict", 4, 1, 9, 0.7, 0.7, 0),
    ],
    "promotion_history": [
        (7, 1, "2026-01-01T00:00:00", ' "odd",\nsource ', 0.7, None, "PROMU"),
        (7, 2, "2026-02-10T00:00:00", None, 0.695, 0.7, "PROMU"),
        (7, 3, "2026-02-10T00:00:00", None, 0.688, 0.695, "PROMU"),
        (7, 4, "2026-02-10T00:00:00", "entrepot", 0.6562, 0.688, "REJETE"),
    ],
}

EXAMPLES = {
    "sales": (SALES_INPUTS, SALES_RESULTS),
    "topic": (TOPIC_INPUTS, TOPIC_RESULTS),
    "churn": (CHURN_INPUTS, CHURN_RESULTS),
    "models": (MODEL_INPUTS, MODEL_RESULTS),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")
    for example, (tables, _) in EXAMPLES.items():
        for table_name, rows in tables.items():
            df = literal_table(spark, rows, INPUT_SCHEMAS[table_name])
            df.coalesce(1).write.parquet(f"{root}/{example}/{table_name}.parquet")
    return root


@pytest.mark.parametrize(
    "example, query",
    [(name, query) for name in EXAMPLES for query in EXAMPLES[name][1]],
)
def test_query_returns_expected_rows(spark, folder, example, query):
    assert_rows_equal(
        discover_queries()[query](spark, f"{folder}/{example}"),
        EXAMPLES[example][1][query],
    )
