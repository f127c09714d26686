"""Synthetic retail dataset for tests, with edge-case rows and one heavily skewed customer.

All data is synthetic, including the deliberately malformed messages, requests and records.
Customers with long gaps between orders tend to churn, which gives models a signal to learn.
"""

import json
import math
import random

from lapsewise.runtime.literals import literal_table
from lapsewise.schemas import FEATURES, GAP
from lapsewise.sources.tables import INPUT_SCHEMAS
from tests.support import day, exact

SKEWED_CUSTOMER_ID = 1
LARGE_ID = 2**62


def write_small_shop(spark, output_dir):
    rng = random.Random(7)
    orders = _make_orders(rng)
    order_lines = _make_order_lines(rng, orders)
    tables = {
        "aisles": [(1, "tea"), (2, "tea"), (3, None), (4, "Tea ")],
        "departments": [(1, "épicerie, fine"), (2, None)],
        "products": _make_products(),
        "raw_orders": orders,
        "order_products_prior": order_lines[100:],
        "order_products_train": order_lines[:120],
        "incoming_csv": _make_csv_records(),
        "order_messages": _make_messages(rng, orders),
        "cadence_state": _generate_cadence_state(rng),
        "predict_requests": _generate_requests(rng),
        "past_predictions": _generate_predictions(rng),
        "training_runs": _generate_training_runs(rng),
    }
    for name, rows in tables.items():
        df = literal_table(spark, rows, INPUT_SCHEMAS[name])
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")


def _make_orders(rng):
    histories = {}
    for user_id in [*range(2, 900), -5, LARGE_ID + 1]:
        mean_gap = rng.uniform(2, 32)
        gaps = [
            min(30, max(0, round(rng.gauss(mean_gap, 7))))
            for _ in range(rng.randrange(9))
        ]
        histories[user_id] = [None, *gaps]
    histories |= {user_id: [None, 30, 30, 30] for user_id in range(900, 930)}
    histories[SKEWED_CUSTOMER_ID] = [rng.choice([0, 0.25, 1]) for _ in range(2000)]
    entries = [
        (user_id, order_number, gap)
        for user_id, gaps in histories.items()
        for order_number, gap in enumerate(gaps, start=1)
    ]
    entries += [
        (None, 3, 4),
        (2, None, 9),
        (3, 0, -6),
        (4, 2, 499),
        (900, 4, 3),
        (901, 4, None),
    ]
    entries += [(5, 2**31 - 1, 12.345678), (6, -(2**31), 1)]
    rows = [
        (
            order_id,
            user_id,
            rng.choice(["prior", "train", None]),
            order_number,
            rng.choice([0, 1, 6, None]),
            rng.choice([4, 5, 11, 12, 17, 18, 22, 23, 104, None]),
            exact(gap),
        )
        for order_id, (user_id, order_number, gap) in enumerate(entries, start=-20)
    ]
    return rows + rng.sample(rows, 60)


def _make_order_lines(rng, orders):
    order_ids = [order[0] for order in rng.sample(orders, 900)] + [LARGE_ID] + [3] * 300
    product_ids = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, LARGE_ID, None]
    return [
        (order_id, rng.choice(product_ids), cart_index + 1, rng.choice([0, 1, 1, None]))
        for order_id in order_ids
        for cart_index in range(rng.randint(1, 3))
    ]


def _make_products():
    return [
        (1, "base pack", 1, 1),
        (2, "base pack", 2, 1),
        (3, '8" pie, big\\', 3, 2),
        (3, "two\nlines", 4, None),
        (4, "", None, 9),
        (5, None, 9, 1),
        (6, "NULL", 1, 2),
        (7, " Base Pack 🌿 ", 1, 1),
        (7, " Base Pack 🌿 ", 1, 1),
    ]


def _make_csv_records():
    files = {
        (1, "orders.csv"): ["1,2,prior,1,0,9,", '"2", 2 ,,2,0,900,1.2345675'],
        (2, "orders.csv"): ["3,2,prior,1,0,9,", "4,2,prior,1.0,0,9,"],
        (1, "products.csv"): [
            '1,"8"" pie, big",1,',
            '2,"",1,1',
            "3,,1,1",
            '4,"a\nb",1,1',
        ],
        (2, "products.csv"): ['1,"open,1,1'],
        (1, "aisles.csv"): [],
        (1, "departments.csv"): ["1,a", "2", "3,b,c"],
        (1, "order_products__prior.csv"): ["1,2,3,", "1,2,3,"],
        (1, "order_products__train.csv"): ["1,2,3000000000,0"],
        (1, "notes.csv"): ["ignored"],
    }
    lines = [
        (*file_key, line_no, text)
        for file_key, records in files.items()
        for line_no, text in enumerate(['any "header', *records], start=1)
    ]
    return [(record_id, *line) for record_id, line in enumerate(lines)]


def _make_messages(rng, orders):
    fields = (
        "order_id",
        "user_id",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        GAP,
    )
    payloads = [
        json.dumps(dict(zip(fields, (*order[:2], *order[3:]))), default=float).encode()
        for order in rng.choices(orders, k=1500)
    ]
    payloads += [None, b"", b'{"user_id": 1', b"caf\xe9", b"[1]", b'{"user_id": "1"}']
    return [
        (7 * i, day(rng.randrange(400) / 4), None, payload)
        for i, payload in enumerate(payloads)
    ]


def _generate_cadence_state(rng):
    rows = []
    for user_id in range(1, 600, 2):
        n_gaps = rng.randrange(5)
        total_days = exact(sum(rng.randrange(31) for _ in range(n_gaps)))
        rows.append(
            (
                user_id,
                n_gaps + 1,
                rng.choice([n_gaps + 1, None]),
                total_days,
                n_gaps,
                day(-n_gaps),
            )
        )
    return [*rows, (LARGE_ID, 2, 2, exact(365), 1, None)]


def _generate_requests(rng):
    def make_body():
        mean = round(rng.uniform(3, 30), 2)
        values = (
            rng.randint(2, 7),
            mean,
            rng.randrange(9),
            min(mean + 6, 30),
            max(mean - 6, 0),
        )
        return json.dumps(dict(zip(FEATURES, values)))

    bodies = [make_body() for _ in range(300)]
    stringified = {
        name: str(value) for name, value in reversed(json.loads(bodies[0]).items())
    }
    bodies += [
        bodies[0],
        json.dumps(stringified),
        None,
        "",
        "[]",
        '{"nb_commandes": 3.5}',
    ]
    bodies.append(json.dumps(dict(zip(FEATURES, (-1, 1e300, -1e300, 0, 0)))))
    return [
        (request_id, day(rng.uniform(0, 70)), body)
        for request_id, body in enumerate(bodies)
    ]


def _generate_predictions(rng):
    rows = []
    for prediction_id in range(1500):
        proba = rng.choice([rng.random(), rng.random(), rng.randrange(101) / 100, 0.5])
        outcome = rng.choice([int(rng.random() < proba)] * 9 + [None])
        user_id = rng.choice(
            [SKEWED_CUSTOMER_ID, rng.randrange(400), rng.randrange(400), None]
        )
        version = rng.choice(["v1", "v1", "V1"])
        rows.append(
            (prediction_id, version, user_id, day(rng.randrange(45)), proba, outcome)
        )
    edge_cases = [
        ("v1", None, 1),
        ("v1", math.nan, 0),
        ("v1", 1.5, 1),
        ("v1", 0.3, 2),
        ("new", 0.2, 0),
    ]
    return rows + [
        (-1 - i, name, 7, day(50), *rest) for i, (name, *rest) in enumerate(edge_cases)
    ]


def _generate_training_runs(rng):
    rows = []
    for run_id in range(120):
        auc = rng.uniform(0.66, 0.72)
        payloads = [{"auc": round(auc, 4)}] * 6 + [
            {"auc": 70, "ROC_AUC": 0.7},
            {"auc": "0.9"},
            [],
        ]
        metrics = json.dumps(rng.choice(payloads))
        auc = rng.choice([auc] * 12 + [None, math.nan])
        model_id = rng.choice([1, 1, 2, 3, 10 + run_id])
        rows.append(
            (
                LARGE_ID + run_id,
                model_id,
                day(rng.randrange(30)),
                "entrepot",
                auc,
                metrics,
            )
        )
    return [
        *rows,
        (0, 1, day(40), None, 0.7, '{"auc": 0.99}'),
        (-1, 1, day(40), None, None, None),
    ]
