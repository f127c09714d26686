"""Check parsing of order messages, scoring requests and metrics files against Python's JSON parser.

All payloads are synthetic, and most are intentionally malformed.
"""

import json
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from lapsewise.operators.events import (
    REASON_INVALID_USER_ID,
    REASON_INVALID_GAP,
    REASON_INVALID_ORDER_NUMBER,
    REASON_INVALID_JSON,
    validate_messages,
    select_dead_letters,
)
from lapsewise.operators.promotion import extract_auc_metric
from lapsewise.operators.requests import validate_requests
from lapsewise.runtime.literals import literal_table
from lapsewise.schemas import FEATURES, GAP, REQUEST_SCHEMA
from tests.support import day, make_messages_df, collect_sorted_rows

STANDARD_EVENT_TEMPLATE = (
    '{"order_id": 5, "user_id": %s, "order_number": %s, "order_dow": 1, '
    '"order_hour_of_day": null, "days_since_prior_order": %s}'
)
EDGE_CASE_EVENT_TEMPLATE = (
    ' {"note": ["a\\"b", {"user_id": "é"}],\n"user_id":%s,"order_number":%s,'
    '"days_since_prior_order":%s}\n'
)
RAW_FIELD_VALUES = [
    *"0 -0 1 -1 7.0 3.5 1e2 1E-7 365 365.0000001 -0.0000001 0.1234565 1e400 1e-999999999".split(),
    *"9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809".split(),
    *'null true false [1] {} {"a":1,"a":2} NaN Infinity 01 +1 1. .5 0x1 1d'.split(),
    *'"7" "7.0" "" "12,5" "NaN" "null" "1e2" "1e400" "07" "7d" "\\u0037" "7\\n"'.split(),
    '" 7"',
]
RAW_PAYLOADS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    '{"user_id": 1, "order_number": 2}',
    '{"user_id": 1, "order_number": 2} retry',
    '{"user_id": 1, "order_number": 2},{}',
    '{"user_id": 1, "order_number": 2}],"end":[]}}',
    '{"user_id": 1, "order_number": 2}],"x":[{}',
    '{"user_id": 1, "order_number": 2,}',
    '\ufeff{"user_id": 1, "order_number": 2}',
    "{'user_id': 1, 'order_number': 2}",
    '{"User_Id": 1, "order_number": 2}',
    '{" user_id": 1, "order_number": 2}',
    '{"user\\u005fid": 1, "order_number": 2}',
    '{"user_id": "x", "user_id": 3, "order_number": 2}',
    '{"user_id": 3, "user_id": null, "order_number": 2}',
    '{"days_since_prior_order":"\\x,"user_id":1,"order_number":1}',
    '{"user_id": 1, "order_number": 2, "note": "a\tb"}',
    '{"user_id": 1, "order_number": 2, "note": ' + "[" * 1100 + "]" * 1100 + "}",
    '{"user_id": 1, "order_number": 2, "note": ' + "7" * 1100 + "}",
    '{"order_number": 2, "user_id": ' + "7" * 1100 + "}",
]

PARSE_FAILED = object()


def try_parse_json(text, parse_float=float):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        text = text.decode() if isinstance(text, bytes) else text
        return json.loads(text, parse_float=parse_float, parse_constant=reject_constant)
    except (ValueError, TypeError):
        return PARSE_FAILED


def is_int64(value):
    return type(value) is int and -(2**63) <= value < 2**63


def expected_event(payload):
    event = try_parse_json(payload)
    fields = event if isinstance(event, dict) else {}
    user_id, order_number, gap = map(fields.get, ("user_id", "order_number", GAP))
    checks = {
        REASON_INVALID_JSON: event is not PARSE_FAILED,
        REASON_INVALID_USER_ID: is_int64(user_id),
        REASON_INVALID_ORDER_NUMBER: is_int64(order_number) and order_number >= 1,
        REASON_INVALID_GAP: gap is None
        or (type(gap) in (int, float) and 0 <= gap <= 365),
    }
    if reason := next(
        (reason for reason, passed in checks.items() if not passed), None
    ):
        return (reason, None, None, None)
    rounded_gap = (
        None
        if gap is None
        else Decimal(repr(gap)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
    )
    return (None, user_id, order_number, rounded_gap)


def expected_request(body):
    request = try_parse_json(body, Decimal)
    if not isinstance(request, dict):
        return ("body", *[None] * 5)
    values = []
    for name in FEATURES:
        value = request.get(name)
        if isinstance(value, str) and not re.search(r"\s", value):
            value = try_parse_json(value, Decimal)
        is_finite_number = type(value) in (int, Decimal) and math.isfinite(value)
        if not is_finite_number or (
            not values and not (value == int(value) and is_int64(int(value)))
        ):
            return (name, *[None] * 5)
        values.append(float(value) if values else int(value))
    return (None, *values)


def corrupt_text(text, rng):
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(text) + 1)
        token = rng.choice([*'{}[]",:\\ .-e07\n', "", "", "null"])
        text = text[:position] + token + text[position + rng.randrange(3) :]
    return text


def test_message_validation_matches_strict_parser(spark):
    rng = random.Random(3)
    texts = list(RAW_PAYLOADS)
    for template in (STANDARD_EVENT_TEMPLATE, EDGE_CASE_EVENT_TEMPLATE):
        for value in RAW_FIELD_VALUES:
            texts += [
                template % fields
                for fields in [(value, 2, 7), (1, value, 7), (1, 2, value)]
            ]
        texts += [corrupt_text(template % (12, 3, 7.5), rng) for _ in range(4000)]
    payloads = [
        None,
        b'{"user_id": 1, "order_number": 2, "n": "\xe9"}',
        *map(str.encode, texts),
    ]

    validated = validate_messages(make_messages_df(spark, payloads))
    actual = collect_sorted_rows(
        validated.select("message_id", "raison", "user_id", "order_number", GAP)
    )
    for payload, row in zip(payloads, actual, strict=True):
        assert row[1:] == expected_event(payload), payload


def test_request_validation_matches_strict_parser(spark):
    rng = random.Random(4)
    standard_template = "{" + ", ".join(f'"{name}": %s' for name in FEATURES) + "}"
    bodies = [None, *RAW_PAYLOADS]
    for template in (
        standard_template,
        '{"cadence_moy": "first", ' + standard_template[1:],
    ):
        for value in RAW_FIELD_VALUES:
            bodies += [
                template % (value, 1, 2, 3, 4),
                template % (3, 1, value, 3, value),
            ]
        bodies += [
            corrupt_text(template % (3, 1.5, '"2"', 30, 4), rng) for _ in range(2000)
        ]

    rows = [(request_id, day(0), body) for request_id, body in enumerate(bodies)]
    validated = validate_requests(literal_table(spark, rows, REQUEST_SCHEMA))
    actual = collect_sorted_rows(validated.select("request_id", "problem", *FEATURES))
    for body, row in zip(bodies, actual, strict=True):
        assert row[1:] == expected_request(body), body


def test_order_count_is_validated_without_precision_loss(spark):
    expected_by_literal = {
        "-9223372036854775808.0": -(2**63),
        "9.223372036854775807e18": 2**63 - 1,
        '"9007199254740993.0"': 2**53 + 1,
        "9007199254740993.0": 2**53 + 1,
        "1200e-2": 12,
        "0.000000000000000000003e21": 3,
        "0.0005E+22": 5 * 10**18,
        "-0.0e999": 0,
        "9223372036854775808.0": None,
        "9007199254740992.5": None,
        "3.0000000000000000000000000000000000000001": None,
        "1e-400": None,
        "1e400": None,
    }
    other_fields = ", ".join(f'"{name}": 1' for name in FEATURES[1:])
    for template in (
        '{{"nb_commandes": {}, {}}}',
        '{{"note": [], "nb_commandes": {}, {}}}',
    ):
        rows = [
            (n, day(0), template.format(literal, other_fields))
            for n, literal in enumerate(expected_by_literal)
        ]
        validated = validate_requests(literal_table(spark, rows, REQUEST_SCHEMA))
        actual = collect_sorted_rows(validated.select("request_id", "nb_commandes"))
        assert actual == list(enumerate(expected_by_literal.values()))


def test_auc_extraction_matches_strict_parser(spark):
    def find_first_auc(metrics):
        fields = metrics.items() if isinstance(metrics, dict) else []
        numeric_fields = [
            (name, value) for name, value in fields if type(value) in (int, float)
        ]
        return next(
            ((n, v) for n, v in numeric_fields if "auc" in n.lower() and 0 < v <= 1),
            (None, None),
        )

    rng = random.Random(11)
    template = '{"auc": %s, "inner": {"auc": 0.1}, "Test_AUC": 0.75, "auc2": 1}'
    texts = {template % value for value in RAW_FIELD_VALUES} | {
        corrupt_text(template % 0, rng) for _ in range(3000)
    }
    json_df = literal_table(spark, [(text,) for text in texts], "text string")
    actual = json_df.withColumn("metric", extract_auc_metric(json_df["text"])).select(
        "text", "metric.*"
    )
    assert collect_sorted_rows(actual) == [
        (text, *find_first_auc(try_parse_json(text))) for text in sorted(texts)
    ]


def test_dead_letters_preserve_payload(spark):
    rng = random.Random(5)
    edge_case_bytes = b"a \x80\x9f\xa0\xbf\xc0\xc2\xe0\xe9\xed\xf0\xf4\xff"
    payloads = [b"", b" cut {", b"caf\xe9 au lait", b"x" * 50_000]
    payloads += [
        bytes(rng.choices(edge_case_bytes, k=rng.randint(1, 6))) for _ in range(2000)
    ]
    dead_letters = collect_sorted_rows(
        select_dead_letters(
            validate_messages(make_messages_df(spark, [None, *payloads]))
        )
    )
    assert [row[3] for row in dead_letters] == [
        None,
        *[p.decode("utf-8", "replace") for p in payloads],
    ]
