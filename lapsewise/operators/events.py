"""Encode order events as JSON messages, validate them and check their ordering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    make_valid_utf8,
    struct,
    when,
    zeroifnull,
)

from lapsewise.functions.periods import utc_date
from lapsewise.functions.rules import MAX_GAP_DAYS
from lapsewise.functions.strict_json import (
    as_integer,
    as_number,
    has_value,
    is_json,
    extract_member_tokens,
)
from lapsewise.operators.skew import salted_join, with_running_aggregates
from lapsewise.operators.verdicts import with_validation_result
from lapsewise.runtime.scratch import materialize
from lapsewise.schemas import GAP, GAP_TYPE, ORDERS

# JSON members of an order event, in serialization order.
EVENT_MEMBERS = (
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    GAP,
)

# Rejection reasons, in the order they are checked.
REASON_INVALID_JSON = "JSON illisible"
REASON_INVALID_USER_ID = "user_id invalide"
REASON_INVALID_ORDER_NUMBER = "order_number invalide"
REASON_INVALID_GAP = "ecart en jours hors bornes"


def encode_orders(orders: DataFrame) -> DataFrame:
    """Build one outgoing message per order with a non-null ``user_id``, keyed by that ID."""
    return orders.filter(col("user_id").isNotNull()).select(
        col("user_id").alias("key"),
        col("order_number").alias("sequence"),
        struct(*EVENT_MEMBERS).alias("body"),
    )


def decode_orders(messages: DataFrame) -> DataFrame:
    """Extract the key, JSON text and typed fields of published order messages, without validation."""
    payload = col("payload").cast("string")
    tokens = col("tokens")
    fields = [
        as_integer(tokens[name]).cast(ORDERS.columns[name]).alias(name)
        for name in EVENT_MEMBERS[:-1]
    ]
    fields.append(as_number(tokens[GAP]).alias(GAP))
    tokenised_df = messages.withColumn(
        "tokens", extract_member_tokens(payload, EVENT_MEMBERS, EVENT_MEMBERS)
    )
    return tokenised_df.select("message_key", payload.alias("payload"), *fields)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the first rejection reason (``raison``) to invalid messages and typed fields to valid ones.

    Supports batch and streaming input. A missing or null gap is valid.
    """
    payload = col("payload").cast("string")
    field_names = ("user_id", "order_number", GAP)
    tokens = col("_tokens")
    parsed_values = {
        "user_id": as_integer(tokens["user_id"]),
        "order_number": as_integer(tokens["order_number"]),
        GAP: as_number(tokens[GAP]),
    }
    user_id, order_number, gap = map(col, field_names)
    reason = (
        when(tokens.isNull() & ~is_json(payload), REASON_INVALID_JSON)
        .when(user_id.isNull(), REASON_INVALID_USER_ID)
        .when(~_is_true(order_number >= 1), REASON_INVALID_ORDER_NUMBER)
        .when(
            has_value(tokens[GAP]) & ~_is_true(gap.between(0, MAX_GAP_DAYS)),
            REASON_INVALID_GAP,
        )
    )
    tokenised_df = messages.withColumn(
        "_tokens", extract_member_tokens(payload, field_names, EVENT_MEMBERS)
    )
    fields = {
        "user_id": user_id,
        "order_number": order_number,
        GAP: gap.try_cast(GAP_TYPE),
    }
    return with_validation_result(
        tokenised_df.withColumns(parsed_values),
        messages.columns,
        "raison",
        reason,
        fields,
    )


def select_valid_events(validated_df: DataFrame) -> DataFrame:
    """Return the events that passed validation."""
    valid_df = validated_df.filter(col("raison").isNull())
    return valid_df.select("message_id", "received_at", "user_id", "order_number", GAP)


def select_dead_letters(validated_df: DataFrame) -> DataFrame:
    """Return rejected messages with their payload as text; malformed bytes become U+FFFD."""
    return validated_df.filter(col("raison").isNotNull()).select(
        col("message_id").alias("id"),
        col("received_at").alias("recu_le"),
        "raison",
        make_valid_utf8(col("payload").cast("string")).alias("contenu"),
    )


def message_counts() -> list[Column]:
    """Return the ``n_valid`` and ``n_invalid`` aggregate expressions for validated messages."""
    n_invalid = count("raison")
    return [(count("*") - n_invalid).alias("n_valid"), n_invalid.alias("n_invalid")]


def count_daily_rejects(validated_df: DataFrame) -> DataFrame:
    """Count rejected messages per UTC day and reason, with their share of that day's messages."""
    daily_total = F.sum("n_messages").over(Window.partitionBy("day"))
    return (
        validated_df.groupBy(utc_date("received_at").alias("day"), "raison")
        .agg(
            count("*").alias("n_messages"),
            F.min("message_id").alias("first_message_id"),
        )
        .withColumn("share", col("n_messages") / daily_total)
        .filter(col("raison").isNotNull())
    )


def find_unsent_orders(
    orders: DataFrame, state: DataFrame, events: DataFrame
) -> DataFrame:
    """Return valid orders that the consumer has not seen, deduplicated and ready for export.

    ``state`` is the snapshot from before ``events``. It does not list individual orders, so each
    customer's highest order number is used as a high-water mark, falling back to the order count
    when it is null. Customers missing from ``state`` have a high-water mark of zero.
    """
    order_number = col("order_number")
    gap = col(GAP)
    is_valid = (order_number >= 1) & (gap.isNull() | gap.between(0, MAX_GAP_DAYS))
    order_key = ["user_id", "order_number"]
    first_record = F.min(
        struct(*[name for name in EVENT_MEMBERS if name not in order_key])
    )
    unpublished_orders = materialize(
        orders.filter(col("user_id").isNotNull() & is_valid)
        .groupBy(*order_key)
        .agg(first_record.alias("listing"))
        .join(events.select(*order_key).distinct(), order_key, "left_anti")
    )
    high_water_mark = coalesce("derniere_order_number", "nb_commandes")
    high_water_marks_df = state.select("user_id", high_water_mark.alias("seen"))
    return (
        salted_join(
            unpublished_orders,
            high_water_marks_df,
            ["user_id"],
            ["order_number"],
            "left",
        )
        .filter(order_number > zeroifnull("seen"))
        .select(*order_key, "listing.*")
        .select(*EVENT_MEMBERS)
    )


def unique_orders(events: DataFrame) -> DataFrame:
    """Deduplicate by customer and order number, keeping the earliest event and counting copies."""
    earliest_event = F.min(struct("received_at", "message_id", GAP))
    return events.groupBy("user_id", "order_number").agg(
        *[
            earliest_event[name].alias(name)
            for name in ("message_id", "received_at", GAP)
        ],
        count("*").alias("n_copies"),
    )


def summarise_late_events(events: DataFrame) -> DataFrame:
    """Return customers with out-of-order events, with their counts and maximum order-number lag."""
    arrivals = events.select("user_id", "received_at", "order_number")
    # Timestamp ties sort by ascending order number, so simultaneous events never make each other late.
    running_max_df = with_running_aggregates(
        arrivals.groupBy(*arrivals.columns).count(),
        ["user_id"],
        ["received_at", "order_number"],
        maxima=["order_number"],
    )
    order_lag = col("order_number_before") - col("order_number")
    return (
        running_max_df.groupBy("user_id")
        .agg(
            F.sum("count").alias("n_events"),
            F.sum(when(order_lag > 0, col("count"))).alias("n_late"),
            F.max(order_lag).alias("max_behind"),
        )
        .filter(col("max_behind") > 0)
    )


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
