"""Subscription analytics: co-purchased products and per-product repurchase intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lapsewise.functions.arithmetic import total
from lapsewise.functions.rules import MAX_GAP_DAYS
from lapsewise.kernels.pairs import (
    COUNT_SCHEMA,
    PAIR_BLOCK_SCHEMA,
    count_pairs,
    build_pair_blocks,
)
from lapsewise.operators.skew import (
    repartition_by_row_count,
    split_by_key_size,
    top_n_per_group,
    with_running_aggregates,
)
from lapsewise.runtime.scratch import materialize
from lapsewise.schemas import GAP, GAP_TYPE

_ORDERS_PER_BLOCK_BITS = 12
_ORDERS_PER_STRETCH_BITS = 18
_INTERVALS_PER_WINDOW = 100_000
_PAIRS_PER_BUCKET = 2_000_000

_HISTORY = ("product_id", "user_id")
_PLACE = ("user_id", "order_number")
_CLOCK = ("order_number", "days", "unknown")


def compute_repurchase_cadences(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute repurchase counts and the mean and median interval in days for each product.

    A repurchase pairs an order containing the product with the customer's next order that does.
    Its interval is unknown if an order in between is missing or has no valid gap.
    """
    days, known = col("days"), col("known")
    intervals = _count_repurchases(order_lines, orders).withColumn(
        "known", when(days.isNotNull(), col("count")).otherwise(0)
    )
    regular, skewed = split_by_key_size(intervals, "product_id", _INTERVALS_PER_WINDOW)
    product_window = Window.partitionBy("product_id")
    running_window = product_window.orderBy(days).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    regular = regular.withColumns(
        {
            "known_before": F.sum(known).over(running_window) - known,
            "known_total": F.sum(known).over(product_window),
        }
    )
    skewed = with_running_aggregates(
        skewed, ["product_id"], [days], ["known"], block=floor(days), totals=True
    )

    known_before = col("known_before")
    midpoint = col("known_total") / 2
    median_candidate = when(
        (known_before <= midpoint) & (midpoint <= known_before + known), days
    )
    ranked = regular.unionByName(skewed)
    return ranked.groupBy("product_id").agg(
        total(col("count")).alias("n_repurchases"),
        total(col("nb_clients")).alias("nb_clients"),
        total(known).alias("n_intervals"),
        try_divide(F.sum(days * known).cast("double"), total(known)).alias("mean_days"),
        avg(median_candidate).cast("double").alias("median_days"),
    )


def find_co_purchased_products(
    order_lines: DataFrame, limit: int = 10, large_basket: int = 1000
) -> DataFrame:
    """Return the products most often bought with each product, with confidence and lift.

    All baskets are counted, but those with more than ``large_basket`` products are not expanded
    into pairs: of the products that co-occur only in such baskets, only the top few can qualify.
    """
    product = col("product_id")
    size = col("count")
    valid_lines = order_lines.select("order_id", product.cast("long")).dropna()
    basket_sizes = valid_lines.groupBy("order_id").count()
    n_baskets, n_lines, n_pairs, max_size = basket_sizes.agg(
        count("*"),
        total(size),
        total(when(size <= large_basket, size * (size - 1))),
        zeroifnull(F.max(size)),
    ).first()

    items = valid_lines
    has_large = max_size > large_basket
    basket = array_distinct(collect_list(product))
    n_marked = lit(0)
    if has_large:
        large_candidates = basket_sizes.filter(size > large_basket)
        candidate_items = materialize(
            valid_lines.join(large_candidates, "order_id", "left_semi").distinct()
        )
        large_orders = (
            candidate_items.groupBy("order_id")
            .count()
            .filter(size > large_basket)
            .drop("count")
        )
        large_items = candidate_items.join(large_orders, "order_id")
        order_ids = sort_array(collect_list("order_id"))
        basket_sets = materialize(
            large_items.groupBy("product_id").agg(order_ids.alias("haunts"))
        )
        marked_products = basket_sets.select("product_id", product.alias("marked"))
        items = valid_lines.join(large_orders, "order_id", "left_anti").join(
            marked_products, "product_id", "left"
        )
        marked = collect_set("marked")
        basket = array_union(marked, collect_set(product))
        n_marked = F.size(marked)
    baskets = materialize(
        repartition_by_row_count(items, n_lines, "order_id")
        .groupBy("order_id")
        .agg(basket.alias("basket"), n_marked.alias("n_marked"))
        .drop("order_id")
    )
    occurrences = baskets.select(explode("basket").alias("product_id"))
    if has_large:
        occurrences = occurrences.union(large_items.select("product_id"))
    popularity = materialize(
        occurrences.groupBy("product_id").agg(count("*").alias("baskets"))
    )

    pairs = _top_pairs_in_small_baskets(baskets, popularity, n_lines, n_pairs, limit)
    if has_large:
        n_shared_large = greatest(
            F.size(array_intersect("haunts", "other_haunts")), lit(0)
        )
        pairs = (
            pairs.unionByName(
                _top_pairs_in_large_baskets(large_items, basket_sets, limit + 1)
            )
            .filter(product != col("companion_id"))
            .groupBy("product_id", "companion_id")
            .agg(F.sum("n").alias("n"))
            .join(basket_sets, "product_id", "left")
            .join(
                basket_sets.toDF("companion_id", "other_haunts"), "companion_id", "left"
            )
            .select(
                "product_id", "companion_id", (col("n") + n_shared_large).alias("n")
            )
        )
    top_pairs = top_n_per_group(
        pairs, ["product_id"], [desc("n"), "companion_id"], limit, "rang"
    )

    confidence = col("n") / col("baskets")
    lift = confidence / (col("other_baskets") / n_baskets)
    return (
        top_pairs.join(popularity, "product_id")
        .join(
            popularity.toDF("companion_id", "other_baskets").hint("rebalance"),
            "companion_id",
        )
        .withColumns({"n_together": col("n"), "confidence": confidence, "lift": lift})
        .select(
            "product_id", "rang", "companion_id", "n_together", "confidence", "lift"
        )
    )


def _top_pairs_in_small_baskets(
    baskets: DataFrame, popularity: DataFrame, n_lines: int, n_pairs: int, limit: int
) -> DataFrame:
    """Return the exact count ``n`` in these baskets for each product's candidate top pairs.

    Candidates are the top ``limit`` in each bucket, plus all pairs whose products are both marked
    as also appearing in large baskets, since their counts may still increase.
    """
    max_pairs = _PAIRS_PER_BUCKET
    n_buckets = n_pairs // max_pairs + 1
    # Each hot product would fill half a bucket alone, so there are at most two per bucket.
    hot_products = popularity.filter(col("baskets") > n_lines / (2 * n_buckets))
    hot_product_ids = [row.product_id for row in hot_products.collect()]

    def build_blocks(batches):
        return build_pair_blocks(batches, n_buckets, hot_product_ids, max_pairs)

    def count_bucket_pairs(key, bucket):
        return count_pairs(bucket, limit if key[0].as_py() < n_buckets else None)

    blocks = baskets.filter(F.size("basket") > 1).mapInArrow(
        build_blocks, PAIR_BLOCK_SCHEMA
    )
    partitioned = repartition_by_row_count(blocks, n_lines, "bucket")
    return partitioned.groupBy("bucket").applyInArrow(count_bucket_pairs, COUNT_SCHEMA)


def _top_pairs_in_large_baskets(
    items: DataFrame, basket_sets: DataFrame, limit: int
) -> DataFrame:
    """Return each product's top pairs in large baskets, computed once per distinct basket set."""
    co_occurrences = (
        basket_sets.select("haunts")
        .distinct()
        .withColumn("order_id", explode("haunts"))
        .join(items, "order_id")
        .groupBy("haunts", col("product_id").alias("companion_id"))
        .count()
    )
    top_companions = top_n_per_group(
        co_occurrences, ["haunts"], [desc("count"), "companion_id"], limit, "rang"
    )
    return basket_sets.join(top_companions, "haunts").select(
        "product_id", "companion_id", lit(0).alias("n")
    )


def _count_repurchases(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Count repurchases by product and interval in ``days``; an interval may have several rows.

    ``count`` is the number of repurchases; ``nb_clients`` counts each customer once per product.

    A single window processes all purchases. A normal history stays in one partition, while a very
    long one is split by product and chunk (``stretch``). Only purchases at chunk boundaries are
    shuffled again, to pair them across chunks.
    """
    order_number = col("order_number")
    is_skewed = col("part").isNotNull()
    orders_since, days_since, unknown_since = (
        col(name) - col(f"{name}_before") for name in _CLOCK
    )
    is_repurchase = orders_since > 0
    is_second = col("times_before") == 1
    days = (
        when(is_repurchase & (unknown_since == 0), days_since)
        .cast(GAP_TYPE)
        .alias("days")
    )

    items = order_lines.select("order_id", "product_id").filter(
        col("product_id").isNotNull()
    )
    # A single salt distributes products and separates their chunks. It is null for normal histories.
    salt = col("stretch").bitwiseXOR(col("product_id")).alias("part")
    purchases = items.join(_build_order_timeline(orders), "order_id").select(
        *_HISTORY, *_CLOCK, salt
    )
    window = Window.partitionBy(*_HISTORY, "part").orderBy(order_number)
    # A purchase costs about as much as three narrow rows, since a task both sorts and aggregates it.
    lagged = repartition_by_row_count(
        purchases, 3 * order_lines.count(), "user_id", "part"
    ).withColumns(
        {f"{name}_before": lag(name).over(window) for name in _CLOCK}
        | {
            "times_before": dense_rank().over(window) - 1,
            "next": lead(order_number).over(window),
        }
    )
    is_first = col("times_before") == 0
    is_boundary = is_skewed & (is_first | col("next").isNull())
    boundary = when(
        is_boundary, struct("user_id", *_CLOCK, is_first.alias("is_opening"))
    )
    within_chunks = materialize(
        lagged.filter(is_repurchase | is_boundary)
        .groupBy("product_id", days, boundary.alias("end"))
        .agg(*_repurchase_count_aggs(is_repurchase, is_second & ~is_skewed))
    )

    # The _CLOCK columns never decrease, so their running maxima are those of the previous purchase.
    boundaries = within_chunks.filter(col("end").isNotNull()).select(
        "product_id", "end.*"
    )
    block = shiftright(order_number, _ORDERS_PER_STRETCH_BITS)
    boundary_purchases = boundaries.withColumn("times", lit(1))
    across_chunks = materialize(
        with_running_aggregates(
            boundary_purchases,
            _HISTORY,
            [order_number, "is_opening"],
            ["times"],
            _CLOCK,
            block,
        )
        .filter(is_repurchase)
        .groupBy("product_id", when(col("is_opening"), days).alias("days"))
        .agg(*_repurchase_count_aggs(col("is_opening"), is_second))
    )
    return within_chunks.filter(col("count") > 0).drop("end").unionByName(across_chunks)


def _repurchase_count_aggs(
    is_repurchase: Column, is_new_customer: Column
) -> list[Column]:
    return [
        count_if(is_repurchase).alias("count"),
        count_if(is_new_customer).alias("nb_clients"),
    ]


def _build_order_timeline(orders: DataFrame) -> DataFrame:
    """Return each order id with its customer, order number and running gap totals.

    ``days`` is the running sum of the customer's known gaps, and ``unknown`` the running count of
    unknown ones. The interval between two orders is the difference in ``days``, and is known if
    their ``unknown`` counts match. A normal history is processed in one window; only very long ones
    are split into blocks and assigned a chunk id (``stretch``).
    """
    order_number = col("order_number")
    gap = col(GAP)
    valid_orders = orders.filter(col("user_id").isNotNull() & (order_number >= 1))
    max_valid_gap = F.max(
        when(gap.between(0, MAX_GAP_DAYS), gap.try_cast("decimal(9,6)"))
    )
    regular, skewed = split_by_key_size(
        valid_orders.select("order_id", *_PLACE, GAP),
        "user_id",
        1 << _ORDERS_PER_BLOCK_BITS,
    )

    # When several ids share an order number, only the highest gap is added to the running totals.
    window = Window.partitionBy("user_id").orderBy(order_number, gap.desc_nulls_last())
    regular = (
        regular.repartition("user_id")
        .groupBy("order_id", *_PLACE)
        .agg(max_valid_gap.alias(GAP))
        .withColumn(
            "step", when(~order_number.eqNullSafe(lag(order_number).over(window)), gap)
        )
        .select(
            "order_id",
            *_PLACE,
            zeroifnull(F.sum("step").over(window)).cast(GAP_TYPE).alias("days"),
            (order_number - count("step").over(window)).alias("unknown"),
        )
    )

    gaps = skewed.groupBy(*_PLACE).agg(
        zeroifnull(max_valid_gap).alias("days"),
        max_valid_gap.isNotNull().cast("int").alias("known"),
        count("*").alias("rows"),
    )
    block = shiftright(order_number, _ORDERS_PER_BLOCK_BITS)
    running_totals = with_running_aggregates(
        gaps, ["user_id"], [order_number], ["days", "known", "rows"], block=block
    )
    # Chunk by row position rather than order number, since any number of ids may share a number.
    position = col("rows_before") + pmod(xxhash64("order_id"), col("rows"))
    order_keys = skewed.select("order_id", *_PLACE).distinct()
    skewed = order_keys.join(running_totals, list(_PLACE)).select(
        *order_keys.columns,
        (col("days_before") + col("days")).cast(GAP_TYPE).alias("days"),
        (order_number - col("known_before") - col("known")).alias("unknown"),
        shiftright(position, _ORDERS_PER_STRETCH_BITS).alias("stretch"),
    )
    return regular.unionByName(skewed, allowMissingColumns=True)
