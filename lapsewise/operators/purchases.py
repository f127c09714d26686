"""Purchase and reorder metrics by product, aisle, time, order gap, customer and segment.

A purchase is a fact row joined to a catalogue row for its product. Where possible, facts are
pre-aggregated by product id before the catalogue join, so a hot product is a single row in that
join and name columns are not shuffled with the order lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from lapsewise.functions.arithmetic import rounded_ratio
from lapsewise.functions.rules import LAPSE_DAYS, time_of_day
from lapsewise.operators.skew import repartition_by_row_count, top_n_per_group
from lapsewise.runtime.scratch import materialize, materialize_with_size_stats
from lapsewise.schemas import GAP

_PRODUCT = ("nom_produit", "rayon")
_SHELF = ("departement", "rayon")
_TALLY = ("nb_achats", "n_reordered", "n_known")

# Sketches of 2 ** 13 registers have a standard error of about 1.2 percent.
_SKETCH_BITS = 13


def aggregate_product_sales(
    facts: DataFrame, catalogue: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate purchases and reorder rate by product name and aisle, merging ids sharing both."""
    return (
        facts.groupBy(*by, "product_id")
        .agg(*_line_count_aggs())
        .join(catalogue, "product_id")
        .groupBy(*by, *_PRODUCT)
        .agg(F.sum("nb_achats").alias("nb_achats"), _reorder_rate())
    )


def get_top_products(
    facts: DataFrame, catalogue: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by purchase count, with a 1-based rank in ``rang``."""
    ranked = top_n_per_group(
        aggregate_product_sales(facts, catalogue),
        [],
        _sales_sort_order(),
        limit,
        "rang",
    )
    return ranked.select("rang", *_PRODUCT, "nb_achats", "taux_reachat_pct")


def get_top_products_per_aisle(
    facts: DataFrame, catalogue: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top products in each aisle, with their share of the aisle's purchases."""
    top_products = _get_top_products_with_share(
        aggregate_product_sales(facts, catalogue), "rayon", limit
    )
    return top_products.select(
        "rayon", "rang", "nom_produit", "nb_achats", "share", "taux_reachat_pct"
    )


def get_top_products_per_segment(
    lines: DataFrame,
    orders: DataFrame,
    catalogue: DataFrame,
    segments: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return the top products in each segment; ``segments`` maps ``user_id`` to ``segment``."""
    facts = lines.join(orders.join(segments, "user_id"), "order_id")
    top_products = _get_top_products_with_share(
        aggregate_product_sales(facts, catalogue, ["segment"]), "segment", limit
    )
    return top_products.select("segment", "rang", *_PRODUCT, "nb_achats", "share")


def rollup_department_aisle_totals(
    facts: DataFrame, catalogue: DataFrame, n_facts: int | None = None
) -> DataFrame:
    """Count purchases, distinct orders and distinct customers by aisle, by department and overall.

    Ids are encoded in 64-bit bitmap words, which are merged across aisles with a bitwise OR. The
    counts are exact, and the rollup expands only the bitmap rows, not the purchases. Each
    (department, aisle) pair is shuffled as a numeric surrogate key; names are joined to the totals.

    The fact count determines how many tasks build the bitmaps. Pass an approximate ``n_facts`` to
    skip the count.
    """
    rollup_keys = ("department", "shelf")
    is_order = col("is_order")
    n_facts = facts.count() if n_facts is None else n_facts
    aisle_index, department_key = _index_department_aisles(catalogue)
    join_condition = [catalogue[name].eqNullSafe(aisle_index[name]) for name in _SHELF]
    product_aisles = catalogue.join(aisle_index, join_condition).select(
        "product_id", "shelf"
    )
    # Reorders are only summed over the order rows, so the customer rows can be set to zero.
    reordered = when(is_order, col("reordered")).otherwise(0)
    # A shuffle hash join buffers only the catalogue and avoids sorting a hot product's facts.
    ids = (
        facts.join(product_aisles.hint("shuffle_hash"), "product_id")
        .select("shelf", "reordered", _explode_with_order_id("user_id"))
        .filter(col("id").isNotNull())
        .select("shelf", "id", "is_order", reordered.alias("reordered"))
    )
    word_index = shiftright("id", 6)
    bitmaps = (
        repartition_by_row_count(
            ids, 2 * n_facts, department_key, "is_order", word_index
        )
        .groupBy(
            department_key.alias("department"),
            "shelf",
            "is_order",
            word_index.alias("word"),
        )
        .agg(
            bit_or(expr("shiftleft(1L, int(id & 63))")).alias("seen"),
            *_line_count_aggs(),
        )
    )
    # Bitmaps are already merged at the aisle grain, so their bit counts can simply be summed.
    grains = [
        ("is_order", *rollup_keys),
        ("is_order", "word", "department"),
        ("is_order", "word"),
    ]
    is_aisle = grouping("shelf") == 0
    is_total = grouping("department") == 1
    n_ids = when(is_aisle, F.sum(bit_count("seen"))).otherwise(
        bit_count(bit_or("seen"))
    )
    rolled_up = bitmaps.groupingSets(grains, "is_order", "word", *rollup_keys).agg(
        when(is_aisle, "aisle")
        .when(is_total, "total")
        .otherwise("department")
        .alias("grain"),
        n_ids.alias("n_ids"),
        *[F.sum(when(is_order, col(name))).alias(name) for name in _TALLY],
    )
    totals = rolled_up.groupBy(
        "grain", coalesce("shelf", "department").alias("shelf")
    ).agg(
        F.sum("nb_achats").alias("nb_achats"),
        F.sum(when(is_order, col("n_ids"))).alias("nb_commandes"),
        F.sum(when(is_order, 0).otherwise(col("n_ids"))).alias("nb_clients"),
        _reorder_rate(),
    )
    return (
        totals.join(aisle_index, "shelf", "left")
        .withColumn("rayon", when(col("grain") == "aisle", col("rayon")))
        .select(
            "grain",
            *_SHELF,
            "nb_achats",
            "nb_commandes",
            "nb_clients",
            "taux_reachat_pct",
        )
    )


def aggregate_baskets_by_time_of_day(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate order count, basket size and reorder rate by weekday and time of day."""
    group_exprs = {
        "jour_semaine": col("order_dow"),
        "moment_journee": time_of_day(col("order_hour_of_day")),
    }
    return _aggregate_baskets(lines, orders, group_exprs)


def aggregate_baskets_by_gap(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate basket metrics by whole days since the previous order, capped at ``LAPSE_DAYS``."""
    gap = col(GAP)
    whole_days = when(gap >= LAPSE_DAYS, LAPSE_DAYS).when(gap >= 0, gap.cast("int"))
    return _aggregate_baskets(lines, orders, {"gap_days": whole_days})


def build_basket_profiles(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each customer's purchase volume, distinct products, reorder rate and top product.

    Every line is counted once by order and once by product. This yields nearly as many groups as
    lines, so the aggregation runs in bounded-size partitions, which also spreads out the skew from
    shared accounts.
    """
    customer_orders = orders.filter(col("user_id").isNotNull()).select(
        "order_id", "user_id"
    )
    ids = lines.join(customer_orders, "order_id").select(
        "user_id", "reordered", _explode_with_order_id("product_id")
    )
    line_counts = (
        repartition_by_row_count(ids, 2 * lines.count(), "user_id", "id")
        .groupBy("user_id", "is_order", "id")
        .agg(*_line_count_aggs())
        .withColumn("product_id", when(~col("is_order"), col("id")))
    )
    product = col("product_id")
    purchase_count = when(product.isNotNull(), col("nb_achats"))
    top_product = F.min(when(product.isNotNull(), struct(-purchase_count, product)))[
        "product_id"
    ]
    return (
        line_counts.withColumns(
            {name: when(~col("is_order"), col(name)) for name in _TALLY}
        )
        .groupBy("user_id")
        .agg(
            count_if("is_order").alias("nb_commandes"),
            F.sum("nb_achats").alias("nb_achats"),
            F.count(product).alias("n_products"),
            _reorder_rate(),
            top_product.alias("favourite_product_id"),
            zeroifnull(F.max(purchase_count)).alias("favourite_count"),
        )
    )


def estimate_distinct_buyers(facts: DataFrame) -> DataFrame:
    """Count lines per product id and estimate its buyers and repeat buyers with HyperLogLog."""

    def estimate_distinct(user_id: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(user_id, _SKETCH_BITS))

    buyer = col("user_id")
    return (
        facts.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("nb_achats"),
            estimate_distinct(buyer).alias("n_buyers"),
            estimate_distinct(when(col("reordered") == 1, buyer)).alias(
                "n_repeat_buyers"
            ),
        )
    )


def _aggregate_baskets(
    lines: DataFrame, orders: DataFrame, group_exprs: dict[str, Column]
) -> DataFrame:
    """Compute basket metrics, pre-aggregating both join sides; duplicate orders act as weights."""
    baskets = lines.groupBy("order_id").agg(*_line_count_aggs())
    order_counts = (
        orders.withColumns(group_exprs).groupBy("order_id", *group_exprs).count()
    )
    return (
        baskets.join(order_counts, "order_id")
        .withColumns({name: col(name) * col("count") for name in _TALLY})
        .groupBy(*group_exprs)
        .agg(
            F.sum("nb_achats").alias("nb_achats"),
            F.count("*").alias("nb_commandes"),
            (F.sum("nb_achats") / F.count("*")).alias("basket_size"),
            _reorder_rate(),
        )
    )


def _get_top_products_with_share(
    sales: DataFrame, group_col: str, limit: int
) -> DataFrame:
    sales = materialize(sales)
    totals = sales.groupBy(col(group_col).alias("_group")).agg(
        F.sum("nb_achats").alias("_total")
    )
    return (
        top_n_per_group(sales, [group_col], _sales_sort_order(), limit, "rang")
        .join(totals, col(group_col).eqNullSafe(col("_group")))
        .withColumn("share", col("nb_achats") / col("_total"))
    )


def _index_department_aisles(catalogue: DataFrame) -> tuple[DataFrame, Column]:
    """Return (department, aisle) pairs keyed by ``shelf``, and a department key expression.

    Each department gets its own range of surrogate keys and is identified by the first one. The
    windows process one row per distinct pair, regardless of the number of products.
    """
    aisles = materialize_with_size_stats(catalogue.select(*_SHELF).distinct())
    range_size = max(aisles.count(), 1)
    range_start = (
        dense_rank().over(Window.orderBy("departement")).cast("long") * range_size
    )
    offset = row_number().over(Window.partitionBy("departement").orderBy("rayon")) - 1
    return (
        aisles.withColumn("shelf", range_start + offset),
        col("shelf") - col("shelf") % range_size,
    )


def _explode_with_order_id(id_col: str) -> Column:
    """Explode each row into two ``(is_order, id)`` rows, for ``order_id`` and for ``id_col``."""
    structs = [
        struct(lit(name == "order_id").alias("is_order"), col(name).alias("id"))
        for name in ("order_id", id_col)
    ]
    return inline(array(*structs))


def _sales_sort_order() -> list[Column]:
    return [desc("nb_achats"), *map(asc_nulls_last, _PRODUCT)]


def _line_count_aggs() -> list[Column]:
    counts = (F.count("*"), F.sum("reordered"), F.count("reordered"))
    return [count.alias(name) for count, name in zip(counts, _TALLY)]


def _reorder_rate() -> Column:
    return rounded_ratio(F.sum("n_reordered") * 100, F.sum("n_known"), 1).alias(
        "taux_reachat_pct"
    )
