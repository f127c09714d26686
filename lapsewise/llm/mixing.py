"""Mixing sources to target weights by capped water-filling.

Each source is owed a share of the budget by its weight, but is repeated only so many times. What a
capped source cannot take is shared among the others by weight, again and again, until none is above
its cap. A source's target is then met by whole passes over it and one part of a pass, for which its
documents are taken in a seeded order until the target is reached.

Everything here is built from DataFrame functions, and holds for any number of sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    zeroifnull,
)

from lapsewise.functions.draws import DEFAULT_SEED, random_bits
from lapsewise.llm import corpus
from lapsewise.operators.skew import (
    salted_join,
    unique_column_name,
    with_rank,
    with_running_aggregates,
)
from lapsewise.runtime.scratch import materialize

_DRAW_BITS = 62
_BLOCK_BITS = 12
_BROADCAST_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Mix:
    """A planned mix, which is the same on every run and under any partitioning.

    ``plan`` has a row per source: its ``source_size`` and ``target``, the whole ``passes`` over it,
    and the ``cut`` below which a document's draw earns it one more copy.
    """

    docs: DataFrame
    measured: DataFrame
    plan: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """One row per input row, with the ``copies`` of it and their total size, ``taken``.

        The other columns are ``doc_id``, ``size``, ``source_size``, ``target`` and ``source``.
        """
        rows = self._with_plan(self.measured, "plan", "draw")
        copies = _num_copies(col("plan"), col("draw"))
        return rows.select(
            "doc_id",
            "size",
            "plan.source_size",
            "plan.target",
            (copies * col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def documents(self) -> DataFrame:
        """The mixed corpus: each input row, unchanged, as many times as the mix takes it."""
        plan, draw, copy = (
            unique_column_name(self.docs, stem) for stem in ("plan", "draw", "copy")
        )
        rows = self._with_plan(
            self.docs.withColumn(draw, _sampling_hash(self.seed)), plan, draw
        )
        copies = array_repeat(lit(0), _num_copies(col(plan), col(draw)).cast("int"))
        repeated = rows.withColumn(copy, explode(copies))
        return repeated.select(*map(corpus.column, self.docs.columns))

    def _with_plan(self, rows: DataFrame, name: str, spread: str) -> DataFrame:
        """Each row with its source's plan, which is broadcast if it is measured to be small."""
        key = unique_column_name(rows, "stratum")
        plan = self.plan.select(col("stratum").alias(key), struct("*").alias(name))
        keyed = rows.withColumn(key, _stratum())
        row_bytes = 100 + 2 * zeroifnull(octet_length("stratum.source"))
        if (self.plan.agg(F.sum(row_bytes)).first()[0] or 0) <= _BROADCAST_BYTES:
            return keyed.join(broadcast(plan), key)
        return salted_join(keyed, plan, [key], [spread])


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    size: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> Mix:
    """Plan a mix of the documents by their ``source``, given each source's ``weight``.

    ``size`` is a document's number of words unless given, with null and negative sizes as 0, and
    ``budget`` is the size of the whole corpus. A budget beyond all caps leaves every source capped.
    Documents are taken whole, so a source ends within half its largest document of its target, and
    none is taken more than ``max_epochs`` times, rounded up.

    Null is a source like any other. A source without a positive weight or without size is not
    taken, and weights that are listed twice add up. Rows that agree in id and text count each, but
    are drawn together like one larger document. Texts of any length are counted whole, other
    columns are only carried along, and no rows give an empty mix.
    """
    if max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError("max_epochs is positive, and the budget is not negative")
    size = greatest(corpus.word_count() if size is None else size.cast("long"), lit(0))
    measured = materialize(
        docs.select(
            corpus.doc_id(),
            "source",
            size.alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )
    rows = measured.withColumn("stratum", _stratum())
    sizes = rows.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    wishes = weights.groupBy(_stratum()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(sizes.join(wishes, "stratum", "left"))

    wanted = F.round("target").cast("long")
    divisor = greatest("source_size", lit(1))
    targets = materialize(
        _allocate_targets(sources, budget, max_epochs).withColumns(
            {"passes": call_function("div", wanted, divisor), "left": wanted % divisor}
        )
    )
    plan = targets.join(
        _compute_sampling_cutoffs(rows, targets), "stratum", "left"
    ).select(
        "stratum", "source_size", "target", "passes", zeroifnull("cut").alias("cut")
    )
    return Mix(docs, measured, materialize(plan), seed)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Each ``source``, in code point order with null last, with the cycle's next ``weight``."""
    sources = docs.select(col("source").cast("string").alias("source")).distinct()
    ranked = with_rank(sources, [], [asc_nulls_last("source")])
    place = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit([*map(float, cycle)]), place).alias("weight")
    )


def _stratum() -> Column:
    """The source as a key under which null meets null."""
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        random_bits(seed, "mix", corpus.doc_id(), "text"), 64 - _DRAW_BITS
    )


def _num_copies(plan: Column, draw: Column) -> Column:
    return plan["passes"] + (draw < plan["cut"]).cast("long")


def _allocate_targets(
    sources: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its weight times the water level, or its cap if that is less.

    Sources overflow in the order of cap per weight. Capping the first few and sharing the rest
    raises the level for as long as those really overflow, and lowers it afterwards. So the highest
    level over all such prefixes is the one at which repeated redistribution comes to rest.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    wanted = (weight > 0) & (weight < float("inf"))
    vessels = sources.filter(wanted).select("stratum", "weight", cap.alias("cap"))
    order = [col("cap") / weight, "stratum"]
    prefixes = with_running_aggregates(
        vessels, [], order, ["cap", "weight"], totals=True
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    sharing = greatest(col("weight_total") - col("weight_before"), weight)
    level = (
        prefixes.agg(F.max((float(budget) - col("cap_before")) / sharing)).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", when(wanted, least(weight * level, cap)).otherwise(0.0)
    )


def _compute_sampling_cutoffs(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the draw below which the sizes come nearest to what is ``left`` of its target.

    Whole blocks of draws are settled by their sums, and only the block with the cut is sorted. A
    source whose whole passes meet its target has no cut, so not even its empty rows come again.
    """
    blocked = rows.withColumn("block", shiftright("draw", _DRAW_BITS - _BLOCK_BITS))
    blocks = blocked.groupBy("stratum", "block").agg(F.sum("size").alias("size"))
    unfinished = targets.filter(col("left") > 0).select("stratum", "left")
    last_block = _find_first_overflow(blocks.join(unfinished, "stratum"), "block")
    draws = (
        blocked.join(last_block.drop("size"), ["stratum", "block"])
        .groupBy("stratum", "left", "draw")
        .agg(F.sum("size").alias("size"))
    )
    mostly_fits = (2 * col("left") > col("size")).cast("long")
    return _find_first_overflow(draws, "draw").select(
        "stratum", (col("draw") + mostly_fits).alias("cut")
    )


def _find_first_overflow(parts: DataFrame, order: str) -> DataFrame:
    """Per source, the first part that does not fit, with what is ``left`` when its turn comes."""
    so_far = Window.partitionBy("stratum").orderBy(order)
    left = col("left") - (F.sum("size").over(so_far) - col("size"))
    turns = parts.withColumn("left", left)
    return turns.filter((col("left") >= 0) & (col("left") < col("size")))
