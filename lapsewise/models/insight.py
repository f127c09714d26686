"""Why the forest says what it says, overall and for each customer."""

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    lead,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lapsewise.functions.draws import DEFAULT_SEED, random_bits
from lapsewise.models.forest import ChurnModel, feature_vector
from lapsewise.operators.evaluation import compute_ranking_metrics
from lapsewise.operators.sampling import number_copies
from lapsewise.runtime.literals import literal_table
from lapsewise.schemas import LABEL

_UNPERMUTED = ""
_ROWS_PER_PERMUTATION_GROUP = 1000


def feature_importance(
    model: ChurnModel, test: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The features ranked by their share of the forest's impurity decrease.

    That share is measured on training rows and favours features with many values. So ``auc_drop``
    also tells how much ROC AUC the held-out rows lose when the feature is shuffled among them.
    """
    variants = model.score(_permute_each_feature(test, model.features, seed))
    quality = compute_ranking_metrics(
        variants.withColumnRenamed(LABEL, "outcome"), ["shuffled"]
    )
    auc = dict(
        quality.where(col("auc").isNotNull()).select("shuffled", "auc").collect()
    )
    shares = dict(
        zip(model.features, model.forest.featureImportances.toArray().tolist())
    )
    ranking = [
        (rank, name, shares[name], auc[_UNPERMUTED] - auc[name] if auc else None)
        for rank, name in enumerate(
            sorted(shares, key=shares.get, reverse=True), start=1
        )
    ]
    schema = "importance_rank int, feature string, importance double, auc_drop double"
    return literal_table(test.sparkSession, ranking, schema)


def explain(
    model: ChurnModel, nodes: DataFrame, customers: DataFrame, min_proba: float = 0
) -> DataFrame:
    """One row per feature and customer from ``min_proba`` up, with the feature's contribution.

    On a customer's way down a tree, each split moves the probability, and the move is credited to
    the feature that was tested. ``base_proba`` plus the contributions gives ``proba``. ``nodes``
    are the forest's nodes as MLlib saves them. Each tree is walked once, and nothing is shuffled.
    """
    features = model.features
    credited = ["proba", "base_proba", *[f"by_{name}" for name in features]]
    # The leaves are bounded by the forest's settings, not by the data.
    leaves = (
        _compute_leaf_contributions(nodes, credited)
        .toArrow()
        .to_pandas()
        .sort_values(["tree", "leaf"])
    )
    credits = leaves[credited].to_numpy()
    first_leaves = np.flatnonzero(leaves["leaf"] == 0)

    @pandas_udf(", ".join(f"{name} double" for name in credited))
    def mean_credits(reached: pd.Series) -> pd.DataFrame:
        by_tree = (np.stack(reached).astype(int) + first_leaves).T
        return pd.DataFrame(
            sum(credits[rows] for rows in by_tree) / len(by_tree), columns=credited
        )

    vectors = customers.withColumn("features", feature_vector(features))
    # Marked so, the walk is not repeated for the filter that follows it.
    own = mean_credits.asNondeterministic()(vector_to_array("leaves")).alias("own")
    walked = model.forest.transform(vectors, {model.forest.leafCol: "leaves"})
    shares = [
        struct(
            col(f"by_{name}").alias("contribution"),
            lit(name).alias("feature"),
            col(name).cast("double").alias("feature_value"),
        )
        for name in features
    ]
    largest_first = sort_array(array(*shares), asc=False)
    return (
        walked.select("user_id", *features, own)
        .select("user_id", *features, "own.*")
        .where(col("proba") >= min_proba)
        .select("*", posexplode(largest_first).alias("place", "share"))
        .select(
            "user_id",
            (col("place") + 1).alias("contribution_rank"),
            "share.feature",
            "share.feature_value",
            "share.contribution",
            "base_proba",
            "proba",
        )
    )


def _compute_leaf_contributions(nodes: DataFrame, credited: list[str]) -> DataFrame:
    """Per tree and leaf: its probability, that of the root, and each feature's part in between."""

    def walk(tree: pd.DataFrame) -> pd.DataFrame:
        # Ids are in preorder, so parents come before children and leaves run from left to right.
        tree = tree.sort_values("id")
        proba = tree["proba"].to_numpy()
        credits = np.zeros((len(tree), len(credited) - 2))
        for node in tree[tree["leftChild"] >= 0].itertuples():
            for child in (node.leftChild, node.rightChild):
                credits[child] = credits[node.id]
                credits[child, node.featureIndex] += proba[child] - proba[node.id]
        table = np.column_stack([proba, np.full(len(tree), proba[0]), credits])
        leaves = pd.DataFrame(table[tree["leftChild"] < 0], columns=credited)
        return leaves.assign(tree=tree["treeID"].iloc[0], leaf=range(len(leaves)))

    loyal, lapsed = (col("nodeData.impurityStats")[label] for label in (0, 1))
    flat = nodes.select(
        "treeID",
        *[
            f"nodeData.{name}"
            for name in ("id", "leftChild", "rightChild", "split.featureIndex")
        ],
        zeroifnull(try_divide(lapsed, loyal + lapsed)).alias("proba"),
    )
    schema = ", ".join(
        ["tree int", "leaf int", *[f"{name} double" for name in credited]]
    )
    return flat.groupBy("treeID").applyInPandas(walk, schema)


def _permute_each_feature(
    rows: DataFrame, features: tuple[str, ...], seed: int
) -> DataFrame:
    """The rows once intact, and once per feature with that feature taken from another row.

    Rows are put into random rings of bounded size, and each borrows from the next in its ring.
    """
    rows = number_copies(rows.select(*features, LABEL))
    rings = rows.count() // _ROWS_PER_PERMUTATION_GROUP + 1
    ring = Window.partitionBy(
        pmod(random_bits(seed, "ring", *rows.columns), rings)
    ).orderBy(random_bits(seed, "seat", *rows.columns))
    own = struct(*features)
    variants = rows.withColumn(
        "other", coalesce(lead(own).over(ring), first(own).over(ring))
    )
    return variants.withColumn(
        "shuffled", explode(lit([_UNPERMUTED, *features]))
    ).select(
        "shuffled",
        LABEL,
        *[
            when(col("shuffled") == name, col("other")[name])
            .otherwise(own[name])
            .alias(name)
            for name in features
        ],
    )
