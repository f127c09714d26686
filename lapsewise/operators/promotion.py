"""Champion/challenger promotion: decide which training runs replace the production model.

A challenger is compared with the AUC that the champion *recorded* on its own holdout set.
Re-scoring the champion on new rows could inflate its AUC, since it may have been trained on them.
"""

from collections.abc import Mapping
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    get,
    isnan,
    lit,
    map_from_arrays,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from lapsewise.functions.strict_json import extract_all_members, as_number
from lapsewise.kernels.succession import NO_CHAMPION, resolve_champions, outcomes
from lapsewise.operators.skew import BLOCK, assign_range_blocks
from lapsewise.runtime.scratch import materialize

PROMOTED, REJECTED = "PROMU", "REJETE"

# How far below the champion's recorded AUC a challenger may score and still be promoted.
TOLERANCE = 0.01
POLICIES = {"tolerant": TOLERANCE, "strict": 0.0}

_CONTEST = ["policy", "model_id"]
_TURN = ["run_at", "run_id"]
_MIN_BLOCKS = 8


def extract_auc_metric(metrics_json: Column) -> Column:
    """Return ``(metric_name, auc)`` for the first valid AUC whose key contains "auc", or null.

    A duplicate key keeps its first position and its last value, as in a Python dictionary.
    """

    def find_first_valid_auc(members: Column) -> Column:
        def parse_metric(member: Column) -> Column:
            same_key_members = F.filter(
                members, lambda other: other["name"] == member["name"]
            )
            value = as_number(element_at(same_key_members, -1)["token"])
            return struct(member["name"].alias("metric_name"), value.alias("auc"))

        metrics = transform(members, parse_metric)
        return get(
            F.filter(
                metrics, lambda metric: (metric["auc"] > 0) & (metric["auc"] <= 1)
            ),
            0,
        )

    candidates = F.filter(
        extract_all_members(metrics_json), lambda member: member["name"].ilike("%auc%")
    )
    return transform(array(candidates), find_first_valid_auc)[0]


def promotion_threshold(
    champion_auc: Column, tolerance: Column | float = TOLERANCE
) -> Column:
    """Return the minimum AUC for promotion. A champion with no recorded AUC is always replaced."""
    return coalesce(champion_auc - tolerance, lit(float("-inf")))


def replay_promotions(
    runs: DataFrame, policies: Mapping[str, float], block_rows: int = 100_000
) -> DataFrame:
    """Replay each model's promotion decisions chronologically under each tolerance policy.

    Each decision depends on earlier ones, but a model with many runs is still spread across tasks.
    Runs are range-partitioned into blocks of at most roughly ``block_rows`` rows. Each block computes
    its final champion for any incoming champion, these small summaries are chained in order, and
    then all blocks are replayed in parallel.
    """
    tolerances = map_from_arrays(lit(list(policies)), lit(list(policies.values())))
    challengers = (
        runs.where(col("auc_challenger").isNotNull() & ~isnan("auc_challenger"))
        .select(
            "run_id",
            "model_id",
            unix_micros("run_at").alias("run_at"),
            "data_source",
            "auc_challenger",
            extract_auc_metric(col("metrics_json"))["auc"].alias("recorded"),
        )
        .select("*", explode(tolerances).alias("policy", "tolerance"))
        .withColumn("bar", promotion_threshold(col("recorded"), col("tolerance")))
        .drop("tolerance")
    )
    # Computing block boundaries scans the rows again, so materialize to avoid re-parsing the JSON.
    challengers = materialize(challengers)
    n_blocks = max(ceil(challengers.count() / block_rows), _MIN_BLOCKS)
    blocks = assign_range_blocks(challengers, [*_CONTEST, *_TURN], n_blocks)
    incoming_champions = _get_carried_over_champions(blocks).withColumn(
        "carried", lit(True)
    )
    replayed_df = _replay_blocks(
        blocks.withColumn("carried", lit(False)).unionByName(incoming_champions)
    )
    decision = when(col("promoted"), PROMOTED).otherwise(REJECTED)
    output_cols = {"run_at": timestamp_micros("run_at"), "decision": decision}
    return replayed_df.withColumns(output_cols).drop("promoted")


def compute_champion_degradation(decisions: DataFrame) -> DataFrame:
    """Compute the AUC drop from the best champion to the latest one, per model and policy."""
    is_promoted = col("decision") == PROMOTED
    latest_champion = F.max(when(is_promoted, struct(*_TURN, "auc_challenger")))
    summary = decisions.groupBy("model_id", "policy").agg(
        count("*").alias("n_runs"),
        count_if(is_promoted).alias("n_promoted"),
        latest_champion["run_id"].alias("champion_run_id"),
        latest_champion["auc_challenger"].alias("final_auc"),
        F.max(when(is_promoted, col("auc_challenger"))).alias("best_auc"),
    )
    return summary.withColumn("slide", col("best_auc") - col("final_auc"))


def _get_carried_over_champions(blocks: DataFrame) -> DataFrame:
    """Return the incoming champion's run for each block that continues a (policy, model) group."""

    def summarise_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values([*_CONTEST, *_TURN])
        group_ids = block.groupby(_CONTEST).ngroup()
        summaries = []
        # Only a block's first and last groups can span block boundaries.
        for group_id in {0, group_ids.max()}:
            runs = block[group_ids == group_id]
            scores, row_indices = zip(
                *outcomes(runs["auc_challenger"].tolist(), runs["bar"].tolist())
            )
            summaries.append(runs.iloc[list(row_indices)].assign(unseats_up_to=scores))
        return pd.concat(summaries)

    def propagate_champions(summaries: pd.DataFrame) -> pd.DataFrame:
        champion = summaries.iloc[:0]
        incoming_champions = []
        for block_id, candidates in summaries.sort_values("unseats_up_to").groupby(
            BLOCK
        ):
            incoming_champions.append(champion.assign(**{BLOCK: block_id}))
            if len(champion):
                candidates = candidates[
                    candidates["unseats_up_to"] >= champion["bar"].iloc[0]
                ]
            if len(candidates):
                champion = candidates.iloc[:1]
        return pd.concat(incoming_champions).drop(columns="unseats_up_to")

    summary_schema = blocks.withColumn("unseats_up_to", col("bar")).schema
    summaries = blocks.groupBy(BLOCK).applyInPandas(summarise_block, summary_schema)
    return summaries.groupBy(*_CONTEST).applyInPandas(
        propagate_champions, blocks.schema
    )


def _replay_blocks(blocks: DataFrame) -> DataFrame:
    """Replay each block. An incoming champion sorts first in its group, is re-promoted, then dropped."""
    passthrough_cols = [
        "policy",
        "run_id",
        "model_id",
        "run_at",
        "data_source",
        "auc_challenger",
    ]

    def replay_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values([*_CONTEST, *_TURN], ignore_index=True)
        champion_indices, is_promoted = resolve_champions(
            block["auc_challenger"].tolist(),
            block["bar"].tolist(),
            (~block.duplicated(_CONTEST)).tolist(),
        )
        champions = block.iloc[champion_indices].reset_index(drop=True)
        has_champion = pd.Series(champion_indices) != NO_CHAMPION
        decisions = block[passthrough_cols].assign(
            champion_run_id=champions["run_id"].astype("Int64").where(has_champion),
            auc_champion=champions["recorded"].where(has_champion),
            promoted=is_promoted,
        )
        return decisions[~block["carried"]]

    schema = (
        "policy string, run_id bigint, model_id bigint, run_at bigint, data_source string, "
        "auc_challenger double, champion_run_id bigint, auc_champion double, promoted boolean"
    )
    return blocks.groupBy(BLOCK).applyInPandas(replay_block, schema)
