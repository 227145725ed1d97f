"""Top-k suburbs for many buyers at once, without cross joining buyers and suburbs.

Buyer profiles and fact rows are both hash-partitioned into batches of bounded size. Each task
scores one fact batch against one profile batch using vectorized operations and emits only each
buyer's local top k. Spark then merges these partial results. The arithmetic matches
:mod:`areascore.stages.scoring` term by term, so both produce the same rankings.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import astuple
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.config import Buyer, Weights
from areascore.functions.measures import TIE_DECIMALS
from areascore.operators.ranking import top_rows_per_group
from areascore.runtime.limits import MAX_GROUP_ROWS
from areascore.runtime.scratch import materialize
from areascore.sources.tables import BUYER_PROFILES, FACT
from areascore.stages.pillars import SCORE_COLUMNS
from areascore.stages.scoring import TIE_BREAKERS, ranking_order, is_eligible

PROFILES_PER_TASK = 2000
LISTED_COLUMNS = (*TIE_BREAKERS, "median_sale_price_12m")
# Number of rows with the highest total score that each task keeps for pruning dominated rows.
N_PRUNING_CANDIDATES = 256


def get_top_k_per_profile(fact: DataFrame, profiles: DataFrame, k: int) -> DataFrame:
    """Return each profile's top ``k`` eligible fact rows, with ``position`` and ``composite``."""

    def get_local_top_k(fact_batch: pa.Table, profile_batch: pa.Table) -> pa.Table:
        tie_order = [(name, "ascending") for name in TIE_BREAKERS]
        sorted_batch = fact_batch.sort_by(tie_order, null_placement="at_start")
        scores = _get_pillar_scores(sorted_batch)
        price = _to_float_array(sorted_batch["median_sale_price_12m"])
        population = _to_float_array(sorted_batch["total_pop"])
        row_indices, profile_ids, composites = [], [], []
        for profile in profile_batch.to_pylist():
            is_affordable = (
                price <= profile["budget"] if profile["under_budget_only"] else True
            )
            eligible_indices = np.flatnonzero(
                is_affordable & (population >= profile["min_pop"])
            )
            composite = _compute_composite(scores, profile)
            top_indices = eligible_indices[
                _highest(_to_sort_keys(composite[eligible_indices]), k)
            ]
            row_indices.extend(top_indices)
            profile_ids.extend([profile["profile_id"]] * len(top_indices))
            composites.extend(composite[top_indices])
        return (
            sorted_batch.select(LISTED_COLUMNS)
            .take(pa.array(row_indices, pa.int64()))
            .append_column("profile_id", pa.array(profile_ids, pa.int64()))
            .append_column("composite", pa.array(composites, pa.float64()))
        )

    projected = fact.select(*LISTED_COLUMNS, "total_pop", *SCORE_COLUMNS)
    schema = f"{FACT.only(*LISTED_COLUMNS).ddl}, profile_id bigint, composite double"
    candidates = _map_profile_batches(projected, profiles, get_local_top_k, schema)
    return top_rows_per_group(candidates, ["profile_id"], ranking_order(), k)


def get_top_k_with_overall_rank(
    fact: DataFrame, profiles: DataFrame, k: int
) -> DataFrame:
    """Extend :func:`get_top_k_per_profile` with the ``rank`` among all fact rows, eligible or not.

    A second pass counts the rows that score higher than each of a buyer's top ``k`` scores.
    """

    def count_higher_scores(fact_batch: pa.Table, profile_batch: pa.Table) -> pa.Table:
        scores = _get_pillar_scores(fact_batch)
        counts = []
        for profile in profile_batch.to_pylist():
            sorted_keys = np.sort(-_to_sort_keys(_compute_composite(scores, profile)))
            counts.append(
                np.searchsorted(sorted_keys, -_to_sort_keys(np.array(profile["marks"])))
            )
        counts = pa.array(counts, pa.list_(pa.int64()))
        return pa.table({"profile_id": profile_batch["profile_id"], "counts": counts})

    top_k = materialize(get_top_k_per_profile(fact, profiles, k))
    top_scores = F.sort_array(F.collect_list("composite"), asc=False).alias("marks")
    scored_profiles = materialize(
        profiles.join(top_k.groupBy("profile_id").agg(top_scores), "profile_id")
    )
    schema = "profile_id bigint, counts array<bigint>"
    ranks = (
        _map_profile_batches(
            fact.select("suburb_id", *SCORE_COLUMNS),
            scored_profiles,
            count_higher_scores,
            schema,
        )
        .select("profile_id", F.posexplode("counts").alias("place", "n_better"))
        .groupBy("profile_id", (F.col("place") + 1).alias("position"))
        .agg((F.sum("n_better") + 1).alias("rank"))
    )
    detail_columns = "suburb_id", "suburb_name", "composite", "median_sale_price_12m"
    return top_k.join(ranks, ["profile_id", "position"]).select(
        *ranks.columns, *detail_columns
    )


def build_weight_grid(steps: int) -> list[Weights]:
    """Return all weight combinations that sum to 1 in multiples of ``1 / steps``."""
    return [
        Weights(*(part / steps for part in (*parts, steps - sum(parts))))
        for parts in product(range(steps + 1), repeat=len(SCORE_COLUMNS) - 1)
        if sum(parts) <= steps
    ]


def compute_top_five_frequency(fact: DataFrame, buyer: Buyer, steps: int) -> DataFrame:
    """Count how often each suburb ranks in the buyer's top five across the weight grid."""
    filters = buyer.budget, buyer.under_budget_only, buyer.min_pop
    grid = [
        (profile_id, *astuple(weights), *filters)
        for profile_id, weights in enumerate(build_weight_grid(steps))
    ]
    grid_table = pa.table(dict(zip(BUYER_PROFILES.columns, zip(*grid))))
    profiles = fact.sparkSession.createDataFrame(grid_table, BUYER_PROFILES.ddl)
    top_five = get_top_k_per_profile(
        _drop_dominated_rows(fact.filter(is_eligible(buyer)), 5), profiles, 5
    )
    n_top5 = F.count_distinct("profile_id")
    return top_five.groupBy("suburb_id", "suburb_name").agg(
        n_top5.cast("int").alias("n_top5"),
        F.count_if(F.col("position") == 1).cast("int").alias("n_first"),
        F.min("position").alias("best_position"),
        (n_top5 / len(grid)).alias("top5_share"),
    )


def _drop_dominated_rows(fact: DataFrame, k: int) -> DataFrame:
    """Drop rows that ``k`` or more others dominate on every pillar by more than the tie tolerance.

    Such a row cannot rank in the top ``k`` under any weights that sum to 1.
    """

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.empty((0, len(SCORE_COLUMNS)))
        for batch in batches:
            scores = np.column_stack(_get_pillar_scores(batch))
            candidates = np.vstack([top_scores, scores])
            top_scores = candidates[
                _highest(candidates.sum(axis=1), N_PRUNING_CANDIDATES)
            ]
            is_dominated = (
                top_scores[:, None] > scores + 2 * 10.0**-TIE_DECIMALS
            ).all(axis=2)
            yield batch.filter(is_dominated.sum(axis=0) < k)

    projected = fact.select(*LISTED_COLUMNS, "total_pop", *SCORE_COLUMNS)
    return materialize(projected.mapInArrow(prune_partition, projected.schema))


def _map_profile_batches(
    fact: DataFrame,
    profiles: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every (fact batch, profile batch) pair."""
    n_fact_batches = math.ceil(
        max(fact.count(), 1) / MAX_GROUP_ROWS.get(fact.sparkSession)
    )
    n_profile_batches = math.ceil(max(profiles.count(), 1) / PROFILES_PER_TASK)

    def hash_bucket(key: str, n_buckets: int) -> Column:
        return F.pmod(F.hash(key), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    fact_batches = fact.withColumns(
        {
            "block": hash_bucket("suburb_id", n_fact_batches),
            "page": explode_buckets(n_profile_batches),
        }
    )
    profile_batches = profiles.withColumns(
        {
            "block": explode_buckets(n_fact_batches),
            "page": hash_bucket("profile_id", n_profile_batches),
        }
    )
    cogrouped = fact_batches.groupBy("block", "page").cogroup(
        profile_batches.groupBy("block", "page")
    )
    return cogrouped.applyInArrow(func, schema)


def _to_float_array(values: pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to floats. Nulls become NaN, which likewise fails comparisons."""
    return values.to_numpy().astype(np.float64)


def _get_pillar_scores(batch: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [batch[name].fill_null(0.0).to_numpy() for name in SCORE_COLUMNS]


def _compute_composite(scores: list[np.ndarray], profile: dict) -> np.ndarray:
    weights = Weights(
        profile["w_aff"], profile["w_com"], profile["w_lif"], profile["w_gro"]
    )
    return (
        sum(score * weight for score, weight in zip(scores, astuple(weights)))
        / weights.divisor
    )


def _to_sort_keys(values: np.ndarray) -> np.ndarray:
    return np.rint(values * 10.0**TIE_DECIMALS)


def _highest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values >= np.partition(values, -k)[-k])
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]
