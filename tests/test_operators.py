"""Test generic operators against brute-force results on inputs with ties, nulls and hot keys."""

import math
import random
from collections import Counter, defaultdict
from operator import ge

import numpy as np
import pytest
from pyspark.sql import functions as F

from areascore.functions.geo import EARTH_RADIUS_KM
from areascore.operators import ranking, scaling
from areascore.operators.frequent import frequent_values
from areascore.operators.fuzzy import SHORT_TEXT, find_similar_texts
from areascore.operators.graph import connected_components, propagate_means
from areascore.operators.joins import LOOKUP_JOIN_TYPES, lookup_join
from areascore.operators.nearest import nearest_targets
from areascore.operators.quantiles import (
    Quantile,
    weighted_medians,
    grouped_quantiles,
    split_by_group_size,
)
from areascore.operators.skyline import skyline
from areascore.runtime.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from areascore.runtime.session import session_settings
from tests.support import assert_rows_equal, create_local_df, physical_plan

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed_rows():
    """Return (key, value) pairs where one key and one value each cover about half of the rows."""
    rng = random.Random(1)
    keys = ["hot"] * 30 + [None] * 5 + list("abcdefghijklmnopqrstuvwxy")
    values = [5.0] * 40 + [None, -0.0, 0.0] + [rng.uniform(-9, 20) for _ in range(40)]
    return [(rng.choice(keys), rng.choice(values)) for _ in range(600)] + [
        ("void", None)
    ] * 20


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    """Return the skewed rows as a DataFrame, repartitioned to mimic a large table's splits."""
    return create_local_df(spark, skewed_rows, "key string, value double").repartition(
        16
    )


def largest_partition_share(df):
    sizes = Counter(
        row.part for row in df.withColumn("part", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


class TestLookupJoin:
    @pytest.fixture
    def lookup(self, spark):
        rows = [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)]
        return create_local_df(spark, rows, "key string, label int")

    @pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
    def test_salted_join_matches_plain_join(
        self, large_data_plans, skewed, lookup, how
    ):
        assert_rows_equal(
            lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
        )

    def test_salting_reduces_partition_skew(
        self, spark, large_data_plans, skewed, lookup
    ):
        with session_settings(spark, NO_COALESCING):
            assert largest_partition_share(skewed.join(lookup, "key", "left")) > 0.6
            assert (
                largest_partition_share(lookup_join(skewed, lookup, ["key"], "left"))
                < 0.4
            )

    @pytest.mark.parametrize(
        ("limit", "is_broadcast"), [("1000", True), ("100", False)]
    )
    def test_broadcast_depends_on_size(
        self, spark, large_data_plans, skewed, lookup, limit, is_broadcast
    ):
        with session_settings(spark, {MAX_BROADCAST_BYTES.setting: limit}):
            plan = physical_plan(lookup_join(skewed, lookup, ["key"]))
        assert ("BroadcastHashJoin" in plan) == is_broadcast

    def test_rejects_join_types_incompatible_with_salting(self, skewed, lookup):
        with pytest.raises(ValueError, match="full"):
            lookup_join(skewed, lookup, ["key"], "full")


class TestQuantiles:
    FRACTIONS = (0, 0.01, 0.5, 0.9, 1)
    WANTED = {
        f"q{index}": Quantile("value", fraction)
        for index, fraction in enumerate(FRACTIONS)
    }

    def expected(self, values):
        non_null = [value for value in values if value is not None]
        quantiles = (
            np.quantile(non_null, self.FRACTIONS)
            if non_null
            else [None] * len(self.FRACTIONS)
        )
        return len(values), *quantiles

    def test_quantiles_per_group(self, either_plan, skewed, skewed_rows):
        groups = defaultdict(list)
        for key, value in skewed_rows:
            groups[key].append(value)
        result = grouped_quantiles(
            skewed, ["key"], self.WANTED, F.count("*").alias("n")
        )
        assert_rows_equal(
            result, [(key, *self.expected(values)) for key, values in groups.items()]
        )

    def test_weighted_medians_from_counts(self, spark, either_plan, skewed_rows):
        non_null = [row for row in skewed_rows if None not in row]
        counts = [(*row, index % 4 + 1) for index, row in enumerate(non_null)]
        groups = defaultdict(list)
        for key, value, weight in counts:
            groups[key] += [value] * weight
        df = create_local_df(
            spark, [*counts, ("a", None, 9)], "key string, value double, n long"
        )
        expected = [
            (key, len(values), np.median(values)) for key, values in groups.items()
        ]
        assert_rows_equal(weighted_medians(df, ["key"], "value", "n"), expected)

    def test_global_quantiles(self, either_plan, skewed, skewed_rows):
        result = grouped_quantiles(skewed, [], self.WANTED, F.count("*").alias("n"))
        assert_rows_equal(result, [self.expected([value for _, value in skewed_rows])])

    def test_split_isolates_groups_above_row_limit(
        self, spark, large_data_plans, skewed
    ):
        small_groups, large_groups = split_by_group_size(skewed, ["key"])
        sizes = Counter(row.key for row in small_groups.collect())
        assert 0 < max(sizes.values()) <= MAX_GROUP_ROWS.get(spark)
        assert_rows_equal(small_groups.union(large_groups), skewed)


class TestRanking:
    @staticmethod
    def rank(value, values):
        return (
            None
            if value is None
            else 1 + sum(v is not None and v > value for v in values)
        )

    def test_ties_share_a_rank_and_leave_gaps(self, spark):
        scores = create_local_df(
            spark, [(90,), (80,), (80,), (70,), (None,)], "score int"
        )
        ascending = ranking.with_rank(scores, F.col("score"), descending=False)
        assert_rows_equal(ascending, [(70, 1), (80, 2), (80, 2), (90, 4), (None, None)])

    def test_global_rank(self, spark, skewed, skewed_rows):
        values = [value for _, value in skewed_rows]
        ranked = ranking.with_rank(skewed, F.col("value"))
        assert_rows_equal(
            ranked,
            [(key, value, self.rank(value, values)) for key, value in skewed_rows],
        )
        assert "SinglePartition" not in physical_plan(ranked)
        with session_settings(spark, NO_COALESCING):
            assert largest_partition_share(ranked) < 0.4

    def test_rank_per_group(self, either_plan, skewed, skewed_rows):
        expected = [
            (key, value, self.rank(value, [v for k, v in skewed_rows if k == key]))
            for key, value in skewed_rows
            if key
        ]
        keyed = skewed.dropna(subset="key")
        assert_rows_equal(
            ranking.with_rank(keyed, F.col("value"), keys=["key"]), expected
        )

    def test_ranks_subset_against_full_dataset(self, skewed, skewed_rows):
        values = [value for _, value in skewed_rows]
        ranked = ranking.with_rank_among(
            skewed.filter("key = 'a'"), skewed, F.col("value")
        )
        assert_rows_equal(
            ranked, [(k, v, self.rank(v, values)) for k, v in skewed_rows if k == "a"]
        )

    def test_row_numbers_are_consecutive_across_partitions(self, spark):
        with session_settings(spark, NO_COALESCING):
            numbered = ranking.with_row_numbers(spark.range(500), [F.desc("id")])
        assert_rows_equal(numbered, [(500 - value, value) for value in range(500)])

    def test_group_limits_apply_before_the_shuffle(self, skewed):
        plan = physical_plan(ranking.top_rows_per_group(skewed, ["key"], ["value"], 3))
        assert "Partial" in plan.partition("Exchange")[2]


class TestScaling:
    @pytest.mark.parametrize(
        ("values", "z_scores", "scores"),
        [
            ([1, 2, 3, None], [-(1.5**0.5), 0, 1.5**0.5, None], [0, 50, 100, None]),
            ([0.1, 0.1, 0.1, None], [0] * 4, [50] * 4),
            ([None, None], [0, 0], [None, None]),
        ],
    )
    def test_constant_and_missing_values(self, spark, values, z_scores, scores):
        df = create_local_df(spark, [(value,) for value in values], "x double")
        standardised = scaling.with_z_scores(df, {"z": F.col("x")})
        result = scaling.with_scores(standardised, {"score": "x"}, (0.01, 0.99))
        assert_rows_equal(result, zip(values, z_scores, scores))

    def test_outliers_are_clipped(self, spark):
        df = create_local_df(spark, [(0,), (10,), (20,), (30,), (1000,)], "x int")
        inliers = [(x, 100 * (x - 0.4) / (961.2 - 0.4)) for x in (10, 20, 30)]
        result = scaling.with_scores(df, {"score": "x"}, (0.01, 0.99))
        assert_rows_equal(result, [(0, 0), *inliers, (1000, 100)])


def test_frequent_values_when_cardinality_exceeds_counters(spark):
    value = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") % 30 == 1, -2)
        .otherwise(F.col("id"))
    )
    heavy_hitters = frequent_values(spark.range(90_000), value, 0.02).collect()
    estimates = {row.value: row.approx_rows for row in heavy_hitters}
    assert estimates == pytest.approx({-1: 30_000, -2: 3000}, abs=0.02 / 4 * 90_000)


class TestNearest:
    SCHEMA = "id int, lat double, lon double"

    @staticmethod
    def brute_force(sources, targets, k, exclude_self):
        def haversine_km(a, b):
            (lat, lon), (other_lat, other_lon) = np.radians(a), np.radians(b)
            lon_term = (
                math.cos(lat)
                * math.cos(other_lat)
                * math.sin((lon - other_lon) / 2) ** 2
            )
            half_chord = math.sqrt(math.sin((lat - other_lat) / 2) ** 2 + lon_term)
            return 2 * EARTH_RADIUS_KM * math.asin(min(half_chord, 1))

        for source_id, *origin in sources:
            excluded_id = source_id if exclude_self else None
            candidates = [
                (other_id, haversine_km(origin, coords))
                for other_id, *coords in targets
                if other_id != excluded_id
            ]
            candidates.sort(key=lambda pair: (round(pair[1], 9), pair[0]))
            for position, (target_id, distance) in enumerate(candidates[:k], 1):
                yield source_id, position, target_id, distance

    @pytest.fixture(scope="class")
    @classmethod
    def points(cls):
        """Return global points plus a dense cluster, duplicates, the poles and the antimeridian."""
        rng = random.Random(3)
        coords = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(120)]
        coords += [(rng.gauss(-34, 1e-5), rng.gauss(151, 1e-5)) for _ in range(150)]
        coords += [(10.0, 10.0)] * 130 + [
            (90.0, 0.0),
            (-90.0, 7.0),
            (0.0, 180.0),
            (0.0, -179.9),
        ]
        rng.shuffle(coords)
        return [(point_id, *lat_lon) for point_id, lat_lon in enumerate(coords)]

    def test_nearest_neighbour_self_join(self, spark, either_plan, points):
        df = create_local_df(spark, points, self.SCHEMA)
        with session_settings(spark, NO_COALESCING):
            result = nearest_targets(df, df, 5, exclude_self=True)
        assert_rows_equal(result, self.brute_force(points, points, 5, True))

    @pytest.mark.parametrize(("n_targets", "k"), [(0, 1), (3, 5), (400, 20)])
    def test_handles_few_targets_and_large_k(self, spark, points, n_targets, k):
        sources = points[-30:]
        targets = points[:n_targets]
        dfs = (create_local_df(spark, rows, self.SCHEMA) for rows in (sources, targets))
        assert_rows_equal(
            nearest_targets(*dfs, k), self.brute_force(sources, targets, k, False)
        )


class TestGraphs:
    def test_connected_components_of_chain_star_and_cycles(self, spark):
        chain = [(node, node + 1) for node in range(300)]
        star = [(leaf, 1000) for leaf in range(1001, 1200)]
        edges = [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)]
        with session_settings(spark, {MAX_GROUP_ROWS.setting: "40"}):
            labels = connected_components(
                create_local_df(spark, edges, "node int, other int")
            )
        members = defaultdict(list)
        for node, component in labels.collect():
            members[component].append(node)
        expected = [list(range(301)), list(range(1000, 1200)), [2000, 2001], [3000]]
        assert sorted(map(sorted, members.values())) == expected

    def test_means_propagate_without_overwriting_assigned_values(self, spark):
        seeds = create_local_df(
            spark, [("a", 1.0), ("b", 3.0)], "node string, value double"
        )
        node_pairs = ["ca", "cb", "cd", "dc", "ed", "ef", "fe", "xy", "yx"]
        edges = create_local_df(
            spark, map(tuple, node_pairs), "node string, other string"
        )
        imputed = [("c", 2, 1, 2), ("d", 2, 2, 1), ("e", 2, 3, 1), ("f", 2, 4, 1)]
        assert_rows_equal(
            propagate_means(seeds, edges), [("a", 1, 0, 0), ("b", 3, 0, 0), *imputed]
        )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_fuzzy_match_finds_all_pairs_within_edit_distance(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "abé\U0001f3e0"

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        return text

    lengths = [0, 1, 2, 3, 4, 4, 5, 9, *range(SHORT_TEXT - 1, SHORT_TEXT + 3), 70]
    candidates = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    queries = {
        apply_random_edits(text) for text in sorted(candidates) for _ in range(15)
    }
    pairs = [
        (query, text, edit_distance(query, text))
        for query in queries
        for text in candidates
    ]
    result = find_similar_texts(
        create_local_df(spark, zip([*queries, None]), "query string"),
        create_local_df(spark, zip([*candidates, *candidates]), "text string"),
        max_edits,
    )
    assert_rows_equal(result, [pair for pair in pairs if pair[2] <= max_edits])


@pytest.mark.parametrize("block_rows", [20, 1000])
def test_skyline_with_large_pareto_front(spark, block_rows):
    rng = random.Random(5)
    xy_pairs = [(rng.randrange(10), rng.randrange(10)) for _ in range(300)]
    points = [(x, y, 20 - x - y - rng.randrange(3)) for x, y in xy_pairs] + [
        (9, 9, 2)
    ] * 150
    dominated = {
        p for p in points for q in set(points) if q != p and all(map(ge, q, p))
    }
    expected = [point for point in points if point not in dominated]
    df = create_local_df(spark, points, "x int, y int, z int")
    assert_rows_equal(
        skyline(df, [F.col(axis) for axis in "xyz"], block_rows), expected
    )
