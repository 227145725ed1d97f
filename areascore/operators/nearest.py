"""An exact k-nearest-neighbour join on the sphere, with no distance limit.

The targets are sorted along a Z-order curve and packed into a tree of blocks with a fan-out of 16,
each with a bounding box. Sources traverse the tree top-down, one equi-join per level, pruning
blocks that cannot contain one of their nearest targets. Blocks are balanced by row count rather
than area, so dense regions cost no more than sparse ones, and the work per source is logarithmic
in the number of targets.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascore.functions.geo import haversine_km, unit_vector, z_order
from areascore.functions.measures import rounded_sort_key, strict_row_sum
from areascore.operators.joins import lookup_join
from areascore.operators.ranking import range_sort_with_index, top_rows_per_group
from areascore.runtime.limits import spread

AXES = ("x", "y", "z")
BITS_PER_LEVEL = 4
# Unit-sphere tolerance (a few micrometres on Earth) that keeps targets whose rounded distances tie.
TIE_MARGIN = 1e-12


def nearest_targets(
    sources: DataFrame, targets: DataFrame, k: int, *, exclude_self: bool = False
) -> DataFrame:
    """Return the ``k`` targets nearest to each source, or all targets if there are fewer.

    Both inputs must have a unique ``id`` and valid ``lat`` and ``lon``. Returns ``id``,
    ``position``, ``target_id`` and ``distance_km``. Ties are broken by the smaller target id. With
    ``exclude_self``, a target with the same id as the source is excluded.
    """
    num_neighbours = k + 1 if exclude_self else k
    indexed_targets, num_levels = _assign_curve_slots(targets, num_neighbours)
    frontier = (
        spread(sources.select("id", "lat", "lon"), "id")
        .withColumns(
            {**unit_vector(F.col("lat"), F.col("lon")), "reach": F.lit(math.inf)}
        )
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(2**BITS_PER_LEVEL - 1)))
        )
    )
    for level in range(num_levels - 2, 0, -1):
        frontier = _descend(
            frontier,
            _build_bounding_boxes(indexed_targets, level, num_neighbours),
            num_neighbours,
        )

    chord = F.sqrt(
        strict_row_sum((F.col(f"target_{axis}") - F.col(axis)) ** 2 for axis in AXES)
    )
    points = indexed_targets.withColumn("block", _block_id(1))
    pairs = lookup_join(frontier, points, ["block"], costly_rows=True)
    pairs = pairs.filter(chord <= F.col("reach"))
    if exclude_self:
        pairs = pairs.filter(F.col("id") != F.col("target_id"))
    distance = haversine_km(
        F.col("lat"), F.col("lon"), F.col("target_lat"), F.col("target_lon")
    )
    pair_distances = pairs.select("id", "target_id", distance.alias("distance_km"))
    order = [rounded_sort_key(F.col("distance_km")), "target_id"]
    nearest = top_rows_per_group(pair_distances, ["id"], order, k)
    return nearest.select("id", "position", "target_id", "distance_km")


def _assign_curve_slots(
    targets: DataFrame, num_neighbours: int
) -> tuple[DataFrame, int]:
    """Return the targets with a ``slot`` index along the Z-order curve, and the tree depth."""
    # Among targets with identical coordinates, only those with the smallest ids can be selected.
    candidates = top_rows_per_group(targets, ["lat", "lon"], ["id"], num_neighbours)
    lat, lon = F.col("lat"), F.col("lon")
    columns = {"id": F.col("id"), "lat": lat, "lon": lon, **unit_vector(lat, lon)}
    target_columns = (value.alias(f"target_{name}") for name, value in columns.items())
    encoded = candidates.select(*target_columns, z_order(lat, lon).alias("curve"))
    sorted_targets = range_sort_with_index(
        encoded, ["curve", "target_lat", "target_lon"]
    )
    max_indices = sorted_targets.agg(F.max("_run"), F.max("_row")).first()
    run_bits, row_bits = ((value or 0).bit_length() for value in max_indices)
    slot = F.shiftleft(F.col("_run").cast("bigint"), row_bits) + F.col("_row")
    indexed_targets = sorted_targets.withColumn("slot", slot).drop(
        "curve", "_run", "_row"
    )
    return indexed_targets, math.ceil((run_bits + row_bits) / BITS_PER_LEVEL)


def _block_id(level: int) -> Column:
    return F.shiftright("slot", BITS_PER_LEVEL * level)


def _build_bounding_boxes(
    indexed_targets: DataFrame, level: int, num_neighbours: int
) -> DataFrame:
    """Return each ``child`` block at ``level`` with its parent ``block`` and two bounding boxes.

    One box covers all of the child's targets. The other covers its witnesses, the first
    ``num_neighbours`` targets, which are used to bound the search radius.
    """
    is_witness = F.col("slot") % 2 ** (BITS_PER_LEVEL * level) < num_neighbours
    coordinates = {axis: F.col(f"target_{axis}") for axis in AXES}
    coordinates |= {
        f"witness_{axis}": F.when(is_witness, coordinates[axis]) for axis in AXES
    }
    return indexed_targets.groupBy(
        _block_id(level + 1).alias("block"), _block_id(level).alias("child")
    ).agg(
        F.count_if(is_witness).alias("n_witnesses"),
        *(F.min(value).alias(f"{name}_min") for name, value in coordinates.items()),
        *(F.max(value).alias(f"{name}_max") for name, value in coordinates.items()),
    )


def _descend(frontier: DataFrame, boxes: DataFrame, num_neighbours: int) -> DataFrame:
    """Replace each source's blocks with the child blocks within its search radius, ``reach``.

    If a block has ``num_neighbours`` witnesses, the distance to the farthest corner of their
    bounding box is an upper bound on the search radius.
    """

    def axis_offsets(prefix: str) -> list[tuple[Column, Column]]:
        """Return the source's signed distance below the box minimum and above its maximum, per axis."""
        return [
            (
                F.col(f"{prefix}{axis}_min") - F.col(axis),
                F.col(axis) - F.col(f"{prefix}{axis}_max"),
            )
            for axis in AXES
        ]

    min_dist = F.sqrt(
        strict_row_sum(F.greatest(*pair, F.lit(0.0)) ** 2 for pair in axis_offsets(""))
    )
    max_dist = F.sqrt(
        strict_row_sum(F.least(*pair) ** 2 for pair in axis_offsets("witness_"))
    )
    radius = F.least(
        "reach", F.when(F.col("n_witnesses") == num_neighbours, max_dist + TIE_MARGIN)
    )
    within_radius = F.col("near") <= F.col("reach")
    return (
        lookup_join(frontier, boxes, ["block"], costly_rows=True)
        .withColumns({"block": F.col("child"), "near": min_dist, "reach": radius})
        .select(*frontier.columns, "near")
        .filter(within_radius)
        .withColumn("reach", F.min("reach").over(Window.partitionBy("id")))
        .filter(within_radius)
        .drop("near")
    )
