"""Point-in-polygon spatial join that uses a grid index to avoid a cross join.

Each polygon is assigned to the cell containing the south-west corner of its bounding box, at a
grid level whose cells are larger than that box. Each point is replicated to the four cells per
level whose polygons could contain it, so matches are found and counted within a task. Where
polygons overlap, matching pairs far outnumber the input rows, but are never shuffled or stored.
"""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from areascore.functions.arrays import constant_array
from areascore.functions.parsing import nan_to_null
from areascore.operators.joins import measured_join
from areascore.runtime.limits import MAX_GROUP_ROWS, SHUFFLE_PARTITIONS, is_small_input
from areascore.runtime.scratch import materialize

# A point within this many degrees of a ring counts as on the boundary.
EDGE_TOLERANCE = 1e-12
# Cell size is 4**level degrees. The smallest cells are about six kilometres wide.
FINEST_LEVEL = -2
AXIS_LIMITS = {"lon": 180.0, "lat": 90.0}
CELL_KEY = ("_level", "_lon_cell", "_lat_cell")
# Number of edge-point pairs that a task tests per batch.
EDGE_TESTS_PER_BATCH = 2**19


def has_valid_rings(rings: Column) -> Column:
    """Check that there is at least one ring, and no ring, point or coordinate is null or NaN."""

    def is_valid_point(point: Column) -> Column:
        return (
            nan_to_null(point["lon"]).isNotNull()
            & nan_to_null(point["lat"]).isNotNull()
        )

    return F.coalesce(
        (F.size(rings) > 0) & F.forall(F.flatten(rings), is_valid_point), F.lit(False)
    )


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, key: str, id_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Match each point (``lon``, ``lat``) to every polygon (``rings``) that contains it.

    For each polygon ``key``, returns ``n_points`` and one column per entry in ``id_tables``
    (``lon``, ``lat`` and an integer ``id``) with the count of distinct ids inside.
    Keys with no matches are omitted.

    A point is inside if an odd number of rings enclose it (even-odd rule) or it lies on a ring.
    Open rings are closed implicitly, and rings with fewer than three vertices are ignored.
    """
    spark = points.sparkSession
    shapes = materialize(_assign_grid_cells(polygons, key))
    count_cols = ["n_points", *id_tables]
    sources = [points.withColumn("id", F.lit(None)), *id_tables.values()]
    columns = *(F.col(axis).cast("double") for axis in AXIS_LIMITS), F.col("id").cast(
        "bigint"
    )
    tagged = (
        df.select(*columns, F.lit(kind).alias("kind"))
        for kind, df in enumerate(sources)
    )
    all_points = materialize(
        reduce(DataFrame.union, tagged).dropna(subset=list(AXIS_LIMITS))
    )

    # Safe to collect: there are at most eight levels.
    levels = [value for (value,) in shapes.select("_level").distinct().collect()]
    probes = all_points.withColumn("_level", F.explode(constant_array(levels, "int")))
    for axis in AXIS_LIMITS:
        cell = _cell(_clamp_coordinate(F.col(axis), axis))
        probes = probes.withColumn(f"_{axis}_cell", F.explode(F.array(cell - 1, cell)))

    # Repartition explicitly: AQE would size these partitions by bytes, not by pairs to test.
    n_cores = spark.sparkContext.defaultParallelism
    block_key = (*CELL_KEY, "_share", "_slice")
    n_tasks = (
        n_cores
        if is_small_input(all_points)
        else max(n_cores, SHUFFLE_PARTITIONS.get(spark))
    )
    left, right = (
        df.repartition(n_tasks, *block_key).groupBy(*block_key)
        for df in _split_skewed_cells(shapes, probes)
    )
    schema = StructType(
        [shapes.schema["_key"], StructField("n", ArrayType(LongType()))]
    )
    counts = left.cogroup(right).applyInArrow(
        lambda block_shapes, block_probes: _count_block(
            block_shapes, block_probes, len(count_cols)
        ),
        schema,
    )
    totals = (
        F.sum(F.col("n")[kind]).alias(name) for kind, name in enumerate(count_cols)
    )
    return counts.groupBy(F.col("_key").alias(key)).agg(*totals)


def _assign_grid_cells(polygons: DataFrame, key: str) -> DataFrame:
    """Return the valid ``_shapes``, vertex count (``_n_corners``) and grid cell per ``_key``."""
    rings = F.filter("rings", lambda ring: F.size(ring) >= 3)
    valid_polygons = polygons.filter(
        has_valid_rings(F.col("rings")) & (F.size(rings) > 0)
    )
    shapes = valid_polygons.groupBy(F.col(key).alias("_key")).agg(
        F.collect_list(rings).alias("_shapes")
    )
    vertices = F.flatten(F.flatten("_shapes"))
    mins = {}
    spans = []
    for axis in AXIS_LIMITS:
        mins[axis] = _clamp_coordinate(
            F.array_min(vertices[axis]) - 2 * EDGE_TOLERANCE, axis
        )
        spans.append(
            _clamp_coordinate(F.array_max(vertices[axis]) + 2 * EDGE_TOLERANCE, axis)
            - mins[axis]
        )
    level = F.ceil(F.log2(F.greatest(*spans) + EDGE_TOLERANCE) / 2)
    cells = {f"_{axis}_cell": _cell(minimum) for axis, minimum in mins.items()}
    with_level = shapes.withColumn(
        "_level", F.greatest(level, F.lit(FINEST_LEVEL)).cast("int")
    )
    return with_level.withColumns({**cells, "_n_corners": F.size(vertices)})


def _split_skewed_cells(
    shapes: DataFrame, probes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed cells, pairing each shape bucket (``_share``) with each probe bucket (``_slice``).

    All probes with the same id go to one bucket, so distinct counts can be summed across buckets.
    """
    row_limit = MAX_GROUP_ROWS.get(shapes.sparkSession)
    n_shape_buckets = F.least(F.ceil(F.sum("_n_corners") / row_limit), F.count("*"))
    shape_buckets = shapes.groupBy(*CELL_KEY).agg(n_shape_buckets.alias("_shares"))
    probe_buckets = probes.groupBy(*CELL_KEY).agg(
        F.ceil(F.count("*") / row_limit).alias("_slices")
    )
    bucket_counts = materialize(shape_buckets.join(probe_buckets, list(CELL_KEY)))

    def salt_and_replicate(
        df: DataFrame, row_hash: Column, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted = measured_join(df, bucket_counts, CELL_KEY).withColumn(
            salt_col, F.pmod(row_hash, F.col(f"{salt_col}s"))
        )
        other_salts = F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1))
        return salted.withColumn(other_salt_col, other_salts).drop("_shares", "_slices")

    probe_hash = F.when(F.col("kind") == 0, F.xxhash64(*AXIS_LIMITS)).otherwise(
        F.xxhash64("id")
    )
    return (
        salt_and_replicate(shapes, F.xxhash64("_key"), "_share", "_slice"),
        salt_and_replicate(probes, probe_hash, "_slice", "_share"),
    )


def _clamp_coordinate(degrees: Column, axis: str) -> Column:
    return F.least(
        F.greatest(degrees, F.lit(-AXIS_LIMITS[axis])), F.lit(AXIS_LIMITS[axis])
    )


def _cell(degrees: Column) -> Column:
    return F.floor(degrees / F.pow(4, "_level"))


def _count_block(shapes: pa.Table, probes: pa.Table, n_kinds: int) -> pa.Table:
    """Count the probes inside each ``_key``'s shapes: rows for kind 0, distinct ids otherwise."""
    counts = np.zeros((len(shapes), n_kinds), np.int64)
    if len(shapes) and len(probes):
        index = _PointIndex(probes, n_kinds)
        polygons = (per_key := shapes["_shapes"].combine_chunks()).flatten()
        vertices = (rings := polygons.flatten()).flatten()
        shape_offsets, ring_offsets, vertex_offsets = map(
            _offsets, (per_key, polygons, rings)
        )
        next_vertex = np.arange(1, len(vertices) + 1)
        next_vertex[vertex_offsets[1:] - 1] = vertex_offsets[:-1]
        starts = np.array(
            [vertices.field(axis).to_numpy() for axis in AXIS_LIMITS], float
        )
        polygon_edges = np.split(
            np.vstack([starts, starts[:, next_vertex]]),
            vertex_offsets[ring_offsets[1:]],
            1,
        )
        with np.errstate(all="ignore"):
            for row in range(len(shapes)):
                key_edges = polygon_edges[shape_offsets[row] : shape_offsets[row + 1]]
                counts[row] = index.count(
                    np.concatenate([index.inside(edges) for edges in key_edges])
                )
    count_lists = pa.ListArray.from_arrays(
        np.arange(len(shapes) + 1) * n_kinds, counts.ravel()
    )
    return pa.table({"_key": shapes["_key"], "n": count_lists}).filter(
        counts.any(axis=1)
    )


def _offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


class _PointIndex:
    """Index of a block's distinct probe locations by latitude, with their point counts and ids."""

    def __init__(self, probes: pa.Table, n_kinds: int) -> None:
        lon, lat, kind = (probes[name].to_numpy() for name in ("lon", "lat", "kind"))
        locations, location_idx = np.unique(lat + 1j * lon, return_inverse=True)
        self._lat = locations.real.copy()
        self._lon = locations.imag.copy()
        self._n_points = np.bincount(location_idx[kind == 0], minlength=len(locations))
        ids = probes["id"].combine_chunks().dictionary_encode(null_encoding="encode")
        id_codes = ids.indices.to_numpy() * n_kinds + kind
        id_rows = np.flatnonzero(kind)
        id_rows = id_rows[np.argsort(location_idx[id_rows])]
        offsets = np.searchsorted(location_idx[id_rows], np.arange(len(locations) + 1))
        self._visitors = pa.LargeListArray.from_arrays(offsets, id_codes[id_rows])
        self._last_visit = np.empty(len(ids.dictionary) * n_kinds, np.int64)
        self._n_kinds = n_kinds

    def count(self, location_idx: np.ndarray) -> np.ndarray:
        """Return the point count at the given locations, then the distinct id count per kind."""
        id_codes = self._visitors.take(location_idx).values.to_numpy()
        self._last_visit[id_codes] = positions = np.arange(len(id_codes))
        distinct_codes = id_codes[self._last_visit[id_codes] == positions]
        counts = np.bincount(distinct_codes % self._n_kinds, minlength=self._n_kinds)
        counts[0] = self._n_points[location_idx].sum()
        return counts

    def inside(self, edges: np.ndarray) -> np.ndarray:
        """Return location indices inside a polygon. ``edges`` rows are start lon/lat, end lon/lat."""
        (west, south), (east, north) = (
            edges[:2].min(1) - EDGE_TOLERANCE,
            edges[:2].max(1) + EDGE_TOLERANCE,
        )
        band_start = self._lat.searchsorted(south)
        band_end = self._lat.searchsorted(north, "right")
        band_lon = self._lon[band_start:band_end]
        candidates = band_start + np.flatnonzero(
            (band_lon >= west) & (band_lon <= east)
        )
        if not len(candidates):
            return candidates
        lon = self._lon[candidates]
        lat = self._lat[candidates]
        crossings = np.zeros(len(candidates), np.int64)
        on_boundary = np.zeros(len(candidates), bool)
        batch_size = max(EDGE_TESTS_PER_BATCH // len(candidates), 1)
        for start in range(0, edges.shape[1], batch_size):
            crossing_idx, boundary_idx = _cast_rays(
                edges[:, start : start + batch_size], lon, lat
            )
            crossings += np.bincount(crossing_idx, minlength=len(candidates))
            on_boundary[boundary_idx] = True
        return candidates[(crossings % 2 == 1) | on_boundary]


def _cast_rays(
    edges: np.ndarray, lon: np.ndarray, lat: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of points whose eastward ray crosses an edge, and of points on an edge.

    An index appears once per matching edge. ``lat`` must be sorted ascending, so that each edge is
    tested only against the points in its latitude range.
    """
    band_start = lat.searchsorted(np.minimum(edges[1], edges[3]) - 2 * EDGE_TOLERANCE)
    sizes = (
        lat.searchsorted(np.maximum(edges[1], edges[3]) + 2 * EDGE_TOLERANCE, "right")
        - band_start
    )
    point_idx = np.arange(sizes.sum()) + np.repeat(
        band_start - (sizes.cumsum() - sizes), sizes
    )
    start_lon, start_lat, end_lon, end_lat = np.repeat(edges, sizes, axis=1)
    point_lat = lat[point_idx]
    x = lon[point_idx] - start_lon
    y = point_lat - start_lat
    dx, dy = end_lon - start_lon, end_lat - start_lat
    is_crossed = ((start_lat > point_lat) != (end_lat > point_lat)) & ~(
        x >= y * dx / dy
    )
    projection = np.fmin(np.maximum((x * dx + y * dy) / (dx * dx + dy * dy), 0), 1)
    return (
        point_idx[is_crossed],
        point_idx[np.hypot(x - projection * dx, y - projection * dy) <= EDGE_TOLERANCE],
    )
