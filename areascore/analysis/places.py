"""Spatial analysis of suburbs: official regions, nearest neighbours and commute distances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.config import Anchor, Settings
from areascore.functions.measures import rounded_sort_key
from areascore.functions.parsing import nan_to_null
from areascore.functions.text import quote_name
from areascore.operators.graph import connected_components, propagate_means
from areascore.operators.joins import lookup_join
from areascore.operators.nearest import nearest_targets
from areascore.operators.scaling import with_scores
from areascore.runtime.scratch import materialize
from areascore.stages.commute import distance_to

# Land areas, in square kilometres, are compared to the nearest square metre.
AREA_DECIMALS = 6
# Polygons below this area, in square degrees, have no meaningful centroid.
MIN_POLYGON_AREA = 1e-12


def get_suburb_points(suburbs: DataFrame) -> DataFrame:
    """Project suburbs to the ``id``, ``lat``, ``lon`` schema used by nearest-neighbour joins."""
    return suburbs.select("suburb_id", "centroid_lat", "centroid_lon").toDF(
        "id", "lat", "lon"
    )


def compute_centroids(shapes: DataFrame) -> DataFrame:
    """Return each suburb's midpoint and the centroid of its ``rings`` (shoelace formula).

    Ring areas are signed by winding order, which handles both holes and islands. Coordinates are
    taken relative to the midpoint to avoid the precision loss of summing in absolute degrees.
    The centroid is null if the rings contain a missing value or enclose no area.
    """
    ring_size = F.size("ring")
    next_vertices = F.concat(
        F.slice("ring", 2, ring_size), F.slice("ring", 1, 1)
    ).alias("following")
    edges = (
        shapes.withColumnsRenamed(
            {"centroid_lat": "mid_lat", "centroid_lon": "mid_lon"}
        )
        .select(
            "suburb_id", "mid_lat", "mid_lon", F.explode_outer("rings").alias("ring")
        )
        .withColumn("is_empty", ring_size.eqNullSafe(0))
        .select(
            "*",
            F.inline_outer(F.arrays_zip("ring", next_vertices)).alias("start", "end"),
        )
    )
    mid_lat = F.col("mid_lat")
    mid_lon = F.col("mid_lon")
    x0 = F.col("start.lon") - mid_lon
    x1 = F.col("end.lon") - mid_lon
    y0 = F.col("start.lat") - mid_lat
    y1 = F.col("end.lat") - mid_lat
    signed_area = nan_to_null((x0 * y1 - x1 * y0) / 2)
    is_valid = F.every(signed_area.isNotNull() | F.col("is_empty"))
    area = F.when(
        is_valid & (F.abs(F.sum(signed_area)) >= MIN_POLYGON_AREA), F.sum(signed_area)
    )
    return edges.groupBy("suburb_id", mid_lat, mid_lon).agg(
        (mid_lat + F.sum(signed_area * (y0 + y1) / 3) / area).alias("true_lat"),
        (mid_lon + F.sum(signed_area * (x0 + x1) / 3) / area).alias("true_lon"),
    )


def get_primary_regions(mesh_blocks: DataFrame) -> DataFrame:
    """Return each suburb's mesh block count and the region and council with most of its area."""
    suburb = "sal_code_2021"
    region = "gccsa_code_2021"
    council = "lga_code_2021"
    land_area = F.sum(F.greatest(nan_to_null(F.col("area_albers_sqkm")), F.lit(0.0)))
    overlaps = mesh_blocks.groupingSets(
        [[suburb, region], [suburb, council]], suburb, region, council
    ).agg(
        F.count("*").alias("n_blocks"),
        rounded_sort_key(land_area, AREA_DECIMALS).alias("land"),
        (F.grouping(council) == 1).alias("is_region"),
    )

    def max_by_area(code_col: str) -> Column:
        candidate = F.when(
            F.col(code_col).isNotNull(), F.struct(-F.col("land"), code_col)
        )
        return F.min(candidate)[code_col]

    return overlaps.groupBy(F.col(suburb).alias("suburb_id")).agg(
        F.sum(F.when(F.col("is_region"), F.col("n_blocks"))).alias("n_blocks"),
        max_by_area(region).alias("gccsa_code"),
        max_by_area(council).alias("lga_code"),
    )


def check_scope_agreement(
    boundaries: DataFrame, regions: DataFrame, metro_region: str
) -> DataFrame:
    """Classify each boundary record as in the scope box, the official region, both or neither."""
    in_box = F.col("in_scope")
    in_region = F.col("gccsa_code") == metro_region
    agreement = (
        F.when(in_box & in_region, "both")
        .when(in_box, "box_only")
        .when(in_region, "region_only")
        .otherwise("neither")
    )
    with_regions = boundaries.join(regions, "suburb_id", "left").fillna(
        0, subset="n_blocks"
    )
    return with_regions.select(*regions.columns, agreement.alias("verdict"))


def score_commutes(
    suburbs: DataFrame, anchors: Sequence[Anchor], settings: Settings
) -> DataFrame:
    """Compute minutes to each anchor and score the nearest 0-100, breaking ties by anchor order."""
    minutes = {
        f"minutes_{a.name}": distance_to(a) * settings.minutes_per_km for a in anchors
    }
    if not anchors or len(minutes) < len(anchors):
        raise ValueError("give at least one anchor, and each its own name")
    times = F.array(*map(quote_name, minutes))
    rounded = F.transform(times, lambda time: rounded_sort_key(time))
    best_index = F.array_position(rounded, F.array_min(rounded)).cast("int")
    commutes = (
        suburbs.withColumns(minutes)
        .select("suburb_id", *map(quote_name, minutes))
        .withColumn(
            "best_anchor", F.element_at(F.lit([a.name for a in anchors]), best_index)
        )
        .withColumn("best_minutes", F.array_min(times))
        .withColumn("commute_raw", -F.col("best_minutes"))
    )
    return with_scores(commutes, {"commute_norm": "commute_raw"}, settings.clip).drop(
        "commute_raw"
    )


def neighbours(query_suburbs: DataFrame, suburbs: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest ``suburbs`` for each query suburb, excluding itself."""
    nearest = nearest_targets(
        get_suburb_points(query_suburbs),
        get_suburb_points(suburbs),
        k,
        exclude_self=True,
    )
    return nearest.withColumnsRenamed({"id": "suburb_id", "target_id": "neighbour_id"})


def cluster_affordable_suburbs(
    suburbs: DataFrame, prices: DataFrame, budget: int, k: int
) -> DataFrame:
    """Cluster suburbs within budget into belts: connected components of the neighbour graph.

    The neighbour search covers all suburbs, so those over budget can split but not connect belts.
    """
    within_budget = prices.filter(F.col("median_sale_price_12m") <= budget)
    affordable = materialize(suburbs.join(within_budget, "suburb_id"))
    edges = _build_neighbour_edges(affordable, suburbs, k)
    edges = lookup_join(
        edges, affordable.select("suburb_id").toDF("other"), ["other"], "left_semi"
    )
    components = connected_components(edges).toDF("suburb_id", "component")
    labelled = materialize(
        affordable.join(components, "suburb_id", "left").select(
            "suburb_id",
            "n_sales_12m",
            F.coalesce("component", "suburb_id").alias("component"),
        )
    )
    belts = labelled.groupBy("component").agg(
        F.min("suburb_id").alias("belt_id"),
        F.count("*").alias("belt_size"),
        F.sum("n_sales_12m").alias("belt_sales_12m"),
    )
    return lookup_join(labelled, belts, ["component"]).drop("component", "n_sales_12m")


def impute_growth(suburbs: DataFrame, prices: DataFrame, k: int) -> DataFrame:
    """Iteratively impute missing growth as the mean of neighbours that already have a value."""
    growth = prices.select("suburb_id", F.col("price_5yr_cagr").alias("value"))
    with_growth = materialize(suburbs.join(growth, "suburb_id", "left"))
    observed = with_growth.dropna(subset="value").withColumnRenamed("suburb_id", "node")
    propagated = propagate_means(
        observed,
        _build_neighbour_edges(
            with_growth.filter(F.col("value").isNull()), with_growth, k
        ),
    )
    imputed = propagated.toDF("suburb_id", "growth", "fill_round", "n_sources")
    return with_growth.select("suburb_id").join(imputed, "suburb_id", "left")


def _build_neighbour_edges(
    query_suburbs: DataFrame, suburbs: DataFrame, k: int
) -> DataFrame:
    return (
        neighbours(query_suburbs, suburbs, k)
        .select("suburb_id", "neighbour_id")
        .toDF("node", "other")
    )
