"""Geospatial jobs: suburb locations, nearest neighbours and commute times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from areascore.analysis import places, transit
from areascore.config import (
    BUSINESS_CENTRES,
    DEFAULT_SETTINGS,
    METRO_REGION,
    Anchor,
    Settings,
)
from areascore.plans.study import Study
from areascore.sources.tables import (
    MESH_BLOCKS,
    SUBURB_BOUNDARIES,
    TRANSIT_STOP_TIMES,
    TRANSIT_STOPS,
)
from areascore.stages.suburbs import with_location_and_scope, filter_suburbs_in_scope

NEIGHBOURS = 5
ARRIVAL_RADIUS_KM = 1.0
SEVEN_O_CLOCK, NINE_O_CLOCK = 7 * 3600, 9 * 3600


def crosswalk_scope(
    spark: SparkSession,
    data_dir: str,
    *,
    metro_region: str = METRO_REGION,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Map suburbs to their official region and council, flagging scope bounding box mismatches."""
    analysis = Study(spark, data_dir, settings)
    suburbs = with_location_and_scope(analysis.read(SUBURB_BOUNDARIES), settings)
    regions = places.get_primary_regions(analysis.read(MESH_BLOCKS))
    return places.check_scope_agreement(suburbs, regions, metro_region)


def polygon_centroids(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each suburb's polygon centroid and the bounding box midpoint that approximates it."""
    boundaries = Study(spark, data_dir, needs=["rings"]).read(SUBURB_BOUNDARIES)
    return places.compute_centroids(
        filter_suburbs_in_scope(boundaries, settings, "rings")
    )


def nearest_suburbs(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NEIGHBOURS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find each suburb's exact ``k`` nearest neighbours, with no distance limit."""
    suburbs = Study(spark, data_dir, settings).suburbs
    return places.neighbours(suburbs, suburbs, k)


def affordable_belts(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NEIGHBOURS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster neighbouring suburbs within budget into connected components."""
    analysis = Study(spark, data_dir, settings)
    return places.cluster_affordable_suburbs(
        analysis.suburbs, analysis.prices, settings.budget, k
    )


def growth_gap_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NEIGHBOURS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each suburb's price growth, imputed from its neighbours if it has too few sales."""
    analysis = Study(spark, data_dir, settings)
    return places.impute_growth(analysis.suburbs, analysis.prices, k)


def dual_anchor_commute(
    spark: SparkSession,
    data_dir: str,
    *,
    anchors: Sequence[Anchor] = BUSINESS_CENTRES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the commute pillar against the nearest of several business centres."""
    return places.score_commutes(
        Study(spark, data_dir, settings).suburbs, anchors, settings
    )


def nearest_transit_stop(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each suburb's nearest served stop, with a walking estimate and the stop's trip count."""
    analysis = Study(spark, data_dir, settings)
    stops = transit.get_served_stops(
        analysis.read(TRANSIT_STOPS), analysis.read(TRANSIT_STOP_TIMES)
    )
    return transit.find_nearest_stops(places.get_suburb_points(analysis.suburbs), stops)


def timetable_commute(
    spark: SparkSession,
    data_dir: str,
    *,
    anchors: Sequence[Anchor] = BUSINESS_CENTRES,
    arrive_by_seconds: int = NINE_O_CLOCK,
    arrival_radius_km: float = ARRIVAL_RADIUS_KM,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute scheduled travel time per suburb and business centre, with unlimited transfers."""
    analysis = Study(spark, data_dir, settings)
    timetable = analysis.read(TRANSIT_STOPS), analysis.read(TRANSIT_STOP_TIMES)
    points = places.get_suburb_points(analysis.suburbs)
    return transit.compute_transit_commutes(
        points, *timetable, anchors, arrive_by_seconds, arrival_radius_km
    )


def suburb_transit_service(
    spark: SparkSession,
    data_dir: str,
    *,
    morning_seconds: tuple[int, int] = (SEVEN_O_CLOCK, NINE_O_CLOCK),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the stops, trips and morning trips within each suburb's boundary.

    Low counts for a central suburb indicate that its straight-line commute score is too high.
    """
    analysis = Study(spark, data_dir, settings, ["rings"])
    polygons = filter_suburbs_in_scope(
        analysis.read(SUBURB_BOUNDARIES), settings, "rings"
    )
    stop_times = analysis.read(TRANSIT_STOP_TIMES)
    stops = transit.get_served_stops(analysis.read(TRANSIT_STOPS), stop_times)
    return transit.count_service_by_suburb(polygons, stops, stop_times, morning_seconds)
