"""Public transport commutes: walking time to the nearest stop plus scheduled travel time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.config import Anchor, Box
from areascore.functions.geo import in_box, km_to_anchor
from areascore.functions.parsing import parse_clock_seconds
from areascore.operators.containment import has_valid_rings, points_in_polygons
from areascore.operators.joins import left_join_all, lookup_join
from areascore.operators.nearest import nearest_targets
from areascore.runtime.scratch import IterationCheckpointer, materialize

WALK_MINUTES_PER_KM = 12
GLOBAL_BOUNDS = Box(lat_min=-90, lat_max=90, lon_min=-180, lon_max=180)


def get_served_stops(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return stops with valid coordinates and at least one trip, adding ``n_trips``."""
    trip_counts = stop_times.groupBy("stop_id").agg(
        F.count_distinct("trip_id").alias("n_trips")
    )
    valid_stops = stops.filter(
        in_box(F.col("stop_lat"), F.col("stop_lon"), GLOBAL_BOUNDS)
    )
    return materialize(valid_stops.join(trip_counts, "stop_id"))


def find_nearest_stops(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Find each suburb point's nearest served stop and walking time; null if no stop is served."""
    targets = stops.select("stop_id", "stop_lat", "stop_lon").toDF("id", "lat", "lon")
    nearest = nearest_targets(points, targets, 1).withColumnRenamed(
        "target_id", "stop_id"
    )
    with_trip_counts = lookup_join(
        nearest, stops.select("stop_id", "n_trips"), ["stop_id"], "left"
    )
    return points.join(with_trip_counts, "id", "left").select(
        F.col("id").alias("suburb_id"),
        "stop_id",
        "distance_km",
        (F.col("distance_km") * WALK_MINUTES_PER_KM).alias("walk_minutes"),
        "n_trips",
    )


def count_service_by_suburb(
    shapes: DataFrame,
    stops: DataFrame,
    stop_times: DataFrame,
    morning_seconds: tuple[int, int],
) -> DataFrame:
    """Count the served stops inside each suburb's ``rings`` and the distinct trips serving them.

    Counts are 0 for suburbs with no stops, and null if the rings are missing or invalid.
    """
    points = stops.select("stop_id", "stop_lon", "stop_lat").toDF(
        "stop_id", "lon", "lat"
    )
    in_morning = parse_clock_seconds(F.col("departure_time")).between(*morning_seconds)
    stop_events = lookup_join(stop_times, points, ["stop_id"]).withColumnRenamed(
        "trip_id", "id"
    )
    events_by_metric = {
        "n_trips": stop_events,
        "n_morning_trips": stop_events.filter(in_morning),
    }
    polygon_counts = points_in_polygons(points, shapes, "suburb_id", events_by_metric)
    service_counts = polygon_counts.withColumnRenamed("n_points", "n_stops")
    validity = shapes.select(
        "suburb_id", has_valid_rings(F.col("rings")).alias("is_whole")
    )
    count_cols = (
        F.when(F.col("is_whole"), F.coalesce(name, F.lit(0))).alias(name)
        for name in ("n_stops", "n_trips", "n_morning_trips")
    )
    return left_join_all(validity, [service_counts], "suburb_id").select(
        "suburb_id", *count_cols
    )


def compute_transit_commutes(
    points: DataFrame,
    all_stops: DataFrame,
    stop_times: DataFrame,
    anchors: Sequence[Anchor],
    deadline: int,
    radius_km: float,
) -> DataFrame:
    """Compute minutes from each suburb point to each anchor via the point's nearest stop."""
    stops = get_served_stops(all_stops, stop_times)
    destinations = find_destination_stops(stops, anchors, radius_km)
    departures = find_latest_departures(stop_times, destinations, deadline)
    return compute_commute_minutes(
        find_nearest_stops(points, stops), departures, anchors, deadline
    )


def find_destination_stops(
    stops: DataFrame, anchors: Sequence[Anchor], radius_km: float
) -> DataFrame:
    """Return ``anchor`` and ``stop_id`` for the stops within ``radius_km`` of each anchor."""
    lat, lon = F.col("stop_lat"), F.col("stop_lon")
    nearby_anchors = F.array(
        *(F.when(km_to_anchor(lat, lon, a) <= radius_km, a.name) for a in anchors)
    )
    return stops.select(F.explode(nearby_anchors).alias("anchor"), "stop_id").dropna()


def find_latest_departures(
    stop_times: DataFrame, destinations: DataFrame, deadline: int
) -> DataFrame:
    """Find the latest ``leave_seconds`` that meets the deadline, per ``anchor`` and ``stop_id``.

    The search runs backwards from the destinations, for all stops and anchors at once, adding one
    leg per iteration. It converges when no stop gains a later departure, so the number of
    transfers is unlimited. To avoid a self-join on stop times, each trip is reduced to its last
    feasible alighting stop. Each iteration prunes trips whose first arrival is after the
    frontier's latest departure, which excludes most of the day's trips.
    """
    stop_events = _prepare_stop_times(stop_times)
    best = frontier = destinations.withColumn("leave_seconds", F.lit(deadline))
    checkpointer = IterationCheckpointer()
    arrival_cutoff = deadline
    while arrival_cutoff is not None:
        candidates = stop_events.filter(F.col("first_arrival") <= arrival_cutoff)
        with checkpointer.next():
            previous = best.withColumn("before", F.col("leave_seconds"))
            merged = materialize(
                previous.unionByName(
                    _find_feasible_departures(candidates, frontier),
                    allowMissingColumns=True,
                )
                .groupBy("anchor", "stop_id")
                .agg(
                    F.max("leave_seconds").alias("leave_seconds"),
                    F.max("before").alias("before"),
                )
            )
        best = merged.drop("before")
        frontier = merged.filter(
            ~F.col("leave_seconds").eqNullSafe(F.col("before"))
        ).drop("before")
        (arrival_cutoff,) = frontier.agg(F.max("leave_seconds")).first()
    # Cap destination stops at the deadline, even if bad timetable data gives a later departure.
    deadline_caps = destinations.withColumn("leave_seconds", F.lit(deadline))
    grouped = best.unionByName(deadline_caps).groupBy("anchor", "stop_id")
    return grouped.agg(F.min("leave_seconds").alias("leave_seconds"))


def compute_commute_minutes(
    nearest_stops: DataFrame,
    departures: DataFrame,
    anchors: Sequence[Anchor],
    deadline: int,
) -> DataFrame:
    """Compute minutes from each suburb to each anchor by the deadline; null if unreachable."""
    commutes = nearest_stops.withColumn(
        "anchor", F.explode(F.lit([anchor.name for anchor in anchors]))
    )
    minutes = F.col("walk_minutes") + (deadline - F.col("leave_seconds")) / 60
    return lookup_join(commutes, departures, ["anchor", "stop_id"], "left").select(
        "suburb_id",
        "anchor",
        "stop_id",
        "leave_seconds",
        minutes.alias("commute_minutes"),
    )


def _prepare_stop_times(stop_times: DataFrame) -> DataFrame:
    """Materialize stop times in seconds, sorted by trip ``first_arrival`` for data skipping."""
    stop_events = stop_times.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        parse_clock_seconds(F.col("arrival_time")).alias("arrival"),
        parse_clock_seconds(F.col("departure_time")).alias("departure"),
    )
    first_arrivals = stop_events.groupBy("trip_id").agg(
        F.min("arrival").alias("first_arrival")
    )
    return materialize(
        lookup_join(stop_events, first_arrivals, ["trip_id"]).sortWithinPartitions(
            "first_arrival"
        )
    )


def _find_feasible_departures(
    stop_events: DataFrame, target_stops: DataFrame
) -> DataFrame:
    """Find all departures that reach a target stop in time without a transfer."""
    last_exits = (
        lookup_join(stop_events, target_stops, ["stop_id"])
        .filter(F.col("arrival") <= F.col("leave_seconds"))
        .groupBy("anchor", "trip_id")
        .agg(F.max("stop_sequence").alias("last_exit"))
    )
    return (
        lookup_join(stop_events, last_exits, ["trip_id"])
        .filter(
            (F.col("stop_sequence") < F.col("last_exit"))
            & F.col("departure").isNotNull()
        )
        .select("anchor", "stop_id", F.col("departure").alias("leave_seconds"))
    )
