"""Tests for counting transit stops and trips within synthetic, overlapping suburb boundaries."""

import random

from areascore.analysis.transit import count_service_by_suburb
from areascore.plans.geography import suburb_transit_service
from areascore.runtime.limits import MAX_GROUP_ROWS
from areascore.runtime.session import session_settings
from areascore.sources.tables import SUBURB_BOUNDARIES
from tests.datasets import make_boundary, make_square_ring, write_tables
from tests.support import assert_matches_sql, assert_rows_equal, create_local_df
from tests.task_metrics import task_rows


def make_timetable(points, n_trips):
    stops = [
        {"stop_id": n, "stop_lat": lat, "stop_lon": lon}
        for n, (lat, lon) in enumerate(points)
    ]
    stop_times = [
        {"trip_id": n % n_trips, "stop_sequence": n, "stop_id": n}
        | {"departure_time": f"{8 + 2 * (n % 2)}:00:00"}
        for n in range(len(points))
    ]
    return {"transit_stops": stops, "transit_stop_times": stop_times}


def test_suburb_trip_pairs_are_not_shuffled(spark, tmp_path):
    n = 300
    boundaries = [
        make_boundary(
            str(k), f"S{k}", rings=[make_square_ring(-34, 151, 0.02 + k / 1e5)]
        )
        for k in range(n)
    ]
    points = [(-33.99 + k / 1e5, 151.01) for k in range(n)]
    data_dir = write_tables(
        tmp_path, suburb_boundaries=boundaries, **make_timetable(points, n)
    )
    with task_rows(spark, tmp_path) as tasks:
        service_rows = suburb_transit_service(spark, data_dir).collect()
    assert_rows_equal(service_rows, [(str(k), n, n, n // 2) for k in range(n)])
    assert sum(task.shuffled for task in tasks) < 30 * n


def test_counts_are_exact_with_skewed_cells_and_mixed_polygon_sizes(
    spark, either_plan, tmp_path
):
    rng = random.Random(3)

    def make_random_point(max_offset):
        return -34 + rng.uniform(-max_offset, max_offset), 151 + rng.uniform(
            -max_offset, max_offset
        )

    def make_random_ring(max_offset):
        return [
            dict(zip(("lat", "lon"), make_random_point(max_offset)))
            for _ in range(rng.randrange(3, 9))
        ]

    max_offsets = [0.01, 0.03, 0.1, 2, 25]
    boundaries = [
        make_boundary(
            str(k),
            f"S{k}",
            rings=[make_random_ring(max_offset), make_random_ring(max_offset / 2)],
        )
        for k, max_offset in enumerate(max_offsets * 8)
    ]
    points = [make_random_point(max_offset) for max_offset in max_offsets * 30]
    points += [tuple(boundary["rings"][0][0].values()) for boundary in boundaries]
    data_dir = write_tables(
        tmp_path, suburb_boundaries=boundaries, **make_timetable(points, 37)
    )
    with session_settings(spark, {MAX_GROUP_ROWS.setting: "40"}):
        service_df = suburb_transit_service(spark, data_dir)
        assert_matches_sql(service_df, "suburb_transit_service", data_dir)


def test_trip_is_counted_once_for_duplicate_suburb(spark):
    boundaries_ddl = f"suburb_id string, rings {SUBURB_BOUNDARIES.columns['rings']}"
    boundaries_df = create_local_df(
        spark,
        [("1", [make_square_ring(0, 0, 1)]), ("1", [make_square_ring(0, 0, 2)])],
        boundaries_ddl,
    )
    stops_ddl = "stop_id bigint, stop_lat double, stop_lon double"
    stops_df = create_local_df(spark, [(1, 0.5, 0.5), (2, 1.5, 1.5)], stops_ddl)
    stop_times_ddl = "trip_id bigint, stop_id bigint, departure_time string"
    stop_times_df = create_local_df(
        spark, [(7, 1, "0:00:05"), (7, 2, None), (None, 2, None)], stop_times_ddl
    )
    assert_rows_equal(
        count_service_by_suburb(boundaries_df, stops_df, stop_times_df, (0, 10)),
        [("1", 3, 2, 1)] * 2,
    )
