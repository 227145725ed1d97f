"""Tests that run jobs on synthetic edge cases and compare with hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from areascore import Anchor, Buyer, Settings, Weights
from areascore.analysis.buyers import compute_top_five_frequency
from areascore.analysis.transit import find_latest_departures
from areascore.plans import (
    dashboard,
    geography,
    housing,
    preferences,
    quality,
    safety,
    trace,
    variants,
)
from areascore.sources.score_csv import export_scores
from areascore.sources.tables import FACT, MESH_BLOCKS
from areascore.sources.warehouse import Warehouse
from areascore.stages.pillars import SCORE_COLUMNS
from tests.datasets import (
    MONTHS,
    make_boundary,
    make_sale,
    make_square_ring,
    write_tables,
)
from tests.support import assert_rows_equal, create_local_df

ELM = [make_boundary("1", "Elm")]
PRICE_ONLY_BUYER = Buyer(Weights(1, 0, 0, 0))
UNCLIPPED_SETTINGS = Settings(clip=(0.0, 1.0))


def facts(spark, *suburbs):
    """Build a fact DataFrame from tuples of suburb name, median price and four scores."""
    rows = []
    for suburb_id, (name, price, *scores) in enumerate(suburbs):
        record = {
            "suburb_id": str(suburb_id),
            "suburb_name": name,
            "median_sale_price_12m": price,
        }
        record |= {"total_pop": 1000, **dict(zip(SCORE_COLUMNS, scores))}
        rows.append([record.get(column) for column in FACT.columns])
    return create_local_df(spark, rows, FACT.ddl)


def stop(stop_id, lat, lon=151.0):
    return {"stop_id": stop_id, "stop_lat": lat, "stop_lon": lon}


def make_stop_times(trip_id, *scheduled_stops):
    return [
        {"trip_id": trip_id, "stop_sequence": 10 * n, "stop_id": stop_id}
        | {"arrival_time": time, "departure_time": time}
        for n, (stop_id, time) in enumerate(scheduled_stops)
    ]


def make_mesh_blocks(*rows):
    """Build mesh blocks from (suburb, statistical area, region, council, area, persons) tuples."""
    return [
        dict(zip(MESH_BLOCKS.columns, (block_id, *row)))
        for block_id, row in enumerate(rows)
    ]


def make_monthly_offence_rows(*names):
    return [{"suburb": name, **dict.fromkeys(MONTHS, 1)} for name in names]


def make_population_estimates(*populations):
    return [
        {"sa2_code_2021": sa2_code, "erp_2025": n}
        for sa2_code, n in enumerate(populations, 1)
    ]


def test_timetable_commute(spark, tmp_path):
    lats = {stop_id: -33.5 - stop_id / 8 for stop_id in range(5)}
    data_dir = write_tables(
        tmp_path,
        suburb_boundaries=[
            make_boundary(str(n), f"At {n}", lat) for n, lat in lats.items()
        ],
        transit_stops=[stop(*id_and_lat) for id_and_lat in lats.items()],
        transit_stop_times=[
            *make_stop_times(1, (1, "08:30:00"), (0, "9:00:00")),
            *make_stop_times(2, (1, "08:50:00"), (0, "09:00:01")),
            *make_stop_times(3, (2, "08:00:00"), (3, None), (1, "08:30:00")),
            *make_stop_times(4, (2, "08:20:00"), (1, "08:30:01")),
            *make_stop_times(5, (0, "07:00:00"), (4, "07:30:00")),
        ],
    )
    result = geography.timetable_commute(
        spark, data_dir, anchors=[Anchor("work", -33.5, 151.0)]
    )
    expected = [
        (0, 32400, 0),
        (1, 30600, 30),
        (2, 28800, 60),
        (3, None, None),
        (4, None, None),
    ]
    assert_rows_equal(
        result.select("stop_id", "leave_seconds", "commute_minutes"), expected
    )


def test_includes_late_trip_when_connecting_trip_has_decreasing_stop_times(spark):
    records = [
        *make_stop_times(1, (1, "11:00:00"), (0, "08:00:00")),
        *make_stop_times(2, (2, "10:00:00"), (1, "11:00:00")),
        *make_stop_times(3, (3, "11:00:01"), (1, "11:30:00")),
    ]
    schema = "trip_id long, stop_sequence int, stop_id long, arrival_time string, departure_time string"
    stop_times_df = create_local_df(
        spark, (record.values() for record in records), schema
    )
    destinations_df = create_local_df(
        spark, [("work", 0)], "anchor string, stop_id long"
    )
    expected = [
        ("work", stop_id, hour * 3600) for stop_id, hour in enumerate([9, 11, 10])
    ]
    assert_rows_equal(
        find_latest_departures(stop_times_df, destinations_df, 9 * 3600), expected
    )
    assert_rows_equal(
        find_latest_departures(stop_times_df, destinations_df.limit(0), 9 * 3600), []
    )


def test_suburb_transit_service(spark, tmp_path):
    rings = [
        make_square_ring(-34, 151, 0.5),
        make_square_ring(-33.875, 151.125, 0.125, False),
        make_square_ring(10, 20, 1)[:-1],
    ]
    geometries = {
        "holed": rings,
        "overlapping": [make_square_ring(-33.625, 151.375, 0.25)],
        "line": [make_square_ring(-34, 151, 0.5)[:2]],
        "none": [],
        "damaged": [make_square_ring(math.nan, 151, 1)],
    }
    data_dir = write_tables(
        tmp_path,
        suburb_boundaries=[
            make_boundary(name, name, rings=geometry)
            for name, geometry in geometries.items()
        ],
        transit_stops=[
            stop(1, -33.55, 151.45),
            stop(2, -33.8, 151.2),
            stop(3, -33.875, 151.2),
            stop(4, 10.5, 20.5),
            stop(5, -34, 151),
            stop(6, -33.99, 151.01),
        ],
        transit_stop_times=[
            *make_stop_times(1, (1, "07:00:00"), (3, "09:00:00")),
            *make_stop_times(2, (2, "08:00:00"), (4, "09:00:01")),
            *make_stop_times(3, (5, None)),
        ],
    )
    expected = [("holed", 4, 3, 1), ("overlapping", 1, 1, 1), ("line", 0, 0, 0)]
    expected += [(name, None, None, None) for name in ("none", "damaged")]
    assert_rows_equal(geography.suburb_transit_service(spark, data_dir), expected)


def test_polygon_centroids(spark, tmp_path):
    geometries = {
        "holed": [
            make_square_ring(0, 0, 4),
            make_square_ring(0, 0, 2, clockwise=False),
        ],
        "islands": [
            make_square_ring(0, 0, 1)[:-1],
            make_square_ring(0, 4, 1),
            make_square_ring(9, 9, 1)[:2],
        ],
        "cancelled": [
            make_square_ring(0, 0, 1),
            make_square_ring(0, 0, 1, clockwise=False),
        ],
    }
    boundaries = [
        make_boundary(name, name, rings=rings) for name, rings in geometries.items()
    ]
    data_dir = write_tables(tmp_path, suburb_boundaries=boundaries)
    result = geography.polygon_centroids(spark, data_dir)
    expected = [
        ("holed", 7 / 3, 7 / 3),
        ("islands", 0.5, 2.5),
        ("cancelled", None, None),
    ]
    assert_rows_equal(result.select("suburb_id", "true_lat", "true_lon"), expected)


def test_comparable_sales(spark, tmp_path):
    units = [
        (2000, "2024-05-16"),
        (4000, "2024-05-17"),
        (5000, "2025-05-17"),
        (6000, "2025-05-17"),
    ]
    houses = [(price, "2025-05-15") for price in (2000, 3000, 4000, 5000, 6000)]
    houses += [(1500, "2025-05-16"), (8000, "2025-05-17"), (9000, "2026-05-18")]
    sales = [make_sale("ELM", *unit, strata_lot_number="1") for unit in units]
    sales += [make_sale("ELM", *house) for house in houses]
    data_dir = write_tables(tmp_path, suburb_boundaries=ELM, property_sales=sales)
    result = housing.comparable_sales(spark, data_dir)
    assert_rows_equal(
        result.select(
            "dwelling_type", "price", "n_comparables", "comparable_price", "premium"
        ),
        [
            ("unit", 5000, 1, 4000, 0.25),
            ("unit", 6000, 1, 4000, 0.5),
            ("house", 8000, 5, 4000, 1),
            ("house", 9000, 0, None, None),
        ],
    )


def test_rolling_median_prices(spark, tmp_path, either_plan):
    sales = [make_sale("ELM", price, "2025-03-31") for price in (2000, 4000, 9000)]
    sales += [make_sale("ELM", 5000, "2026-03-01")] * 2 + [
        make_sale("ELM", 8000, "2026-03-31")
    ] * 2
    sales += [make_sale("ELM", 99_000, "2026-05-01")]
    data_dir = write_tables(tmp_path, suburb_boundaries=ELM, property_sales=sales)
    first_year = [
        (date(2025 + n // 12, n % 12 + 1, 1), 3, 4000, None) for n in range(2, 14)
    ]
    second_year = [(date(2026, month, 1), 4, 6500, 0.625) for month in (3, 4)]
    result = housing.rolling_median_prices(spark, data_dir).drop("suburb_id")
    assert_rows_equal(result, first_year + second_year)


def test_sale_price_outliers(spark, tmp_path):
    # On a log2 scale, the median absolute deviation is 1 and the outlier threshold is 5.19.
    log2_offsets = [-6, -5, -1, -1, 0, 0, 1, 1, 5, 6]
    sales = [
        make_sale("ELM", int(128_000 * 2.0**offset), "2025-12-31")
        for offset in log2_offsets
    ]
    sales += [
        make_sale("ELM", int(128_000 * 2.0**offset), "2026-01-01")
        for offset in log2_offsets[1:]
    ]
    sales += [
        make_sale("ELM", price, "2024-06-01") for price in [5000] * 9 + [9_000_000]
    ]
    data_dir = write_tables(tmp_path, suburb_boundaries=ELM, property_sales=sales)
    result = quality.sale_price_outliers(spark, data_dir).drop(
        "suburb_id", "contract_date"
    )
    assert_rows_equal(
        result, [(2000, 128_000, 10, -6 / 1.4826), (8_192_000, 128_000, 10, 6 / 1.4826)]
    )


def test_rank_movers(spark, tmp_path):
    def make_prior_sale(name, price, download_ts=datetime(2025, 5, 16, 23, 59)):
        return make_sale(name, price, "2025-01-01", download_date_time=download_ts)

    sales = [
        make_prior_sale("A", 100_000),
        make_prior_sale("B", 200_000),
        make_prior_sale("C", 300_000),
    ]
    sales += [
        make_prior_sale("D", 400_000),
        make_prior_sale("E", 50_000, download_ts=datetime(2025, 5, 17)),
    ]
    sales += [
        make_sale("A", 100_000),
        make_sale("C", 200_000),
        make_sale("B", 300_000),
        make_sale("E", 300_000),
    ]
    boundaries = [make_boundary(name, name) for name in "ABCDE"]
    data_dir = write_tables(
        tmp_path, suburb_boundaries=boundaries, property_sales=sales
    )
    result = preferences.rank_movers(
        spark, data_dir, buyer=PRICE_ONLY_BUYER, settings=UNCLIPPED_SETTINGS
    )
    assert_rows_equal(
        result.drop("composite_now", "composite_before"),
        [
            ("A", 1, 1, 0, "same"),
            ("B", 3, 2, -1, "down"),
            ("C", 2, 3, 1, "up"),
            ("D", None, 4, None, "left"),
            ("E", 3, None, None, "entered"),
        ],
    )


def test_weight_sensitivity(spark):
    balanced_suburbs = [(f"Even {n}", 1e5, 50, 50, 50, 50) for n in range(1, 7)]
    fact_df = facts(
        spark,
        *balanced_suburbs,
        ("Cheap", 1_200_000, 100, 0, 0, 0),
        ("Dear", 1_200_001, 100, 100, 100, 100),
        ("Outclassed", 1e5, 49, 49, 49, 49),
    )
    # Steps of 0.5 give ten weight combinations. "Cheap" ranks first in one on score alone
    # and in three more through the name tiebreaker.
    expected = [
        ("Cheap", 4, 4, 1, 0.4),
        ("Even 1", 10, 6, 1, 1),
        ("Even 5", 6, 0, 5, 0.6),
    ]
    expected += [(f"Even {n}", 10, 0, n, 1) for n in (2, 3, 4)]
    assert_rows_equal(
        compute_top_five_frequency(fact_df, Buyer(), steps=2).drop("suburb_id"),
        expected,
    )


def test_grouped_leaderboard(spark, tmp_path):
    fact_df = facts(
        spark,
        ("Twin", 1_200_000, 80, 80, 80, 80),
        ("Twin", 800_000, 40, 40, 40, None),
        ("Twin", 1_200_001, 0, 0, 0, 0),
        ("Tied", 500_000, 64, 64, 64, 64),
        ("Last", 500_000, 100, 0, 0, 0),
        ("Unscored", 500_000, 100, 100, 100, None),
    )
    export_scores(Warehouse(spark, tmp_path), fact_df)
    result = dashboard.grouped_leaderboard(spark, "no inputs here", output_dir=tmp_path)
    assert_rows_equal(
        result.select("rank", "suburb_name", "composite", "median_sale_price_12m"),
        [
            (1, "Tied", 64, 500_000),
            (1, "Twin", 64, 1_000_000),
            (3, "Last", 35, 500_000),
        ],
    )


def test_rebuild_curated_ranking(spark, tmp_path, reported):
    def make_keyed_sale(dealing_number, name, price, day=1, property_id=1):
        key = {"dealing_number": dealing_number, "property_id": property_id}
        return make_sale(name, price, download_date_time=datetime(2026, 2, day), **key)

    sales = [
        make_keyed_sale("corrected", "ELMWOOD", 900_000),
        make_keyed_sale("corrected", "ELMWOOD", 300_000, day=2),
        make_keyed_sale("qualified", "ELMWOOD (NSW)", 400_000),
        make_keyed_sale("misspelt", "ELMWOD", 800_000),
        make_keyed_sale(None, "ELMWOOD", 100_000),
        *(make_keyed_sale("bulk", "OAKFIELD", 200_000, property_id=n) for n in (1, 2)),
        make_keyed_sale("ambiguous", "TWIN", 500_000),
        make_keyed_sale("token", "ELMWOOD", 1000),
    ]
    names = ["Elmwood", "Oakfield", "Twin", "Twin"]
    boundaries = [make_boundary(str(n), name) for n, name in enumerate(names)]
    data_dir = write_tables(
        tmp_path, suburb_boundaries=boundaries, property_sales=sales
    )
    no_curated_sales = 0, None, None, None, None, None
    assert_rows_equal(
        variants.rebuild_curated_ranking(
            spark, data_dir, buyer=PRICE_ONLY_BUYER, settings=UNCLIPPED_SETTINGS
        ),
        [
            ("0", 3, 3, 400_000, None, 50, 1, 300_000, 2),
            ("1", *no_curated_sales, 200_000, 1),
            ("2", *no_curated_sales, 500_000, 3),
            ("3", *no_curated_sales, 500_000, 3),
        ],
    )
    assert list(reported("curated_sales")[0].values()) == [9, 1, 1, 2, 1, 1, 1, 1, 0, 3]


@pytest.mark.parametrize(
    ("written", "price"),
    [
        ("9007199254740993", 2**53 + 1),
        ("9223372036854775807", 2**63 - 1),
        (str(2**63), None),
    ],
)
def test_preserves_price_precision_across_bigint_range(spark, tmp_path, written, price):
    data_dir = write_tables(tmp_path, property_sales=[make_sale("ELM", written)])
    assert_rows_equal(
        trace.clean_sales(spark, data_dir).select("price"), [(price,)] if price else []
    )


def test_rebuild_upgraded_ranking(spark, tmp_path):
    lats = {"Elm": -33.5, "Oak": -35.0, "Yew": -33.75, "Ash": -34.0}
    regions = "1GMET", "1GMET", "1GMET", "1REST"
    data_dir = write_tables(
        tmp_path,
        suburb_boundaries=[
            make_boundary(str(n), *name_and_lat)
            for n, name_and_lat in enumerate(lats.items(), 1)
        ],
        mesh_blocks=make_mesh_blocks(
            *((str(n), n, code, 9, 1.0, 5) for n, code in enumerate(regions, 1))
        ),
        regional_population=make_population_estimates(1000, 2000, 1000, 1000),
        crime_counts=make_monthly_offence_rows("Elm", "ELM", "Oak", "Yew"),
        property_sales=[
            make_sale("ELM", 2_400_000),
            make_sale("ELM", 600_000, strata_lot_number="7"),
        ]
        + [make_sale("OAK", 600_000), make_sale("ASH", 5000)],
        transit_stops=[stop(n, lat) for n, lat in enumerate(lats.values(), 1)],
        transit_stop_times=make_stop_times(
            1, (3, "8:00:00"), (2, "8:30:00"), (1, "9:00:00")
        ),
    )
    anchors = [Anchor("work", -33.5, 151.0)]
    assert_rows_equal(
        variants.rebuild_upgraded_ranking(
            spark, data_dir, anchors=anchors, settings=UNCLIPPED_SETTINGS
        ),
        [
            ("1", "house", "Elm", 2_400_000, 0, 1000, 0, 100, 0, None, 20, 2, False),
            ("1", "unit", "Elm", 600_000, 0, 1000, 50, 100, 0, None, 37.5, 1, True),
            ("2", "house", "Oak", 600_000, 30, 2000, 100, 50, 100, None, 70, 1, True),
        ],
    )


def test_crosswalk_scope(spark, tmp_path):
    outside_bbox = [make_boundary("3", "Yew", -35.0), make_boundary("4", "Ash", -35.0)]
    data_dir = write_tables(
        tmp_path,
        suburb_boundaries=[*ELM, make_boundary("2", "Oak"), *outside_bbox],
        mesh_blocks=make_mesh_blocks(
            ("1", 1, "1REST", 10, 0.1, 0),
            ("1", 1, "1REST", 10, 0.2, 0),
            ("1", 1, "1GMET", 9, 0.3, 0),
            ("2", 1, "1GMET", 7, math.nan, 0),
            ("2", 1, "1REST", None, 0.1, 0),
            ("3", 1, "1GMET", None, -1.0, 0),
            ("3", 1, "1REST", None, None, 0),
        ),
    )
    assert_rows_equal(
        geography.crosswalk_scope(spark, data_dir),
        [
            ("1", 3, "1GMET", 9, "both"),
            ("2", 2, "1REST", 7, "box_only"),
            ("3", 2, "1GMET", None, "region_only"),
            ("4", 0, None, None, "neither"),
        ],
    )


def test_region_price_rollup(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        suburb_boundaries=[*ELM, make_boundary("2", "Oak")],
        mesh_blocks=make_mesh_blocks(("1", 1, "1GMET", 9, 1.0, 0)),
        property_sales=[make_sale("ELM", 2000), make_sale("ELM", 1_200_000)] * 2
        + [make_sale("OAK", 1_200_001)],
    )
    elm_stats = (2026, 4, 1, 601_000, 1)
    oak_stats = (2026, 1, 1, 1_200_001, 0)
    assert_rows_equal(
        housing.region_price_rollup(spark, data_dir),
        [
            ("council", "9", *elm_stats),
            ("council", "unknown", *oak_stats),
            ("region", "1GMET", *elm_stats),
            ("region", "unknown", *oak_stats),
            ("all", "all", 2026, 5, 2, 1_200_000, 0.8),
        ],
    )


def test_crime_rates_current_population(spark, tmp_path):
    block_populations = [
        ("1", 1, 2),
        ("2", 1, 1),
        ("2", 1, -4),
        ("elsewhere", 1, 1),
        ("3", 2, 0),
    ]
    data_dir = write_tables(
        tmp_path,
        suburb_boundaries=[*ELM, make_boundary("2", "Oak"), make_boundary("3", "Yew")],
        census_g01=[{"sal_code_2021": "SAL2", "tot_p_p": 600}],
        crime_counts=make_monthly_offence_rows("Elm", "Oak"),
        mesh_blocks=make_mesh_blocks(
            *(
                (suburb_id, sa2_code, "1GMET", 9, 1.0, n)
                for suburb_id, sa2_code, n in block_populations
            )
        ),
        regional_population=make_population_estimates(1000, 700),
    )
    assert_rows_equal(
        safety.crime_rates_current_population(spark, data_dir),
        [
            ("1", 12, None, None, 500, 24),
            ("2", 12, 600, 20, 250, None),
            ("3", *[None] * 5),
        ],
    )


def test_sales_quarantine(spark, tmp_path):
    sales_by_reason = {
        "not_residential": make_sale(None, "POA", None, nature_of_property="R "),
        "bad_price": make_sale(None, "$850,000", None),
        "low_price": make_sale(None, "1000", None),
        "bad_date": make_sale(None, "1000.4", "2023-02-30"),
        "no_suburb": make_sale(None, "1000.4", "2021-05-16"),
        "too_old": make_sale("\tElm ", "1000.4", "2021-05-16"),
    }
    sales = [
        {**record, "dealing_number": reason}
        for reason, record in sales_by_reason.items()
    ] * 2
    sales.append(make_sale("\tElm ", "1000.4", "2021-05-17"))
    data_dir = write_tables(tmp_path, suburb_boundaries=ELM, property_sales=sales)
    quarantined_df = quality.sales_quarantine(spark, data_dir).select(
        "dealing_number", "reason"
    )
    assert_rows_equal(quarantined_df, [*zip(sales_by_reason, sales_by_reason)] * 2)


def test_reporting_lag(spark, tmp_path):
    def make_lagged_sale(contract_date, lag_days):
        return make_sale(
            "ANY",
            day=contract_date,
            download_date_time=datetime.fromisoformat(contract_date)
            + timedelta(lag_days),
        )

    sales = [
        make_lagged_sale("2025-01-31", lag_days) for lag_days in (-0.1, 0.9, 90.9, 91)
    ]
    data_dir = write_tables(
        tmp_path, property_sales=[*sales, make_lagged_sale("2031-02-01", -5)]
    )
    assert_rows_equal(
        quality.reporting_lag(spark, data_dir),
        [
            (date(2025, 1, 1), 4, 1, 1, 90, 90.8),
            (date(2031, 2, 1), 1, 1, 0, None, None),
        ],
    )


def test_name_key_collisions(spark, tmp_path):
    names = {"9": "Elm", "10": "Elm (NSW)", "2": "Oak", "3": "Yew"}
    data_dir = write_tables(
        tmp_path,
        suburb_boundaries=[
            make_boundary(*id_and_name) for id_and_name in names.items()
        ],
        property_sales=[
            make_sale("ELM"),
            make_sale("ELM"),
            make_sale("ELM", day="2021-05-16"),
            make_sale("OAK"),
        ],
        crime_counts=make_monthly_offence_rows("Oak", "Oak", "OAK", " oak", "Yew"),
    )
    assert_rows_equal(
        quality.name_key_collisions(spark, data_dir),
        [("elm", ["10", "9"], 0, 2, 0), ("oak", ["2"], 3, 0, 2)],
    )
