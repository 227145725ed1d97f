"""Small input tables for tests. All names, prices and data quality issues are synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from areascore.analysis.offences import MONTH_NAMES
from areascore.sources import tables
from areascore.sources.tables import Table

MONTHS = [f"{month}_{year}" for year in range(2020, 2026) for month in MONTH_NAMES][5:]
WIDE_CRIME = Table(
    tables.CRIME_COUNTS.name,
    {**tables.CRIME_COUNTS.columns, **dict.fromkeys(MONTHS, "bigint")},
)
INPUTS = {
    table.name: table
    for table in (
        tables.PROPERTY_SALES,
        tables.SUBURB_BOUNDARIES,
        tables.CENSUS_PERSONS,
        tables.CENSUS_MEDIANS,
        tables.CENSUS_TENURE,
        WIDE_CRIME,
        tables.LANDED_FILES,
        tables.MESH_BLOCKS,
        tables.REGIONAL_POPULATION,
        tables.TRANSIT_STOPS,
        tables.TRANSIT_STOP_TIMES,
        tables.BUYER_PROFILES,
    )
}


def write_rows(path: Path, table: Table, rows: Sequence[Mapping]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir: Path, **rows: Sequence[Mapping]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    assert set(rows) <= set(INPUTS)
    for name, table in INPUTS.items():
        write_rows(output_dir / f"{name}.parquet", table, rows.get(name, []))
    return str(output_dir)


def make_boundary(
    code: str, name: str, lat: float = -33.9, lon: float = 151.0, **other
) -> dict:
    bbox = {"lat_min": lat, "lat_max": lat, "lon_min": lon, "lon_max": lon}
    return {"sal_code21": code, "sal_name21": name, "ste_code21": "1", **bbox, **other}


def make_sale(
    name: str | None, price: object = 900_000, day: object = "2026-01-10", **other
) -> dict:
    return {
        "property_locality": name,
        "purchase_price": None if price is None else str(price),
        "contract_date": None if day is None else str(day),
        "nature_of_property": "R",
        "download_date_time": datetime(2026, 2, 2, 1),
        "dealing_number": "D1",
        "property_id": 1,
        **other,
    }


def make_square_ring(
    lat: float, lon: float, side: float, clockwise: bool = True
) -> list[dict]:
    """Return a closed square ring with its south-west corner at the given point."""
    corners = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    ring = [
        {"lat": lat + north * side, "lon": lon + east * side} for north, east in corners
    ]
    return ring if clockwise else ring[::-1]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write tables with ties, nulls, duplicates, skewed keys and values at every threshold."""
    rng = random.Random(seed)
    boundaries = _generate_boundaries(rng)
    codes = [row["sal_code21"] for row in boundaries]
    names = [row["sal_name21"] for row in boundaries]

    def generate_census_rows(**choices: Sequence) -> list[dict]:
        return [
            {"sal_code_2021": f"SAL{code}", **_pick_random_values(rng, choices)}
            for code in [*rng.sample(codes, len(codes) - 4), "unknown"]
        ]

    return write_tables(
        output_dir,
        suburb_boundaries=boundaries,
        property_sales=_generate_sales(rng, names),
        census_g01=generate_census_rows(
            tot_p_p=[None, 0, 499, 500, 1000, 1001, 4000, 4000, 20_000, 20_000]
        ),
        census_g02=generate_census_rows(
            median_tot_hhd_inc_weekly=[None, 0, 1500, 1500, 2400, 3100],
            median_rent_weekly=[None, 0, -5, 450, 620],
            median_age_persons=[None, 31, 44],
        ),
        census_g37=generate_census_rows(
            owned_outright=[None, 0, 40, 70],
            owned_mortgage=[10, 30],
            total_dwellings=[0, 100, 150],
        ),
        crime_counts=_generate_crime_counts(rng, names),
        mesh_blocks=_generate_mesh_blocks(rng, codes),
        regional_population=[
            {"sa2_code_2021": sa2_code, "erp_2025": population}
            for sa2_code, population in enumerate([90_000, None, 0, 15_000])
        ],
        buyer_profiles=_build_profiles(),
        **_generate_transit_tables(rng),
    )


def _pick_random_values(rng: random.Random, choices: Mapping[str, Sequence]) -> dict:
    return {column: rng.choice(values) for column, values in choices.items()}


def _generate_boundaries(rng: random.Random) -> list[dict]:
    names = [
        *(
            "Quorrambel",
            "Vexholm",
            "Vexholm",
            "Vexholm (NSW)",
            "Tindrawell (Upper - NSW)",
        ),
        *(
            " Alder  Bay (NSW)\t",
            "Elm   Bay",
            'Ash "Grove", East',
            "Bäy\nView",
            "Back\\slash",
        ),
        *("Ebay", "Ebby", "\xa0", "x" * 60 + " heights"),
        *("\N{HOUSE BUILDING} Hill", "\N{FULLWIDTH LATIN CAPITAL LETTER A} Hill"),
        *(f"Plain {letter * 3}" for letter in "abcdefghijklmnopqrstuvwx"),
    ]
    rows = []
    for i, name in enumerate(names):
        # A third of the suburbs share one location; the rest lie on a grid that produces many ties.
        grid_point = (-34 + rng.randrange(6) / 16, 150.75 + rng.randrange(6) / 16)
        lat, lon = (-33.875, 151.125) if i % 3 == 0 else grid_point
        geometries = [
            None,
            [],
            [make_square_ring(lat, lon, 0.02)],
            [
                make_square_ring(lat, lon, 0.02)[:-1],
                [],
                make_square_ring(lat, lon, 0.5)[:2],
            ],
            [
                make_square_ring(lat, lon, 0.01, clockwise=False),
                make_square_ring(lat, lon, 0.03),
            ],
            [make_square_ring(lat, lon, 0.02), None],
            [make_square_ring(lat, lon, 0.02), [{"lat": math.nan, "lon": lon}]],
            [make_square_ring(lat, lon, 0.02) + [None]],
            [make_square_ring(lat, lon, 1e-7)],
        ]
        area = rng.choice([None, math.nan, 1.005, 2.675, 12.0])
        rings = geometries[i % len(geometries)]
        rows.append(
            make_boundary(str(95 + i), name, lat, lon, areasqkm21=area, rings=rings)
        )
    return [
        *rows,
        make_boundary("201", "Corner", -34.20, 150.50),
        make_boundary("202", "Just Outside", -34.2001, 150.50),
        make_boundary("203", "At Centre", -33.8731, 151.2069),
        make_boundary("204", "Over Border", ste_code21="2"),
        make_boundary("205", "Shapeless", lat_min=None),
        make_boundary("206", "Unmeasured", lon_max=math.nan),
    ]


def _pick_random_spelling(rng: random.Random, names: Sequence[str]) -> str | None:
    if rng.random() < 1 / 3:
        return "QUORRAMBEL"
    if rng.random() < 0.1:
        dirty_names = [
            None,
            "",
            " ",
            "alder bay",
            "Tindrawell",
            "Vexhlom",
            "Ebxy",
            "b Hill",
            "Nowhere",
        ]
        return rng.choice([*dirty_names, "x" * 59 + " hights"])
    name = rng.choice(names)
    return rng.choice([name, name, name.upper(), f"\t{name}\xa0"])


def _generate_sales(rng: random.Random, names: Sequence[str]) -> list[dict]:
    dirty_prices = [
        None,
        "",
        "POA",
        "NaN",
        "Infinity",
        "$850,000",
        "1500d",
        "0x1p20",
        "1e30",
        "-5",
    ]
    edge_case_prices = [
        "1000",
        "1000.4",
        "1200000",
        "1200001",
        "9.5e5",
        " 850000.5 ",
        "+850001.5",
    ]
    dirty_dates = [
        None,
        "unknown",
        "20230105",
        "2023-02-30",
        "2023-1-5",
        " 2025-06-01",
        "2025",
    ]
    edge_case_dates = ["1923-04-01", "2031-01-01", "2024-02-29"] + [
        f"{year}-05-{day}"
        for year in (2020, 2021, 2022, 2024, 2025, 2026)
        for day in (16, 17, 18)
    ]
    rows = []
    for _ in range(2400):
        base_date = date(2020, 1, 1) + timedelta(7 * rng.randrange(333))
        downloaded_at = datetime.combine(base_date, datetime.min.time()) + timedelta(
            rng.choice([9, 90, 91])
        )
        is_hot_key = rng.random() < 1 / 3
        choices = {
            "nature_of_property": ["R"] * 30 + ["V", "3", "r", "R ", None],
            "dealing_number": (
                ["HOT"] if is_hot_key else [None, *(f"D{n}" for n in range(60))]
            ),
            "property_id": [1] if is_hot_key else [None, *range(2, 40)],
            "property_post_code": [None, "2000", "2147.0", "2.0.0", "2000.05"],
            "strata_lot_number": [None, None, "", "\t", "12", "7"],
            "area": [None, math.nan, math.inf, 0.0, -3.0, 0.25, 90.0, 600.0, 600.0],
            "area_type": ["M", "M", "H", "m", None],
            "primary_purpose": ["RESIDENCE", None],
        }
        base_price = rng.randrange(4, 17) * 100_000
        price = rng.choices(
            [base_price, *dirty_prices, *edge_case_prices], [90] + [1] * 17
        )
        contract_date = rng.choices(
            [base_date, rng.choice(dirty_dates), rng.choice(edge_case_dates)],
            [85, 5, 10],
        )
        overrides = {
            **_pick_random_values(rng, choices),
            "download_date_time": downloaded_at,
        }
        rows.append(
            make_sale(
                _pick_random_spelling(rng, names),
                price[0],
                contract_date[0],
                **overrides,
            )
        )
    return rows + rng.sample(rows, 200)


def _generate_crime_counts(rng: random.Random, names: Sequence[str]) -> list[dict]:
    labels = {
        "offence_category": ["Theft", "Drugs", "unknown", None],
        "subcategory": ["Any", None],
    }
    rows = [
        {
            "suburb": _pick_random_spelling(rng, names),
            **_pick_random_values(rng, labels),
            **_pick_random_values(
                rng,
                dict.fromkeys(MONTHS, rng.choice([[None], [0], [1], [None, 0, 2, 9]])),
            ),
        }
        for _ in range(130)
    ]
    return rows + rows[:10]


def _generate_mesh_blocks(rng: random.Random, codes: Sequence[str]) -> list[dict]:
    choices = {
        "sal_code_2021": [*codes[3:], *codes[:1] * 20, "unknown"],
        "sa2_code_2021": [0, 0, 0, 1, 2, 3, 9],
        "gccsa_code_2021": ["1GMET", "1GMET", "1REST"],
        "lga_code_2021": [None, 9, 10],
        "area_albers_sqkm": [None, math.nan, -1.0, 0.1, 0.2, 0.3],
        "persons": [None, -4, 0, 35, 120],
    }
    return [
        {"mb_code_2021": mb_code, **_pick_random_values(rng, choices)}
        for mb_code in range(200)
    ]


def _generate_transit_tables(rng: random.Random) -> dict[str, list[dict]]:
    stop_coords = [(-33.8731, 151.2069), (-33.8150, 151.0011)]
    stop_coords += [(None, 151.0), (math.nan, 0.0), (95.0, 0.0)]
    stop_coords += [
        (-34 + rng.randrange(6) / 16, 150.78125 + rng.randrange(6) / 16)
        for _ in range(25)
    ]

    def generate_time_string(minutes: int) -> str | None:
        formatted = f"{minutes // 60}:{minutes % 60:02d}:00"
        return rng.choices(
            [formatted, formatted.zfill(8), None, "8:00"], [10, 10, 1, 1]
        )[0]

    stop_times = []
    for trip_id in range(40):
        minutes = rng.choice([420, 450, 480, 510, 530, 1470])
        for sequence in sorted(rng.sample(range(50), 4)):
            stop_id = (
                0 if rng.random() < 0.15 else rng.randrange(1, len(stop_coords) + 1)
            )
            times = {
                "arrival_time": generate_time_string(minutes),
                "departure_time": generate_time_string(minutes),
            }
            stop_times.append(
                {
                    "trip_id": trip_id,
                    "stop_sequence": sequence,
                    "stop_id": stop_id,
                    **times,
                }
            )
            minutes += rng.choice([0, 10, 10, 20])
    stops = [
        {"stop_id": stop_id, "stop_lat": lat, "stop_lon": lon}
        for stop_id, (lat, lon) in enumerate(stop_coords)
    ]
    return {"transit_stops": stops, "transit_stop_times": stop_times}


def _build_profiles() -> list[dict]:
    settings = [
        (0.35, 0.2, 0.25, 0.2, 1_200_000, True, 500),
        (0.35, 0.2, 0.25, 0.2, 1_200_000, True, 500),
        (0.0, 0.0, 0.0, 0.0, 1_200_000, True, 0),
        (0.0, 1.0, 0.0, 0.0, 1, False, 1000),
        (1.0, 1.0, 1.0, 1.0, 1, True, 0),
    ]
    columns = tables.BUYER_PROFILES.columns
    return [
        dict(zip(columns, (profile_id, *row)))
        for profile_id, row in enumerate(settings)
    ]
