"""Schema definitions for every table that the jobs read or write."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.functions.text import quote_name


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and its ordered columns with their Spark types.

    Attributes:
        key: The non-null upsert key of a table that is updated in batches. Without a key, batches
            are appended.
        merge: A function that overrides the default upsert by reducing each key's existing and new
            rows to the current ones.
        order: The sort columns for the files of a stored table without a key.
        partitions: SQL expressions that partition a stored table's files. They are used for
            partition pruning and are not columns of the table.
        optional: The input columns that only some jobs require.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    order: tuple[str, ...] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quote_name(name)} {dtype}" for name, dtype in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in order and cast them to the declared types."""
        quoted = ((quote_name(name), dtype) for name, dtype in self.columns.items())
        return df.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in quoted)
        )

    def only(self, *names: str) -> "Table":
        """Return a copy of this table definition with only the given columns."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def without(self, *names: str) -> "Table":
        """Return a copy of this table definition without the given columns."""
        return self.only(*(name for name in self.columns if name not in names))


# Inputs

_SALES = Table(
    "property_sales",
    {
        "property_id": "bigint",
        "sale_counter": "int",
        "download_date_time": "timestamp_ntz",
        "property_name": "string",
        "property_unit_number": "string",
        "property_house_number": "string",
        "property_street_name": "string",
        "property_locality": "string",
        "property_post_code": "string",
        "area": "double",
        "area_type": "string",
        "contract_date": "string",
        "settlement_date": "string",
        "purchase_price": "string",
        "zoning": "string",
        "nature_of_property": "string",
        "primary_purpose": "string",
        "strata_lot_number": "string",
        "dealing_number": "string",
        "property_legal_description": "string",
    },
)
VALIDATED_COLUMNS = (
    "property_locality",
    "contract_date",
    "purchase_price",
    "nature_of_property",
)
PROPERTY_SALES = replace(
    _SALES, optional=tuple(_SALES.without(*VALIDATED_COLUMNS).columns)
)
SUBURB_BOUNDARIES = Table(
    "suburb_boundaries",
    {
        "sal_code21": "string",
        "sal_name21": "string",
        "ste_code21": "string",
        "areasqkm21": "double",
        "lon_min": "double",
        "lat_min": "double",
        "lon_max": "double",
        "lat_max": "double",
        "rings": "array<array<struct<lon:double,lat:double>>>",
    },
    optional=("rings",),
)
CENSUS_PERSONS = Table("census_g01", {"sal_code_2021": "string", "tot_p_p": "bigint"})
CENSUS_MEDIANS = Table(
    "census_g02",
    {
        "sal_code_2021": "string",
        "median_tot_hhd_inc_weekly": "bigint",
        "median_rent_weekly": "bigint",
        "median_age_persons": "bigint",
    },
)
CENSUS_TENURE = Table(
    "census_g37",
    {
        "sal_code_2021": "string",
        "owned_outright": "bigint",
        "owned_mortgage": "bigint",
        "total_dwellings": "bigint",
    },
)
# These label columns are followed by one column per month, discovered at runtime.
CRIME_COUNTS = Table(
    "crime_counts",
    {"suburb": "string", "offence_category": "string", "subcategory": "string"},
)
LANDED_FILES = Table(
    "landed_files",
    {"file_path": "string", "modified_at": "timestamp_ntz", "content": "binary"},
)
MESH_BLOCKS = Table(
    "mesh_blocks",
    {
        "mb_code_2021": "bigint",
        "sal_code_2021": "string",
        "sa2_code_2021": "bigint",
        "gccsa_code_2021": "string",
        "lga_code_2021": "bigint",
        "area_albers_sqkm": "double",
        "persons": "bigint",
    },
)
REGIONAL_POPULATION = Table(
    "regional_population",
    {"sa2_code_2021": "bigint", "erp_2024": "bigint", "erp_2025": "bigint"},
    optional=("erp_2024", "erp_2025"),
)
TRANSIT_STOPS = Table(
    "transit_stops", {"stop_id": "bigint", "stop_lat": "double", "stop_lon": "double"}
)
TRANSIT_STOP_TIMES = Table(
    "transit_stop_times",
    {
        "trip_id": "bigint",
        "stop_sequence": "int",
        "stop_id": "bigint",
        "arrival_time": "string",
        "departure_time": "string",
    },
)
BUYER_PROFILES = Table(
    "buyer_profiles",
    {
        "profile_id": "bigint",
        "w_aff": "double",
        "w_com": "double",
        "w_lif": "double",
        "w_gro": "double",
        "budget": "bigint",
        "under_budget_only": "boolean",
        "min_pop": "bigint",
    },
)

# Star schema written by a build

_SUBURB_COLUMNS = {"suburb_id": "string", "suburb_name": "string"}
_CENTROID_COLUMNS = {"centroid_lat": "double", "centroid_lon": "double"}
_MEDIAN_COLUMNS = {
    "median_hhd_inc_weekly": "bigint",
    "median_rent_weekly": "bigint",
    "median_age": "bigint",
}
_COMMUTE_COLUMNS = {"distance_km": "double", "commute_minutes_cbd": "double"}

DIM_SUBURB = Table(
    "dim_suburb",
    {
        **_SUBURB_COLUMNS,
        "suburb_name_norm": "string",
        **_CENTROID_COLUMNS,
        "area_sqkm": "double",
    },
)
STAGED_SALES = Table(
    "stg_vg_sales",
    {
        **_SUBURB_COLUMNS,
        "vg_locality": "string",
        "postcode": "string",
        "contract_date": "timestamp_ntz",
        "price": "bigint",
        "purpose": "string",
    },
    order=("contract_date", "suburb_id"),
    partitions={"contract_year": "year(contract_date)"},
)
STAGED_POPULATION = Table("stg_census_g01", {**_SUBURB_COLUMNS, "total_pop": "bigint"})
STAGED_MEDIANS = Table("stg_census_g02", {**_SUBURB_COLUMNS, **_MEDIAN_COLUMNS})
STAGED_CRIME = Table(
    "stg_crime",
    {
        **_SUBURB_COLUMNS,
        "offences_12mo": "bigint",
        "total_pop": "bigint",
        "crime_per_1000": "double",
    },
)
STAGED_COMMUTE = Table(
    "stg_commute", {**_SUBURB_COLUMNS, **_CENTROID_COLUMNS, **_COMMUTE_COLUMNS}
)
STAGED_PRICES = Table(
    "stg_sales_agg",
    {
        "suburb_id": "string",
        "median_sale_price_12m": "double",
        "n_sales_12m": "bigint",
        "n_sales_5yr_ago": "bigint",
        "price_5yr_cagr": "double",
    },
    key=("suburb_id",),
)
STAR_COLUMNS = {
    **_SUBURB_COLUMNS,
    **_CENTROID_COLUMNS,
    "area_sqkm": "double",
    "total_pop": "bigint",
    **_MEDIAN_COLUMNS,
    "median_sale_price_12m": "double",
    "n_sales_12m": "bigint",
    "price_5yr_cagr": "double",
    "offences_12mo": "bigint",
    "crime_per_1000": "double",
    **_COMMUTE_COLUMNS,
}
FACT = Table(
    "fact_suburb_metrics",
    {
        **STAR_COLUMNS,
        "affordability_raw": "double",
        "commute_raw": "double",
        "growth_raw": "double",
        "lifestyle_raw": "double",
        "affordability_norm": "double",
        "commute_norm": "double",
        "lifestyle_norm": "double",
        "growth_norm": "double",
    },
)
SCORES_CSV = Table("scores_csv", FACT.columns)
STAR_SCHEMA = (
    DIM_SUBURB,
    STAGED_SALES,
    STAGED_POPULATION,
    STAGED_MEDIANS,
    STAGED_CRIME,
    STAGED_COMMUTE,
    STAGED_PRICES,
    FACT,
)
OUTPUTS = (*STAR_SCHEMA, SCORES_CSV)
# The dimension is published in name order. Joins use this copy, which is bucketed by id.
SUBURBS_BY_ID = replace(DIM_SUBURB, name="dim_suburb_by_id")
BUILD_STEPS = Table(
    "build_steps",
    {"step_no": "int", "step": "string", "n_in": "bigint", "n_out": "bigint"},
)

# State for incremental median updates: sale counts per price in the two price windows

_PRICE_KEY_COLUMNS = {
    "suburb_id": "string",
    "price_window": "string",
    "price": "bigint",
}


def _sum_net_counts(counts: DataFrame) -> DataFrame:
    """Sum sale counts per key and drop prices that net to zero. A retracted sale counts as -1."""
    net_counts = counts.groupBy(*_PRICE_KEY_COLUMNS).agg(
        F.sum("n_sales").alias("n_sales")
    )
    return net_counts.filter(F.col("n_sales") != 0)


PRICE_COUNTS = Table(
    "price_counts",
    {**_PRICE_KEY_COLUMNS, "n_sales": "bigint"},
    tuple(_PRICE_KEY_COLUMNS),
    _sum_net_counts,
)
