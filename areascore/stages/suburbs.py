"""The suburb dimension: one row per suburb in the study area, with its name and centroid."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.config import Settings
from areascore.functions.geo import in_box, midpoint
from areascore.functions.parsing import nan_to_null
from areascore.functions.text import suburb_name_key
from areascore.operators.joins import lookup_join
from areascore.sources.tables import DIM_SUBURB

BBOX_EDGES = ("lon_min", "lat_min", "lon_max", "lat_max")


def with_location_and_scope(boundaries: DataFrame, settings: Settings) -> DataFrame:
    """Add the dimension columns and an ``in_scope`` flag to every boundary record.

    The centroid is the bounding box midpoint, so a record without geometry has no centroid.
    """
    lat = midpoint(F.col("lat_min"), F.col("lat_max"))
    lon = midpoint(F.col("lon_min"), F.col("lon_max"))
    return boundaries.withColumns(
        {
            "suburb_id": F.col("sal_code21"),
            "suburb_name": F.col("sal_name21"),
            "suburb_name_norm": suburb_name_key(F.col("sal_name21")),
            "centroid_lat": lat,
            "centroid_lon": lon,
            "area_sqkm": nan_to_null(F.col("areasqkm21")),
            "in_scope": _in_state(settings) & in_box(lat, lon, settings.box),
        }
    )


def filter_suburbs_in_scope(
    boundaries: DataFrame, settings: Settings, *extra_cols: str
) -> DataFrame:
    """Return in-scope dimension rows with any boundary ``extra_cols``. Names are not unique."""
    located = with_location_and_scope(boundaries, settings).filter("in_scope")
    return located.select(*DIM_SUBURB.columns, *extra_cols)


def filter_suburbs_by_id(
    boundaries: DataFrame, suburb_ids: DataFrame, settings: Settings
) -> DataFrame:
    """Return dimension rows for the ``suburb_ids`` that have geometry, regardless of scope."""
    located = with_location_and_scope(boundaries, settings).filter(_has_shape())
    return located.join(suburb_ids, "suburb_id", "left_semi").select(
        *DIM_SUBURB.columns
    )


def compute_scope_counts(boundaries: DataFrame, settings: Settings) -> DataFrame:
    """Return one row with the number of boundary records remaining after each filter."""
    has_shape = _has_shape()
    return with_location_and_scope(boundaries, settings).agg(
        F.count("*").alias("n_records"),
        F.count_if(~has_shape).alias("n_without_shape"),
        F.count_if(has_shape).alias("n_with_shape"),
        F.count_if(has_shape & _in_state(settings)).alias("n_in_state"),
        F.count_if("in_scope").alias("n_in_scope"),
    )


def classify_boundary_scope(boundaries: DataFrame, settings: Settings) -> DataFrame:
    """Return each boundary record's centroid and ``outcome``: 'in_scope' or an exclusion reason."""
    outcome = (
        F.when(F.col("in_scope"), "in_scope")
        .when(~_has_shape(), "no_shape")
        .when(~_in_state(settings), "other_state")
        .otherwise("outside_box")
    )
    centroid_cols = "centroid_lat", "centroid_lon"
    located = with_location_and_scope(boundaries, settings)
    centroid_exprs = (nan_to_null(F.col(name)).alias(name) for name in centroid_cols)
    return located.select(
        "suburb_id", "suburb_name", *centroid_exprs, outcome.alias("outcome")
    )


def build_name_index(suburbs: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a lookup from the ``name_key`` join key to ``suburb_id`` and any ``extra_cols``."""
    return suburbs.select(
        F.col("suburb_name_norm").alias("name_key"), "suburb_id", *extra_cols
    )


def join_suburbs_by_name(metrics_by_name: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Join per-``name_key`` metrics to every matching suburb, with ``suburb_id`` as first column.

    Records map to suburbs by name alone, so they can be pre-aggregated by name. This avoids joining
    individual records to a dimension that may be too large to broadcast.
    """
    metric_cols = [column for column in metrics_by_name.columns if column != "name_key"]
    joined = lookup_join(
        metrics_by_name, build_name_index(suburbs), ["name_key"], costly_rows=True
    )
    return joined.select("suburb_id", *metric_cols)


def _has_shape() -> Column:
    return reduce(and_, (nan_to_null(F.col(edge)).isNotNull() for edge in BBOX_EDGES))


def _in_state(settings: Settings) -> Column:
    return F.col("ste_code21") == settings.state
