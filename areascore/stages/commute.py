"""Commute times estimated from straight-line distance: suitable for ranking, not trip planning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.config import Anchor, Settings
from areascore.functions.geo import km_to_anchor


def distance_to(anchor: Anchor) -> Column:
    """Return the distance in kilometres from a suburb's centroid to ``anchor``."""
    return km_to_anchor(F.col("centroid_lat"), F.col("centroid_lon"), anchor)


def with_commute(suburbs: DataFrame, settings: Settings) -> DataFrame:
    """Add ``distance_km`` and ``commute_minutes_cbd`` to every suburb."""
    with_distance = suburbs.withColumn("distance_km", distance_to(settings.anchor))
    minutes = F.col("distance_km") * settings.minutes_per_km
    return with_distance.withColumn("commute_minutes_cbd", minutes)
