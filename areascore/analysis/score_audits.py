"""Score diagnostics: fact table completeness and pillar scaling statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.config import PILLARS, Settings
from areascore.functions.measures import TIE_DECIMALS
from areascore.operators.ranking import top_rows
from areascore.operators.scaling import (
    collect_as_literals,
    compute_clip_bounds,
    population_stddev,
)
from areascore.stages.pillars import RAW_COLUMNS


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Count non-null values per column, with the most complete column at ``position`` 1."""
    counts = df.agg(*(F.count(name).alias(name) for name in df.columns))
    per_column = counts.unpivot([], df.columns, "column_name", "n_filled")
    ordered = top_rows(per_column, [F.desc("n_filled"), "column_name"], len(df.columns))
    return ordered.select("column_name", "n_filled", "position")


def describe_pillars(pillars: DataFrame, settings: Settings) -> DataFrame:
    """Return each raw pillar's mean, standard deviation, clip bounds and clipped row counts."""
    bounds = collect_as_literals(
        compute_clip_bounds(pillars, RAW_COLUMNS, settings.clip)
    )
    tolerance = 10.0**-TIE_DECIMALS

    def summarise(pillar: str, raw_col: str) -> Column:
        value = F.col(raw_col)
        low = bounds[f"{raw_col}_low"]
        high = bounds[f"{raw_col}_high"]
        return F.struct(
            F.lit(pillar).alias("pillar"),
            F.count(value).alias("n_values"),
            F.avg(value).alias("mean"),
            population_stddev(value).alias("std_dev"),
            low.alias("p01"),
            high.alias("p99"),
            F.count_if(value < low - tolerance).alias("n_below"),
            F.count_if(value > high + tolerance).alias("n_above"),
        )

    summaries = pillars.agg(
        F.array(*map(summarise, PILLARS, RAW_COLUMNS)).alias("summaries")
    )
    return summaries.select(F.inline("summaries"))
