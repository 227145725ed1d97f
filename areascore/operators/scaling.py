"""Column scaling: z-scores and clipped 0-100 scores.

Statistics for all columns are aggregated in one pass and applied as literals, so the rows
themselves are never shuffled. The input is read twice and should be cheap to scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.functions.measures import clipped_score, z_score
from areascore.operators.joins import lookup_join
from areascore.operators.quantiles import Quantile, grouped_quantiles
from areascore.runtime.scratch import materialize


def population_stddev(value: Column) -> Column:
    """Build a population standard deviation aggregate that is exactly 0 for a constant column."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))


def compute_moments(df: DataFrame, signals: Mapping[str, Column]) -> DataFrame:
    """Return one row with ``<name>_mean`` and ``<name>_deviation`` per signal, ignoring nulls."""
    means = [F.avg(value).alias(f"{name}_mean") for name, value in signals.items()]
    stddevs = [
        population_stddev(value).alias(f"{name}_deviation")
        for name, value in signals.items()
    ]
    return df.agg(*means, *stddevs)


def compute_clip_bounds(
    df: DataFrame,
    columns: Sequence[str],
    clip: tuple[float, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the two ``clip`` quantiles per group, as ``<column>_low`` and ``<column>_high``."""
    quantiles = {
        f"{column}_{bound}": Quantile(column, fraction)
        for column in columns
        for bound, fraction in zip(("low", "high"), clip)
    }
    return grouped_quantiles(df, keys, quantiles)


def collect_as_literals(statistics: DataFrame) -> dict[str, Column]:
    """Collect a single-row aggregate and return its values as typed literals."""
    row = statistics.first()
    return {name: F.lit(row[name]).cast(dtype) for name, dtype in statistics.dtypes}


def with_z_scores(df: DataFrame, signals: Mapping[str, Column]) -> DataFrame:
    """Add each signal's z-score, computed over all rows, as a column named after the signal."""
    moments = collect_as_literals(compute_moments(df, signals))
    return df.withColumns(
        {
            name: z_score(value, moments[f"{name}_mean"], moments[f"{name}_deviation"])
            for name, value in signals.items()
        }
    )


def with_scores(
    df: DataFrame,
    sources: Mapping[str, str],
    clip: tuple[float, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add 0-100 scores. ``sources`` maps each score column to the input column it scales.

    With ``keys``, which must not be null, each group is scaled using its own clip bounds.
    """
    bounds = compute_clip_bounds(df, list(sources.values()), clip, keys)
    if keys:
        bound_columns = {name: F.col(name) for name in bounds.drop(*keys).columns}
        rows = lookup_join(df, materialize(bounds), keys, "left").select(
            *df.columns, *bound_columns
        )
    else:
        rows, bound_columns = df, collect_as_literals(bounds)
    scores = {
        name: clipped_score(
            F.col(source),
            bound_columns[f"{source}_low"],
            bound_columns[f"{source}_high"],
        )
        for name, source in sources.items()
    }
    return rows.withColumns(scores).drop(*bound_columns)
