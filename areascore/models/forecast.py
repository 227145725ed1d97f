"""Forecast monthly offences a year ahead as an annual level times a long-run seasonal share.

The level is an exponentially weighted mean that favours recent years. Each suburb's seasonal
shares are shrunk towards the area-wide shares, more strongly the less history the suburb has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areascore.analysis.offences import month_at_index, unpivot_months
from areascore.functions.arrays import constant_array
from areascore.operators.joins import lookup_join
from areascore.runtime.scratch import materialize
from areascore.sources.inputs import InputError
from areascore.stages.crime import get_month_columns, filter_named_records
from areascore.stages.suburbs import join_suburbs_by_name

MONTHS_PER_YEAR = 12
# Weight of each year in the annual level, relative to the following year.
YEARLY_DECAY = 0.4
# Historical offence count at which suburb and area-wide seasonality get equal weight.
SEASON_PRIOR = 10_000


def forecast_last_year(counts: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Forecast each matched suburb's last twelve months from the months before them.

    ``actual`` is the observed count, and ``baseline`` is that of the same month a year earlier.
    """
    series = materialize(join_suburbs_by_name(_compute_seasonal_sums(counts), suburbs))

    area_total = series.agg(F.sum("lifetime")).scalar()
    area_seasonality = (
        series.groupBy("month_start")
        .agg(F.sum("lifetime").alias("in_month"))
        .select("month_start", F.try_divide("in_month", area_total).alias("area_share"))
    )
    suburb_window = Window.partitionBy("suburb_id")
    seasonal_share = F.try_divide(
        F.col("lifetime") + SEASON_PRIOR * F.col("area_share"),
        F.sum("lifetime").over(suburb_window) + SEASON_PRIOR,
    )
    forecast = F.greatest(
        F.sum("recent").over(suburb_window) * seasonal_share, F.lit(0.0)
    )
    return lookup_join(series, area_seasonality, ["month_start"], "left").select(
        "suburb_id", "month_start", "actual", "baseline", forecast.alias("forecast")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the baseline."""
    return forecasts.agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.sum(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )


def _compute_seasonal_sums(counts: DataFrame) -> DataFrame:
    """Aggregate each calendar month's offences across years, per name key and holdout month.

    Only ``actual`` uses the holdout year. ``lifetime`` is the unweighted sum of all earlier years,
    and ``recent`` is their exponentially weighted mean.
    """
    n_months = len(get_month_columns(counts))
    if n_months < 2 * MONTHS_PER_YEAR:
        raise InputError(f"a forecast needs 24 months of offences, not {n_months}")
    decay = [YEARLY_DECAY**age for age in range(n_months // MONTHS_PER_YEAR - 1)]
    weights = constant_array([weight / sum(decay) for weight in decay], "double")

    month_index = F.col("place")
    offences = F.col("offences")
    years_back = F.col("years_back")
    terms = {
        "actual": F.when(years_back == 0, offences),
        "baseline": F.when(years_back == 1, offences),
        "lifetime": F.when(years_back > 0, offences),
        "recent": offences * F.get(weights, years_back - 1),
    }
    per_raw_name = (
        unpivot_months(counts, "suburb")
        .withColumn(
            "years_back", ((n_months - 1 - month_index) / MONTHS_PER_YEAR).cast("int")
        )
        .filter((years_back == 0) | (offences != 0))
        .groupBy("suburb", (month_index + MONTHS_PER_YEAR * years_back).alias("target"))
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )
    return (
        filter_named_records(per_raw_name)
        .groupBy(
            "name_key", month_at_index(counts, F.col("target")).alias("month_start")
        )
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in terms))
    )
