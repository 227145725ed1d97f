"""Estimate home values from suburb price levels, adjusted for dwelling type, size and sale date.

The model regresses log price with one fixed effect per suburb. Demeaning within each suburb
removes those effects, so only a few coefficients remain regardless of the number of suburbs.
A single aggregation by suburb yields both the means and the normal equations.
"""

import math
from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.config import Settings
from areascore.functions.measures import relative_change, strict_row_sum, winsorize
from areascore.operators.joins import lookup_join
from areascore.operators.quantiles import Quantile, grouped_quantiles
from areascore.operators.scaling import collect_as_literals
from areascore.runtime.reporting import log_metrics
from areascore.runtime.scratch import materialize
from areascore.stages.prices import in_current_window
from areascore.stages.sales import (
    AREA_COLUMNS,
    DWELLING_COLUMNS,
    dwelling_type,
    area_in_square_metres,
)

INPUT_COLUMNS = ("property_id", *DWELLING_COLUMNS, *AREA_COLUMNS)
# Prices that differ from their suburb's median by more than this factor are mostly typos.
OUTLIER_FACTOR = 4.0
# Exponent controlling how fast a sale's weight decays beyond the outlier threshold.
OUTLIER_WEIGHT_STEEPNESS = 12
# Areas are clamped to this range, in square metres; beyond it, extra land adds little value.
SMALLEST_AREA, LARGEST_AREA = 10.0, 4000.0
# Minimal ridge penalty to keep the system solvable when features are collinear.
RIDGE = 1e-6


def predict_recent_sale_prices(
    sales: DataFrame, settings: Settings, outlier_factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Train on sales before the most recent year and predict that year's sale prices.

    ``baseline_price`` is the suburb's median training price. Suburbs without training sales fall
    back to market-wide statistics. Both prices are null if the training set is empty. Outliers
    beyond ``outlier_factor`` of the median are progressively down-weighted rather than dropped.
    """
    features = _build_features(settings.as_of)
    output_cols = (
        "suburb_id",
        "property_id",
        F.col("contract_date").cast("date"),
        "price",
    )
    derived_cols = {
        **features,
        "log_price": F.log("price"),
        "held_out": in_current_window(settings),
    }
    dataset = materialize(
        sales.withColumns(derived_cols).select(*output_cols, *derived_cols)
    )
    training = dataset.filter(~F.col("held_out"))

    median_spec = {"baseline_price": Quantile("price")}
    medians = grouped_quantiles(training, ["suburb_id"], median_spec)
    deviation = F.abs(F.col("log_price") - F.log("baseline_price"))
    weight = F.pow(
        F.greatest(deviation / math.log(outlier_factor), F.lit(1.0)),
        -OUTLIER_WEIGHT_STEEPNESS,
    )
    weighted_sales = lookup_join(training, medians, ["suburb_id"]).withColumn(
        "weight", weight
    )
    variables = [*features, "log_price"]
    moments = materialize(_compute_suburb_moments(weighted_sales, variables))
    counts = moments.agg(
        *(F.sum(name).alias(name) for name in ("n_examples", "n_doubtful"))
    )
    log_metrics("sale_price_training", **counts.first().asDict())
    mean_cols = [f"mean_{name}" for name in variables]
    market_stats = collect_as_literals(
        moments.selectExpr(*(f"sum(n * {m}) / sum(n) AS {m}" for m in mean_cols))
    )
    market_stats |= collect_as_literals(grouped_quantiles(training, [], median_spec))

    coefficients = zip(features, _fit_coefficients(moments, variables))
    adjustment = strict_row_sum(
        (F.col(name) - F.col(f"mean_{name}")) * coef for name, coef in coefficients
    )
    predicted = F.exp(F.col("mean_log_price") + adjustment).alias("predicted_price")
    suburb_stats = moments.select("suburb_id", *market_stats)
    return (
        lookup_join(dataset.filter("held_out"), suburb_stats, ["suburb_id"], "left")
        .withColumns(
            {
                name: F.coalesce(name, fallback)
                for name, fallback in market_stats.items()
            }
        )
        .select(*output_cols, "baseline_price", predicted)
    )


def valuation_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the median absolute relative error of the model and of the baseline."""
    errors = predictions.select(
        F.abs(relative_change(F.col("predicted_price"), F.col("price"))).alias("model"),
        F.abs(relative_change(F.col("baseline_price"), F.col("price"))).alias(
            "baseline"
        ),
    )
    median_specs = {
        "model_error": Quantile("model"),
        "baseline_error": Quantile("baseline"),
    }
    return grouped_quantiles(errors, [], median_specs, F.count("*").alias("n_sales"))


def _build_features(as_of: date) -> dict[str, Column]:
    is_unit = dwelling_type() == "unit"
    area = area_in_square_metres()
    log_area = F.log(winsorize(area, F.lit(SMALLEST_AREA), F.lit(LARGEST_AREA)))
    # Future dates are typos, so do not extrapolate the trend past the as-of date.
    days_ago = F.greatest(F.datediff(F.lit(as_of), "contract_date"), F.lit(0))
    features = {
        "is_unit": is_unit,
        "years_ago": days_ago / 365.25,
        "house_log_area": F.when(~is_unit, log_area),
        "unit_log_area": F.when(is_unit, log_area),
        "is_unsized_house": ~is_unit & area.isNull(),
        "is_unsized_unit": is_unit & area.isNull(),
        "is_acreage": area > LARGEST_AREA,
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def _compute_suburb_moments(
    weighted_sales: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Compute each suburb's total weight ``n``, weighted means and weighted cross-product sums."""
    pairs = combinations_with_replacement(variables, 2)
    return weighted_sales.groupBy("suburb_id", "baseline_price").agg(
        F.count("*").alias("n_examples"),
        F.count_if(F.col("weight") < 1).alias("n_doubtful"),
        F.sum("weight").alias("n"),
        *(
            F.expr(f"sum(weight * {name}) / sum(weight) AS mean_{name}")
            for name in variables
        ),
        *(F.expr(f"sum(weight * {a} * {b}) AS {a}_by_{b}") for a, b in pairs),
    )


def _fit_coefficients(moments: DataFrame, variables: Sequence[str]) -> list[float]:
    """Fit within-suburb regression coefficients, using the last variable as the target."""
    pairs = combinations_with_replacement(variables, 2)
    cov_exprs = (
        f"sum({a}_by_{b} - n * mean_{a} * mean_{b}) / sum(n)" for a, b in pairs
    )
    upper = np.zeros((len(variables), len(variables)))
    upper[np.triu_indices_from(upper)] = [
        value or 0 for value in moments.selectExpr(*cov_exprs).first()
    ]
    covariance = upper + np.triu(upper, 1).T + RIDGE * np.eye(len(variables))
    return np.linalg.solve(covariance[:-1, :-1], covariance[:-1, -1]).tolist()
