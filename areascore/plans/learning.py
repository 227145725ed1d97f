"""Jobs that train a model, log its evaluation metrics and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.functions.dates import years_before
from areascore.models import forecast, nature, segments, valuation
from areascore.plans.study import Study
from areascore.runtime.reporting import log_metrics
from areascore.runtime.scratch import materialize
from areascore.sources.tables import CRIME_COUNTS, PROPERTY_SALES


def sale_price_model(
    spark: SparkSession,
    data_dir: str,
    *,
    outlier_factor: float = valuation.OUTLIER_FACTOR,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on earlier sales and predict the last year's prices from location, type, size and date.

    Prices more than ``outlier_factor`` times above or below the suburb median are down-weighted.
    """
    sales = Study(spark, data_dir, settings, valuation.INPUT_COLUMNS).staged_sales()
    predictions = materialize(
        valuation.predict_recent_sale_prices(sales, settings, outlier_factor)
    )
    log_metrics(
        "sale_price_model", **valuation.valuation_errors(predictions).first().asDict()
    )
    return predictions


def suburb_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 6,
    seed: int = 1,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster suburbs by their scores to help buyers find similar suburbs."""
    clustered, centres = segments.segment_suburbs(
        Study(spark, data_dir, settings).fact, k, seed
    )
    log_metrics("suburb_segments", centres=[centre.asDict() for centre in centres])
    return clustered


def crime_forecast(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each suburb's monthly offences a year ahead, backtested on the last year of data."""
    analysis = Study(spark, data_dir, settings)
    forecasts = materialize(
        forecast.forecast_last_year(analysis.read(CRIME_COUNTS), analysis.suburbs)
    )
    log_metrics(
        "crime_forecast", **forecast.forecast_errors(forecasts).first().asDict()
    )
    return forecasts


def property_nature_classifier(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify records with no valid property nature, evaluating on the last year's deliveries."""
    raw = Study(spark, data_dir, needs=nature.INPUT_COLUMNS).read(PROPERTY_SALES)
    predictions = materialize(
        nature.predict_natures(raw, years_before(settings.as_of, 1))
    )
    metrics = nature.precision_and_recall(predictions).first()
    log_metrics("property_nature_classifier", natures=metrics.asDict(recursive=True))
    return predictions
