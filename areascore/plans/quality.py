"""Input data quality jobs: rejected rows, join fan-out and anomalies that pass staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.analysis import names, sale_audits
from areascore.config import DEFAULT_SETTINGS, Settings
from areascore.plans.study import Study
from areascore.runtime.reporting import log_metrics
from areascore.sources.tables import (
    CRIME_COUNTS,
    PROPERTY_SALES,
    SUBURB_BOUNDARIES,
    VALIDATED_COLUMNS,
    Table,
)
from areascore.sources.warehouse import Warehouse
from areascore.stages.crime import sum_offences_by_spelling
from areascore.stages.sales import DELIVERY_COLUMNS, SALE_KEY, get_rejected_sales

_AUDITED_SALES = PROPERTY_SALES.only(
    "property_id", "dealing_number", "download_date_time", *VALIDATED_COLUMNS
)
QUARANTINE = Table("quarantined_sales", {**_AUDITED_SALES.columns, "reason": "string"})


def sales_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine every raw sale that staging rejects, with its rejection reason, for auditing."""
    analysis = Study(spark, data_dir, settings, _AUDITED_SALES.columns)
    rejected = get_rejected_sales(
        analysis.read(PROPERTY_SALES), analysis.suburbs, settings
    )
    stored = Warehouse(spark, output_dir).replace(QUARANTINE, rejected)
    log_metrics(
        QUARANTINE.name, **dict(stored.groupBy("reason").agg(F.count("*")).collect())
    )
    return stored


def unmatched_localities(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the names in sales and crime data that match no suburb, with reasons and row counts."""
    inputs = map(
        Study(spark, data_dir).read, (PROPERTY_SALES, CRIME_COUNTS, SUBURB_BOUNDARIES)
    )
    return names.find_unmatched_names(*inputs, settings)


def locality_match_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    max_edits: int = 2,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Suggest the best-matching suburb for each misspelt or unqualified name."""
    unmatched = unmatched_localities(spark, data_dir, settings=settings)
    return names.suggest_suburbs(
        unmatched, Study(spark, data_dir, settings).suburbs, max_edits
    )


def name_key_collisions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the name keys that fan out in the sales and crime joins, and count the extra rows."""
    analysis = Study(spark, data_dir, settings)
    spellings = sum_offences_by_spelling(analysis.crime_records)
    return names.find_name_collisions(
        analysis.valid_sales(settings.history), spellings, analysis.suburbs
    )


def multi_property_dealings(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find dealings that repeat one total price across several properties, inflating medians."""
    return sale_audits.find_multi_property_dealings(
        Study(spark, data_dir, settings, SALE_KEY).valid_sales()
    )


def sale_price_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = sale_audits.OUTLIER_THRESHOLD,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find staged sales that are price outliers within their suburb, such as data entry errors."""
    analysis = Study(spark, data_dir, settings)
    return sale_audits.find_price_outliers(
        analysis.valid_sales(settings.history), analysis.suburbs, threshold
    )


def reporting_lag(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the publication lag of sales, which indicates how incomplete recent months are."""
    analysis = Study(spark, data_dir, settings, DELIVERY_COLUMNS)
    return sale_audits.compute_publication_lags(analysis.valid_sales())
