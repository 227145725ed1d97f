"""Jobs that expose intermediate build stages for tracing a metric's lineage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.config import DEFAULT_BUYER, DEFAULT_SETTINGS, PILLARS, Buyer, Settings
from areascore.functions.measures import clipped_score, winsorize
from areascore.functions.text import clean_postcode, quote_name
from areascore.operators.scaling import collect_as_literals, compute_clip_bounds
from areascore.plans.build import open_or_build
from areascore.plans.study import Study
from areascore.sources.tables import (
    BUILD_STEPS,
    CRIME_COUNTS,
    STAGED_SALES,
    SUBURB_BOUNDARIES,
)
from areascore.stages import crime, scoring
from areascore.stages.pillars import RAW_COLUMNS, SCORE_COLUMNS
from areascore.stages.prices import compute_window_medians
from areascore.stages.sales import STAGING_COLUMNS, with_staging_columns
from areascore.stages.suburbs import classify_boundary_scope


def stage_row_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each step's input and output row counts, as recorded by the build in ``output_dir``.

    No other table is read. Without that directory, a temporary build is run.
    """
    return open_or_build(Study(spark, data_dir, settings), output_dir).read(BUILD_STEPS)


def trace_boundary_scope(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify suburbs as in scope, missing geometry, out of state or outside the bounding box."""
    return classify_boundary_scope(
        Study(spark, data_dir).read(SUBURB_BOUNDARIES), settings
    )


def clean_sales(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all valid sales with typed columns and a join key, before the suburb join."""
    valid_df = Study(
        spark, data_dir, settings, ["property_id", "property_post_code"]
    ).valid_sales()
    postcode = clean_postcode(F.col("property_post_code")).alias("postcode")
    return valid_df.select(
        "property_id", "name_key", postcode, "contract_date", "price"
    )


def current_window_sales(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the staged sales used for current suburb medians: the last year and later dates."""
    sales_df = Study(spark, data_dir, settings, STAGING_COLUMNS).staged_sales(
        settings.current_window
    )
    return STAGED_SALES.conform(with_staging_columns(sales_df))


def get_base_window_sales(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the staged sales from the oldest retained year, the baseline for price growth."""
    sales_df = Study(spark, data_dir, settings, STAGING_COLUMNS).staged_sales(
        settings.base_window
    )
    return STAGED_SALES.conform(with_staging_columns(sales_df))


def window_prices(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return both windows' counts and medians per suburb, even with too few sales for growth."""
    sales_df = Study(spark, data_dir, settings).staged_sales(*settings.price_windows)
    return compute_window_medians(sales_df, settings, ["suburb_id"])


def select_recent_crime_months(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return crime records with only the month columns used for the crime rate, and their sum."""
    crime_df = Study(spark, data_dir).read(CRIME_COUNTS)
    month_columns = crime.get_recent_month_columns(crime_df, settings)
    total = crime.sum_offences(month_columns).alias("offences")
    return crime_df.select(
        *CRIME_COUNTS.columns, *map(quote_name, month_columns), total
    )


def trace_offences_by_spelling(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the recent offence total and join key for each spelling of a suburb name."""
    return crime.sum_offences_by_spelling(
        Study(spark, data_dir, settings).crime_records
    )


def trace_pillar_scaling(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return raw, clipped and scaled values per suburb and pillar, including unpriced suburbs."""
    pillars_df = Study(spark, data_dir, settings).raw_pillars
    bounds = collect_as_literals(
        compute_clip_bounds(pillars_df, RAW_COLUMNS, settings.clip)
    )

    def build_scaling_struct(pillar: str, raw_column: str) -> Column:
        value = F.col(raw_column)
        low = bounds[f"{raw_column}_low"]
        high = bounds[f"{raw_column}_high"]
        return F.struct(
            F.lit(pillar).alias("pillar"),
            value.alias("raw_value"),
            winsorize(value, low, high).alias("clipped_value"),
            clipped_score(value, low, high).alias("score"),
        )

    return pillars_df.select(
        "suburb_id", F.inline(F.array(*map(build_scaling_struct, PILLARS, RAW_COLUMNS)))
    )


def compute_score_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    buyer: Buyer = DEFAULT_BUYER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each pillar's weighted contribution to each suburb's composite score."""
    weights = buyer.weights

    def compute_contribution(pillar: str, score_column: str) -> Column:
        normalized_weight = getattr(weights, pillar) / weights.divisor
        return (F.coalesce(score_column, F.lit(0.0)) * normalized_weight).alias(
            f"{pillar}_points"
        )

    return Study(spark, data_dir, settings).fact.select(
        "suburb_id",
        "suburb_name",
        *map(compute_contribution, PILLARS, SCORE_COLUMNS),
        scoring.composite(weights).alias("composite"),
    )
