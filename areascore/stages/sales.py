"""Clean raw sale records and join them to suburbs. Records are not deduplicated."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.config import Settings
from areascore.functions.dates import Period, midnight, in_periods
from areascore.functions.parsing import parse_rounded_bigint, parse_date, parse_number
from areascore.functions.text import clean_postcode, source_name_key, strip
from areascore.operators.joins import lookup_join
from areascore.stages.suburbs import build_name_index

SQUARE_METRES_PER_HECTARE = 10_000
# Optional input columns, grouped by purpose.
STAGING_COLUMNS = ("property_post_code", "primary_purpose")
DWELLING_COLUMNS = ("strata_lot_number",)
AREA_COLUMNS = ("area", "area_type")
DELIVERY_COLUMNS = ("download_date_time",)
# Composite key that identifies a sale. Either column may be missing from a record.
SALE_KEY = ("dealing_number", "property_id")


def parse_contract_date(settings: Settings) -> Column:
    """Parse a raw record's contract date; null if it is invalid or not in the expected format."""
    return parse_date(F.col("contract_date"), settings.date_format)


def is_valid_sale(settings: Settings) -> Column:
    """Return whether a raw record is residential, with a valid date and price above the minimum."""
    is_residential = F.col("nature_of_property") == settings.nature
    above_min_price = parse_number(F.col("purchase_price")) > settings.min_price
    return is_residential & above_min_price & parse_contract_date(settings).isNotNull()


def is_in_periods(settings: Settings, *periods: Period) -> Column:
    """Return whether a raw record, assumed to be valid, falls in any of the periods.

    ISO dates sort lexicographically, so they are compared as strings. This lets Parquet skip row
    groups through predicate pushdown, and avoids parsing out-of-range records.
    """
    is_iso = settings.date_format is None
    return in_periods(
        F.col("contract_date") if is_iso else parse_contract_date(settings), *periods
    )


def is_delivered_before(cutoff_date: date) -> Column:
    """Return whether a record was delivered before the start of ``cutoff_date``."""
    return F.col("download_date_time") < midnight(cutoff_date)


def locality_key() -> Column:
    """Return ``name_key``, the join key that matches a raw record's locality to suburbs."""
    return source_name_key(F.col("property_locality")).alias("name_key")


def valid_sales(raw: DataFrame, settings: Settings, *periods: Period) -> DataFrame:
    """Return valid, typed records for all localities, restricted to ``periods`` if given."""
    filtered = raw.filter(is_in_periods(settings, *periods)) if periods else raw
    return with_typed_columns(filtered.filter(is_valid_sale(settings)), settings)


def with_typed_columns(valid: DataFrame, settings: Settings) -> DataFrame:
    """Add ``name_key`` and a whole-dollar ``price`` to valid records, and parse their date."""
    return valid.withColumns(
        {
            "name_key": locality_key(),
            "price": parse_rounded_bigint(F.col("purchase_price")),
            "contract_date": F.try_to_date("contract_date", settings.date_format),
        }
    )


def join_suburbs(valid: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Join valid sales to suburbs on ``name_key``, preserving the raw columns.

    The name is the only join key available, so a sale fans out to every suburb with that name.
    """
    return lookup_join(valid, build_name_index(suburbs, "suburb_name"), ["name_key"])


def with_staging_columns(sales: DataFrame) -> DataFrame:
    """Add the descriptive columns of the staging table."""
    return sales.withColumns(
        {
            "vg_locality": F.col("property_locality"),
            "postcode": clean_postcode(F.col("property_post_code")),
            "purpose": F.col("primary_purpose"),
        }
    )


def stage_sales(valid: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Build the staging table rows, preserving the raw columns."""
    return join_suburbs(with_staging_columns(valid), suburbs)


def get_rejected_sales(
    raw: DataFrame, suburbs: DataFrame, settings: Settings
) -> DataFrame:
    """Return the raw records rejected by staging, each with the first ``reason`` that applies."""
    suburb_keys = (
        build_name_index(suburbs)
        .groupBy("name_key")
        .agg(F.lit(True).alias("has_suburb"))
    )
    price = parse_number(F.col("purchase_price"))
    reason = (
        F.when(
            ~F.col("nature_of_property").eqNullSafe(settings.nature), "not_residential"
        )
        .when(price.isNull(), "bad_price")
        .when(price <= settings.min_price, "low_price")
        .when(parse_contract_date(settings).isNull(), "bad_date")
        .when(F.col("has_suburb").isNull(), "no_suburb")
        .when(~is_in_periods(settings, settings.history), "too_old")
    )
    joined = lookup_join(
        raw.select("*", locality_key()), suburb_keys, ["name_key"], "left"
    )
    return joined.select(*raw.columns, reason.alias("reason")).dropna(subset="reason")


def compute_staging_counts(
    raw: DataFrame, suburbs: DataFrame, settings: Settings
) -> DataFrame:
    """Return a one-row staging summary. Pre-aggregates by name to avoid a per-sale join."""
    valid_date = F.when(is_valid_sale(settings), parse_contract_date(settings)).alias(
        "valid_date"
    )
    counts_by_name = (
        raw.select(locality_key(), valid_date)
        .groupBy("name_key")
        .agg(
            F.count("*").alias("n_raw"),
            F.count("valid_date").alias("n_valid"),
            F.min("valid_date").alias("first_date"),
            F.max("valid_date").alias("last_date"),
            F.count_if(in_periods(F.col("valid_date"), settings.history)).alias(
                "n_kept"
            ),
        )
    )
    suburb_counts = (
        build_name_index(suburbs)
        .groupBy("name_key")
        .agg(F.count("*").alias("n_sharing"))
    )

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return counts_by_name.join(suburb_counts, "name_key", "left").agg(
        sum_or_zero(F.col("n_raw")).alias("n_raw"),
        sum_or_zero(F.col("n_valid")).alias("n_valid"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        sum_or_zero(F.col("n_kept") * F.col("n_sharing")).alias("n_staged"),
        sum_or_zero(F.when(F.col("n_kept") > 0, F.col("n_sharing"))).alias("n_suburbs"),
    )


def dwelling_type() -> Column:
    """Return 'unit' for a sale with a strata lot number, otherwise 'house'."""
    return F.when(strip(F.col("strata_lot_number")) != "", "unit").otherwise("house")


def area_in_square_metres() -> Column:
    """Convert a sale's area to square metres; null unless finite, positive and in a known unit."""
    area, unit = F.col("area"), F.col("area_type")
    factor = F.when(unit == "M", 1).when(unit == "H", SQUARE_METRES_PER_HECTARE)
    return F.when((area > 0) & (area < float("inf")), area * factor)
