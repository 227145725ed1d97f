"""Crime analyses: historical rates, category breakdowns and current population estimates.

Unlike in the fact table, all spellings of a suburb's name are aggregated together here.
"""

import re
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascore.config import Settings
from areascore.functions.arrays import constant_array
from areascore.functions.measures import relative_change, suppressed_rate
from areascore.functions.text import quote_name
from areascore.operators.joins import left_join_all, lookup_join
from areascore.runtime.scratch import materialize, materialize_if_needed
from areascore.sources.inputs import InputError
from areascore.sources.tables import CRIME_COUNTS
from areascore.stages.crime import get_month_columns, filter_named_records
from areascore.stages.suburbs import join_suburbs_by_name, build_name_index

# Month headers are in English regardless of the system locale.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
MONTH_HEADER = re.compile(rf"({'|'.join(MONTH_NAMES)})[_ ](\d{{4}})")
MONTHS_PER_SCAN = 48


def parse_month_column(column: str) -> date:
    """Parse a column name like 'jan_1995' or 'Jan 1995' into the first day of that month."""
    match = MONTH_HEADER.fullmatch(column.lower())
    if not match:
        raise InputError(f"{column!r} in {CRIME_COUNTS.name} does not name a month")
    return date(int(match[2]), MONTH_NAMES.index(match[1]) + 1, 1)


def unpivot_months(counts: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per record and month: ``id_columns``, month index ``place``, ``offences``.

    Spark disables vectorized reads and whole-stage codegen above 100 columns, so the months are
    read in chunks, one scan each. With a columnar format, no month column is read twice.
    """
    month_columns = get_month_columns(counts)

    def unpivot_chunk(offset: int) -> DataFrame:
        quoted_names = ", ".join(
            map(quote_name, month_columns[offset : offset + MONTHS_PER_SCAN])
        )
        exploded = counts.selectExpr(
            *id_columns, f"posexplode(array({quoted_names})) AS (place, offences)"
        )
        return exploded.selectExpr(
            *id_columns, f"place + {offset} AS place", "offences"
        )

    return reduce(
        DataFrame.union,
        map(unpivot_chunk, range(0, len(month_columns), MONTHS_PER_SCAN)),
    )


def month_at_index(counts: DataFrame, index: Column) -> Column:
    """Return the first day of the month at a zero-based ``index`` into the month columns."""
    month_starts = [
        parse_month_column(month).isoformat() for month in get_month_columns(counts)
    ]
    return F.get(constant_array(month_starts, "date"), index)


def unpivot_nonzero_counts(counts: DataFrame) -> DataFrame:
    """Unpivot the wide table to long format without a shuffle, dropping null and zero counts."""
    nonzero_counts = unpivot_months(counts, *CRIME_COUNTS.columns).filter(
        F.col("offences") != 0
    )
    month = month_at_index(counts, F.col("place")).alias("month_start")
    return nonzero_counts.select(*CRIME_COUNTS.columns, month, "offences")


def compute_yearly_rates(
    counts: DataFrame, suburbs: DataFrame, population: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the offence count, crime rate and year-over-year change per matched suburb and year."""
    years = constant_array(
        [parse_month_column(month).year for month in get_month_columns(counts)], "int"
    )
    offences = F.col("offences")
    total = F.coalesce(F.sum(offences), F.lit(0)).alias("offences")
    year = F.get(years, F.col("place")).alias("crime_year")
    per_spelling = unpivot_months(counts, "suburb").groupBy("suburb", year).agg(total)
    prior_year_offences = F.lag(offences).over(
        Window.partitionBy("name_key").orderBy("crime_year")
    )
    per_name = (
        filter_named_records(per_spelling)
        .repartition("name_key")
        .groupBy("name_key", "crime_year")
        .agg(total)
        .withColumn("yearly_change", relative_change(offences, prior_year_offences))
    )
    population_lookup = left_join_all(
        build_name_index(suburbs), [population], "suburb_id"
    )
    rate = suppressed_rate(offences, F.col("total_pop"), settings.crime_min_pop)
    return lookup_join(per_name, population_lookup, ["name_key"]).select(
        "suburb_id",
        "crime_year",
        offences,
        rate.alias("crime_per_1000"),
        "yearly_change",
    )


def compute_category_shares(records: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Compute each category's share of a suburb's offences and its ratio to the area-wide share."""
    category = F.coalesce("offence_category", F.lit("unknown")).alias("category")
    per_name = (
        filter_named_records(records)
        .groupBy("name_key", category)
        .agg(F.sum("offences").alias("offences"))
        .filter(F.col("offences") > 0)
    )
    category_counts = materialize(join_suburbs_by_name(per_name, suburbs))
    total_offences = category_counts.agg(F.sum("offences")).scalar()
    area_shares = (
        category_counts.groupBy("category")
        .agg(F.sum("offences").alias("in_category"))
        .select("category", (F.col("in_category") / total_offences).alias("area_share"))
    )
    suburb_window = Window.partitionBy("suburb_id")
    share = F.col("offences") / F.sum("offences").over(suburb_window)
    return lookup_join(category_counts, area_shares, ["category"], "left").select(
        "suburb_id",
        "category",
        "offences",
        share.alias("share"),
        (share / F.col("area_share")).alias("concentration"),
        F.rank().over(suburb_window.orderBy(F.desc("offences"))).alias("category_rank"),
    )


def estimate_current_population(
    mesh_blocks: DataFrame, estimates: DataFrame, estimate_column: str
) -> DataFrame:
    """Allocate each SA2's latest population estimate to suburbs, weighted by census population."""
    census_population = F.sum(F.greatest("persons", F.lit(0))).alias("residents")
    overlaps = materialize_if_needed(
        mesh_blocks.groupBy("sa2_code_2021", "sal_code_2021").agg(census_population)
    )
    sa2_totals = (
        overlaps.groupBy("sa2_code_2021")
        .agg(F.sum("residents").alias("area_residents"))
        .join(estimates.select("sa2_code_2021", estimate_column), "sa2_code_2021")
    )
    estimate = F.col(estimate_column).cast("double")
    allocated_population = F.try_divide(
        estimate * F.col("residents"), F.col("area_residents")
    )
    return (
        lookup_join(overlaps, sa2_totals, ["sa2_code_2021"])
        .groupBy(F.col("sal_code_2021").alias("suburb_id"))
        .agg(F.sum(allocated_population).alias("current_pop"))
    )
