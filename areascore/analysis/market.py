"""Housing market analyses. All medians and percentiles are exact.

Per-suburb analyses take ``valid_sales`` and group by locality name. Cross-suburb analyses take
``staged_sales``, in which a sale appears once for each suburb that matches its locality name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascore.config import Settings
from areascore.functions.arrays import sorted_quantile
from areascore.functions.measures import (
    budget_headroom,
    clipped_score,
    rounded_sort_key,
    positive_or_null,
    relative_change,
    winsorize,
    z_score,
)
from areascore.functions.parsing import round_to_whole
from areascore.operators.joins import left_join_all, lookup_join
from areascore.operators.quantiles import (
    Quantile,
    grouped_quantiles,
    quantile_from_positions,
    split_by_group_size,
)
from areascore.operators.ranking import (
    top_rows,
    top_rows_per_group,
    compute_value_positions,
    with_rank,
)
from areascore.operators.scaling import (
    collect_as_literals,
    compute_moments,
    with_scores,
)
from areascore.runtime.limits import spread
from areascore.runtime.scratch import materialize, materialize_if_needed
from areascore.stages.prices import in_current_window, compute_price_metrics
from areascore.stages.sales import dwelling_type, area_in_square_metres
from areascore.stages.suburbs import join_suburbs_by_name, build_name_index

WEEKS_PER_YEAR = 52
SUBMARKET_KEYS = ("name_key", "dwelling_type")


def get_top_names_by_sales(
    valid_sales: DataFrame, suburbs: DataFrame, k: int, min_sales: int
) -> DataFrame:
    """Return the top ``k`` suburb names by sales count. Medians are computed only for these.

    Suburbs that share a name each match all of its sales, which multiplies the count but leaves
    the median unchanged.
    """
    sales = materialize_if_needed(
        valid_sales.select("name_key", "contract_date", "price")
    )
    per_name = sales.groupBy("name_key").agg(
        F.count("*").alias("n_records"),
        F.max("contract_date").cast("date").alias("latest_sale"),
    )
    eligible_names = (
        lookup_join(per_name, build_name_index(suburbs, "suburb_name"), ["name_key"])
        .groupBy("name_key", "suburb_name", "latest_sale")
        .agg(F.sum("n_records").alias("n_sales"))
        .filter(F.col("n_sales") >= min_sales)
    )
    top_names = top_rows(eligible_names, [F.desc("n_sales"), "suburb_name"], k)
    top_name_sales = lookup_join(sales, top_names, ["name_key"])
    medians = grouped_quantiles(
        top_name_sales, top_names.columns, {"median": Quantile("price")}
    )
    median = round_to_whole(F.col("median")).alias("median_12m")
    return medians.select("position", "suburb_name", "n_sales", median, "latest_sale")


def compute_affordability_by_type(
    valid_sales: DataFrame, suburbs: DataFrame, settings: Settings
) -> DataFrame:
    """Compute price metrics per suburb and dwelling type, normalizing scores within each type."""
    per_name = compute_price_metrics(
        materialize_if_needed(_select_dwelling_columns(valid_sales)),
        settings,
        SUBMARKET_KEYS,
    )
    metrics = materialize(join_suburbs_by_name(per_name, suburbs))
    n_suburb_sales = F.sum("n_sales_12m").over(Window.partitionBy("suburb_id"))
    enriched = metrics.drop("n_sales_5yr_ago").withColumns(
        {
            "sales_share": F.col("n_sales_12m") / n_suburb_sales,
            "affordability_raw": budget_headroom(
                F.col("median_sale_price_12m"), settings.budget
            ),
        }
    )
    source_columns = {"affordability_norm": "affordability_raw"}
    return with_scores(enriched, source_columns, settings.clip, ["dwelling_type"])


def compute_rolling_medians(
    valid_sales: DataFrame, suburbs: DataFrame, settings: Settings, n_months: int
) -> DataFrame:
    """Compute each suburb's rolling twelve-month median for the last ``n_months`` complete months.

    A sale falls in twelve windows but is shuffled once: each suburb's prices are collected into a
    sorted array, which is filtered per window. Only skewed suburbs, too large for one task, have
    their sales exploded per window and distributed across the cluster.
    """
    # Months are numbered from January of year 0.
    last_month = settings.as_of.year * 12 + settings.as_of.month - 2
    first_month = last_month - n_months + 1
    sale_month = (F.year("contract_date") * 12 + F.month("contract_date") - 1).alias(
        "sold"
    )
    sales = valid_sales.select("name_key", sale_month, "price").filter(
        F.col("sold").between(first_month - 11, last_month)
    )
    unskewed, skewed = split_by_group_size(
        materialize_if_needed(sales), ["name_key"], uses_per_row=12
    )

    month = F.col("month")
    window_sales = F.filter(
        "history", lambda sale: sale["sold"].between(month - 11, month)
    )
    history = F.sort_array(F.collect_list(F.struct("price", "sold")))
    month_bounds = F.greatest(F.min("sold"), F.lit(first_month)), F.least(
        F.max("sold") + 11, F.lit(last_month)
    )
    medians = (
        spread(unskewed, "name_key")
        .groupBy("name_key")
        .agg(history.alias("history"), F.sequence(*month_bounds).alias("months"))
        .withColumn("month", F.explode("months"))
        .withColumn("prices", window_sales["price"])
        .select("name_key", month, F.size("prices"), sorted_quantile("prices", 0.5))
        .toDF("name_key", "month", "n_sales", "median_price")
    )
    if skewed is not None:
        window_ends = F.explode(F.sequence("sold", F.col("sold") + 11))
        exploded = skewed.withColumn("month", window_ends).filter(
            month.between(first_month, last_month)
        )
        median = {"median_price": Quantile("price")}
        count = F.count("*").alias("n_sales")
        medians = medians.union(
            grouped_quantiles(exploded, ["name_key", "month"], median, count)
        )

    prior_year_window = (
        Window.partitionBy("name_key").orderBy(month).rangeBetween(-12, -12)
    )
    reliable_median = F.when(
        F.col("n_sales") >= settings.min_window_sales, F.col("median_price")
    )
    series = medians.select(
        "name_key",
        F.make_date(F.floor(month / 12), month % 12 + 1, F.lit(1)).alias("month_start"),
        F.col("n_sales").cast("bigint"),
        "median_price",
        relative_change(
            reliable_median, F.max(reliable_median).over(prior_year_window)
        ).alias("yearly_change"),
    )
    return join_suburbs_by_name(series.filter(F.col("n_sales") > 0), suburbs)


def rank_sale_prices(staged_sales: DataFrame, settings: Settings) -> DataFrame:
    """Compute each sale's rank, z-score, clipped price and 0-100 score across all sales.

    Ranks and percentiles are computed on the distinct prices to avoid sorting the sales.
    """
    sales = materialize(
        staged_sales.select("suburb_id", F.col("contract_date").cast("date"), "price")
    )
    price = F.col("price").cast("double")
    mean, stddev = collect_as_literals(
        compute_moments(sales, {"price": price})
    ).values()
    positions = compute_value_positions(sales, "price")
    bounds = [quantile_from_positions(price, fraction) for fraction in settings.clip]
    low, high = collect_as_literals(positions.agg(*bounds).toDF("low", "high")).values()
    n_above = F.col("n_values") - F.col("n_below") - F.col("n_equal")
    ranks = positions.select("price", (n_above + 1).alias("price_rank"))
    return lookup_join(sales, ranks, ["price"], "left").select(
        *sales.columns,
        "price_rank",
        z_score(price, mean, stddev).alias("price_z"),
        winsorize(price, low, high).alias("price_clipped"),
        clipped_score(price, low, high).alias("price_norm"),
    )


def rollup_regional_prices(
    staged_sales: DataFrame, regions: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate yearly sales metrics per council, per greater region and overall.

    Each level's median is computed from individual sale prices, never from lower-level medians.
    """
    codes = {
        "council": F.col("lga_code"),
        "region": F.col("gccsa_code"),
        "all": F.lit("all"),
    }
    levels = [
        F.struct(
            F.lit(level).alias("level"),
            F.coalesce(code.cast("string"), F.lit("unknown")).alias("region_code"),
        )
        for level, code in codes.items()
    ]
    sales = staged_sales.select(
        "suburb_id", F.year("contract_date").alias("sale_year"), "price"
    )
    regional_sales = materialize_if_needed(
        lookup_join(sales, regions.drop("n_blocks"), ["suburb_id"], "left")
    )
    exploded = regional_sales.select(F.inline(F.array(*levels)), *sales.columns)

    keys = ["level", "region_code", "sale_year"]
    within_budget = (F.col("price") <= settings.budget).cast("int")
    prices = grouped_quantiles(
        exploded,
        keys,
        {"median_price": Quantile("price")},
        F.count("*").alias("n_sales"),
        F.avg(within_budget).alias("share_under_budget"),
    )
    suburb_counts = exploded.groupBy(*keys).agg(
        F.count_distinct("suburb_id").alias("n_suburbs")
    )
    metric_columns = "n_sales", "n_suburbs", "median_price", "share_under_budget"
    return prices.join(suburb_counts, keys).select(*keys, *metric_columns)


def compute_income_ratios(prices: DataFrame, household_medians: DataFrame) -> DataFrame:
    """Compute each suburb's ratio of median price to annual household income and gross rental yield."""
    price = F.col("median_sale_price_12m")
    annual_income = WEEKS_PER_YEAR * positive_or_null(
        F.col("median_hhd_inc_weekly")
    ).cast("double")
    annual_rent = WEEKS_PER_YEAR * positive_or_null(F.col("median_rent_weekly")).cast(
        "double"
    )
    ratios = left_join_all(prices, [household_medians], "suburb_id").select(
        "suburb_id",
        price,
        (price / annual_income).alias("price_to_income"),
        (annual_rent / price).alias("rent_yield"),
    )
    sort_key = rounded_sort_key(F.col("price_to_income"))
    return with_rank(materialize(ratios), sort_key, "income_rank", descending=False)


def compute_price_per_sqm_quartiles(
    valid_sales: DataFrame, suburbs: DataFrame
) -> DataFrame:
    """Compute quartiles of the price per square metre, per suburb and dwelling type."""
    price_per_sqm = (F.col("price") / area_in_square_metres()).alias("rate")
    sqm_prices = _select_dwelling_columns(valid_sales, price_per_sqm).select(
        *SUBMARKET_KEYS, "rate"
    )
    quartiles = {
        "p25_per_sqm": Quantile("rate", 0.25),
        "median_per_sqm": Quantile("rate", 0.5),
        "p75_per_sqm": Quantile("rate", 0.75),
    }
    counts = F.count("*").alias("n_sales"), F.count("rate").alias("n_sized")
    per_name = grouped_quantiles(
        materialize_if_needed(sqm_prices), SUBMARKET_KEYS, quartiles, *counts
    )
    return join_suburbs_by_name(per_name, suburbs)


def with_comparables(
    valid_sales: DataFrame,
    suburbs: DataFrame,
    settings: Settings,
    k: int,
    max_age_days: int,
) -> DataFrame:
    """Compare each sale in the last year with the ``k`` most recent prior sales in its submarket.

    Sales on the same day share their comparables, and each day contributes at most its ``k``
    highest-priced sales. The window therefore runs over one row per day, regardless of volume.
    """
    sales = materialize_if_needed(
        _select_dwelling_columns(valid_sales, F.col("property_id"))
    )
    day_keys = [*SUBMARKET_KEYS, "contract_date"]
    daily_top_k = top_rows_per_group(
        sales.drop("property_id"), day_keys, [F.desc("price")], k
    )
    daily_sales = F.collect_list(F.struct("contract_date", "price")).alias("offers")
    submarket_window = Window.partitionBy(*SUBMARKET_KEYS).orderBy("contract_date")
    prior_sales = F.flatten(
        F.collect_list("offers").over(submarket_window.rowsBetween(-k, -1))
    )
    cutoff_date = F.date_sub("contract_date", max_age_days)
    recent_sales = F.filter(
        "earlier", lambda sale: sale["contract_date"] >= cutoff_date
    )
    comparables = F.slice(F.sort_array(recent_sales, asc=False), 1, k)
    benchmarks = (
        daily_top_k.groupBy(*day_keys)
        .agg(daily_sales)
        .withColumn("earlier", prior_sales)
        .filter(in_current_window(settings))
        .withColumn("prices", F.sort_array(comparables["price"]))
        .select(
            *day_keys,
            F.size("prices").alias("n_comparables"),
            sorted_quantile("prices", 0.5).alias("comparable_price"),
        )
    )
    premium = relative_change(F.col("price"), F.col("comparable_price"))
    enriched = lookup_join(
        sales.filter(in_current_window(settings)), benchmarks, day_keys, "left"
    ).select(
        "name_key",
        "property_id",
        "dwelling_type",
        "contract_date",
        "price",
        "n_comparables",
        "comparable_price",
        premium.alias("premium"),
    )
    return join_suburbs_by_name(enriched, suburbs)


def _select_dwelling_columns(
    valid_sales: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Select the sale columns needed for analyses by dwelling type."""
    type_column = dwelling_type().alias("dwelling_type")
    return valid_sales.select(
        "name_key", type_column, "contract_date", "price", *extra_columns
    )
