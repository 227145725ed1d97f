"""Audits of sale records that pass validation but still distort a median."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.functions.dates import month_start
from areascore.operators.joins import lookup_join
from areascore.operators.quantiles import Quantile, grouped_quantiles
from areascore.runtime.scratch import materialize, materialize_if_needed
from areascore.stages.sales import SALE_KEY
from areascore.stages.suburbs import join_suburbs_by_name

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_DEVIATION = 1.4826
# Minimum sale count and log-price spread required to compute z-scores for a group.
MIN_GROUP_SALES = 10
MIN_SPREAD = 1e-9
OUTLIER_THRESHOLD = 3.5
LATE_AFTER_DAYS = 90


def find_multi_property_dealings(valid_sales: DataFrame) -> DataFrame:
    """Find dealings that cover multiple properties, where each record may show the total price."""
    keyed_sales = valid_sales.dropna(subset=SALE_KEY)
    records = materialize_if_needed(
        keyed_sales.select(*SALE_KEY, "contract_date", "price")
    )
    # Comparing the min and max id finds these rare dealings without a full distinct count.
    multi_property = materialize(
        records.groupBy("dealing_number")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("contract_date").alias("contract_date"),
            F.max("price").alias("total_price"),
            (F.min("property_id") < F.max("property_id")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    distinct_counts = (
        lookup_join(
            records,
            multi_property.select("dealing_number"),
            ["dealing_number"],
            "left_semi",
        )
        .groupBy("dealing_number")
        .agg(
            F.count_distinct("property_id").alias("n_properties"),
            F.count_distinct("price").alias("n_prices"),
        )
    )
    return multi_property.join(distinct_counts, "dealing_number").select(
        "dealing_number",
        "n_properties",
        "n_rows",
        "n_prices",
        "contract_date",
        "total_price",
        (F.col("total_price") / F.col("n_properties")).alias("price_per_property"),
    )


def find_price_outliers(
    valid_sales: DataFrame, suburbs: DataFrame, threshold: float
) -> DataFrame:
    """Find sales whose absolute robust z-score by suburb name and year exceeds ``threshold``."""
    sales = materialize(valid_sales.select("name_key", "contract_date", "price"))
    outliers = with_robust_z_scores(sales, "name_key").filter(
        F.abs("robust_z") > threshold
    )
    return join_suburbs_by_name(outliers, suburbs)


def with_robust_z_scores(sales: DataFrame, location_col: str) -> DataFrame:
    """Add ``typical_price``, ``n_group`` and ``robust_z`` per location and year.

    Scores use the median and median absolute deviation of log price, so outliers cannot skew the
    baseline. All three columns are null for groups with too few sales or too little spread.
    ``sales`` is scanned several times.
    """
    group_keys = [location_col, "year"]
    log_sales = sales.withColumns(
        {"year": F.year("contract_date"), "log_price": F.log("price")}
    )
    n_group = F.count("*").alias("n_group")
    medians = grouped_quantiles(
        log_sales, group_keys, {"centre": Quantile("log_price")}, n_group
    )
    medians = materialize(medians.filter(F.col("n_group") >= MIN_GROUP_SALES))

    residual = F.col("log_price") - F.col("centre")
    deviations = lookup_join(log_sales, medians, group_keys).withColumn(
        "distance", F.abs(residual)
    )
    extra_aggs = [F.max(name).alias(name) for name in ("centre", "n_group")]
    stats = grouped_quantiles(
        deviations, group_keys, {"spread": Quantile("distance")}, *extra_aggs
    )
    return lookup_join(
        log_sales, stats.filter(F.col("spread") >= MIN_SPREAD), group_keys, "left"
    ).select(
        *sales.columns,
        F.exp("centre").alias("typical_price"),
        "n_group",
        (residual / (MAD_TO_DEVIATION * F.col("spread"))).alias("robust_z"),
    )


def compute_publication_lags(valid_sales: DataFrame) -> DataFrame:
    """Summarise the lag in days from contract to publication for each contract month."""
    lag, n_rows = F.col("lag"), F.col("count")
    histogram = valid_sales.groupBy(
        month_start(F.col("contract_date")).alias("contract_month"),
        F.datediff(F.col("download_date_time").cast("date"), "contract_date").alias(
            "lag"
        ),
    ).count()
    # Each month has one histogram row per day of lag, which bounds the percentile buffer size.
    percentiles = F.percentile(F.when(lag >= 0, lag), [0.5, 0.9], n_rows)
    return histogram.groupBy("contract_month").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(F.when(lag < 0, n_rows).otherwise(0)).alias("n_negative"),
        F.sum(F.when(lag > LATE_AFTER_DAYS, n_rows).otherwise(0)).alias("n_over_90"),
        percentiles[0].alias("median_lag_days"),
        percentiles[1].alias("p90_lag_days"),
    )
