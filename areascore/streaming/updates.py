"""Transformations used by the streaming jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascore.config import Settings
from areascore.functions.dates import midnight, month_start
from areascore.operators.joins import lookup_join
from areascore.operators.ranking import with_rank
from areascore.runtime.limits import MAX_GROUP_ROWS
from areascore.runtime.scratch import materialize
from areascore.sources.archives import FileStatus
from areascore.stages.deliveries import has_sale_key
from areascore.stages.sales import SALE_KEY, is_valid_sale, parse_contract_date


def deduplicate_sale_versions(valid: DataFrame) -> DataFrame:
    """Aggregate the stream to one row per sale version, with an ``is_new`` flag.

    ``dropDuplicates`` would shuffle every duplicate of a record to one task, whereas an aggregation
    combines them before the shuffle. Spark fixes ``current_timestamp`` per micro-batch, including
    replays, so a version is new if and only if its first and last batch times are equal.
    """
    return (
        valid.filter(has_sale_key())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*SALE_KEY, "contract_date", "price")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )


def aggregate_monthly_metrics(valid: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate the sales stream by locality name and contract month.

    Suburbs are joined afterwards, to the updated months only, which avoids a per-sale join.
    """
    month = month_start(F.col("contract_date")).alias("month_start")
    return valid.groupBy("name_key", month).agg(
        F.count("*").alias("n_sales"),
        F.count_if(F.col("price") <= settings.budget).alias("n_under_budget"),
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def price_quotes(valid: DataFrame) -> DataFrame:
    """Return the maximum price per sale and download time."""
    quotes = valid.filter(has_sale_key()).groupBy(*SALE_KEY, "download_date_time")
    return quotes.agg(F.max("price").alias("price"))


def build_price_history(quotes: DataFrame, new_quotes: DataFrame) -> DataFrame:
    """Return one row per run of consecutive equal prices, for updated sales with multiple quotes.

    Nearly all sales have a single quote, so they are filtered out by count before any sorting.
    """
    updated_keys = new_quotes.select(*SALE_KEY).distinct()
    counts = (
        lookup_join(quotes, updated_keys, SALE_KEY, "left_semi")
        .groupBy(*SALE_KEY)
        .count()
    )
    multi_quote_keys = materialize(counts.filter(F.col("count") > 1))

    def get_price_series(sale_keys: DataFrame) -> DataFrame:
        matched_quotes = price_quotes(
            lookup_join(quotes, sale_keys, SALE_KEY, "left_semi")
        )
        return matched_quotes.withColumnRenamed("download_date_time", "valid_from")

    is_skewed = F.col("count") > MAX_GROUP_ROWS.get(quotes.sparkSession)
    versions = _build_versions_by_window(
        get_price_series(multi_quote_keys.filter(~is_skewed))
    )
    skewed_keys = multi_quote_keys.filter(is_skewed)
    if skewed_keys.isEmpty():
        return versions
    return versions.unionByName(
        _build_versions_by_rank(materialize(get_price_series(skewed_keys)))
    )


def build_ledger_entries(
    files: DataFrame, scan: DataFrame, settings: Settings
) -> DataFrame:
    """Summarise ``scan`` per archive: status, record counts and latest valid contract date."""
    validated = scan.withColumn(
        "valid_date", F.when(is_valid_sale(settings), parse_contract_date(settings))
    )
    load_stats = validated.groupBy("file_path", "status").agg(
        F.count("record_no").alias("n_records"),
        F.count("valid_date").alias("n_valid"),
        F.max("valid_date").alias("latest_contract"),
    )
    entries = files.select("file_path", "modified_at").join(
        load_stats, "file_path", "left"
    )
    # An archive with no rows in the scan is valid but contains only a header.
    return entries.fillna({"status": FileStatus.OK.value, "n_records": 0, "n_valid": 0})


def _build_versions_by_window(series: DataFrame) -> DataFrame:
    sale_window = Window.partitionBy(*SALE_KEY).orderBy("valid_from")
    return (
        series.withColumn(
            "price_change", F.col("price") - F.lag("price").over(sale_window)
        )
        .filter(~F.col("price_change").eqNullSafe(0))
        .withColumn("version_no", F.row_number().over(sale_window))
        .withColumn("valid_to", F.lead("valid_from").over(sale_window))
    )


def _build_versions_by_rank(series: DataFrame) -> DataFrame:
    """Build price versions by rank and self-join, for keys too large for a window partition."""

    def with_version_no(df: DataFrame) -> DataFrame:
        sort_key = F.timestamp_diff(
            "MICROSECOND", midnight(date(2000, 1, 1)), "valid_from"
        )
        return materialize(
            with_rank(df, sort_key, "version_no", descending=False, keys=SALE_KEY)
        )

    def join_adjacent(df: DataFrame, offset: int, value: Column) -> DataFrame:
        shifted = df.select(
            *SALE_KEY, (F.col("version_no") - offset).alias("version_no"), value
        )
        return df.join(shifted, [*SALE_KEY, "version_no"], "left")

    version_starts = (
        join_adjacent(with_version_no(series), -1, F.col("price").alias("previous"))
        .select(
            *series.columns, (F.col("price") - F.col("previous")).alias("price_change")
        )
        .filter(~F.col("price_change").eqNullSafe(0))
    )
    return join_adjacent(
        with_version_no(materialize(version_starts)),
        1,
        F.col("valid_from").alias("valid_to"),
    )
