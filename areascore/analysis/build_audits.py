"""Data quality checks and column profiles for build outputs. Findings never fail the job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.config import Settings
from areascore.functions.dates import midnight
from areascore.operators.quantiles import Quantile, grouped_quantiles
from areascore.sources import tables
from areascore.sources.tables import Table
from areascore.stages.pillars import SCORE_COLUMNS

FINDING_SCHEMA = "struct<output_name: string, check_name: string, n_checked: bigint, n_flagged: bigint>"
PROFILE_SCHEMA = (
    "struct<table_name: string, column_name: string, position: int, data_type: string, "
    "n_rows: bigint, n_null: bigint, n_distinct: bigint>"
)


def check_referential_integrity(outputs: Mapping[Table, DataFrame]) -> DataFrame:
    """Count orphan rows, missing suburbs and rows with a duplicate ``suburb_id`` per output.

    All outputs are counted per suburb in one shuffle, and all findings are sums over those counts.
    """
    tagged_dfs = (
        df.select("suburb_id", F.lit(table.name)) for table, df in outputs.items()
    )
    counts = [
        F.count_if(F.col("output") == table.name).alias(table.name) for table in outputs
    ]
    unioned = reduce(DataFrame.union, tagged_dfs).toDF("suburb_id", "output")
    n_dim_rows = F.col(tables.DIM_SUBURB.name)
    findings = []
    for table in outputs:
        n_rows = F.col(table.name)
        if table is not tables.DIM_SUBURB:
            findings.append(
                _count_flagged(table, "orphan", n_dim_rows == 0, weight=n_rows)
            )
            findings.append(
                _count_flagged(table, "uncovered", n_rows == 0, weight=n_dim_rows)
            )
        if table is not tables.STAGED_SALES:
            findings.append(
                _count_flagged(table, "repeated_id", n_rows > 1, weight=n_rows)
            )
    return _aggregate_to_rows(unioned.groupBy("suburb_id").agg(*counts), *findings)


def check_data_quality(
    outputs: Mapping[Table, DataFrame], current_sales: DataFrame, settings: Settings
) -> DataFrame:
    """Count future-dated sales, null rates and scores, stale prices and unexported rows."""
    sales = tables.STAGED_SALES
    crime = tables.STAGED_CRIME
    prices = tables.STAGED_PRICES
    fact = tables.FACT
    recomputed = grouped_quantiles(
        current_sales,
        ["suburb_id"],
        {"median": Quantile("price")},
        F.count("*").alias("n"),
    )
    same_median = F.col("median_sale_price_12m") == F.col("median")
    is_fresh = same_median & (F.col("n_sales_12m") == F.col("n"))
    has_null_score = F.exists(F.array(*SCORE_COLUMNS), lambda score: score.isNull())
    tagged = outputs[fact].withColumn("stored", F.lit(True))
    tagged = tagged.union(outputs[tables.SCORES_CSV].withColumn("stored", F.lit(False)))
    n_stored = F.count_if("stored")
    n_exported = F.count_if(~F.col("stored"))
    reconciled = tagged.groupBy(*fact.columns).agg(
        n_stored.alias("n"),
        F.greatest(n_stored - n_exported, F.lit(0)).alias("left_over"),
    )
    in_future = F.col("contract_date") > midnight(settings.as_of)
    findings = [
        _aggregate_to_rows(
            outputs[sales], _count_flagged(sales, "future_date", in_future)
        ),
        _aggregate_to_rows(
            outputs[crime],
            _count_flagged(crime, "unrated", F.col("crime_per_1000").isNull()),
        ),
        _aggregate_to_rows(
            outputs[prices].join(recomputed, "suburb_id", "left"),
            _count_flagged(prices, "stale", ~is_fresh.eqNullSafe(True)),
        ),
        _aggregate_to_rows(
            outputs[fact], _count_flagged(fact, "missing_pillar", has_null_score)
        ),
        _aggregate_to_rows(
            reconciled,
            _aggregate_finding(fact, "not_exported", F.col("n"), F.col("left_over")),
        ),
    ]
    return reduce(DataFrame.union, findings)


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's position, data type, null count and distinct count (null for doubles)."""

    def profile_column(position: int, column: str, data_type: str) -> Column:
        n_distinct = F.lit(None) if data_type == "double" else F.count_distinct(column)
        metadata = map(F.lit, (table_name, column, position, data_type))
        n_null = F.count("*") - F.count(column)
        return F.struct(*metadata, F.count("*"), n_null, n_distinct).cast(
            PROFILE_SCHEMA
        )

    return _aggregate_to_rows(
        df,
        *(
            profile_column(position, *field)
            for position, field in enumerate(df.dtypes, 1)
        )
    )


def _count_flagged(
    table: Table, check_name: str, is_flagged: Column, weight: Column | int = 1
) -> Column:
    return _aggregate_finding(
        table, check_name, F.lit(weight), F.when(is_flagged, weight)
    )


def _aggregate_finding(
    table: Table, check_name: str, n_checked: Column, n_flagged: Column
) -> Column:
    sums = (F.coalesce(F.sum(column), F.lit(0)) for column in (n_checked, n_flagged))
    return F.struct(F.lit(table.name), F.lit(check_name), *sums).cast(FINDING_SCHEMA)


def _aggregate_to_rows(df: DataFrame, *aggregates: Column) -> DataFrame:
    return df.agg(F.array(*aggregates).alias("all")).select(F.inline("all"))
