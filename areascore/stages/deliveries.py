"""Incremental merging of a new delivery of sale records into stored results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.config import Settings
from areascore.operators.joins import lookup_join
from areascore.runtime.scratch import materialize
from areascore.stages.prices import compute_price_metrics_from_counts
from areascore.stages.sales import SALE_KEY, STAGING_COLUMNS

# A sale's latest record is the maximum by these columns, compared in this order as raw values.
VERSION_COLUMNS = (
    "download_date_time",
    "purchase_price",
    "contract_date",
    "nature_of_property",
    "property_locality",
)
# All columns required for staging. The additional ones affect ordering only as tiebreakers.
RECORD_COLUMNS = (*VERSION_COLUMNS, *STAGING_COLUMNS)
MAX_COPIES_PER_CHUNK = 2**16


def has_sale_key() -> Column:
    """Return whether both sale key columns are non-null."""
    has_dealing_number, has_property_id = (F.col(name).isNotNull() for name in SALE_KEY)
    return has_dealing_number & has_property_id


def get_latest_versions(keyed_sales: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per sale, with the time the sale was first seen."""
    return merge_versions(
        keyed_sales.withColumn("first_seen", F.col("download_date_time"))
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merge results of :func:`get_latest_versions`.

    The merge uses only max and min, so row order and duplicates do not affect the result.
    """
    merged = versions.groupBy(*SALE_KEY).agg(
        F.max(F.struct(*VERSION_COLUMNS)).alias("winner"),
        F.min("first_seen").alias("first_seen"),
    )
    return merged.select(*SALE_KEY, "winner.*", "first_seen")


def winning_records(keyed_sales: DataFrame) -> DataFrame:
    """Return the latest record for each sale, with the columns required for staging."""
    latest = keyed_sales.groupBy(*SALE_KEY).agg(
        F.max(F.struct(*RECORD_COLUMNS)).alias("winner")
    )
    return latest.select(*SALE_KEY, "winner.*")


def compute_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute the changes between two results of :func:`winning_records`.

    A new or superseding ``incoming`` record has ``n_copies`` 1, and the record it replaces has -1.
    """

    def pack_records(df: DataFrame, n_copies: int, alias: str) -> DataFrame:
        record = F.struct(*RECORD_COLUMNS).alias("record")
        return df.select(
            *SALE_KEY, F.struct(record, F.lit(n_copies).alias("n")).alias(alias)
        )

    joined = pack_records(incoming, 1, "new").join(
        pack_records(existing, -1, "old"), list(SALE_KEY), "left"
    )
    is_newer = F.col("old").isNull() | (F.col("new.record") > F.col("old.record"))
    changes = joined.filter(is_newer).select(*SALE_KEY, F.inline(F.array("new", "old")))
    return changes.dropna(subset="n").select(
        *SALE_KEY, "record.*", F.col("n").alias("n_copies")
    )


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``n_copies`` of each distinct row in ``changes`` to ``df``; negative counts retract rows.

    Only copies of retracted rows are aggregated. All other rows pass through in place.
    """
    row_struct = F.struct(*df.columns).alias("row")
    is_retraction = F.col("n_copies") < 0
    packed = df.select(row_struct)
    changes = changes.select(row_struct, "n_copies")
    retractions = changes.filter(is_retraction)
    unchanged = lookup_join(packed, retractions, ["row"], "left_anti")
    net_count = (F.count("*") + F.max("n_copies")).alias("n_copies")
    remaining = lookup_join(packed, retractions, ["row"]).groupBy("row").agg(net_count)

    row_counts = remaining.union(changes).filter(F.col("n_copies") > 0)
    n_copies = F.col("n_copies")
    chunk_start = F.explode(F.sequence(F.lit(1), n_copies, F.lit(MAX_COPIES_PER_CHUNK)))
    chunk_end = F.least(n_copies, F.col("first") + MAX_COPIES_PER_CHUNK - 1)
    copies = row_counts.withColumn("first", chunk_start).select(
        "row", F.explode(F.sequence("first", chunk_end))
    )
    return unchanged.union(copies.select("row")).select("row.*")


def recompute_affected_prices(
    counts: DataFrame, new_counts: DataFrame, settings: Settings
) -> DataFrame:
    """Recompute price metrics for only the suburbs that appear in ``new_counts``.

    A median cannot be updated from its previous value, so these suburbs are recomputed from
    ``counts``, which must already include ``new_counts``. This reads a row per price, not per sale.
    """
    affected_suburbs = new_counts.select("suburb_id").distinct()
    affected_counts = lookup_join(counts, affected_suburbs, ["suburb_id"], "left_semi")
    return compute_price_metrics_from_counts(materialize(affected_counts), settings)
