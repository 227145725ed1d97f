"""Find a column's most frequent values (heavy hitters) in one pass with bounded memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch with m counters has a count error below 3.5 / m of the total rows.
COUNTERS_PER_VALUE = 16


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Find the non-null values whose estimated share of all rows exceeds ``min_share``.

    Returns ``value``, ``approx_rows`` and the exact ``total_rows``. The estimation error is below
    ``min_share / 4`` of the total rows. Only one sketch per task is shuffled, and at most
    ``2 / min_share`` rows are returned.
    """
    max_items = math.ceil(2 / min_share)
    n_counters = math.ceil(COUNTERS_PER_VALUE / min_share)
    sketch = F.call_function("approx_top_k", value, F.lit(max_items), F.lit(n_counters))
    return (
        df.agg(sketch.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("value", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") > min_share * F.col("total_rows"))
        .dropna(subset="value")
    )
