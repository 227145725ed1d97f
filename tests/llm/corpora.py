"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_local_df

VOCABULARY = list(
    map("".join, product("bdfgklmnprst", "aeiouéü", ("", "n", "rk", "lle")))
)
# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row node size score shard group count n fingerprint component_id version part host "
    "start similarity lang_pred origin space cohort"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate seeded random text with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    return " ".join(random.Random(seed).choices(VOCABULARY, weights, k=n_words))


def edge_case_texts() -> list[str | None]:
    """Return null, empty, whitespace-only, short, case-variant, Unicode and very long texts."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "One",
        "one",
        "Two  WORDS\n",
        "Ünï code 語 🙂 \0 Straße İ",
        "12 34 !!",
        "x" * 70_000,
        generate_text(300_000, seed=0),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame of (doc_id, text, ...) rows plus conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, f"doc_id long, text string{extra_ddl}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    ).coalesce(3)


def words_of(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest node id in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
