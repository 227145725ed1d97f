"""Checksums of chat transcripts that let a training run verify its input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.llm.chat import (
    TURNS_PER_PART,
    format_conversations,
    parse_turns,
    extract_loss_text,
)


def compute_round_trip_digests(
    turns: DataFrame, *, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format each conversation, parse it back, and return counts and SHA-256 digests of the result.

    Nulls, duplicates and other edge cases are handled as in
    :func:`areascore.llm.chat.format_conversations`.
    """
    parsed = format_conversations(turns, turns_per_part=turns_per_part).select(
        "conv_id",
        parse_turns(F.col("text")).alias("turns"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
