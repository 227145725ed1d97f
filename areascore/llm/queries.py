"""Predefined jobs, each running one operator with its standard settings on a data directory.

The directory contains ``documents``, ``benchmark``, ``pages``, ``conversations`` and ``embeddings``
as ``<table>.parquet``. Each job reads only the tables it needs.
"""

import os
from collections.abc import Sequence
from itertools import cycle, islice
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascore.llm.chat import format_conversations
from areascore.llm.clustering import cluster_embeddings
from areascore.llm.corpus import read_table, materialize_text_pass
from areascore.llm.decontamination import find_contamination
from areascore.llm.embedding_dedup import group_duplicate_embeddings
from areascore.llm.html_extraction import extract_main_text
from areascore.llm.language_id import train_language_model
from areascore.llm.mixing import MixConfig, Source, plan_mix
from areascore.llm.pitman_yor import train_pitman_yor
from areascore.llm.prefix_trie import build_prefix_trie
from areascore.llm.sharding import assign_shards
from areascore.llm.simhash import simhash_groups
from areascore.llm.suffix_dedup import remove_repeats
from areascore.llm.token_files import read_token_files, write_token_files
from areascore.runtime.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
N_SHARDS = 8
MIX_RULES = MixConfig(volume=1.5, max_passes=2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _is_holdout(folds=7)
    model = train_pitman_yor(docs.filter(~is_holdout))
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a network trained on 3/4 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _is_holdout(folds=4)
    predictions = train_language_model(docs.filter(~is_holdout)).predict(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether deduplication keeps it."""
    return group_duplicate_embeddings(read_table(spark, data_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and distance, with inertia values and a hash of its centroid."""
    clustered = cluster_embeddings(read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustered.withColumn("centroid_sha256", digest).drop("centroid")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages; return per-document stats and a hash of the remaining text."""
    summary = remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return materialize_text_pass(summary)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every benchmark item found in a document, with its position and similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the savings from sharing it."""
    return build_prefix_trie(read_table(spark, data_dir, "conversations")).nodes


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and co-locating identical texts.

    Changing the shard count requires a new assignment, so ``grown_shard`` is always null.
    """
    assignments = assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a mix 1.5 times the corpus size."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), rotating_weights, MIX_RULES
    ).usage()


def token_checksums(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return per-document checksums."""
    return tokenize_and_verify(read_table(spark, data_dir, "documents"), output_dir)


def rotating_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 3, 1 and 2."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


def tokenize_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Without ``output_dir``, the files are temporary and last until the application ends.
    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    output_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(docs, output_path, tokenizer_file, end_id=END_OF_DOCUMENT)
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _is_holdout(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2
