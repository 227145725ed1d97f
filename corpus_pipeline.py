"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last returns documents with the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from areascore.llm.corpus import read_table
from areascore.llm.decontamination import drop_contaminated
from areascore.llm.language_id import drop_unidentified, train_language_model
from areascore.llm.mixing import plan_mix
from areascore.llm.queries import MIX_RULES, rotating_weights, tokenize_and_verify
from areascore.llm.simhash import drop_near_duplicates
from areascore.llm.token_files import reserve_folder
from areascore.runtime.scratch import materialize

# Low enough to keep a text that is split evenly between two known languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters, a script absent from the labelled data, or a low language score.

    Null or empty texts and rows with a null id are dropped. Long texts are not truncated. Rows
    with a null ``lang`` are excluded from training; if all are null, every text containing a
    letter is kept. Duplicate rows are kept or dropped together, and a tie between two languages
    passes the filter. Empty input returns an empty result. Other columns are preserved.
    """
    return drop_unidentified(docs, train_language_model(docs), MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group.

    Null and empty texts are treated as duplicates of each other. Long texts are fingerprinted in
    full, and rows with a null id are dropped. Empty input returns an empty result. Other columns
    are preserved.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item at any position, regardless of text length.

    Null and empty texts are kept, rows with a null id are dropped, and rows sharing an id are kept
    or dropped together. An empty benchmark matches nothing, and empty input returns an empty
    result. Other columns are preserved.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents of any length to match each source's target weight.

    Texts with no words and rows with a null id are dropped. A null source is treated as a separate
    source, and duplicate rows are counted individually. Ties are broken in favour of the earlier
    source. Empty input returns an empty result. Other columns are preserved.
    """
    return plan_mix(docs, rotating_weights, MIX_RULES).documents(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files, read them back, and return each document copy's position and checksum.

    A null or empty text is encoded as just the end token. Long texts are not truncated, and rows
    with a null id are dropped. Rows sharing an id are written consecutively. Empty input returns
    an empty result. Other columns are not read.
    """
    return tokenize_and_verify(docs, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    Token files are written to ``output_dir``; if it is omitted, they are kept only until the
    application exits. Rows with a null ``doc_id`` are dropped, extra columns pass through the
    filters, and empty input returns an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    if output_dir:
        reserve_folder(spark, output_dir)
    *filter_stages, (_, write_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, output_dir)
