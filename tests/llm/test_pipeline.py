from collections import Counter

import corpus_pipeline
from areascore.llm.corpus import read_table
from areascore.runtime.scratch import materialize
from tests.llm.corpora import create_corpus_df, edge_case_texts, generate_text
from tests.support import create_local_df, sample_dir

BENCHMARK_ITEM = generate_text(30, 999)
CLEAN_TEXTS = {doc_id: generate_text(150, doc_id) for doc_id in range(1, 25)} | {
    25: edge_case_texts()[-1]
}
DIRTY_TEXTS = {
    30: None,
    31: "",
    32: "12 34",
    40: CLEAN_TEXTS[1],
    41: CLEAN_TEXTS[2] + "\n",
}
DIRTY_TEXTS[50] = f"{generate_text(70, 50)} {BENCHMARK_ITEM}"


def write_tables(spark, data_dir, texts):
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 3 else "xx",
            None if doc_id == 4 else "s",
            len(text or ""),
        )
        for doc_id, text in texts
    ]
    docs = create_corpus_df(spark, rows, ", lang string, source string, n_chars long")
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = create_local_df(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = [
        *CLEAN_TEXTS.items(),
        *DIRTY_TEXTS.items(),
        (5, CLEAN_TEXTS[5]),
        (None, generate_text(40, 60)),
    ]
    data_dir = write_tables(spark, tmp_path, texts)
    docs, ids_by_stage = read_table(spark, data_dir, "documents"), {}
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert ids_by_stage["language_id"] == sorted([*CLEAN_TEXTS, 5, 40, 41, 50])
    assert ids_by_stage["simhash_dedup"] == [*CLEAN_TEXTS, 50]
    assert ids_by_stage["decontamination"] == [*CLEAN_TEXTS]
    copy_counts = Counter(ids_by_stage["source_mixing"])
    assert list(copy_counts) == [*CLEAN_TEXTS] and set(copy_counts.values()) == {1, 2}
    # Document 4 is upsampled: it is the only document in a source far too small for its weight.
    assert copy_counts[4] == 2
    assert ids_by_stage["token_files"] == ids_by_stage["source_mixing"]


def test_language_stage_keeps_known_languages_and_drops_other_scripts(spark):
    data_dir = sample_dir("sf0.001")
    # Synthetic sentences in Russian and Japanese.
    texts = [
        (-1, "Сегодня мы гуляли по старому городу. " * 9),
        (-2, "今日は古い町を歩きました。" * 9),
    ]
    unknown_lang_df = create_local_df(spark, texts, "doc_id long, text string")
    docs = read_table(spark, data_dir, "documents").unionByName(
        unknown_lang_df, allowMissingColumns=True
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    assert {
        row.doc_id for row in docs.join(filtered_df, "doc_id", "left_anti").collect()
    } == {-1, -2}


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result_df.collect() == []
