import re
from collections import Counter

import numpy as np
import pytest

from areascore.llm.benchmark_parts import copartition_texts_and_items
from areascore.llm.corpus import select_texts
from areascore.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_contamination,
)
from areascore.llm.hamming_index import HammingIndex, build_probe_masks
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_local_df

BENCHMARK_ITEMS = {
    item_id: generate_text(14 + 9 * (item_id % 6), 1000 + item_id)
    for item_id in range(12)
}
PARAMETRIZE_MATCH_RULES = pytest.mark.parametrize(
    "rules", [MatchRules(), MatchRules(max_part_chars=400)], ids=["whole", "in parts"]
)


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id long, text string")
    )


def make_contaminated_text(item: str, seed: int) -> str:
    return f"{generate_text(seed % 50, seed)} {item} {generate_text(30, -seed)}"


def reference_best_window(
    text: str, item: str, shingle_size: int
) -> tuple[int, int, float]:
    def count_shingles(words):
        return Counter(
            " ".join(words[i : i + shingle_size])
            for i in range(len(words) - shingle_size + 1)
        )

    def sum_weights(shingles):
        return sum(
            (len(shingle.encode()) + 1) * count for shingle, count in shingles.items()
        )

    text_words, item_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    window_size = min(len(item_words), len(text_words))
    item_shingles = count_shingles(item_words)
    window_shingles = [
        count_shingles(text_words[start : start + window_size])
        for start in range(len(text_words) - window_size + 1)
    ]
    scores = [
        2
        * sum_weights(shingles & item_shingles)
        / (sum_weights(shingles) + sum_weights(item_shingles))
        for shingles in window_shingles
    ]
    return scores.index(max(scores)), window_size, max(scores)


@pytest.mark.parametrize("radius", [0, 3, 9, 19])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64).repeat(2)
    flip_masks = (
        np.packbits(rng.random((400, 64)) < radius / 64, axis=1).view(np.uint64).ravel()
    )
    queries = fingerprints ^ flip_masks
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    actual = HammingIndex(fingerprints).neighbours(
        queries, radius, build_probe_masks(radius)
    )
    assert np.array_equal(actual, expected)


@pytest.mark.parametrize("width", [3, 5])
def test_matches_brute_force_sliding_window_search(spark, width):
    long_item_words = BENCHMARK_ITEMS[5].split()
    texts = [
        *(
            make_contaminated_text(item, item_id)
            for item_id, item in BENCHMARK_ITEMS.items()
        ),
        make_contaminated_text(BENCHMARK_ITEMS[1].upper().replace(" ", "!!\n"), 20),
        make_contaminated_text(f"“{BENCHMARK_ITEMS[2]}”", 21),
        make_contaminated_text(
            " ".join([*long_item_words[:30], "changed", *long_item_words[31:]]), 22
        ),
        make_contaminated_text(
            " ".join([*long_item_words[:30], *long_item_words[31:]]), 23
        ),
        make_contaminated_text(" ".join(long_item_words[:30]), 24),
        " ".join(long_item_words[:-3]),
        f"{BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[4]} {BENCHMARK_ITEMS[3]}",
        *(generate_text(120, seed) for seed in range(10)),
    ]
    windows = (
        (doc_id, item_id, *reference_best_window(text, item, width))
        for doc_id, text in enumerate(texts)
        for item_id, item in BENCHMARK_ITEMS.items()
    )
    expected = [window for window in windows if window[-1] >= 0.8]
    assert sum(window[-1] < 1 for window in expected) == 3
    docs = create_corpus_df(spark, enumerate(texts))
    benchmark = create_benchmark_df(spark, BENCHMARK_ITEMS.items())
    for rules in MatchRules(width), MatchRules(width, max_part_chars=1500):
        assert_rows_equal(find_contamination(docs, benchmark, rules), expected)


def test_detects_items_with_one_word_changed_without_false_positives(spark):
    items = {
        item_id: generate_text(18 + item_id % 40, 3000 + item_id).split()
        for item_id in range(200)
    }
    texts = [(1000 + seed, generate_text(200, seed)) for seed in range(100)]
    for item_id, words in items.items():
        edited_words = [
            *words[: len(words) // 2],
            "changed",
            *words[len(words) // 2 + 1 :],
        ]
        texts.append((item_id, make_contaminated_text(" ".join(edited_words), item_id)))
    benchmark = create_benchmark_df(
        spark, [(item_id, " ".join(words)) for item_id, words in items.items()]
    )
    matches = find_contamination(create_corpus_df(spark, texts), benchmark).collect()
    assert len(matches) >= 0.9 * len(items)
    assert all(row.doc_id == row.item_id for row in matches)


@PARAMETRIZE_MATCH_RULES
def test_handles_edge_case_rows_and_item_at_end_of_long_text(spark, rules):
    texts = [*edge_case_texts(), f"{edge_case_texts()[-1]} {BENCHMARK_ITEMS[0]}"]
    docs = create_corpus_df(
        spark,
        [
            *enumerate(texts),
            (20, BENCHMARK_ITEMS[0]),
            (20, BENCHMARK_ITEMS[0]),
            (None, BENCHMARK_ITEMS[0]),
        ],
    )
    benchmark = create_benchmark_df(
        spark,
        [
            (0, BENCHMARK_ITEMS[0]),
            (0, BENCHMARK_ITEMS[0]),
            (1, None),
            (2, ""),
            (3, "one"),
        ],
    )
    expected = [(10, 0, 300_000, 14, 1.0), (20, 0, 0, 14, 1.0), (20, 0, 0, 14, 1.0)]
    expected += [(doc_id, 3, 0, 1, 1.0) for doc_id in (3, 4)]
    assert_rows_equal(find_contamination(docs, benchmark, rules), expected)
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.select("doc_id").collect()) == [
        0,
        1,
        2,
        *range(5, 10),
    ]


@PARAMETRIZE_MATCH_RULES
def test_detects_short_items_and_items_without_whitespace(spark, rules):
    items = [(1, "Who painted the moon?"), (2, "月亮是谁画的呢？"), (3, "the moon")]
    texts = [
        make_contaminated_text(items[0][1], 7),
        f"他问：{items[1][1]}没人知道。",
        "who painted the",
        "The moon.",
    ]
    matches = find_contamination(
        create_corpus_df(spark, enumerate(texts)),
        create_benchmark_df(spark, items),
        rules,
    )
    assert_rows_equal(
        matches, [(0, 1, 7, 4, 1.0), (1, 2, 2, 7, 1.0), (3, 3, 0, 2, 1.0)]
    )


def test_shared_question_template_does_not_route_texts_to_partitions(spark):
    template = "which of the following statements about this passage is true"
    items = [
        (item_id, f"{template} {generate_text(30, 2000 + item_id)}")
        for item_id in range(60)
    ]
    texts = [(doc_id, make_contaminated_text(template, doc_id)) for doc_id in range(40)]
    texts += [(100 + i, make_contaminated_text(items[7][1], i)) for i in range(80)]
    input_dfs = select_texts(create_corpus_df(spark, texts)), create_local_df(
        spark, items, "item_id long, text string"
    )
    routed_rows = copartition_texts_and_items(
        *input_dfs, 10, MatchRules(max_part_chars=2000)
    )[0].collect()
    assert sorted(row.doc_id for row in routed_rows) == list(range(100, 180))
    assert (
        len({row.part for row in routed_rows})
        == 1
        < len({row.lane for row in routed_rows})
    )


@PARAMETRIZE_MATCH_RULES
def test_empty_inputs_return_no_matches(spark, rules):
    docs = create_corpus_df(spark, BENCHMARK_ITEMS.items())
    benchmark = create_benchmark_df(spark, BENCHMARK_ITEMS.items())
    assert find_contamination(create_corpus_df(spark, []), benchmark, rules).isEmpty()
    assert find_contamination(docs, create_benchmark_df(spark, []), rules).isEmpty()
    benchmark_without_words = create_benchmark_df(spark, enumerate(["", "?"] * 5))
    assert find_contamination(docs, benchmark_without_words, rules).isEmpty()
