from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areascore.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    plan_mix,
    apportion_sainte_lague,
)
from areascore.llm.queries import rotating_weights
from tests.llm.corpora import create_corpus_df, edge_case_texts, generate_text, words_of

RULES = MixConfig(volume=1.5, max_passes=2, block_words=16, n_shards=4)
SOURCES = ["hot", "hot", "B", "é", None, "hot", "a"]
ROWS = [
    (n, generate_text(5 + 13 * n % 70, n), SOURCES[n % len(SOURCES)])
    for n in range(210)
]
ROWS += [ROWS[2], (300, None, "a"), (301, " ", "wordless")]


@pytest.fixture(scope="module")
def docs(spark):
    return create_corpus_df(spark, [*ROWS, (None, "no id", "a")], ", source string")


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, rotating_weights, RULES)


def test_apportionment_matches_textbook_example():
    assert apportion_sainte_lague([100_000, 80_000, 30_000, 20_000], 8, [8] * 4) == [
        3,
        3,
        1,
        1,
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 40)), max_size=6),
    st.integers(0, 90),
)
def test_apportionment_matches_sequential_allocation(parties, seats):
    quotients = sorted(
        (-Fraction(votes, 2 * allocated + 1), party)
        for party, (votes, limit) in enumerate(parties)
        for allocated in range(limit if votes else 0)
    )
    expected = Counter(party for _, party in quotients[:seats])
    allocated = apportion_sainte_lague(
        [votes for votes, _ in parties], seats, [limit for _, limit in parties]
    )
    assert allocated == [expected[party] for party in range(len(parties))]


def test_redistributes_excess_above_cap():
    assert allocate_capped_shares(Fraction(120), [3, 1, 2, 0], [30, 500, 50, 9]) == [
        30,
        40,
        50,
        0,
    ]


def test_sources_meet_target_word_counts(mix):
    usage = mix.usage().collect()
    source_by_doc_id = {doc_id: source for doc_id, _, source in ROWS}
    assert sorted((row.doc_id, row.size) for row in usage) == sorted(
        (doc_id, len(words_of(text))) for doc_id, text, _ in ROWS
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    targets = {}
    for source in set(source_by_doc_id.values()):
        source_rows = [row for row in usage if source_by_doc_id[row.doc_id] == source]
        targets[source] = source_rows[0].target
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 0.5
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in usage))
    # In code point order, B, a, hot, wordless, é and null have weights 3, 1, 2, 3, 1 and 2.
    assert [targets["a"], targets["é"]] == pytest.approx([targets["hot"] / 2] * 2)
    assert targets["B"] == 2 * sum(
        row.size for row in usage if source_by_doc_id[row.doc_id] == "B"
    )


def test_blocks_have_equal_size_and_sources_are_balanced_across_shards(mix):
    word_counts = Counter()
    for span in mix.spans().collect():
        word_counts[span.shard, span.source, span.block] += span.n_words
    assert len({key[1:] for key in word_counts}) == len(word_counts)
    partial_blocks = Counter(
        source for (_, source, _), n in word_counts.items() if n != RULES.block_words
    )
    assert max(partial_blocks.values(), default=0) <= 1
    block_counts = Counter(key[:2] for key in word_counts)
    for source in set(SOURCES):
        source_block_counts = [
            block_counts[shard, source] for shard in range(RULES.n_shards)
        ]
        assert max(source_block_counts) - min(source_block_counts) <= 2
    blocks_per_shard = Counter(shard for shard, _, _ in word_counts).values()
    assert max(blocks_per_shard) - min(blocks_per_shard) <= 1


def test_document_repeat_counts_match_word_usage(docs, mix):
    mixed_df = mix.documents(docs)
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    expected = Counter()
    for row in mix.usage().filter("size > 0").collect():
        expected[row.doc_id, texts[row.doc_id]] += (2 * row.taken + row.size) // (
            2 * row.size
        )
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.select("doc_id", "text").collect()) == expected


def test_sampling_depends_on_seed_but_not_partitioning(docs, mix):
    def collect_spans(df, config):
        return Counter(plan_mix(df, rotating_weights, config).spans().collect())

    assert collect_spans(docs.repartition(5), RULES) == Counter(mix.spans().collect())
    assert collect_spans(docs, replace(RULES, seed=1)) != Counter(mix.spans().collect())


def test_last_block_can_end_inside_long_document(spark):
    docs = create_corpus_df(
        spark,
        [(n, text, "s") for n, text in enumerate(edge_case_texts())],
        ", source string",
    )
    usage = plan_mix(docs, {"s": 1}, MixConfig(volume=0.5)).usage().collect()
    assert sum(row.taken for row in usage) == pytest.approx(150_007, abs=7)


def test_small_sources_meet_targets_despite_size_skew(spark):
    rows = [(1, generate_text(60, 1), "tiny"), (2, generate_text(190, 2), "small")]
    rows += [(doc_id, "a " * 100_000, "large") for doc_id in range(3, 43)]
    mix = plan_mix(
        create_corpus_df(spark, rows, ", source string"),
        rotating_weights,
        MixConfig(volume=1.5),
    )
    assert sorted(mix.usage().select("doc_id", "taken").collect())[:2] == [
        (1, 120),
        (2, 380),
    ]


def test_empty_corpus_returns_empty_mix(spark):
    assert (
        plan_mix(create_corpus_df(spark, [], ", source string"), rotating_weights)
        .usage()
        .collect()
        == []
    )
