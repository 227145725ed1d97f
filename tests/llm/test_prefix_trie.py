"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from areascore.llm import prefix_trie
from areascore.llm.prefix_trie import build_prefix_trie
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, create_local_df


def turns(spark, rows):
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    internal_columns = ["depth", "place", "section", "said", "turns", "parent", "high"]
    return with_conflicting_columns(
        turns_df.withColumns(dict.fromkeys(internal_columns, F.lit("extra")))
    )


def make_turn_rows(**conversations):
    """Build one turn row per letter, parsing conversation IDs from keywords such as ``c1``."""
    return [
        (int(name[1:]), turn, "user", letter)
        for name, letters in conversations.items()
        for turn, letter in enumerate(letters)
    ]


def reference_trie(rows, empty_conv_ids=()):
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    ids_by_prefix = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0)
    ):
        if conv_id is not None:
            turns_by_conv[conv_id].append((role or "", text or ""))
    for conv_id, conv_turns in sorted(turns_by_conv.items()):
        for depth in range(len(conv_turns) + 1):
            ids_by_prefix[tuple(conv_turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    for node, ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(turns_by_conv[conv_id]) == len(node)
        )
        yield (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            parents.count(node),
            sum(prefix not in parents for prefix in subtree),
            sum(
                (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
                for prefix in subtree
                if prefix
            ),
            sha256(terminal_ids.encode()).hexdigest(),
        )


def test_trie_matches_hand_computed_example(spark):
    trie = build_prefix_trie(turns(spark, make_turn_rows(c3="ab", c1="abc", c2="ad")))
    expected = [
        (1, 0, None, 3, 1, 2, 3),
        (1, 1, 1, 3, 2, 2, 3),
        (1, 2, 1, 2, 1, 1, 1),
        (1, 3, 1, 1, 0, 1, 0),
        (2, 2, 1, 1, 0, 1, 0),
    ]
    assert_rows_equal(trie.nodes, expected)
    assert_rows_equal(trie.ends, [(1, 3, 1), (2, 2, 2), (1, 2, 3)])


@pytest.mark.parametrize(
    ("block_turns", "plans"), [(1, "spark"), (4, "spark"), (3, "large_data_plans")]
)
def test_trie_matches_reference_on_edge_cases(
    spark, monkeypatch, request, block_turns, plans
):
    request.getfixturevalue(plans)
    monkeypatch.setattr(prefix_trie, "SECTION_BITS", 3)
    rng, conversations = random.Random(block_turns), [[]]
    choices = [
        ("user", "é🙂"),
        ("use", "ré🙂"),
        (None, None),
        ("", ""),
        ("tool", "x" * 70_000),
    ]
    for _ in range(70):
        prefix = rng.choice(conversations)[: rng.randrange(14)]
        conversations.append(
            prefix + rng.choices(choices, [9, 9, 4, 4, 1], k=rng.randrange(6))
        )
    conversations += [max(conversations, key=len)] * 35
    rows = [
        (conv_id, 3 * position - 7 if position else None, *turn)
        for conv_id, conv_turns in enumerate(
            rng.sample(conversations, len(conversations)), -12
        )
        for position, turn in enumerate(conv_turns)
    ]
    rows += [*rng.sample(rows, 9), (None, 0, "user", "lost")]
    empty_convs_df = create_local_df(spark, [(-50,), (500,), (500,)], "conv_id long")
    trie = build_prefix_trie(
        turns(spark, rows), empty_convs_df, block_turns=block_turns
    )
    assert_rows_equal(trie.with_end_digests(), reference_trie(rows, [-50, 500]))


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (conv_id, 7, role, text)
        for conv_id, _, role, text in make_turn_rows(c1="abc", c2="cab")
    ]
    assert_rows_equal(
        build_prefix_trie(turns(spark, rows)).ends, [(1, 3, 1), (1, 3, 2)]
    )


def test_splits_only_blocks_where_siblings_diverge(spark):
    rows = make_turn_rows(c1="abcdefghi", c2="abcdeXghi", c3="abcYef")
    segments_df = prefix_trie._split_into_segments(
        prefix_trie._build_turn_blocks(turns(spark, rows), block_turns=3)
    )
    split_segments = [(1, 3), (4, 1), (5, 1), (6, 1), (7, 3)]
    expected = [
        (conv_id, *segment) for conv_id in (1, 2) for segment in split_segments
    ] + [(3, 1, 3), (3, 4, 3)]
    assert_rows_equal(segments_df.select("conv_id", "depth", F.size("chars")), expected)


def test_empty_input_returns_no_nodes(spark):
    assert build_prefix_trie(turns(spark, [])).with_end_digests().collect() == []
