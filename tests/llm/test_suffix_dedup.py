import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areascore.llm import anchors, suffix_dedup
from areascore.llm.induced_sorting import build_plcp_array, build_suffix_array
from areascore.llm.queries import repeated_passages
from areascore.llm.suffix_dedup import RepeatSearch, remove_repeats
from tests.llm.corpora import create_corpus_df, edge_case_texts, generate_text
from tests.support import assert_rows_equal, sample_dir

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes)


def sliding_windows(data, window):
    return [data[at : at + window] for at in range(len(data) - window + 1)]


def reference_substring_dedup(rows, window):
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    counts = Counter(
        found for _, data in texts for found in sliding_windows(data, window)
    )
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for at, found in enumerate(sliding_windows(data, window)):
            if counts[found] > 1:
                gone[at : at + window] = b"x" * window
        spans = [run.span() for run in re.finditer(b"x+", gone)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, out in zip(data, gone) if not out
        )


def check(spark, rows, search):
    removal = remove_repeats(create_corpus_df(spark, rows), search).collect()
    assert_rows_equal(removal, reference_substring_dedup(rows, search.window))


@settings(max_examples=400, deadline=None, database=None)
@given(
    unit=SMALL_ALPHABET_BYTES | st.binary(max_size=60),
    repeats=st.integers(1, 5),
    tail=SMALL_ALPHABET_BYTES,
)
def test_suffixes_and_common_prefixes_equal_a_plain_sort(unit, repeats, tail):
    text = unit * repeats + tail
    data = np.frombuffer(text, np.uint8)
    expected = sorted(text[at:] for at in range(len(text)))
    suffixes = build_suffix_array(data)
    assert [text[at:] for at in suffixes] == expected
    shared = [len(commonprefix(pair)) for pair in zip([b"", *expected], expected)]
    assert build_plcp_array(data, suffixes)[suffixes].tolist() == shared


def test_a_text_of_many_waves_and_levels_is_sorted():
    shorter, longer = b"a", b"ab"
    while len(longer) < 5000:
        shorter, longer = longer, longer + shorter
    data = np.frombuffer(generate_text(20_000, seed=1).encode() * 2 + longer, np.uint8)
    suffixes = build_suffix_array(data)
    assert np.array_equal(np.sort(suffixes), np.arange(len(data)))
    # Suffixes are in order exactly if the pairs of first byte and rank of the rest are.
    ranks = np.append(np.argsort(suffixes), -1)
    pairs = list(zip(data[suffixes].tolist(), ranks[suffixes + 1].tolist()))
    assert pairs == sorted(pairs)


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(SMALL_ALPHABET_BYTES, max_size=5),
    anchor_bytes=st.integers(1, 5),
    slack=st.integers(0, 9),
    at_once=st.integers(1, 70),
)
def test_each_window_lies_in_one_piece_and_equal_ones_meet(
    texts, anchor_bytes, slack, at_once
):
    window = anchor_bytes + slack
    places = defaultdict(list)
    batch = pa.record_batch(
        {"text_no": range(len(texts)), "data": pa.array(texts, pa.binary())}
    )
    with patch.multiple(anchors, SLICE_WINDOWS=at_once, MAX_PIECE_WINDOWS=6):
        cut = list(anchors.cut_pieces([batch], window, anchor_bytes))
    for piece in (piece for pieces in cut for piece in pieces.to_pylist()):
        data = texts[piece["text_no"]][piece["start"] :][: piece["n_bytes"]]
        own = sliding_windows(data, window)
        assert piece["recurs"] or len(set(own)) == len(own)
        for found in own:
            places[found].append(piece["anchor"])
    counts = Counter(found for text in texts for found in sliding_windows(text, window))
    assert {found: len(met) for found, met in places.items()} == counts
    assert all(len(set(met)) == 1 for met in places.values())


def test_the_edges_of_a_repeat(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=1000))
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"({passage[:200]})"),
        (3, f"<{passage[300:499]}>"),
        (4, f"({passage[300:499]})"),
        (5, passage[600:700]),
        (6, passage[700:800]),
        (7, passage[600:800]),
        (8, "z" * 200),
        (9, "y" * 201),
    ]
    removal = {
        row.doc_id: row
        for row in remove_repeats(create_corpus_df(spark, rows)).collect()
    }
    spans = {doc_id: row.spans for doc_id, row in removal.items() if row.spans}
    assert spans == {1: [(1, 201)], 2: [(1, 201)], 9: [(0, 201)]}
    assert (removal[1].kept, removal[9].kept) == (b"<>", b"")


def test_odd_rows_and_planted_copies(spark, either_plan):
    shared = generate_text(70, seed=1)
    original = generate_text(400, seed=2)
    texts = [
        *edge_case_texts(),
        *(
            f"{generate_text(50, n)} {shared} {generate_text(50, -n - 99)}"
            for n in range(3, 9)
        ),
        *[original] * 3,
        original[:900] + "é" + original[901:],
        generate_text(60, seed=9) + " then again " + generate_text(60, seed=9),
        "語é" * 300,
        edge_case_texts()[-1][32_000:34_000],
    ]
    twice = (50, generate_text(90, seed=10))
    rows = [
        *enumerate(texts),
        twice,
        twice,
        (50, generate_text(90, seed=11)),
        (None, generate_text(90, seed=11)),
    ]
    check(spark, rows, RepeatSearch())


def test_a_line_in_most_texts_is_spread_over_shards(spark, monkeypatch):
    search_shards = suffix_dedup._search_shards
    loads = {}

    def watched(entries, n_bytes, search):
        sizes = (
            entries.selectExpr("anchor", "length(data) AS size")
            .groupBy("anchor")
            .sum("size")
        )
        loads[search.anchor_bytes] = max(
            (size for _, size in sizes.collect()), default=0
        )
        return search_shards(entries, n_bytes, search)

    monkeypatch.setattr(suffix_dedup, "_search_shards", watched)
    rng = random.Random(3)
    line = generate_text(30, seed=1)[:60]
    sides = ["".join(map(chr, rng.choices(range(33, 127), k=30))) for _ in range(301)]
    rows = [
        (n, sides[n] + line[: rng.choice([39, 60])] + sides[n + 1]) for n in range(300)
    ]
    check(spark, rows, RepeatSearch(window=40, anchor_bytes=8, shard_bytes=4000))
    assert list(loads) == [8, 38, 40]
    assert max(loads.values()) <= 1000


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(300, seed=1))]])
def test_nothing_to_remove(spark, rows):
    check(spark, rows, RepeatSearch())


def test_the_sample_documents(spark):
    table = pq.read_table(f"{sample_dir('sf0.001')}/documents.parquet").to_pydict()
    expected = [
        (doc_id, size, size - len(kept), len(spans), sha256(kept).hexdigest())
        for doc_id, size, spans, kept in reference_substring_dedup(
            zip(table["doc_id"], table["text"]), 200
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows_equal(repeated_passages(spark, sample_dir("sf0.001")), expected)
