import zlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from areascore.llm.sharding import ShardLoadHeap, assign_shards
from areascore.runtime.session import session_settings
from tests.llm.corpora import create_corpus_df, edge_case_texts, generate_text

LOADS = st.lists(st.integers(0, 3000), min_size=1, max_size=6)
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_schedule(rows, n_shards):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    sized_groups = [
        ((len(text.encode()) + 1) * len(ids), ids) for text, ids in ids_by_text.items()
    ]
    loads, shard_by_doc_id = [0] * n_shards, {}
    for size, ids in sorted(sized_groups, key=lambda group: (-group[0], min(group[1]))):
        shard = loads.index(min(loads))
        loads[shard] += size
        shard_by_doc_id.update(dict.fromkeys(ids, shard))
    return shard_by_doc_id


@settings(deadline=None)
@given(LOADS, st.integers(1, 40), st.integers(0, 400))
def test_bulk_placement_matches_sequential_placement(loads, size, count):
    bulk, sequential = (
        ShardLoadHeap([(load, shard) for shard, load in enumerate(loads)])
        for _ in range(2)
    )
    bulk.place_many(size, count)
    for _ in range(count):
        sequential.place(size)
    assert sorted(bulk.heap) == sorted(sequential.heap)


def test_parallel_assignment_matches_sequential_reference(spark):
    equal_size_texts = [f"{i:04d}" for i in range(600)]
    texts = [
        *edge_case_texts(),
        *equal_size_texts,
        *(generate_text(n, n) for n in range(90)),
        *["a hot group"] * 350,
    ]
    rows = [*enumerate(texts), (20, texts[20])]
    with session_settings(spark, NO_COALESCING):
        assignments = assign_shards(
            create_corpus_df(spark, [*rows, (None, "no id")]), 5
        ).collect()
    assert len(assignments) == len(rows)
    assert {row.doc_id: row.shard for row in assignments} == reference_schedule(rows, 5)
    for row in assignments:
        text_bytes = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
    for shard in range(5):
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_custom_grouping_key_colocates_documents(spark):
    rows = [(1, "aaaa", "x"), (2, "b", "x"), (3, "cc", None), (4, "d", "y")]
    assignments = assign_shards(
        create_corpus_df(spark, rows, ", site string"), 2, F.col("site")
    ).collect()
    assert {row.doc_id: row.shard for row in assignments} == {1: 0, 2: 0, 3: 1, 4: 1}


def test_empty_corpus_returns_no_assignments(spark):
    assert assign_shards(create_corpus_df(spark, []), 8).collect() == []
