import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from areascore.llm.blocks import pack, factorize, stable_argsort, unpack
from areascore.llm.corpus import ROW_BYTES, iter_text_chunks, exclude_documents
from areascore.llm.links import UnionFind
from areascore.llm.words import split_words
from tests.llm.corpora import create_corpus_df, find_connected_components, words_of
from tests.support import create_local_df


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0baZé \0", max_size=12), max_size=6))
def test_split_words_matches_regex_reference(texts):
    buffer, word_offsets, doc_offsets = split_words(pa.array(["skipped", *texts])[1:])
    words = [
        buffer[start : end - 1] for start, end in zip(word_offsets, word_offsets[1:])
    ]
    assert [words[a:b] for a, b in zip(doc_offsets, doc_offsets[1:])] == [
        words_of(text) for text in texts
    ]


def test_word_hashes_depend_on_every_byte_and_length():
    words = {
        "a" * n + char + "a" * m for n in range(40) for m in range(9) for char in "ab\0"
    }
    hashes = split_words(pa.array([" ".join(words)] * 2)).hashes().reshape(2, -1)
    assert np.array_equal(*hashes)
    assert len(set(hashes[0])) == len(words)


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1), max_size=40))
def test_stable_argsort_and_factorize_match_numpy(values):
    values = np.array(values, np.uint64)
    assert np.array_equal(stable_argsort(values), np.argsort(values, kind="stable"))
    assert all(
        map(np.array_equal, factorize(values), np.unique(values, return_inverse=True))
    )


def test_chunks_preserve_rows_and_order_within_size_limit():
    texts = ["x" * (7 * i % 900) for i in range(200)]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=33)
    chunks = [chunk["text"].to_pylist() for chunk in iter_text_chunks(batches, 2000)]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        sum(len(text) + ROW_BYTES for text in chunk[:-1]) < 2000 for chunk in chunks
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=5), min_size=1, max_size=4)
)
def test_pack_unpack_round_trip(columns):
    block = pack(*(np.array(column, np.uint64) for column in columns))
    assert [column.view(np.uint64).tolist() for column in unpack(block)] == columns


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=25)
)
def test_union_find_preserves_connected_components(edges):
    union_find = UnionFind(20)
    for batch in np.array_split(np.array(edges), 3):
        union_find.link(batch[:, 0], batch[:, 1])
    assert find_connected_components(
        range(20), zip(*union_find.edges())
    ) == find_connected_components(range(20), edges)


def test_exclude_documents_preserves_schema_and_drops_null_ids(spark, either_plan):
    docs = create_corpus_df(
        spark, [(1, "a"), (2, None), (2, None), (3, "c"), (None, "d")]
    )
    filtered_docs = exclude_documents(
        docs, create_local_df(spark, [(3,), (3,), (9,)], "doc_id long")
    )
    assert filtered_docs.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered_docs.collect()) == [1, 2, 2]
