import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from areascore.llm import tokenizing
from areascore.llm.seekable import DamagedFile, SeekableReader
from areascore.llm.token_files import read_token_files, write_token_files
from areascore.llm.tokenizing import Encoder
from tests.faults import run_with_injected_failure
from tests.llm.corpora import create_corpus_df, edge_case_texts, generate_text

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "\x85",
    "a",
    "The",
    "'s",
    "'",
    "7",
]
EDGE_CASE_FRAGMENTS += ["é", "語", "🙂", ".", "<", "<|endoftext|>", "\0"]
TEXTS = [*edge_case_texts(), *(generate_text(40, seed) for seed in range(150))]
ROWS = [(7 * (index * 37 % len(TEXTS)) - 20, text) for index, text in enumerate(TEXTS)]
ROWS += [ROWS[30]] * 80


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def expected_ids():
    encode = Tokenizer.from_file(str(tokenizer_file())).encode
    sorted_rows = sorted(ROWS, key=lambda row: row[0])
    return [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in sorted_rows
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with space"
    docs_df = create_corpus_df(spark, [*ROWS, (None, "no id")])
    write_token_files(
        docs_df, str(path), tokenizer_file(), end_id=0, max_file_bytes=2000
    )
    return path


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        max_size=4,
    )
)
def test_cached_encoding_matches_full_text_tokenization(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_documents_round_trip_in_id_order(spark, folder, expected_ids):
    rows = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected_ids
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]


def test_standard_zstd_decompressor_returns_raw_token_ids(folder, expected_ids):
    compressed = b"".join(path.read_bytes() for path in sorted(folder.glob("*.zst")))
    data = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(data, "<u2").tolist() == [
        token_id for _, ids in expected_ids for token_id in ids
    ]


def test_corrupt_frame_fails_only_reads_that_access_it(spark, tmp_path):
    docs_df = create_corpus_df(
        spark, [(doc_id, generate_text(30, doc_id)) for doc_id in range(40)]
    )
    write_token_files(docs_df, str(tmp_path), tokenizer_file(), end_id=70_000)
    first_file = min(tmp_path.glob("*.zst"))
    # Flip one bit to corrupt the first document's frame.
    data = bytearray(first_file.read_bytes())
    data[30] ^= 1
    first_file.write_bytes(data)
    rows = read_token_files(spark, str(tmp_path), [1, 39, 1000]).collect()
    assert sorted(row.doc_id for row in rows) == [1, 39]
    assert all(np.frombuffer(row.ids, "<u4")[-1] == 70_000 for row in rows)
    with pytest.raises(PythonException, match="DamagedFile: document 0"):
        read_token_files(spark, str(tmp_path), [0]).collect()


def test_rejects_truncated_file(folder):
    path = min(folder.glob("*.zst"))
    with path.open("rb") as stream, pytest.raises(DamagedFile):
        SeekableReader(stream, path.stat().st_size - 1)


def test_does_not_overwrite_existing_output(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(
            create_corpus_df(spark, []), str(folder), tokenizer_file(), end_id=0
        )


def test_retry_completes_interrupted_write(spark, tmp_path):
    def write():
        write_token_files(
            create_corpus_df(spark, [(1, "a")]),
            str(tmp_path),
            tokenizer_file(),
            end_id=0,
        )

    assert run_with_injected_failure(write, at=0) and list(tmp_path.glob("*.zst"))
    write()
    assert read_token_files(spark, str(tmp_path)).select(
        "doc_id", "n_tokens"
    ).collect() == [(1, 2)]


def test_empty_corpus_writes_no_token_files(spark, tmp_path):
    assert write_token_files(
        create_corpus_df(spark, []), str(tmp_path), tokenizer_file(), end_id=0
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("limit", [0, 60_000])
def test_cache_stays_bounded_and_correct_with_unseen_words(monkeypatch, limit):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", limit)
    tokenizer_json = tokenizer_file().read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    cache_sizes = []
    for seed in range(10, 50):
        text = " ".join(
            [generate_text(300, seed), *(f"w{seed}x{index}" for index in range(200))]
        )
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        cache_sizes.append(encoder.remembered_bytes)
    assert max(cache_sizes) < limit + 2 * cache_sizes[0]


def test_word_is_cached_once_regardless_of_trailing_punctuation():
    tokenizer_json = tokenizer_file().read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    cache_sizes = []
    words = [f"{a}{b}{c}" for a in "bcdfghklmn" for b in "aeiou" for c in "prstvwxyz"]
    for suffix in ("", ",", ".", "?!", "'s", "'ll", ":\n", "\n\n", "\t", "-"):
        text = "".join(f" {word}{suffix}" for word in words)
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        cache_sizes.append(encoder.remembered_bytes)
    assert cache_sizes[-1] < 1.1 * cache_sizes[0]


def test_worker_reuses_encoder_only_for_same_tokenizer():
    encoder = tokenizing.worker_encoder(tokenizer_file().read_text(encoding="utf-8"))
    assert (
        tokenizing.worker_encoder(tokenizer_file().read_text(encoding="utf-8"))
        is encoder
    )
    other_tokenizer_json = tokenizer_file("word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    assert tokenizing.worker_encoder(other_tokenizer_json) is not encoder
