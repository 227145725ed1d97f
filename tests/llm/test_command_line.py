import runpy
import sys

import pytest

from areascore import cli
from tests.llm.corpora import create_corpus_df


def test_job_writes_output_files_and_prints_result(
    spark, tmp_path, capsys, monkeypatch
):
    create_corpus_df(spark, [(7, "a short text")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = ["token_checksums", str(tmp_path), "--output", str(tmp_path / "tokens")]
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    monkeypatch.setattr(sys, "argv", ["areascore.llm", *args])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("areascore.llm", run_name="__main__")
    assert "ids_crc32" in capsys.readouterr().out
    assert len(list(tmp_path.glob("tokens/*.zst"))) == 1
