"""Tests for running reports by name from the command line."""

import pyarrow.parquet as pq
import pytest

from shelfscope.llm.__main__ import main


def test_writes_report_as_parquet(spark, corpus_folder, sample_rows, tmp_path):
    main(["benchmark_leaks", corpus_folder, str(tmp_path / "leaks")])
    assert len(pq.read_table(tmp_path / "leaks")) == len(sample_rows)


def test_rejects_unknown_report(capsys):
    with pytest.raises(SystemExit):
        main(["nothing", "corpus", "output"])
    assert "token_counts" in capsys.readouterr().err
