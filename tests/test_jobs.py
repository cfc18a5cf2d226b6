"""Test the batch jobs end to end through the CLI, using real directories."""

import csv
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfscope.cli import COMMANDS, main, named_queries
from shelfscope.jobs import reports
from shelfscope.sources.sinks import look_up
from tests import brute_force
from tests.comparing import rows
from tests.libraries import (
    FILES,
    STOP_WORDS,
    generate_edge_case_tables,
    write_files,
    write_library,
)


def run_cli(*args):
    return main([str(arg) for arg in args])


def read_text_output(output):
    return "".join(part.read_bytes().decode() for part in sorted(output.glob("part-*")))


def read_csv_rows(output, header):
    files = sorted(output.glob("part-*"))
    parts = [list(csv.reader(file.read_text().splitlines())) for file in files]
    assert all(part[0] == header for part in parts)
    return [row for part in parts for row in part[1:]]


def book(author, year, language, body):
    return f"Author: {author}\nRelease Date: May {year}\nLanguage: {language}\n{body}".encode()


SAMPLE_BOOKS = {
    "a.txt": book("Ann", 1990, "English", "whale ship sea"),
    "b.txt": book("Bo", 1995, "French, Old ", "whale ship harbour"),
    "c.txt": book("Ann", 1980, "English", "garden rose"),
    "d.txt": b"no header",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("shelf")
    assert (
        run_cli(
            "load-books", write_files(root / "books", SAMPLE_BOOKS), root / "corpus"
        )
        == 0
    )
    return root / "corpus"


@pytest.mark.parametrize(
    "flag, split",
    [("--no-normalize", brute_force.raw_words), ("--normalize", brute_force.words)],
)
def test_word_count_writes_sorted_unquoted_lines(
    spark, at_scale, tmp_path, flag, split
):
    assert (
        run_cli(
            "word-count", write_files(tmp_path / "in", FILES), tmp_path / "out", flag
        )
        == 0
    )
    texts = map(brute_force.decoded, brute_force.visible_files(FILES).values())
    counts = Counter(word for text in texts for word in split(text))
    assert read_text_output(tmp_path / "out") == "".join(
        f"{w}\t{n}\n" for w, n in sorted(counts.items())
    )


def test_word_count_does_not_overwrite_existing_output(spark, tmp_path, caplog):
    source = write_files(tmp_path / "in", SAMPLE_BOOKS)
    output = tmp_path / "out"
    write_files(output, {"precious": b"keep"})
    assert run_cli("word-count", source, output) == 1
    assert "exists already" in caplog.text
    assert [path.read_bytes() for path in output.iterdir()] == [b"keep"]


def test_load_books_does_not_overwrite_unrelated_paths(spark, tmp_path):
    source = write_files(tmp_path / "in", SAMPLE_BOOKS)
    for output in (
        write_files(tmp_path / "out", {"precious": b"keep"}),
        tmp_path / "out/precious",
    ):
        assert run_cli("load-books", source, output) == 1
    assert (tmp_path / "out/precious").read_bytes() == b"keep"


def test_audit_lists_every_file_and_matches_loader(spark, tmp_path):
    assert (
        run_cli("audit-folder", write_files(tmp_path / "in", FILES), tmp_path / "out")
        == 0
    )
    audit = rows(spark.read.parquet(str(tmp_path / "out")))
    assert [(row[0], row[2]) for row in audit] == sorted(
        (p, len(c)) for p, c in FILES.items()
    )
    assert [row[0] for row in audit if row[1] == "loaded"] == list(
        dict(brute_force.books(FILES))
    )


def test_load_books_is_idempotent(spark, tmp_path):
    source = write_files(tmp_path / "in", FILES)
    corpus_path = str(tmp_path / "corpus")
    for _ in range(2):
        assert reports.load_books(spark, source, corpus_path) == len(
            brute_force.books(FILES)
        )
    assert rows(spark.read.parquet(corpus_path)) == brute_force.books(FILES)


def test_metadata_outputs(corpus, tmp_path):
    assert run_cli("metadata", corpus, tmp_path) == 0
    years = read_csv_rows(tmp_path / "books_per_year", ["year", "count"])
    assert years == [["1980", "1"], ["1990", "1"], ["1995", "1"]]
    languages = read_csv_rows(tmp_path / "books_per_language", ["language", "count"])
    assert languages == [["English", "2"], ["French, Old ", "1"]]
    summary = read_text_output(tmp_path / "summary")
    for line in (
        "total_books: 4",
        "pct_author: 75.0%",
        "min_year: 1980",
        "Ann: 2",
        "English: 2",
    ):
        assert line in summary


def test_similarity_outputs_with_custom_target(spark, corpus, tmp_path):
    assert run_cli("similarity", corpus, tmp_path, "--target", "b.txt", "-k", 2) == 0
    vectors = spark.read.parquet(str(tmp_path / "vectors")).collect()
    assert [row.features.size for row in vectors] == [2000] * 4
    nearest, _ = rows(spark.read.parquet(str(tmp_path / "neighbours")))
    summary = read_text_output(tmp_path / "summary")
    assert f"Target: b.txt\nFeatures: 2000\n\n1. a.txt: {nearest[2]:.4f}\n" in summary


def test_trial_run_fits_idf_on_trial_books_only(spark, corpus, tmp_path):
    assert run_cli("similarity", corpus, tmp_path, "--trial-books", 2) == 0
    assert "Books: 2\nTarget: a.txt" in read_text_output(tmp_path / "summary")
    assert rows(spark.read.parquet(str(tmp_path / "neighbours"))) == [
        (1, "b.txt", 0, "a.txt", 2)
    ]


def test_network_outputs_with_custom_window(spark, corpus, tmp_path):
    assert run_cli("network", corpus, tmp_path, "--window", 5) == 0
    assert rows(spark.read.parquet(str(tmp_path / "edges"))) == [("Ann", "Bo")]
    assert "dated_books: 3\n  window_years: 5\n  total_edges: 1" in read_text_output(
        tmp_path / "summary"
    )


@pytest.mark.parametrize(
    "command, options, message",
    [
        ("ngrams", ["-n", 0], "at least 1"),
        ("network", ["--window", 0], "at least 1 year"),
        ("similarity", ["--target", "mislaid.txt"], "no book named"),
    ],
)
def test_invalid_arguments_fail_before_writing(
    corpus, tmp_path, caplog, command, options, message
):
    assert run_cli(command, corpus, tmp_path / "out", *options) == 1
    assert message in caplog.text and not (tmp_path / "out").exists()


@pytest.mark.parametrize("command", ["metadata", "similarity", "network"])
def test_analysis_reports_missing_corpus(spark, tmp_path, caplog, command):
    assert run_cli(command, tmp_path / "nothing", tmp_path / "out") == 1
    assert "load the books first" in caplog.text


def test_update_corpus_rejects_invalid_updates_table(corpus, tmp_path, caplog):
    assert run_cli("update-corpus", corpus, corpus, tmp_path) == 1
    assert "no book_updates table" in caplog.text


@pytest.mark.parametrize("n", [1, 3, 50])
def test_ngrams_of_any_length(spark, corpus, tmp_path, n):
    assert run_cli("ngrams", corpus, tmp_path, "-n", n) == 0
    sequences = [
        brute_force.words(content.decode()) for content in SAMPLE_BOOKS.values()
    ]
    expected = Counter(
        " ".join(s[i : i + n]) for s in sequences for i in range(len(s) - n + 1)
    )
    assert rows(spark.read.parquet(str(tmp_path))) == sorted(expected.items())


def test_inverted_index_stores_each_word_in_one_sorted_file(at_scale, corpus, tmp_path):
    assert run_cli("inverted-index", corpus, tmp_path) == 0
    parts = [
        pq.read_table(part)["word"].to_pylist() for part in tmp_path.rglob("part-*")
    ]
    assert len(parts) > 1 and all(part == sorted(part) for part in parts)
    assert set(Counter(word for part in parts for word in set(part)).values()) == {1}


def test_word_lookup_reads_one_bucket(spark, corpus, tmp_path):
    for _ in range(2):
        assert run_cli("inverted-index", corpus, tmp_path) == 0
    postings_df = look_up(spark, str(tmp_path), "whale")
    parts = tmp_path.rglob("part-*")
    other_parts = [
        part for part in parts if "whale" not in pq.read_table(part)["word"].to_pylist()
    ]
    # Corrupt the other part files so that the lookup fails if it opens any of them.
    for part in other_parts:
        part.write_bytes(b"?" * part.stat().st_size)
    assert other_parts and rows(postings_df) == [
        ("whale", "a.txt", 1),
        ("whale", "b.txt", 1),
    ]


def test_pipeline_recomputes_when_input_changes(spark, tmp_path):
    def run_pipeline(folder, stop_words=()):
        return reports.folder_to_reports(
            spark, folder, str(tmp_path / "out"), stop_words
        ).first()

    assert run_pipeline(write_files(tmp_path / "one", SAMPLE_BOOKS)).total_books == 4
    other_books = {"x.txt": b"whale whale rose", "y.txt": b"whale", "z.txt": b"garden"}
    folder = write_files(tmp_path / "two", other_books)
    assert run_pipeline(folder)[:5] == (3, 0, 0, "x.txt", "y.txt")
    write_files(tmp_path / "two", {"z.txt": book("Cy", 2000, "English", "rose")})
    assert run_pipeline(folder)[:5] == (3, 1, 1, "x.txt", "y.txt")
    assert run_pipeline(folder, ["whale"]).nearest_book == "z.txt"


def test_interrupted_pipeline_resumes_after_completed_stages(
    spark, tmp_path, monkeypatch
):
    source = write_files(tmp_path / "in", SAMPLE_BOOKS)
    output = tmp_path / "out"

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(reports.hashed, "top_similar", raise_interrupt)
        reports.folder_to_reports(spark, source, str(output), STOP_WORDS)
    # Simulate a partially written file.
    write_files(output, {"similarity/neighbours/part-0.parquet": b"cut off"})
    monkeypatch.setattr(reports, "load_books", raise_interrupt)
    monkeypatch.setattr(reports, "report_metadata", raise_interrupt)

    (summary,) = rows(reports.folder_to_reports(spark, source, str(output), STOP_WORDS))
    assert summary[:5] + summary[6:] == (4, 3, 3, "a.txt", "c.txt", 3, 2, 1)
    assert 0 < summary[5] < 1


@pytest.mark.parametrize(
    "names, expected",
    [
        ([], (0, 0, 0, None, None, None, 0, 0, 0)),
        (["a.txt"], (1, 1, 1, "a.txt", None, None, 1, 1, 0)),
    ],
)
def test_pipeline_handles_zero_or_one_book(spark, tmp_path, names, expected):
    source = write_files(
        tmp_path / "in", {"empty.txt": b"", **{n: SAMPLE_BOOKS[n] for n in names}}
    )
    assert rows(
        reports.folder_to_reports(spark, source, str(tmp_path / "out"), [])
    ) == [expected]


def test_queries_run_by_name(spark, tmp_path, capsys):
    library = write_library(tmp_path, **generate_edge_case_tables())
    assert run_cli("query", "top_authors", library, "--output", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
    assert run_cli("query", "no_such_query", library) == 1
    assert run_cli("queries") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run_cli(command, "--help")
    assert exc_info.value.code == 0 and command in capsys.readouterr().out
