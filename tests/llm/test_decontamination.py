"""Tests for benchmark decontamination against a brute-force alignment of all passages and texts."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfscope.llm import decontamination, qgram_filter, queries
from shelfscope.llm.qgram_filter import PassageIndex, MatchTolerance
from tests.llm.corpora import (
    documents,
    generate_edge_case_rows,
    generate_text,
    sorted_rows,
)


def normalized(text):
    return re.sub(r"[\W_]+", " ", text.casefold())


def min_edit_distance(passages, text):
    code_points = np.array([*map(ord, text)], int)
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    costs = np.zeros((len(passages), len(text) + 1), np.int16)
    for column in np.array([[*map(ord, passage)] for passage in passages]).T:
        next_costs = costs + 1
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:], costs[:, :-1] + (code_points != column[:, None])
        )
        costs = np.minimum.accumulate(next_costs - offsets, axis=1) + offsets
    return costs.min()


def brute_force_contamination(texts, items):
    distances = {}
    for item_idx, item_text in enumerate(normalized(item).strip() for item in items):
        length = min(len(item_text), 100)
        passages = [
            item_text[start : start + length]
            for start in range(len(item_text) - length + 1)
        ]
        for text_idx, text in enumerate(texts):
            edits = min_edit_distance(passages, normalized(text).lstrip())
            if length >= 32 and edits <= length // 10:
                distances[text_idx, item_idx] = edits
    return distances


def find_closest_matches(texts, items):
    distances = {}
    for text_idx, item_idx, edits in PassageIndex(items, MatchTolerance()).matches(
        texts
    ):
        distances[text_idx, item_idx] = min(
            edits, distances.get((text_idx, item_idx), edits)
        )
    return distances


def add_typos(rng, text, num_edits):
    """Simulate typos by randomly deleting, substituting or inserting characters."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


def benchmark(spark, items):
    rows = [(*item, "extra") for item in items]
    return spark.createDataFrame(rows, "item_id long, text string, leaks string")


@pytest.mark.parametrize("most_hits", [qgram_filter.MAX_HITS, 100])
def test_qgram_filter_and_banded_alignment_match_brute_force(monkeypatch, most_hits):
    monkeypatch.setattr(qgram_filter, "MAX_HITS", most_hits)
    rng = random.Random(0)
    items = [generate_text(rng, num_words) for num_words in (3, 8, 12, 19, 45)] + [
        "ab " * 30
    ]
    texts = [
        generate_text(rng, rng.choice([0, 20]))
        + add_typos(rng, item, num_edits)
        + generate_text(rng, rng.choice([0, 9]))
        for item in items
        for num_edits in range(0, len(item) // 4, 2)
    ]
    texts += [items[3][:50], items[3][50:], items[3][:40] + "q" * 8 + items[3][40:], ""]
    actual = find_closest_matches(texts, items)
    expected = brute_force_contamination(texts, items)
    assert actual == expected and len(texts) / 3 < len(expected) < len(texts) - 10


def test_detects_exact_excerpt_at_every_offset(spark):
    rng = random.Random(1)
    item = normalized(generate_text(rng, 45)).strip()
    excerpts = [item[start : start + 100] for start in range(len(item) - 99)]
    rows = [
        (n, generate_text(rng, 9) + excerpt + generate_text(rng, 9))
        for n, excerpt in enumerate(excerpts)
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, [(1, item)])
    result_df = decontamination.find_contamination(docs_df, benchmark_df)
    assert sorted_rows(result_df) == sorted_rows((n, True, [1], 0) for n, _ in rows)
    assert decontamination.decontaminate(docs_df, benchmark_df).isEmpty()


@pytest.mark.parametrize("most_hits", [qgram_filter.MAX_HITS, 100])
def test_edited_excerpts_match_brute_force_at_every_offset(monkeypatch, most_hits):
    monkeypatch.setattr(qgram_filter, "MAX_HITS", most_hits)
    rng = random.Random(2)
    item = normalized(generate_text(rng, 40)).strip()
    texts = [
        generate_text(rng, rng.choice([0, 4]))
        + add_typos(
            rng, item[start : start + rng.randrange(90, 115)], rng.randrange(14)
        )
        + generate_text(rng, rng.choice([0, 4]))
        for start in range(len(item) - 89)
    ]
    actual = find_closest_matches(texts, [item])
    expected = brute_force_contamination(texts, [item])
    assert actual == expected and len(texts) / 3 < len(expected) < len(texts) - 10


def test_rejects_error_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="no q-gram"):
        MatchTolerance(error_rate=0.2)


@pytest.mark.parametrize("index_characters", [decontamination.INDEX_CHARACTERS, 200])
def test_handles_edge_case_rows_and_benchmark_items(
    spark, monkeypatch, index_characters
):
    monkeypatch.setattr(decontamination, "INDEX_CHARACTERS", index_characters)
    question = "Wie groß ist die Fläche eines Kreises mit dem Radius sieben?"
    other_text = generate_text(random.Random(9), 30)
    items = [
        (1, question),
        (1, question),
        (None, other_text),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    contaminated_rows = [
        (500, generate_edge_case_rows()[-10][1] + question.upper()),
        (501, question.replace("sieben", "sieb3n").replace(" ", " ** ")),
        (501, f"{other_text}\n{question}"),
    ]
    docs_df = documents(spark, generate_edge_case_rows() + contaminated_rows)
    expected = [(doc_id, False, [], None) for doc_id, _ in generate_edge_case_rows()]
    expected += [(500, True, [1], 0), (501, True, [1], 1), (501, True, [None, 1], 0)]
    result_df = decontamination.find_contamination(docs_df, benchmark(spark, items))
    assert sorted_rows(result_df) == sorted_rows(expected)
    clean_df = decontamination.decontaminate(docs_df, benchmark(spark, items))
    assert sorted_rows(clean_df) == sorted_rows(
        documents(spark, generate_edge_case_rows())
    )


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_handles_empty_input(spark, items):
    for rows, expected in (([], []), ([(1, "text")], [(1, False, [], None)])):
        result_df = decontamination.find_contamination(
            documents(spark, rows), benchmark(spark, items)
        )
        assert sorted_rows(result_df) == expected


def test_benchmark_leaks_report_on_sample_corpus(spark, corpus_folder, sample_rows):
    benchmark_rows = (
        pq.read_table(f"{corpus_folder}/benchmark.parquet")
        .sort_by("item_id")
        .to_pylist()
    )
    items = {
        str(item["item_id"]): normalized(item["text"]).strip()
        for item in benchmark_rows
    }
    texts = [(doc_id, normalized(text)) for doc_id, text in sample_rows]
    matches = [
        (n, [item_id for item_id, item in items.items() if item in text])
        for n, text in texts
    ]
    expected = [
        (n, bool(ids), len(ids), ",".join(ids), 0 if ids else None)
        for n, ids in matches
    ]
    assert sorted_rows(queries.benchmark_leaks(spark, corpus_folder)) == sorted_rows(
        expected
    )
    assert any(ids for _, ids in matches)
