"""Tests for repeated-passage removal against a brute-force index of all substrings."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest

from shelfscope.llm import parse_entries, prefix_free, queries, repeats
from tests.llm.corpora import (
    documents,
    generate_edge_case_rows,
    generate_text,
    sorted_rows,
)


def brute_force_remove_repeats(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, text in texts:
        for pos in range(len(text) - min_length + 1 if doc_id is not None else 0):
            substring = text[pos : pos + min_length]
            min_doc_ids[substring] = min(min_doc_ids.get(substring, doc_id), doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1 if doc_id is not None else 0):
            if min_doc_ids[text[pos : pos + min_length]] < doc_id:
                removal_mask[pos : pos + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], deduped_bytes


def result(spark, rows, min_length):
    result_rows = repeats.remove_repeats(documents(spark, rows), min_length).collect()
    return sorted_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept))
        for r in result_rows
    )


def generate_repetitive_rows():
    rng = random.Random(1)
    passage = generate_text(rng, 40)
    line = "the very same line of forty bytes or so."
    fragments = [
        passage,
        passage[7:90],
        line,
        "é" * 40,
        "ab" * 45,
        "\0" * 60,
        passage[:49],
        "\n",
    ]
    texts = [
        "".join(rng.choice(fragments) + generate_text(rng, 3) for _ in range(6))
        for _ in range(60)
    ]
    return list(zip(rng.sample(range(200, 900), 70), texts + texts[:1] * 10))


@pytest.mark.parametrize("length", [50, 7])
def test_edge_case_and_repetitive_rows_match_brute_force(spark, length):
    rows = generate_edge_case_rows() + generate_repetitive_rows()
    assert result(spark, rows, length) == sorted_rows(
        brute_force_remove_repeats(rows, length)
    )


def test_removal_matches_hand_computed_results(spark):
    rows = [(2, "xxabcdeyyabcd"), (1, "abcde abcde"), (3, "deyy")]
    assert result(spark, rows, 4) == [
        (1, 11, [], b"abcde abcde"),
        (2, 13, [(2, 7), (9, 13)], b"xxyy"),
        (3, 4, [(0, 4)], b""),
    ]


def test_large_scale_code_paths_match_brute_force(spark, at_scale, monkeypatch):
    limits = {"CONTEXTS_PER_BUCKET": 30, "ENTRIES_PER_BATCH": 200, "FAN_OUT": 5}
    for name, value in {**limits, "CROWDED_CONTEXTS": 3, "CENSUS_ONE_IN": 1}.items():
        monkeypatch.setattr(repeats, name, value)
    monkeypatch.setattr(prefix_free, "STRETCH_BYTES", 1000)
    monkeypatch.setattr(parse_entries, "CONTEXTS_PER_SORT", 10)
    rows = generate_edge_case_rows(long_words=500) + generate_repetitive_rows()
    assert result(spark, rows, 50) == sorted_rows(brute_force_remove_repeats(rows, 50))


def test_prefix_free_parse_recovers_suffix_order(monkeypatch):
    monkeypatch.setattr(prefix_free, "TRIGGER_ONE_IN", 2)
    rng = random.Random(2)
    text = "".join(
        rng.choices([generate_text(rng, 5) for _ in range(4)], k=60)
    ).encode()
    parser = prefix_free.Parser(50)
    ((contexts, _, offsets),) = parser.parse(
        np.frombuffer(text, np.uint8), np.array([0, len(text)])
    )
    context_indices, lead_lengths, group_starts = parser.corpus_order(contexts)
    substrings = [
        text[pos : pos + 50] for pos in offsets[context_indices] - lead_lengths
    ]
    assert substrings == sorted(text[pos : pos + 50] for pos in range(len(text) - 49))
    assert [substrings[start] for start in group_starts] == sorted(set(substrings))


def test_handles_empty_input(spark):
    assert result(spark, [], 50) == []


def test_sample_report_matches_brute_force(spark, corpus_folder, sample_rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in brute_force_remove_repeats(
            sample_rows, 50
        )
    ]
    assert sorted_rows(queries.repeated_passages(spark, corpus_folder)) == sorted_rows(
        expected
    )
