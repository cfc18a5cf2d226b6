"""Tests for license scanning against a brute-force comparison of all blocks and templates."""

import random
import re

import pytest

from shelfscope.llm import licenses, queries
from shelfscope.llm.license_templates import PHRASES, TEMPLATES
from tests.llm.corpora import documents, generate_edge_case_rows, sorted_rows


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def matches(text, templates=TEMPLATES, threshold=0.8):
    template_tokens = [set(words(template_text)) for _, template_text in templates]
    for block_idx, block in enumerate(
        re.split(licenses.SENTENCE_END_PATTERN, text or "", flags=re.ASCII)
    ):
        block_tokens = set(words(block))
        for i, (label, _) in enumerate(templates):
            if (
                containment := len(block_tokens & template_tokens[i])
                / len(template_tokens[i])
            ) >= threshold:
                yield block_idx, i, label, containment


def brute_force_license_scan(doc_id, text):
    tokens = words(text)
    block_matches = list(matches(text))
    phrase_hits = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos in range(len(tokens))
        if tokens[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    phrase_labels = {label for _, label in phrase_hits}
    labels = phrase_labels | {match[2] for match in block_matches}
    score = max([0.0, *(m[3] for m in block_matches)])
    return (
        doc_id,
        len(tokens),
        sorted(pos for pos, _ in phrase_hits),
        sorted(phrase_labels),
        sorted(labels),
        score,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(25)]

    def generate_sentence(max_words):
        return " ".join(
            rng.choices(vocabulary, range(1, 26), k=rng.randint(2, max_words))
        )

    templates = [(f"t{n}", generate_sentence(14)) for n in range(20)]
    rows = [(n, ". ".join(generate_sentence(30) for _ in range(5))) for n in range(60)]
    result_df = licenses.find_matching_blocks(
        documents(spark, rows), templates, threshold
    )
    expected = [
        (n, *match) for n, text in rows for match in matches(text, templates, threshold)
    ]
    assert (
        sorted_rows(result_df.select("row.doc_id", *result_df.columns[1:]))
        == sorted_rows(expected)
        != []
    )


def test_scan_matches_hand_computed_results(spark):
    wrapped_notice = (
        "# Redistribution and use in source and binary forms, with or without\n"
        "# changes, are permitted provided that the following conditions are met"
    )
    rows = [
        (1, "ALL rights\nreserved; CC-BY-NC cc_by"),
        (2, wrapped_notice),
        (3, "Écc by, acc bye"),
    ]
    assert sorted_rows(licenses.scan_licenses(documents(spark, rows))) == [
        (
            1,
            8,
            [0, 3, 6],
            ["cc-by", "reserved"],
            ["cc-by", "cc-by-nc", "reserved"],
            1.0,
        ),
        (2, 21, [], [], ["bsd"], 18 / 19),
        (3, 4, [], [], [], 0.0),
    ]


@pytest.mark.parametrize("phrase, holders", [("kit", [0]), ("été", [3])])
def test_lowercases_only_ascii_letters(spark, phrase, holders):
    docs_df = documents(
        spark, list(enumerate(["KIT É", "\N{KELVIN SIGN}it", "kİt", "éTé", "ÉTÉ"]))
    )
    result_df = licenses.scan_licenses(
        docs_df, {phrase: "phrase"}, [("template", phrase)]
    )
    labelled_df = result_df.where("size(labels) > 0").select("doc_id", "labels")
    assert sorted_rows(labelled_df) == [
        (doc_id, ["phrase", "template"]) for doc_id in holders
    ]


def test_edge_case_rows_match_brute_force(spark):
    notices = [
        (7, "General Public License"),
        (7, "cc by"),
        (None, "The MIT license."),
    ] * 2
    rows = (
        generate_edge_case_rows()
        + notices
        + [(8, "word " * 200_000 + "all rights reserved")]
    )
    expected = [brute_force_license_scan(*row) for row in rows]
    assert sorted_rows(licenses.scan_licenses(documents(spark, rows))) == sorted_rows(
        expected
    )


def test_handles_empty_input(spark):
    assert licenses.scan_licenses(documents(spark, [])).collect() == []


def test_sample_report_matches_brute_force_without_python_udfs(
    spark, corpus_folder, sample_rows, capsys
):
    report_df = queries.license_scan(spark, corpus_folder)
    report_df.explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)
    expected = []
    for doc_id, num_words, positions, *labels, score in (
        brute_force_license_scan(*row) for row in sample_rows
    ):
        position_bounds = min(positions, default=None), max(positions, default=None)
        expected.append(
            (
                doc_id,
                num_words,
                len(positions),
                *position_bounds,
                *map(",".join, labels),
                score,
            )
        )
    assert sorted_rows(report_df) == sorted_rows(expected)
