"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfscope.llm.queries import WORD_TOKENIZER
from shelfscope.llm.tokenizer_files import tokenizer_path
from shelfscope.plans.scratch import spool
from tests.llm.corpora import documents, generate_edge_case_rows, generate_text

RNG = random.Random(0)
BENCHMARK_ITEM = generate_text(RNG, 30)
CLEAN_DOCS = [(n, generate_text(RNG, 200)) for n in range(1000, 1060)]
# Synthetic texts, deliberately degraded to fail the quality filter.
LOW_QUALITY_DOCS = [
    (n, generate_text(RNG, 200).upper().replace(" ", "!! ")) for n in range(2000, 2040)
]


def write_corpus(spark, folder, rows):
    labels = [(n, 1) for n, _ in CLEAN_DOCS] + [(n, 0) for n, _ in LOW_QUALITY_DOCS]
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return tables["documents"]


def test_each_stage_produces_expected_output(spark, tmp_path):
    # The password is a dummy value for this test.
    prefix = generate_text(RNG, 100)
    suffix = generate_text(RNG, 100)
    injected_rows = [
        (3000, CLEAN_DOCS[0][1]),
        (3001, f"{generate_text(RNG, 170)} {BENCHMARK_ITEM}"),
        (3002, f"{prefix} password: madeupforthis {suffix}"),
    ]
    docs_df = input_df = write_corpus(
        spark, tmp_path, CLEAN_DOCS + LOW_QUALITY_DOCS + injected_rows
    )
    texts, removed_ids = dict(CLEAN_DOCS + LOW_QUALITY_DOCS + injected_rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = spool(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        output_texts = dict(docs_df.select("doc_id", "text").collect())
        removed_ids.append(sorted(texts.keys() - output_texts.keys()))
        texts = output_texts
    assert removed_ids == [[n for n, _ in LOW_QUALITY_DOCS], [3000], [3001], []]
    assert texts == dict(CLEAN_DOCS) | {3002: f"{prefix} password: <SECRET> {suffix}"}

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).select(
        "doc_id", "ids"
    )
    assert dict(encoded_df.collect()) == {
        n: tokenizer.encode(text).ids for n, text in texts.items()
    }


@pytest.mark.parametrize(
    "rows",
    [[], CLEAN_DOCS + LOW_QUALITY_DOCS + generate_edge_case_rows()],
    ids=["empty", "odd"],
)
def test_end_to_end_run_retains_clean_documents(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    output_ids = {row.doc_id for row in result_df.collect()}
    assert (
        output_ids & dict(CLEAN_DOCS + LOW_QUALITY_DOCS).keys()
        == dict(CLEAN_DOCS).keys() & dict(rows).keys()
    )
