"""Test token counts, the BPE automaton and packed token files against reference tokenizers."""

import hashlib
import json
import random
import string
import zlib
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shelfscope.llm import bpe, queries, token_counts, token_files
from shelfscope.llm.bpe_automaton import TokenAutomaton
from shelfscope.llm.tokenizer_files import BatchMemoizer, load_tokenizer, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_edge_case_rows,
    sorted_rows,
)

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@cache
def library(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name))
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def ids_of(name, text):
    if name.endswith(".model"):
        return library(name).encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    fragments = [*"".join(EDGE_CASE_TEXTS[1:12]), *" \n" * 20, "'s", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    latin_chars = [*map(chr, range(0x260)), *string.punctuation * 3, *" " * 100]
    random_texts += ["".join(rng.choices(latin_chars, k=60)) for _ in range(500)]
    return generate_edge_case_rows() + list(enumerate(random_texts, start=1000))


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
def test_token_counts_match_reference_tokenizer(spark, rows, name):
    expected = [
        (n, len((text or "").encode()), len(ids_of(name, text))) for n, text in rows
    ]
    counts_df = token_counts.count_tokens(documents(spark, rows), tokenizer_path(name))
    assert sorted_rows(counts_df) == sorted_rows(expected)


def test_single_token_strings_exclude_tokens_unreachable_by_merges(tmp_path):
    config = json.loads(library(BYTES).to_str())
    config["model"]["merges"] = [["e", "r"], ["h", "e"], ["he", "r"]]
    (tmp_path / "few.json").write_text(json.dumps(config))
    single_tokens = token_counts.find_single_token_strings(
        load_tokenizer(str(tmp_path / "few.json"))
    )
    assert {"er", "he"} <= set(single_tokens) and "her" not in single_tokens


def test_rejects_tokenizer_with_cross_word_tokens(tmp_path):
    config = json.loads(library(BYTES).to_str())
    config["model"]["vocab"]["ofĠthe"] = 50257
    (tmp_path / "joins.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        load_tokenizer(str(tmp_path / "joins.json"))


def test_memoizer_is_correct_after_cache_eviction():
    memoizer = BatchMemoizer(len, pa.int32(), capacity=60)
    for start in range(20):
        strings = ["x" * (n % 13) for n in range(start, start + 7)]
        assert memoizer(pa.array(strings)).to_pylist() == list(map(len, strings))


def apply_bpe_merges(symbols, merges):
    for left, right, merged in merges:
        i = 0
        while i < len(symbols) - 1:
            if symbols[i : i + 2] == [left, right]:
                symbols[i : i + 2] = [merged]
            i += 1
    return symbols


@pytest.mark.parametrize("seed", range(12))
def test_automaton_accepts_exactly_the_canonical_tokenizations(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b"]
    merges = []
    while len(merges) < 9:
        left, right = rng.choices(range(len(vocabulary)), k=2)
        if (merged := vocabulary[left] + vocabulary[right]) not in vocabulary and len(
            merged
        ) < 7:
            merges.append((left, right, len(vocabulary)))
            vocabulary.append(merged)
    automaton = TokenAutomaton({0: "a", 1: "b"}, merges)
    for token_ids in product(range(len(vocabulary)), repeat=3):
        word = "".join(vocabulary[token_id] for token_id in token_ids)
        expected = apply_bpe_merges(["ab".index(letter) for letter in word], merges)
        assert automaton.encode(word) == expected
        assert automaton.accepts(token_ids) == (list(token_ids) == expected)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="out of order"):
        TokenAutomaton({0: "a"}, [(1, 0, 2), (0, 0, 1)])


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encode_and_decode_match_reference_tokenizer(spark, rows, name):
    encoded = [(doc_id, ids_of(name, text)) for doc_id, text in rows]
    decode = library(name).decode
    expected = [
        (doc_id, ids, decode(ids, skip_special_tokens=False)) for doc_id, ids in encoded
    ]
    docs_df = documents(spark, rows)
    path = tokenizer_path(name)
    assert sorted_rows(bpe.round_trip(docs_df, path)) == sorted_rows(expected)


def test_byte_level_round_trip_is_lossless(spark, rows):
    path = tokenizer_path(BYTES)
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), path), path)
    assert sorted_rows(decoded_df) == sorted_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_skips_invalid_token_ids(spark):
    id_lists = [(1, None), (2, [320, None, -4, 10**6, 321])]
    invalid_df = spark.createDataFrame(id_lists, "doc_id long, ids array<int>")
    assert sorted_rows(bpe.decode(invalid_df, tokenizer_path(WORDS))) == [
        (1, ""),
        (2, "a</w> b</w>"),
    ]


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31])
def test_packing_uses_exact_bit_width(bits):
    for count in (0, 1, 8, 29):
        ids = np.random.default_rng(bits).integers(1 << bits, size=count)
        packed = token_files.pack_token_ids(ids, bits)
        expected_int = sum(int(token) << bits * i for i, token in enumerate(ids))
        assert packed == expected_int.to_bytes(-(-count * bits // 8), "little")
        assert token_files.unpack(packed, bits, count).tolist() == ids.tolist()


@pytest.mark.parametrize("name, end_id, bits", [(PIECES, 2, 15), (WORDS, None, 16)])
def test_token_files_round_trip_in_order(
    spark, rows, tmp_path, monkeypatch, name, end_id, bits
):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    folder = tmp_path / "tokens"
    token_files.write_token_files(
        documents(spark, rows), str(folder), tokenizer_path(name), end_id
    )
    (folder / "shard-00000000-lost.bin").write_bytes(b"what a lost executor left")

    ordered = sorted(
        rows, key=lambda r: (r[0] is not None, r[0], (r[1] or "").encode())
    )
    id_lists = [
        ids_of(name, text) + [end_id] * (end_id is not None) for _, text in ordered
    ]
    offsets = accumulate(map(len, id_lists), initial=0)
    expected = [
        (n, offset, len(ids), ids)
        for (n, _), offset, ids in zip(ordered, offsets, id_lists)
    ]
    assert sorted_rows(token_files.read_token_files(spark, str(folder))) == sorted_rows(
        expected
    )

    stream = [token for ids in id_lists for token in ids]
    for entry in pq.read_table(folder / "manifest").to_pylist():
        with pa.OSFile(str(folder / entry["file"])) as file:
            shard, shard_tokens = (
                token_files.ShardReader(file),
                stream[entry["start"] :][: entry["n_tokens"]],
            )
            assert shard.bits == bits
            assert shard.tokens(333, 2101).tolist() == shard_tokens[333:2101]
            assert (
                shard.document(5).tolist()
                == shard_tokens[shard.starts[5] : shard.starts[6]]
            )


def test_shards_and_read_partitions_scale_with_input_partitions(spark, tmp_path):
    docs_df = documents(spark, [(n, "one") for n in range(220)], partitions=11)
    folder = tmp_path / "tokens"
    token_files.write_token_files(
        docs_df, str(folder), tokenizer_path(PIECES), end_id=2
    )
    tokens_df = token_files.read_token_files(spark, str(folder))
    assert (
        len(pq.read_table(folder / "manifest"))
        == tokens_df.rdd.getNumPartitions()
        == 11
    )
    ids = [*ids_of(PIECES, "one"), 2]
    assert sorted_rows(tokens_df) == sorted_rows(
        [(n, n * len(ids), len(ids), ids) for n in range(220)]
    )


def test_write_token_files_rejects_existing_output(spark, tmp_path):
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_path(PIECES)
        )


def test_empty_tables(spark, tmp_path):
    empty_df = documents(spark, [])
    folder = str(tmp_path / "tokens")
    assert token_counts.count_tokens(empty_df, tokenizer_path(PIECES)).collect() == []
    assert bpe.round_trip(empty_df, tokenizer_path(WORDS)).collect() == []
    token_files.write_token_files(empty_df, folder, tokenizer_path(PIECES))
    assert token_files.read_token_files(spark, folder).collect() == []


def test_token_queries_on_sample_corpus(spark, corpus_folder, sample_rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    count_rows = []
    digest_rows = []
    packed_rows = []
    offset = 0
    for doc_id, text in sorted(sample_rows):
        num_pieces = len(ids_of(PIECES, text))
        ids = ids_of(WORDS, text)
        decoded = library(WORDS).decode(ids, skip_special_tokens=False)
        count_rows.append((doc_id, len(text.encode()), num_pieces, num_pieces > 4096))
        digest_rows.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        )
        packed_rows.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        offset += len(ids) + 1
    assert sorted_rows(queries.token_counts(spark, corpus_folder)) == sorted_rows(
        count_rows
    )
    assert sorted_rows(queries.bpe_round_trip(spark, corpus_folder)) == sorted_rows(
        digest_rows
    )
    assert sorted_rows(queries.packed_tokens(spark, corpus_folder)) == sorted_rows(
        packed_rows
    )
