"""Detect license notices using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains at least a given fraction of the template's distinct
words. The join uses prefix filtering (Xiao, Wang, Lin and Yu, 2008). Words are sorted by corpus
frequency, rarest first, so sets with enough overlap must share a prefix word, and few blocks
become candidates. Everything runs in Spark SQL, and no text is shuffled.
"""

import json
import math
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from shelfscope.llm.license_templates import PHRASES, TEMPLATES
from shelfscope.llm.rows import row_key
from shelfscope.plans.layout import select_without_pushdown
from shelfscope.plans.scratch import spool

Templates = Sequence[tuple[str, str]]

# Every ASCII character except digits and lowercase letters is a separator. The character class
# lists them individually, which the JVM compiles to a table several times faster than ranges.
_SEPARATORS = sorted(
    set(range(128)) - set((string.digits + string.ascii_lowercase).encode())
)
WORD_PATTERN = "[^" + "".join(f"\\x{code:02X}" for code in _SEPARATORS) + "]+"
SENTENCE_END_PATTERN = r"[.!?]\s|\n\s*\n"
THRESHOLD = 0.8
MAX_INDEX_BYTES = 16 << 20


def _lowercase_text(search_terms: Iterable[str]) -> Column:
    """Lowercase the text so that ``search_terms`` match as if only A-Z had been converted.

    ``lower`` is much faster than ``translate``. It also changes non-ASCII letters, but only the
    Kelvin sign becomes ASCII, so it is otherwise safe for ASCII search terms.
    """
    text = coalesce("text", lit(""))
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    if not "".join(search_terms).isascii():
        return translated
    return when(text.contains("\N{KELVIN SIGN}"), translated).otherwise(lower(text))


def _extract_words(lowercase_text: Column | str) -> Column:
    return regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0)


def _tokenize_phrase(wording: str) -> list[str]:
    return re.findall(WORD_PATTERN, wording.encode().lower().decode())


def _checked_literal(values: list, element_type: str) -> Column:
    """Build an array literal, enforcing a size limit because it is sent to every task."""
    serialized = json.dumps(values)
    if len(serialized) > MAX_INDEX_BYTES:
        raise ValueError(
            "the templates are too large for one scan; pass them in several"
        )
    return from_json(lit(serialized), f"array<{element_type}>")


def _build_prefix_index(spark: SparkSession, templates: list[dict]) -> DataFrame:
    """Return a row per word in each template's rarest-first prefix; a match needs at least one."""
    schema = "struct<template: int, label: string, wanted: array<long>, needed: int>"
    prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
    templates_df = spark.range(1, numPartitions=1).select(
        inline(_checked_literal(templates, schema))
    )
    return templates_df.select("*", explode(prefix).alias("rarity"))


def find_matching_blocks(
    documents: DataFrame,
    templates: Templates = TEMPLATES,
    threshold: float = THRESHOLD,
    block_delimiter: str = SENTENCE_END_PATTERN,
) -> DataFrame:
    """Return ``(row, block, template, label, containment)`` for each block-template match.

    ``row`` contains the ``doc_id`` and a hash of the text. Blocks are split on the regex
    ``block_delimiter`` and numbered from 0. By default they are sentences, ignoring line wrapping.
    """
    word_sets = [set(_tokenize_phrase(text)) for _, text in templates]
    if not word_sets or not all(word_sets) or not 0 < threshold <= 1:
        raise ValueError(
            "templates must have words, and the threshold must be in (0, 1]"
        )
    vocabulary = sorted(set().union(*word_sets))
    exploded_blocks = posexplode(
        split(_lowercase_text(vocabulary), block_delimiter)
    ).alias("block", "piece")
    known_words = array_distinct(
        F.filter(_extract_words("piece"), lambda word: word.isin(vocabulary))
    )
    blocks = select_without_pushdown(
        documents.select(row_key().alias("row"), exploded_blocks),
        "row",
        "block",
        known_words.alias("known"),
    )
    blocks = spool(blocks.filter(size("known") > 0))

    word_counts = dict(
        blocks.select(explode("known").alias("word")).groupBy("word").count().collect()
    )
    words_by_frequency = sorted(vocabulary, key=lambda word: -word_counts.get(word, 0))
    word_ranks = {word: rank for rank, word in enumerate(words_by_frequency, start=1)}
    ranked_templates = [
        {
            "template": template_id,
            "label": label,
            "wanted": sorted(map(word_ranks.get, words), reverse=True),
            "needed": max(1, math.ceil(round(threshold * len(words), 9))),
        }
        for template_id, ((label, _), words) in enumerate(zip(templates, word_sets))
    ]

    min_overlap = min(template["needed"] for template in ranked_templates)
    vocabulary_col = _checked_literal(words_by_frequency, "string")
    block_ranks = sort_array(
        transform("known", lambda word: array_position(vocabulary_col, word)), asc=False
    )
    prefixes = (
        blocks.filter(size("known") >= min_overlap)
        .select("row", "block", block_ranks.alias("held"))
        .select(
            "*",
            posexplode(F.slice("held", 1, size("held") - min_overlap + 1)).alias(
                "place", "rarity"
            ),
        )
    )
    length_filter = size("held") >= col("needed")
    positional_filter = size("held") - col("place") >= col("needed")
    overlap = array_intersect("held", "wanted")
    # Keep each pair only at its rarest shared word to deduplicate without a shuffle.
    is_match = (size(overlap) >= col("needed")) & (get(overlap, 0) == col("rarity"))
    containment = (size(overlap) / size("wanted")).alias("containment")
    return (
        prefixes.join(
            broadcast(_build_prefix_index(documents.sparkSession, ranked_templates)),
            "rarity",
        )
        .filter(length_filter & positional_filter & is_match)
        .select("row", "block", "template", "label", containment)
    )


def _phrase_positions(phrase: list[str]) -> Column:
    """Return the word offsets where the phrase starts. A substring prefilter skips most texts."""

    # Compare word by word: a slice inside a lambda would copy the whole array at every position.
    def matches_at(start: Column) -> Column:
        return reduce(
            and_, (get("words", start + i) == word for i, word in enumerate(phrase))
        )

    positions = F.filter(sequence(lit(0), size("words") - len(phrase)), matches_at)
    return when(col("spaced").contains(" ".join(phrase)), positions).otherwise(array())


def _phrase_hits(documents: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """Return ``(row, n_words, hits)`` per row, where each hit is a phrase's label and positions."""
    if not all(map(_tokenize_phrase, phrases)):
        raise ValueError("phrases must have words")
    hits = [
        struct(lit(label), _phrase_positions(_tokenize_phrase(phrase)))
        for phrase, label in phrases.items()
    ]
    return (
        documents.select(
            row_key().alias("row"),
            _extract_words(_lowercase_text(phrases)).alias("words"),
        )
        .withColumn("spaced", array_join("words", " "))
        .select(
            "row",
            size("words").cast("long").alias("n_words"),
            array(*hits)
            .cast("array<struct<label: string, places: array<long>>>")
            .alias("hits"),
        )
    )


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Templates = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``(doc_id, n_words, phrase_places, phrase_labels, labels, score)`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``phrase_places`` lists the zero-based word offsets where any of ``phrases`` starts. ``labels``
    combines the phrase labels with those from :func:`find_matching_blocks`, and ``score`` is the
    highest containment among the matching blocks, or 0. Arrays are sorted and labels are distinct.

    Null or empty text has no words or labels. Rows with null or duplicate ids each get the result
    for their own text. Other columns are ignored. Empty input gives empty output.
    """
    matches = (
        find_matching_blocks(documents, templates, threshold)
        .groupBy("row")
        .agg(collect_set("label").alias("matched"), F.max("containment").alias("score"))
    )
    phrase_labels = F.filter("hits", lambda hit: size(hit["places"]) > 0)["label"]
    return (
        _phrase_hits(documents, phrases)
        .join(matches, "row", "left")
        .select(
            "row.doc_id",
            "n_words",
            sort_array(flatten("hits.places")).alias("phrase_places"),
            sort_array(array_distinct(phrase_labels)).alias("phrase_labels"),
            sort_array(array_union(phrase_labels, coalesce("matched", array()))).alias(
                "labels"
            ),
            coalesce("score", lit(0.0)).alias("score"),
        )
    )
