"""Detect credentials in text and classify them by how many repositories and owners use them.

Regex patterns find candidates, and only their hashes are counted. A value shared by many unrelated
owners is an ``example`` copied from documentation. Any other value is treated as a real credential:
``live`` if it has high entropy, and ``weak`` otherwise.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfscope.llm.batches import make_batched_udf, sanitize_text
from shelfscope.llm.rows import row_key, replace_spans, wrap_documents
from shelfscope.plans.joins import LookupTable
from shelfscope.plans.scratch import spool

# Maps each kind to its pattern, whose capture group is the secret, and the secret's minimum length.
# These kinds are reported regardless of verdict, with the span of the whole match.
BASE_KINDS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# These kinds are reported unless classified as examples, with the span of the secret only.
FURTHER_KINDS = {
    "vendor": (
        r"\b((?:gh[opsu]_|github_pat_|glpat-|xox[abp]-|sk_live_|AIza)[\w-]{20,})",
        24,
    ),
    "web_token": (r"\b(eyJ[\w.-]+)", 40),
    "url_password": (r"://[\w.%+-]+:([\w.%+!$&*=~-]+)@", 6),
    "private_key": (r"PRIVATE KEY-----\r?\n([A-Za-z0-9+/=\r\n]*[A-Za-z0-9+/=])", 40),
}
KINDS = BASE_KINDS | FURTHER_KINDS
RANDOM_BITS_PER_CHARACTER = 3.0
REDACTION_MARKER = "<SECRET>"

_CANDIDATES_SCHEMA = (
    "array<struct<kind: string, start: long, value_start: long, end: long, "
    "hash: binary, random: boolean>>"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership column names and the thresholds for classifying a value as an example.

    Without a repository column, each document counts as its own repository. Null owners count as
    one owner, and an owner's null repositories as one repository, so missing data cannot turn a
    value into an example.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 10
    example_owners: int = 5


def _has_high_entropy(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= RANDOM_BITS_PER_CHARACTER


def _is_long_enough(value: str, least: int) -> bool:
    """Check the minimum length. To reject blank lines, line breaks count only at high entropy."""
    return len("".join(value.split())) >= least or (
        len(value) >= least and _has_high_entropy(value)
    )


def _find_candidates(text: str) -> list[dict]:
    return [
        {
            "kind": kind,
            "start": match.start(0 if kind in BASE_KINDS else 1),
            "value_start": match.start(1),
            "end": match.end(1),
            "hash": hashlib.sha256(match[1].encode()).digest()[:16],
            "random": _has_high_entropy(match[1]),
        }
        for kind, (pattern, min_length) in KINDS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if _is_long_enough(match[1], min_length)
    ]


def _matches_any_pattern(texts: pa.Array) -> pa.Array:
    """Flag texts that match any pattern. One linear-time regex rules out nearly all texts."""
    combined_pattern = "|".join(pattern for pattern, _ in KINDS.values())
    return pc.match_substring_regex(texts.cast(pa.large_binary()), combined_pattern)


def _candidate_lists(texts: pa.Array) -> pa.Array:
    match_flags = enumerate(_matches_any_pattern(texts).to_pylist())
    return pa.array(
        [
            _find_candidates(texts[i].as_py()) if has_match else []
            for i, has_match in match_flags
        ]
    )


def _candidates(documents: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    candidates_udf = make_batched_udf(
        documents.sparkSession, _candidate_lists, _CANDIDATES_SCHEMA
    )
    return spool(
        documents.select(
            row_key().alias("row"),
            col(ownership.repository).cast("string").alias("repository"),
            col(ownership.owner).cast("string").alias("owner"),
            candidates_udf(sanitize_text()).alias("candidates"),
        )
    )


def _secrets_by_row(candidates_df: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return ``(row, secrets)`` for rows with secrets. A value found in every document causes no
    skew: the distinct counts use partial aggregation, and the join is broadcast or salted.
    """
    matches_df = candidates_df.select(
        "row", "repository", "owner", inline("candidates")
    )
    usage_df = matches_df.groupBy("hash").agg(
        count_distinct(struct("owner", "repository")).alias("repositories"),
        count_distinct(struct("owner")).alias("owners"),
        F.count("*").alias("uses"),
    )
    is_example = (col("repositories") >= ownership.example_repositories) & (
        col("owners") >= ownership.example_owners
    )
    verdict = when(is_example, "example").when(col("random"), "live").otherwise("weak")
    secret = struct(
        "kind", "start", "end", verdict.alias("verdict"), "repositories", "owners"
    )
    kind_order = array_position(lit(list(KINDS)), col("kind"))
    sorted_secrets = sort_array(
        collect_set(struct("start", kind_order, secret.alias("secret")))
    )
    return (
        LookupTable(usage_df, "hash", load="uses")
        .join(matches_df)
        .filter(col("kind").isin(*BASE_KINDS) | ~is_example)
        .groupBy("row")
        .agg(sorted_secrets["secret"].alias("secrets"))
    )


def scan_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return ``(doc_id, secrets)`` per row. Secret values are never shuffled, stored or returned.

    Each secret has ``kind, start, end, verdict, repositories, owners``. Offsets are in code points,
    end exclusive. Secrets are sorted by start and then by kind in :data:`KINDS` order. Matches of
    one kind are leftmost and non-overlapping. An assignment's span covers its name and its value.

    A null or empty text has no secrets. Rows with null or duplicate ids each get the result for
    their own text, and duplicate rows do not increase a value's repository or owner count. Other
    columns are ignored, and empty input produces empty output.
    """
    candidates_df = _candidates(documents, ownership)
    return (
        candidates_df.select("row")
        .join(_secrets_by_row(candidates_df, ownership), "row", "left")
        .select("row.doc_id", coalesce("secrets", array()).alias("secrets"))
    )


def _redact_texts(texts: pa.Array, secrets: pa.Array) -> pa.Array:
    spans = (
        [(s["start"], s["end"]) for s in text_secrets or ()]
        for text_secrets in secrets.to_pylist()
    )
    redacted = [
        replace_spans(text, text_spans, REDACTION_MARKER)
        for text, text_spans in zip(texts.to_pylist(), spans)
    ]
    return pa.array(redacted, pa.string())


def redact_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Replace the non-example secrets found by :func:`scan_secrets` with :data:`REDACTION_MARKER`.

    Overlapping secrets become one marker, and ``n_chars`` is recomputed if the column exists. All
    other rows and columns are returned unchanged. Only texts with a candidate are shuffled. In an
    assignment, only the value is redacted.
    """
    has_match = make_batched_udf(
        documents.sparkSession, _matches_any_pattern, "boolean"
    )(sanitize_text())
    matched_df = spool(documents.filter(has_match))
    value_spans = transform(
        "candidates",
        lambda candidate: candidate.withField("start", candidate["value_start"]),
    )
    candidates_df = _candidates(matched_df, ownership).withColumn(
        "candidates", value_spans
    )
    secrets_df = _secrets_by_row(candidates_df, ownership)
    to_redact = F.filter("secrets", lambda secret: secret["verdict"] != "example")
    redacted_text = arrow_udf(_redact_texts, "string")(
        sanitize_text("document.text"), to_redact
    )
    redacted_doc = col("document").withField("text", redacted_text)
    if "n_chars" in documents.columns:
        length = F.length(redacted_text).cast(documents.schema["n_chars"].dataType)
        redacted_doc = redacted_doc.withField("n_chars", length)
    redacted_df = (
        wrap_documents(matched_df, row=row_key())
        .join(secrets_df, "row", "left")
        .select(
            when(size(to_redact) > 0, redacted_doc)
            .otherwise(col("document"))
            .alias("document")
        )
    )
    return documents.filter(~has_match).union(redacted_df.select("document.*"))
