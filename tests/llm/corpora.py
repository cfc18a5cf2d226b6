"""Builders for small synthetic test corpora."""

import random

import pyarrow as pa

SYLLABLES = (
    "th an er on re ed nd ha at en es of or nt ea ti to it st io le is ou ar".split()
)
STOP_WORDS = "the of and to a in is it that was".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score row id document fingerprint leaks secrets spans variant words label ids n_tokens start"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two  words ",
    "  leading and trailing  \t\r\n",
    "It's ΟΔΟΣ İstanbul K ǅ é ́ ﬁ straße ▁x▁ ▁",
    "tab\tand\x0bother\x0cspaces\x1c\x85    　 end  \n",
    "日本語のテキスト 🙂 🧪\n🧪 \x00 nul\x00\x00",
    "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|> <s> </s><unk> <0x0A> x</w>",
    "12345 3.14 x);\r\ny \r\r !!! ...?? '' 're 'LL",
    "a" * 3001,
    " " * 77 + "ab" * 500,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random synthetic words, with a few sentences per line."""
    parts = []
    for _ in range(num_words):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(STOP_WORDS) if rng.random() < 0.35 else synthetic_word
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0])
    return "".join(parts).strip()


def generate_edge_case_rows(
    long_words: int = 40_000,
) -> list[tuple[int | None, str | None]]:
    """Generate rows with edge-case and very long texts, duplicates (text, row, ID) and null IDs."""
    rng = random.Random(5)
    shared_text = generate_text(rng, 60)
    other_text = generate_text(rng, 60)
    return [
        *enumerate(EDGE_CASE_TEXTS, start=-3),
        (100, generate_text(rng, long_words)),
        (101, shared_text),
        (102, shared_text),
        (102, shared_text),
        (103, other_text),
        (103, generate_text(rng, 30) + " " + shared_text),
        (None, other_text),
        (None, generate_text(rng, 20)),
        (None, None),
        (2**62, other_text.upper()),
    ]


def documents(spark, rows, sources=None, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding metadata and conflicting columns."""
    texts = [text for _, text in rows]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources or [None] * len(rows), pa.string()),
        "n_chars": pa.array([text and len(text) or 0 for text in texts], pa.int64()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def sorted_rows(rows) -> list[tuple]:
    """Convert an iterable of rows or a DataFrame to tuples, sorted by ``repr`` to be null-safe."""
    collected = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, collected), key=repr)
