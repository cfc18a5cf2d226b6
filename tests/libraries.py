"""Builders for small test libraries that cover edge cases. All names and texts are synthetic."""

import random
import re
import string
from datetime import datetime, timedelta, timezone
from itertools import islice, product

import pyarrow as pa
import pyarrow.parquet as pq

from shelfscope.sources.library import SCHEMAS

STOP_WORDS = ["the", "a", "of", "It", "don't", "that"]
START = datetime(2025, 3, 1, 22, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_STEMS = ["bra", "cle", "dro", "fli", "gu", "ha"]
_PLAIN_WORDS = [stem + suffix for stem in _STEMS for suffix in ("n", "st", "ndel", "x")]
_EDGE_CASE_WORDS = [
    "The",
    "the",
    "it",
    "Don't,",
    "re-enter",
    "café",
    "42",
    "K",
    "İs",
    "a\vb",
    "x\u00a0y",
]
_SEPARATORS = [" "] * 8 + ["\n", "  ", "\t", "\f", "\r\n", ", "]
_AUTHORS = [
    "Ann",
    "ann",
    "Ann ",
    "A  NN",
    "Émile",
    "émile",
    "\U0001d49c",
    "ｚ",
    'Bo "B", Jr.',
]
_YEARS = [1900, 1905, 1915, 1926, 1990, 1990, 1995, 2000, 2001, 2011, 2012, 2050]

_EDGE_CASE_TEXTS = [
    "",
    "   ",
    "12345 !!",
    "That it.",
    "That it.",
    "Title:\nAuthor: Bo\nbody",
    "Author: Cy\nRelease Date: unknown [EBook #12345]\nbody",
    "Release date: May 1, 2001\nAuthor: Di",
    "Author: Ed \r\nRelease Date:\r\nJune 1999\r\nbody",
    "Original Title: Old\nTitle: New\nRelease Date: [EBook #2001]\nbody",
    "Author: A\u2028B\nRelease Date: soon\nRelease Date: 0007\nLanguage: \n",
    "Author: the\n",
    "Language: language\nCharacter set encoding:\vUTF-8\n",
]


def table(name, rows):
    """Build an Arrow table from tuples, using the schema of the named library table."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_library(folder, **tables):
    """Write every library table as Parquet (empty if not given) and return the folder path."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def generate_words(count, prefix):
    """Return ``count`` distinct words that start with ``prefix``."""
    suffixes = islice(product(string.ascii_lowercase, repeat=3), count)
    return [prefix + "".join(suffix) for suffix in suffixes]


def _generate_text(rng, num_words):
    vocabulary = rng.sample(_PLAIN_WORDS, 5) * 3 + _EDGE_CASE_WORDS
    return "".join(
        rng.choice(vocabulary) + rng.choice(_SEPARATORS) for _ in range(num_words)
    )


def _generate_book(rng):
    author = rng.choice(
        _AUTHORS + [f"Writer {letter}" for letter in "BCDEFGHJ\u212aLMNOPQ"]
    )
    language = rng.choice(
        ["English", "English", "english", "English ", 'French, "Old"', "#\\"]
    )
    header = [
        f"Title: {rng.choice(_PLAIN_WORDS[:4])}",
        f"Author: {author}",
        f"Release Date: May 3, {rng.choice(_YEARS)} [EBook #11]",
        f"Language: {language}",
        f"Character set encoding: {rng.choice(['ASCII', 'UTF-8', 'utf-8'])}",
    ]
    sampled_header = [line for line in header if rng.random() < 0.9]
    return "\n".join([*sampled_header, _generate_text(rng, rng.randint(0, 70))])


def _generate_corpus(rng):
    texts = [_generate_book(rng) for _ in range(45)]
    near_duplicates = [f"{texts[0]} {word}" for word in _PLAIN_WORDS[:8]]
    texts += _EDGE_CASE_TEXTS + near_duplicates + [texts[1]] * 30
    names = [f"{i}.txt" for i in range(len(texts) - 3)]
    return list(zip([*names, "B.txt", "\U0001d49c.txt", "ｚ.txt"], texts))


def _generate_lines(rng):
    edge_cases = [
        None,
        "",
        "",
        " ",
        "*** START OF it",
        "*** END OF it",
        " *** END OF",
        "*** start of",
    ]
    line_counts = {"huge.txt": 200, "whole.txt": 64}
    line_counts |= {f"{i}.txt": rng.randint(1, 25) for i in range(12)}
    lines = [
        (
            name,
            line_no,
            (
                rng.choice(edge_cases)
                if rng.random() < 0.3
                else re.sub("\r?\n", " ", _generate_text(rng, 4))
            ),
            START + timedelta(minutes=rng.randint(0, 3000)),
        )
        for name, line_count in line_counts.items()
        for line_no in range(1, line_count + 1)
        if name == "whole.txt"
        or (name == "huge.txt" and line_no < 70)
        or rng.random() < 0.9
    ]
    isolated_lines = [
        ("whole.txt", 300, "bran"),
        ("late.txt", 70, ""),
        ("null.txt", 1, None),
    ]
    lines += [(*line, START) for line in isolated_lines]
    lines += rng.choices(lines, k=40)
    rng.shuffle(lines)
    return lines


def _generate_updates(rng, corpus):
    names = (
        ["catalog.txt"] * 8
        + [None, "new.txt", "other.txt"]
        + [name for name, _ in corpus[:14]]
    )
    repeated_texts = [_generate_book(rng), _generate_book(rng)]
    updates = []
    for update_id in rng.sample(range(1000), 70):
        name = rng.choice(names)
        text = rng.choice(
            [
                None,
                dict(corpus).get(name, ""),
                _generate_book(rng),
                _generate_book(rng),
                *repeated_texts,
            ]
        )
        revised_at, received_at = (
            START + timedelta(hours=rng.randint(0, 9)) for _ in range(2)
        )
        updates.append((update_id, name, text, revised_at, received_at))
    return updates + rng.choices(updates, k=10)


# Synthetic file contents, some of them deliberately corrupted.
FILES = {
    "a.txt": b"one\r\n\r\ntwo\r\n",
    "b.txt": b"x\n \ny",
    "c.txt": b"p\rq\r\r\nr\n\r",
    "bom.txt": b"\xef\xbb\xbfhi\n",
    "two boms.txt": b'\xef\xbb\xbf\xef\xbb\xbfhi "there"',
    "only bom.txt": b"\xef\xbb\xbf\r\n",
    "latin.txt": b"caf\xe9\n\xed\xa0\x80 \xf0\x9f\x98",
    "a+b%20c [1] {2}.txt": b"The cat, the",
    "part 1: é?#.txt": b"z",
    "long.txt": "".join(f"line {n} é\r\n" + "\n" * (n % 3) for n in range(60)).encode(),
    "blank.txt": b"\n\n",
    "empty.txt": b"",
    "notes.md": b"no\fbook",
    "LOUD.TXT": b"no book",
    "plain.gz": b"not packed\n",
    ".hidden.txt": b"hidden",
    "_a=b.txt": b"hidden",
    "old/a.txt": b"nested",
    "year=2020/d.txt": b"nested",
    "folder.txt/e.txt": b"nested",
}


def write_files(folder, files):
    """Write a ``{path: content}`` mapping as files under ``folder`` and return the folder path."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def generate_edge_case_tables(seed=1):
    """Generate rows for each library table with duplicates, ties, gaps, nulls and special characters."""
    rng = random.Random(seed)
    corpus = _generate_corpus(rng)
    subjects = [
        (name, rng.choice(["Drama", "Travel", None])) for name, _ in corpus[::2] * 2
    ]
    phrases = [
        None,
        "",
        "42",
        "bran",
        "BRAN!",
        "the",
        "bran bran",
        '"the brast"',
        "clex of none",
    ]
    phrases += ["a\vb", "Don't", "title", "release date may ebook", "gun 42 gust"]
    return {
        "corpus": corpus,
        "book_files": [(path, START, content) for path, content in FILES.items()],
        "book_lines": _generate_lines(rng),
        "book_updates": _generate_updates(rng, corpus),
        "book_subjects": subjects,
        "saved_searches": list(enumerate(phrases)),
        "target_books": [(f"{name}.txt",) for name in (0, 1, 1, 7, 45, 48, "mislaid")],
        "stop_words": [(word,) for word in STOP_WORDS],
    }
