"""Python reference implementations of the text and graph logic, for results SQL cannot express."""

import math
import re
from collections import Counter

import numpy as np

from shelfscope.queries.similarity_sql import HASHED_TF
from tests.comparing import run_reference_sql


def decoded(content):
    return content.removeprefix(b"\xef\xbb\xbf").decode("utf-8", "replace")


def lines(content):
    parts = re.split("\r\n|\r|\n", decoded(content))
    return parts if parts[-1] else parts[:-1]


def visible_files(files):
    return {
        path: data
        for path, data in files.items()
        if "/" not in path and path[0] not in "._"
    }


def file_lines(files):
    return sorted(
        (path, line_no, line)
        for path, content in visible_files(files).items()
        for line_no, line in enumerate(lines(content), 1)
        if line and path.endswith(".txt")
    )


def books(files):
    lines_by_path = {}
    for path, _, line in file_lines(files):
        lines_by_path.setdefault(path, []).append(line)
    return sorted((path, "\n".join(text)) for path, text in lines_by_path.items())


def raw_words(text):
    return re.findall("[^ \t\n\r\f]+", text)


def words(text):
    return [
        word
        for raw in raw_words(text)
        if (word := re.sub("[^A-Za-z\v]", "", raw).lower())
    ]


def normalize_rows(matrix):
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def term_cosines(texts, stop_words):
    """Return the pairwise cosine similarity matrix of unhashed TF-IDF vectors."""
    stop_set = {word.lower() for word in stop_words}
    term_freqs = [
        Counter(token.lower() for token in re.findall("[A-Za-z]+", text))
        for text in texts
    ]
    doc_freq = Counter(term for tf in term_freqs for term in tf if term not in stop_set)
    idf = {
        term: math.log((len(texts) + 1) / (count + 1))
        for term, count in doc_freq.items()
    }
    vectors = normalize_rows(
        np.array([[tf[term] * idf[term] for term in idf] for tf in term_freqs])
    )
    return vectors @ vectors.T


def hashed_counts(folder, file_names):
    """Return the hashed token counts of a library's corpus, one row per file name."""
    matrix = np.zeros((len(file_names), 2000))
    row_index = {name: i for i, name in enumerate(file_names)}
    for entry in run_reference_sql(HASHED_TF, folder).to_pylist():
        matrix[row_index[entry["file_name"]], entry["feature"]] = entry["tf"]
    return matrix


def compute_idf(counts):
    return np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1))


def adjacency_matrix(years_by_author, window=10):
    """Build the adjacency matrix from ``{author: years}``, preserving author order."""
    years = years_by_author.values()
    has_edge = [
        [any(0 < y - x <= window for x in xs for y in ys) for ys in years]
        for xs in years
    ]
    return np.array(has_edge) * (1 - np.eye(len(years_by_author)))


def hop_counts(adjacency):
    """Return all-pairs shortest path lengths in hops, with infinity for unreachable pairs."""
    hops = np.where(adjacency > 0, 1, np.inf)
    np.fill_diagonal(hops, 0)
    for via in range(len(hops)):
        hops = np.minimum(hops, hops[:, [via]] + hops[[via]])
    return hops
