"""The four tokenizers used by the analyses.

Their output for ``"Don't, café 42"``, and where each is used:

==========  ===========================  ====================================
raw words   ``["Don't,", "café", "42"]``  counts of words exactly as written
words       ``["dont", "caf"]``           counts, indexes, n-grams and search
terms       ``["don", "t", "caf"]``       unhashed TF-IDF and the models
tokens      ``["don", "t", "", "caf"]``   hashed TF-IDF
==========  ===========================  ====================================

Only ASCII letters count as letters. Other characters are removed before lowercasing, because some,
such as the Kelvin sign, become ASCII letters when lowercased.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    translate,
    trim,
    when,
)

# Character classes list every character explicitly. The JVM compiles such a class to one lookup
# table, which runs about ten times faster than a union of ranges and shorthands.
LETTERS = string.ascii_letters
WORD_SEPARATORS = " \t\n\r\f"
WHITE_SPACE = WORD_SEPARATORS + "\v"

_NON_LETTER_OR_SPACE_PATTERN = f"[^{LETTERS}{WHITE_SPACE}]+"
_RAW_WORD_PATTERN = f"[^{WORD_SEPARATORS}]+"


def raw_words(text: Column | str) -> Column:
    """Extract unnormalized words delimited by spaces, tabs, line breaks and form feeds."""
    return regexp_extract_all(text, lit(_RAW_WORD_PATTERN), 0)


def normalize(text: Column | str) -> Column:
    """Remove everything except letters and whitespace, then lowercase."""
    return lower(regexp_replace(text, _NON_LETTER_OR_SPACE_PATTERN, ""))


def words(text: Column | str) -> Column:
    """Extract lowercase words with punctuation removed: ``"re-enter"`` becomes ``"reenter"``."""
    return raw_words(normalize(text))


def terms(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Extract lowercased letter sequences in text order, excluding stop words."""
    raw_terms = split(lower(regexp_replace(text, f"[^{LETTERS} ]+", " ")), " ")
    return remove_stop_words(raw_terms, ["", *stop_words])


def clean_text(text: Column | str) -> Column:
    """Replace each run of non-letter, non-whitespace characters with a space, then lowercase."""
    return lower(regexp_replace(text, _NON_LETTER_OR_SPACE_PATTERN, " "))


def tokens(text: Column | str) -> Column:
    """Clean the text and split it on each whitespace character.

    Matches MLlib's ``Tokenizer``: empty tokens are kept except at the end, and an empty string
    yields one empty token. Null text yields an empty array.
    """
    cleaned = regexp_replace(clean_text(text), "[\t\n\r\f\v]", " ")
    fallback = when(octet_length(text) == 0, array(lit(""))).otherwise(array())
    return coalesce(split(nullif(rtrim(cleaned), lit("")), " "), fallback)


def remove_stop_words(token_array: Column | str, stop_words: Iterable[str]) -> Column:
    """Remove stop words from an array of lowercase tokens; ``stop_words`` may use any case."""
    lowercase_stop_words = sorted({word.lower() for word in stop_words})
    return F.filter(token_array, lambda token: ~token.isin(lowercase_stop_words))


def name_key(name: Column | str) -> Column:
    """Normalize a name: lowercase ASCII letters, collapse and trim whitespace, and keep accents."""
    lowercased = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return trim(regexp_replace(lowercased, f"[{WHITE_SPACE}]+", " "))
