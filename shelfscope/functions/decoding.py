"""Column expressions for decoding file bytes into lines and book text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    char_length,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    split,
    substr,
    substring,
    when,
)

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def has_bom(content: Column) -> Column:
    """Check whether the bytes start with the UTF-8 byte order mark (BOM)."""
    return substring(content, 1, len(_BYTE_ORDER_MARK)) == lit(_BYTE_ORDER_MARK)


def decode(content: Column) -> Column:
    """Decode UTF-8, stripping one leading BOM and replacing invalid sequences with U+FFFD."""
    start = when(has_bom(content), len(_BYTE_ORDER_MARK) + 1).otherwise(1)
    return make_valid_utf8(substr(content, start).cast("string"))


def actual_encoding(content: Column) -> Column:
    """Detect the encoding from the bytes alone: ``ascii``, ``utf8`` or ``other``."""
    text = content.cast("string")
    return (
        when(~is_valid_utf8(text), "other")
        .when(char_length(text) == octet_length(content), "ascii")
        .otherwise("utf8")
    )


def split_lines(text: Column) -> Column:
    """Split on LF, CRLF and CR, keeping empty lines."""
    return split(regexp_replace(text, "\r\n?", "\n"), "\n")


def decode_book_text(content: Column) -> Column:
    """Decode a file and join its non-empty lines with LF; return an empty string if it has none."""
    return array_join(array_remove(split_lines(decode(content)), ""), "\n")
