"""Column expressions for extracting book header fields.

Labels are case-sensitive and may appear anywhere in the text; the first match is used, untrimmed.
Whitespace after a label may span line breaks, so a label with no value captures the next line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract

# Header labels by field, and regex patterns that capture the field value in group 1.
LABELS = {
    "title": "Title",
    "author": "Author",
    "language": "Language",
    "encoding": "Character set encoding",
}
_FIELD_PATTERN = r"{label}:\s*([^\r\n]+)\r?\n"
_RELEASE_DATE_PATTERN = r"Release Date:\s*([^\r\n]+?)(?:\r?\n|\[)"
_YEAR_PATTERN = "([0-9]{4})"
_YEAR_ON_LABEL_LINE_PATTERN = r"Release Date:[^\r\n]*?([0-9]{4})"

# Years have four digits, so this bounds the row count of any table with one row per year.
CALENDAR_YEARS = 10_000


def extract_header_field(name: str, text: Column | str = "text") -> Column:
    """Extract the title, author, language or encoding as ``name``; null if the label is missing."""
    value = regexp_extract(text, _FIELD_PATTERN.format(label=LABELS[name]), 1)
    return nullif(value, lit("")).alias(name)


def release_date(text: Column | str = "text") -> Column:
    """Extract the raw release date, up to a bracket or line break; empty string if missing."""
    return regexp_extract(text, _RELEASE_DATE_PATTERN, 1).alias("release_date")


def year(text: Column | str = "text") -> Column:
    """Extract the year for the catalogue: the release date's first four-digit match, or null."""
    return (
        regexp_extract(release_date(text), _YEAR_PATTERN, 1)
        .try_cast("int")
        .alias("year")
    )


def loose_year(text: Column | str = "text") -> Column:
    """Extract the first four-digit match on the release date line as a year, or null.

    Used by the author network. Unlike :func:`year`, it matches inside brackets, so
    ``unknown [EBook #12345]`` gives 1234, and it misses a date on the line below the label.
    """
    return (
        regexp_extract(text, _YEAR_ON_LABEL_LINE_PATTERN, 1)
        .try_cast("int")
        .alias("loose_year")
    )
