"""Scraped text and the marker that stands for a field a page does not have."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring,
    substring_index,
    trim,
    when,
)

from shelfpulse.functions.columns import ColumnOrName, as_column

NOT_FOUND = "N/A"


def is_present(text: ColumnOrName) -> Column:
    """Whether a field holds anything: it is neither null, empty nor the marker."""
    return ~coalesce(text, lit("")).isin("", NOT_FOUND)


def or_not_found(*candidates: ColumnOrName) -> Column:
    """The first candidate that is not null, else the marker."""
    return coalesce(*candidates, lit(NOT_FOUND))


def null_if_not_found(text: ColumnOrName) -> Column:
    return when(as_column(text) != NOT_FOUND, as_column(text))


def first_match(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """A group of the first match of `pattern`; null, not empty, if there is none."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def trim_white_space(text: ColumnOrName) -> Column:
    """Trim all Unicode white space, where `trim` knows only the plain space."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def short_name(name: ColumnOrName) -> Column:
    """A product name without the features that sellers list after the first comma."""
    return substring_index(name, ",", 1)


def last_code_point(text: ColumnOrName) -> Column:
    """The code point of the last character; null for empty text."""
    return when(as_column(text) != "", F.ascii(substring(text, -1, 1)))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trimmed, with every run of Unicode white space as one space."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def normalize_unicode(text: ColumnOrName, form: str) -> Column:
    """Text in a normal form such as NFC. This runs in Python, so use it on distinct values."""

    def normalize(texts: pa.Array) -> pa.Array:
        normal = [
            value and unicodedata.normalize(form, value) for value in texts.to_pylist()
        ]
        return pa.array(normal, pa.string())

    # Declared nondeterministic only so that no filter is pushed below it with a copy of the call.
    return arrow_udf(normalize, "string").asNondeterministic()(text)
