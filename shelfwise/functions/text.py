"""Column expressions for ids, ISBNs, formats and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.schema import DIGITAL_KEYWORDS

# Nine ASCII digits then a digit or X (loader shape, case-insensitive check character).
ISBN10_LOADER_PATTERN = r"^[0-9]{9}[0-9Xx]\z"
# Nine ASCII digits then a digit or upper-case X (the stored-table rule).
ISBN10_STORED_PATTERN = r"^[0-9]{9}[0-9X]\z"


def last_path_segment(path: Column) -> Column:
    """Text after the last '/' (the whole text when there is none)."""
    return F.substring_index(path, "/", -1)


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def is_loader_isbn10(candidate: Column) -> Column:
    return F.coalesce(candidate.rlike(ISBN10_LOADER_PATTERN), F.lit(False))


def is_stored_isbn10(isbn: Column) -> Column:
    return F.coalesce(isbn.rlike(ISBN10_STORED_PATTERN), F.lit(False))


def format_class(fmt: Column, keywords=DIGITAL_KEYWORDS) -> Column:
    """digital / physical / NULL for an edition format text.

    Digital when the lower-cased text contains any keyword, physical when it is
    non-empty without one, NULL for NULL or the empty string.
    """
    lowered = F.lower(fmt)
    has_keyword = F.lit(False)
    for word in keywords:
        has_keyword = has_keyword | lowered.contains(word.lower())
    return F.when(fmt.isNull() | (F.length(fmt) == 0), F.lit(None).cast("string")).when(
        has_keyword, "digital"
    ).otherwise("physical")


def key_text(col: Column) -> Column:
    """A key value as text; numbers become decimal text."""
    return col.cast("string")


def folded_text(text: Column) -> Column:
    """Lower case, without outer white space and with inner runs of it as one space (Unicode white space)."""
    return F.btrim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def first_year(text: Column) -> Column:
    """The first run of exactly four ASCII digits as a number, else NULL."""
    digits = F.regexp_extract(text, r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    return F.when(digits != "", digits.cast("int"))
