"""Cleaning expressions for hand-keyed text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizlytics.functions.numeric import as_column

# Spellings that the source systems use for "no value".
MISSING_TOKENS = ("", "null")


def is_missing(value) -> Column:
    """True when the text is NULL, blank, or the word 'null' in any case."""
    col = as_column(value)
    return col.isNull() | F.lower(F.trim(col, F.lit(" \t\n\r\f\v"))).isin(*MISSING_TOKENS)


def clean_missing(value) -> Column:
    """NULL for every missing spelling, the text unchanged otherwise."""
    col = as_column(value)
    return F.when(is_missing(col), F.lit(None).cast("string")).otherwise(col)


def leading_decimal_text(value) -> Column:
    """The leading decimal number of a measure such as '13.4 km', as text.

    Leading white space is skipped and the unit text ignored; no number
    (including every missing spelling) gives NULL.  One anchored regex per
    value, so the parse stays cheap inside generated code.
    """
    found = F.regexp_extract(as_column(value), r"^\s*([0-9]+(\.[0-9]+)?)", 1)
    return F.nullif(found, F.lit(""))


def leading_integer_text(value) -> Column:
    """The leading whole number of a measure such as '32 minutes', as text."""
    found = F.regexp_extract(as_column(value), r"^\s*([0-9]+)", 1)
    return F.nullif(found, F.lit(""))


def id_list_pieces(value) -> Column:
    """Split a comma-separated id list into trimmed, non-blank text pieces.

    Missing lists give NULL.  Order and repeats are kept.  Built from
    ``split`` on a comma with its surrounding white space and
    ``array_remove`` of blanks, so it stays inside generated code.
    """
    col = as_column(value)
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    pieces = F.array_remove(F.split(trimmed, r"\s*,\s*"), "")
    return F.when(is_missing(col), F.lit(None)).otherwise(pieces)


def parse_id_list(value) -> Column:
    """Integer array from a comma-separated id list; NULL when missing.

    A piece that is not an integer becomes a NULL element, which the caller
    uses to quarantine the row (see ``id_list_is_valid``).
    """
    return id_list_pieces(value).try_cast("array<int>")


def id_list_is_valid(value) -> Column:
    """True when every piece of the list parses as an integer (or it is missing)."""
    parsed = parse_id_list(value)
    return F.coalesce(F.size(F.array_compact(parsed)) == F.size(parsed), F.lit(True))


def safe_id_list(value) -> Column:
    """Parsed ids with unparseable pieces dropped; an empty array when missing."""
    return F.coalesce(F.array_compact(parse_id_list(value)), F.array().cast("array<int>"))
