"""Text cleaning: whitespace, hours of day, contributing factors, street keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage
# return.  A no-break space is not whitespace here and is kept.
ASCII_SPACES = " \t\n\x0b\f\r"
ASCII_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
_DIGITS = "0123456789"


def squeeze_spaces(text: Column) -> Column:
    """Null becomes ``''``; each whitespace run becomes one space; then trim."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), ASCII_SPACE_RUN, " "))


def is_blank(text: Column) -> Column:
    """True when the text is null, empty or only whitespace, i.e. when
    :func:`squeeze_spaces` would give ``''``; needs no regular expression."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(ASCII_SPACES)) == ""


def hour_of_day(time_text: Column) -> Column:
    """Hour from a typed time: the text before the first ``:``, trimmed, 1 or 2
    ASCII digits, 0 to 23.

    Minutes and seconds are ignored and never round the hour; anything else
    (``n/a``, ``9.5``, ``25:00``, ``''``, null) gives null.  Built from string
    functions rather than a regular expression, since it runs on every record.
    """
    head = F.btrim(F.substring_index(time_text, ":", 1), F.lit(ASCII_SPACES))
    digits_only = (F.length(head).between(1, 2)) & (F.translate(head, _DIGITS, "") == "")
    hour = F.when(digits_only, head.cast("int"))
    return F.when(hour <= 23, hour)


def normalize_factor(cleaned: Column) -> Column:
    """Normalised factor of a cleaned factor text.

    Under four characters is ``unspecified`` (covers ``''``, ``80``, ``N/A``);
    the known misspelling ``Illnes`` (exact case) becomes ``illness``; anything
    else is lower-cased.
    """
    return (
        F.when(F.length(cleaned) < 4, F.lit("unspecified"))
        .when(cleaned == "Illnes", F.lit("illness"))
        .otherwise(F.lower(cleaned))
    )


def _both_empty(on: Column, cross: Column) -> Column:
    return (on == "") & (cross == "")


def primary_street(on: Column, cross: Column, off: Column) -> Column:
    """First site key: the off-street address if there is no crossing, else the
    greater of the two names (code-point order, before upper-casing), upper-cased."""
    return F.upper(F.when(_both_empty(on, cross), off).otherwise(F.greatest(on, cross)))


def secondary_street(on: Column, cross: Column) -> Column:
    """Second site key: the lesser name, upper-cased; ``''`` without a crossing.

    Together with :func:`primary_street` this makes (A, B) and (B, A) one key
    when both names are spelled alike.
    """
    return F.when(_both_empty(on, cross), F.lit("")).otherwise(F.upper(F.least(on, cross)))


def site_street1(street1: Column) -> Column:
    """Second site key as used for grouping: a missing value reads as ``''``."""
    return F.coalesce(street1, F.lit(""))
