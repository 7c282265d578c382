"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line ends)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c) -> Column:
    """True for NULL or text that is empty after trimming; never NULL."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def blank_to_null(c) -> Column:
    """Trimmed text, NULL when blank."""
    s = strip(c)
    return F.when(s != F.lit(""), s)


def sentence_case(c) -> Column:
    """First character upper case, the rest lower case.

    ``initcap`` would capitalise every word, so the first character is handled
    on its own.
    """
    s = _col(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def upper_camel(c) -> Column:
    """Header name to UpperCamel: split on spaces and underscores, upper-case the
    first letter of each part and keep the rest as it is."""
    parts = F.split(_col(c), r"[ _]+")
    return F.array_join(
        F.transform(
            F.filter(parts, lambda p: p != F.lit("")),
            lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)),
        ),
        "",
    )


def display_name(c) -> Column:
    """Party display name: trimmed, every '&' replaced by 'And'."""
    return F.replace(strip(c), F.lit("&"), F.lit("And"))
