"""Text and flag rules used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_json(c) -> Column:
    """Render a value as JSON for a spreadsheet cell.

    In order: to JSON, remove the two characters backslash-n, remove every remaining
    backslash, and turn double quotes into single quotes.
    """
    j = F.to_json(_col(c))
    j = F.replace(j, F.lit("\\n"), F.lit(""))
    j = F.replace(j, F.lit("\\"), F.lit(""))
    return F.replace(j, F.lit('"'), F.lit("'"))


def non_empty(c) -> Column:
    """True when an array or map has at least one element; null counts as empty."""
    return F.coalesce(F.size(_col(c)) > 0, F.lit(False))


def has_certificate(*lists) -> Column:
    """Any of the certificate lists is non-empty."""
    out = F.lit(False)
    for c in lists:
        out = out | non_empty(c)
    return out


def has_svg_template(templates) -> Column:
    """Serialised certificate templates mention ``.svg`` in any case; null never does."""
    return F.coalesce(F.contains(F.lower(F.to_json(_col(templates))), F.lit(".svg")), F.lit(False))


def escape_brackets(c) -> Column:
    """Put a backslash before every ``[`` and ``]``."""
    return F.regexp_replace(_col(c), r"([\[\]])", r"\\$1")


def quote(c) -> Column:
    """Wrap non-empty text in single quotes."""
    c = _col(c)
    return F.when(c.isNotNull() & (c != ""), F.concat(F.lit("'"), c, F.lit("'"))).otherwise(c)


def yes_no(c) -> Column:
    """``true`` becomes Yes, other non-null values No."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c.cast("string") == "true", "Yes").otherwise("No")


def md5_of(*cols, sep: str = "") -> Column:
    """Lowercase hex MD5 of the values joined by ``sep``; a derived, re-run-stable id."""
    return F.md5(F.concat_ws(sep, *[_col(c) for c in cols]))


def first_or_self(c) -> Column:
    """Head of a JSON string array; anything else (including ``[]``) is returned as is."""
    c = _col(c)
    return F.coalesce(F.get(F.from_json(c, "array<string>"), 0), c)


BATCH_STATUS_LABELS = {0: "Upcoming", 1: "Ongoing", 2: "Expired"}


def decode_batch_status(status) -> Column:
    """Batch status 0/1/2 as Upcoming/Ongoing/Expired; anything else is 'unknown'."""
    s = _col(status)
    out = F.lit("unknown")
    for code, label in sorted(BATCH_STATUS_LABELS.items(), reverse=True):
        out = F.when(s == code, F.lit(label)).otherwise(out)
    return out


def label(column: str) -> str:
    """``user_name`` as it stands in a report: ``User name``."""
    return column.replace("_", " ").capitalize()
