"""White space and case handling for landed text.

Landed text is padded with spaces and tabs; Spark's ``trim`` only removes
spaces, so these use regular expressions over both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as it occurs in landed files: spaces and tabs.
WS_CHARS = " \t"
WS_CLASS = "[ \\t]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (a native trim, no regex)."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def collapse_ws(c: Column | str) -> Column:
    """Strip the edges and turn every inner run of spaces and tabs into one
    space; the regular expression only runs on values that need it."""
    t = strip_ws(c)
    needs = t.contains("  ") | t.contains("\t")
    return F.when(needs, F.regexp_replace(t, f"{WS_CLASS}+", " ")).otherwise(t)


def blank_to_null(c: Column | str) -> Column:
    """Null for an empty string; other values (and null) unchanged."""
    c = _col(c)
    return F.when(c != "", c)


def is_blank(c: Column | str) -> Column:
    """True for a non-null value that is empty or only spaces and tabs."""
    return F.coalesce(strip_ws(c) == "", F.lit(False))


def is_padded(c: Column | str) -> Column:
    """True for a non-null value with a leading or trailing space or tab."""
    return F.coalesce(strip_ws(c) != _col(c), F.lit(False))


def tidy(c: Column | str, case: str | None = None, collapse: bool = True) -> Column:
    """Standardise free text: strip (and optionally collapse) white space,
    fold case (``lower``, ``upper`` or ``None`` to keep it), blank to null."""
    out = collapse_ws(c) if collapse else strip_ws(c)
    if case == "lower":
        out = F.lower(out)
    elif case == "upper":
        out = F.upper(out)
    elif case is not None:
        raise ValueError(f"unknown case fold {case!r}")
    return blank_to_null(out)
