"""Strict, never-failing conversion of landed text to typed values.

Each parser trims spaces and tabs, accepts exactly one textual form and yields
null for anything else, so a malformed value can never fail a job even with
ANSI mode on. A regular-expression guard comes before ``try_cast`` because a
bare cast is more lenient than the accepted forms (it reads ``2025-1-5`` as a
date, for instance).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_ws

# Accepted textual forms. \z is the very end; $ would let a line break follow.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
GROUPED = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?\z"

AMOUNT_TYPE = "decimal(18,2)"


def parse_whole_number(c: Column | str) -> Column:
    """Digits with an optional sign, as bigint; '0012' reads as 12."""
    t = strip_ws(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def parse_iso_date(c: Column | str) -> Column:
    """A ``YYYY-MM-DD`` calendar date; impossible dates read as null."""
    t = strip_ws(c)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def parse_amount(c: Column | str, type_: str = AMOUNT_TYPE) -> Column:
    """Plain digits with an optional sign and point, as a decimal.

    Currency symbols, thousands separators, 'NaN' and 'n/a' read as null.
    """
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(type_))


def parse_day_first_or_iso_date(c: Column | str) -> Column:
    """Like ``parse_iso_date``, and ``DD/MM/YYYY`` too."""
    return parse_iso_date(F.regexp_replace(strip_ws(c), DAY_FIRST, "$3-$2-$1"))


def parse_written_amount(c: Column | str, type_: str = AMOUNT_TYPE) -> Column:
    """Like ``parse_amount``, but one leading pound sign and commas between
    groups of three digits are ignored: '£1,234.56'."""
    t = F.regexp_replace(strip_ws(c), "^£", "")
    return parse_amount(F.when(t.rlike(GROUPED), F.replace(t, F.lit(","), F.lit(""))).otherwise(t), type_)
