"""Column expressions shared by the operators; all are built-in Spark functions."""

from ledgerflow.functions.money import (
    VAT_RATE,
    half_up_mean,
    spend_tier,
    with_vat,
)
from ledgerflow.functions.parse import (
    parse_amount,
    parse_iso_date,
    parse_whole_number,
)
from ledgerflow.functions.text import (
    blank_to_null,
    collapse_ws,
    is_blank,
    is_padded,
    strip_ws,
    tidy,
)

__all__ = [
    "VAT_RATE",
    "blank_to_null",
    "collapse_ws",
    "half_up_mean",
    "is_blank",
    "is_padded",
    "parse_amount",
    "parse_iso_date",
    "parse_whole_number",
    "spend_tier",
    "strip_ws",
    "tidy",
    "with_vat",
]
