"""Cleaning landed transactions: deduplicate, parse, standardise, handle nulls.

Each step is a separate transform so a team can pick its own policy;
``clean_transactions`` chains them into the silver-layer policy.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parse import parse_amount, parse_iso_date, parse_whole_number
from ledgerflow.functions.text import tidy
from ledgerflow.operators.ordering import first_per_key
from ledgerflow.operators.positions import POSITION, not_at, position

# Columns of a landed transaction file, in file order, plus the landing columns.
LANDED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "transaction_time",
    "transaction_type",
    "merchant",
    "reference",
    "channel",
    "currency",
    "source_file",
    "landed_at",
]

# Case folding of categorical text: lower for codes, upper for currency and references.
TEXT_CASE = {
    "transaction_type": "lower",
    "channel": "lower",
    "currency": "upper",
    "reference": "upper",
    "merchant": None,
}

SILVER_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "transaction_type",
    "channel",
    "currency",
    "merchant",
    "landed_at",
    "amount_missing",
    "transaction_date_missing",
]

UNKNOWN_TYPE = "unknown"


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (nulls compare equal).

    A hash aggregate with map-side combining, so a group of many copies is
    collapsed before the shuffle.
    """
    return df.dropDuplicates()


def latest_landed_per_id(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One landed row per key text: the latest ``landed_at``; remaining ties go
    to the row whose other columns, compared as text in table order, are
    smallest (nulls last). Rows with a null key are dropped."""
    others = [c for c in df.columns if c not in (key, "landed_at")]
    order = [F.col("landed_at").desc_nulls_last()] + [
        F.col(c).cast("string").asc_nulls_last() for c in others
    ]
    return first_per_key(df.filter(F.col(key).isNotNull()), [key], order)


def parse_transactions(df: DataFrame) -> DataFrame:
    """Convert ids to bigint, the date (YYYY-MM-DD) to date and the amount to
    decimal(18,2); malformed text becomes null. Other columns are unchanged."""
    return df.withColumns(
        {
            "transaction_id": parse_whole_number("transaction_id"),
            "customer_id": parse_whole_number("customer_id"),
            "transaction_date": parse_iso_date("transaction_date"),
            "amount": parse_amount("amount"),
        }
    )


def standardise_text(
    df: DataFrame,
    cases: Mapping[str, str | None] = TEXT_CASE,
    collapse: bool = True,
) -> DataFrame:
    """Trim (and collapse) white space, fold case per column, blank to null."""
    return df.withColumns({c: tidy(c, case, collapse) for c, case in cases.items()})


def drop_missing_keys(df: DataFrame, required: Sequence[str] = ("transaction_id", "customer_id")) -> DataFrame:
    """Drop rows missing any required column."""
    return df.dropna(subset=list(required))


def most_frequent(df: DataFrame, column: str) -> Column:
    """The most frequent non-null value of ``column`` (ties: smallest value),
    as a scalar-subquery column; null when the column has no value."""
    top = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), F.asc(column))
        .limit(1)
        .select(column)
    )
    return top.scalar()


def impute_missing(
    df: DataFrame,
    constants: Mapping[str, object] | None = None,
    modes: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls with a constant per column, or with the column's most
    frequent value over the whole input. Only nulls change."""
    fills: dict[str, Column] = {}
    for c, value in (constants or {}).items():
        fills[c] = F.coalesce(F.col(c), F.lit(value))
    for c in modes:
        fills[c] = F.coalesce(F.col(c), most_frequent(df, c))
    return df.withColumns(fills)


def flag_missing(df: DataFrame, cols: Sequence[str] = ("amount", "transaction_date")) -> DataFrame:
    """Add a never-null boolean ``<col>_missing`` per column."""
    return df.withColumns({f"{c}_missing": F.col(c).isNull() for c in cols})


def flag_negative(df: DataFrame, column: str = "amount", action: str = "flag") -> DataFrame:
    """Rule: amounts are not negative. ``flag`` adds ``<column>_invalid``
    (false for null and zero); ``drop`` removes the offending rows."""
    invalid = F.coalesce(F.col(column) < 0, F.lit(False))
    if action == "flag":
        return df.withColumn(f"{column}_invalid", invalid)
    if action == "drop":
        return df.filter(~invalid)
    raise ValueError(f"unknown action {action!r}")


@dataclass(frozen=True)
class CleaningPolicy:
    """What a team decides about cleaning; the defaults are the silver policy.

    ``readings`` names, for a landed column, the function that reads its value
    from the text. Rows are dropped if a ``required`` column is null, or if one
    of the SQL conditions in ``drop`` is true for their cleaned values; its key
    is the reason the row is set aside with. ``fills`` replace nulls, after one
    row per transaction was chosen.
    """

    readings: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    required: Sequence[str] = ("transaction_id", "customer_id")
    drop: Mapping[str, str] = field(default_factory=lambda: {"negative_amount": "amount < 0"})
    fills: Mapping[str, object] = field(default_factory=lambda: {"transaction_type": UNKNOWN_TYPE})


SILVER_POLICY = CleaningPolicy()


def silver_values(policy: CleaningPolicy = SILVER_POLICY) -> dict[str, Column]:
    """Silver's per-row values computed from landed columns: ids, date and
    amount parsed; every text field trimmed; type and channel lower-cased,
    currency upper-cased; blank becomes null."""
    readings = {
        "transaction_id": parse_whole_number,
        "customer_id": parse_whole_number,
        "transaction_date": parse_iso_date,
        "amount": parse_amount,
        "transaction_type": lambda c: tidy(c, "lower", collapse=False),
        "channel": lambda c: tidy(c, "lower", collapse=False),
        "currency": lambda c: tidy(c, "upper", collapse=False),
        "merchant": lambda c: tidy(c, None, collapse=False),
        "landed_at": F.col,
    }
    return {c: read(c) for c, read in (readings | dict(policy.readings)).items()}


def silver_order() -> list[Column]:
    """Survivor order among valid rows of one transaction id: latest landing,
    then latest date, larger amount, then the smallest customer id, type,
    channel, currency and merchant; nulls last throughout."""
    return [
        *[F.col(c).desc_nulls_last() for c in ("landed_at", "transaction_date", "amount")],
        *[F.col(c).asc_nulls_last() for c in ("customer_id", "transaction_type", "channel", "currency", "merchant")],
    ]


def reject_reason(policy: CleaningPolicy = SILVER_POLICY) -> Column:
    """Why a parsed row cannot enter silver, the first reason that applies, or
    null for a valid row. A condition that is null doesn't apply."""
    reasons = [F.when(F.col(c).isNull(), f"missing_{c}") for c in policy.required]
    return F.coalesce(*reasons, *[F.when(F.expr(cond), reason) for reason, cond in policy.drop.items()], F.lit(None).cast("string"))


def is_valid_row(policy: CleaningPolicy = SILVER_POLICY) -> Column:
    """By default: a parsed row with both ids and a non-negative (or missing) amount."""
    valid = F.lit(True)
    for c in policy.required:
        valid &= F.col(c).isNotNull()
    for cond in policy.drop.values():
        valid &= ~F.coalesce(F.expr(cond), F.lit(False))
    return valid


def silver_candidates(bronze: DataFrame, policy: CleaningPolicy = SILVER_POLICY) -> DataFrame:
    """Parsed, standardised, valid rows, before one survives per id."""
    return bronze.select(*[v.alias(k) for k, v in silver_values(policy).items()]).filter(is_valid_row(policy))


def finish_silver(df: DataFrame, policy: CleaningPolicy = SILVER_POLICY) -> DataFrame:
    """Flag missing amount and date, then fill nulls (by default a missing type
    with 'unknown')."""
    return df.transform(flag_missing).transform(impute_missing, policy.fills).select(*SILVER_COLUMNS)


def clean_transactions(bronze: DataFrame, policy: CleaningPolicy = SILVER_POLICY) -> DataFrame:
    """The silver policy: one typed, standardised row per transaction id.

    Order of steps: standardise and parse, drop rows without ids or with a
    negative amount, keep the survivor per id (``silver_order``), flag missing
    amount and date, and only then fill a missing type, so flags and ranking
    see the real nulls. ``policy`` replaces what is read, dropped and filled.
    """
    survivors = first_per_key(silver_candidates(bronze, policy), ["transaction_id"], silver_order())
    return finish_silver(survivors, policy)


def quarantine_rows(bronze: DataFrame, policy: CleaningPolicy = SILVER_POLICY) -> DataFrame:
    """Every landed row that does not become the silver row of its
    transaction, unchanged, with ``reject_reason``.

    ``bronze`` must be a file-backed table: a row's identity is its file and
    row index, which breaks ties between exact copies. The survivors are found
    with the skew-safe ``first_per_key``, and the rows themselves are never
    shuffled.
    """
    rows = bronze.select(F.struct(*LANDED_COLUMNS).alias("__landed"), *position(), *[v.alias(k) for k, v in silver_values(policy).items()])
    order = silver_order() + [F.col(c).asc() for c in POSITION]
    survivors = first_per_key(rows.filter(is_valid_row(policy)), ["transaction_id"], order).select(*POSITION)
    rejected = rows.withColumn("reject_reason", F.coalesce(reject_reason(policy), F.lit("superseded")))
    return not_at(rejected, survivors).select("__landed.*", "reject_reason")


def standardise_customers(df: DataFrame) -> DataFrame:
    """Status trimmed and lower-cased; name trimmed with inner runs collapsed,
    case kept; blank becomes null. Other columns unchanged."""
    return df.withColumns(
        {
            "status": tidy("status", "lower", collapse=False),
            "name": tidy("name", None, collapse=True),
        }
    )
