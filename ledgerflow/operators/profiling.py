"""Profiling reports over landed and cleaned data.

Each report is one aggregate pass (or two small ones) over the data and
returns a small DataFrame, one row per profiled column where that applies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgerflow.functions.parse import parse_amount, parse_iso_date, parse_whole_number
from ledgerflow.functions.text import is_blank, is_padded, strip_ws
from ledgerflow.operators.quality import merge_one_rows

# Intended types of landed transaction columns, with the parser that decides
# whether a value converts.
LANDED_TYPES = {
    "transaction_id": ("bigint", parse_whole_number),
    "customer_id": ("bigint", parse_whole_number),
    "transaction_date": ("date", parse_iso_date),
    "amount": ("decimal(18,2)", parse_amount),
}

# Text that names a non-finite number rather than a malformed one.
NON_FINITE_TEXT = ["nan", "inf", "infinity", "-infinity"]


def _is_text(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.simpleString() == "string"


def _unpivot(one_row: DataFrame, entries: Sequence[Column]) -> DataFrame:
    """Turn one wide row into one row per struct in ``entries``."""
    return one_row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def row_digest(df: DataFrame) -> list[Column]:
    """What to group rows by to find exact copies: 128 bits that equal rows, and
    in practice only those, have in common, so that no text is kept in memory.

    A null leaves a hash as it is, so whether a value is null is hashed too. This
    can't be told of nulls within nested values, which are compared themselves.
    """
    nested = [c for c in df.columns if isinstance(df.schema[c].dataType, (ArrayType, StructType))]
    values = [v for c in df.columns if c not in nested for v in (F.col(c), F.col(c).isNull())]
    return [*(F.xxhash64(F.lit(seed), *values).alias(f"__digest_{seed}") for seed in (1, 2)), *map(F.col, nested)]


def profile_duplicates(df: DataFrame, id_column: str = "transaction_id") -> DataFrame:
    """Exact duplicate rows, and repeated ids read as whole numbers.

    Both parts group first and count groups afterwards, so copies are
    combined map-side and no group is ever gathered whole.
    """
    rows = df.groupBy(*row_digest(df)).agg(F.count(F.lit(1)).alias("c")).agg(
        F.sum("c").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    ids = (
        df.select(parse_whole_number(id_column).alias("id"))
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(
            F.sum("c").alias("id_rows"),
            F.count(F.lit(1)).alias("distinct_ids"),
            F.count_if(F.col("c") > 1).alias("repeated_ids"),
        )
    )
    merged = merge_one_rows([rows, ids])
    return merged.select(
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        F.coalesce("id_rows", F.lit(0)).cast("bigint").alias("id_rows"),
        F.col("distinct_ids").cast("bigint"),
        F.col("repeated_ids").cast("bigint"),
        (F.coalesce("id_rows", F.lit(0)) - F.col("distinct_ids")).cast("bigint").alias("surplus_id_rows"),
    )


def profile_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, nulls, blank text values and the null share."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null{i}"))
        blank = F.count_if(is_blank(c)) if _is_text(df, c) else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"blank{i}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("n").alias("row_count"),
            F.col(f"null{i}").alias("null_count"),
            F.col(f"blank{i}").cast("bigint").alias("blank_count"),
            F.try_divide(F.col(f"null{i}").cast("double"), F.col("n").cast("double")).alias("null_share"),
        )
        for i, c in enumerate(columns)
    ]
    return _unpivot(one, entries)


def profile_types(df: DataFrame, expected: Mapping[str, tuple[str, object]] = LANDED_TYPES) -> DataFrame:
    """Per column: stored type, intended type, non-null values and values
    that do not convert to the intended type."""
    aggs = []
    for i, (c, (_, parser)) in enumerate(expected.items()):
        aggs.append(F.count(c).alias(f"nn{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & parser(c).isNull()).alias(f"bad{i}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("actual_type"),
            F.lit(type_).alias("expected_type"),
            F.col(f"nn{i}").alias("non_null"),
            F.col(f"bad{i}").alias("failed_cast"),
        )
        for i, (c, (type_, _)) in enumerate(expected.items())
    ]
    return _unpivot(one, entries)


def profile_strings(df: DataFrame, columns: Sequence[str] = ("transaction_type", "channel", "currency")) -> DataFrame:
    """Per text column: padded and blank values, distinct values as stored and
    after trimming and lower-casing (blanks excluded).

    Values are first counted per (column, value) - a small table for
    categorical columns, combined map-side - and everything else is derived
    from those counts.
    """
    values = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("e")
    ).select("e.*")
    counted = values.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    folded = F.lower(strip_ws("value"))
    per_column = counted.groupBy("column_name").agg(
        F.sum(F.when(is_padded("value"), F.col("c")).otherwise(0)).cast("bigint").alias("padded"),
        F.sum(F.when(is_blank("value"), F.col("c")).otherwise(0)).cast("bigint").alias("blank"),
        F.count(F.lit(1)).alias("distinct_raw"),
        F.count_distinct(F.when(~is_blank("value"), folded)).alias("distinct_folded"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(per_column, "column_name", "left").select(
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("padded", "blank", "distinct_raw", "distinct_folded")],
    )


def profile_numeric(df: DataFrame, column: str = "amount") -> DataFrame:
    """Range and invalid-value counts for a numeric column landed as text."""
    value = parse_amount(column)
    return df.agg(
        F.count(value).alias("readable"),
        F.min(value).alias("min_amount"),
        F.max(value).alias("max_amount"),
        *[F.count_if(found).alias(problem) for problem, found in _amount_problems(column).items()],
    )


def _amount_problems(column: str) -> dict[str, Column]:
    """What can be wrong with an amount landed as text; null values have none."""
    raw, value = F.col(column), parse_amount(column)
    non_finite = F.lower(strip_ws(raw)).isin(NON_FINITE_TEXT)
    return {
        "negative": value < 0,
        "zero": value == 0,
        "non_finite_text": raw.isNotNull() & non_finite,
        "unreadable": raw.isNotNull() & value.isNull() & ~non_finite,
    }


def describe_column(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max, as doubles.

    The deviation is taken from running means, not from sums of squares, which
    would cancel out for large values that lie close together.
    """
    c = F.col(column)
    return df.agg(
        F.lit(name or column).alias("column_name"),
        F.count(c).alias("count"),
        (F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))).alias("mean"),
        F.stddev_samp(c.cast("double")).alias("stddev"),
        F.min(c).cast("double").alias("min_value"),
        F.max(c).cast("double").alias("max_value"),
    )


def profile_cardinality(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: HyperLogLog++ estimate of distinct non-null values and the
    exact null count. ``rsd`` 0.01 keeps estimates well inside 5% of exact.

    Values are unpivoted to (column, text) first so each column gets one
    sketch in a narrow aggregate; text is a one-to-one rendering of every
    supported type, so distinct counts are unchanged.
    """
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]
    )
    values = df.select(F.explode(entries).alias("e")).select("e.*")
    return values.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).alias("approx_distinct"),
        F.count_if(F.col("value").isNull()).alias("exact_nulls"),
    )


def amount_quantiles(
    df: DataFrame,
    group: str = "transaction_type",
    value: str = "amount",
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: exact count and approximate quantiles (rank error at most
    ``1/accuracy`` of the group size), each a value from the group."""
    names = [f"p{round(q * 100)}" for q in quantiles]
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.filter(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(group, "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def _answers(profile: DataFrame, questions: Mapping[str, str | Column], column_name: str | Column) -> DataFrame:
    """One row per row of ``profile`` and question: the value that answers it."""
    name = F.lit(column_name) if isinstance(column_name, str) else column_name
    entries = [
        F.struct(
            F.lit(question).alias("question"),
            name.alias("column_name"),
            (F.col(value) if isinstance(value, str) else value).cast("bigint").alias("observed"),
        )
        for question, value in questions.items()
    ]
    return _unpivot(profile, entries)


TIDIED = ("transaction_type", "channel", "currency")


def landed_figures(df: DataFrame) -> list[Column]:
    """The part of ``landed_profile`` that counts rows one by one, as aggregates
    named ``question:column``. ``DataFrame.observe`` can gather them while the
    rows are written, which saves reading them again."""
    landed = [c for c in df.columns if not c.startswith("_")]
    found = {("rows", "*"): F.lit(True)}
    found |= {("null", c): F.col(c).isNull() for c in landed}
    found |= {("blank", c): is_blank(c) if _is_text(df, c) else F.lit(False) for c in landed}
    found |= {("failed_cast", c): F.col(c).isNotNull() & parser(c).isNull() for c, (_, parser) in LANDED_TYPES.items()}
    found |= {("padded", c): is_padded(c) for c in TIDIED}
    found |= {(problem, "amount"): of for problem, of in _amount_problems("amount").items()}
    return [F.count_if(which).alias(f"{question}:{column}") for (question, column), which in found.items()]


def landed_profile(bronze: DataFrame, figures: Mapping[str, int] | None = None) -> DataFrame:
    """The profile recorded before cleaning: rows, exact copies, nulls and
    blanks, values that don't convert, untidy text and invalid amounts, one row
    per question and landed column (``*`` for questions about whole rows).

    ``figures`` are the values of ``landed_figures`` if they were gathered
    before; otherwise they take one more scan.
    """
    landed = bronze.select(*[c for c in bronze.columns if not c.startswith("_")])
    if figures is None:
        figures = landed.agg(*landed_figures(landed)).first().asDict()
    counted = [(*name.split(":", 1), n) for name, n in figures.items()]
    copies = landed.groupBy(*row_digest(landed)).agg((F.count(F.lit(1)) - 1).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("duplicates"))
    extra_spellings = F.col("distinct_raw") - F.col("distinct_folded")
    parts = [
        bronze.sparkSession.createDataFrame(counted, "question string, column_name string, observed long"),
        _answers(copies, {"duplicates": "duplicates"}, "*"),
        _answers(profile_strings(landed, TIDIED), {"extra_spellings": extra_spellings}, F.col("column_name")),
    ]
    return reduce(DataFrame.unionByName, parts)
