"""The bronze -> silver -> gold run.

Each stage reads only the table the previous stage wrote, writes its own
table through a staged replace (a failed write or check keeps the previous
table), and checks what it wrote before the next stage starts. Tables are
``<prefix>_bronze.transactions``, ``<prefix>_silver.transactions`` and
``<prefix>_gold.transactions``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from concurrent.futures import ThreadPoolExecutor, wait
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import profiling, quality
from ledgerflow.operators.cleaning import (
    SILVER_POLICY,
    CleaningPolicy,
    clean_transactions,
    is_valid_row,
    quarantine_rows,
    silver_values,
)
from ledgerflow.operators.risk import RISK_LABELS, RiskRules, gold_customer_rows, risk_summary
from ledgerflow.session import session_conf
from ledgerflow.sources.catalog import (
    append_by_name,
    drop_table,
    ensure_schema,
    publish,
    replace_table,
    stage_table,
    table_exists,
)

STAGES = ("bronze", "silver", "gold")
TABLE = "transactions"
# Literal recorded in ``_source_file``: the name the landed file is known by.
LANDED_FILE_NAME = "transactions.csv"


def checked_prefix(prefix: str | None) -> str:
    """Strip the schema prefix; a blank prefix is an error before any read."""
    cleaned = (prefix or "").strip()
    if not cleaned:
        raise ValueError("a schema prefix is required (got a blank one)")
    return cleaned


def layer_table(prefix: str, stage: str) -> str:
    """``<prefix>_<stage>.transactions`` for a checked prefix."""
    return f"{checked_prefix(prefix)}_{stage}.{TABLE}"


def with_audit(
    df: DataFrame,
    ingested_at: dt.datetime | None = None,
    source_file: str = LANDED_FILE_NAME,
) -> DataFrame:
    """Append ``_ingested_at`` (one instant for the whole run) and the literal
    ``_source_file``; landed columns are kept exactly as they are."""
    when = ingested_at or dt.datetime.now(dt.timezone.utc)
    return df.withColumns(
        {"_ingested_at": F.lit(when).cast("timestamp"), "_source_file": F.lit(source_file)}
    )


def _ensure_layer_schemas(spark: SparkSession, prefix: str, locations: dict[str, str] | None) -> None:
    for stage in STAGES:
        schema = f"{prefix}_{stage}"
        ensure_schema(spark, schema, (locations or {}).get(schema))


def _enforcing(*checks: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], None]:
    def run(written: DataFrame) -> None:
        quality.enforce(quality.union_reports([c(written) for c in checks]))

    return run


def build_bronze(
    landed: DataFrame,
    prefix: str,
    ingested_at: dt.datetime | None = None,
    fmt: str = "parquet",
    seen: Observation | None = None,
) -> DataFrame:
    """Land rows unchanged plus audit columns into the bronze table; fail if
    the written table is empty. ``seen`` receives the profile's figures, which
    are gathered while the rows are written."""
    name = layer_table(prefix, "bronze")
    check = _enforcing(lambda t: quality.not_empty(t, "not_empty:bronze"))
    rows = with_audit(landed, ingested_at)
    return replace_table(rows.observe(seen, *profiling.landed_figures(rows)) if seen else rows, name, fmt, check)


def build_silver(
    spark: SparkSession,
    prefix: str,
    fmt: str = "parquet",
    policy: CleaningPolicy = SILVER_POLICY,
    figures: Mapping[str, int] | None = None,
) -> DataFrame:
    """Profile bronze, then clean it into silver and write the rows cleaning
    set aside (with reasons) to ``transactions_quarantine`` beside silver.
    ``figures`` are those gathered while bronze was written, if it just was.

    Silver and quarantine both read only bronze, so they are written by two
    concurrent Spark jobs that share the executors. They replace the previous
    tables together, once both are written and silver is checked.
    """
    bronze_name, silver_name = layer_table(prefix, "bronze"), layer_table(prefix, "silver")
    bronze = spark.table(bronze_name)
    replace_table(profiling.landed_profile(bronze, figures), f"{silver_name}_profile", fmt)
    check = _enforcing(lambda t: quality.not_empty(t, "not_empty:silver"))
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = {
            silver_name: pool.submit(stage_table, clean_transactions(bronze, policy), silver_name, fmt, check),
            f"{silver_name}_quarantine": pool.submit(
                stage_table, quarantine_rows(spark.table(bronze_name), policy), f"{silver_name}_quarantine", fmt
            ),
        }
        wait(jobs.values())
    errors = [job.exception() for job in jobs.values() if job.exception()]
    if errors:
        for job in jobs.values():
            if not job.exception():
                drop_table(spark, job.result())
        raise errors[0]
    publish(spark, {name: job.result() for name, job in jobs.items()}, fmt)
    return spark.table(silver_name)


def build_gold(spark: SparkSession, prefix: str, fmt: str = "parquet", rules: RiskRules | None = None) -> DataFrame:
    """Aggregate silver to one row per customer with a risk label, by the
    default rules or those of the caller; fail if the
    written table is empty or holds a label outside Low, Medium, High."""
    silver = spark.table(layer_table(prefix, "silver"))
    check = _enforcing(
        lambda t: quality.not_empty(t, "not_empty:gold"),
        lambda t: quality.accepted_values(t, "risk_profile", RISK_LABELS, "accepted:risk_profile"),
    )
    return replace_table(gold_customer_rows(silver, rules), layer_table(prefix, "gold"), fmt, check)


# -- stage log ----------------------------------------------------------------
# A stage adds a row without a fingerprint when it starts, and one with the
# input's fingerprint after its table was checked and put in place. It is
# complete for an input if its latest row carries that input's fingerprint.

LOG_TABLE = "stage_log"


def input_fingerprint(df: DataFrame) -> str:
    """A digest naming a run's input, the same in every process.

    It combines the query text with every input file's path, size and
    modification time, taken on the executors from the ``binaryFile`` source,
    which reads no contents for these columns. Rows built in memory are
    digested by their values instead.
    """
    spark = df.sparkSession
    with session_conf(spark, "spark.sql.debug.maxToStringFields", "100000"):
        query = re.sub(r"#\d+L?", "", df._jdf.queryExecution().analyzed().toString())
    files = [] if re.search("LogicalRDD|LocalRelation", query) else df.inputFiles()
    rows = spark.read.format("binaryFile").load(files).select("path", "length", "modificationTime") if files else df
    found = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("h"),
    ).first()
    return hashlib.sha256(f"{query}:{found['n']}:{found['h']}".encode()).hexdigest()


def _decisions(policy: CleaningPolicy, rules: RiskRules | None) -> str:
    """What tells a run with the caller's own policy or rules from others;
    empty for the defaults."""
    if policy == SILVER_POLICY and rules is None:
        return ""
    said = [silver_values(policy), is_valid_row(policy), dict(policy.fills), rules]
    return ":" + hashlib.sha256(repr(said).encode()).hexdigest()


def _log_name(prefix: str) -> str:
    return f"{checked_prefix(prefix)}_bronze.{LOG_TABLE}"


def completed_stages(spark: SparkSession, prefix: str, fingerprint: str) -> set[str]:
    """Stages whose table still exists and was last written for this input."""
    name = _log_name(prefix)
    if not table_exists(spark, name):
        return set()
    last = spark.table(name).groupBy("stage").agg(F.max_by("fingerprint", "logged_at").alias("fingerprint"))
    rows = last.filter(F.col("fingerprint") == fingerprint).collect()
    return {r["stage"] for r in rows if table_exists(spark, layer_table(prefix, r["stage"]))}


def _record(spark: SparkSession, prefix: str, stage: str, fingerprint: str | None) -> None:
    row = spark.createDataFrame(
        [(stage, fingerprint, dt.datetime.now(dt.timezone.utc))],
        "stage string, fingerprint string, logged_at timestamp",
    )
    append_by_name(row, _log_name(prefix))


def run_layers(
    spark: SparkSession,
    landed: DataFrame,
    prefix: str,
    stages: Sequence[str] = STAGES,
    resume: bool = False,
    schema_locations: dict[str, str] | None = None,
    fmt: str = "parquet",
    policy: CleaningPolicy = SILVER_POLICY,
    rules: RiskRules | None = None,
) -> DataFrame | None:
    """Run the layered job for ``prefix`` and return the risk summary of the
    written gold table (``None`` when ``stages`` stops before gold).

    ``stages`` may stop the run early (for example after silver). With
    ``resume``, stages recorded complete for this same input are skipped up
    to the first one that is not; every later stage runs again in order.
    A failed check raises before any later stage starts. ``policy`` and
    ``rules`` replace the cleaning policy and the risk rules; a resumed run
    starts over if they changed. ``fmt`` is the format of every layer's tables:
    ``parquet``, or ``delta`` where it is installed (the quarantine tells rows
    apart by their number in a Parquet file).
    """
    prefix = checked_prefix(prefix)
    _ensure_layer_schemas(spark, prefix, schema_locations)
    fingerprint = input_fingerprint(landed) + _decisions(policy, rules)
    done = completed_stages(spark, prefix, fingerprint) if resume else set()
    skipping, figures = True, None
    for stage in STAGES:
        if stage not in stages:
            break
        if skipping and stage in done:
            continue
        skipping = False
        _record(spark, prefix, stage, None)
        if stage == "bronze":
            seen = Observation()
            build_bronze(landed, prefix, fmt=fmt, seen=seen)
            figures = seen.get
        elif stage == "silver":
            build_silver(spark, prefix, fmt, policy, figures)
        else:
            build_gold(spark, prefix, fmt, rules)
        _record(spark, prefix, stage, fingerprint)
    if "gold" not in stages:
        return None
    return risk_summary(spark.table(layer_table(prefix, "gold")))
