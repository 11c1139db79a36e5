"""Incremental upkeep of silver and gold as landed batches arrive.

A merge into silver writes only the rows of its batch, as a partition of their
own (``_merge_seq``), and notes which versions of a transaction lost to another;
readers leave those out. These tables are bucketed by transaction id, so stored
and incoming versions meet without being shuffled or sorted, however large silver
is and however many rows are replaced. Gold and the customer dimension are
small. They are partitioned by a hash bucket of their key (``_bucket``), and a
merge rewrites the buckets it touches through Spark's dynamic partition
overwrite; the new bucket contents are first written to the checkpoint folder (a
reliable ``checkpoint``), so the overwrite never reads the files it replaces.

Every merge is idempotent - the survivor of a key is the best row under a total
order - so a batch merged twice, or a run restarted after a stop, ends in the
same tables. A merge log records the batches done, and a restarted run continues
with the first batch not in it.

With a transactional table format the same merges map onto ``MERGE INTO``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import (
    SILVER_COLUMNS,
    UNKNOWN_TYPE,
    finish_silver,
    silver_candidates,
    silver_order,
)
from ledgerflow.operators.dimension import DIMENSION_COLUMNS, latest_versions, version_order
from ledgerflow.operators.ordering import first_per_key
from ledgerflow.functions.money import half_up_mean
from ledgerflow.operators.risk import FAILED_TYPE, GOLD_COLUMNS, gold_customer_rows, with_risk_profile
from ledgerflow.session import ensure_checkpoint_dir, session_conf
from ledgerflow.sources.catalog import append_by_name, table_exists

BUCKET = "_bucket"
# Buckets per table; size it so one bucket holds a few hundred megabytes, as a
# merge rewrites whole buckets of gold, and one task reads a bucket of silver.
DEFAULT_BUCKETS = 32


def bucket_of(key: str, buckets: int) -> Column:
    """Hash bucket of a key column: ``pmod(xxhash64(key), buckets)``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def create_partitioned(template: DataFrame, name: str, *by: str) -> None:
    """Create an empty table with ``template``'s columns, partitioned by ``by``."""
    if not table_exists(template.sparkSession, name):
        template.limit(0).write.format("parquet").partitionBy(*by).saveAsTable(name)


def create_by_id(template: DataFrame, name: str, buckets: int) -> None:
    """Create an empty table partitioned by merge and bucketed by transaction id."""
    if not table_exists(template.sparkSession, name):
        template.limit(0).write.format("parquet").partitionBy(SEQ).bucketBy(buckets, "transaction_id").saveAsTable(name)


def overwrite_buckets(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Replace exactly the buckets present in ``rows``; others stay as they are.

    ``rows`` is checkpointed first (cutting its lineage to the table being
    replaced). It is written without a further shuffle: every task writes
    its share of each bucket, so no bucket is funnelled through one task.
    """
    columns = spark.table(name).columns
    staged = rows.select(*columns).checkpoint(eager=True)
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        staged.write.mode("overwrite").insertInto(name)


def upsert_latest(spark: SparkSession, name: str, incoming: DataFrame, key: str, order: list[Column]) -> None:
    """Merge ``incoming`` (with ``_bucket``) into the bucketed table ``name``:
    per ``key`` the first row under ``order`` - stored or incoming - is kept.
    Only the buckets ``incoming`` touches are read and rewritten; a total
    ``order`` makes the merge idempotent and independent of batch order."""
    touched = incoming.select(BUCKET).distinct()
    current = spark.table(name).join(touched, BUCKET, "left_semi")
    merged = first_per_key(current.unionByName(incoming.select(*current.columns)), [key], order)
    overwrite_buckets(spark, name, merged)


def merge_order() -> list[Column]:
    """Silver's survivor order over finished silver rows: a filled 'unknown'
    type ranks as the missing type it stands for."""
    order = silver_order()
    unfilled = F.nullif(F.col("transaction_type"), F.lit(UNKNOWN_TYPE)).asc_nulls_last()
    return order[:4] + [unfilled] + order[5:]


LOG_SCHEMA = "seq bigint, batch_id string"


def _logged(spark: SparkSession, log: str) -> dict[int, str]:
    """Sequence number and batch id of the merges in a log (one small row each)."""
    if not table_exists(spark, log):
        return {}
    return {r["seq"]: r["batch_id"] for r in spark.table(log).collect()}


def _log(spark: SparkSession, log: str, seq: int, batch_id: str) -> None:
    append_by_name(spark.createDataFrame([(seq, batch_id)], LOG_SCHEMA), log)


# Sequence number of the merge that wrote a silver row, or was last applied to a gold row.
SEQ = "_merge_seq"
DELTA_SCHEMA = (
    "customer_id bigint, d_count bigint, d_valued bigint, d_failed bigint, d_amount decimal(38,2), _merge_seq bigint"
)


class LayerMerger:
    """Merges landed batches into a silver table and, optionally, keeps the
    per-customer gold rows up to date.

    Every merge has a sequence number. Its rows count as silver's once the merge
    is logged as done, and from then on the rows they replace don't, so silver
    changes as a whole: ``silver_rows`` reads it. What a stopped merge wrote
    is overwritten when it is repeated.

    Gold is maintained by deltas: for every merge, the change each customer's
    counts and total undergo (the batch's versions minus all those that lost,
    stored or incoming) is recorded under the merge's sequence number and then
    added to the gold rows of the customers concerned. Each gold row remembers
    the last sequence number applied to it, so a merge repeated after a stop
    never adds its delta twice. A batch stopped partway must be merged again
    before any other batch (``run`` does this, as it takes batches in order);
    merging another batch first is refused. A customer whose transactions all
    move away keeps a hidden row with zero counts, which ``gold_rows`` leaves out.
    """

    def __init__(
        self,
        spark: SparkSession,
        silver: str,
        gold: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark = spark
        self.silver = silver
        self.gold = gold
        self.buckets = buckets
        self.replaced = f"{silver}_replaced"
        self.begun = f"{silver}_merges_begun"
        self.log = f"{silver}_merge_log"
        self.deltas = f"{gold}_deltas" if gold else None
        ensure_checkpoint_dir(spark)

    def create(self, template_landed: DataFrame) -> None:
        """Create the empty tables (idempotent)."""
        empty_silver = finish_silver(silver_candidates(template_landed.limit(0)))
        none = F.lit(0).cast("bigint")
        create_by_id(empty_silver.withColumn(SEQ, none), self.silver, self.buckets)
        create_by_id(empty_silver.select("transaction_id", none.alias("written_by"), none.alias(SEQ)), self.replaced, self.buckets)
        if self.gold:
            empty_gold = gold_customer_rows(empty_silver).withColumn(SEQ, none)
            create_partitioned(empty_gold.withColumn(BUCKET, bucket_of("customer_id", self.buckets)), self.gold, BUCKET)
            create_partitioned(self.spark.createDataFrame([], DELTA_SCHEMA), self.deltas, SEQ)

    def merged_batches(self) -> set[str]:
        return set(_logged(self.spark, self.log).values())

    def _stopped(self) -> dict[int, str]:
        """Merges that began and didn't end."""
        done = _logged(self.spark, self.log)
        return {seq: batch for seq, batch in _logged(self.spark, self.begun).items() if seq not in done}

    def _begin(self, batch_id: str) -> int:
        """The sequence number to merge a batch under: a new one, or that of its
        attempt that stopped."""
        stopped = {batch: seq for seq, batch in self._stopped().items()}
        if batch_id in stopped:
            return stopped[batch_id]
        if stopped and self.gold:
            raise RuntimeError(f"batches {sorted(stopped)} stopped partway; merge them again before merging {batch_id!r}")
        seq = max(_logged(self.spark, self.begun), default=0) + 1
        append_by_name(self.spark.createDataFrame([(seq, batch_id)], LOG_SCHEMA), self.begun)
        return seq

    def _stored(self) -> DataFrame:
        """Silver's rows in force, each with the merge that wrote it."""
        ended = ~F.col(SEQ).isin(list(self._stopped()))
        replaced = self.spark.table(self.replaced).where(ended).select(F.col("transaction_id").alias("__id"), "written_by")
        # The id alone is the join's key, as it is the buckets'; so no row is shuffled.
        same = (F.col("transaction_id") == F.col("__id")) & (F.abs(F.col(SEQ) - F.col("written_by")) < 1)
        return self.spark.table(self.silver).where(ended).join(replaced.hint("shuffle_hash"), same, "left_anti")

    def _write(self, table: str, rows: DataFrame, seq: int) -> None:
        """Write a merge's rows in place of those of an attempt that stopped.
        Rows shuffled by id come in as many parts as there are buckets, so each
        bucket gets one file."""
        columns = ", ".join(c for c in self.spark.table(table).columns if c != SEQ)
        static = session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "static")
        with static, session_conf(self.spark, "spark.sql.shuffle.partitions", str(self.buckets)):
            self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({SEQ} = {seq}) SELECT {columns} FROM {{rows}}", rows=rows)

    def merge(self, batch_id: str, landed: DataFrame) -> None:
        """Merge one landed batch: ids not stored yet are added, stored ids are
        replaced only by a better row; then the change is added to gold."""
        seq = self._begin(batch_id)
        best = finish_silver(first_per_key(silver_candidates(landed), ["transaction_id"], silver_order()))
        self._write(self.silver, best, seq)
        incoming = self.spark.table(self.silver).where(F.col(SEQ) == seq)
        lost = self._lost(incoming).checkpoint()
        self._write(self.replaced, lost.withColumnRenamed(SEQ, "written_by"), seq)
        if self.gold:
            self._write(self.deltas, self._delta(incoming, lost), seq)
            self._apply_delta(seq)
        _log(self.spark, self.log, seq, batch_id)

    def _lost(self, incoming: DataFrame) -> DataFrame:
        """Of every id that is both stored and incoming, the version that isn't
        kept; the stored one is, if they are equal."""
        key = ["transaction_id"]
        again = self._stored().join(incoming.select(*key).hint("shuffle_hash"), key, "left_semi").checkpoint()
        versions = again.unionByName(incoming.join(again.select(*key), key, "left_semi"))
        place = F.row_number().over(Window.partitionBy(*key).orderBy(*merge_order(), SEQ))
        return versions.withColumn("__place", place).where("__place > 1").select(*key, "customer_id", "amount", "transaction_type", SEQ)

    def _delta(self, incoming: DataFrame, lost: DataFrame) -> DataFrame:
        """What a merge changes in each customer's counts and total."""
        sign = F.col("__sign")
        signed = incoming.select(*lost.columns).withColumn("__sign", F.lit(1)).unionByName(lost.withColumn("__sign", F.lit(-1)))
        return (
            signed.groupBy("customer_id")
            .agg(
                F.sum(sign).alias("d_count"),
                F.sum(F.when(F.col("amount").isNotNull(), sign).otherwise(0)).alias("d_valued"),
                F.sum(F.when(F.col("transaction_type") == FAILED_TYPE, sign).otherwise(0)).alias("d_failed"),
                F.sum(F.coalesce(F.col("amount"), F.lit(0)) * sign).cast("decimal(38,2)").alias("d_amount"),
            )
            .filter((F.col("d_count") != 0) | (F.col("d_valued") != 0) | (F.col("d_failed") != 0) | (F.col("d_amount") != 0))
        )

    def _apply_delta(self, seq: int) -> None:
        """Add delta ``seq`` to the gold rows it concerns, skipping rows that
        already carry it, and rewrite only their buckets."""
        spark = self.spark
        delta = spark.table(self.deltas).filter(F.col(SEQ) == seq).drop(SEQ)
        touched = delta.select(bucket_of("customer_id", self.buckets).alias(BUCKET)).distinct()
        current = spark.table(self.gold).join(touched, BUCKET, "left_semi")
        joined = current.join(delta, "customer_id", "full")
        apply = F.col("d_count").isNotNull() & (F.coalesce(F.col(SEQ), F.lit(0)) < seq)

        def added(column: str, change: str):
            return F.when(apply, F.coalesce(F.col(column), F.lit(0)) + F.col(change)).otherwise(F.col(column))

        amount_sum = F.coalesce(F.col("total_amount"), F.lit(0)) + F.col("d_amount")
        counts = joined.select(
            "customer_id",
            added("transaction_count", "d_count").alias("transaction_count"),
            added("valued_count", "d_valued").alias("valued_count"),
            added("failed_count", "d_failed").alias("failed_count"),
            F.when(apply, amount_sum).otherwise(F.col("total_amount")).alias("__total"),
            F.when(apply, F.lit(seq)).otherwise(F.col(SEQ)).cast("bigint").alias(SEQ),
        )
        rows = (
            counts.withColumn(
                "total_amount",
                F.when(F.col("valued_count") > 0, F.col("__total")).cast("decimal(28,2)"),
            )
            .withColumn(
                "avg_amount",
                half_up_mean(F.col("total_amount"), F.col("valued_count")).cast("decimal(18,2)"),
            )
            .transform(with_risk_profile)
            .withColumn(BUCKET, bucket_of("customer_id", self.buckets))
        )
        overwrite_buckets(spark, self.gold, rows)

    def run(self, batches: Iterable[tuple[str, DataFrame]]) -> None:
        """Merge batches in order, skipping those already logged as merged.

        A batch of ``landing_batches`` that has grown since it was merged has
        a new id and is merged again. If it grew after a stop partway, the rows
        it had then are merged first.
        """
        done = self.merged_batches()
        stopped = set(self._stopped().values()) if self.gold else set()
        for batch_id, landed in batches:
            period = batch_id.split("/")[0]
            for old in sorted(b for b in stopped if b != batch_id and b.startswith(f"{period}/")):
                until = F.lit(old.split("/")[1]).cast(landed.schema["landed_at"].dataType)
                self.merge(old, landed.filter(F.col("landed_at") <= until))
            if batch_id not in done:
                self.merge(batch_id, landed)

    def silver_rows(self) -> DataFrame:
        return self._stored().select(*SILVER_COLUMNS)

    def gold_rows(self) -> DataFrame:
        return self.spark.table(self.gold).filter(F.col("transaction_count") > 0).select(*GOLD_COLUMNS)


def merge_customer_dimension(spark: SparkSession, table: str, batch: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Upsert a batch of customer master rows into the bucketed customer
    dimension ``table`` (created on first use): new ids are inserted, a
    stored customer is replaced only by a later version, and only the
    buckets the batch touches are rewritten. Returns the dimension."""
    ensure_checkpoint_dir(spark)
    incoming = latest_versions(batch).withColumn(BUCKET, bucket_of("id", buckets)).checkpoint(eager=True)
    create_partitioned(incoming, table, BUCKET)
    upsert_latest(spark, table, incoming, "id", version_order())
    return spark.table(table).select(*DIMENSION_COLUMNS)


def landing_batches(landed: DataFrame, unit: str = "month") -> list[tuple[str, DataFrame]]:
    """Split landed rows into batches by landing period (``month`` or
    ``quarter``), in landing order. Only one row per period reaches the
    driver; each batch is a range filter on ``landed_at``, which the Parquet
    scan can use to skip data.

    A batch's id is its period, latest landing time and number of rows, so it
    changes if more rows land in the period. Rows without ``landed_at`` belong
    to no period and raise an error."""
    moment = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    found = (
        landed.groupBy(F.date_format(F.date_trunc(unit, "landed_at"), "yyyy-MM-dd HH:mm:ss").alias("p"))
        .agg(F.date_format(F.max("landed_at"), moment).alias("last"), F.count(F.lit(1)).alias("n"))
        .orderBy("p")
        .collect()
    )
    if found and found[0]["p"] is None:
        raise ValueError(f"{found[0]['n']} landed rows have no landed_at")
    keys = [r["p"] for r in found]
    when = landed.schema["landed_at"].dataType
    batches = []
    for i, start in enumerate(keys):
        cond = F.col("landed_at") >= F.lit(start).cast(when)
        if i + 1 < len(keys):
            cond = cond & (F.col("landed_at") < F.lit(keys[i + 1]).cast(when))
        batches.append((f"{start[:10]}/{found[i]['last']}/{found[i]['n']}", landed.filter(cond)))
    return batches
