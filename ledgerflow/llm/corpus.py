"""Reading the corpus tables, cutting lineage, and shipping small files to tasks."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import ensure_checkpoint_dir, session_conf
from ledgerflow.sources.tables import read_input

#: Rows that a Python worker is handed at once. Texts are large, and several workers share an executor.
BATCH = 5_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table: doc_id, text, lang, source, n_chars."""
    return read_input(spark, data_dir, "documents")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's checkpoint folder and go on from
    there. The folder is shared, so a lost executor costs no recomputation.

    Where no checkpoint folder is set, one beside the warehouse is used. The
    shuffle files behind ``df`` aren't needed any more, but Spark deletes them
    only once the driver has collected its garbage, so that is done here: jobs
    of many steps would otherwise hold several copies of the corpus on disk.
    """
    spark = df.sparkSession
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "-checkpoints")
    else:
        ensure_checkpoint_dir(spark)
    with session_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH)):
        stored = df.checkpoint()
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return stored


def text_key(text: str = "text") -> Column:
    """A 128-bit key of a text's bytes; null counts as empty. Equal texts, and
    in practice only those, have equal keys."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth of documents kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def hash_limit(wanted: int, rows: int) -> int:
    """A bound that about twice ``wanted`` of ``rows`` 64-bit hashes, or all of
    a few, don't exceed. Who needs the ``wanted`` smallest can drop the rest
    before ranking, so that the number of rows ranked doesn't grow."""
    return min(2**63 - 1, 2**64 * (2 * wanted + 100) // max(rows, 1) - 2**63)
