"""Exact deduplication over an extendible-hash index, with DataFrame operations only.

Every text has a 64-bit hash. A directory maps the leading bits of the hash to
a bucket: it starts with one bucket and doubles, a bit more each time, while a
bucket holds more texts than it should. The index itself has one entry for each
different text. Entries are made by grouping on hash and the text's own bytes,
and documents find theirs by a join on hash and digest; the directory decides
only in which file of the index an entry is stored. Texts whose hashes collide
are compared byte by byte and form a chain of separate entries. Copies are
combined before they are shuffled, which makes a text with very many copies no
larger than any other. The index is kept in the cluster's shared checkpoint
folder, a bucket in one file.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import cut, documents

#: Different texts that a bucket of the index holds before it is split.
BUCKET = 50_000


def directory(counts: dict[int, int], depth: int, capacity: int) -> list[int]:
    """The bucket of each of the ``2 ** depth`` leading-bit patterns.

    ``counts`` has the number of texts for each pattern. A bucket of more than
    ``capacity`` texts is split on its next bit, while there is one.
    """
    buckets: list[int] = []
    opened, open_spans = 0, [(0, 2**depth)]
    while open_spans:
        first, size = open_spans.pop()
        if size > 1 and sum(counts.get(i, 0) for i in range(first, first + size)) > capacity:
            open_spans += [(first + size // 2, size // 2), (first, size // 2)]
        else:
            buckets += [opened] * size
            opened += 1
    return buckets


def _leading_bits(value: Column, depth: int) -> Column:
    return F.shiftrightunsigned(value, 64 - depth).cast("int") if depth else F.lit(0)


def find_copies(docs: DataFrame, capacity: int = BUCKET) -> DataFrame:
    """Group documents with equal texts; of each group, the largest doc_id stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every row.
    Null counts as an empty text, and no other change is made to texts. Rows
    that repeat doc_id and text count in group_size and share the decision; a
    row without a doc_id stays only if its whole group has none. An empty
    table gives an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hashed = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("hash", F.xxhash64("text"))

    hashes = cut(hashed.groupBy("hash").agg(F.count("*").alias("n")))
    depth = max(0, ceil(log2(max(1, hashes.count()) / capacity))) + 2
    per_pattern = hashes.groupBy(_leading_bits(F.col("hash"), depth).alias("bits")).count().collect()
    buckets = directory({r["bits"]: r["count"] for r in per_pattern}, depth, capacity)
    # One number for each pattern: as many as the texts divided by the capacity, a few times over.
    lookup = docs.sparkSession.createDataFrame(list(enumerate(buckets)), "bits int, bucket int")

    index = cut(
        hashed.groupBy("hash", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
        .withColumn("bits", _leading_bits(F.col("hash"), depth))
        .join(F.broadcast(lookup), "bits")
        .repartition(buckets[-1] + 1, "bucket")
        .drop("bits", "bucket")
    )
    entry = hashed.select("doc_id", "hash", F.unhex(F.sha2("text", 256)).alias("digest"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return entry.join(index, ["hash", "digest"]).select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return find_copies(documents(spark, data_dir))
