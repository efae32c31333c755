"""Exact deduplication of documents read as a stream.

The stream keeps one entry per distinct text, in Spark's keyed state on disk
(RocksDB) and without expiry, so a copy that arrives years later still meets
its first sighting.  An entry holds the SHA-256 digest, the doc_id that stays
and the place its text can be read from; texts themselves are never kept.
Wherever a digest was seen twice, the full texts are compared, so two texts
that merely share a digest stay apart.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.prefilter import may_match
from canopy.sources.store import Store

# State lies on disk.  A store takes only the space it fills, as there is one for each partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def fold_case(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters as they are; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def seen_texts(stream: DataFrame, store: Store, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Run the stream to the end of its input; return one row per digest seen.

    ``stream`` has doc_id, text and locator.  The result has digest, keep_id
    (largest doc_id), copies and locator (of keep_id).  The checkpoint lies in
    ``store``, so a stopped run goes on where it left off, and a later run
    adds new files only.
    """
    state = (
        stream.select("doc_id", "locator", digest(fold_case(F.col("text"))).alias("digest"))
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"), F.max_by("locator", "doc_id").alias("locator"))
    )
    spark = stream.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            state.writeStream.outputMode("update")
            .option("checkpointLocation", store.path("progress"))
            .foreachBatch(lambda batch, number: store.write(f"seen/batch={number}", batch))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    if not store.exists_folder("seen"):
        return spark.createDataFrame([], "digest string, keep_id bigint, copies bigint, locator string")
    entry = F.max_by(F.struct("keep_id", "copies", "locator"), "copies")
    seen = spark.read.option("basePath", store.path("seen")).parquet(store.path("seen/batch=*"))
    return seen.groupBy("digest").agg(entry.alias("entry")).select("digest", "entry.*")


def exact_duplicates(
    docs: DataFrame, stream: DataFrame, store: Store, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group documents with equal text, letter case of A-Z aside.

    ``docs`` (doc_id, text) and ``stream`` (doc_id, text, locator) read the
    same table.  Returns per row of ``docs``: doc_id, keep_id (the largest
    doc_id of the group), group_size, kept, digest and keep_locator.

    A null text equals an empty one.  Rows that repeat a doc_id count as
    copies, and all rows with the kept doc_id are marked kept.  A null doc_id
    is never kept while the group has another; other columns are ignored.  An
    empty table gives an empty result.
    """
    seen = store.write("groups", seen_texts(stream, store, digest))
    folded = docs.select("doc_id", fold_case(F.col("text")).alias("folded")).withColumn("digest", digest(F.col("folded")))

    # Full texts of every digest seen twice, one row per distinct text.
    texts = (
        may_match(folded, seen.filter("copies > 1"), "digest")
        .groupBy("digest", "folded")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    )
    shared = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").select("digest")
    shared = store.write("shared_digests", shared)

    groups = folded.select("doc_id", "digest").join(seen, "digest")
    if not shared.isEmpty():
        apart = may_match(folded, shared, "digest").join(shared, "digest", "left_semi")
        by_text = apart.groupBy("digest", "folded").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        split = apart.join(by_text, ["digest", "folded"]).withColumn("locator", F.lit(None).cast("string"))
        groups = groups.join(shared, "digest", "left_anti").unionByName(split.drop("folded"))
    return groups.select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "digest",
        F.col("locator").alias("keep_locator"),
    )
