"""Benchmark items that occur inside documents, however long the documents are.

An item is contained in a document when most of its word shingles occur there.
Comparing MinHash signatures of whole texts would miss a short item in a long
document, so items are split into classes by size and each class has its own
signature length.  An item's signature is its smallest shingle hashes, one
more than the shingles a contained item may lack: at least one of them then
occurs in every document that contains it.  Documents found that way are
checked against all shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.prefilter import may_match
from canopy.sources.store import Store

# Signature hashes up to which the benchmark side is broadcast (16 bytes each); a larger one is shuffled.
MAX_SENT_HASHES = 1_000_000


def words(text: Column) -> Column:
    """Lower-case words of letters and digits, in order."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _starts(listed: Column, shingle_words: int) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.size(listed) - (shingle_words - 1), F.lit(1)))


def shingle_hashes(listed: Column, shingle_words: int) -> Column:
    """Hash of every run of ``shingle_words`` words; fewer words are one run, none has no run."""
    hashes = F.transform(_starts(listed, shingle_words), lambda i: F.xxhash64(F.slice(listed, i, shingle_words)))
    return F.when(F.size(listed) > 0, hashes)


def shingles(listed: Column, shingle_words: int) -> Column:
    """The distinct runs themselves."""
    runs = F.transform(_starts(listed, shingle_words), lambda i: F.concat_ws(" ", F.slice(listed, i, shingle_words)))
    return F.array_distinct(F.when(F.size(listed) > 0, runs))


def signatures(items: DataFrame, threshold: float) -> DataFrame:
    """(hash, item_id) of the signature of each item (item_id, shingles).

    Sizes up to a power of two form a class.  All its signatures are as long as its largest size needs.
    """
    size = F.size("shingles")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(size)))
    length = F.floor(largest * (1 - threshold) + 1e-9) + 1
    hashes = F.sort_array(F.array_distinct(F.transform("shingles", lambda s: F.xxhash64(F.split(s, " ")))))
    return items.select("item_id", F.explode(F.slice(hashes, F.lit(1), length.cast("int"))).alias("hash"))


def contained_items(docs: DataFrame, benchmark: DataFrame, store: Store, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of document and benchmark item contained in it.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns one
    row per pair: doc_id, item_id, item_shingles (distinct ones), shared (of
    those, how many the document has) and containment, at least ``threshold``.

    Case and punctuation do not count.  An item of fewer words than a shingle
    is found only in documents that consist of just these words.  Null, empty and blank texts
    contain nothing and are contained in nothing.  Rows without a doc_id or
    item_id cannot be named and are left out; of rows that repeat an id, any
    that matches counts.  Empty tables give an empty result.
    """
    items = benchmark.filter("item_id IS NOT NULL").select("item_id", shingles(words(F.col("text")), shingle_words).alias("shingles"))
    items = store.write("items", items.filter("size(shingles) > 0"))
    signed = store.write("signatures", signatures(items, threshold))
    count, highest = signed.agg(F.count(F.lit(1)), F.max("hash")).first()

    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", words(F.col("text")).alias("words"))
    low = F.filter(shingle_hashes(F.col("words"), shingle_words), lambda h: h <= F.lit(highest))
    hashed = docs.select("doc_id", F.explode(low).alias("hash"))
    candidates = hashed.join(F.broadcast(signed) if count <= MAX_SENT_HASHES else signed, "hash")
    candidates = store.write("candidates", candidates.select("doc_id", "item_id").distinct())

    texts = may_match(docs, candidates, "doc_id").select("doc_id", shingles(F.col("words"), shingle_words).alias("present"))
    shared = F.size(F.array_intersect("shingles", "present"))
    pairs = candidates.join(items, "item_id").join(texts, "doc_id").select("doc_id", "item_id", F.size("shingles").alias("item_shingles"), shared.alias("shared"))
    pairs = pairs.withColumn("containment", F.col("shared") / F.col("item_shingles")).filter(F.col("containment") >= threshold)
    return pairs.groupBy("doc_id", "item_id").agg(F.max(F.struct("containment", "item_shingles", "shared")).alias("best")).select(
        "doc_id", "item_id", "best.item_shingles", "best.shared", "best.containment"
    )
