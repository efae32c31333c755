"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints at most ``r`` bits apart have a point half-way between them.
So each distinct fingerprint emits every variant within ``r // 2`` flipped
bits, and two that meet on a variant are compared.  For an odd ``r`` the last
bit is covered by leaving out a quarter of the fingerprint at a time: whichever
quarter holds one of the differing bits, the rest differs by one bit less.
Variants then keep 48 bits, so fingerprints with nothing in common seldom meet
however many there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.components import connected_components
from canopy.sources.store import Store

HASH_SEED = 42
BITS = 64


def fingerprint_text(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text``, A-Z lower-cased, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], HASH_SEED) for s, e in zip(starts, ends)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (bigint) of every row of ``docs`` (doc_id, text)."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _variants(max_distance: int) -> list[tuple[int, int, int]]:
    """(part, bits kept, bits flipped) of every variant a fingerprint emits."""
    whole, quarter = (1 << BITS) - 1, (1 << BITS // 4) - 1
    kept = [whole ^ quarter << at for at in range(0, BITS, BITS // 4)] if max_distance % 2 else [whole]
    out = []
    for part, mask in enumerate(kept):
        bits = [1 << i for i in range(BITS) if mask >> i & 1]
        for flips in range(max_distance // 2 + 1):
            out += [(part, _signed(mask), _signed(sum(chosen))) for chosen in combinations(bits, flips)]
    return out


def fingerprint_links(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """All pairs (a, b) of the distinct ``fingerprint`` values at most ``max_distance`` bits apart."""
    variants = F.array(*[F.struct(F.lit(p).alias("part"), F.lit(k).alias("kept"), F.lit(f).alias("flip")) for p, k, f in _variants(max_distance)])
    emitted = distinct.select("fingerprint", F.explode(variants).alias("v")).select(
        "fingerprint", F.col("v.part").alias("part"), F.col("fingerprint").bitwiseAND(F.col("v.kept")).bitwiseXOR(F.col("v.flip")).alias("variant")
    )
    left, right = emitted.withColumnRenamed("fingerprint", "a"), emitted.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    # Spark sizes the variants like the fingerprints they come from, and would broadcast them all.
    return left.hint("merge").join(right, ["part", "variant"]).filter((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, store: Store, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, fingerprint
    (bigint) and component_id, the smallest doc_id of the group.  A text with
    fewer words than a shingle is one shingle; null, empty and blank texts
    have fingerprint 0 and link like any other.  Rows without a doc_id join
    groups but never name one.  An empty table gives an empty result.
    """
    prints = store.write("fingerprints", fingerprints(docs, shingle_words))
    classes = store.write("classes", prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    linked = connected_components(fingerprint_links(classes.select("fingerprint"), max_distance), store)
    classes = classes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(named, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
