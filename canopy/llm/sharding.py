"""Shards of equal size from a consistent-hash ring with bounded loads.

Rows and shards hash to places on a ring; each shard has many places (virtual
nodes).  A row goes to the next node clockwise.  A shard takes rows only up to
its limit, and those beyond it go on clockwise to the next shard with room.
Only rows near full shards move when the number of shards changes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ring_nodes(shards: int, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all virtual nodes in order, and the shard of each."""
    placed = sorted((xxhash.xxh64_intdigest(f"{s}/{n}") - (1 << 63), s) for s in range(shards) for n in range(nodes))
    return np.array([p for p, _ in placed], dtype="int64"), np.array([s for _, s in placed])


def bounded_runs(counts: np.ndarray, owner: np.ndarray, room: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Deal the rows that reach each node to shards with ``room``.

    ``counts`` has the rows whose next node clockwise is each node, and
    ``room`` the rows each shard may take.  Returns runs of rows in ring order:
    (first row, end, shard, slot of the first row).
    """
    room, runs, slots = room.copy(), [], np.zeros(len(room), dtype=int)

    def take(start: int, end: int, shard: int) -> int:
        n = min(end - start, int(room[shard]))
        if n:
            runs.append((start, start + n, shard, int(slots[shard])))
            room[shard] -= n
            slots[shard] += n
        return start + n

    over, start = [], 0
    for node, count in enumerate(counts.tolist()):  # own rows first
        rest = take(start, start + count, owner[node])
        if rest < start + count:
            over.append((node, rest, start + count))
        start += count
    for node, rest, end in over:  # then those that overflow, clockwise
        step = 0
        while rest < end:
            step += 1
            rest = take(rest, end, owner[(node + step) % len(owner)])
    return sorted(runs)


def assign_shards(docs: DataFrame, shards: int = 8, nodes: int = 256) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text); shard sizes differ by one row at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    and slot (0, 1, ... within the shard).  A null text counts as empty.  The
    place of a row is a hash of doc_id and text, so equal rows lie side by
    side.  Rows with a null doc_id are placed by their text.  An empty table
    gives an empty result.
    """
    places, owner = ring_nodes(shards, nodes)

    @F.pandas_udf("int")
    def next_node(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, place.to_numpy("int64")) % len(places)).astype("int32")

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.withColumn("place", F.xxhash64("doc_id", "text_crc32", "size"))

    # Rows per node: at most shards * nodes numbers, whatever the table's size.
    counts = np.zeros(len(places), dtype=int)
    wrapped = 0
    last = int(places[-1])
    for node, past_last, n in rows.groupBy(next_node("place"), F.col("place") > last).count().collect():
        counts[node] += n
        wrapped += n * past_last
    total = int(counts.sum())
    room = np.array([total // shards + (s < total % shards) for s in range(shards)])
    runs = bounded_runs(counts, owner, room)
    starts, shard_of, slot_of = (np.array([r[i] for r in runs], dtype="int64") for i in (0, 2, 3))

    # Rank on the ring: rows past the last node belong to the first one and so come first.
    cells = 1 << max(0, math.ceil(math.log2(4 * math.isqrt(total) + 1)))
    cell = F.floor((F.col("place") / float(1 << 63) + 1) * (cells / 2)).cast("long")
    rows = rows.withColumn("cell", F.least(cell, F.lit(cells - 1)))
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("cell").count().select("cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("cell").orderBy("place", "doc_id")
    ranked = rows.withColumn("nth", F.row_number().over(within) - 1).join(offsets, "cell")
    ranked = ranked.withColumn("rank", F.pmod(F.col("offset") + F.col("nth") + wrapped, F.lit(max(total, 1))))

    @F.pandas_udf("shard int, slot long")
    def dealt(rank: pd.Series) -> pd.DataFrame:
        rank = rank.to_numpy("int64")
        run = np.searchsorted(starts, rank, side="right") - 1
        return pd.DataFrame({"shard": shard_of[run].astype("int32"), "slot": slot_of[run] + rank - starts[run]})

    return ranked.withColumn("dealt", dealt("rank")).select("doc_id", "size", "text_crc32", "dealt.shard", "dealt.slot")
