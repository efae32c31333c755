"""Hard negatives for contrastive training: rows of another label almost as close to an anchor as its positives.

Rows are compared with an anchor by inner product, dimension by dimension
(BOND, branch and bound on decomposed data).  The dimensions lie in columns
and are read in the order in which they weigh most for the anchor.  What the
dimensions not read yet can add lies between bounds given by the smallest and
largest value of each column, so after every few columns the rows that can no
longer reach the wanted scores are dropped, and only the rest is read on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.prefilter import split_matches
from canopy.llm.vector_codes import matrix, usable
from canopy.sources.store import Store

# Columns read between two looks at the bounds.
STEP = 8
# Anchors that are compared with the table in one pass; their vectors go to every executor.
BLOCK_ANCHORS = 20_000


@dataclass
class Columns:
    """Vectors by dimension, with the smallest and largest value of each."""

    values: np.ndarray

    def __post_init__(self):
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``rows`` (a bitmap) score between ``least`` and ``most`` with ``anchor``, and their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.low, anchor * self.high
        # What the columns from each place in the order on can add, at least and at most.
        left_least, left_most = (np.append(np.cumsum(f(*ends)[order][::-1])[::-1], 0) for f in (np.minimum, np.maximum))
        candidates = np.flatnonzero(rows)
        score = np.zeros(len(candidates))
        for at in range(0, len(order), STEP):
            read = order[at : at + STEP]
            end = at + len(read)
            part = self.values[read] if len(candidates) == self.values.shape[1] else self.values[np.ix_(read, candidates)]
            score += anchor[read] @ part
            kept = (score + left_most[end] >= least) & (score + left_least[end] <= most)
            candidates, score = candidates[kept], score[kept]
            if not len(candidates):
                break
        return candidates, score


class Best:
    """The rows with the highest scores so far; of equal scores, those with the smallest ids."""

    def __init__(self, size: int):
        self.size, self.score, self.ids = size, np.zeros(0), np.zeros(0, dtype="int64")

    @property
    def floor(self) -> float:
        """The score that a further row has to reach."""
        return self.score[-1] if len(self.score) == self.size else -np.inf

    def add(self, score: np.ndarray, ids: np.ndarray) -> None:
        if len(score):
            score, ids = np.append(self.score, score), np.append(self.ids, ids)
            first = np.lexsort((ids, -score))[: self.size]
            self.score, self.ids = score[first], ids[first]


def _batches(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, Columns]]:
    for batch in batches:
        if len(batch):
            values = np.ascontiguousarray(matrix(batch.column("vector"), scale).T.astype("float64"))
            yield batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), Columns(values)


def _table(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, "int64") for c in columns], names=names)


def _top(found: DataFrame, by: list[str], score: str, row: str, size: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def _positives(rows: DataFrame, anchors: dict, size: int, scale: int) -> DataFrame:
    """The ``size`` best rows of the same label for each anchor."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {anchor: Best(size) for anchor in shared.value}
        for ids, labels, columns in _batches(batches, scale):
            for anchor, (label, vector) in shared.value.items():
                own = best[anchor]
                at, score = columns.scores(vector, (labels == label) & (ids != anchor), own.floor, np.inf)
                own.add(score, ids[at])
        yield _table(["anchor_id", "positive_id", "positive_score"], [(a, i, s) for a, b in best.items() for i, s in zip(b.ids.tolist(), b.score.tolist())])

    found = rows.mapInArrow(search, "anchor_id bigint, positive_id bigint, positive_score bigint")
    return _top(found, ["anchor_id"], "positive_score", "positive_id", size).drop("rank")


def _negatives(rows: DataFrame, anchors: dict, positives: dict, size: int, percent: int, scale: int) -> DataFrame:
    """The ``size`` best rows of other labels within the window below each positive."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, positives))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, positives = shared.value
        best = {(a, p): Best(size) for a, own in positives.items() for p, _ in own}
        for ids, labels, columns in _batches(batches, scale):
            for anchor, own in positives.items():
                label, vector = anchors[anchor]
                least = min(max(-(-percent * s // 100), best[anchor, p].floor) for p, s in own)
                at, score = columns.scores(vector, labels != label, least, max(s for _, s in own))
                for positive, top in own:
                    fits = (100 * score >= percent * top) & (score <= top)
                    best[anchor, positive].add(score[fits], ids[at[fits]])
        found = [(a, p, i, s) for (a, p), b in best.items() for i, s in zip(b.ids.tolist(), b.score.tolist())]
        yield _table(["anchor_id", "positive_id", "negative_id", "negative_score"], found)

    found = rows.mapInArrow(search, "anchor_id bigint, positive_id bigint, negative_id bigint, negative_score bigint")
    return _top(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", size)


def hard_negatives(
    vectors: DataFrame,
    store: Store,
    every: int = 100,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Hard negatives in ``vectors`` (vec_id, label, vector) for the anchors among them.

    Anchors are the rows whose vec_id is divisible by ``every``.  An anchor's
    positives are the best-scoring other rows of its label; the negatives of a
    positive are the best rows of other labels that score at least ``percent``
    of what it does, and at most as much.  Components count in steps of
    ``1 / scale``, rounded down, so scores are whole numbers and exact.  Equal
    scores go by vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  A positive without such rows is left out.  Rows with a
    null vec_id or label, or a vector that is null or not finite throughout,
    take no part.  Of rows that repeat a vec_id, the smallest by label and
    vector counts.  An empty table gives an empty result.

    Anchors are taken in blocks, each compared with the whole table and written
    to ``store``, so what executors hold at a time stays the same at any size.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("vector"))
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), "vector")
    repeated = store.write("repeated", rows.groupBy("vec_id").count().filter("count > 1"))
    rows, others = split_matches(rows, repeated, "vec_id")
    first = others.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first"))
    rows = rows.unionByName(first.select("vec_id", "first.label", "first.vector"))
    chosen = rows.filter(F.col("vec_id") % every == 0)
    blocks = -(-chosen.count() // block_anchors)
    chosen = store.write("anchors", chosen.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))), partition_by="block")
    for block in range(max(blocks, 1)):
        table = chosen.filter(F.col("block") == block).toArrow()
        own = {}
        if len(table):
            values = matrix(table.column("vector").combine_chunks(), scale).astype("float64")
            own = dict(zip(table.column("vec_id").to_pylist(), zip(table.column("label").to_pylist(), values)))
        found = store.write(f"positives/block={block}", _positives(rows, own, positives, scale))
        windows: dict[int, list] = {}
        for anchor, positive, score in found.toArrow().to_pandas().itertuples(index=False):
            windows.setdefault(anchor, []).append((positive, score))
        mined = _negatives(rows, own, windows, negatives, percent, scale).join(found, ["anchor_id", "positive_id"])
        store.write(f"negatives/block={block}", mined.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score"))
    return store.read("negatives").drop("block")
