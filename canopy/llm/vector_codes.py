"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are fitted by rounds of assigning all vectors and averaging what
each entry got.  All arithmetic is on integers, so results do not depend on how
the table is partitioned.

The nearest entry is found by Orchard's search.  Every entry has a list of the
others sorted by distance.  A vector walks the list of its best entry so far;
when it meets a closer one, it goes on with that one's list.  An entry over
twice as far from the best one as the vector is cannot be closer, nor can any
after it, so the search ends there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers: components times ``scale``, rounded down."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype("float64") * scale)
    if len(flat) and np.abs(flat).max() >= 1 << 31:
        raise ValueError(f"components must be below {(1 << 31) // scale} for exact arithmetic")
    return flat.astype("int64").reshape(len(vectors), -1)


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry, all entries from the nearest (itself) to the farthest, and their squared distances."""
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    near = np.argsort(gaps, axis=1, kind="stable")
    return near, np.take_along_axis(gaps, near, axis=1)


def nearest(points: np.ndarray, entries: np.ndarray, near: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to every point (the first of equally near ones) and its squared distance.

    All points take one step along their lists at a time.
    """
    best = np.zeros(len(points), dtype="int64")
    distance = ((points - entries[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(points), len(entries)), dtype=bool)
    visited[:, 0] = True
    walking, place = np.arange(len(points)), np.zeros(len(points), dtype="int64")
    while len(walking):
        at = best[walking]
        open_ = gaps[at, place] <= 4 * distance[walking]  # squares: twice the distance
        walking, place, at = walking[open_], place[open_], at[open_]
        met = near[at, place]
        place += 1
        new = np.flatnonzero(~visited[walking, met])
        who, met = walking[new], met[new]
        visited[who, met] = True
        away = ((points[who] - entries[met]) ** 2).sum(axis=1)
        closer = (away < distance[who]) | ((away == distance[who]) & (met < best[who]))
        best[who[closer]], distance[who[closer]] = met[closer], away[closer]
        place[new[closer]] = 0
        more = place < len(entries)
        walking, place = walking[more], place[more]
    return best, distance


@dataclass
class Codebooks:
    """``entries`` by part, entry and position within the part, and their neighbour lists."""

    entries: np.ndarray
    scale: int

    def __post_init__(self):
        self.lists = [neighbour_lists(e) for e in self.entries]

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of every part of every vector, and the squared distances summed over parts."""
        parts = np.split(vectors, len(self.entries), axis=1)
        found = [nearest(p, e, *lists) for p, e, lists in zip(parts, self.entries, self.lists)]
        return np.stack([best for best, _ in found], axis=1), sum(distance for _, distance in found)


def _refitted(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the means of the parts they got; entries without any stay."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    parts, size, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row of sums per entry, with the number of parts behind them.
        totals = np.zeros((parts, size, width + 1), dtype="int64")
        for batch in batches:
            rows = matrix(batch.column("vector"), shared.value.scale)
            codes, _ = shared.value.assign(rows)
            for part, own in enumerate(np.split(rows, parts, axis=1)):
                np.add.at(totals[part], codes[:, part], np.pad(own, ((0, 0), (0, 1)), constant_values=1))
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.reshape(-1)[cells])], names=["cell", "total"])

    summed = vectors.select("vector").mapInArrow(add_up, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total"))
    totals = np.zeros(parts * size * (width + 1), dtype="int64")
    for cell, total in summed.collect():  # as many numbers as the codebooks hold, whatever the table's size
        totals[cell] = total
    totals = totals.reshape(parts, size, width + 1)
    count = totals[:, :, width:]
    return Codebooks(np.where(count > 0, totals[:, :, :width] // np.maximum(count, 1), books.entries), books.scale)


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks:
    """Codebooks for ``vectors`` (vec_id, vector), fitted to the whole table.

    They start as the parts of the rows with the smallest vec_id, null last.
    Fewer rows than ``entries`` give smaller codebooks.  All vectors must have
    one length, a multiple of ``parts``; see ``encode_vectors`` for the rest.
    """
    vectors = vectors.filter(usable("vector")).select("vec_id", "vector")
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()
    rows = matrix(first.column("vector").combine_chunks(), scale) if len(first) else np.zeros((0, parts), dtype="int64")
    books = Codebooks(np.stack(np.split(rows, parts, axis=1)), scale)
    for _ in range(rounds if len(first) else 0):
        books = _refitted(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Codes of ``vectors`` (vec_id, vector and any others): ``code``, a byte per part, and ``error``.

    ``error`` is the squared distance to the coded vector, at the codebooks'
    scale.  The other columns stay, apart from the vector.  Rows whose vector
    is null or has a null or infinite component or NaN are left out.  Rows that
    repeat a vec_id, or have none, are coded each.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    @F.pandas_udf("code binary, error bigint")
    def encode(rows: pd.Series) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({"code": [], "error": []})
        codes, error = shared.value.assign(matrix(pa.array(rows), shared.value.scale))
        return pd.DataFrame({"code": [c.tobytes() for c in codes.astype("uint8")], "error": error})

    kept = [F.col(c) for c in vectors.columns if c not in ("vector", "code", "error")]
    return vectors.filter(usable("vector")).withColumn("coded", encode("vector")).select(*kept, "coded.code", "coded.error")
