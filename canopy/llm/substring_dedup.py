"""Long passages that occur more than once, found by prefix doubling.

Every string of ``length`` bytes gets a name by doubling: the name of ``2h``
bytes comes from the names of the two halves, until the names cover the whole
length.  Equal names mean equal strings, so Spark sorts names instead of texts.

Sorting a name for every byte of a corpus would move many times its size.  So
the first round names only anchors: in every string of ``length`` bytes the
run of ``GRAM`` bytes whose name is smallest.  Equal strings have their anchor
at the same place.  All starts that share an anchor make up one stretch of
text, and three cases are left after sorting the anchors:

- an anchor that occurs once: nothing around it repeats;
- a stretch that occurs more than once: all its starts repeat;
- an anchor with several different stretches: their starts are named at full
  length and sorted in a second round, by two independent names each.

A passage that very many documents share would bring as many rows of one name
together.  So each task remembers which names its own rows have settled, and
hands on later rows of such a name under names of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.prefilter import may_match, split_matches
from canopy.sources.store import Store

GRAM = 64
PIECE_BYTES = 1 << 19
_LOW = np.uint64((1 << 24) - 1)
# Names that a task remembers as settled; the most common ones come back soon after they are forgotten.
REMEMBERED = 1 << 16
# Two independent families of names.
_BYTE_NAMES = np.random.default_rng(11).integers(0, 1 << 64, (2, 256), dtype="uint64")
_FACTORS = np.random.default_rng(12).integers(1 << 62, 1 << 64, (2, 3), dtype="uint64") | np.uint64(1)


def _name_pair(first: np.ndarray, second: np.ndarray, family: int = 0) -> np.ndarray:
    """The name of two neighbouring strings together."""
    name = first * _FACTORS[family, 0]
    name += second * _FACTORS[family, 1]
    name ^= name >> np.uint64(32)
    name *= _FACTORS[family, 2]
    name ^= name >> np.uint64(29)
    return name


def names(data: np.ndarray, *lengths: int, family: int = 0) -> list[np.ndarray]:
    """Names of all strings of each of ``lengths`` (growing) in ``data``, by doubling."""
    out, name, h = [], _BYTE_NAMES[family][data], 1
    for length in lengths:
        while 2 * h <= length:
            name, h = _name_pair(name[:-h], name[h:], family), 2 * h
        out.append(name if h == length else _name_pair(name[: len(data) - length + 1], name[length - h :], family))
    return out


class Settled:
    """Pairs of names of which a task has handed on enough rows.  Forgetting some costs rows, not results."""

    def __init__(self) -> None:
        self.first = self.second = np.zeros(0, "uint64")

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        if not len(self.first):
            return np.zeros(len(first), bool)
        at = np.minimum(np.searchsorted(self.first, first), len(self.first) - 1)
        return (self.first[at] == first) & (self.second[at] == second)

    def add(self, first: np.ndarray, second: np.ndarray) -> None:
        if len(self.first) + len(first) <= REMEMBERED:
            first, second = np.concatenate((self.first, first)), np.concatenate((self.second, second))
        self.first, at = np.unique(first[:REMEMBERED], return_index=True)
        self.second = second[at]


def _counted(first: np.ndarray, second: np.ndarray, settled: Settled) -> tuple[np.ndarray, np.ndarray]:
    """How often each pair of names is known to occur, and which rows need no partner to know that it repeats.

    The first row of each pair stands for all of them, unless the task has handed on such a row before.
    """
    _, at, which = np.unique(first, return_index=True, return_inverse=True)
    same = second == second[at][which]  # a row that shares one name only stays on its own
    count = np.where(same, np.bincount(which[same], minlength=len(at))[which], 1)
    known = settled.holds(first, second)
    leads = at[count[at] > 1]
    settled.add(first[leads], second[leads])
    return np.where(known, 2, count), known | same & (at[which] != np.arange(len(first)))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    h = 1
    while 2 * h <= width:
        values, h = np.minimum(values[:-h], values[h:]), 2 * h
    return np.minimum(values[: len(values) - (width - h)], values[width - h :]) if h < width else values


def stretches(data: np.ndarray, inside: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts with a common anchor: first start, last start, anchor name, name of the stretch.

    ``inside`` tells for each start whether its string stays within one text.
    """
    gram, whole = names(data, GRAM, length)
    order = gram & ~_LOW | np.arange(len(gram), dtype="uint64")  # the first of equal names is smallest
    anchor = (_window_minimum(order, length - GRAM + 1) & _LOW).astype("int64")
    anchor[~inside] = -1
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[anchor[first] >= 0], last[anchor[first] >= 0]
    at = anchor[first]
    shape = ((at - first) << 24 | (last - first)).astype("uint64")
    return first, last, gram[at], _name_pair(_name_pair(whole[first], whole[last]), shape)


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a batch in a row, and where each begins and ends."""
    column = batch.column("bytes").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype="int64")[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype="uint8") if data else np.zeros(0, "uint8"), offsets


def _gathered(gram: np.ndarray, stretch: np.ndarray, place: np.ndarray, repeated: Settled, mixed: Settled) -> tuple[np.ndarray, ...]:
    """Grams to sort by, copies, and whether the gram is known to have several stretches.

    A stretch that repeats for sure gets a gram of its own.  So do further
    stretches of a gram once two different ones are handed on: the second round
    names their starts anyway, and finds whatever they share.
    """
    copies, alone = _counted(stretch, gram, repeated)
    rest = np.flatnonzero(~alone)
    rest = rest[np.argsort(gram[rest], kind="stable")]
    own = gram[rest]
    more = mixed.holds(own, own)
    more[2:] |= own[2:] == own[:-2]
    again = np.unique(own[1:][own[1:] == own[:-1]])
    mixed.add(again, again)
    several = np.zeros(len(gram), bool)
    several[rest[more]] = True
    key = np.where(several, _name_pair(gram, stretch), gram)
    return np.where(alone, _name_pair(stretch, place), key), copies, several


def find_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Stretches of all ``texts`` (key, bytes).

    Returns gram, stretch, copies and several (as known so far), key, start and more (starts after the first).
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, mixed = Settled(), Settled()
        for batch in batches:
            data, offsets = _texts(batch)
            keys = batch.column("key").to_numpy()
            for at in range(int(offsets[0]), int(offsets[-1]), PIECE_BYTES):
                piece = data[at : min(at + PIECE_BYTES + length - 1, int(offsets[-1]))]
                if len(piece) < length:
                    continue
                starts = np.arange(at, at + len(piece) - length + 1)
                text = np.searchsorted(offsets, starts, side="right") - 1
                first, last, gram, stretch = stretches(piece, starts + length <= offsets[text + 1], length)
                text = text[first]
                start = first + at - offsets[text]
                gram, copies, several = _gathered(gram, stretch, keys[text].view("uint64") + start.astype("uint64"), repeated, mixed)
                columns = (gram.view("int64"), stretch.view("int64"), copies, several, keys[text], start, (last - first).astype("int32"))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "stretch", "copies", "several", "key", "start", "more"])

    return texts.mapInArrow(find, "gram bigint, stretch bigint, copies bigint, several boolean, key bigint, start bigint, more int")


def _named(parts: list[tuple], repeated: Settled) -> pa.RecordBatch:
    """Starts with their names; those that repeat for sure have a name of their own, or go if nobody asks about them."""
    name, check, key, start, open_ = map(np.concatenate, zip(*parts))
    copies, alone = _counted(name, check, repeated)
    name = np.where(alone, _name_pair(name, key.view("uint64") + start.astype("uint64")), name)
    kept = open_ | ~alone
    columns = (name.view("int64"), check.astype("uint32").view("int32"), copies.astype("int32"), key, start, open_)
    return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in columns], names=["name", "check", "copies", "key", "start", "open"])


def name_starts(texts: DataFrame, length: int) -> DataFrame:
    """Names of every start asked for: ``texts`` has key, bytes and asked (start, more, open).

    Returns name, check (the upper half of an independent name), copies (known so far), key, start and open.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, parts, size = Settled(), [], 0
        for batch in batches:
            data, offsets = _texts(batch)
            for i, (key, asked) in enumerate(zip(batch.column("key").to_pylist(), batch.column("asked"))):
                text = data[offsets[i] : offsets[i + 1]]
                starts, more, open_ = (asked.values.field(f).to_numpy(zero_copy_only=False) for f in ("start", "more", "open"))
                for at in np.unique(starts // PIECE_BYTES) * PIECE_BYTES:
                    own = starts // PIECE_BYTES == at // PIECE_BYTES
                    count = more[own].astype("int64") + 1
                    every = np.repeat(starts[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
                    piece = text[at : every.max() + length]
                    name, check = (names(piece, length, family=f)[0][every - at] for f in (0, 1))
                    parts.append((name, check >> np.uint64(32), np.full(len(every), key), every, np.repeat(open_[own], count)))
                    size += len(every)
                    if size >= PIECE_BYTES:
                        yield _named(parts, repeated)
                        parts, size = [], 0
        if parts:
            yield _named(parts, repeated)

    return texts.mapInArrow(find, "name bigint, check int, copies int, key bigint, start bigint, open boolean")


def _covered(spans: list, size: int) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    edges = np.zeros(size + 1, dtype="int64")
    np.add.at(edges, [s["start"] for s in spans], 1)
    np.add.at(edges, [s["end"] for s in spans], -1)
    inside = np.concatenate(([False], np.cumsum(edges)[:-1] > 0, [False]))
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return [(int(a), int(b)) for a, b in zip(turns[::2], turns[1::2])]


def remove_repeats(docs: DataFrame, store: Store, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    ``docs`` has doc_id and text; texts count as UTF-8 bytes and strings never
    cross texts, but may repeat within one.  All occurrences go, the first
    too.  Returns doc_id, n_bytes, removed (array of start and end, in bytes,
    end exclusive) and kept (binary: a cut may fall inside a character).

    A null text is empty, and texts shorter than ``length`` lose nothing.
    Rows that repeat a doc_id are texts of their own, and so are rows without one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes")).withColumn("key", F.xxhash64("doc_id", "bytes"))
    long_texts = texts.filter(F.length("bytes") >= length).select("key", "bytes")

    same = Window.partitionBy("gram", "stretch")
    gram = Window.partitionBy("gram")
    found = (
        find_anchors(long_texts, length)
        .withColumn("copies", F.sum("copies").over(same))
        .withColumn("nth", F.row_number().over(same.orderBy("key", "start")))
        .withColumn("several", F.col("several") | (F.min("stretch").over(gram) != F.max("stretch").over(gram)))
        .filter("copies > 1 OR several")
        .select("key", "start", "more", (F.col("copies") == 1).alias("open"), (F.col("several") & (F.col("nth") == 1)).alias("ask"))
    )
    found = store.write("found", found)

    asks = found.filter("ask")
    asked = asks.groupBy("key").agg(F.collect_list(F.struct("start", "more", "open")).alias("asked"))
    named = name_starts(may_match(long_texts, asks, "key").join(asked, "key").select("key", "bytes", "asked"), length)
    repeated = named.withColumn("copies", F.sum("copies").over(Window.partitionBy("name", "check"))).filter("open AND copies > 1")

    spans = found.filter("NOT open").select("key", "start", (F.col("start") + F.col("more") + length).alias("end"))
    spans = spans.union(repeated.select("key", "start", F.col("start") + length))
    spans = store.write("spans", spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    @F.pandas_udf("removed array<struct<start: bigint, end: bigint>>, kept binary")
    def cut(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(data, spans):
            gone = _covered(own, len(text))
            edges = [0, *(e for span in gone for e in span), len(text)]
            out.append(([{"start": a, "end": b} for a, b in gone], b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(out, columns=["removed", "kept"], dtype=object)

    clear, unsure = split_matches(texts, spans, "key")
    unsure = unsure.join(spans, "key", "left").withColumn("cut", cut("bytes", F.coalesce("spans", F.array())))
    whole = F.array().cast("array<struct<start: bigint, end: bigint>>").alias("removed")
    n_bytes = F.length("bytes").cast("long").alias("n_bytes")
    clear = clear.select("doc_id", n_bytes, whole, F.col("bytes").alias("kept"))
    return clear.unionByName(unsure.select("doc_id", n_bytes, "cut.removed", "cut.kept"))
