"""Byte-level BPE: texts to token ids and back, by the merge ranks of a public vocabulary.

A text is cut by a pattern, and in each piece the two neighbours whose bytes
together have the lowest rank are merged until none can be; of equal ranks the
leftmost pair goes first.  Looking for that pair by scanning takes time that
grows with the square of the piece, which hurts where a piece is a line of
thousands of letters.  So the pairs wait in a queue with one bucket per rank,
and bitmaps over the buckets lead to the lowest one in a few steps.  Pieces
don't affect each other, so all new pieces of a batch share one queue, and
numpy merges what a bucket holds at once.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabularies cut a text: endings of English contractions, words, numbers, signs and spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ranks that one word of the lower bitmap covers.
WORD = 256
# A queue takes pieces until they have so many bytes.
QUEUE_BYTES = 1 << 20
# Texts are encoded together until they have so many characters.
BLOCK_LENGTH = 1 << 22
# Pieces are remembered with their ids until they are so many, or have so many ids.
KEPT_PIECES, KEPT_IDS = 1 << 18, 1 << 22


class _Numbers(dict):
    """Numbers pieces from 0 in the order in which they are first looked up."""

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        return number


class _Pieces:
    """Pieces met so far: those of number n have the ``ids`` from ``ends[n]`` to ``ends[n + 1]``."""

    def __init__(self):
        self.numbers = _Numbers()
        self.ids, self.ends = np.zeros(0, dtype="int32"), np.zeros(1, dtype="int64")

    def ids_of(self, numbers: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these numbers, one after the other."""
        begin, size = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        shift = begin - np.cumsum(size) + size
        return self.ids[np.repeat(shift, size) + np.arange(size.sum())]


@dataclass
class Vocabulary:
    """Tokens by rank; a token's id is its rank.  Every single byte must be a token."""

    ranks: dict[bytes, int]
    pattern: str = PATTERN

    def __post_init__(self):
        ranks = self.ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.cut = regex.compile(self.pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype="int64")
        self.gap = max(self.tokens) + 1  # stands between pieces and merges with nothing
        pairs = {}
        for token, rank in ranks.items():
            for at in range(1, len(token)):
                left, right = ranks.get(token[:at]), ranks.get(token[at:])
                if left is not None and right is not None:
                    pairs[left * (self.gap + 1) + right] = rank
        self.pairs = np.array(sorted(pairs), dtype="int64")
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], dtype="int64")
        self.met = _Pieces()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of what each pair of neighbours merges into, -1 if that is no token."""
        pair = left * (self.gap + 1) + right
        at = np.minimum(self.pairs.searchsorted(pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], -1)

    def merged(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, one after the other, and how many each has.

        Tokens are a linked list: each start knows its ``token`` and the starts
        ``before`` and ``after`` it.  ``waiting`` has the rank of the pair that
        begins at a start, ``buckets`` the starts by rank.  A bit of ``words`` tells
        whether a bucket holds anything, a bit of ``top`` whether a word has a
        bit, so the first set bit of each leads to the lowest rank.

        In a trained vocabulary a merge never makes a pair of a lower rank than
        its own, so a bucket can be emptied at once.
        """
        sizes = np.fromiter(map(len, pieces), dtype="int64", count=len(pieces))
        size = int(sizes.sum()) + len(pieces) + 1
        token = np.full(size, self.gap, dtype="int64")
        piece = np.repeat(np.arange(len(pieces)), sizes)
        token[np.arange(1, len(piece) + 1) + piece] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype="uint8")]
        before, after = np.arange(-1, size - 1), np.arange(1, size + 1)
        waiting = np.append(self._rank(token[:-1], token[1:]), -1)

        order = np.argsort(waiting, kind="stable").astype("int32")
        order = order[np.count_nonzero(waiting < 0) :]
        present, firsts = np.unique(waiting[order], return_index=True)
        buckets = {r: array("i", own.tobytes()) for r, own in zip(present.tolist(), np.split(order, firsts[1:]))}
        words: dict[int, int] = {}
        for rank in buckets:
            words[rank // WORD] = words.get(rank // WORD, 0) | 1 << rank % WORD
        top = sum(1 << word for word in words)
        while top:
            word = (top & -top).bit_length() - 1
            bits = words[word]
            rank = word * WORD + (bits & -bits).bit_length() - 1
            words[word] = bits & (bits - 1)
            if not words[word]:
                top &= top - 1
            first = np.unique(np.frombuffer(buckets.pop(rank), dtype="int32"))
            first = first[waiting[first] == rank]  # of the others, a neighbour was merged meanwhile
            chained = after[first[:-1]] == first[1:]
            if chained.any():  # as in a row of equal letters: every other pair, from the left
                at = np.arange(len(first))
                first = first[(at - np.maximum.accumulate(np.where(np.append(False, chained), 0, at))) % 2 == 0]
            second = after[first]
            end = after[second]
            token[first], token[second], waiting[second] = rank, -1, -1
            after[first], before[end] = end, first
            asked = np.concatenate((before[first], first))
            waiting[asked] = ranks = self._rank(token[asked], token[after[asked]])
            for new, start in zip(ranks.tolist(), asked.tolist()):
                if new < 0:
                    continue
                if new not in buckets:
                    if new < rank:
                        raise ValueError(f"token {new} is made of token {rank}, which ranks after it")
                    buckets[new], word = array("i"), new // WORD
                    words[word] = words.get(word, 0) | 1 << new % WORD
                    top |= 1 << word
                buckets[new].append(start)
        left = token[token >= 0]
        return left[left < self.gap].astype("int32"), np.diff(np.flatnonzero(left == self.gap)) - 1

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, one after the other, and where those of each begin and end."""
        ids, sizes, block, length = [np.zeros(0, dtype="int32")], [0], [], 0
        for text in chain(texts, [None]):
            if text is not None:
                block.append(np.fromiter(map(self.met.numbers.__getitem__, self.cut(text)), dtype="int32"))
                length += len(text)
            if text is None or length > BLOCK_LENGTH:
                self._merge_new()
                for numbers in block:
                    ids.append(self.met.ids_of(numbers))
                    sizes.append(len(ids[-1]))
                block, length = [], 0
                if len(self.met.numbers) > KEPT_PIECES or len(self.met.ids) > KEPT_IDS:
                    self.met = _Pieces()
        return np.concatenate(ids), np.cumsum(sizes)

    def _merge_new(self) -> None:
        """Find the ids of pieces that have a number but no ids yet."""
        met, queue, queued = self.met, [], 0
        ids, counts = [met.ids], [np.diff(met.ends)]
        for piece in chain(islice(met.numbers, len(met.ends) - 1, None), [None]):
            if queue and (piece is None or queued > QUEUE_BYTES):
                own, count = self.merged(queue)
                ids.append(own)
                counts.append(count)
                queue, queued = [], 0
            if piece is not None:
                queue.append(piece.encode("utf-8", "replace"))
                queued += len(queue[-1])
        met.ids, met.ends = np.concatenate(ids), np.cumsum(np.append(0, np.concatenate(counts)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


def read_vocabulary(path: str, pattern: str = PATTERN) -> Vocabulary:
    """The vocabulary in a rank file: a line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Vocabulary(ranks, pattern)


def id_arrays(ids: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each row as a numpy array, none for a null."""
    for row in ids:
        yield row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, dtype="int32")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text): doc_id and ids (array).

    Strings that other tools treat as special tokens are ordinary text.  A null
    or empty text has no ids.  A text of any length is encoded as one.  Rows
    that repeat a doc_id, or have none, are encoded each, and an empty table
    gives an empty result.  The vocabulary reaches every executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = shared.value.encode(t.as_py() or "" for t in texts)
        return pa.ListArray.from_arrays(ends.astype("int32"), ids)

    # Spark repeats a deterministic function for every column that uses its result.
    return docs.select("doc_id", encode.asNondeterministic()("text").alias("ids"))


def decode_ids(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` (with ids) and the bytes they stand for, as column ``bytes``.

    Null or no ids give no bytes.  An id that the vocabulary lacks fails the job.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(own.tolist()) for own in id_arrays(ids)], pa.binary())

    return tokens.withColumn("bytes", decode("ids"))
