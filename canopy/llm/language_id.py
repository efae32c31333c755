"""Language of a text by prediction by partial matching (PPM) over bytes.

Each language has a tree of byte contexts up to three bytes long with counts
of the bytes that followed.  A byte is coded in the longest context that has
seen it; each context that has not costs an escape (method C: a context seen
``n`` times with ``d`` different bytes escapes with probability d / (n + d)).
Below the empty context all 256 bytes are alike.  The counts are frozen after
training, so every byte has one exact code length per context and language,
and the text goes to the language with the shortest code.

The trees are laid out as two tables for the lookup: one leads from the last
three bytes to the longest context that any language has seen, the other has
the code length of each byte there in every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = 3
UNKNOWN = "und"
# Documents of each language that the trees are counted from, about.
TRAINING_DOCS = 1000
# Contexts seen less often than this in all languages together are not kept.
MIN_SEEN = 4
# Bytes of evidence that a score rests on, so that a long text is not certain by its length alone.
EVIDENCE_BYTES = 100


@dataclass
class Trees:
    """Frozen context trees of all languages."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; bytes never seen in training share the last symbol
    contexts: np.ndarray  # last three symbols -> context
    costs: np.ndarray  # (context * symbols + symbol) -> bits in each language

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes in each language."""
        out = np.zeros((len(texts), len(self.languages)))
        base = int(self.symbols.max()) + 1
        start = int(self.symbols[ord("\n")])
        for i, text in enumerate(texts):
            codes = np.concatenate(([start] * ORDER, self.symbols[np.frombuffer(text, dtype="uint8")]))
            for at in range(0, len(text), 1 << 16):
                part = codes[at : at + (1 << 16) + ORDER].astype("int32")
                context = self.contexts[(part[:-3] * base + part[1:-2]) * base + part[2:-1]]
                out[i] += self.costs[context * base + part[3:]].sum(axis=0, dtype="float64")
        return out


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each run of four bytes occurs in each language: ``docs`` has lang and text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams = []
                for text in texts:
                    b = np.frombuffer(b"\n" * ORDER + text.encode("utf-8", "replace"), dtype="uint8").astype("int64")
                    grams.append(((b[:-3] << 8 | b[1:-2]) << 8 | b[2:-1]) << 8 | b[3:])
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})

    counted = docs.select("lang", "text").mapInPandas(count, "lang string, gram bigint, n bigint")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _tree_costs(grams: np.ndarray, n: np.ndarray, base: int, nodes: list[np.ndarray]) -> np.ndarray:
    """Code length of every symbol in each context of ``nodes`` (by depth, shortest first) for one language."""
    parent = np.full((1, base), np.log2(256))
    tables = []
    for depth, keys in enumerate(nodes):
        counts = np.zeros((len(keys), base))
        context = grams // base % base**depth
        row = np.minimum(np.searchsorted(keys, context), len(keys) - 1)
        kept = keys[row] == context
        np.add.at(counts, (row[kept], grams[kept] % base), n[kept])
        if depth:
            parent = tables[-1][np.searchsorted(nodes[depth - 1], keys % base ** (depth - 1))]
        total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        seen = total > 0
        whole = np.maximum(total + kinds, 1)
        escape = np.where(seen, -np.log2(np.maximum(kinds, 1) / whole), 0)
        tables.append(np.where(counts > 0, -np.log2(np.maximum(counts, 1) / whole), parent + escape))
    return np.concatenate(tables)


def train(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> Trees:
    """Context trees of every language in ``labelled`` (doc_id, text, lang).

    Counts come from about ``docs_per_language`` documents of each language,
    chosen by a hash of doc_id, so the trees stay the same size however large
    the corpus is.  Null languages and null texts teach nothing, and a language
    with no other texts is not learned.  With little text the trees stay
    shallow, down to counts of single bytes without any context.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text != ''")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Trees([], np.zeros(256, dtype="uint8"), np.zeros(1, dtype="int32"), np.zeros((1, 0), dtype="float32"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    keep = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, docs_per_language / n)]), F.col("lang"))
    counted = gram_counts(labelled.filter(draw < keep)).toPandas()

    grams = counted["gram"].to_numpy("int64")
    present = np.unique(np.concatenate([*(grams >> s & 255 for s in (0, 8, 16, 24)), [ord("\n")]]))
    symbols = np.full(256, len(present), dtype="int32")
    symbols[present] = np.arange(len(present))
    base = len(present) + 1
    spelled = np.zeros(len(grams), dtype="int64")
    for shift in (24, 16, 8, 0):
        spelled = spelled * base + symbols[grams >> shift & 255]
    nodes = [np.zeros(1, dtype="int64")]
    for depth in range(1, ORDER + 1):
        keys, which = np.unique(spelled // base % base**depth, return_inverse=True)
        keys = keys[np.bincount(which, counted["n"]) >= MIN_SEEN]
        if not len(keys):  # nor is any longer context seen often enough
            break
        nodes.append(keys)

    contexts = np.zeros(base**ORDER, dtype="int32")
    first = 1
    for depth in range(1, len(nodes)):  # longer contexts overwrite shorter ones
        longer = base ** (ORDER - depth)
        every = (np.arange(longer)[:, None] * base**depth + nodes[depth][None, :]).reshape(-1)
        contexts[every] = np.tile(np.arange(first, first + len(nodes[depth])), longer)
        first += len(nodes[depth])

    languages, costs = sorted(sizes), []
    for language in languages:
        own = (counted["lang"] == language).to_numpy()
        costs.append(_tree_costs(spelled[own], counted["n"].to_numpy()[own], base, nodes).reshape(-1))
    return Trees(languages, symbols, contexts, np.stack(costs, axis=1).astype("float32"))


def language(text: Column, trees: Trees, spark: SparkSession) -> Column:
    """Language of a text as a struct of lang_pred and score (see ``identify``)."""
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series, letters: pd.Series) -> pd.DataFrame:
        trees = shared.value
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        known = letters.to_numpy(bool)
        if trees.languages and known.any():
            encoded = [t.encode("utf-8", "replace") for t in texts[known]]
            bits = trees.code_lengths(encoded)
            evidence = bits * np.array([[min(len(t), EVIDENCE_BYTES) / len(t)] for t in encoded])
            likely = np.exp2(evidence.min(axis=1, keepdims=True) - evidence)
            out.loc[known, "lang_pred"] = np.array(trees.languages, dtype=object)[bits.argmin(axis=1)]
            out.loc[known, "score"] = 1 / likely.sum(axis=1)
        return out

    return judge(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify(docs: DataFrame, trees: Trees) -> DataFrame:
    """Language of every whole text of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred and score: the probability of that language
    among those learned, at the text's bits per byte.  A null text, one
    without a letter, and any text when nothing was learned are ``und`` with
    score 0.  Rows that repeat a doc_id, or have none, are judged each.
    """
    judged = docs.select("doc_id", language(F.col("text"), trees, docs.sparkSession).alias("judged"))
    return judged.select("doc_id", "judged.lang_pred", "judged.score")
