"""Blocking and allowing pages by rules on their URLs.

The rules are kept as an array of 64-bit digests in order, beside their full
strings.  Every executor memory-maps the files, so its Python processes share
one copy and read only the parts they probe.  A URL is looked up under each
ending of its host and each start of its path that a rule can have.
"""

from __future__ import annotations

import io
import string

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.sources.store import Store

# Rules sent to every executor; a longer list is joined instead.
MAX_SENT_RULES = 5_000_000


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path with its leading slash, without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_keys(host: str, path: str, lengths: list[int]) -> list[str]:
    """All rules that would fit, the one that wins first: longest in all, then longest host."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))] if host else []
    keys = [(h, path[:n]) for h in hosts for n in lengths if n <= len(path)]
    return [h + p for h, p in sorted(keys, key=lambda k: (-len(k[0]) - len(k[1]), -len(k[0])))]


def _share(store: Store, name: str, array: np.ndarray) -> None:
    """Write ``array`` to the shared folder and have executors fetch it from there."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    fs, path = store._fs_path(store.path(name))
    out = fs.create(path, True)
    out.write(bytearray(buffer.getbuffer()))
    out.close()
    store.spark.sparkContext.addFile(str(path))


class RuleFiles:
    """The digest array and rule strings under names of their own, memory-mapped where they are used."""

    def __init__(self, name: str):
        self.name = name

    def publish(self, store: Store, keys: list[str]) -> None:
        texts = [k.encode() for k in keys]
        digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype="uint64")
        order = np.argsort(digests, kind="stable")
        ends = np.cumsum([0, *(len(texts[i]) for i in order)])
        _share(store, f"{self.name}-digests.npy", digests[order])
        _share(store, f"{self.name}-ends.npy", ends)
        _share(store, f"{self.name}-texts.npy", np.frombuffer(b"".join(texts[i] for i in order), dtype="uint8"))

    def find(self, keys: list[str]) -> np.ndarray:
        """Whether each of ``keys`` is a rule."""
        digests, ends, texts = (np.load(SparkFiles.get(f"{self.name}-{part}.npy"), mmap_mode="r") for part in ("digests", "ends", "texts"))
        encoded = [k.encode("utf-8", "replace") for k in keys]
        wanted = np.array([xxhash.xxh64_intdigest(k) for k in encoded], dtype="uint64")
        first, last = np.searchsorted(digests, wanted, "left"), np.searchsorted(digests, wanted, "right")
        found = np.zeros(len(keys), dtype=bool)
        for i in np.flatnonzero(first < last):
            found[i] = any(texts[ends[at] : ends[at + 1]].tobytes() == encoded[i] for at in range(first[i], last[i]))
        return found


def judge_urls(pages: DataFrame, rules: DataFrame, store: Store, default: str = "allow", max_sent: int = MAX_SENT_RULES) -> DataFrame:
    """The verdict on the url of every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule fits
    its host and all subdomains when the path starts with the rule's; of
    several the longest wins, and of equally long ones that with the longer
    host.  A rule listed with both verdicts blocks.  Returns page_id, host,
    path, rule (host and path, or null) and verdict (``default`` without a rule).

    A null url or one without ``://`` has an empty host and no rule.  Rules
    with a null host, or a path that is neither empty nor starts with a slash, are ignored.  Rows that repeat a page_id are judged each.
    """
    rules = rules.filter("host IS NOT NULL AND (path = '' OR path LIKE '/%')")
    rules = rules.select(F.concat("host", "path").alias("rule"), F.length("path").alias("length"), "verdict")
    rules = store.write("rules", rules.groupBy("rule", "length").agg(F.max("verdict").alias("rule_verdict")))
    lengths = sorted(r[0] for r in rules.select("length").distinct().collect())  # at most as many as a path has characters
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))

    if rules.count() > max_sent:
        candidates = F.pandas_udf(lambda h, p: pd.Series([rule_keys(*x, lengths) for x in zip(h, p)], dtype=object), "array<string>")
        each = urls.select("host", "path").distinct().select("host", "path", F.posexplode(candidates("host", "path")).alias("nth", "rule"))
        fits = each.join(rules.drop("length"), "rule").groupBy("host", "path").agg(F.min(F.struct("nth", "rule", "rule_verdict")).alias("fit"))
        judged = urls.join(fits, ["host", "path"], "left").select("page_id", "host", "path", "fit.rule", "fit.rule_verdict")
    else:
        listed = rules.select("rule", "rule_verdict").toPandas()
        files = {v: RuleFiles(f"{store.root.rsplit('/', 1)[-1]}-{v}") for v in ("allow", "block")}
        for verdict, file in files.items():
            file.publish(store, listed["rule"][listed["rule_verdict"] == verdict].tolist())

        @F.pandas_udf("rule string, rule_verdict string")
        def probe(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
            keys = [rule_keys(h, p, lengths) for h, p in zip(hosts, paths)]
            flat = [k for ks in keys for k in ks]
            verdicts = np.where(files["block"].find(flat), "block", np.where(files["allow"].find(flat), "allow", ""))
            out, at = [], 0
            for ks in keys:
                hit = next((i for i in range(at, at + len(ks)) if verdicts[i]), None)
                out.append((None, None) if hit is None else (flat[hit], str(verdicts[hit])))
                at += len(ks)
            return pd.DataFrame(out, columns=["rule", "rule_verdict"], dtype=object)

        judged = urls.withColumn("fit", probe("host", "path")).select("page_id", "host", "path", "fit.rule", "fit.rule_verdict")
    return judged.withColumn("verdict", F.coalesce("rule_verdict", F.lit(default))).drop("rule_verdict")
