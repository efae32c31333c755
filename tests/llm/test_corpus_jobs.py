"""Archives, URL rules, mixing, language ID and the whole pipeline on small tables."""

from __future__ import annotations

import gzip

import corpus_pipeline
import plain
import pytest
from pyspark.sql import functions as F

from canopy.llm import language_id
from canopy.llm.mixing import mix
from canopy.llm.url_filter import judge_urls
from canopy.llm.warc import inflated, payload_digest, read_archives, write_archives

PAGES = [
    (1, "http://a.org/x y", "<p>é</p>"),
    (2, None, "<p>é</p>"),
    (3, "http://b.org/%20", None),
    (4, "u\r\nWARC-Type: x", ""),
    (None, "http://c.org", "<p>é</p>"),
    (5, "http://d.org", "x\r\n\r\n" * 200_000),
]


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    write_archives(pages, f"{scratch}/warc")
    found = {r.page_id: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert len(found) == len(PAGES) and all(r.problem is None for r in found.values())
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: 4, 4: None, None: None, 5: None}
    for page_id, _, html in PAGES:
        payload, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), payload_digest(payload))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload


def test_each_record_is_a_gzip_member():
    members = [gzip.compress(b"a" * 200_000), gzip.compress(b"b")]
    assert list(inflated(b"".join(members))) == [b"a" * 200_000, b"b"]
    with pytest.raises(EOFError):
        list(inflated(members[0][:-4]))


def test_small_payloads_are_stored_each(spark, scratch):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab")], "page_id bigint, url string, html string")
    write_archives(pages, f"{scratch}/warc", min_bytes=3)
    assert {r.record_type for r in read_archives(spark, f"{scratch}/warc").collect()} == {"response"}


def test_each_html_of_a_repeated_page_is_stored(spark, scratch):
    pages = spark.createDataFrame([(1, None, "copied"), (1, None, "unique"), (2, None, "copied")], "page_id bigint, url string, html string")
    write_archives(pages, f"{scratch}/warc")
    found = [(r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in read_archives(spark, f"{scratch}/warc").collect()]
    assert sorted(found, key=str) == [(1, 2, None), (1, None, b"unique"), (2, None, b"copied")]


def test_archives_of_other_writers(spark, scratch):
    """Records made up for this test: optional fields left out, a wrong digest, and a file cut off inside a record."""

    def record(head: str, block: bytes) -> bytes:
        return gzip.compress(f"WARC/1.0\r\n{head}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")

    http = "Content-Type: application/http;msgtype=response"
    records = [
        record("WARC-Type: warcinfo\r\nContent-Type: application/warc-fields", b"software: x\r\n"),
        record(f"warc-type:response\r\nWARC-Record-ID: <urn:uuid:1-2>\r\n{http}", b"HTTP/1.1 200 OK\r\nServer: y\r\n\r\nbody"),
        record(f"WARC-Type: revisit\r\n{http}", b"HTTP/1.1 304 Not Modified\r\n\r\n"),
        record(f"WARC-Type: response\r\nWARC-Payload-Digest: sha1:AAAA\r\n{http}", b"HTTP/1.1 200 OK\r\n\r\nchanged"),
        gzip.compress(b"WARC/1.0\r\nWARC-Type: metadata\r\n\r\nunframed\r\n\r\n"),
    ]
    with open(f"{scratch}/crawl.warc.gz", "wb") as file:
        file.write(b"".join(records) + records[0][:-9])
    with open(f"{scratch}/other.warc.gz", "wb") as file:
        file.write(b"no archive")
    found = read_archives(spark, scratch).collect()
    whole = [(r.record_type, r.payload and bytes(r.payload), r.payload_bytes, r.problem is None) for r in found if r.record_type]
    assert whole == [
        ("warcinfo", b"software: x\r\n", 13, True),
        ("response", b"body", 4, True),
        ("revisit", None, None, True),
        ("response", b"changed", 7, False),
        ("metadata", b"unframed", 8, False),
    ]
    assert all(r.page_id is None for r in found)
    assert [r.problem.startswith("the rest of the file can't be read") for r in found if not r.record_type] == [True, True]


URLS = {
    "http://x.example.com/de/1?q": ("example.com/de/", "block"),
    "https://EXAMPLE.com/de": (None, "allow"),
    "http://badexample.com/de/": (None, "allow"),
    "http://a.b.net/": ("net/", "block"),
    "http://example.net/en/x": ("example.net/en/", "allow"),
    "http://example.net": (None, "allow"),
    "no scheme": (None, "allow"),
    None: (None, "allow"),
}


@pytest.mark.parametrize("max_sent", [100, 0])
def test_longest_url_rule_wins(spark, store, max_sent):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("example.com", "/de/", "allow"), (None, "/", "block"), ("com", "x", "block")]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id bigint, url string, rule string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), store, max_sent=max_sent)
    assert [(r.rule, r.verdict) for r in sorted(found.collect())] == list(URLS.values())


def test_mix_meets_targets(docs, texts, none):
    found = mix(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken = {}, {}
    for r in found:
        assert r.size == plain.word_total(dict(texts)[r.doc_id]) and 0 <= r.taken <= 3 * r.size
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    assert taken == pytest.approx(plain.targets(sizes), abs=1)
    assert sorted(found) == sorted(mix(docs).collect())
    assert [r.position for r in found] == sorted(r.position for r in found)
    assert mix(none).isEmpty()


def test_a_rising_source_comes_later(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.concat(F.lit("s"), F.col("id") % 2).alias("source"))
    mean = {r.source: r.t for r in mix(docs, weights=(1, 1), slopes=(-0.9, 0.9)).groupBy("source").agg(F.avg("position").alias("t")).collect()}
    assert mean["s0"] == pytest.approx(0.35, abs=0.03) and mean["s1"] == pytest.approx(0.65, abs=0.03)


def test_languages_on_held_out_texts(spark, none):
    import random

    rng = random.Random(3)
    words = {"aa": ["the", "of", "and", "house"], "bb": ["der", "und", "straße", "haus"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(200) for lang in ("aa" if i % 2 else "bb",)]
    labelled = spark.createDataFrame(rows[:150] + [(900, None, "aa"), (901, "x", None)], "doc_id bigint, text string, lang string")
    trees = language_id.train(labelled)
    asked = [(i, t) for i, t, _ in rows[150:]] + [(900, None), (901, ""), (902, "12 .!"), (None, "the house")]
    found = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(asked, "doc_id bigint, text string"), trees).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[150:])
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (900, 901, 902)) and found[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.identify(labelled, language_id.train(none)).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_code_lengths_are_exact(spark):
    """Costs of all next bytes sum to at most one in probability, and a seen byte costs its escape and count."""
    trees = language_id.train(spark.createDataFrame([(1, "ab" * 50, "z")], "doc_id bigint, text string, lang string"))
    base = int(trees.symbols.max()) + 1
    mass = (2.0 ** -trees.costs.astype(float)).reshape(-1, base).sum(axis=1)
    assert (mass <= 1.001).all()
    first, second = trees.code_lengths([b"ab" * 10, b"ba" * 10])[:, 0]
    assert first < second < 20


def test_texts_stay_if_no_language_is_labelled(spark, scratch):
    docs = spark.createDataFrame([(1, "one é", None), (2, "12 .!", None), (3, None, None)], "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()] == [1]


@pytest.mark.parametrize("rows", [[(1, "ab", "x"), (2, "cd", "y")], [(1, None, "x"), (2, "", "x"), (3, "abab", "y")], [(1, None, "x")]])
def test_little_text_teaches_little(spark, scratch, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    trees = language_id.train(docs)
    assert trees.languages == sorted({lang for _, text, lang in rows if text})
    known = {r.doc_id: r.lang_pred for r in language_id.identify(docs, trees).collect()}
    assert known == {i: lang if text else "und" for i, text, lang in rows}
    assert corpus_pipeline.keep_known_languages(spark, docs, scratch).count() == sum(bool(text) for _, text, _ in rows)


def _written(spark, rows, path, order=None):
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _bucket int")
    (df.orderBy(order) if order else df.repartition(3)).write.parquet(path)
    return spark.read.parquet(path)


def test_near_copies_leave_row_by_row(spark, scratch):
    """Rows that share a doc_id or have none stay if their text is their own."""
    rows = [(1, "a b c d e", "s", 1), (1, "f g h i j", "s", 2), (None, "k l m n o", "s", 3), (None, "p q r s t", "s", 4), (2, "A b c d e", "s", 5), (3, "a b c d e", "s", 6)]
    kept = corpus_pipeline.drop_near_duplicates(spark, _written(spark, rows, f"{scratch}/docs"), scratch)
    assert sorted(r._bucket for r in kept.collect()) == [1, 2, 3, 4]


def test_shards_keep_the_training_order(spark, scratch, monkeypatch):
    """Slots follow the mix's positions, and the copies of a document lie apart."""
    monkeypatch.setattr(corpus_pipeline, "STRETCH_ROWS", 100)
    rows = [(i, f"w{i} x y", "ab"[i % 10 == 0], i) for i in range(1200)]
    docs = _written(spark, rows, f"{scratch}/docs")
    turns = corpus_pipeline.reading_turns(docs).collect()
    positions = sorted((t.position, r.doc_id) for r in turns for t in r.turns if t.words * 2 >= r.size)
    corpus_pipeline.mix_sources(spark, docs, scratch).write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    sharded = corpus_pipeline.shard(spark, mixed, scratch).collect()
    assert sorted(r.doc_id for r in sharded) == sorted(i for _, i in positions)
    places = {}
    for n in range(8):
        own = [r for r in sorted(sharded, key=lambda r: r.slot) if r.shard == n]
        assert [r.slot for r in own] == list(range(len(own)))
        order = iter(positions)  # the shard is a subsequence of the training order
        assert all(any(i == r.doc_id for _, i in order) for r in own)
        for r in own:
            places.setdefault(r.doc_id, []).append((n, r.slot))
    repeated = [p for p in places.values() if len(p) > 1]
    assert len(repeated) > 50 and all(abs(a[1] - b[1]) > 5 for p in repeated for a in p for b in p if a < b and a[0] == b[0])
    assert sum(len({n for n, _ in p}) > 1 for p in repeated) > len(repeated) / 2


@pytest.mark.parametrize("rows", ["docs", "none"])
def test_pipeline_stages(spark, request, scratch, rows):
    docs = request.getfixturevalue(rows)
    docs.write.parquet(f"{scratch}/documents.parquet")
    leak = docs.filter("doc_id = 3").select(F.lit(1).cast("long").alias("item_id"), "text")
    leak.write.parquet(f"{scratch}/benchmark.parquet")
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        store_path = f"{scratch}/{name}"
        stage(spark, kept, scratch).write.parquet(store_path)
        last, kept = kept, spark.read.parquet(store_path)
        if name != "sharding":
            assert kept.columns == docs.columns
        if name in ("near_duplicates", "decontamination"):
            assert kept.count() == kept.select("doc_id").distinct().count() <= last.count()
        if name == "decontamination" and rows == "docs":
            assert kept.filter("doc_id = 3").isEmpty() and last.count() == kept.count() + 1
    assert set(kept.columns) == {*docs.columns, "shard", "slot"}
    assert kept.select("shard", "slot").distinct().count() == kept.count()
