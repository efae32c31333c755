"""Jobs over the corpus tables of a folder: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.byte_pairs import decode_ids, encode_texts, id_arrays, read_vocabulary
from canopy.llm.decontamination import contained_items
from canopy.llm.exact_dedup import exact_duplicates
from canopy.llm.language_id import identify, train
from canopy.llm.mixing import mix
from canopy.llm.secret_scan import KINDS, find_secrets
from canopy.llm.sharding import assign_shards
from canopy.llm.simhash import near_duplicates
from canopy.llm.substring_dedup import remove_repeats
from canopy.llm.url_filter import judge_urls
from canopy.llm.vector_codes import encode_vectors, fit_codebooks
from canopy.llm.warc import read_archives, write_archives
from canopy.session import work_dir
from canopy.sources.store import Store
from canopy.sources.tables import ROW_REF
from canopy.streaming.feeds import read_stream

URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
# One document in so many is kept from training to measure accuracy.
FOLDS = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _store(spark: SparkSession, job: str) -> Store:
    return Store(spark, work_dir(spark, job))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of each document's text, and which one stays."""
    stream = read_stream(spark, folder, "documents").withColumnRenamed(ROW_REF, "locator")
    found = exact_duplicates(_table(spark, folder, "documents"), stream, _store(spark, "exact-copies"))
    return found.withColumnRenamed("digest", "text_sha256")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it reads back from web archives, repeated payloads stored once."""
    path = f"{_store(spark, 'archives').root}/warc"
    write_archives(_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "problem")


def curriculum(spark: SparkSession, folder: str) -> DataFrame:
    """What a training mix takes of each document, and when."""
    mixed = mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "position")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages to crawl or not by the host and path of their URL."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules, _store(spark, "url-rules"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards whose row counts differ by one at most."""
    shards = assign_shards(_table(spark, folder, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of known formats and all spans."""
    found = find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    known = F.filter("findings", lambda f: f["kind"].isin(*KINDS[:3]))
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), _store(spark, "leaks"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere."""
    cut = remove_repeats(_table(spark, folder, "documents"), _store(spark, "passages"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints lie three bits apart at most."""
    groups = near_duplicates(_table(spark, folder, "documents"), _store(spark, "near-copies"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    trees = train(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs, trees).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document, with digests of their ids and of the text they decode to.

    ``tokenizers`` is the folder with the vocabulary, by default what
    ``TOKENIZER_DIR`` names.  Ids are digested as little-endian 32-bit numbers.
    """
    vocabulary = read_vocabulary(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")

    @F.arrow_udf("string")
    def digest(ids: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(own.astype("<u4").tobytes()).hexdigest() for own in id_arrays(ids)], pa.string())

    tokens = decode_ids(encode_texts(_table(spark, folder, "documents"), vocabulary), vocabulary)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digest("ids").alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as four bytes, with the error of that and the errors of its label together."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    books = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.entries.reshape(-1).tolist())).encode()).hexdigest()
    coded = _store(spark, "vector-codes").write("codes", encode_vectors(vectors, books))
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
