"""From raw documents to shards for training, stage by stage.

Every stage takes the documents its predecessor kept and returns those it
keeps, with all their columns.  Stages are written as Parquet and read again,
so a failure costs the running stage only.

Documents are told apart by where they are stored, not by doc_id, so rows that
repeat a doc_id or have none are documents like any other.  That also carries
the training order: mixing writes documents in the order in which they are to
be read, and sharding numbers them in the order in which they are stored.  All
stages but the first need documents that were read from files.  An empty table
passes every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm import language_id
from canopy.llm.decontamination import contained_items
from canopy.llm.mixing import reading_turns
from canopy.llm.prefilter import without
from canopy.llm.sharding import assign_shards
from canopy.llm.simhash import near_duplicates
from canopy.session import work_dir
from canopy.sources.store import Store

# Documents in a row whose slots are numbered together.
STRETCH_ROWS = 100_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages, or in any if none is labelled; texts without a letter go."""
    trees = language_id.train(docs)
    if not trees.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judged = language_id.language(F.col("text"), trees, spark)
    return docs.filter(judged["lang_pred"] != language_id.UNKNOWN)


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document whole as ``row``, with its number in the order in which they are stored as ``nth``."""
    rows = docs.select(F.struct("*").alias("row"), "_metadata.file_name", "_metadata.row_index")
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file_name").count().select("file_name", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    # One row per file: no more than Spark's driver lists to read them.
    return rows.join(F.broadcast(files), "file_name").select("row", (F.col("before") + F.col("row_index")).alias("nth"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    rows = _numbered(docs).withColumn("key", F.struct("row.doc_id", "nth"))
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), Store(spark, work_dir(spark, "pipeline-near-copies")))
    dropped = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("key"))
    return without(rows, dropped, "key").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = _numbered(docs)
    leaks = contained_items(rows.select(F.col("nth").alias("doc_id"), "row.text"), benchmark, Store(spark, work_dir(spark, "pipeline-leaks")))
    return without(rows, leaks.select(F.col("doc_id").alias("nth")), "nth").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix reads them, in training order.

    The last turn of a source ends where its target is met; that document
    stays whole if at least half of its words are taken.
    """
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    turns = reading_turns(rows, keep=["row"]).select("doc_id", "size", "row", F.explode("turns").alias("turn")).filter("turn.words * 2 >= size")
    order = ("turn.position", "doc_id")
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows with the shard and the slot in it that each is written to.

    Slots follow the order in which the documents are stored.  The copies of a
    document have places of their own on the ring.
    """
    rows = _numbered(docs)
    placed = assign_shards(rows.select(F.col("nth").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("nth"), "shard")
    placed = Store(spark, work_dir(spark, "pipeline-shards")).write("shards", placed.withColumn("stretch", F.floor(F.col("nth") / STRETCH_ROWS)))
    stretches = placed.groupBy("shard", "stretch").count()
    earlier = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    within = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("nth")) - 1
    slots = placed.withColumn("within", within).join(stretches.select("shard", "stretch", before), ["shard", "stretch"])
    slots = slots.select("nth", F.struct("shard", (F.col("before") + F.col("within")).alias("slot")).alias("place"))

    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return rows.join(slots, "nth").select(*others, "place.*").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` of a folder through all stages."""
    store = Store(spark, work_dir(spark, "corpus"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs
