"""Streaming jobs: the change feed and observation rows read as streams.

Every stream reads a sheet table as a file stream (new files arriving in the
folder are picked up on the next trigger) and keeps its progress and state in
a checkpoint folder, so a stopped job restarts where it left off.  Each batch
writes its own rows as Parquet under its batch id: a batch replayed after a crash
rewrites exactly the output it wrote before, so every row counts once.  Where
batches update a row, the reader takes the last of its states.

- ``latest_changes``: the latest change per (sheet, target_id), by event time
  then sequence number, kept with a streaming ``max_by`` aggregate (a late
  edit that arrives after a newer one never replaces it).
- ``hourly_changes``: distinct changes per hour of event time, sheet and op;
  redeliveries are dropped by a streaming de-duplication on ``change_seq``.
- ``editing_sessions``: changes of a sheet with gaps under 30 minutes, kept as
  session windows in the state.
- ``undone_edits``: each change is stored once; the history of a row is put in
  order on reading, so late edits take their place.
- ``stream_ingest``: observation rows ingested batch by batch against the
  stored dimensions; verdicts and facts are appended per batch.

The de-duplication state keeps every change sequence number seen, so results
are exact however late an edit comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canopy import schema as S
from canopy.operators.observations import Dimensions, ingest
from canopy.sources.store import Store
from canopy.sources.tables import ROW_REF, parquet_row_ref, table_path


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Sheet table ``name`` of ``folder`` as a file stream (with its row reference).

    A sheet table that is a folder of Parquet parts is streamed part by part:
    parts added to it later are read on a later trigger.  A sheet table that
    is one file is read as the one file of that name in ``folder``.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return df.withColumn(ROW_REF, parquet_row_ref(name))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch(name: str, batch_id: int) -> str:
    return f"{name}/batch={batch_id}"


def _written(store: Store, name: str, schema: str | StructType, before: int | None = None) -> DataFrame:
    """Rows of all batches written to ``name`` so far, or of those before batch ``before``."""
    done = [int(n.removeprefix("batch=")) for n in store.names(name) if n.startswith("batch=")]
    paths = [store.path(_batch(name, n)) for n in done if before is None or n < before]
    if not paths:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.option("basePath", store.path(name)).parquet(*paths)


def _keep_updates(updates: DataFrame, store: Store, name: str, mode: str = "update") -> None:
    """Run a stream to the end of the available input, what each batch puts out written to ``name``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(_batch(name, batch_id), batch)

    query = (
        updates.writeStream.outputMode(mode)
        .option("checkpointLocation", store.path(f"{name}_checkpoint"))
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def latest_changes(spark: SparkSession, folder: str, store: Store) -> DataFrame:
    """Run the latest-change stream to the end of the available input and return the table."""
    feed = read_stream(spark, folder, S.CHANGE_FEED_TABLE)
    last = F.max_by(F.struct("op", "change_seq", "changed_at"), F.struct("changed_at", "change_seq")).alias("last")
    columns = ("sheet", "target_id", "last.op", "last.change_seq", "last.changed_at")
    latest = feed.filter(F.col("target_id").isNotNull()).groupBy("sheet", "target_id").agg(last).select(*columns)
    _keep_updates(latest, store, "latest_changes")
    schema = "sheet string, target_id string, op string, change_seq bigint, changed_at timestamp"
    return _written(store, "latest_changes", schema).groupBy("sheet", "target_id").agg(last).select(*columns)


def hourly_changes(spark: SparkSession, folder: str, store: Store) -> DataFrame:
    """Run the hourly-count stream to the end of the available input and return the table."""
    feed = read_stream(spark, folder, S.CHANGE_FEED_TABLE)
    counts = (
        feed.dropDuplicates(["change_seq"])
        .groupBy(F.window("changed_at", "1 hour").alias("w"), "sheet", "op")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("w.start").alias("window_start"), "sheet", "op", "changes")
    )
    _keep_updates(counts, store, "hourly_changes")
    written = _written(store, "hourly_changes", "window_start timestamp, sheet string, op string, changes bigint")
    return written.groupBy("window_start", "sheet", "op").agg(F.max("changes").alias("changes"))  # counts only grow


def editing_sessions(spark: SparkSession, folder: str, store: Store, gap_minutes: int = 30) -> DataFrame:
    """Run the session stream to the end of the available input and return all sessions.

    A late edit may join two sessions into one, so every batch writes the whole
    list and the newest one counts.  There is no watermark: no edit comes too late.
    A change exactly ``gap_minutes`` after the last begins a new session; Spark
    would join it to the old one, so its gap is a microsecond shorter.
    """
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"
    feed = read_stream(spark, folder, S.CHANGE_FEED_TABLE).dropDuplicates(["change_seq"])
    sessions = feed.groupBy(F.session_window("changed_at", gap), "sheet").agg(
        F.min("changed_at").alias("session_start"), F.max("changed_at").alias("session_end"), F.count(F.lit(1)).alias("changes")
    )
    columns = ("sheet", "session_start", "session_end", "changes")
    _keep_updates(sessions.select(*columns), store, "editing_sessions", mode="complete")
    written = _written(store, "editing_sessions", "sheet string, session_start timestamp, session_end timestamp, changes bigint, batch int")
    newest = written.agg(F.max("batch")).scalar()
    return written.filter(F.col("batch") == newest).select(*columns)


def undone_edits(spark: SparkSession, folder: str, store: Store, within: str = "INTERVAL 30 DAYS") -> DataFrame:
    """Run the change stream to the end of the available input and return the edits taken back ``within`` that time.

    An insert or update is undone by the next change of its row if that deletes
    the row, or restores what the change before the edit had set.
    """
    feed = read_stream(spark, folder, S.CHANGE_FEED_TABLE).drop(ROW_REF)
    _keep_updates(feed.filter("target_id IS NOT NULL").dropDuplicates(["change_seq"]), store, "feed_changes", mode="append")
    schema = spark.read.parquet(table_path(folder, S.CHANGE_FEED_TABLE)).schema
    values = [c for c in schema.names if c not in ("change_seq", "changed_at", "op", "sheet", "target_id")]
    edits = _written(store, "feed_changes", schema).select("change_seq", "changed_at", "op", "sheet", "target_id", F.struct(*values).alias("image"))
    history = Window.partitionBy("sheet", "target_id").orderBy("changed_at", "change_seq")
    change = F.struct("change_seq", "changed_at", "op", "image")
    edits = edits.withColumns({"last": F.lag(change).over(history), "next": F.lead(change).over(history)})
    sets = lambda op: op.isin("insert", "update")
    restored = (
        (F.col("next.op") == "update") & sets(F.col("last.op"))
        & ~F.col("next.image").eqNullSafe(F.col("image")) & F.col("next.image").eqNullSafe(F.col("last.image"))
    )
    how = F.when(F.col("next.op") == "delete", "deleted").when(restored, "restored")
    undone = edits.filter(sets(F.col("op")) & (F.col("next.changed_at") <= F.col("changed_at") + F.expr(within))).withColumn("how", how)
    return undone.filter("how IS NOT NULL").select("change_seq", "sheet", "target_id", "how", F.col("next.change_seq").alias("undone_by"))


def stream_ingest(
    spark: SparkSession,
    folder: str,
    store: Store,
    dims: Dimensions,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest observation rows as a stream; returns all verdicts written so far.

    Each micro-batch is ingested against the stored dimensions; its verdicts
    and facts are written under its batch id.  A supplied id accepted in an
    earlier batch makes a later copy a repeated key, as in one batch ingest.
    """
    rows = read_stream(spark, folder, S.OBSERVATION_TABLE, files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = _written(store, "stream_ingest/verdicts", "property_input_id string, error string", before=batch_id)
        res = ingest(
            spark,
            batch,
            dims,
            materialize=lambda name, df: store.write(_batch(f"stream_ingest/{name}", batch_id), df),
            taken_ids=earlier.filter("error IS NULL AND property_input_id IS NOT NULL").select("property_input_id"),
        )
        store.write(_batch("stream_ingest/facts", batch_id), res.facts)

    query = (
        rows.writeStream.option("checkpointLocation", store.path("stream_ingest/_checkpoint"))
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return _written(store, "stream_ingest/verdicts", f"{ROW_REF} string, source_name string, error string, kind string, tokens array<string>")
