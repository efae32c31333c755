"""Streams stopped and restarted from their checkpoint end equal to one batch run."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from canopy.operators.observations import ingest, ingest_summary
from canopy.plans import jobs
from canopy.plans.catalog import Catalog
from canopy.sources.store import Store
from canopy.streaming import feeds


def _copy_with_parts(odd: str, folder: str, parts: int) -> list[str]:
    """The odd tables in ``folder``, with the observation sheet cut into ``parts`` part files."""
    os.makedirs(folder)
    for f in os.listdir(odd):
        if f.endswith("_rows.parquet") and f != "observation_rows.parquet":
            shutil.copy(os.path.join(odd, f), folder)
    table = pq.read_table(os.path.join(odd, "observation_rows.parquet"))
    step = -(-table.num_rows // parts)
    os.makedirs(os.path.join(folder, "observation_rows.parquet"))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_stream_ingest_resumes_without_loss_or_repeats(spark, odd, scratch):
    folder = os.path.join(scratch, "sheets")
    parts = _copy_with_parts(odd, folder, 3)
    sheet_dir = os.path.join(folder, "observation_rows.parquet")
    # The first two parts arrive, the stream runs and stops.
    for p in parts[:2]:
        shutil.move(p, sheet_dir)
    cat = Catalog(spark, folder, store=Store(spark, os.path.join(scratch, "store")))
    dims = cat.dimensions()
    store = Store(spark, os.path.join(scratch, "stream"))
    first = feeds.stream_ingest(spark, folder, store, dims, files_per_trigger=1)
    seen = first.count()
    # The last part arrives; the restarted stream reads only it.
    shutil.move(parts[2], sheet_dir)
    final = feeds.stream_ingest(spark, folder, store, dims, files_per_trigger=1)
    assert seen < final.count()
    batch = ingest(spark, cat.sheet("observation"), dims).verdicts
    got = sorted(tuple(r) for r in final.select("row_ref", "input_id", "error").collect())
    want = sorted(tuple(r) for r in batch.select("row_ref", "input_id", "error").collect())
    assert got == want
    assert sorted(map(tuple, ingest_summary(final).collect())) == sorted(map(tuple, ingest_summary(batch).collect()))
    assert final.select("batch").distinct().count() == 3


def _parts_of(table, folder: str, path: str) -> None:
    os.makedirs(f"{folder}/change_feed.parquet", exist_ok=True)
    pq.write_table(table, f"{folder}/change_feed.parquet/{path}")


def test_feed_streams_go_on_with_new_parts(spark, odd, scratch):
    """A late part updates what is stored, each batch has only its own rows, and the end equals one run."""
    feed = pq.read_table(os.path.join(odd, "change_feed.parquet"))
    half, whole, store = f"{scratch}/half", f"{scratch}/whole", Store(spark, f"{scratch}/store")
    _parts_of(feed.slice(feed.num_rows // 2), half, "late.parquet")
    first = feeds.latest_changes(spark, half, store).count()
    feeds.hourly_changes(spark, half, store)
    _parts_of(feed.slice(0, feed.num_rows // 2), half, "early.parquet")
    _parts_of(feed, whole, "all.parquet")
    once = Store(spark, f"{scratch}/once")
    for run in (feeds.latest_changes, feeds.hourly_changes):
        assert sorted(map(tuple, run(spark, half, store).collect())) == sorted(map(tuple, run(spark, whole, once).collect()))
    sizes = [spark.read.parquet(store.path(f"latest_changes/{n}")).count() for n in store.names("latest_changes")]
    assert first in sizes and feeds.latest_changes(spark, half, store).count() < sum(sizes)


def test_ingest_starts_anew_once_a_dimension_changes(spark, small, scratch):
    folder = f"{scratch}/sheets"
    shutil.copytree(small, folder, copy_function=shutil.copyfile)
    for _ in range(2):
        got, want = (sorted(map(tuple, job(spark, folder).collect())) for job in (jobs.incremental_ingest, jobs.ingest_observations))
        assert got == want
        genus = pq.read_table(f"{folder}/genus_rows.parquet")
        pq.write_table(genus.slice(0, genus.num_rows // 2), f"{folder}/genus_rows.parquet")
