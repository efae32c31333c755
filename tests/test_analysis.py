"""Analyses of a whole catalogue against plain Python over the facts it stores."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta
from math import ceil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from canopy.plans import jobs
from canopy.plans.catalog import Catalog

from sheets import FEED_COLUMNS

NAMES = ("genus_name", "species_name")
ITEM = (*NAMES, "organ_name", "property")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def terms(spark, folder):
    return jobs.vocabulary_facts(spark, folder).collect()


@pytest.fixture(scope="module")
def numbers(spark, folder):
    return jobs.measurement_facts(spark, folder).collect()


@pytest.fixture(scope="module")
def tags(spark, folder):
    return jobs.tag_facts(spark, folder).collect()


@pytest.fixture(scope="module")
def species(spark, folder):
    return [(r.genus_name, r.species_name) for r in jobs.species_view(spark, folder).collect()]


def _of(row, columns) -> tuple:
    return tuple(row[c] for c in columns)


def _rows(df, *columns) -> list[tuple]:
    rows = [_of(r, columns or df.columns) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _held(terms) -> dict:
    held = defaultdict(set)
    for f in terms:
        held[_of(f, NAMES)].add((f.property, f.value))
    return held


COMMON = {"mm": ("m", lambda v: v / 1000), "cm": ("m", lambda v: v / 100), "g": ("kg", lambda v: v / 1000), "F": ("C", lambda v: (v - 32) * 5 / 9)}


def _words(text: str) -> list[str]:
    import regex

    return regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text.lower())


def test_changed_sheets_resolve_by_name(spark, folder):
    feed = pq.read_table(f"{folder}/change_feed.parquet").to_pylist()
    named = {r["source_name"] for r in feed if r["sheet"] == "observation" and r["op"] in ("insert", "update", "delete_sheet")}
    known = {r.source_name: r.source_id for r in Catalog.shared(spark, folder).ledger().collect()}
    got = jobs.resolve_source(spark, folder).collect()
    assert len(got) == len(named) and {r.source_name for r in got} == named
    for r in got:
        assert (r.error is None) == (r.source_id is not None) == (r.source_name in known)


@pytest.fixture(scope="module")
def busy_feed(tmp_path_factory):
    """A made-up feed in which few rows are edited often, with late and redelivered edits and gaps of exactly 30 minutes."""
    rng, start = random.Random(4), datetime(2026, 1, 1)
    rows = []
    for seq in range(400):
        at = start + timedelta(minutes=rng.choice([15, 30]) * rng.randrange(6000))
        row = dict.fromkeys(FEED_COLUMNS) | {"change_seq": seq, "changed_at": at, "sheet": rng.choice(["genus", "unit"])}
        row |= {"op": rng.choice(["insert", "update", "update", "update", "delete"]), "target_id": rng.choice([None, *"abcdefgh"]), "name": rng.choice([None, "x", "y"])}
        rows += [row] * rng.choice([1, 1, 2])
    folder = tmp_path_factory.mktemp("feed")
    (folder / "change_feed.parquet").mkdir()
    types = {"change_seq": pa.int64(), "changed_at": pa.timestamp("us", tz="UTC")}
    schema = pa.schema([(c, types.get(c, pa.string())) for c in FEED_COLUMNS])
    for n, part in enumerate((rows[300:], rows[:300])):
        pq.write_table(pa.Table.from_pylist(part, schema), f"{folder}/change_feed.parquet/{n}.parquet")
    return str(folder), list({r["change_seq"]: r for r in rows}.values())
