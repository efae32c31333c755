"""Names and places of species, and the views that answer SQL, against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from canopy.plans import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


def _valid_rows(spark, folder, table, key, columns) -> dict:
    """key -> all rows (as ``columns``) that name a loaded species and miss nothing."""
    species = {(r.genus_name, r.species_name) for r in jobs.load_species(spark, folder).collect()}
    out = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/{table}.parquet").collect():
        values = {c: bytes(r[c]) if isinstance(r[c], bytearray) else r[c] for c in columns}
        if None not in values.values() and (r.genus_name, r.species_name) in species:
            out[tuple(values[k] for k in key)].add(tuple(values.values()))
    return out


@pytest.mark.parametrize(
    "job, table, key, rest",
    [
        (jobs.common_name_view, "common_name_rows", ("name",), ("genus_name", "species_name", "source_name")),
        (jobs.species_location_view, "species_location_rows", ("genus_name", "species_name", "type"), ("geom", "source_name")),
    ],
)
def test_one_loaded_row_per_key(spark, folder, job, table, key, rest):
    columns = key + rest
    valid = _valid_rows(spark, folder, table, key, columns)
    got = [tuple(bytes(r[c]) if c == "geom" else r[c] for c in columns) for r in job(spark, folder).collect()]
    assert sorted(r[: len(key)] for r in got) == sorted(valid)
    assert all(r in valid[r[: len(key)]] for r in got)


def test_views_answer_sql_and_their_ids_agree(spark, small):
    counts = {r.view: r.rows for r in jobs.publish_views(spark, small).collect()}
    assert len(counts) == 14
    assert all(spark.table(view).count() == rows > 0 for view, rows in counts.items())
    assert spark.sql("SELECT * FROM species_organ_view LEFT ANTI JOIN species_view USING (species_id)").isEmpty()
