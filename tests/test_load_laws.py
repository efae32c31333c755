"""Laws of every dimension load on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from canopy import schema as S
from canopy.operators.load import load_dimension
from canopy.plans.catalog import Catalog

TARGETS = ["genus", "organ", "unit", "tag_type", "species", "species_organ", "measurement", "publication", "website", "vocabulary"]


@pytest.fixture(scope="module")
def catalogue(spark, odd):
    return Catalog.shared(spark, odd)


def _sheet(odd: str, target: str):
    return pq.read_table(os.path.join(odd, f"{S.SHEET_TABLES[target]}.parquet")).to_pylist()


@pytest.mark.parametrize("target", TARGETS)
def test_accepted_plus_rejected_is_input_and_ids_unique(catalogue, odd, target):
    res = catalogue.load(target)
    table = res.table.collect()
    rejects = res.rejects.collect()
    assert len(table) + len(rejects) == len(_sheet(odd, target))
    spec = S.DIMENSIONS[target]
    ids = [r[spec.id_column] for r in table]
    assert None not in ids and len(ids) == len(set(ids))
    assert {r.error for r in rejects} <= {
        S.MISSING_REQUIRED, S.DUPLICATE_KEY, S.UNKNOWN_GENUS, S.UNKNOWN_SPECIES, S.UNKNOWN_ORGAN,
        S.UNKNOWN_UNIT, S.UNKNOWN_VOCABULARY_TYPE,
    }


@pytest.mark.parametrize("target", ["genus", "organ", "unit", "publication", "website", "vocabulary"])
def test_keyed_loads_keep_one_row_per_key_with_its_copies(catalogue, odd, target):
    spec = S.DIMENSIONS[target]
    rows = _sheet(odd, target)
    keys = [tuple(r[k] for k in spec.key) for r in rows]
    copies = Counter(k for k in keys if None not in k)
    table = catalogue.load(target).table.collect()
    got = [tuple(r[k] for k in spec.key) for r in table]
    assert len(got) == len(set(got))
    for r, k in zip(table, got):
        assert r.copies == copies[k]
    valid = {
        k for r, k in zip(rows, keys)
        if None not in k and all(r[c] is not None for c in spec.required)
        and (target != "vocabulary" or r["type"] in S.SEEDED_VOCABULARY_TYPES)
    }
    assert set(got) <= valid
    # A key can be missing only when the ids of all its rows went to other keys.
    held = {r[spec.id_column] for r in table}
    for k in valid - set(got):
        assert all(r[spec.id_column] in held for r, rk in zip(rows, keys) if rk == k)


# Made-up genus rows, (name, id) each, and how many of them can be loaded together by every order of choice.
REPEATED_IDS = [
    ([("A", "1"), ("A", "2"), ("B", "1"), ("B", "2")], {2}),
    ([("A", "1"), ("B", "1"), ("B", "2"), ("C", "2"), ("C", "3"), ("D", "3"), ("D", "1")], {3}),
    ([("A", "1"), ("B", "1"), ("A", None)], {2}),
    ([("A", "1"), ("A", "1"), ("B", "1")], {1}),
]


@pytest.mark.parametrize("rows, sizes", REPEATED_IDS)
def test_a_row_is_refused_only_for_an_accepted_one(spark, rows, sizes):
    sheet = spark.createDataFrame([(n, i, "s", f"r{k}") for k, (n, i) in enumerate(rows)], "name string, genus_id string, source_name string, row_ref string")
    result = load_dimension(S.GENUS, sheet)
    loaded = [(r.name, r.genus_id) for r in result.table.collect()]
    names, ids = {n for n, _ in loaded}, {i for _, i in loaded}
    assert len(loaded) == len(names) == len(ids) and len(loaded) in sizes
    refused = [(json.loads(r.row)["name"], r.supplied_id) for r in result.rejects.collect()]
    assert len(refused) == len(rows) - len(loaded)
    assert all(n in names or i in ids for n, i in refused)


def test_species_resolve_their_genus_and_pairs_their_species(catalogue):
    genus = {r.genus_id for r in catalogue.load("genus").table.collect()}
    species = catalogue.load("species").table.collect()
    assert all(s.genus_id in genus for s in species)
    ids = {s.species_id for s in species}
    pairs = catalogue.load("species_organ").table.collect()
    assert all(p.species_id in ids for p in pairs)
