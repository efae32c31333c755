"""Every view and the approximate reports on the hand-made catalogue, with the rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from canopy.operators.ledger import register_sheets, rename_target
from canopy.plans import jobs

from sheets import DOI, OBSERVATIONS, W1, W2, W3, feed_row, write_catalogue


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """The catalogue with a genus and a species that nothing refers to, and requests to delete them."""
    folder = str(tmp_path_factory.mktemp("views") / "sheets")
    feed = [
        feed_row(1, "2026-01-01 00:00:00", "genus", "delete", "g-lone"),  # its species still points at it
        feed_row(2, "2026-01-02 00:00:00", "species", "delete", "s-lone"),
        feed_row(3, "2026-01-03 00:00:00", "genus", "delete", "g-lone"),
        feed_row(4, "2026-01-04 00:00:00", "genus", "delete", "g-lone"),
        feed_row(5, "2026-01-05 00:00:00", "species", "delete", "s-ficus"),  # a species-organ pair points at it
    ]
    write_catalogue(folder, [row for row, _ in OBSERVATIONS], feed)
    more = {"genus": {"genus_id": "g-lone", "name": "Solus"}, "species": {"species_id": "s-lone", "genus_name": "Solus", "species_name": "unus"}}
    for name, row in more.items():
        path = f"{folder}/{name}_rows.parquet"
        table = pq.read_table(path)
        pq.write_table(pa.concat_tables([table, pa.Table.from_pylist([{**row, "source_name": name}], table.schema)]), path)
    return folder


ACCA, FICUS, SOLUS = ("Acca", "sellowiana"), ("Ficus", "carica"), ("Solus", "unus")
EXPECTED = {
    "genus_view": {("Acca", "genus", "g-acca"), ("Ficus", "genus", "g-ficus"), ("Solus", "genus", "g-lone")},
    "organ_view": {("flower", "organ", "o-flower"), ("fruit", "organ", "o-fruit")},
    "unit_view": {("m", "unit", "u-m"), ("mm", "unit", "u-mm"), ("C", "unit", "u-c")},
    "tag_type_view": {("note", None, "tag_type", "t-note")},
    "species_organ_view": {
        (*ACCA, "flower", "species_organ", "so-1", "g-acca", "s-acca", "o-flower"),
        (*FICUS, "fruit", "species_organ", "so-2", "g-ficus", "s-ficus", "o-fruit"),
    },
    "measurement_view": {
        ("height", "m", "measurement", "m-height"),
        ("precipitation_min", "mm", "measurement", "m-pmin"),
        ("precipitation_max", "mm", "measurement", "m-pmax"),
        ("flower_size", "mm", "measurement", "m-fsize"),
    },
    "website_view": {("A", None, W1, None, "website"), ("A page", None, W2, None, "website"), ("B", None, W3, None, "website")},
    "vocabulary_view": {
        ("flower_color", "red", "crimson, scarlet", "flower_color"),
        ("flower_color", "white", None, "flower_color"),
        ("flower_color", "pink", "", "flower_color"),
        ("shade_tolerance", "partial", None, "shade_tolerance"),
        ("usda_zone", "8", None, "usda_zone"),
        ("usda_zone", "9", None, "usda_zone"),
    },
    "api_species": {("s-acca", *ACCA), ("s-ficus", *FICUS), ("s-lone", *SOLUS)},
    "resolve_measurement": {
        ("height", "m", None, "m-height"),
        ("precipitation_min", "mm", None, "m-pmin"),
        ("precipitation_max", "mm", None, "m-pmax"),
        ("height", None, "unknown_unit", None),
        ("height", "C", "unknown_measurement", None),
    },
    "resolve_species": {
        (*ACCA, None, "s-acca"),
        ("acca", "sellowiana", "unknown_genus", None),
        ("Acca", "carica", "unknown_species", None),
    },
    "resolve_species_organ": {
        (*ACCA, "flower", None, "so-1"),
        (*ACCA, "root", "unknown_organ", None),
        (*ACCA, "fruit", "unknown_species_organ", None),
    },
    "approx_species_per_trait": {
        ("vocabulary", "flower_color", 1),
        ("vocabulary", "shade_tolerance", 1),
        ("measurement", "height", 1),
        ("measurement", "precipitation_min", 1),
        ("measurement", "precipitation_max", 1),
        ("tag", "note", 1),
    },
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, folder, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == EXPECTED[name]


def test_publication_numbers_and_listing_ids(spark, folder):
    row = jobs.publication_view(spark, folder).first()
    assert (row.doi, row.title, row.volume, row.page_start, row.page_end) == (DOI, "Feijoa notes", 3, 10, 9)
    sheets = {r.source_id for r in jobs.api_genus(spark, folder).collect()}
    assert len(sheets) == 1 and None not in sheets


def test_categorical_facts_by_name(spark, folder):
    day = dt.date(2024, 3, 4)
    got = [tuple(r) for r in jobs.vocabulary_fact_view(spark, folder).filter("property = 'flower_color'").collect()]
    cited_work, cited_site = ("Feijoa notes", None, day), (None, W1, day)
    rows = [("red", cited_work), ("white", cited_work), ("red", cited_site), ("red", cited_site)]
    assert sorted(got, key=str) == sorted([(*ACCA, "flower", "flower_color", value, *cited) for value, cited in rows], key=str)


def test_quantiles_lie_among_the_values(spark, folder):
    got = {(r.measurement, r.unit): (r.p10, r.p50, r.p90) for r in jobs.numeric_trait_quantiles(spark, folder).collect()}
    assert got[("precipitation_max", "mm")] == (900.0, 1000.0, 1100.0)
    assert got[("precipitation_min", "mm")] == (500.0, 500.0, 600.0)


def test_deletes_succeed_once_nothing_refers_to_the_row(spark, folder):
    outcomes = {r.change_seq: r.outcome for r in jobs.restricted_delete(spark, folder).collect()}
    assert outcomes == {1: "blocked", 2: "deleted", 3: "deleted", 4: "not_found", 5: "blocked"}


def test_settings_follow_a_renamed_target(spark):
    counts = spark.createDataFrame([("a", "organ", 2), ("b", "unit", 1)], "source_name string, target string, rows int")
    config = spark.createDataFrame([("organ", "x"), ("unit", "y")], "target string, setting string")
    ledger, config = rename_target(register_sheets(counts), config, "organ", "plant_part")
    assert {(r.source_name, r.target) for r in ledger.collect()} == {("a", "plant_part"), ("b", "unit")}
    assert {(r.target, r.setting) for r in config.collect()} == {("plant_part", "x"), ("unit", "y")}
