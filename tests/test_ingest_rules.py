"""Hand-worked catalogue: every check of the ingest, its order, and the reports built on it."""

from __future__ import annotations

import pytest

from canopy import schema as S
from canopy.plans import jobs

from sheets import DOI, OBSERVATIONS, W1, W2, feed_row, observation, write_catalogue


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [dict(r, usda_zone="8") if r["property_input_id"] == "row-01" else r for r, _ in OBSERVATIONS]
    feed = [
        feed_row(1, "2026-03-01 10:00:00", "observation", "update", "row-01",
                 image=observation(1, organ_name="flower", values="white,red,pink")),
        feed_row(2, "2026-03-01 10:05:00", "observation", "update", "row-02",
                 image=observation(2, organ_name="flower", type="height", unit="m", values="2")),
        feed_row(3, "2026-03-01 10:10:00", "observation", "update", "row-03",
                 image=observation(3, type="shade_tolerance", values="blue", data_source=W2)),
        feed_row(4, "2026-03-01 10:15:00", "observation", "insert", "row-new", image=observation(99)),
        feed_row(5, "2026-03-01 10:20:00", "observation", "delete", "row-05"),
        feed_row(5, "2026-03-01 10:20:00", "observation", "delete", "row-05"),
        feed_row(6, "2026-03-01 10:25:00", "observation", "delete", "row-missing"),
        feed_row(7, "2026-03-01 10:30:00", "observation", "update", "row-09", image=observation(9, values="red")),
        # Arrives late: happened before change 1, so change 1 wins.
        feed_row(8, "2026-03-01 09:00:00", "observation", "update", "row-01",
                 image=observation(1, organ_name="flower", values="pink")),
        feed_row(9, "2026-03-01 10:40:00", "observation", "insert", "row-07", image=observation(7)),
        feed_row(10, "2026-03-01 10:45:00", "observation", "delete_sheet", image={"source_name": "No such sheet"}),
        feed_row(11, "2026-03-01 11:00:00", "genus", "update", "g-acca", name="Feijoa"),
        feed_row(12, "2026-03-01 11:05:00", "genus", "delete", "g-ficus"),
        feed_row(13, "2026-03-01 11:10:00", "species", "delete", "s-ficus"),
        feed_row(14, "2026-03-01 11:15:00", "species", "delete", "s-none"),
        feed_row(15, "2026-03-01 11:20:00", "measurement", "update", "m-height", name="height", parent_name="mm"),
        feed_row(16, "2026-03-01 11:25:00", "vocabulary", "update", "v-red", name="ruby",
                 parent_name="flower_color", synonyms="crimson"),
    ]
    return write_catalogue(str(tmp_path_factory.mktemp("catalogue")), rows, feed)


def test_each_row_gets_the_expected_verdict(spark, folder):
    rejects = {r.property_input_id: r.error for r in jobs.observation_rejects(spark, folder).collect()}
    expected = {row["property_input_id"]: err for row, err in OBSERVATIONS if err}
    assert rejects == expected


def test_ingest_totals(spark, folder):
    out = jobs.ingest_observations(spark, folder).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.rows, r.accepted, r.rejected) == (23, 8, 15)
    assert (r.vocabulary_facts, r.numeric_facts, r.tag_facts) == (5, 7, 1)


def test_fact_tables_carry_citation_and_precision(spark, folder):
    vocab = jobs.vocabulary_facts(spark, folder).collect()
    assert len(vocab) == 5
    cited = {(v.organ_name, v.value, v.website_url, v.publication_doi) for v in vocab}
    assert ("flower", "red", W1, None) in cited  # deep link resolved by its origin
    assert (None, "partial", W2, None) in cited  # exact URL beats the origin
    numeric = jobs.measurement_facts(spark, folder).collect()
    heights = [n for n in numeric if n.measurement == "height"]
    assert sorted(n.value for n in heights) == [3.0, 4.5]
    assert {n.precision for n in heights} == {0.1}
    assert {n.publication_doi for n in heights} == {DOI}
    tags = jobs.tag_facts(spark, folder).collect()
    assert [(t.tag, t.value) for t in tags] == [("note", "hedge")]


def test_trait_profile_two_groups_sorted_and_distinct(spark, folder):
    jobs.trait_profile(spark, folder)
    rows = {
        (r.genus_name, r.species_name, r.organ_name, r.property): r.value
        for r in spark.sql("SELECT * FROM trait_profile").collect()
    }
    assert rows == {
        ("Acca", "sellowiana", "flower", "flower_color"): ["red", "white"],
        ("Acca", "sellowiana", None, "shade_tolerance"): ["partial"],
    }


def test_tolerance_report_nests_limits_per_species_and_zone(spark, folder):
    rows = jobs.species_tolerance_by_zone(spark, folder).collect()
    assert sorted((r.genus_name, r.usda_zone) for r in rows) == [
        ("Acca", "8"), ("Acca", "9"), ("Ficus", "8"), ("Ficus", "9")
    ]
    for r in rows:
        if r.genus_name == "Acca":
            assert sorted(x.value for x in r.precipitation_min) == [500.0, 600.0]
            assert sorted(x.value for x in r.precipitation_max) == [900.0, 1000.0, 1100.0]
            assert {x.unit for x in r.precipitation_max} == {"mm"}
            assert r.shade_tolerance == ["partial"]
        else:
            assert r.precipitation_min == [] and r.shade_tolerance == []
    # The flat form of the draft report: 2 zones x 2 minima x 3 maxima for Acca.
    flat = sum(max(len(r.precipitation_min), 1) * max(len(r.precipitation_max), 1) for r in rows if r.genus_name == "Acca")
    assert flat == 12


def test_observation_changes_outcomes(spark, folder):
    got = {r.change_seq: (r.op, r.outcome, r.error) for r in jobs.change_outcomes(spark, folder).collect()}
    assert got == {
        1: ("update", "applied", None),
        2: ("update", "applied", None),
        3: ("update", "rejected", "unknown_term"),
        4: ("insert", "applied", None),
        5: ("delete", "applied", None),
        6: ("delete", "not_found", None),
        7: ("update", "not_found", None),
        8: ("update", "applied", None),
        9: ("insert", "rejected", "duplicate_key"),
        10: ("delete_sheet", "not_found", None),
    }


def test_dimension_edits_and_restricted_deletes(spark, folder):
    assert {(r.original_name, r.name) for r in jobs.update_genus(spark, folder).collect()} == {
        ("Acca", "Feijoa"), ("Ficus", "Ficus")
    }
    assert {(r.name, r.unit) for r in jobs.update_measurement(spark, folder).collect()} >= {("height", "mm")}
    vocab = {(r.original_value, r.value, tuple(r.synonyms or ())) for r in jobs.update_vocabulary(spark, folder).collect()}
    assert ("red", "ruby", ("crimson",)) in vocab
    outcomes = {r.change_seq: r.outcome for r in jobs.restricted_delete(spark, folder).collect()}
    assert outcomes == {12: "blocked", 13: "blocked", 14: "not_found"}


def test_dimension_loads_refuse_repeats(spark, tmp_path):
    from canopy.operators.load import load_dimension

    sheet = spark.createDataFrame(
        [("g1", "Acca", "genus"), (None, "Acca", "genus"), (None, None, "genus"), ("g1", "Ficus", "genus"),
         (None, "acca", "genus"), (None, "Acca ", "genus")],
        "genus_id string, name string, source_name string",
    )
    res = load_dimension(S.GENUS, sheet)
    table = res.table.collect()
    names = sorted(r.name for r in table)
    assert names == ["Acca", "Acca ", "Ficus", "acca"]
    assert len({r.genus_id for r in table}) == 4
    errors = sorted(r.error for r in res.rejects.collect())
    assert errors == ["duplicate_key", "missing_required"]


def test_trait_profile_by_zone_splits_by_the_named_zone(spark, folder):
    rows = {
        (r.organ_name, r.property, r.usda_zone): r.value for r in jobs.trait_profile_by_zone(spark, folder).collect()
    }
    assert rows == {
        ("flower", "flower_color", "8"): ["red", "white"],
        ("flower", "flower_color", None): ["red"],
        (None, "shade_tolerance", None): ["partial"],
    }


def test_measurement_fact_view_cites_titles(spark, folder):
    rows = jobs.measurement_fact_view(spark, folder).collect()
    assert len(rows) == 7
    assert {r.publication_title for r in rows} == {"Feijoa notes"}
    assert sorted(r.value for r in rows if r.measurement == "precipitation_max") == [900.0, 1000.0, 1100.0]
