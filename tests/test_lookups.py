"""Lookups of names by id: rows without an id keep their place in the result and never gather in one task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from canopy.operators import resolve
from canopy.operators.observations import ingest
from canopy.operators.reports import species_dossier
from canopy.operators.views import citation_names, named_vocabulary_facts
from canopy.plans.catalog import Catalog
from canopy.sources.store import Store

from sheets import OBSERVATIONS, write_catalogue


@pytest.fixture
def shuffled(spark):
    """Joins by shuffle, as large tables need them."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_facts_that_cite_no_website_are_spread(spark, shuffled):
    facts = spark.range(400).select(
        F.concat(F.lit("p"), F.col("id") % 40).alias("publication_id"),
        F.when(F.col("id") == 400, "w1").alias("website_id"),
    )
    publication = spark.range(40).select(
        F.concat(F.lit("p"), "id").alias("publication_id"), F.concat(F.lit("10.1/"), "id").alias("doi"), F.lit("Title").alias("title")
    )
    website = spark.createDataFrame([("w1", "https://a.example")], "website_id string, url string")
    named = citation_names(facts, publication, website, None)
    assert named.filter("publication_doi = '10.1/' || substr(publication_id, 2) AND website_url IS NULL").count() == 400
    assert named.groupBy(F.spark_partition_id()).count().count() > 4


def test_names_do_not_depend_on_the_kind_of_join(spark, scratch, shuffled):
    cat = Catalog(spark, write_catalogue(f"{scratch}/tables", [row for row, _ in OBSERVATIONS]))
    facts, dims = cat.ingest().vocabulary_facts, cat.dimensions()
    by_shuffle = sorted(map(str, named_vocabulary_facts(facts, dims).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    assert by_shuffle == sorted(map(str, named_vocabulary_facts(facts, dims).collect()))
    assert any("organ_name=None" in row for row in by_shuffle)


def test_dossiers_do_not_gather_facts_without_an_organ(spark, scratch, shuffled, capsys):
    """No shuffle deals facts out by the organ alone, as that sends all facts without one to the same task."""
    cat = Catalog(spark, write_catalogue(f"{scratch}/tables", [row for row, _ in OBSERVATIONS]))
    names = spark.createDataFrame([], "species_id string, name string")
    species_dossier(cat.ingest().facts, names, cat.dimensions()).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(coalesce(species_organ_id" in plan
    assert not re.search(r"hashpartitioning\(species_organ_id#\d+, \d+\)", plan)


def test_facts_follow_from_stored_verdicts_without_a_shuffle_by_row(spark, scratch, shuffled, capsys):
    cat = Catalog(spark, write_catalogue(f"{scratch}/tables", [row for row, _ in OBSERVATIONS]))
    stored = Store(spark, f"{scratch}/stored").materializer("ingest")
    ingest(spark, cat.sheet("observation"), cat.dimensions(), stored).facts.explain()
    assert "hashpartitioning(row_ref" not in capsys.readouterr().out


def test_verdicts_do_not_depend_on_how_many_terms_a_type_has(spark, scratch, monkeypatch):
    cat = Catalog(spark, write_catalogue(f"{scratch}/tables", [row for row, _ in OBSERVATIONS]))

    def outcome():
        found = ingest(spark, cat.sheet("observation"), cat.dimensions())
        return sorted(map(str, found.verdicts.collect())), sorted(map(str, found.facts.collect()))

    within_rows = outcome()
    monkeypatch.setattr(resolve, "TERMS_IN_ROW", 0)
    assert within_rows == outcome()
    assert any("error='unknown_term'" in row for row in within_rows[0])
