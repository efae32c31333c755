"""Jobs against independent DuckDB statements of the same rules, on whole tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from canopy.plans import expected_sql as X
from canopy.plans import jobs

CASES = {
    "ingest_observations": (jobs.ingest_observations, X.INGEST_SUMMARY_SQL),
    "observation_rejects": (jobs.observation_rejects, X.OBSERVATION_REJECTS_SQL),
    "vocabulary_facts": (jobs.vocabulary_facts, X.VOCABULARY_FACTS_SQL),
    "trait_profile": (jobs.trait_profile, X.TRAIT_PROFILE_SQL),
    "measurement_facts": (jobs.measurement_facts, X.MEASUREMENT_FACTS_SQL),
    "tag_facts": (jobs.tag_facts, X.TAG_FACTS_SQL),
    "numeric_trait_summary": (jobs.numeric_trait_summary, X.NUMERIC_TRAIT_SUMMARY_SQL),
    "sheet_freshness": (jobs.sheet_freshness, X.SHEET_FRESHNESS_SQL),
    "top_species_by_facts": (jobs.top_species_by_facts, X.TOP_SPECIES_BY_FACTS_SQL),
    "trait_coverage": (jobs.trait_coverage, X.TRAIT_COVERAGE_SQL),
    "conflicting_values": (jobs.conflicting_values, X.CONFLICTING_VALUES_SQL),
    "citation_counts": (jobs.citation_counts, X.CITATION_COUNTS_SQL),
    "species_zone_grid": (jobs.species_zone_grid, X.SPECIES_ZONE_GRID_SQL),
    "zone_range_by_species": (jobs.zone_range_by_species, X.ZONE_RANGE_BY_SPECIES_SQL),
    "resolve_vocabulary_term": (jobs.resolve_vocabulary_term, X.RESOLVE_VOCABULARY_TERM_SQL),
    "classify_property": (jobs.classify_property, X.CLASSIFY_PROPERTY_SQL),
    "resolve_data_source": (jobs.resolve_data_source, X.RESOLVE_DATA_SOURCE_SQL),
    "check_required": (jobs.check_required, X.CHECK_REQUIRED_SQL),
    "check_unique": (jobs.check_unique, X.CHECK_UNIQUE_SQL),
    "check_references": (jobs.check_references, X.CHECK_REFERENCES_SQL),
    "reject_summary": (jobs.reject_summary, X.REJECT_SUMMARY_SQL),
    "source_ledger": (jobs.source_ledger, X.SOURCE_LEDGER_SQL),
    "species_preview": (jobs.species_preview, X.SPECIES_PREVIEW_SQL),
    "property_view": (jobs.property_view, X.PROPERTY_VIEW_SQL),
    "duplicate_observations": (jobs.duplicate_observations, X.DUPLICATE_OBSERVATIONS_SQL),
    "website_url_variants": (jobs.website_url_variants, X.WEBSITE_URL_VARIANTS_SQL),
    "change_feed_latest": (jobs.change_feed_latest, X.CHANGE_FEED_LATEST_SQL),
    "change_feed_hourly": (jobs.change_feed_hourly, X.CHANGE_FEED_HOURLY_SQL),
    "incremental_ingest": (jobs.incremental_ingest, X.INCREMENTAL_INGEST_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def _duckdb(folder: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rows = con.execute(sql).fetchall()
    return [d[0] for d in con.description], rows


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_expected_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    job, sql = CASES[name]
    cols, expected = _duckdb(folder, sql)
    got = job(spark, folder).select(*cols).collect()
    want = Counter(tuple(_norm(x) for x in r) for r in expected)
    have = Counter(tuple(_norm(x) for x in r) for r in got)
    assert have == want, (list((want - have).items())[:3], list((have - want).items())[:3])
