"""Suggestions, dossiers and profile changes against plain Python on whole tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from canopy.plans import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_species(spark, folder):
    known = {(r.genus_name, r.species_name) for r in jobs.species_view(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/observation_rows.parquet").select("genus_name", "species_name").collect()
    cited = Counter(tuple(r) for r in rows if None not in tuple(r) and tuple(r) not in known)
    want = set()
    for pair, n in cited.items():
        near = {k: _distance(" ".join(pair), " ".join(k)) for k in known if abs(len(" ".join(pair)) - len(" ".join(k))) <= 2}
        best = min(near.values(), default=3)
        want |= {(*pair, *k, d, n) for k, d in near.items() if d == best <= 2}
    got = [tuple(r) for r in jobs.suggest_species(spark, folder).collect()]
    assert want and len(got) == len(set(got))
    assert set(got) == want


def test_terms_meant(spark, folder):
    known = defaultdict(dict)
    for r in jobs.load_vocabulary(spark, folder).collect():
        known[r.type][r.value] = {s.strip(" ").lower() for s in r.synonyms or () if s}
    want = Counter()
    for r in spark.read.parquet(f"{folder}/observation_rows.parquet").select("type", "values").collect():
        for token in set((r["values"] or "").split(",")) if r.type in known and r["values"] else ():
            text = token.strip(" ").lower()
            for term, synonyms in known[r.type].items() if text and token not in known[r.type] else ():
                if text == term.strip(" ").lower():
                    want[r.type, token, term, "value"] += 1
                elif text in synonyms:
                    want[r.type, token, term, "synonym"] += 1
    got = {tuple(r)[:4]: r.rows for r in jobs.suggest_terms(spark, folder).collect()}
    assert want and got == dict(want)


def test_profile_changes_lead_from_the_old_profile_to_the_new(spark, folder):
    def profile(facts):
        out = defaultdict(set)
        for r in jobs.views.named_vocabulary_facts(facts, cat.dimensions()).collect():
            out[r.genus_name, r.species_name, r.organ_name, r.property].add(r.value)
        return out

    cat = jobs._catalog(spark, folder)
    before = profile(cat.ingest().vocabulary_facts)
    after = profile(jobs.observation_changes(spark, folder).vocabulary_facts)
    want = {
        k: (sorted(after[k] - before[k]), sorted(before[k] - after[k])) for k in {*before, *after} if before[k] != after[k]
    }
    got = {tuple(r)[:4]: (r.added, r.removed) for r in jobs.trait_profile_changes(spark, folder).collect()}
    assert want and got == want


def test_dossiers_hold_what_the_reports_say(spark, folder):
    traits, organs, names, numbers, sources = (defaultdict(list) for _ in range(5))
    for r in jobs.trait_profile(spark, folder).collect():
        traits[r.genus_name, r.species_name].append((r.organ_name, r.property, r.value))
    for r in jobs.species_organ_view(spark, folder).collect():
        organs[r.genus_name, r.species_name].append(r.organ_name)
    for r in jobs.common_name_view(spark, folder).collect():
        names[r.genus_name, r.species_name].append(r.name)
    for job in (jobs.vocabulary_facts, jobs.measurement_facts, jobs.tag_facts):
        for r in job(spark, folder).collect():
            sources[r.genus_name, r.species_name].append(r.publication_doi or r.website_url)
            if job is jobs.measurement_facts:
                numbers[r.genus_name, r.species_name].append((r.organ_name or "", r.measurement, r.unit))
    got = jobs.species_dossier(spark, folder).collect()
    assert len(got) == jobs.species_view(spark, folder).count()
    for r in got:
        key = (r.genus_name, r.species_name)
        assert [tuple(t) for t in r.traits] == sorted(traits[key], key=lambda t: (t[0] or "", t[1]))
        assert r.organs == sorted(set(organs[key])) and r.common_names == sorted(names[key])
        assert [((m.organ_name or "", m.measurement, m.unit), m.facts) for m in r.measurements] == sorted(Counter(numbers[key]).items())
        assert r.sources == len(set(sources[key]))
