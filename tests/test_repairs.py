"""Refused observations corrected and ingested again, worked by hand."""

from __future__ import annotations
from canopy.plans import jobs

from sheets import OBSERVATIONS, observation, write_catalogue


def test_rows_with_one_correction_are_recovered(spark, tmp_path):
    more = [
        observation(1, values="Red"),  # corrected, but its id is stored already
        observation(40, source_name="b", genus_name="Aca", values="WHITE,red,crimson"),
        observation(41, source_name="b", genus_name="Acca", species_name="sellowianum"),
        observation(42, source_name="b", genus_name="Accccca"),
    ]
    folder = write_catalogue(str(tmp_path / "sheets"), [row for row, _ in OBSERVATIONS] + more)
    before = jobs.ingest_observations(spark, folder).collect()
    got = {r.source_name: tuple(r)[1:] for r in jobs.repair_rejects(spark, folder).collect()}
    # rejected, repaired, still_rejected, recovered_facts; "red, white" and "crimson" are recovered in the first sheet
    refused = sum(error is not None for _, error in OBSERVATIONS) + 1
    assert got == {"Acca sellowiana": (refused, 2, refused - 2, 3), "b": (3, 2, 1, 4)}
    assert jobs.ingest_observations(spark, folder).collect() == before
