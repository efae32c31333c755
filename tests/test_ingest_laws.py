"""Laws of the ingest on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from canopy.functions.columns import value_tokens
from canopy.operators.observations import ingest
from canopy.plans import jobs
from canopy.plans.catalog import Catalog


def test_every_row_is_accepted_or_rejected_once(spark, odd):
    total = pq.read_metadata(os.path.join(odd, "observation_rows.parquet")).num_rows
    summary = jobs.ingest_observations(spark, odd).collect()
    assert sum(r.rows for r in summary) == total
    assert all(r.accepted + r.rejected == r.rows for r in summary)
    rejects = jobs.observation_rejects(spark, odd).count()
    assert rejects == sum(r.rejected for r in summary)


def test_facts_are_the_tokens_of_accepted_rows(spark, odd):
    res = Catalog.shared(spark, odd).ingest()
    tokens = res.rows.select(F.coalesce(F.size(value_tokens("values")), F.lit(0)).alias("n")).agg(F.sum("n")).first()[0]
    facts = res.vocabulary_facts.count() + res.measurement_facts.count() + res.tag_facts.count()
    assert facts == tokens
    accepted = res.rows.select("property_input_id")
    assert accepted.distinct().count() == accepted.count()
    for table in (res.vocabulary_facts, res.measurement_facts, res.tag_facts):
        assert table.join(accepted, "property_input_id", "left_anti").count() == 0


def test_result_does_not_depend_on_partitioning(spark, odd):
    cat = Catalog.shared(spark, odd)
    dims = cat.dimensions()
    sheet = cat.sheet("observation")

    def verdicts(parts: int):
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            rows = ingest(spark, sheet.repartition(parts), dims).verdicts.select("row_ref", "input_id", "error").collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
        return sorted(tuple(r) for r in rows)

    assert verdicts(1) == verdicts(7)
