"""Fact shape and term checks on made-up broken facts."""

from __future__ import annotations

from canopy.operators import quality


def _facts(spark, rows, numeric=False):
    cols = "species_id string, species_organ_id string, publication_id string, website_id string"
    if numeric:
        cols += ", measurement_id string, measurement_value double"
    return spark.createDataFrame(rows, cols)


def test_shape_rules_report_each_broken_rule(spark):
    vocab = _facts(spark, [("s", "so", "p", None), (None, "so", "p", None), ("s", None, "p", "w"), ("s", None, None, None)])
    numeric = _facts(spark, [("s", None, "p", None, "m", 1.0), ("s", None, None, "w", None, 2.0), ("s", None, "p", None, None, None)], True)
    tags = _facts(spark, [("s", None, None, "w")])
    got = sorted(tuple(r) for r in quality.check_property_values(vocab, numeric, tags).collect())
    assert got == [
        ("numeric", "measurement_pair"),
        ("vocabulary", "organ_without_species"),
        ("vocabulary", "source_count"),
        ("vocabulary", "source_count"),
    ]


def test_term_of_another_type_is_reported(spark):
    vocabulary = spark.createDataFrame(
        [("v1", "flower_color", "red"), ("v2", "shade_tolerance", "partial")],
        "controlled_vocabulary_id string, type string, value string",
    )
    facts = spark.createDataFrame(
        [("v1", "flower_color"), ("v2", "flower_color"), ("v9", "toxicity")],
        "controlled_vocabulary_id string, property string",
    )
    got = sorted(tuple(r) for r in quality.check_vocabulary_type(facts, vocabulary).collect())
    assert got == [("flower_color", "partial"), ("toxicity", None)]


def test_review_status_outside_the_three_states(spark):
    df = spark.createDataFrame([("pending",), ("Approved",), (None,), ("done",), ("rejected",)], "qa_status string")
    assert sorted(r.qa_status for r in quality.check_qa_status(df).collect()) == ["Approved", "done"]
