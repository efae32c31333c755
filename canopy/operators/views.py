"""Denormalising views: stored ids shown as names.

Every view is a chain of left joins onto tables that are unique on the joined
id, so each keeps exactly the row count of its first table.  Only the joins a
view needs are made (Spark cannot drop an unused outer join by itself).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.columns import join_synonyms
from canopy.operators.resolve import lookup


def genus_view(genus: DataFrame) -> DataFrame:
    return genus.select("name", "source_name", "genus_id")


def organ_view(organ: DataFrame) -> DataFrame:
    return organ.select("name", "source_name", "organ_id")


def unit_view(unit: DataFrame) -> DataFrame:
    return unit.select("name", "source_name", "unit_id")


def tag_type_view(tag_type: DataFrame) -> DataFrame:
    return tag_type.select("name", "description", "source_name", "tag_type_id")


def species_view(species: DataFrame, genus: DataFrame) -> DataFrame:
    out = lookup(species, genus, {"genus_id": "genus_id"}, {"genus_name": "name"})
    return out.select("genus_name", F.col("name").alias("species_name"), "source_name", "species_id")


def species_organ_view(
    species_organ: DataFrame, species: DataFrame, genus: DataFrame, organ: DataFrame
) -> DataFrame:
    out = lookup(
        species_organ,
        species,
        {"species_id": "species_id"},
        {"species_name": "name", "genus_id": "genus_id"},
    )
    out = lookup(out, genus, {"genus_id": "genus_id"}, {"genus_name": "name"})
    out = lookup(out, organ, {"organ_id": "organ_id"}, {"organ_name": "name"})
    return out.select(
        "genus_name",
        "species_name",
        "organ_name",
        "source_name",
        "species_organ_id",
        "genus_id",
        "species_id",
        "organ_id",
    )


def measurement_view(measurement: DataFrame, unit: DataFrame) -> DataFrame:
    out = lookup(measurement, unit, {"unit_id": "unit_id"}, {"unit": "name"})
    return out.select("name", "unit", "source_name", "measurement_id")


def publication_view(publication: DataFrame) -> DataFrame:
    return publication.select(
        "doi",
        "author",
        "title",
        "journal",
        "year",
        "volume",
        "issue",
        "page_start",
        "page_end",
        "url",
        "source_name",
    )


def website_view(website: DataFrame) -> DataFrame:
    return website.select("name", "description", "url", "organization", "source_name")


def vocabulary_view(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.select(
        "type", "value", join_synonyms("synonyms").alias("synonyms"), "source_name"
    )


def api_genus(genus: DataFrame, ledger: DataFrame) -> DataFrame:
    """Public genus listing: id, the id of its sheet in the ledger, and name."""
    sheets = ledger.filter(F.col("target") == "genus").select("source_name", "source_id")
    out = lookup(genus, sheets, {"source_name": "source_name"}, {"source_id": "source_id"})
    return out.select("genus_id", "source_id", "name")


def api_species(species: DataFrame, genus: DataFrame) -> DataFrame:
    return species_view(species, genus).select("species_id", "genus_name", "species_name")


def species_preview(species: DataFrame, genus: DataFrame) -> DataFrame:
    """The first ten species by genus then species name (binary order)."""
    return (
        species_view(species, genus)
        .orderBy("genus_name", "species_name")
        .limit(10)
        .select("genus_name", "species_name", "source_name")
    )


def register_views(spark: SparkSession, views: dict[str, DataFrame], prefix: str = "") -> None:
    """Expose frames to Spark SQL as temporary views."""
    for name, df in views.items():
        df.createOrReplaceTempView(f"{prefix}{name}")


# --- facts by name ----------------------------------------------------------


def _subject_names(facts: DataFrame, species: DataFrame, genus: DataFrame, species_organ: DataFrame, organ: DataFrame) -> DataFrame:
    out = lookup(facts, species, {"species_id": "species_id"}, {"species_name": "name", "_genus": "genus_id"})
    out = lookup(out, genus, {"_genus": "genus_id"}, {"genus_name": "name"})
    if "species_organ_id" not in facts.columns:
        return out.drop("_genus")
    # Many facts are about no organ, and each cites either a publication or a website.
    cited = tuple(c for c in ("publication_id", "website_id") if c in facts.columns) or ("species_id",)
    out = lookup(out, species_organ, {"species_organ_id": "species_organ_id"}, {"_organ": "organ_id"}, cited)
    return lookup(out, organ, {"_organ": "organ_id"}, {"organ_name": "name"}).drop("_genus", "_organ")


def citation_names(facts: DataFrame, publication: DataFrame, website: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Adds what facts cite, and the hardiness zone their row names."""
    if "publication_id" not in facts.columns:
        return facts
    out = lookup(
        facts,
        publication,
        {"publication_id": "publication_id"},
        {"publication_doi": "doi", "publication_title": "title"},
        ("website_id",),
    )
    out = lookup(out, website, {"website_id": "website_id"}, {"website_url": "url"}, ("publication_doi",))
    if "usda_zone_id" not in facts.columns:
        return out
    zones = vocabulary.select("controlled_vocabulary_id", "value")
    return lookup(out, zones, {"usda_zone_id": "controlled_vocabulary_id"}, {"usda_zone": "value"})


def named_vocabulary_facts(facts: DataFrame, dims) -> DataFrame:
    """Categorical facts with species, organ, trait, value and citation names."""
    out = _subject_names(facts.drop("property"), dims.species, dims.genus, dims.species_organ, dims.organ)
    terms = dims.vocabulary.select("controlled_vocabulary_id", "type", "value")
    out = lookup(out, terms, {"controlled_vocabulary_id": "controlled_vocabulary_id"}, {"property": "type", "value": "value"})
    return citation_names(out, dims.publication, dims.website, dims.vocabulary)


def named_measurement_facts(facts: DataFrame, dims) -> DataFrame:
    """Numeric facts with species, organ, measurement and unit names."""
    out = _subject_names(facts, dims.species, dims.genus, dims.species_organ, dims.organ)
    out = lookup(out, dims.measurement, {"measurement_id": "measurement_id"}, {"measurement": "name", "_unit": "unit_id"})
    out = lookup(out, dims.unit, {"_unit": "unit_id"}, {"unit": "name"}).drop("_unit")
    return citation_names(out, dims.publication, dims.website, dims.vocabulary).withColumn(
        "value", F.col("measurement_value")
    )


def named_tag_facts(facts: DataFrame, dims) -> DataFrame:
    """Free-text facts with species, organ and tag type names."""
    out = _subject_names(facts, dims.species, dims.genus, dims.species_organ, dims.organ)
    tags = dims.tag_type.select("tag_type_id", "name")
    out = lookup(out, tags, {"tag_type_id": "tag_type_id"}, {"tag": "name"})
    return citation_names(out, dims.publication, dims.website, dims.vocabulary).withColumn(
        "value", F.col("tag_value")
    )


VOCABULARY_FACT_COLUMNS = (
    "genus_name",
    "species_name",
    "organ_name",
    "property",
    "value",
    "publication_doi",
    "website_url",
    "accessed",
)
MEASUREMENT_FACT_COLUMNS = (
    "genus_name",
    "species_name",
    "organ_name",
    "measurement",
    "unit",
    "value",
    "precision",
    "uncertainty",
    "publication_doi",
    "website_url",
    "accessed",
)
TAG_FACT_COLUMNS = (
    "genus_name",
    "species_name",
    "organ_name",
    "tag",
    "value",
    "usda_zone",
    "publication_doi",
    "website_url",
    "accessed",
)


def vocabulary_fact_view(facts: DataFrame, dims) -> DataFrame:
    """Categorical facts with the cited publication's title or the registered site URL."""
    return named_vocabulary_facts(facts, dims).select(
        "genus_name",
        "species_name",
        "organ_name",
        "property",
        "value",
        "publication_title",
        "website_url",
        "accessed",
    )
