"""A word index over the catalogue's texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.operators.views import species_view

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words(text: Column) -> Column:
    """Lower-case runs of letters, combining marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def word_index(common_names: DataFrame, tag_facts: DataFrame, dims) -> DataFrame:
    """How often each word occurs in the names and in the free-text remarks of each loaded species.

    ``common_names`` has species_id and name.  A name counts once per species,
    and so does each part of the species' own name; every remark counts.
    """
    species = species_view(dims.species, dims.genus).select("species_id", "genus_name", "species_name")
    own = species.select("species_id", F.explode(F.array("genus_name", "species_name")).alias("text"))
    texts = own.unionByName(common_names.distinct().withColumnRenamed("name", "text")).withColumn("in_names", F.lit(1))
    remarks = tag_facts.select("species_id", F.col("tag_value").alias("text"), F.lit(0).alias("in_names"))
    found = texts.unionByName(remarks).select("species_id", "in_names", F.explode(words(F.col("text"))).alias("word"))
    counted = found.groupBy("word", "species_id").agg(F.sum("in_names").alias("in_names"), F.sum(1 - F.col("in_names")).alias("in_remarks"))
    return counted.join(species, "species_id").select("word", "genus_name", "species_name", "in_names", "in_remarks")
