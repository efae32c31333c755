"""Key resolution: sheet names to stored ids, as left joins that keep row counts.

Every function adds id and error columns to a whole DataFrame.  Lookup sides
are first made unique on their join key (ties go to the smallest id), so a
left join never adds or drops rows.

Every lookup side is one stored table, or an aggregate of one, so Spark knows its
size from the files and broadcasts it only under the session's
``spark.sql.autoBroadcastJoinThreshold``.  A larger side is joined by shuffle,
with AQE splitting skewed probe keys (one species may hold a third of all
observation rows).  Names two tables away take two lookups instead of a joined
side: Spark sizes a join of two tables as the product of their sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy import schema as S
from canopy.functions.columns import url_origin


def unique_lookup(dim: DataFrame, keys: list[str], id_col: str, **extra: str) -> DataFrame:
    """``dim`` reduced to one row per key: the smallest id, plus extra columns of that row."""
    if not extra:
        return dim.groupBy(*keys).agg(F.min(id_col).alias(id_col))
    picked = F.min(F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(c) for c in extra.values()]))
    return dim.groupBy(*keys).agg(picked.alias("_p")).select(
        *keys, F.col("_p.id").alias(id_col), *[F.col(f"_p.{c}").alias(a) for a, c in extra.items()]
    )


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: dict[str, str],
    take: dict[str, str],
    spread: tuple[str, ...] = (),
) -> DataFrame:
    """Left-join ``dim`` (already unique on its keys) onto ``df``.

    ``on`` maps columns of ``df`` to key columns of ``dim``; ``take`` maps new
    column names to the ``dim`` columns to bring along.  A NULL key never
    matches.

    A shuffle sends all rows with a NULL key to one task.  Where many rows have
    none, ``spread`` names columns of ``df`` by whose values they are dealt out
    instead; the keys must be strings then.
    """
    right = dim.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(on.values())],
        *[F.col(c).alias(a) for a, c in take.items()],
    )
    cond = None
    for i, left_col in enumerate(on):
        c = df[left_col] == right[f"_k{i}"]
        if spread:
            dealt = F.xxhash64(*[df[s] for s in spread]).cast("string")
            c = (F.coalesce(df[left_col], dealt) == right[f"_k{i}"]) & df[left_col].isNotNull()
        cond = c if cond is None else cond & c
    joined = df.join(right, cond, "left")
    return joined.drop(*[f"_k{i}" for i in range(len(on))])


def first_error(*checks: tuple[Column, str]) -> Column:
    """The code of the first check whose condition holds, else NULL."""
    out = None
    for cond, code in checks:
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out if out is not None else F.lit(None).cast("string")


# --- dimensions as lookups -------------------------------------------------


def genus_lookup(genus: DataFrame) -> DataFrame:
    return genus.select(F.col("name").alias("genus_name"), "genus_id")


def species_lookup(species: DataFrame, genus: DataFrame) -> DataFrame:
    """Species keyed by (genus name, species name), with both ids."""
    g = genus.select(F.col("genus_id").alias("_gid"), F.col("name").alias("genus_name"))
    return species.join(g, species["genus_id"] == g["_gid"], "inner").select(
        "genus_name", F.col("name").alias("species_name"), "species_id", "genus_id"
    )


def _species_error() -> Column:
    return first_error(
        (F.col("genus_id").isNull(), S.UNKNOWN_GENUS),
        (F.col("species_id").isNull(), S.UNKNOWN_SPECIES),
    )


def _organ_error(organ_col: str) -> Column:
    has_organ = F.col(organ_col).isNotNull()
    return first_error(
        (has_organ & F.col("organ_id").isNull(), S.UNKNOWN_ORGAN),
        (has_organ & F.col("species_organ_id").isNull(), S.UNKNOWN_SPECIES_ORGAN),
    )


def resolve_species(
    df: DataFrame,
    genus: DataFrame,
    species: DataFrame,
    genus_col: str = "genus_name",
    species_col: str = "species_name",
) -> DataFrame:
    """Adds ``genus_id``, ``species_id`` and ``species_error``.

    unknown_genus when the genus name is NULL or not loaded, else unknown_species
    when the pair is not loaded.
    """
    out = lookup(df, genus_lookup(genus), {genus_col: "genus_name"}, {"genus_id": "genus_id"})
    sp = species.select(F.col("genus_id").alias("_sg"), F.col("name").alias("_sn"), "species_id")
    out = lookup(out, sp, {"genus_id": "_sg", species_col: "_sn"}, {"species_id": "species_id"})
    return out.withColumn("species_error", _species_error())


def species_organ_pairs(species_organ: DataFrame) -> DataFrame:
    """The pair table made unique on (species, organ): repeated pairs match once."""
    return unique_lookup(species_organ, ["species_id", "organ_id"], "species_organ_id")


def resolve_species_organ(
    df: DataFrame,
    organ: DataFrame,
    species_organ: DataFrame,
    organ_col: str = "organ_name",
) -> DataFrame:
    """Adds ``organ_id``, ``species_organ_id`` and ``organ_error`` (needs ``species_id``).

    Rows without an organ get NULLs and no error.
    """
    out = lookup(df, organ.select("name", "organ_id"), {organ_col: "name"}, {"organ_id": "organ_id"})
    out = lookup(
        out,
        species_organ_pairs(species_organ),
        {"species_id": "species_id", "organ_id": "organ_id"},
        {"species_organ_id": "species_organ_id"},
    )
    return out.withColumn("organ_error", _organ_error(organ_col))


def species_with_organs(species: DataFrame, species_organ: DataFrame) -> DataFrame:
    """Species with ``organs``, a map from each organ of the species to the id of the pair."""
    pair = F.struct("organ_id", "species_organ_id")
    organs = species_organ_pairs(species_organ.filter("organ_id IS NOT NULL")).groupBy("species_id").agg(
        F.map_from_entries(F.collect_list(pair)).alias("organs")
    )
    return species.select("genus_id", "name", "species_id").join(organs, "species_id", "left")


def resolve_species_and_organ(df: DataFrame, genus: DataFrame, organ: DataFrame, species: DataFrame) -> DataFrame:
    """What ``resolve_species`` and ``resolve_species_organ`` add, by one lookup in ``species_with_organs``."""
    out = lookup(df, genus_lookup(genus), {"genus_name": "genus_name"}, {"genus_id": "genus_id"})
    keys = {"genus_id": "genus_id", "species_name": "name"}
    out = lookup(out, species, keys, {"species_id": "species_id", "_organs": "organs"})
    out = lookup(out, organ.select("name", "organ_id"), {"organ_name": "name"}, {"organ_id": "organ_id"})
    out = out.withColumn("species_organ_id", F.col("_organs")[F.col("organ_id")]).drop("_organs")
    return out.withColumn("species_error", _species_error()).withColumn("organ_error", _organ_error("organ_name"))


def resolve_data_source(
    df: DataFrame,
    publication: DataFrame,
    website: DataFrame,
    source_col: str = "data_source",
) -> DataFrame:
    """Adds publication and website ids and the registered DOI / URL, plus ``source_match``.

    A DOI match wins; else the exact registered URL; else the URL's origin.
    Exactly one of the two ids is set for a resolved source.
    """
    pubs = publication.select("doi", "publication_id")
    sites = website.select("url", "website_id")
    out = lookup(df, pubs, {source_col: "doi"}, {"publication_id": "publication_id", "publication_doi": "doi"})
    out = lookup(out, sites, {source_col: "url"}, {"_exact_id": "website_id", "_exact_url": "url"})
    out = out.withColumn("_origin", url_origin(source_col))
    out = lookup(out, sites, {"_origin": "url"}, {"_origin_id": "website_id", "_origin_url": "url"}, (source_col,))
    by_pub = F.col("publication_id").isNotNull()
    return (
        out.withColumn("website_id", F.when(~by_pub, F.coalesce("_exact_id", "_origin_id")))
        .withColumn("website_url", F.when(~by_pub, F.coalesce("_exact_url", "_origin_url")))
        .withColumn(
            "source_match",
            F.when(by_pub, "doi")
            .when(F.col("_exact_id").isNotNull(), "url")
            .when(F.col("_origin_id").isNotNull(), "origin"),
        )
        .withColumn("source_error", F.when(F.col("source_match").isNull(), S.UNKNOWN_DATA_SOURCE))
        .drop("_exact_id", "_exact_url", "_origin", "_origin_id", "_origin_url")
    )


def resolve_source(df: DataFrame, ledger: DataFrame, name_col: str = "source_name") -> DataFrame:
    """Adds ``source_id`` and ``sheet_error`` (unknown_source) by the sheet's name.

    A name that several targets have a sheet of resolves to the smallest id.
    """
    sheets = unique_lookup(ledger, ["source_name"], "source_id").withColumnRenamed("source_name", "name")
    out = lookup(df, sheets, {name_col: "name"}, {"source_id": "source_id"})
    return out.withColumn("sheet_error", F.when(F.col("source_id").isNull(), S.UNKNOWN_SOURCE))


def vocabulary_types(spark: SparkSession) -> DataFrame:
    """The seeded trait types of the controlled vocabulary, one row each."""
    names = F.array(*[F.lit(t) for t in S.SEEDED_VOCABULARY_TYPES])
    return spark.sql("SELECT 1").select(F.explode(names).alias("name"))


def property_kinds(spark: SparkSession, measurement: DataFrame, tag_type: DataFrame) -> DataFrame:
    """One row per known type name with its kind; vocabulary beats measurement beats tag."""
    names = (
        vocabulary_types(spark)
        .select("name", F.lit(0).alias("priority"), F.lit(S.KIND_VOCABULARY).alias("kind"))
        .unionByName(measurement.select("name", F.lit(1).alias("priority"), F.lit(S.KIND_MEASUREMENT).alias("kind")))
        .unionByName(tag_type.select("name", F.lit(2).alias("priority"), F.lit(S.KIND_TAG).alias("kind")))
    )
    return names.groupBy("name").agg(F.min_by("kind", "priority").alias("kind"))


def classify_property(
    df: DataFrame,
    spark: SparkSession,
    measurement: DataFrame,
    tag_type: DataFrame,
    type_col: str = "type",
) -> DataFrame:
    """Adds ``kind`` and ``kind_error`` (unknown_type) by the type's name alone."""
    out = lookup(df, property_kinds(spark, measurement, tag_type), {type_col: "name"}, {"kind": "kind"})
    return out.withColumn("kind_error", F.when(F.col("kind").isNull(), S.UNKNOWN_TYPE))


def resolve_measurement(
    df: DataFrame,
    unit: DataFrame,
    measurement: DataFrame,
    type_col: str = "type",
    unit_col: str = "unit",
) -> DataFrame:
    """Adds ``unit_id``, ``measurement_id`` and ``measurement_error``."""
    out = lookup(df, unit.select("name", "unit_id"), {unit_col: "name"}, {"unit_id": "unit_id"})
    out = lookup(
        out,
        unique_lookup(measurement, ["name", "unit_id"], "measurement_id"),
        {type_col: "name", "unit_id": "unit_id"},
        {"measurement_id": "measurement_id"},
    )
    return out.withColumn(
        "measurement_error",
        first_error(
            (F.col("unit_id").isNull(), S.UNKNOWN_UNIT),
            (F.col("measurement_id").isNull(), S.UNKNOWN_MEASUREMENT),
        ),
    )


def tag_type_lookup(tag_type: DataFrame) -> DataFrame:
    """Tag types unique by name: repeated names resolve to the smallest id."""
    return unique_lookup(tag_type, ["name"], "tag_type_id")


def vocabulary_terms(vocabulary: DataFrame) -> DataFrame:
    """Loaded terms keyed by (type name, value)."""
    return vocabulary.select("type", "value", "controlled_vocabulary_id")


# Terms that a trait type may have for its tokens to be compared with all of them within a row.
TERMS_IN_ROW = 1000


def short_term_lists(vocabulary: DataFrame) -> DataFrame:
    """The terms of each trait type as one list; types with over ``TERMS_IN_ROW`` terms are left out."""
    terms = vocabulary_terms(vocabulary)
    short = terms.groupBy("type").count().filter(F.col("count") <= TERMS_IN_ROW)
    return terms.join(short, "type", "left_semi").groupBy("type").agg(F.collect_list("value").alias("terms"))


def zone_terms(vocabulary: DataFrame) -> DataFrame:
    """The hardiness zone terms."""
    return vocabulary.filter(F.col("type") == S.ZONE_TYPE).select(
        F.col("value").alias("zone"), F.col("controlled_vocabulary_id").alias("zone_id")
    )
