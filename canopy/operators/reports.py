"""Reports over the fact tables.

Reports group on stored ids first and join names afterwards wherever the
grouping allows it: the distinct (species, organ, term) triples are far fewer
than the facts, so the name joins run on the reduced side.  Every aggregate
here is algebraic or a bounded set (distinct terms of a controlled
vocabulary), so Spark combines partial aggregates map-side and a species that
holds a third of all facts never arrives whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canopy import schema as S
from canopy.functions.columns import url_form, zone_sort_key
from canopy.operators.resolve import lookup
from canopy.operators.views import citation_names, named_vocabulary_facts, species_view
from canopy.sources.tables import ROW_REF

TOLERANCE_TRAITS = (
    ("shade_tolerance", "shade_tolerance", "shade_sources"),
    ("soil_tolerance", "soil_tolerance", "soil_sources"),
    ("fire_response", "fire_resilience", "fire_sources"),
    ("salinity_tolerance", "salinity_tolerance", "salinity_sources"),
)
LIMIT_TRAITS = ("precipitation_min", "precipitation_max", "frost_min", "frost_max")
LIMIT_STRUCT = "array<struct<value:double,unit:string,source:string>>"


def trait_profile(named_vocabulary_facts: DataFrame) -> DataFrame:
    """Distinct recorded values per species, organ and trait, sorted (binary order).

    A NULL organ is its own group.
    """
    keys = ["genus_name", "species_name", "organ_name", "property"]
    return named_vocabulary_facts.groupBy(*keys).agg(
        F.array_sort(F.collect_set("value")).alias("value")
    )


def trait_profile_from_ids(vocabulary_facts: DataFrame, dims) -> DataFrame:
    """``trait_profile`` computed on ids first: distinct triples, then names."""
    triples = vocabulary_facts.select("species_id", "species_organ_id", "controlled_vocabulary_id").distinct()
    return trait_profile(named_vocabulary_facts(triples, dims))


def trait_profile_changes(before: DataFrame, after: DataFrame, dims) -> DataFrame:
    """Trait profile values that appear or disappear between two sets of categorical facts.

    Both sides are grouped together, so groups that one side lacks, and those
    without an organ, need no outer join.
    """
    ids = ("species_id", "species_organ_id", "controlled_vocabulary_id")
    sides = before.select(*ids, F.lit(True).alias("old")).unionByName(after.select(*ids, F.lit(False).alias("old")))
    values = named_vocabulary_facts(sides.distinct(), dims).groupBy("genus_name", "species_name", "organ_name", "property").agg(
        F.collect_set(F.when(F.col("old"), F.col("value"))).alias("was"),
        F.collect_set(F.when(~F.col("old"), F.col("value"))).alias("now"),
    )
    return values.select(
        "genus_name", "species_name", "organ_name", "property",
        F.array_sort(F.array_except("now", "was")).alias("added"),
        F.array_sort(F.array_except("was", "now")).alias("removed"),
    ).filter((F.size("added") > 0) | (F.size("removed") > 0))


def species_dossier(facts: DataFrame, common_names: DataFrame, dims) -> DataFrame:
    """All that is recorded about each loaded species, one row each, with empty lists where nothing is.

    ``common_names`` has species_id and name.  Facts are reduced on ids before
    names are joined, so a row holds distinct traits and per-trait figures, not facts.
    """
    def listed(df: DataFrame, name: str, *columns: str) -> DataFrame:
        item = F.struct(*columns) if len(columns) > 1 else F.col(columns[0])
        return df.groupBy("species_id").agg(F.sort_array(F.collect_set(item)).alias(name))

    organs = lookup(dims.species_organ, dims.organ, {"organ_id": "organ_id"}, {"organ_name": "name"})
    terms = facts.filter(F.col("kind") == S.KIND_VOCABULARY)
    terms = terms.select("species_id", "species_organ_id", "controlled_vocabulary_id").distinct()
    traits = named_vocabulary_facts(terms, dims).groupBy("species_id", "organ_name", "property").agg(
        F.array_sort(F.collect_set("value")).alias("value")
    )
    number = F.when(~F.isnan("measurement_value"), F.col("measurement_value"))
    numeric = facts.filter(F.col("kind") == S.KIND_MEASUREMENT).groupBy("species_id", "species_organ_id", "measurement_id").agg(
        F.count(F.lit(1)).alias("facts"), F.min(number).alias("min_value"), F.max(number).alias("max_value")
    )
    numeric = lookup(numeric, organs, {"species_organ_id": "species_organ_id"}, {"organ_name": "organ_name"}, ("species_id", "measurement_id"))
    numeric = _measurement_names(numeric, dims)
    cited = facts.groupBy("species_id").agg(F.count_distinct(F.coalesce("publication_id", "website_id")).alias("sources"))
    lists = (
        listed(common_names, "common_names", "name"),
        listed(organs, "organs", "organ_name"),
        listed(traits, "traits", "organ_name", "property", "value"),
        listed(numeric, "measurements", "organ_name", "measurement", "unit", "facts", "min_value", "max_value"),
    )
    out = species_view(dims.species, dims.genus).select("species_id", "genus_name", "species_name")
    for df in lists:
        name = df.columns[-1]
        out = out.join(df, "species_id", "left").withColumn(name, F.coalesce(name, F.array().cast(df.schema[name].dataType)))
    out = out.join(cited, "species_id", "left").withColumn("sources", F.coalesce("sources", F.lit(0).cast("bigint")))
    return out.drop("species_id")


def trait_profile_by_zone(vocabulary_facts: DataFrame, dims) -> DataFrame:
    """``trait_profile`` split by the hardiness zone an observation row names.

    Facts from rows without a zone form their own group (``usda_zone`` NULL).
    Distinct (species, pair, term, zone) ids are taken before any name is
    joined, so the name lookups see one row per combination.
    """
    quads = vocabulary_facts.select(
        "species_id", "species_organ_id", "controlled_vocabulary_id", "usda_zone_id"
    ).distinct()
    named = named_vocabulary_facts(quads, dims)
    zones = dims.vocabulary.select("controlled_vocabulary_id", "value")
    named = lookup(named, zones, {"usda_zone_id": "controlled_vocabulary_id"}, {"usda_zone": "value"})
    keys = ["genus_name", "species_name", "organ_name", "property", "usda_zone"]
    return named.groupBy(*keys).agg(F.array_sort(F.collect_set("value")).alias("value"))


def fact_source(doi: str = "publication_doi", url: str = "website_url"):
    """A fact's cited source: the DOI, else the registered URL."""
    return F.coalesce(F.col(doi), F.col(url))


def property_view(named_vocabulary_facts: DataFrame, named_measurement_facts: DataFrame) -> DataFrame:
    """Categorical and numeric facts in one long relation by name."""
    cat = named_vocabulary_facts.select(
        "genus_name",
        "species_name",
        "usda_zone",
        F.col("property").alias("vocabulary_type"),
        F.col("value").alias("vocabulary_value"),
        F.lit(None).cast("string").alias("measurement_name"),
        F.lit(None).cast("double").alias("measurement_value"),
        F.lit(None).cast("string").alias("measurement_unit"),
        fact_source().alias("data_source"),
    )
    num = named_measurement_facts.select(
        "genus_name",
        "species_name",
        "usda_zone",
        F.lit(None).cast("string").alias("vocabulary_type"),
        F.lit(None).cast("string").alias("vocabulary_value"),
        F.col("measurement").alias("measurement_name"),
        F.col("value").alias("measurement_value"),
        F.col("unit").alias("measurement_unit"),
        fact_source().alias("data_source"),
    )
    return cat.unionByName(num)


def zone_list(vocabulary: DataFrame):
    """The sorted hardiness zone terms as one array-valued scalar subquery.

    The zones are the terms of one controlled-vocabulary type, so the value is
    bounded by the vocabulary; Spark evaluates the subquery once and inlines
    its result, so no join is planned.
    """
    return (
        vocabulary.filter(F.col("type") == S.ZONE_TYPE)
        .agg(F.array_sort(F.collect_set("value")).alias("zones"))
        .scalar()
    )


def species_zone_grid(species: DataFrame, genus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every loaded species paired with every hardiness zone term.

    Each species row explodes the zone list, so the output is linear in the
    species table and needs neither a shuffle nor a join.
    """
    sp = species_view(species, genus).select("species_id", "genus_name", "species_name")
    return sp.select("species_id", "genus_name", "species_name", F.explode(zone_list(vocabulary)).alias("usda_zone"))


def species_tolerance_by_zone(grid: DataFrame, facts: DataFrame, verdicts: DataFrame, dims) -> DataFrame:
    """Per species and zone: tolerance terms and sources, limits as (value, unit, source).

    A fact applies to the zone its row names, or to every zone when the row
    names none; a row naming a zone that is not registered applies to no zone.
    Only facts of the reported traits are read, made distinct on ids and then
    named.  They are aggregated once per (species, zone or none); each grid row
    unions its zone's aggregate with the zone-free one, so no fact is copied
    across zones before aggregating.
    """
    elsewhere = verdicts.filter(F.col("usda_zone").isNotNull() & F.col("usda_zone_id").isNull()).select(ROW_REF)
    limits = dims.measurement.filter(F.col("name").isin(*LIMIT_TRAITS)).select("measurement_id")
    ids = ("species_id", "usda_zone_id", "publication_id", "website_id")
    terms = facts.filter(F.col("property").isin(*[t for t, _, _ in TOLERANCE_TRAITS])).join(elsewhere, ROW_REF, "left_anti")
    numbers = facts.join(limits, "measurement_id", "left_semi").join(elsewhere, ROW_REF, "left_anti")
    cited = (dims.publication, dims.website, dims.vocabulary)
    terms = citation_names(terms.select(*ids, "property", "controlled_vocabulary_id").distinct(), *cited)
    terms = lookup(terms, dims.vocabulary, {"controlled_vocabulary_id": "controlled_vocabulary_id"}, {"value": "value"})
    numbers = citation_names(numbers.select(*ids, "measurement_id", "measurement_value").distinct(), *cited)
    numbers = lookup(numbers, dims.measurement, {"measurement_id": "measurement_id"}, {"property": "name", "_unit": "unit_id"})
    numbers = lookup(numbers, dims.unit, {"_unit": "unit_id"}, {"unit": "name"})

    source = fact_source()
    cat = terms.select("species_id", "usda_zone", "property", "value", source.alias("source"))
    limit = F.struct(F.col("measurement_value").alias("value"), "unit", source.alias("source"))
    num = numbers.select("species_id", "usda_zone", "property", limit.alias("limit"))
    cat_aggs = []
    for trait, out_name, src_name in TOLERANCE_TRAITS:
        hit = F.col("property") == trait
        cat_aggs += [
            F.collect_set(F.when(hit, F.col("value"))).alias(out_name),
            F.collect_set(F.when(hit, F.col("source"))).alias(src_name),
        ]
    num_aggs = [F.collect_set(F.when(F.col("property") == t, F.col("limit"))).alias(t) for t in LIMIT_TRAITS]
    cat_g = cat.groupBy("species_id", "usda_zone").agg(*cat_aggs)
    num_g = num.groupBy("species_id", "usda_zone").agg(*num_aggs)
    # Zone-free facts group under a NULL zone, so the keys are compared
    # null-safely: each (species, zone or none) appears once.
    n = num_g.select(F.col("species_id").alias("_s"), F.col("usda_zone").alias("_z"), *LIMIT_TRAITS)
    keyed = cat_g.join(
        n, (cat_g["species_id"] == n["_s"]) & cat_g["usda_zone"].eqNullSafe(n["_z"]), "full"
    )
    both = keyed.select(
        F.coalesce("species_id", "_s").alias("species_id"),
        F.when(F.col("species_id").isNotNull(), F.col("usda_zone")).otherwise(F.col("_z")).alias("usda_zone"),
        *[c for c in keyed.columns if c not in ("species_id", "usda_zone", "_s", "_z")],
    )
    fields = [n for _, o, s in TOLERANCE_TRAITS for n in (o, s)] + list(LIMIT_TRAITS)
    general = both.filter(F.col("usda_zone").isNull()).select(
        "species_id", *[F.col(f).alias(f"_g_{f}") for f in fields]
    )
    zoned = both.filter(F.col("usda_zone").isNotNull()).select(
        "species_id", "usda_zone", *[F.col(f).alias(f"_z_{f}") for f in fields]
    )
    out = grid.join(general, "species_id", "left").join(zoned, ["species_id", "usda_zone"], "left")
    cols = []
    for f in fields:
        empty = F.array().cast(LIMIT_STRUCT if f in LIMIT_TRAITS else "array<string>")
        merged = F.array_union(F.coalesce(F.col(f"_g_{f}"), empty), F.coalesce(F.col(f"_z_{f}"), empty))
        cols.append(F.array_sort(merged).alias(f))
    return out.select("genus_name", "species_name", "usda_zone", *cols)


TRAIT_IDS = ("kind", "property", "measurement_id", "tag_type_id")


def _trait_names(grouped: DataFrame, dims) -> DataFrame:
    """Adds ``trait``, the name behind the trait ids of facts grouped on ``TRAIT_IDS``."""
    out = lookup(grouped, dims.measurement, {"measurement_id": "measurement_id"}, {"_measurement": "name"})
    out = lookup(out, dims.tag_type, {"tag_type_id": "tag_type_id"}, {"_tag": "name"})
    return out.withColumn("trait", F.coalesce("property", "_measurement", "_tag"))


def trait_coverage(facts: DataFrame, dims) -> DataFrame:
    """Per kind and trait: distinct species, facts (repeats included), distinct sources."""
    ids = ("species_id", "publication_id", "website_id")
    counted = _trait_names(facts.groupBy(*TRAIT_IDS, *ids).agg(F.count(F.lit(1)).alias("n")), dims)
    return citation_names(counted, dims.publication, dims.website, dims.vocabulary).groupBy("kind", "trait").agg(
        F.count_distinct("species_id").alias("species"),
        F.sum("n").alias("facts"),
        F.count_distinct(fact_source()).alias("sources"),
    )


def coverage_by_level(facts: DataFrame, dims) -> DataFrame:
    """Loaded species, those with a fact, facts and sources, per genus and trait and for every level above.

    ``genus_name``, ``kind`` and ``trait`` are null where a row sums over them.
    A genus has a row for every kind and trait recorded anywhere.
    """
    ids = ("species_id", "publication_id", "website_id")
    counted = _trait_names(facts.groupBy(*TRAIT_IDS, *ids).agg(F.count(F.lit(1)).alias("n")), dims)
    counted = citation_names(counted, dims.publication, dims.website, dims.vocabulary)
    species = species_view(dims.species, dims.genus).select("species_id", "genus_name")
    levels = ([], ["kind"], ["kind", "trait"])
    sets = [[*genus, *level] for genus in ([], ["genus_name"]) for level in levels]
    recorded = lookup(counted, species, {"species_id": "species_id"}, {"genus_name": "genus_name"}).groupingSets(
        [[F.col(c) for c in columns] for columns in sets], "genus_name", "kind", "trait"
    ).agg(
        F.count_distinct("species_id").alias("recorded"), F.sum("n").alias("facts"), F.count_distinct(fact_source()).alias("sources")
    )
    # No longer than the list of traits that the catalogue defines.
    traits = _trait_names(facts.select(*TRAIT_IDS).distinct(), dims).select("kind", "trait")
    every = F.array_distinct(
        F.concat(
            F.array(F.struct(F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("trait"))),
            F.collect_set(F.struct("kind", F.lit(None).cast("string").alias("trait"))),
            F.collect_set(F.struct("kind", "trait")),
        )
    )
    listed = F.explode(traits.agg(every.alias("levels")).scalar()).alias("level")
    genera = species.groupBy("genus_name").agg(F.count(F.lit(1)).alias("species"))
    everywhere = species.agg(F.lit(None).cast("string").alias("genus_name"), F.count(F.lit(1)).alias("species"))
    grid = genera.unionByName(everywhere).select("genus_name", "species", listed).select("genus_name", "species", "level.*")
    keys = ("genus_name", "kind", "trait")
    figures = recorded.select(*[F.col(c).alias(f"_{c}") for c in keys], "recorded", "facts", "sources")
    joined = grid.join(figures, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "left")
    return joined.select(*keys, "species", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("recorded", "facts", "sources")])


def approx_species_per_trait(facts: DataFrame, dims, log2_registers: int = 14) -> DataFrame:
    """Per kind and trait: an estimate of distinct species, from sketches merged by trait name."""
    sketches = facts.groupBy(*TRAIT_IDS).agg(F.hll_sketch_agg("species_id", log2_registers).alias("sketch"))
    return _trait_names(sketches, dims).groupBy("kind", "trait").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("species_estimate")
    )


def citation_counts(facts: DataFrame, dims) -> DataFrame:
    """Per cited publication (by DOI) or website (by registered URL): facts and species."""
    counted = facts.groupBy("publication_id", "website_id").agg(
        F.count(F.lit(1)).alias("facts"), F.count_distinct("species_id").alias("species")
    )
    named = citation_names(counted, dims.publication, dims.website, dims.vocabulary)
    kind = F.when(F.col("publication_doi").isNotNull(), "publication").otherwise("website")
    return named.filter(fact_source().isNotNull()).select(
        kind.alias("source_kind"), fact_source().alias("source"), "facts", "species"
    )


def _measurement_names(grouped: DataFrame, dims) -> DataFrame:
    """Adds measurement and unit names; after several deliveries more than one id may stand for the same two."""
    out = lookup(grouped, dims.measurement, {"measurement_id": "measurement_id"}, {"measurement": "name", "_unit": "unit_id"})
    return lookup(out, dims.unit, {"_unit": "unit_id"}, {"unit": "name"})


def numeric_trait_summary(measurement_facts: DataFrame, dims) -> DataFrame:
    """Per measurement and unit: facts, min, max and mean, NaN left out of the statistics."""
    v = F.when(~F.isnan("measurement_value"), F.col("measurement_value"))
    return _measurement_names(measurement_facts, dims).groupBy("measurement", "unit").agg(
        F.count(F.lit(1)).alias("facts"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
    )


def numeric_trait_quantiles(measurement_facts: DataFrame, dims, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per measurement and unit (NaN left out)."""
    q = F.percentile_approx("measurement_value", [0.1, 0.5, 0.9], accuracy).alias("_q")
    named = _measurement_names(measurement_facts.filter(~F.isnan("measurement_value")), dims)
    return named.groupBy("measurement", "unit").agg(q).select(
        "measurement", "unit", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))]
    )


def conflicting_values(vocabulary_facts: DataFrame, dims) -> DataFrame:
    """Species, organ and trait groups where several sources report several values."""
    ids = ("species_id", "species_organ_id", "controlled_vocabulary_id", "publication_id", "website_id")
    keys = ["genus_name", "species_name", "organ_name", "property"]
    g = named_vocabulary_facts(vocabulary_facts.select(*ids).distinct(), dims).groupBy(*keys).agg(
        F.array_sort(F.collect_set("value")).alias("values"),
        F.count_distinct(fact_source()).alias("sources"),
    )
    return g.filter((F.size("values") >= 2) & (F.col("sources") >= 2))


def sheet_freshness(verdicts: DataFrame) -> DataFrame:
    """Per observation sheet: oldest and newest accessed date of accepted rows."""
    return (
        verdicts.filter(F.col("error").isNull())
        .groupBy("source_name")
        .agg(
            F.min("accessed_date").alias("first_accessed"),
            F.max("accessed_date").alias("last_accessed"),
            F.count(F.lit(1)).alias("accepted"),
        )
    )


def duplicate_observations(observations: DataFrame) -> DataFrame:
    """Observation rows repeated exactly (all columns, NULL equal to NULL) and how often."""
    cols = list(S.OBSERVATION_COLUMNS)
    return (
        observations.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("source_name", "genus_name", "species_name", "type", "values", "property_input_id", "copies")
    )


def website_url_variants(website: DataFrame) -> DataFrame:
    """Loaded URLs that differ only by scheme, host case, a leading www. or a trailing /."""
    return (
        website.groupBy(url_form("url").alias("form"))
        .agg(F.array_sort(F.collect_set("url")).alias("urls"))
        .filter(F.size("urls") >= 2)
    )


def zone_range_by_species(
    vocabulary_facts: DataFrame, verdicts: DataFrame, species: DataFrame, genus: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Coldest and warmest hardiness zone recorded per species, and the number of zones."""
    zones = vocabulary.filter(F.col("type") == S.ZONE_TYPE)
    from_facts = lookup(
        vocabulary_facts.select("species_id", "controlled_vocabulary_id"),
        zones.select("controlled_vocabulary_id", "value"),
        {"controlled_vocabulary_id": "controlled_vocabulary_id"},
        {"zone": "value"},
    ).filter(F.col("zone").isNotNull()).select("species_id", "zone")
    from_rows = lookup(
        verdicts.filter(F.col("error").isNull() & F.col("usda_zone_id").isNotNull()).select("species_id", "usda_zone_id"),
        zones.select("controlled_vocabulary_id", "value"),
        {"usda_zone_id": "controlled_vocabulary_id"},
        {"zone": "value"},
    ).select("species_id", "zone")
    seen = from_facts.unionByName(from_rows).distinct()
    g = seen.groupBy("species_id").agg(
        F.min(zone_sort_key("zone")).alias("_lo"),
        F.max(zone_sort_key("zone")).alias("_hi"),
        F.count(F.lit(1)).alias("zones"),
    )
    names = species_view(species, genus).select("species_id", "genus_name", "species_name")
    return g.join(names, "species_id", "inner").select(
        "genus_name", "species_name", F.col("_lo.text").alias("min_zone"), F.col("_hi.text").alias("max_zone"), "zones"
    )


def top_species_by_facts(
    vocabulary_facts: DataFrame,
    measurement_facts: DataFrame,
    tag_facts: DataFrame,
    species: DataFrame,
    genus: DataFrame,
    n: int = 20,
) -> DataFrame:
    """The ``n`` species with the most facts of all kinds (ties by genus, species name)."""
    ids = (
        vocabulary_facts.select("species_id")
        .unionByName(measurement_facts.select("species_id"))
        .unionByName(tag_facts.select("species_id"))
    )
    counts = ids.groupBy("species_id").agg(F.count(F.lit(1)).alias("facts"))
    names = species_view(species, genus).select("species_id", "genus_name", "species_name")
    top = (
        counts.join(names, "species_id", "inner")
        .orderBy(F.col("facts").desc(), F.col("genus_name"), F.col("species_name"))
        .limit(n)
    )
    # The top rows are at most n; numbering them needs no global window.
    order = Window.orderBy(F.col("facts").desc(), F.col("genus_name"), F.col("species_name"))
    ranked = top.withColumn("rank", F.row_number().over(order))
    return ranked.select(F.col("rank").cast("int"), "genus_name", "species_name", "facts")
