"""Runnable jobs: each takes a session and a folder of sheet tables.

Every job reads the sheet tables it needs from ``folder``, writes its tables
and rejects to a fresh run folder under the session's shared checkpoint
directory, and returns its result as a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy import schema as S
from canopy.functions.columns import value_tokens
from canopy.operators import changes, quality, repairs, reports, suggestions, views
from canopy.operators import observation_changes as obs_changes
from canopy.operators.ledger import rename_target
from canopy.operators.load import load_dimension, result_from_verdicts
from canopy.operators import resolve as R
from canopy.operators.observations import ingest_summary, rejected_rows
from canopy.plans.catalog import Catalog
from canopy.session import job_dir, work_dir
from canopy.sources.store import Store
from canopy.sources.tables import ROW_REF, read_table, table_path, table_version
from canopy.streaming import feeds


def _catalog(spark: SparkSession, folder: str) -> Catalog:
    return Catalog.shared(spark, folder)


# --- dimension loads ----------------------------------------------------------


def _keyed_load(spark: SparkSession, folder: str, target: str, columns: list) -> DataFrame:
    cat = _catalog(spark, folder)
    return cat.table(target).select(*columns)


def load_genus(spark: SparkSession, folder: str) -> DataFrame:
    """Genera keyed by exact name; repeats and missing names rejected."""
    return _keyed_load(spark, folder, "genus", ["name", "genus_id", "source_name", "copies"])


def load_organ(spark: SparkSession, folder: str) -> DataFrame:
    """Plant organs keyed by exact name."""
    return _keyed_load(spark, folder, "organ", ["name", "organ_id", "source_name", "copies"])


def load_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Units keyed by exact name."""
    return _keyed_load(spark, folder, "unit", ["name", "unit_id", "source_name", "copies"])


def load_species(spark: SparkSession, folder: str) -> DataFrame:
    """Species under loaded genera, keyed by (genus name, species name)."""
    cat = _catalog(spark, folder)
    species = cat.table("species")
    named = views.species_view(species, cat.table("genus"))
    return named.join(species.select("species_id", "genus_id", "copies"), "species_id").select(
        "genus_name", "species_name", "species_id", "genus_id", "copies"
    )


def load_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Publications keyed by exact DOI, number columns read as integers."""
    cat = _catalog(spark, folder)
    return cat.table("publication").select("doi", "publication_id", "title", "year", "source_name", "copies")


def load_website(spark: SparkSession, folder: str) -> DataFrame:
    """Websites keyed by URL exactly as written."""
    cat = _catalog(spark, folder)
    return cat.table("website").select("url", "website_id", "name", "source_name", "copies")


def load_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary terms keyed by (type, value), synonyms split into lists."""
    cat = _catalog(spark, folder)
    return cat.table("vocabulary").select(
        "type", "value", "synonyms", "controlled_vocabulary_id", "source_name", "copies"
    )


def load_tag_type(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text trait types; repeated names are all kept."""
    cat = _catalog(spark, folder)
    return cat.table("tag_type").select("name", "description", "source_name", "tag_type_id")


def load_species_organ(spark: SparkSession, folder: str) -> DataFrame:
    """Species-organ pairs resolved by name; repeated pairs allowed."""
    cat = _catalog(spark, folder)
    v = views.species_organ_view(cat.table("species_organ"), cat.table("species"), cat.table("genus"), cat.table("organ"))
    return v.select("genus_name", "species_name", "organ_name", "species_organ_id")


def load_measurement(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric trait definitions, each a name with a resolved unit."""
    cat = _catalog(spark, folder)
    return views.measurement_view(cat.table("measurement"), cat.table("unit")).select("name", "unit", "measurement_id")


# --- observations -----------------------------------------------------------------


def ingest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet: rows read, accepted, rejected, and facts written per kind."""
    cat = _catalog(spark, folder)
    return ingest_summary(cat.ingest().verdicts)


def observation_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected observation row with the error that decides it."""
    cat = _catalog(spark, folder)
    return cat.ingest().rejects.select(
        "property_input_id", "source_name", "genus_name", "species_name", "organ_name", "type", "values", "error"
    )


def vocabulary_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical facts by name: one per value token of accepted rows."""
    cat = _catalog(spark, folder)
    facts = views.named_vocabulary_facts(cat.ingest().vocabulary_facts, cat.dimensions())
    return facts.select(*views.VOCABULARY_FACT_COLUMNS)


def measurement_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric facts by name, with unit, precision and uncertainty."""
    cat = _catalog(spark, folder)
    facts = views.named_measurement_facts(cat.ingest().measurement_facts, cat.dimensions())
    return facts.select(*views.MEASUREMENT_FACT_COLUMNS)


def tag_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text facts by name, tokens as written, with the optional zone."""
    cat = _catalog(spark, folder)
    facts = views.named_tag_facts(cat.ingest().tag_facts, cat.dimensions())
    return facts.select(*views.TAG_FACT_COLUMNS)


def trait_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct values of each categorical trait per species and organ.

    Also registered as the SQL view ``trait_profile``.
    """
    cat = _catalog(spark, folder)
    out = reports.trait_profile_from_ids(cat.ingest().vocabulary_facts, cat.dimensions())
    out = out.select("genus_name", "species_name", "organ_name", "property", "value")
    out.createOrReplaceTempView("trait_profile")
    return spark.table("trait_profile")


def trait_profile_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct values of each categorical trait per species, organ and zone."""
    cat = _catalog(spark, folder)
    out = reports.trait_profile_by_zone(cat.ingest().vocabulary_facts, cat.dimensions())
    return out.select("genus_name", "species_name", "organ_name", "property", "usda_zone", "value")


def measurement_fact_view(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric facts by name with unit, precision, uncertainty and the cited title or site URL."""
    cat = _catalog(spark, folder)
    facts = views.named_measurement_facts(cat.ingest().measurement_facts, cat.dimensions())
    return facts.select(
        "genus_name", "species_name", "organ_name", "measurement", "unit", "value",
        "precision", "uncertainty", "publication_title", "website_url", "accessed",
    )


# --- views ----------------------------------------------------------------------


def genus_view(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded genera by name with their sheet."""
    return views.genus_view(_catalog(spark, folder).table("genus"))


def organ_view(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded organs by name with their sheet."""
    return views.organ_view(_catalog(spark, folder).table("organ"))


def unit_view(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded units by name with their sheet."""
    return views.unit_view(_catalog(spark, folder).table("unit"))


def tag_type_view(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded tag types with description and sheet."""
    return views.tag_type_view(_catalog(spark, folder).table("tag_type"))


def species_view(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded species with their genus name and sheet."""
    cat = _catalog(spark, folder)
    return views.species_view(cat.table("species"), cat.table("genus"))


def species_organ_view(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded species-organ pairs with names and ids of genus, species and organ."""
    cat = _catalog(spark, folder)
    return views.species_organ_view(cat.table("species_organ"), cat.table("species"), cat.table("genus"), cat.table("organ"))


def measurement_view(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded measurements with unit names."""
    cat = _catalog(spark, folder)
    return views.measurement_view(cat.table("measurement"), cat.table("unit"))


def publication_view(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded publications with integer year, volume, issue and pages."""
    return views.publication_view(_catalog(spark, folder).table("publication"))


def website_view(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded websites with their sheet."""
    return views.website_view(_catalog(spark, folder).table("website"))


def vocabulary_view(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded terms with synonyms joined back into one sheet cell."""
    return views.vocabulary_view(_catalog(spark, folder).table("vocabulary"))


def api_genus(spark: SparkSession, folder: str) -> DataFrame:
    """Public genus listing: id, the ledger id of its sheet, and name."""
    cat = _catalog(spark, folder)
    return views.api_genus(cat.table("genus"), cat.ledger())


def api_species(spark: SparkSession, folder: str) -> DataFrame:
    """Public species listing: id with genus and species names."""
    cat = _catalog(spark, folder)
    return views.api_species(cat.table("species"), cat.table("genus"))


def species_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten species by genus then species name, through Spark SQL."""
    cat = _catalog(spark, folder)
    views.species_view(cat.table("species"), cat.table("genus")).createOrReplaceTempView("species_view")
    return spark.sql(
        "SELECT genus_name, species_name, source_name FROM species_view "
        "ORDER BY genus_name, species_name LIMIT 10"
    )


def vocabulary_fact_view(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical facts by name with the cited publication title or site URL."""
    cat = _catalog(spark, folder)
    return views.vocabulary_fact_view(cat.ingest().vocabulary_facts, cat.dimensions())


# --- key resolution over the observation sheet ---------------------------------------


def _observations(cat: Catalog) -> DataFrame:
    return cat.raw(S.OBSERVATION_TABLE)


def resolve_species(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (genus, species) cited by observations, resolved or with its error."""
    cat = _catalog(spark, folder)
    pairs = _observations(cat).select("genus_name", "species_name").distinct()
    out = R.resolve_species(pairs, cat.table("genus"), cat.table("species"))
    return out.select("genus_name", "species_name", F.col("species_error").alias("error"), "species_id")


def resolve_species_organ(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (genus, species, organ) cited with an organ, resolved to a pair."""
    cat = _catalog(spark, folder)
    triples = (
        _observations(cat)
        .filter(F.col("organ_name").isNotNull())
        .select("genus_name", "species_name", "organ_name")
        .distinct()
    )
    out = R.resolve_species(triples, cat.table("genus"), cat.table("species"))
    out = R.resolve_species_organ(out, cat.table("organ"), cat.table("species_organ"))
    return out.select(
        "genus_name",
        "species_name",
        "organ_name",
        F.coalesce("species_error", "organ_error").alias("error"),
        "species_organ_id",
    )


def resolve_data_source(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cited source: a DOI, else an exact website URL, else its origin."""
    cat = _catalog(spark, folder)
    sources = _observations(cat).filter(F.col("data_source").isNotNull()).select("data_source").distinct()
    out = R.resolve_data_source(sources, cat.table("publication"), cat.table("website"))
    return out.select("data_source", "publication_doi", "website_url", F.col("source_match").alias("match"))


def resolve_source(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sheet that observation changes name: its id in the ledger, or unknown_source."""
    cat = _catalog(spark, folder)
    feed = cat.raw(S.CHANGE_FEED_TABLE).filter(F.col("op").isin("insert", "update", "delete_sheet"))
    named = feed.filter(F.col("sheet") == "observation").select("source_name").distinct()
    return R.resolve_source(named, cat.ledger()).select("source_name", F.col("sheet_error").alias("error"), "source_id")


def classify_property(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct observation type: vocabulary, measurement, tag, or NULL when unknown."""
    cat = _catalog(spark, folder)
    types = _observations(cat).filter(F.col("type").isNotNull()).select("type").distinct()
    out = R.classify_property(types, spark, cat.table("measurement"), cat.table("tag_type"))
    return out.select("type", "kind")


def resolve_measurement(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (measurement type, unit) cited, resolved or with its error."""
    cat = _catalog(spark, folder)
    rows = _observations(cat).filter(F.col("type").isNotNull()).select("type", "unit").distinct()
    rows = R.classify_property(rows, spark, cat.table("measurement"), cat.table("tag_type"))
    rows = rows.filter(F.col("kind") == S.KIND_MEASUREMENT).select("type", "unit")
    out = R.resolve_measurement(rows, cat.table("unit"), cat.table("measurement"))
    return out.select("type", "unit", F.col("measurement_error").alias("error"), "measurement_id")


def resolve_vocabulary_term(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (vocabulary type, untrimmed token): whether it is a loaded term."""
    cat = _catalog(spark, folder)
    rows = _observations(cat).filter(F.col("type").isin(*S.SEEDED_VOCABULARY_TYPES))
    tokens = rows.select("type", F.explode(value_tokens("values")).alias("token")).distinct()
    terms = cat.table("vocabulary").select(
        F.col("type").alias("_t"), F.col("value").alias("_v"), F.lit(True).alias("_known")
    ).distinct()
    out = R.lookup(tokens, terms, {"type": "_t", "token": "_v"}, {"known": "_known"})
    return out.select("type", "token", F.coalesce("known", F.lit(False)).alias("known"))


def suggest_species(spark: SparkSession, folder: str) -> DataFrame:
    """The closest loaded species, at most two edits away, for each cited name that matches none."""
    cat = _catalog(spark, folder)
    known = views.species_view(cat.table("species"), cat.table("genus")).select("genus_name", "species_name")
    return suggestions.suggest_species(_observations(cat), known)


def suggest_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The registered terms that each unknown trait value may mean."""
    cat = _catalog(spark, folder)
    rows = _observations(cat).filter(F.col("type").isin(*S.SEEDED_VOCABULARY_TYPES))
    return suggestions.suggest_terms(rows, cat.table("vocabulary"))


def repair_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Correct refused observations where one correction fits, and ingest them beside the stored ones.

    Recovered rows and their facts are added to the stored tables, which keep
    what they have.  Every replacement, and every row that stays refused with
    its error, is written.  The report counts rows and new facts per sheet.
    """
    cat = _catalog(spark, folder)
    rejects = cat.ingest().rejects
    known = views.species_view(cat.table("species"), cat.table("genus")).select("genus_name", "species_name")
    store = Store(spark, work_dir(spark, "repairs"))
    found = repairs.correct_rows(rejects, known, cat.table("vocabulary"))
    corrected = store.write("work/corrected", found.rows)
    store.write("tables/replacements", found.replacements)

    repaired = Catalog(spark, folder, store=store, sheets={"observation": corrected}, base=cat)
    verdicts = repaired.observation_verdicts()
    refused = rejected_rows(verdicts).unionByName(rejects.join(corrected, ROW_REF, "left_anti"))
    store.write("tables/rejects", refused)

    none = F.lit(0).cast("bigint")
    before = rejects.groupBy("source_name").agg(F.count(F.lit(1)).alias("rejected")).select(
        "*", none.alias("repaired"), none.alias("recovered_facts")
    )
    after = verdicts.filter("error IS NULL").groupBy("source_name").agg(
        none.alias("rejected"), F.count(F.lit(1)).alias("repaired"), F.sum(F.size("tokens")).alias("recovered_facts")
    )
    counts = ("rejected", "repaired", "recovered_facts")
    total = before.unionByName(after).groupBy("source_name").agg(*[F.sum(c).alias(c) for c in counts])
    still = (F.col("rejected") - F.col("repaired")).alias("still_rejected")
    return total.select("source_name", "rejected", "repaired", still, "recovered_facts")


# --- data quality -------------------------------------------------------------------


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Rows missing each required sheet column, per table and column."""
    return quality.check_required(quality.sheet_tables(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Key values and supplied ids repeated within a sheet."""
    return quality.check_unique(quality.sheet_tables(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows whose parent names match no loaded parent, counted per name."""
    cat = _catalog(spark, folder)
    tables = {t: cat.table(t) for t in ("genus", "species", "organ", "unit")}
    return quality.check_references(quality.sheet_tables(spark, folder), tables)


def check_property_values(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts breaking the fact shape rules (empty when the ingest is sound)."""
    res = _catalog(spark, folder).ingest()
    return quality.check_property_values(res.vocabulary_facts, res.measurement_facts, res.tag_facts)


def check_vocabulary_type(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical facts whose term belongs to another trait type."""
    cat = _catalog(spark, folder)
    return quality.check_vocabulary_type(cat.ingest().vocabulary_facts, cat.table("vocabulary"))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per target table and error code across the whole import."""
    rejects = _catalog(spark, folder).all_rejects()
    return rejects.groupBy("target", "error").agg(F.count(F.lit(1)).alias("rows"))


# --- reports over the facts -------------------------------------------------------


def property_view(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical and numeric facts in one long relation by name."""
    cat = _catalog(spark, folder)
    res, dims = cat.ingest(), cat.dimensions()
    return reports.property_view(
        views.named_vocabulary_facts(res.vocabulary_facts, dims), views.named_measurement_facts(res.measurement_facts, dims)
    )


def species_zone_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every loaded species with every hardiness zone term."""
    cat = _catalog(spark, folder)
    grid = reports.species_zone_grid(cat.table("species"), cat.table("genus"), cat.table("vocabulary"))
    return grid.select("genus_name", "species_name", "usda_zone")


def species_tolerance_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Per species and zone: tolerance terms and sources, and limits, nested."""
    cat = _catalog(spark, folder)
    grid = reports.species_zone_grid(cat.table("species"), cat.table("genus"), cat.table("vocabulary"))
    res = cat.ingest()
    return reports.species_tolerance_by_zone(grid, res.facts, res.verdicts, cat.dimensions())


def trait_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind and trait: species, facts and distinct cited sources."""
    cat = _catalog(spark, folder)
    return reports.trait_coverage(cat.ingest().facts, cat.dimensions())


def approx_species_per_trait(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind and trait: an approximate count of distinct species."""
    cat = _catalog(spark, folder)
    return reports.approx_species_per_trait(cat.ingest().facts, cat.dimensions())


def citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Facts and species supported by each cited publication or website."""
    cat = _catalog(spark, folder)
    return reports.citation_counts(cat.ingest().facts, cat.dimensions())


def numeric_trait_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max and mean of each numeric trait per unit."""
    cat = _catalog(spark, folder)
    return reports.numeric_trait_summary(cat.ingest().measurement_facts, cat.dimensions())


def numeric_trait_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each numeric trait per unit."""
    cat = _catalog(spark, folder)
    return reports.numeric_trait_quantiles(cat.ingest().measurement_facts, cat.dimensions())


def conflicting_values(spark: SparkSession, folder: str) -> DataFrame:
    """Species, organ and trait groups where several sources report several values."""
    cat = _catalog(spark, folder)
    return reports.conflicting_values(cat.ingest().vocabulary_facts, cat.dimensions())


def sheet_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Oldest and newest accessed date of accepted rows, per observation sheet."""
    return reports.sheet_freshness(_catalog(spark, folder).ingest().verdicts)


def duplicate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observation rows repeated exactly, with their copy count."""
    return reports.duplicate_observations(_observations(_catalog(spark, folder)))


def website_url_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded website URLs that differ only by scheme, host case, www. or a trailing /."""
    return reports.website_url_variants(_catalog(spark, folder).table("website"))


def zone_range_by_species(spark: SparkSession, folder: str) -> DataFrame:
    """Coldest and warmest recorded hardiness zone per species."""
    cat = _catalog(spark, folder)
    res = cat.ingest()
    return reports.zone_range_by_species(
        res.vocabulary_facts, res.verdicts, cat.table("species"), cat.table("genus"), cat.table("vocabulary")
    )


def top_species_by_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 species with the most facts of all kinds."""
    cat = _catalog(spark, folder)
    res = cat.ingest()
    return reports.top_species_by_facts(
        res.vocabulary_facts, res.measurement_facts, res.tag_facts, cat.table("species"), cat.table("genus")
    )


def source_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet by name with its target table, revision and row count."""
    return _catalog(spark, folder).ledger().select("source_name", "target", "revision", "rows")


# --- dimension edits from the change feed ---------------------------------------------

UPDATE_PARENTS = {
    "species": ("genus",),
    "measurement": ("unit",),
    "species_organ": ("genus", "species", "organ"),
}


def _updated(spark: SparkSession, folder: str, target: str) -> tuple[DataFrame, DataFrame]:
    """(stored table before, stored table after) the feed's updates of ``target``.

    The new table and the rejected edits are written beside the import.
    """
    cat = _catalog(spark, folder)
    stored = cat.table(target)
    parents = {p: cat.table(p) for p in UPDATE_PARENTS.get(target, ())}
    res = changes.apply_updates(changes.UPDATES[target], stored, cat.raw(S.CHANGE_FEED_TABLE), parents)
    cat.store.write(f"updates/{target}/rejects", res.rejects)
    return stored, cat.store.write(f"updates/{target}/table", res.table)


def _renamed(before: DataFrame, after: DataFrame, id_col: str) -> DataFrame:
    old = before.select(id_col, F.col("name").alias("original_name"))
    return old.join(after.select(id_col, "name"), id_col).select("original_name", "name")


def update_genus(spark: SparkSession, folder: str) -> DataFrame:
    """Genus renames applied in event order; children follow by id."""
    before, after = _updated(spark, folder, "genus")
    return _renamed(before, after, "genus_id")


def update_organ(spark: SparkSession, folder: str) -> DataFrame:
    """Organ renames applied in event order."""
    before, after = _updated(spark, folder, "organ")
    return _renamed(before, after, "organ_id")


def update_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Unit renames applied in event order; stored values are not rescaled."""
    before, after = _updated(spark, folder, "unit")
    return _renamed(before, after, "unit_id")


def update_tag_type(spark: SparkSession, folder: str) -> DataFrame:
    """Tag type name and description edits applied in event order."""
    before, after = _updated(spark, folder, "tag_type")
    old = before.select("tag_type_id", F.col("name").alias("original_name"))
    return old.join(after.select("tag_type_id", "name", "description"), "tag_type_id").select(
        "tag_type_id", "original_name", "name", "description"
    )


def update_species(spark: SparkSession, folder: str) -> DataFrame:
    """Species renames and moves to another genus applied in event order."""
    cat = _catalog(spark, folder)
    before, after = _updated(spark, folder, "species")
    genus = cat.table("genus")
    old = views.species_view(before, genus).select(
        "species_id",
        F.col("genus_name").alias("original_genus_name"),
        F.col("species_name").alias("original_species_name"),
    )
    new = views.species_view(after, genus).select("species_id", "genus_name", "species_name")
    return old.join(new, "species_id").select(
        "original_genus_name", "original_species_name", "genus_name", "species_name"
    )


def update_measurement(spark: SparkSession, folder: str) -> DataFrame:
    """Measurement edits replacing both name and unit."""
    cat = _catalog(spark, folder)
    _, after = _updated(spark, folder, "measurement")
    return views.measurement_view(after, cat.table("unit")).select("measurement_id", "name", "unit")


def update_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary edits replacing type, value and synonyms together."""
    before, after = _updated(spark, folder, "vocabulary")
    old = before.select(
        "controlled_vocabulary_id", F.col("type").alias("original_type"), F.col("value").alias("original_value")
    )
    return old.join(after.select("controlled_vocabulary_id", "type", "value", "synonyms"), "controlled_vocabulary_id").select(
        "original_type", "original_value", "type", "value", "synonyms"
    )


def update_species_organ(spark: SparkSession, folder: str) -> DataFrame:
    """Species-organ pairs repointed to another species or organ."""
    cat = _catalog(spark, folder)
    _, after = _updated(spark, folder, "species_organ")
    return views.species_organ_view(after, cat.table("species"), cat.table("genus"), cat.table("organ")).select(
        "species_organ_id", "genus_name", "species_name", "organ_name"
    )


def restricted_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Genus and species delete requests: deleted, blocked while referred to, or not found."""
    cat = _catalog(spark, folder)
    res = cat.ingest()
    refs = (
        cat.table("species_organ").select("species_id")
        .unionByName(res.vocabulary_facts.select("species_id"))
        .unionByName(res.measurement_facts.select("species_id"))
        .unionByName(res.tag_facts.select("species_id"))
    )
    outcomes, genus, species = changes.restricted_deletes(
        cat.raw(S.CHANGE_FEED_TABLE), cat.table("genus"), cat.table("species"), refs
    )
    cat.store.write("deletes/genus", genus)
    cat.store.write("deletes/species", species)
    return outcomes.select("change_seq", "sheet", "target_id", "outcome")


def cascade_rename(spark: SparkSession, folder: str, old: str = "vocabulary", new: str = "controlled_vocabulary") -> DataFrame:
    """The sheet ledger and the settings of load targets after renaming target ``old`` to ``new``.

    Both are written.  A row is either a sheet with its revision and rows, or
    a setting with its value.
    """
    cat = _catalog(spark, folder)
    settings = spark.createDataFrame(list(S.TARGET_SETTINGS), "target string, setting string, value string")
    ledger, settings = rename_target(cat.ledger(), settings, old, new)
    ledger = cat.store.write("renamed/ledger", ledger)
    settings = cat.store.write("renamed/settings", settings)
    return ledger.select("target", "source_name", "revision", "rows").unionByName(settings, allowMissingColumns=True)


# --- observation changes ---------------------------------------------------------------


def observation_changes(spark: SparkSession, folder: str):
    """Apply the feed's observation changes once per catalogue; outputs are written."""
    cat = _catalog(spark, folder)
    if "observation_changes" not in cat.derived:
        store = cat.store
        res = obs_changes.apply_observation_changes(
            spark,
            cat.ingest(),
            cat.raw(S.CHANGE_FEED_TABLE),
            cat.dimensions(),
            materialize=store.materializer("changed/work"),
        )
        cat.derived["observation_changes"] = obs_changes.ChangeResult(
            rows=store.write("changed/observation", res.rows),
            facts=store.write("changed/facts", res.facts, partition_by="kind"),
            outcomes=store.write("changed/outcomes", res.outcomes),
            rejects=store.write("changed/rejects", res.rejects),
            versions=res.versions,
            image_facts=res.image_facts,
        )
    return cat.derived["observation_changes"]


def apply_observation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Observation edits, deletes, inserts and sheet deletes carried to rows and facts."""
    return obs_changes.change_summary(observation_changes(spark, folder))


def change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each observation change: applied, rejected (with error) or not found."""
    return observation_changes(spark, folder).outcomes.select("change_seq", "op", "outcome", "error")


def trait_profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Published trait values that appear or disappear once the observation changes are applied."""
    cat = _catalog(spark, folder)
    after = observation_changes(spark, folder).vocabulary_facts
    return reports.trait_profile_changes(cat.ingest().vocabulary_facts, after, cat.dimensions())


# --- streams ----------------------------------------------------------------------------


def stream_store(spark: SparkSession, folder: str, name: str, fixed: tuple[str, ...] = ()) -> Store:
    """Checkpoint and results of the stream over table ``name``, found again by every later session.

    A folder of parts is one stream however many parts are added; a table that
    is a single file is a new stream once the file is replaced.  So is any
    stream once one of the ``fixed`` tables changes that its results rest on.
    """
    path = table_path(folder, name)
    settled = [table_path(folder, t) for t in fixed] + ([] if feeds.is_folder(spark, path) else [path])
    return Store(spark, job_dir(spark, "streams", path, table_version(spark, settled)))


def change_feed_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest change per edited row, from the change feed read as a stream."""
    store = stream_store(spark, folder, S.CHANGE_FEED_TABLE)
    return feeds.latest_changes(spark, folder, store).select("sheet", "target_id", "op", "change_seq", "changed_at")


def change_feed_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct changes per hour of event time, sheet and op, from the change feed stream."""
    store = stream_store(spark, folder, S.CHANGE_FEED_TABLE)
    return feeds.hourly_changes(spark, folder, store).select("window_start", "sheet", "op", "changes")


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Observation rows ingested as a checkpointed stream; the per-sheet ingest summary."""
    cat = _catalog(spark, folder)
    store = stream_store(spark, folder, S.OBSERVATION_TABLE, tuple(spec.table for spec in S.DIMENSIONS.values()))
    verdicts = feeds.stream_ingest(spark, folder, store, cat.dimensions())
    return ingest_summary(verdicts)


# --- edits and sheets that arrive outside the import -------------------------------------


def update_publication(spark: SparkSession, folder: str, edits: DataFrame | None = None) -> DataFrame:
    """Publications after edits of their ten descriptive columns.

    ``edits`` has the change-feed layout (change_seq, changed_at, sheet, op,
    target_id) plus one column per publication column holding its new value;
    by default the change feed of ``folder`` is used.  Year, volume, issue and
    pages are read as integers as on load; an edit that would repeat another
    publication's DOI, or leave DOI or title empty, is rejected and written
    with the other rejected edits.
    """
    cat = _catalog(spark, folder)
    before = cat.table("publication")
    feed = edits if edits is not None else cat.raw(S.CHANGE_FEED_TABLE)
    res = changes.apply_updates(changes.UPDATES["publication"], before, feed)
    cat.store.write("updates/publication/rejects", res.rejects)
    after = cat.store.write("updates/publication/table", res.table)
    old = before.select("publication_id", F.col("doi").alias("original_doi"), F.col("title").alias("original_title"))
    return old.join(after, "publication_id").select(
        "publication_id", "original_doi", "doi", "original_title", "title", "author", "journal", "year",
        "volume", "issue", "page_start", "page_end", "url",
    )


def update_website(spark: SparkSession, folder: str, edits: DataFrame | None = None) -> DataFrame:
    """Websites after edits of name, description, url and organization.

    ``edits`` has the change-feed layout with columns name, description, url
    and organization; by default the change feed of ``folder`` is used.  Facts
    cite websites by id, so they follow an edited URL without being resolved
    again: ``facts`` counts the facts citing each website after the edit.
    """
    cat = _catalog(spark, folder)
    before = cat.table("website")
    feed = edits if edits is not None else cat.raw(S.CHANGE_FEED_TABLE)
    res = changes.apply_updates(changes.UPDATES["website"], before, feed)
    cat.store.write("updates/website/rejects", res.rejects)
    after = cat.store.write("updates/website/table", res.table)
    ingest = cat.ingest()
    citing = (
        ingest.vocabulary_facts.select("website_id")
        .unionByName(ingest.measurement_facts.select("website_id"))
        .unionByName(ingest.tag_facts.select("website_id"))
        .filter(F.col("website_id").isNotNull())
        .groupBy("website_id")
        .agg(F.count(F.lit(1)).alias("facts"))
    )
    old = before.select("website_id", F.col("url").alias("original_url"))
    return (
        old.join(after.select("website_id", "url", "name", "organization"), "website_id")
        .join(citing, "website_id", "left")
        .select("website_id", "original_url", "url", "name", "organization", F.coalesce("facts", F.lit(0)).alias("facts"))
    )


def species_sheet_verdicts(spark: SparkSession, folder: str, spec: S.DimensionSpec) -> DataFrame:
    """Every row of a sheet of names or places under the loaded species with its verdict; loaded once per catalogue."""
    cat = _catalog(spark, folder)
    if spec.target not in cat.derived:
        parents = {"genus": cat.table("genus"), "species": cat.table("species")}
        materialize = cat.store.materializer(f"work/{spec.target}")
        result = load_dimension(spec, read_table(spark, folder, spec.table), parents, materialize=materialize)
        cat.derived[spec.target] = cat.store.write(f"loads/{spec.target}", result.verdicts, partition_by="accepted")
    return cat.derived[spec.target]


def _species_sheet(spark: SparkSession, folder: str, spec: S.DimensionSpec) -> DataFrame:
    """The loaded rows of such a sheet with the names of their species."""
    cat = _catalog(spark, folder)
    table = result_from_verdicts(species_sheet_verdicts(spark, folder, spec)).table
    named = views.species_view(cat.table("species"), cat.table("genus")).select("species_id", "genus_name", "species_name")
    return table.join(named, "species_id")


def load_common_name(spark: SparkSession, folder: str) -> DataFrame:
    """Vernacular names, each unique across all species and belonging to one species.

    Rows naming no loaded species are rejected, and of rows sharing a name one
    is kept and the others are rejected as repeated keys.
    """
    return _species_sheet(spark, folder, S.COMMON_NAME).select(
        "name", "genus_name", "species_name", "common_name_id", "source_name", "copies"
    )


def load_species_location(spark: SparkSession, folder: str) -> DataFrame:
    """One geometry per species and location type; the geometry is kept as opaque bytes."""
    return _species_sheet(spark, folder, S.SPECIES_LOCATION).select(
        "genus_name", "species_name", "type", "geom", "species_location_id", "source_name", "copies"
    )


def common_name_view(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded vernacular names with their species and sheet; also the SQL view of that name."""
    names = load_common_name(spark, folder).select("common_name_id", "genus_name", "species_name", "name", "source_name")
    views.register_views(spark, {"common_name_view": names})
    return names


def species_dossier(spark: SparkSession, folder: str) -> DataFrame:
    """All that is recorded about each species, written as one JSON document per species."""
    cat = _catalog(spark, folder)
    names = _species_sheet(spark, folder, S.COMMON_NAME).select("species_id", "name")
    dossiers = reports.species_dossier(cat.ingest().facts, names, cat.dimensions())
    path = cat.store.path("published/species_dossier")
    dossiers.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return spark.read.schema(dossiers.schema).json(path)


def species_location_view(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded locations with their species and sheet; also the SQL view of that name."""
    places = load_species_location(spark, folder).select(
        "species_location_id", "genus_name", "species_name", "type", "geom", "source_name"
    )
    views.register_views(spark, {"species_location_view": places})
    return places


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Make every view of the catalogue answer SQL by name, and count its rows."""
    published = {
        "genus_view": genus_view,
        "organ_view": organ_view,
        "unit_view": unit_view,
        "tag_type_view": tag_type_view,
        "species_view": species_view,
        "species_organ_view": species_organ_view,
        "measurement_view": measurement_view,
        "publication_view": publication_view,
        "website_view": website_view,
        "common_name_view": common_name_view,
        "species_location_view": species_location_view,
        "controlled_vocabulary_view": vocabulary_view,
        "controlled_vocabulary_property_view": vocabulary_fact_view,
        "cv_property_by_zone": trait_profile,
    }
    frames = {name: job(spark, folder) for name, job in published.items()}
    views.register_views(spark, frames)
    counts = [df.agg(F.lit(name).alias("view"), F.count(F.lit(1)).alias("rows")) for name, df in frames.items()]
    return reduce(DataFrame.unionByName, counts)


def check_qa_status(spark: SparkSession, folder: str, reviews: DataFrame, column: str = "qa_status") -> DataFrame:
    """Review rows whose status is set but not pending, approved or rejected.

    ``reviews`` is any frame with a review status ``column``; the offending
    rows are returned whole, so they can be sent back to their reviewers.
    """
    return quality.check_qa_status(reviews, column)
