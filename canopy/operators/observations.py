"""Observation ingest: sheet rows to categorical, numeric and free-text facts.

An observation row names a species (and maybe an organ), a trait ``type``, a
comma-separated ``values`` cell and a cited source.  Each row is accepted or
rejected whole, and the first failing check names its error:

1. ``precision`` / ``uncertainty`` not a number (invalid_number), ``accessed``
   not a date (invalid_date);
2. genus, then species; if an organ is given, organ, then the species-organ
   pair; the cited source; the kind of ``type``;
3. for measurements the unit and the measurement; then per token, left to
   right: the vocabulary term, or the number;
4. NULL ``values`` or ``accessed`` (missing_required);
5. a supplied ``property_input_id`` used twice (duplicate_key).

A row whose ``values`` is the empty string says nothing yet: steps 2 to 4 are
skipped and it is kept without facts.

Plan shape: whole rows are shuffled at most once for their species and organ and
once for their source, with little more than their own cells; what can be worked
out from a row alone comes after that.  Tokens are checked within their row, so
only repeated ids are looked for across rows, by narrow columns.  Facts of all
kinds are the tokens of the accepted rows, read from the stored verdicts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy import schema as S
from canopy.functions.columns import is_number, mint_id, to_date, to_number, value_tokens
from canopy.operators import resolve as R
from canopy.sources.tables import ROW_REF, with_row_ref

Materialize = Callable[[str, DataFrame], DataFrame]


def _identity(_name: str, df: DataFrame) -> DataFrame:
    return df


@dataclass
class Dimensions:
    """The loaded dimension tables an ingest resolves against."""

    genus: DataFrame
    organ: DataFrame
    unit: DataFrame
    tag_type: DataFrame
    species: DataFrame
    species_organ: DataFrame
    measurement: DataFrame
    publication: DataFrame
    website: DataFrame
    vocabulary: DataFrame

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> Dimensions:
        return cls(**{name: tables[name] for name in cls.__dataclass_fields__})


@dataclass
class IngestResult:
    """Every input row with its verdict, and the facts of all kinds."""

    verdicts: DataFrame
    facts: DataFrame

    @property
    def rows(self) -> DataFrame:
        return accepted_rows(self.verdicts)

    @property
    def rejects(self) -> DataFrame:
        return rejected_rows(self.verdicts)

    @property
    def vocabulary_facts(self) -> DataFrame:
        return facts_of_kind(self.facts, S.KIND_VOCABULARY)

    @property
    def measurement_facts(self) -> DataFrame:
        return facts_of_kind(self.facts, S.KIND_MEASUREMENT)

    @property
    def tag_facts(self) -> DataFrame:
        return facts_of_kind(self.facts, S.KIND_TAG)


FACT_COMMON = (
    "property_id",
    "property_input_id",
    "source_name",
    "species_id",
    "species_organ_id",
    "publication_id",
    "website_id",
    "accessed",
    "usda_zone_id",
    "pos",
    ROW_REF,
)


def prepare_rows(obs: DataFrame) -> DataFrame:
    """Observation rows with ``row_ref`` and all their columns; rows may bring their own ``tokens``."""
    df = with_row_ref(obs)
    for c in S.OBSERVATION_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(*S.OBSERVATION_COLUMNS, ROW_REF, *[c for c in df.columns if c == "tokens"])


def row_tokens(rows: DataFrame) -> Column:
    """The rows' own tokens if they bring some, else those of ``values``."""
    return F.col("tokens") if "tokens" in rows.columns else value_tokens("values")


# Ids and verdicts that the lookups add to a row.
RESOLVED_IDS = ("species_id", "species_organ_id", "publication_id", "website_id", "measurement_id", "tag_type_id", "usda_zone_id")


def resolve_rows(spark: SparkSession, rows: DataFrame, dims: Dimensions, materialize: Materialize = _identity) -> DataFrame:
    """Row-level resolution: ids for species, organ, source, kind, unit and zone.

    Adds ``row_error``, the first failing check that the row alone decides.
    Tokens of a type with too many terms to compare within a row are left
    ``unchecked``.
    """
    organs = materialize("species_organs", R.species_with_organs(dims.species, dims.species_organ))
    terms = materialize("terms", R.short_term_lists(dims.vocabulary))
    df = R.resolve_data_source(rows, dims.publication, dims.website)
    df = R.resolve_species_and_organ(df, dims.genus, dims.organ, organs)
    df = R.classify_property(df, spark, dims.measurement, dims.tag_type)
    df = R.resolve_measurement(df, dims.unit, dims.measurement)
    df = R.lookup(df, R.tag_type_lookup(dims.tag_type), {"type": "name"}, {"tag_type_id": "tag_type_id"})
    df = R.lookup(df, R.zone_terms(dims.vocabulary), {"usda_zone": "zone"}, {"usda_zone_id": "zone_id"})
    df = R.lookup(df, terms, {"type": "type"}, {"terms": "terms"})
    t = F.col("values").isNull() | (F.col("values") != "")
    tokens = row_tokens(rows)
    has_tokens = F.coalesce(F.size(tokens) > 0, F.lit(False))
    is_measurement = F.col("kind") == S.KIND_MEASUREMENT
    is_term = F.col("kind") == S.KIND_VOCABULARY
    row_error = (
        F.when(F.col("precision").isNotNull() & ~is_number("precision"), S.INVALID_NUMBER)
        .when(F.col("uncertainty").isNotNull() & ~is_number("uncertainty"), S.INVALID_NUMBER)
        .when(F.col("accessed").isNotNull() & to_date("accessed").isNull(), S.INVALID_DATE)
        .when(t & F.col("species_error").isNotNull(), F.col("species_error"))
        .when(t & F.col("organ_error").isNotNull(), F.col("organ_error"))
        .when(t & F.col("source_error").isNotNull(), F.col("source_error"))
        .when(t & F.col("kind_error").isNotNull(), F.col("kind_error"))
        .when(has_tokens & is_measurement & F.col("measurement_error").isNotNull(), F.col("measurement_error"))
        .when(has_tokens & is_measurement & F.exists(tokens, lambda token: ~is_number(token)), S.INVALID_NUMBER)
        .when(has_tokens & is_term & (F.size(F.array_except(tokens, "terms")) > 0), S.UNKNOWN_TERM)
    )
    unchecked = F.coalesce(has_tokens & is_term & F.col("terms").isNull(), F.lit(False))
    return df.select(*rows.columns, "kind", *RESOLVED_IDS, row_error.alias("row_error"), unchecked.alias("unchecked"))


def is_missing() -> Column:
    """Whether a row lacks a cell that it needs."""
    return F.col("values").isNull() | (F.col("accessed").isNull() & (F.col("values") != ""))


def late_failures(
    resolved: DataFrame,
    vocabulary: DataFrame,
    unique_ids: bool = True,
    taken_ids: DataFrame | None = None,
    materialize: Materialize = _identity,
) -> DataFrame:
    """``row_ref`` and ``late_error`` of rows that fail on an unchecked token or a repeated id."""
    passed = resolved.filter(F.col("row_error").isNull())
    tokens = passed.filter("unchecked").select(ROW_REF, "type", F.explode(row_tokens(resolved)).alias("token"))
    terms = R.vocabulary_terms(vocabulary).withColumnRenamed("type", "_vt")
    tokens = R.lookup(tokens, terms, {"type": "_vt", "token": "value"}, {"term_id": "controlled_vocabulary_id"})
    bad = tokens.filter(F.col("term_id").isNull()).select(ROW_REF, F.lit(S.UNKNOWN_TERM).alias("late_error")).distinct()
    if not unique_ids:
        return bad
    # A supplied id may be stored once: of the rows that pass all else, the first keeps it.
    bad = materialize("unknown_terms", bad)
    supplied = (
        passed.filter(~is_missing() & F.col("property_input_id").isNotNull())
        .select(ROW_REF, "property_input_id")
        .join(bad, ROW_REF, "left_anti")
    )
    repeats = F.lit(S.DUPLICATE_KEY).alias("late_error")
    if taken_ids is not None:
        bad = bad.unionByName(supplied.join(taken_ids, "property_input_id", "left_semi").select(ROW_REF, repeats))
        supplied = supplied.join(taken_ids, "property_input_id", "left_anti")
    repeated = (
        supplied.groupBy("property_input_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(ROW_REF).alias("_winner"))
        .filter(F.col("_n") > 1)
    )
    # Repeated ids are few as a rule: once they are stored, Spark need not shuffle all rows to find theirs.
    losers = supplied.join(materialize("repeated_ids", repeated), "property_input_id").filter(F.col(ROW_REF) != F.col("_winner"))
    return bad.unionByName(losers.select(ROW_REF, repeats))


# Columns of each fact table beyond the common ones.
FACT_SPECIFIC = {
    S.KIND_VOCABULARY: ("controlled_vocabulary_id", "property"),
    S.KIND_MEASUREMENT: ("measurement_id", "measurement_value", "precision", "uncertainty"),
    S.KIND_TAG: ("tag_type_id", "tag_value"),
}


def facts_of_kind(facts: DataFrame, kind: str) -> DataFrame:
    """One fact table out of the combined facts."""
    return facts.filter(F.col("kind") == kind).select(*FACT_COMMON, *FACT_SPECIFIC[kind])


def facts_from_rows(verdicts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Facts of all kinds, one per token of an accepted row; columns of other kinds are NULL."""

    def only(kind: str, value: Column | str, name: str) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.when(F.col("kind") == kind, value).alias(name)

    tokens = verdicts.filter(F.col("error").isNull() & F.col("has_tokens")).select(
        *[c for c in verdicts.columns if c != "tokens"], F.posexplode("tokens").alias("pos", "token")
    )
    terms = R.vocabulary_terms(vocabulary).withColumnRenamed("type", "_vt")
    take = {"controlled_vocabulary_id": "controlled_vocabulary_id"}
    return R.lookup(tokens, terms, {"type": "_vt", "token": "value"}, take).select(
        "kind",
        mint_id("fact", "input_id", ROW_REF, "pos").alias("property_id"),
        F.col("input_id").alias("property_input_id"),
        "source_name",
        "species_id",
        "species_organ_id",
        "publication_id",
        "website_id",
        F.col("accessed_date").alias("accessed"),
        "usda_zone_id",
        "pos",
        ROW_REF,
        only(S.KIND_VOCABULARY, "controlled_vocabulary_id", "controlled_vocabulary_id"),
        only(S.KIND_VOCABULARY, "type", "property"),
        only(S.KIND_MEASUREMENT, "measurement_id", "measurement_id"),
        only(S.KIND_MEASUREMENT, to_number("token"), "measurement_value"),
        only(S.KIND_MEASUREMENT, to_number("precision"), "precision"),
        only(S.KIND_MEASUREMENT, to_number("uncertainty"), "uncertainty"),
        only(S.KIND_TAG, "tag_type_id", "tag_type_id"),
        only(S.KIND_TAG, "token", "tag_value"),
    )


def ingest(
    spark: SparkSession,
    obs: DataFrame,
    dims: Dimensions,
    materialize: Materialize = _identity,
    id_namespace: str = "observation",
    unique_ids: bool = True,
    taken_ids: DataFrame | None = None,
) -> IngestResult:
    """Normalise observation rows into facts and rejects.

    With ``unique_ids=False`` a supplied id may appear on several rows (as when
    checking successive edits of one stored row).  ``taken_ids`` holds the
    ``property_input_id`` of rows stored before: they are not free for new rows.

    ``materialize(name, df)`` may write an intermediate and return it read back,
    which cuts the lineage and keeps the shared inputs from being recomputed
    for each output.
    """
    resolved = materialize("resolved", resolve_rows(spark, prepare_rows(obs), dims, materialize))
    failures = materialize("failures", late_failures(resolved, dims.vocabulary, unique_ids, taken_ids, materialize))
    tokens = row_tokens(resolved)
    verdicts = resolved.join(failures, ROW_REF, "left").select(
        ROW_REF,
        F.coalesce("property_input_id", mint_id(id_namespace, "source_name", ROW_REF)).alias("input_id"),
        *S.OBSERVATION_COLUMNS,
        "kind",
        tokens.alias("tokens"),
        F.coalesce(F.size(tokens) > 0, F.lit(False)).alias("has_tokens"),
        to_date("accessed").alias("accessed_date"),
        *RESOLVED_IDS,
        F.coalesce("row_error", "late_error", F.when(is_missing(), S.MISSING_REQUIRED)).alias("error"),
    )
    verdicts = materialize("verdicts", verdicts)
    return IngestResult(verdicts, facts_from_rows(verdicts, dims.vocabulary))


def accepted_rows(verdicts: DataFrame) -> DataFrame:
    """The stored raw rows: accepted input rows with their supplied or new id."""
    return verdicts.filter(F.col("error").isNull()).select(
        F.col("input_id").alias("property_input_id"),
        *[c for c in S.OBSERVATION_COLUMNS if c != "property_input_id"],
        ROW_REF,
    )


def rejected_rows(verdicts: DataFrame) -> DataFrame:
    """Rejected input rows as they came, with the error that decides each."""
    return verdicts.filter(F.col("error").isNotNull()).select(*S.OBSERVATION_COLUMNS, ROW_REF, "error")


def ingest_summary(verdicts: DataFrame) -> DataFrame:
    """Per sheet: rows, accepted, rejected and facts per kind.

    Facts are counted from the verdicts (tokens of accepted rows by kind), so the
    fact tables need not be read again.
    """
    ok = F.col("error").isNull()
    n_tok = F.coalesce(F.size("tokens"), F.lit(0))

    def facts_of(kind: str):
        return F.sum(F.when(ok & (F.col("kind") == kind), n_tok).otherwise(0)).cast("bigint")

    return verdicts.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("accepted"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("bigint").alias("rejected"),
        facts_of(S.KIND_VOCABULARY).alias("vocabulary_facts"),
        facts_of(S.KIND_MEASUREMENT).alias("numeric_facts"),
        facts_of(S.KIND_TAG).alias("tag_facts"),
    )
