"""Data-quality checks: constraints turned into jobs that return offending rows.

Each check reads whole sheet or fact tables and returns one row per finding,
computed with aggregates (map-side combined) and left joins against lookup
tables, never by pairing rows with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy import schema as S

# Required sheet columns per target table.
REQUIRED_COLUMNS = (
    ("genus", ("name",)),
    ("species", ("genus_name", "species_name")),
    ("organ", ("name",)),
    ("unit", ("name",)),
    ("tag_type", ("name",)),
    ("species_organ", ("genus_name", "species_name", "organ_name")),
    ("measurement", ("name", "unit")),
    ("publication", ("doi", "title")),
    ("website", ("name", "url")),
    ("vocabulary", ("type", "value")),
    ("observation", S.OBSERVATION_REQUIRED),
)

# Unique keys per target table, checked within the sheet.
UNIQUE_KEYS = (
    ("genus", ("name",)),
    ("organ", ("name",)),
    ("unit", ("name",)),
    ("species", ("genus_name", "species_name")),
    ("publication", ("doi",)),
    ("website", ("url",)),
    ("vocabulary", ("type", "value")),
    ("observation", ("property_input_id",)),
)

ID_COLUMNS = {target: spec.id_column for target, spec in S.DIMENSIONS.items()}
ID_COLUMNS["observation"] = "property_input_id"

# Review states allowed for curated rows.
QA_STATUSES = S.QA_STATUSES


def check_required(sheets: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column) of the required list: rows where the column is NULL.

    One aggregate per sheet table (a single scan each); the counts are
    unpivoted with ``stack`` so zero counts appear too.
    """
    frames = []
    for target, cols in REQUIRED_COLUMNS:
        counts = sheets[target].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(
            counts.select(
                F.lit(target).alias("table"),
                F.expr(f"stack({len(cols)}, {pairs}) as (column, missing)"),
            )
        )
    return _union(frames).select("table", "column", F.col("missing").cast("bigint"))


def check_unique(sheets: dict[str, DataFrame]) -> DataFrame:
    """Key values (and supplied ids) that occur in two or more rows of a sheet."""
    keys = list(UNIQUE_KEYS)
    for target, id_col in ID_COLUMNS.items():
        if (target, (id_col,)) not in keys:
            keys.append((target, (id_col,)))
    frames = []
    for target, cols in keys:
        df = sheets[target]
        present = None
        for c in cols:
            cond = F.col(c).isNotNull()
            present = cond if present is None else present & cond
        g = df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
        frames.append(
            g.filter(F.col("copies") >= 2).select(
                F.lit(target).alias("table"),
                F.lit(",".join(cols)).alias("key_columns"),
                F.concat_ws("\t", *[F.col(c) for c in cols]).alias("key_value"),
                "copies",
            )
        )
    return _union(frames)


def check_references(sheets: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """Sheet rows whose parent names match no loaded parent, counted per value.

    Sheet values are first reduced to distinct (value, rows) pairs, then
    anti-joined to the parent keys, so only distinct names are shuffled.
    """
    genus = tables["genus"].select(F.col("name").alias("genus_name"))
    g_ids = tables["genus"].select("genus_id", F.col("name").alias("genus_name"))
    species_names = tables["species"].join(g_ids, "genus_id").select(
        "genus_name", F.col("name").alias("species_name")
    )
    organ = tables["organ"].select(F.col("name").alias("organ_name"))
    unit = tables["unit"].select(F.col("name").alias("unit"))

    def failing(target: str, reference: str, cols: list[str], parent: DataFrame) -> DataFrame:
        df = sheets[target]
        present = None
        for c in cols:
            cond = F.col(c).isNotNull()
            present = cond if present is None else present & cond
        counted = df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        missing = counted.join(parent.distinct(), cols, "left_anti")
        return missing.select(
            F.lit(target).alias("table"),
            F.lit(reference).alias("reference"),
            F.concat_ws(" ", *[F.col(c) for c in cols]).alias("value"),
            "rows",
        )

    return _union(
        [
            failing("species", "genus", ["genus_name"], genus),
            failing("species_organ", "species", ["genus_name", "species_name"], species_names),
            failing("species_organ", "organ", ["organ_name"], organ),
            failing("measurement", "unit", ["unit"], unit),
        ]
    )


def check_property_values(vocabulary_facts: DataFrame, measurement_facts: DataFrame, tag_facts: DataFrame) -> DataFrame:
    """Facts breaking the shape rules, one row per (fact, rule) broken.

    organ_without_species: an organ pair without a species; source_count: not
    exactly one of publication and website; measurement_pair: a numeric fact
    with only one of measurement id and value.
    """
    def rules(df: DataFrame, table: str, numeric: bool) -> DataFrame:
        n_sources = F.col("publication_id").isNotNull().cast("int") + F.col("website_id").isNotNull().cast("int")
        checks = [
            F.when(F.col("species_organ_id").isNotNull() & F.col("species_id").isNull(), F.lit("organ_without_species")),
            F.when(n_sources != 1, F.lit("source_count")),
        ]
        if numeric:
            checks.append(
                F.when(
                    F.col("measurement_id").isNull() != F.col("measurement_value").isNull(),
                    F.lit("measurement_pair"),
                )
            )
        broken = df.select(F.explode(F.array_compact(F.array(*checks))).alias("rule"))
        return broken.select(F.lit(table).alias("fact_table"), "rule")

    return _union(
        [
            rules(vocabulary_facts, "vocabulary", False),
            rules(measurement_facts, "numeric", True),
            rules(tag_facts, "tag", False),
        ]
    )


def check_vocabulary_type(vocabulary_facts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Categorical facts whose term belongs to another trait type than the fact's."""
    terms = vocabulary.select("controlled_vocabulary_id", F.col("type").alias("_term_type"), "value")
    joined = vocabulary_facts.join(terms, "controlled_vocabulary_id", "left")
    bad = joined.filter(F.col("_term_type").isNull() | (F.col("_term_type") != F.col("property")))
    return bad.select("property", "value")


def check_qa_status(df: DataFrame, column: str = "qa_status") -> DataFrame:
    """Rows whose review status is set but not one of pending, approved, rejected."""
    status = F.col(column)
    return df.filter(status.isNotNull() & ~status.isin(*QA_STATUSES))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sheet_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every sheet table of an import folder, by target name, as read."""
    from canopy.sources.tables import read_table

    return {t: read_table(spark, folder, name, row_ref=False) for t, name in S.SHEET_TABLES.items()}
