"""Dimension loads: sheet rows to keyed tables, every refused row kept with its reason.

A load takes the sheet, the already loaded parent tables and optionally a
stored table to add to, and returns the new table and the rejected rows.  The
checks, in order: required columns (missing_required), parent names
(unknown_*), then uniqueness of the key and of supplied ids (duplicate_key).

A supplied id used by two rows stays with one of them; the others are
rejected (duplicate_key), or, for tables whose rows are not keyed and whose
repeats are all kept (species-organ pairs, measurements), get a new id.  A row is
rejected as a repeat only if an accepted row has its key or its id: where the
row chosen for a key loses its id to another key, the choice is repeated among the
rows still free.

Uniqueness is settled without a window over the key: a partial aggregate picks
one winner per key (rows that bring their own id first, then the smallest row
reference), so a key repeated in a third of all rows is combined map-side and
never lands whole in one task.  Winners are joined back on ``row_ref``, which
is unique per row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy import schema as S
from canopy.functions.columns import mint_id, split_synonyms, to_digits_int
from canopy.operators.resolve import first_error, lookup, species_lookup, vocabulary_types
from canopy.sources.tables import ROW_REF, with_row_ref

Materialize = Callable[[str, DataFrame], DataFrame]


@dataclass
class LoadResult:
    """A loaded table and the rows refused while loading it."""

    table: DataFrame
    rejects: DataFrame
    verdicts: DataFrame | None = None


REJECT_COLUMNS = ("target", "source_name", ROW_REF, "supplied_id", "error", "row")


def _ensure_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    for c in columns:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def _as_text(df: DataFrame, c: str) -> Column:
    """A column for the JSON copy of a row; binary values as base64 text."""
    if dict(df.dtypes).get(c) == "binary":
        return F.base64(F.col(c)).alias(c)
    return F.col(c)


def _parent_checks(spec: S.DimensionSpec, df: DataFrame, parents: dict[str, DataFrame]) -> tuple[DataFrame, list[tuple[Column, str]]]:
    """Resolve parent names and return the ordered parent checks."""
    if spec.target == "species":
        genus = parents["genus"].select(F.col("name").alias("_gname"), "genus_id")
        df = lookup(df, genus, {"genus_name": "_gname"}, {"genus_id": "genus_id"})
        return df, [(F.col("genus_id").isNull(), S.UNKNOWN_GENUS)]
    if spec.target == "species_organ":
        genus = parents["genus"].select(F.col("name").alias("_gname"), "genus_id")
        df = lookup(df, genus, {"genus_name": "_gname"}, {"genus_id": "genus_id"})
        sp = parents["species"].select(F.col("genus_id").alias("_sg"), F.col("name").alias("_sn"), "species_id")
        df = lookup(df, sp, {"genus_id": "_sg", "species_name": "_sn"}, {"species_id": "species_id"})
        org = parents["organ"].select(F.col("name").alias("_on"), "organ_id")
        df = lookup(df, org, {"organ_name": "_on"}, {"organ_id": "organ_id"})
        return df, [
            (F.col("genus_id").isNull(), S.UNKNOWN_GENUS),
            (F.col("species_id").isNull(), S.UNKNOWN_SPECIES),
            (F.col("organ_id").isNull(), S.UNKNOWN_ORGAN),
        ]
    if spec.target in ("common_name", "species_location"):
        genus = parents["genus"].select(F.col("name").alias("_gname"), "genus_id")
        df = lookup(df, genus, {"genus_name": "_gname"}, {"genus_id": "genus_id"})
        sp = parents["species"].select(F.col("genus_id").alias("_sg"), F.col("name").alias("_sn"), "species_id")
        df = lookup(df, sp, {"genus_id": "_sg", "species_name": "_sn"}, {"species_id": "species_id"})
        return df, [
            (F.col("genus_id").isNull(), S.UNKNOWN_GENUS),
            (F.col("species_id").isNull(), S.UNKNOWN_SPECIES),
        ]
    if spec.target == "measurement":
        unit = parents["unit"].select(F.col("name").alias("_un"), "unit_id")
        df = lookup(df, unit, {"unit": "_un"}, {"unit_id": "unit_id"})
        return df, [(F.col("unit_id").isNull(), S.UNKNOWN_UNIT)]
    if spec.target == "vocabulary":
        types = parents.get("vocabulary_type")
        if types is None:
            types = vocabulary_types(df.sparkSession)
        known = types.select(F.col("name").alias("_tn"), F.lit(True).alias("_known_type"))
        df = lookup(df, known, {"type": "_tn"}, {"_known_type": "_known_type"})
        return df, [(F.col("_known_type").isNull(), S.UNKNOWN_VOCABULARY_TYPE)]
    return df, []


def _stored_columns(spec: S.DimensionSpec) -> list[Column]:
    """Sheet columns to stored columns: names for parents become parent ids."""
    t = spec.target
    if t == "species":
        return [F.col("genus_id"), F.col("species_name").alias("name")]
    if t == "species_organ":
        return [F.col("species_id"), F.col("organ_id")]
    if t == "measurement":
        return [F.col("name"), F.col("unit_id")]
    if t == "common_name":
        return [F.col("species_id"), F.col("name")]
    if t == "species_location":
        return [F.col("species_id"), F.col("type"), F.col("geom")]
    if t == "publication":
        return [
            F.col(c) if c not in S.PUBLICATION_INT_COLUMNS else to_digits_int(c).alias(c)
            for c in spec.columns
        ]
    if t == "vocabulary":
        return [F.col("type"), F.col("value"), split_synonyms("synonyms").alias("synonyms")]
    return [F.col(c) for c in spec.columns]


def _id_holders(rows: DataFrame, id_column: str) -> DataFrame:
    """Of the ``rows`` that share a supplied id, the first in sheet order."""
    return rows.filter("_shared").groupBy(id_column).agg(F.min(ROW_REF).alias(ROW_REF)).select(ROW_REF)


def _unique_rows(valid: DataFrame, id_column: str, key: list[str], ids_repeat: bool, materialize: Materialize) -> DataFrame:
    """Rows of ``valid`` with distinct keys and ids, such that no other row could be added.

    Per key a row with its own unshared id wins, else a row without id, else
    one whose id is shared; then the smallest row reference.
    """
    has_id = F.col(id_column).isNotNull()
    tier = F.when(has_id & ~F.col("_shared"), 0).when(~has_id, 1).otherwise(2)
    pick = F.struct(tier.alias("tier"), F.col(ROW_REF).alias("ref"))

    def winners(rows: DataFrame) -> DataFrame:
        best = rows.groupBy(*key).agg(F.min(pick).alias("_w")).select(F.col("_w.ref").alias(ROW_REF))
        return rows.join(best, ROW_REF, "left_semi")

    if not ids_repeat:
        return winners(valid)
    free, accepted, number = materialize("free0", valid), [], 0
    while not free.isEmpty():
        won = winners(free)
        won = won.filter("NOT _shared").unionByName(won.join(_id_holders(won, id_column), ROW_REF, "left_semi"))
        accepted.append(materialize(f"accepted{number}", won))
        number += 1
        free = free.join(accepted[-1].select(*key), key, "left_anti")
        free = materialize(f"free{number}", free.join(accepted[-1].filter(has_id).select(id_column), id_column, "left_anti"))
    return reduce(DataFrame.unionByName, accepted, valid.limit(0))


def load_dimension(
    spec: S.DimensionSpec,
    sheet: DataFrame,
    parents: dict[str, DataFrame] | None = None,
    stored: DataFrame | None = None,
    materialize: Materialize = lambda _name, df: df,
) -> LoadResult:
    """Load one dimension sheet.

    ``sheet`` has the sheet's columns, ``source_name`` and optionally the id
    column.  ``parents`` holds loaded parent tables by target name.  When
    ``stored`` is given, its keys and ids count as taken and the result is the
    stored table plus the new rows.  ``materialize(name, df)`` may write the
    rows of each choice among repeated ids and return them read back.
    """
    parents = parents or {}
    df = _ensure_columns(with_row_ref(sheet), [spec.id_column, *spec.columns, "source_name"])
    df = df.select(spec.id_column, *spec.columns, "source_name", ROW_REF)

    missing = None
    for c in spec.required:
        cond = F.col(c).isNull()
        missing = cond if missing is None else missing | cond
    df, checks = _parent_checks(spec, df, parents)
    df = df.withColumn("error", first_error((missing, S.MISSING_REQUIRED), *checks))

    valid = df.filter(F.col("error").isNull())
    has_id = F.col(spec.id_column).isNotNull()

    # Supplied ids used by two or more valid rows.
    id_counts = valid.filter(has_id).groupBy(spec.id_column).agg(F.count(F.lit(1)).alias("_n"))
    shared = id_counts.filter(F.col("_n") > 1).select(spec.id_column, F.lit(True).alias("_shared"))
    ids_repeat = not shared.isEmpty()
    if stored is not None:
        taken_ids = stored.select(spec.id_column, F.lit(True).alias("_taken"))
        valid = valid.join(taken_ids, spec.id_column, "left").filter(F.col("_taken").isNull()).drop("_taken")
    if ids_repeat:  # only these few ids travel through the shuffle back onto the rows
        valid = valid.join(shared, spec.id_column, "left").withColumn("_shared", F.coalesce("_shared", F.lit(False)))
    else:
        valid = valid.withColumn("_shared", F.lit(False))

    copies = None
    if spec.key:
        key_cols = list(spec.key)
        if stored is not None:
            valid = valid.join(_stored_keys(spec, stored, parents), key_cols, "left_anti")
        accepted = _unique_rows(valid, spec.id_column, key_cols, ids_repeat, materialize).withColumn("_remint", F.lit(False))
        key_present = None
        for k in key_cols:
            cond = F.col(k).isNotNull()
            key_present = cond if key_present is None else key_present & cond
        copies = df.filter(key_present).groupBy(*key_cols).agg(F.count(F.lit(1)).alias("copies"))
    else:
        keep = _id_holders(valid, spec.id_column).select(ROW_REF, F.lit(True).alias("_id_ok"))
        held = valid.join(keep, ROW_REF, "left")
        remint = F.col("_shared") & F.col("_id_ok").isNull()
        if spec.reject_shared_ids:
            accepted = held.filter(~remint).withColumn("_remint", F.lit(False))
        else:
            accepted = held.withColumn("_remint", remint)

    accepted_refs = accepted.select(ROW_REF, F.lit(True).alias("_acc"), "_remint")
    verdict = df.join(accepted_refs, ROW_REF, "left")
    ok = F.coalesce(F.col("_acc"), F.lit(False))
    verdict = verdict.withColumn("accepted", ok).withColumn(
        "error", F.when(ok, F.lit(None).cast("string")).otherwise(F.coalesce(F.col("error"), F.lit(S.DUPLICATE_KEY)))
    )
    minted = mint_id(spec.target, "source_name", ROW_REF)
    new_id = (
        F.when(F.coalesce(F.col("_remint"), F.lit(False)), minted)
        .otherwise(F.coalesce(F.col(spec.id_column), minted))
        .alias(spec.id_column)
    )
    table_cols = [new_id, *_stored_columns(spec), "source_name", ROW_REF]
    raw = F.to_json(F.struct(*[_as_text(verdict, c) for c in (spec.id_column, *spec.columns)]))
    verdicts = verdict.select(
        *table_cols,
        F.lit(spec.target).alias("target"),
        F.col(spec.id_column).alias("supplied_id"),
        "error",
        raw.alias("row"),
        "accepted",
    )
    if copies is not None:
        key_cols = list(spec.key)
        if all(k in verdicts.columns for k in key_cols):
            verdicts = verdicts.join(copies, key_cols, "left")
        else:
            keyed = verdict.select(ROW_REF, *key_cols).join(copies, key_cols, "left").select(ROW_REF, "copies")
            verdicts = verdicts.join(keyed, ROW_REF, "left")
    return result_from_verdicts(verdicts, stored)


VERDICT_ONLY = ("target", "supplied_id", "error", "row", "accepted")


def result_from_verdicts(verdicts: DataFrame, stored: DataFrame | None = None) -> LoadResult:
    """Split a load's per-row verdicts into the loaded table and the rejects."""
    table_cols = [c for c in verdicts.columns if c not in VERDICT_ONLY]
    accepted = F.col("accepted").cast("boolean")
    table = verdicts.filter(accepted).select(*table_cols)
    if stored is not None:
        table = stored.unionByName(table, allowMissingColumns=True)
    rejects = verdicts.filter(~accepted).select(*REJECT_COLUMNS)
    return LoadResult(table=table, rejects=rejects, verdicts=verdicts)


def _stored_keys(spec: S.DimensionSpec, stored: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Keys already taken in a stored table, in sheet terms."""
    if spec.target == "species":
        return species_lookup(stored, parents["genus"]).select("genus_name", "species_name")
    return stored.select(*spec.key)
