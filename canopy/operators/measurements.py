"""Numeric facts compared: common units, values out of line, and estimates for what nobody measured."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.operators.resolve import lookup
from canopy.operators.views import named_measurement_facts, species_view

# Units that are converted: the common unit, and what one of it is in the reported one.
COMMON_UNITS = {"mm": ("m", 1000), "cm": ("m", 100), "g": ("kg", 1000)}
TRAIT = ("measurement", "unit")


def in_common_units(named_facts: DataFrame) -> DataFrame:
    """Numeric facts by name with value, precision and uncertainty in common units; ``reported_unit`` is the old one.

    Lengths become m, masses kg and F becomes C.  Precision and uncertainty are
    differences, so the zero of a scale doesn't matter to them.
    """
    unit = F.col("unit")

    def scaled(value: Column, zero: int = 0) -> Column:
        out = F.when(unit == "F", (value - zero) * 5 / 9)
        for name, (_, per_common) in COMMON_UNITS.items():
            out = out.when(unit == name, value / per_common)
        return out.otherwise(value)

    common = F.when(unit == "F", "C")
    for name, (target, _) in COMMON_UNITS.items():
        common = common.when(unit == name, target)
    return named_facts.select(
        *[c for c in named_facts.columns if c not in ("unit", "value", "precision", "uncertainty")],
        unit.alias("reported_unit"),
        common.otherwise(unit).alias("unit"),
        scaled(F.col("value"), zero=32).alias("value"),
        scaled(F.col("precision")).alias("precision"),
        scaled(F.col("uncertainty")).alias("uncertainty"),
    )


def measurement_ranges(converted: DataFrame) -> DataFrame:
    """Per species, organ, measurement and common unit: reported units, facts, and range and mean without NaN."""
    value = F.when(~F.isnan("value"), F.col("value"))
    return converted.groupBy("genus_name", "species_name", "organ_name", *TRAIT).agg(
        F.array_sort(F.collect_set("reported_unit")).alias("reported_units"),
        F.count(F.lit(1)).alias("facts"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
    )


def _finite(measurement_facts: DataFrame, dims) -> DataFrame:
    """Facts with a finite value, with the names of measurement and unit and the genus."""
    facts = measurement_facts.filter(~F.isnan("measurement_value") & (F.abs("measurement_value") < float("inf")))
    facts = lookup(facts, dims.species, {"species_id": "species_id"}, {"genus_id": "genus_id"})
    facts = lookup(facts, dims.measurement, {"measurement_id": "measurement_id"}, {"measurement": "name", "unit_id": "unit_id"})
    return lookup(facts, dims.unit, {"unit_id": "unit_id"}, {"unit": "name"})


def suspect_measurements(measurement_facts: DataFrame, dims, least: int = 10, reach: float = 3.0) -> DataFrame:
    """Numeric facts far outside the middle half of their group.

    A fact is judged among those of its species if at least ``least`` of them
    have the same measurement and unit, else among those of its genus, else
    among all.  The limits lie ``reach`` times the span between the quartiles
    below the lower and above the upper one.  Values are counted before they
    are ranked, so a group holds its distinct values only.
    """
    facts = _finite(measurement_facts, dims)
    limits = []
    for level, group in (("species", ["species_id"]), ("genus", ["genus_id"]), ("all", [])):
        quartiles = [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY measurement_value)").alias(q) for p, q in ((0.25, "q1"), (0.75, "q3"))]
        stats = facts.groupBy(*group, *TRAIT).agg(F.count(F.lit(1)).alias("n"), *quartiles).filter(F.col("n") >= least)
        span = (F.col("q3") - F.col("q1")) * reach
        limit = F.struct(F.lit(level).alias("level"), (F.col("q1") - span).alias("lower"), (F.col("q3") + span).alias("upper"))
        keys = [*group, *TRAIT]
        facts = lookup(facts, stats.withColumn("limit", limit), dict(zip(keys, keys)), {level: "limit"})
        limits.append(F.col(level))
    limit = reduce(lambda a, b: F.coalesce(a, b), limits)
    judged = facts.withColumn("limit", limit).filter((F.col("measurement_value") < F.col("limit.lower")) | (F.col("measurement_value") > F.col("limit.upper")))
    named = named_measurement_facts(judged.drop(*TRAIT, "unit_id", "genus_id", "species", "genus", "all"), dims)
    return named.select("genus_name", "species_name", "organ_name", *TRAIT, "value", "limit.level", "limit.lower", "limit.upper", "publication_doi", "website_url")


def estimate_missing(measurement_facts: DataFrame, dims, weight: float = 5.0) -> DataFrame:
    """Numeric traits that nobody recorded for a species, estimated from its genus.

    Every species with facts counts by its mean.  The estimate is the mean over
    the genus, pulled towards that of the whole catalogue as if ``weight``
    more species of the genus had it.
    """
    means = _finite(measurement_facts, dims).groupBy("species_id", "genus_id", *TRAIT).agg(F.avg("measurement_value").alias("mean"))
    overall = means.groupBy(*TRAIT).agg(F.avg("mean").alias("overall"))
    # As many traits as there are definitions in the measurement sheet.
    traits = overall.agg(F.collect_list(F.struct(*TRAIT, "overall")).alias("traits")).scalar()
    species = species_view(dims.species, dims.genus).select("species_id", "genus_name", "species_name")
    species = lookup(species, dims.species, {"species_id": "species_id"}, {"genus_id": "genus_id"})
    wanted = species.withColumn("trait", F.explode(traits)).select("species_id", "genus_id", "genus_name", "species_name", "trait.*")
    wanted = wanted.join(means.select("species_id", *TRAIT), ["species_id", *TRAIT], "left_anti")
    genus = means.groupBy("genus_id", *TRAIT).agg(F.count(F.lit(1)).alias("k"), F.sum("mean").alias("s"))
    known = wanted.join(genus, ["genus_id", *TRAIT], "left").withColumns({"k": F.coalesce("k", F.lit(0)), "s": F.coalesce("s", F.lit(0.0))})
    estimate = (F.col("s") + weight * F.col("overall")) / (F.col("k") + weight)
    return known.select("genus_name", "species_name", *TRAIT, estimate.alias("estimate"), F.col("k").alias("genus_species"))
