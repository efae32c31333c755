"""Mixing sources to target weights by a curriculum that changes over training.

Every source has a weight schedule over training time (0 to 1).  Its integral
decides how many words the source gives in all; its course decides when.  The
words a source has given by time ``t`` is its cumulative demand, and inverting
that demand gives each document the time at which its turn comes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Words each source shall give: ``sizes`` has source and source_size, one row per source.

    Sources take the weights in turn, ordered by code point with null last.
    A target stops at ``max_repeats`` times the source; what that leaves over
    is shared again by weight.  That ends at ``min(cap, level * weight)`` for
    one common level, the highest of the levels reached by closing the sources
    in order of cap per weight.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("rank", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.array(*map(F.lit, map(float, weights)))[F.col("rank") % len(weights)]
    )
    ranked = ranked.withColumn("cap", F.col("source_size") * float(max_repeats))
    closing = Window.orderBy(F.col("cap") / F.col("weight"), "rank").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.sum("cap").over(everything) + F.sum("cap").over(closing)
    level = ranked.withColumn("level", left / F.sum("weight").over(closing))
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return level.select("source", "source_size", "rank", target.alias("target"))


def _time_of(given: Column, slope: Column) -> Column:
    """Time at which a source has given the fraction ``given`` of its words.

    The schedule is ``1 + slope * (2t - 1)`` times its mean, so the demand by
    ``t`` is ``(1 - slope) * t + slope * t**2``; this solves it for ``t``.
    Beyond 1 the line goes on at the closing rate: the time had training lasted longer.
    """
    start = 1 - slope
    within = 2 * given / (start + F.sqrt(start * start + 4 * slope * F.least(given, F.lit(1.0))))
    return F.when(given <= 1, within).otherwise(1 + (given - 1) / (1 + slope))


def mix(docs: DataFrame, **options) -> DataFrame:
    """Training positions of ``docs`` as ``reading_turns`` gives them, sorted by the first one."""
    return reading_turns(docs, **options).repartitionByRange("position").sortWithinPartitions("position", "doc_id")


def reading_turns(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    slopes: Sequence[float] = (-0.5, 0.0, 0.5),
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 7,
    keep: Sequence[str] = (),
) -> DataFrame:
    """When and how often a training mix reads each of ``docs`` (doc_id, text, source).

    A source's schedule runs from ``1 - slope`` to ``1 + slope`` times its
    weight; ``slopes`` lie between -1 and 1 (exclusive) and are dealt like the weights.  Returns per row: doc_id, source,
    size (words), source_size, target, taken (words the mix takes, repeats
    counted), position (time of its first turn; over 1 if training ends
    before it) and turns, an array of (position, words) with one entry for
    each time the document is read.  The turn during which the source reaches
    its target is cut there, so the words taken meet the target to the word.
    Columns named in ``keep`` follow.

    Null, empty and blank texts have no words and get no turn.  Null sources form one source.  Rows
    that repeat a doc_id count each.  The order within a source is a hash of
    doc_id, so reruns agree.  An empty table gives an empty result.
    """
    total = docs.count()
    cells = max(1, math.isqrt(total))
    place = F.xxhash64("doc_id", F.lit(seed))
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *keep).withColumn("place", place).withColumn("cell", F.pmod("place", F.lit(cells)))
    # A struct equals another with null in the same field, so the window and the join below share one shuffle.
    rows = rows.withColumn("group", F.struct("source", "cell"))

    # Words before each row of its source: whole cells first, then rows within the cell.
    per_cell = rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    upto = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    per_cell = per_cell.withColumn("before_cell", F.coalesce(F.sum("cell_size").over(upto), F.lit(0)))
    targets = source_targets(per_cell.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, share, max_repeats)
    slope = F.array(*map(F.lit, map(float, slopes)))[F.col("rank") % len(slopes)]
    plan = (
        per_cell.withColumnRenamed("source", "cell_source")
        .join(targets, F.col("cell_source").eqNullSafe(F.col("source")))
        .select(F.struct(F.col("cell_source").alias("source"), "cell").alias("group"), "before_cell", "source_size", "target", slope.alias("slope"))
    )
    within = Window.partitionBy("group").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        rows.withColumn("before_row", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(plan, "group")
        .withColumn("before", F.col("before_cell") + F.col("before_row"))
    )

    demand = F.round("target").cast("long")
    first = F.when(F.col("target") > 0, F.col("before") / F.col("target")).otherwise(1 + F.pmod("place", F.lit(1 << 20)) / (1 << 20))

    def turn(number: int) -> Column:
        before = F.col("before") + number * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), demand - before)).cast("long")
        return F.struct(_time_of(before / F.greatest("target", F.lit(1.0)), F.col("slope")).alias("position"), words.alias("words"))

    turns = F.filter(F.array(*map(turn, range(max_repeats))), lambda t: t["words"] > 0)
    mixed = rows.select("doc_id", "source", "size", "source_size", "target", turns.alias("turns"), _time_of(first, F.col("slope")).alias("position"), *keep)
    taken = F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t["words"])
    return mixed.withColumn("taken", taken)
