"""Joins of wide rows with a list of keys that move only the rows that can match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hash buckets a key list is reduced to before it is broadcast: at most this
# many numbers (16 MB) reach an executor, however long the list is.
KEY_BUCKETS = 1 << 20
# No table has a column of this name.
BUCKET = "(bucket of the key)"


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))


def _marked(keys: DataFrame, column: str) -> DataFrame:
    return F.broadcast(keys.select(_bucket(F.col(column)).alias(BUCKET)).distinct())


def may_match(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` may occur in ``keys``: all that do, and few others while the list is short."""
    return rows.withColumn(BUCKET, _bucket(F.col(column))).join(_marked(keys, column), BUCKET, "left_semi").drop(BUCKET)


def split_matches(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``column`` surely does not occur in ``keys``, and the others.

    The first part can stay where it is, so only the second has to be shuffled.
    """
    marked, bucketed = _marked(keys, column), rows.withColumn(BUCKET, _bucket(F.col(column)))
    return (bucketed.join(marked, BUCKET, "left_anti").drop(BUCKET), bucketed.join(marked, BUCKET, "left_semi").drop(BUCKET))


def without(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` does not occur in ``keys``; a null never occurs."""
    clear, unsure = split_matches(rows, keys, column)
    return clear.unionByName(unsure.join(keys.select(column), column, "left_anti"))
