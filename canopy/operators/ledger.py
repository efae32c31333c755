"""The sheet ledger: every loaded sheet by name, with its target table and revision.

A sheet is identified by its ``source_name`` and the table it loads into.
Registering sheets again (a reload) raises their revision by one; sheets seen
for the first time start at revision 1.  Each sheet has a stable id derived
from (target, name), so facts and tables can refer to it by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.columns import mint_id

LEDGER_COLUMNS = ("source_id", "source_name", "target", "revision", "rows")


def sheet_counts(sheets: dict[str, DataFrame]) -> DataFrame:
    """Rows per (source_name, target) across the given sheet tables.

    Only the ``source_name`` column is read from each sheet, and the counts are
    combined map-side before the shuffle, so one hot sheet never lands whole
    in a task.
    """
    frames = [
        df.groupBy("source_name").agg(F.count(F.lit(1)).alias("rows")).select(
            "source_name", F.lit(target).alias("target"), "rows"
        )
        for target, df in sheets.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def register_sheets(counts: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The ledger after registering ``counts`` (source_name, target, rows).

    Sheets already in ``ledger`` get revision + 1 and the new row count;
    sheets only in ``ledger`` are kept as they were.
    """
    new = counts.select("source_name", "target", F.col("rows").cast("bigint").alias("rows"))
    if ledger is None:
        out = new.withColumn("revision", F.lit(1))
    else:
        old = ledger.select("source_name", "target", F.col("revision").alias("_rev"), F.col("rows").alias("_rows"))
        both = old.join(new, ["source_name", "target"], "full")
        out = both.select(
            "source_name",
            "target",
            F.when(F.col("rows").isNull(), F.col("_rev"))
            .when(F.col("_rev").isNull(), F.lit(1))
            .otherwise(F.col("_rev") + 1)
            .alias("revision"),
            F.coalesce(F.col("rows"), F.col("_rows")).alias("rows"),
        )
    return out.select(
        mint_id("source", "target", "source_name").alias("source_id"),
        "source_name",
        "target",
        F.col("revision").cast("int").alias("revision"),
        "rows",
    )


def rename_target(ledger: DataFrame, config: DataFrame | None, old: str, new: str) -> tuple[DataFrame, DataFrame | None]:
    """Rename load target ``old`` to ``new`` in the ledger and its config rows.

    The rename is a left join to an (old, new) mapping, so every row that
    names the old target follows it, as a cascading foreign key would.
    """
    mapping = ledger.sparkSession.createDataFrame([(old, new)], "_old string, _new string")

    def follow(df: DataFrame, column: str) -> DataFrame:
        joined = df.join(F.broadcast(mapping), df[column] == F.col("_old"), "left")
        return joined.withColumn(column, F.coalesce(F.col("_new"), F.col(column))).drop("_old", "_new")

    return follow(ledger, "target"), (follow(config, "target") if config is not None else None)
