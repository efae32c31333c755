"""Reading sheet tables.

Sheets arrive either as Parquet tables (one file or folder per sheet table) or
as CSV files.  Every reader attaches ``row_ref``, a stable reference to the
physical row (file name and row position), from which ids are minted.  Because
it depends only on the file and the row, a recomputed plan or a restarted job
sees the same reference and so mints the same id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

ROW_REF = "row_ref"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def parquet_row_ref(name: str) -> Column:
    """Path of the row's file within table ``name``, and its zero-padded position there.

    Files of different partition folders may share a name, so the reference
    has the whole path below the table.  References sort in sheet order: where
    a rule lets the first of several rows win, the smallest one is the
    earliest row of the sheet.
    """
    below = F.substring_index(F.col("_metadata.file_path"), f"/{name}.parquet", -1)
    position = F.lpad(F.col("_metadata.row_index").cast("string"), 19, "0")
    return F.concat(F.lit(f"{name}.parquet"), below, F.lit(":"), position)


def table_version(spark: SparkSession, paths: list[str]) -> str:
    """A digest of all files under ``paths`` with their sizes and times; another one once any changes."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for path in paths:
        root = jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(conf)
        files = fs.listFiles(root, True) if fs.exists(root) else None
        while files is not None and files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def read_table(spark: SparkSession, folder: str, name: str, row_ref: bool = True) -> DataFrame:
    """Read the Parquet sheet table ``name`` from ``folder``."""
    df = spark.read.parquet(table_path(folder, name))
    if row_ref:
        df = df.withColumn(ROW_REF, parquet_row_ref(name))
    return df


def with_row_ref(df: DataFrame, prefix: str = "mem") -> DataFrame:
    """Attach ``row_ref`` to a frame that did not come from a file reader.

    Frames read by ``read_table`` or ``read_sheet_files`` already carry one.  For
    other frames (built in memory) the partition-and-position id is used; it is
    stable for a fixed plan.
    """
    if ROW_REF in df.columns:
        return df
    return df.withColumn(
        ROW_REF, F.concat(F.lit(prefix + ":"), F.monotonically_increasing_id().cast("string"))
    )


# CSV dialect of sheets: a header line, quotes doubled inside quoted cells,
# surrounding spaces kept, an empty cell is NULL and a quoted empty cell ("")
# is the empty string.  Reading uses a NULL marker no cell can hold, so only a
# truly empty cell reads as NULL.
_NEVER_NULL_MARKER = "\u0001"


def _csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _NEVER_NULL_MARKER)
    )


# Tasks that list the folders of sheets; Spark's default of one per folder, up to 10,000, costs more than the listing.
LISTING_TASKS = 64
_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _read_csv_folder(reader: DataFrameReader, spark: SparkSession, path: str) -> DataFrame:
    """The CSV files below ``path``, of which there may be one per sheet."""
    before = spark.conf.get(_LISTING_SETTING)
    spark.conf.set(_LISTING_SETTING, str(LISTING_TASKS))
    try:
        return reader.csv(path)
    finally:
        spark.conf.set(_LISTING_SETTING, before)


def write_sheets(df: DataFrame, path: str, by: str = "source_name") -> None:
    """Write ``df`` as CSV sheets with a header, one folder per value of ``by``.

    Text is written as it is (surrounding spaces kept); NULL is an empty cell
    and the empty string a quoted empty cell, so ``read_written_sheets`` gives
    the same rows back.  A sheet is one file unless it is large: rows are
    gathered by sheet and only oversized ones are split.
    """
    (
        df.hint("rebalance", by)
        .write.mode("overwrite")
        .partitionBy(by)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def read_written_sheets(spark: SparkSession, path: str, columns: list[str], by: str = "source_name") -> DataFrame:
    """Read back sheets written by ``write_sheets``, all columns as strings."""
    schema = ", ".join(f"`{c}` string" for c in [*columns, by])
    return _read_csv_folder(_csv_reader(spark).schema(schema), spark, path)


# Cells read per row of a sheet file at first; wider sheets are read again.
SHEET_CELLS = 64


def _sheet_name(file_path: Column) -> Column:
    """The sheet name of a CSV file: its decoded file name without extension."""
    name = F.regexp_replace(F.substring_index(file_path, "/", -1), r"\+", "%2B")
    return F.regexp_replace(F.url_decode(name), r"\.[^.]*$", "")


@dataclass(frozen=True)
class SheetFiles:
    """The CSV sheets of one folder.

    ``rows`` has the rows of the usable files, ``files`` one row per file found
    with its ``file`` path and, if it can't be used, the ``reason``.
    """

    rows: DataFrame
    files: DataFrame


def read_sheet_files(
    spark: SparkSession,
    folder: str,
    columns: list[str] | tuple[str, ...],
    required: tuple[str, ...] = (),
    materialize: Callable[[str, DataFrame], DataFrame] = lambda _name, df: df,
) -> SheetFiles:
    """Read every CSV file below ``folder`` as its own sheet, binding columns by header name.

    All values stay text and come back exactly, outer spaces included; an empty
    cell is NULL, and so is a column that the file lacks.  A file that lacks a
    ``required`` column, or has no header at all, gives no rows and a reason.
    The sheet name is the ``source_name`` in the file, else the file's name.  A
    folder that doesn't exist holds no sheets.

    Files are read once without a header, so files with different headers share
    one scan: the first row of each file names the cells of its other rows.  A
    file with line breaks in its cells is read by one task from start to end, so
    rows are numbered in file order, and references depend on that file only.
    ``materialize`` writes the numbered cells, which keeps the numbers fixed.

    How many cells a row has shows only once it is read.  So while a header
    reaches into the second half of what was read, all is read again twice as wide.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(root):
        text = ", ".join(f"`{c}` string" for c in dict.fromkeys([*columns, "source_name", ROW_REF]))
        return SheetFiles(spark.createDataFrame([], text), spark.createDataFrame([], "file string, reason string"))

    def path(c: str) -> Column:
        # Local paths come with one or three slashes after the scheme.
        return F.regexp_replace(c, "^file:/+", "file:/").alias("file")

    reader = _csv_reader(spark).options(header=False, recursiveFileLookup=True, pathGlobFilter="*.csv")
    width = SHEET_CELLS
    while True:
        cell_names = [f"_c{i}" for i in range(width)]
        lines = _read_csv_folder(reader.schema(", ".join(f"{c} string" for c in cell_names)), spark, folder)
        cells = F.transform(F.array(*cell_names), lambda c: F.when(c != "", c)).alias("cells")
        numbered = lines.select(path("_metadata.file_path"), F.monotonically_increasing_id().alias("line"), cells)
        numbered = materialize(f"cells{width}", numbered)
        headers = numbered.groupBy("file").agg(F.min("line").alias("first"), F.min_by("cells", "line").alias("header"))
        if headers.filter(F.exists(F.slice("header", width // 2 + 1, width), lambda c: c.isNotNull())).isEmpty():
            break
        width *= 2
    # A scan leaves out files of no bytes; the list of its inputs has them.
    found = spark.createDataFrame([(f,) for f in lines.inputFiles()], "file string").select(path("file"))
    absent = F.array_except(F.array(*map(F.lit, required)).cast("array<string>"), "header")
    reason = F.when(F.col("header").isNull(), "no header").when(
        F.size(absent) > 0, F.concat(F.lit("lacks column "), F.array_join(absent, ", "))
    )
    files = found.join(headers, "file", "left").withColumn("reason", reason)

    rows = numbered.join(files.filter("reason IS NULL").drop("reason"), "file").filter("line > first")
    # A column named twice counts once, with its first cells.
    named = [F.get("cells", F.array_position("header", c).cast("int") - 1).alias(c) for c in columns if c != "source_name"]
    own_name = F.get("cells", F.array_position("header", "source_name").cast("int") - 1)
    position = F.lpad((F.col("line") - F.col("first")).cast("string"), 19, "0")
    below_folder = F.substring_index("file", f"{root.toUri().getRawPath()}/", -1)
    return SheetFiles(
        rows.select(
            *named,
            F.coalesce(own_name, _sheet_name(F.col("file"))).alias("source_name"),
            F.concat_ws(":", F.lit(root.getName()), below_folder, position).alias(ROW_REF),
        ),
        files.select("file", "reason"),
    )
