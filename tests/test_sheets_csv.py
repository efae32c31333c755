"""CSV sheets: odd text round-trips, and files with different header orders bind by name."""

from __future__ import annotations

import os

import pandas as pd
from canopy.sources.tables import read_sheet_files, read_written_sheets, write_sheets


def test_written_sheets_read_back_exactly(spark, scratch):
    # Made-up rows: spaces, quotes, commas, a newline, Unicode, empty text and NULL.
    rows = [
        ("g1", " Acca ", "Acca sellowiana"),
        ("g2", 'say "hi", twice', "Acca sellowiana"),
        ("g3", "two\nlines", "Ficus carica"),
        ("g4", "", "Ficus carica"),
        ("g5", None, "Ficus carica"),
        ("g6", "ßüñ", "sheet with + plus"),
    ]
    df = spark.createDataFrame(rows, "genus_id string, name string, source_name string")
    path = os.path.join(scratch, "genus")
    write_sheets(df, path)
    back = read_written_sheets(spark, path, ["genus_id", "name"]).select("genus_id", "name", "source_name")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_many_sheets_are_listed_by_few_tasks(spark, scratch):
    rows = spark.range(150).selectExpr("CAST(id AS string) AS genus_id", "concat('sheet ', id) AS source_name")
    write_sheets(rows, scratch + "/genus")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.sparkContext.setJobGroup("listing", "reading back")
    try:
        back = read_written_sheets(spark, scratch + "/genus", ["genus_id"])
    finally:
        spark.sparkContext.setJobGroup("other", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 64
    assert spark.conf.get(setting) == before
    assert back.count() == back.select("source_name").distinct().count() == 150


def test_folder_of_sheets_binds_columns_by_header(spark, scratch):
    folder = os.path.join(scratch, "vocabulary")
    os.makedirs(folder)
    with open(os.path.join(folder, "flower_color.csv"), "w") as f:
        f.write("type,value,synonyms\nflower_color,red,\"crimson, scarlet\"\n")
    with open(os.path.join(folder, "shade tolerance.csv"), "w") as f:
        f.write("value,type\npartial,shade_tolerance\n")
    got = read_sheet_files(spark, folder, ["type", "value", "synonyms"]).rows.collect()
    assert sorted((r.type, r.value, r.synonyms, r.source_name) for r in got) == [
        ("flower_color", "red", "crimson, scarlet", "flower_color"),
        ("shade_tolerance", "partial", None, "shade tolerance"),
    ]


def test_sheet_is_named_after_its_file(spark, scratch):
    with open(os.path.join(scratch, "Acca sellowiana.csv"), "w") as f:
        f.write("genus_name,species_name,values\nAcca,sellowiana,\"red, white\"\n")
    row = read_sheet_files(spark, scratch, ["genus_name", "species_name", "values", "source_name"]).rows.first()
    assert (row.source_name, row["values"]) == ("Acca sellowiana", "red, white")


def test_unusable_files_do_not_stop_the_others(spark, scratch):
    # Made-up sheets: one good, one with a header only, one without names, one of no bytes.
    texts = {
        "good": 'source_name,name,genus_id\n"a/b=ü, %41","two\r\nlines ""x"" ",\n"",  Acca,g1\n',
        "bare": "genus_id,name,source_name\n",
        "nameless": "genus_id,source_name\ng2,nameless\n",
        "void": "",
    }
    for name, text in texts.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w", newline="") as f:
            f.write(text)
    got = read_sheet_files(spark, scratch, ["genus_id", "name"], required=("name",))
    reasons = {os.path.basename(r.file): r.reason for r in got.files.collect()}
    assert reasons == {"good.csv": None, "bare.csv": None, "nameless.csv": "lacks column name", "void.csv": "no header"}
    rows = {(r.genus_id, r.name, r.source_name) for r in got.rows.collect()}
    assert rows == {(None, 'two\r\nlines "x" ', "a/b=ü, %41"), ("g1", "  Acca", "good")}


def test_columns_of_wide_sheets_are_found(spark, scratch):
    """Required and optional columns beyond what is read at first, in one file of several."""
    names = [f"extra{i}" for i in range(300)]
    names[99], names[270] = "name", "genus_id"
    with open(os.path.join(scratch, "wide.csv"), "w") as f:
        f.write(",".join(names) + "\n" + ",".join("Acca" if n == "name" else "g1" if n == "genus_id" else "x" for n in names) + "\n")
    with open(os.path.join(scratch, "narrow.csv"), "w") as f:
        f.write("name\nFicus\n")
    got = read_sheet_files(spark, scratch, ["genus_id", "name"], required=("name",))
    assert {(r.genus_id, r.name, r.source_name) for r in got.rows.collect()} == {("g1", "Acca", "wide"), (None, "Ficus", "narrow")}
    assert {r.reason for r in got.files.collect()} == {None}
