"""Sheet tables kept as folders of parts: references stay unique and stable, and new parts are noticed."""

from __future__ import annotations

import os
import shutil

import pytest

from canopy.plans import jobs
from canopy.session import job_dir
from canopy.sources.tables import ROW_REF, read_sheet_files, read_table


@pytest.fixture
def parts(spark, small, scratch) -> str:
    """The small tables, with the observations in one folder per type."""
    for name in os.listdir(small):
        if name.endswith("_rows.parquet") and name != "observation_rows.parquet" or name == "change_feed.parquet":
            shutil.copy(f"{small}/{name}", scratch)
    spark.read.parquet(f"{small}/observation_rows.parquet").write.partitionBy("type").parquet(f"{scratch}/observation_rows.parquet")
    return scratch


def _totals(df) -> list:
    return sorted(map(tuple, df.collect()))


def test_a_partitioned_table_gives_the_totals_of_one_file(spark, small, parts):
    rows = read_table(spark, parts, "observation_rows")
    assert rows.select(ROW_REF).distinct().count() == rows.count()
    assert _totals(jobs.ingest_observations(spark, parts)) == _totals(jobs.ingest_observations(spark, small))


def test_jobs_find_their_folder_again(spark):
    assert job_dir(spark, "streams", "/a/", "v") == job_dir(spark, "streams", "/a", "v") != job_dir(spark, "streams", "/b", "v")


def test_csv_references_do_not_depend_on_other_files(spark, scratch):
    def write(name, rows):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write("name\n" + "".join(f"{r}\n" for r in rows))

    refs = lambda: {r[ROW_REF] for r in read_sheet_files(spark, scratch, ["name"]).rows.collect() if r.source_name == "m"}
    write("m", ["x", "x", "y"])
    before = refs()
    write("a", ["p", "q"])
    assert len(before) == 3 and refs() == before
