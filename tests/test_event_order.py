"""Edits of keyed tables apply one after another, as a plain replay does."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from canopy import schema as S
from canopy.plans import jobs
from canopy.plans.catalog import Catalog

FEED = "change_seq bigint, changed_at timestamp, sheet string, op string, target_id string, name string, parent_name string"


def _replay(stored: dict, edits: list) -> tuple[dict, set]:
    """Names after ``edits`` (time, seq, id, name) in event order, and the refused edits."""
    names, refused = dict(stored), set()
    for _, seq, row, name in sorted(edits):
        if name is None or name in {n for r, n in names.items() if r != row}:
            refused.add(seq)
        else:
            names[row] = name
    return names, refused


def _feed(spark, edits, sheet):
    start = datetime(2026, 1, 1)
    rows = [(seq, start + timedelta(hours=t), sheet, "update", row, name, None) for t, seq, row, name in edits]
    return spark.createDataFrame(rows, FEED)


# (hour, change_seq, row, new name) over rows 1=A, 2=B, 3=C
CASES = [
    [(1, 1, "1", "A2"), (2, 2, "1", "B"), (3, 3, "3", "A")],  # 2 is refused, and 3 takes the key that 1 left
    [(1, 1, "1", "X"), (2, 2, "2", "X"), (3, 3, "1", "Y"), (4, 4, "2", "X")],  # free only the second time
    [(5, 1, "1", "B"), (1, 2, "2", "Z"), (5, 3, "2", "A")],  # arrives late, applies first
    [(1, 1, "1", "Q"), (2, 2, "1", None), (3, 3, "1", "B"), (4, 4, "9", "C")],  # the last accepted edit stands
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_organ_renames_equal_a_replay(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    cat = Catalog.shared(spark, folder)
    stored = {r.organ_id: r.name for r in cat.table("organ").collect()}
    feed = cat.raw(S.CHANGE_FEED_TABLE).filter("sheet = 'organ' AND op = 'update'").collect()
    edits = {(r.changed_at, r.change_seq, r.target_id, r.name) for r in feed if r.target_id in stored}
    names, _ = _replay(stored, list(edits))
    got = sorted((r.original_name, r.name) for r in jobs.update_organ(spark, folder).collect())
    assert got == sorted((stored[i], names[i]) for i in stored)
