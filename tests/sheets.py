"""A small hand-made catalogue, written as sheet tables for the jobs to read.

All names, ids and citations below are made up for the tests.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

OBSERVATION_COLUMNS = [
    "property_input_id", "source_name", "genus_name", "species_name", "organ_name", "values", "type",
    "unit", "precision", "uncertainty", "data_source", "accessed", "comments", "usda_zone",
]

FEED_COLUMNS = [
    "change_seq", "changed_at", "sheet", "op", "target_id", "name", "parent_name", "synonyms",
    *[c for c in OBSERVATION_COLUMNS if c != "property_input_id"],
]

DOI = "10.5555/1"
W1, W2, W3 = "https://a.example", "https://a.example/p", "https://b.example/"


def dimension_tables() -> dict[str, tuple[list[str], list[tuple]]]:
    return {
        "genus_rows": (["genus_id", "name", "source_name"], [("g-acca", "Acca", "genus"), ("g-ficus", "Ficus", "genus")]),
        "species_rows": (
            ["species_id", "genus_name", "species_name", "source_name"],
            [("s-acca", "Acca", "sellowiana", "species"), ("s-ficus", "Ficus", "carica", "species")],
        ),
        "organ_rows": (["organ_id", "name", "source_name"], [("o-flower", "flower", "organ"), ("o-fruit", "fruit", "organ")]),
        "species_organ_rows": (
            ["species_organ_id", "genus_name", "species_name", "organ_name", "source_name"],
            [("so-1", "Acca", "sellowiana", "flower", "species_organ"), ("so-2", "Ficus", "carica", "fruit", "species_organ")],
        ),
        "unit_rows": (["unit_id", "name", "source_name"], [("u-m", "m", "unit"), ("u-mm", "mm", "unit"), ("u-c", "C", "unit")]),
        "measurement_rows": (
            ["measurement_id", "name", "unit", "source_name"],
            [
                ("m-height", "height", "m", "measurement"),
                ("m-pmin", "precipitation_min", "mm", "measurement"),
                ("m-pmax", "precipitation_max", "mm", "measurement"),
                ("m-fsize", "flower_size", "mm", "measurement"),
            ],
        ),
        "vocabulary_rows": (
            ["controlled_vocabulary_id", "type", "value", "synonyms", "source_name"],
            [
                ("v-red", "flower_color", "red", "crimson, scarlet", "flower_color"),
                ("v-white", "flower_color", "white", None, "flower_color"),
                ("v-pink", "flower_color", "pink", "", "flower_color"),
                ("v-partial", "shade_tolerance", "partial", None, "shade_tolerance"),
                ("v-z8", "usda_zone", "8", None, "usda_zone"),
                ("v-z9", "usda_zone", "9", None, "usda_zone"),
            ],
        ),
        "tag_type_rows": (["tag_type_id", "name", "description", "source_name"], [("t-note", "note", None, "tag_type")]),
        "publication_rows": (
            ["publication_id", "doi", "author", "title", "journal", "year", "volume", "issue", "page_start", "page_end", "url", "source_name"],
            [("p-1", DOI, "Doe", "Feijoa notes", None, "1987a", "3", None, "10", "9", None, "publication")],
        ),
        "website_rows": (
            ["website_id", "name", "description", "url", "organization", "source_name"],
            [
                ("w-1", "A", None, W1, None, "website"),
                ("w-2", "A page", None, W2, None, "website"),
                ("w-3", "B", None, W3, None, "website"),
            ],
        ),
    }


def observation(n: int, **changes) -> dict:
    """Row ``n`` of the observation sheet: Acca sellowiana, flower_color red, unless changed."""
    row = {
        "property_input_id": f"row-{n:02d}",
        "source_name": "Acca sellowiana",
        "genus_name": "Acca",
        "species_name": "sellowiana",
        "organ_name": None,
        "values": "red",
        "type": "flower_color",
        "unit": None,
        "precision": None,
        "uncertainty": None,
        "data_source": DOI,
        "accessed": "2024-03-04",
        "comments": None,
        "usda_zone": None,
    }
    row.update(changes)
    return row


# Each row with the verdict a reader of the rules expects: None = accepted.
OBSERVATIONS = [
    (observation(1, organ_name="flower", values="red,white"), None),
    (observation(2, organ_name="flower", values="red,red", data_source="https://a.example/x?q=1"), None),
    (observation(3, type="shade_tolerance", values="partial", data_source=W2), None),
    (observation(4, type="height", unit="m", values="3, 4.5", precision="0.1"), None),
    (observation(5, type="note", values="hedge"), None),
    (observation(6, values=""), None),
    (observation(7, type="precipitation_min", unit="mm", values="500,600"), None),
    (observation(8, type="precipitation_max", unit="mm", values="900,1000,1100"), None),
    (observation(9, values="red, white"), "unknown_term"),
    (observation(10, values="crimson"), "unknown_term"),
    (observation(11, values="red,"), "unknown_term"),
    (observation(12, genus_name="acca", type="nope"), "unknown_genus"),
    (observation(13, species_name="carica"), "unknown_species"),
    (observation(14, organ_name="root"), "unknown_organ"),
    (observation(15, organ_name="fruit"), "unknown_species_organ"),
    (observation(16, data_source="http://a.example/x"), "unknown_data_source"),
    (observation(17, data_source="https://b.example/x"), "unknown_data_source"),
    (observation(18, type="nope"), "unknown_type"),
    (observation(19, type="height", values="3"), "unknown_unit"),
    (observation(20, type="height", unit="C", values="3"), "unknown_measurement"),
    (observation(21, type="height", unit="m", values="3-5"), "invalid_number"),
    (observation(22, type="flower_size", unit="mm", values="30"), "unknown_term"),
    (observation(23, accessed=None), "missing_required"),
]


def feed_row(seq: int, at: str, sheet: str, op: str, target_id=None, name=None, parent_name=None, synonyms=None, image=None) -> dict:
    row = {c: None for c in FEED_COLUMNS}
    row.update(change_seq=seq, changed_at=at, sheet=sheet, op=op, target_id=target_id, name=name,
               parent_name=parent_name, synonyms=synonyms)
    if image:
        row.update({k: v for k, v in image.items() if k != "property_input_id"})
    return row


def write_catalogue(folder: str, observations: list[dict], feed: list[dict] | None = None) -> str:
    """Write the dimension sheets, ``observations`` and ``feed`` as sheet tables in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for name, (cols, rows) in dimension_tables().items():
        table = pa.table({c: pa.array([r[i] for r in rows], pa.string()) for i, c in enumerate(cols)})
        pq.write_table(table, f"{folder}/{name}.parquet")
    obs = pa.table({c: pa.array([r[c] for r in observations], pa.string()) for c in OBSERVATION_COLUMNS})
    pq.write_table(obs, f"{folder}/observation_rows.parquet")
    feed = feed or []
    import datetime as dt

    arrays = {}
    for c in FEED_COLUMNS:
        values = [r[c] for r in feed]
        if c == "change_seq":
            arrays[c] = pa.array(values, pa.int64())
        elif c == "changed_at":
            arrays[c] = pa.array([dt.datetime.fromisoformat(v) for v in values], pa.timestamp("us", tz="UTC"))
        else:
            arrays[c] = pa.array(values, pa.string())
    pq.write_table(pa.table(arrays), f"{folder}/change_feed.parquet")
    return folder
