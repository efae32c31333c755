"""Shared vocabulary of the catalogue: table names, error codes and sheet layouts.

Every sheet arrives with string columns only.  A ``DimensionSpec`` says, for one
dimension sheet, which columns it carries, which are required, which columns form
its unique key (if any), and the name of its id column.  The generic loader in
``canopy.operators.load`` is driven entirely by these descriptions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 27 trait types of the controlled vocabulary, seeded before any sheet loads.
SEEDED_VOCABULARY_TYPES = (
    "bloom_period",
    "fire_response",
    "flower_anthers",
    "flower_color",
    "flower_direction",
    "flower_gender",
    "flower_nector",
    "flower_periodicity",
    "flower_petals",
    "flower_shape",
    "flower_size",
    "flower_symmetry",
    "flower_tube",
    "flowering_duration",
    "frost_tolerance",
    "harvest_period",
    "inflorescence_type",
    "nectaries",
    "nutrients",
    "preparation",
    "salinity_tolerance",
    "shade_tolerance",
    "soil_tolerance",
    "leaf_retention",
    "toxicity",
    "species_common_name",
    "usda_zone",
)

# Review states allowed for curated rows.
QA_STATUSES = ("pending", "approved", "rejected")

ZONE_TYPE = "usda_zone"

# Error codes reported for rejected rows.
MISSING_REQUIRED = "missing_required"
DUPLICATE_KEY = "duplicate_key"
INVALID_NUMBER = "invalid_number"
INVALID_DATE = "invalid_date"
UNKNOWN_GENUS = "unknown_genus"
UNKNOWN_SPECIES = "unknown_species"
UNKNOWN_ORGAN = "unknown_organ"
UNKNOWN_SPECIES_ORGAN = "unknown_species_organ"
UNKNOWN_UNIT = "unknown_unit"
UNKNOWN_MEASUREMENT = "unknown_measurement"
UNKNOWN_VOCABULARY_TYPE = "unknown_vocabulary_type"
UNKNOWN_TERM = "unknown_term"
UNKNOWN_DATA_SOURCE = "unknown_data_source"
UNKNOWN_TYPE = "unknown_type"
UNKNOWN_SOURCE = "unknown_source"

# Kinds of observation type.
KIND_VOCABULARY = "vocabulary"
KIND_MEASUREMENT = "measurement"
KIND_TAG = "tag"

OBSERVATION_COLUMNS = (
    "property_input_id",
    "source_name",
    "genus_name",
    "species_name",
    "organ_name",
    "values",
    "type",
    "unit",
    "precision",
    "uncertainty",
    "data_source",
    "accessed",
    "comments",
    "usda_zone",
)

OBSERVATION_REQUIRED = ("source_name", "genus_name", "species_name", "values", "type", "data_source", "accessed")


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension sheet is validated and stored."""

    target: str
    table: str
    id_column: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    key: tuple[str, ...] = ()
    parents: tuple[str, ...] = field(default=())
    # A supplied id on two rows: reject all but one (duplicate_key), or keep
    # every row and give all but one a new id.
    reject_shared_ids: bool = True


GENUS = DimensionSpec("genus", "genus_rows", "genus_id", ("name",), ("name",), ("name",))
ORGAN = DimensionSpec("organ", "organ_rows", "organ_id", ("name",), ("name",), ("name",))
UNIT = DimensionSpec("unit", "unit_rows", "unit_id", ("name",), ("name",), ("name",))
TAG_TYPE = DimensionSpec(
    "tag_type", "tag_type_rows", "tag_type_id", ("name", "description"), ("name",)
)
SPECIES = DimensionSpec(
    "species",
    "species_rows",
    "species_id",
    ("genus_name", "species_name"),
    ("genus_name", "species_name"),
    ("genus_name", "species_name"),
    ("genus",),
)
SPECIES_ORGAN = DimensionSpec(
    "species_organ",
    "species_organ_rows",
    "species_organ_id",
    ("genus_name", "species_name", "organ_name"),
    ("genus_name", "species_name", "organ_name"),
    (),
    ("species", "organ"),
    reject_shared_ids=False,
)
MEASUREMENT = DimensionSpec(
    "measurement",
    "measurement_rows",
    "measurement_id",
    ("name", "unit"),
    ("name", "unit"),
    (),
    ("unit",),
    reject_shared_ids=False,
)
PUBLICATION = DimensionSpec(
    "publication",
    "publication_rows",
    "publication_id",
    (
        "doi",
        "author",
        "title",
        "journal",
        "year",
        "volume",
        "issue",
        "page_start",
        "page_end",
        "url",
    ),
    ("doi", "title"),
    ("doi",),
)
WEBSITE = DimensionSpec(
    "website",
    "website_rows",
    "website_id",
    ("name", "description", "url", "organization"),
    ("name", "url"),
    ("url",),
)
VOCABULARY = DimensionSpec(
    "vocabulary",
    "vocabulary_rows",
    "controlled_vocabulary_id",
    ("type", "value", "synonyms"),
    ("type", "value"),
    ("type", "value"),
)

# Sheets outside the import: vernacular names (unique across all species) and
# one opaque geometry per species and location type.
COMMON_NAME = DimensionSpec(
    "common_name",
    "common_name_rows",
    "common_name_id",
    ("genus_name", "species_name", "name"),
    ("genus_name", "species_name", "name"),
    ("name",),
    ("species",),
)
SPECIES_LOCATION = DimensionSpec(
    "species_location",
    "species_location_rows",
    "species_location_id",
    ("genus_name", "species_name", "type", "geom"),
    ("genus_name", "species_name", "type", "geom"),
    ("genus_name", "species_name", "type"),
    ("species",),
)

DIMENSIONS = {
    spec.target: spec
    for spec in (
        GENUS,
        ORGAN,
        UNIT,
        TAG_TYPE,
        SPECIES,
        SPECIES_ORGAN,
        MEASUREMENT,
        PUBLICATION,
        WEBSITE,
        VOCABULARY,
    )
}

# Settings of load targets: (target, key, value).  A delivery of observations replaces the rows of its sheet.
TARGET_SETTINGS = (
    ("observation", "delete_column", "source_name"),
    ("observation", "delete_column_type", "name"),
    *((target, "id_column", spec.id_column) for target, spec in DIMENSIONS.items()),
)

OBSERVATION_TABLE = "observation_rows"
CHANGE_FEED_TABLE = "change_feed"

# Load order of an import: every parent before its children, observations last.
IMPORT_ORDER = (
    "genus",
    "organ",
    "unit",
    "tag_type",
    "species",
    "species_organ",
    "measurement",
    "publication",
    "website",
    "vocabulary",
    "observation",
)

SHEET_TABLES = {target: DIMENSIONS[target].table for target in DIMENSIONS}
SHEET_TABLES["observation"] = OBSERVATION_TABLE

PUBLICATION_INT_COLUMNS = ("year", "volume", "issue", "page_start", "page_end")
