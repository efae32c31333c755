"""Independent SQL statements of what the jobs compute, for DuckDB.

Each constant is one complete query over the raw sheet tables, registered as
views under their table names.  They restate the loading and ingest rules
from scratch in plain SQL (no ids, only names), so the Spark jobs can be
checked against them on any scale of data.  Only jobs whose result is fully
determined by the rules have a statement here.
"""

from __future__ import annotations

from canopy import schema as S

_TYPES = ", ".join(f"('{t}')" for t in S.SEEDED_VOCABULARY_TYPES)

# A text that reads as a number: same rule as the Spark side.
_NUM = r"""regexp_matches({x}, '^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$')
  AND TRY_CAST(trim({x}) AS DOUBLE) IS NOT NULL
  AND NOT (isinf(TRY_CAST(trim({x}) AS DOUBLE)) AND NOT regexp_matches({x}, '^\s*[+-]?(?i:inf|infinity)\s*$'))
  AND NOT (TRY_CAST(trim({x}) AS DOUBLE) = 0 AND regexp_matches({x}, '^\s*[+-]?[0-9]*\.?[0-9]*[1-9]'))"""


def _num(x: str) -> str:
    return "(" + _NUM.format(x=x) + ")"


def _date(x: str) -> str:
    return (
        f"COALESCE(TRY_CAST(try_strptime(trim({x}), '%Y-%m-%d') AS DATE), "
        f"TRY_CAST(try_strptime(trim({x}), '%m/%d/%Y') AS DATE))"
    )


LOADED_KEYS_CTE = f"""
seeded(name) AS (VALUES {_TYPES}),
genus AS (SELECT DISTINCT name FROM genus_rows WHERE name IS NOT NULL),
organ AS (SELECT DISTINCT name FROM organ_rows WHERE name IS NOT NULL),
unit AS (SELECT DISTINCT name FROM unit_rows WHERE name IS NOT NULL),
tag_type AS (SELECT DISTINCT name FROM tag_type_rows WHERE name IS NOT NULL),
species AS (
  SELECT DISTINCT s.genus_name, s.species_name FROM species_rows s
  WHERE s.genus_name IS NOT NULL AND s.species_name IS NOT NULL
    AND s.genus_name IN (SELECT name FROM genus)),
species_organ AS (
  SELECT DISTINCT so.genus_name, so.species_name, so.organ_name FROM species_organ_rows so
  JOIN species s ON s.genus_name = so.genus_name AND s.species_name = so.species_name
  WHERE so.organ_name IN (SELECT name FROM organ)),
measurement AS (
  SELECT DISTINCT name, unit FROM measurement_rows
  WHERE name IS NOT NULL AND unit IN (SELECT name FROM unit)),
publication AS (
  SELECT doi, min(title) AS title FROM publication_rows
  WHERE doi IS NOT NULL AND title IS NOT NULL GROUP BY doi),
website AS (SELECT DISTINCT url FROM website_rows WHERE name IS NOT NULL AND url IS NOT NULL),
vocabulary AS (
  SELECT DISTINCT type, value FROM vocabulary_rows
  WHERE value IS NOT NULL AND type IN (SELECT name FROM seeded)),
kinds AS (
  SELECT name, arg_min(kind, pri) AS kind FROM (
    SELECT name, 'vocabulary' AS kind, 0 AS pri FROM seeded
    UNION ALL SELECT name, 'measurement', 1 FROM measurement
    UNION ALL SELECT name, 'tag', 2 FROM tag_type) GROUP BY name)
"""

# One row per observation row with its verdict (error NULL when accepted).
VERDICTS_CTE = (
    LOADED_KEYS_CTE
    + f""",
obs AS MATERIALIZED (
  SELECT o.*, row_number() OVER () AS rid,
    CASE WHEN o."values" = '' THEN []::VARCHAR[] ELSE string_split(o."values", ',') END AS tokens
  FROM observation_rows o),
res AS MATERIALIZED (
  SELECT o.*,
    o."values" IS DISTINCT FROM '' AS says_something,
    {_date('o.accessed')} AS accessed_date,
    CASE WHEN o.genus_name IS NULL OR o.genus_name NOT IN (SELECT name FROM genus) THEN 'unknown_genus'
         WHEN NOT EXISTS (SELECT 1 FROM species s WHERE s.genus_name = o.genus_name AND s.species_name = o.species_name) THEN 'unknown_species'
         WHEN o.organ_name IS NOT NULL AND o.organ_name NOT IN (SELECT name FROM organ) THEN 'unknown_organ'
         WHEN o.organ_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM species_organ p WHERE p.genus_name = o.genus_name
              AND p.species_name = o.species_name AND p.organ_name = o.organ_name) THEN 'unknown_species_organ'
         WHEN NOT (o.data_source IN (SELECT doi FROM publication) OR o.data_source IN (SELECT url FROM website)
              OR regexp_extract(o.data_source, '^https?://[^/?#]+') IN (SELECT url FROM website)) THEN 'unknown_data_source'
         WHEN o.data_source IS NULL THEN 'unknown_data_source'
         WHEN k.kind IS NULL THEN 'unknown_type'
         WHEN o."values" IS NOT NULL AND k.kind = 'measurement' AND (o.unit IS NULL OR o.unit NOT IN (SELECT name FROM unit)) THEN 'unknown_unit'
         WHEN o."values" IS NOT NULL AND k.kind = 'measurement' AND NOT EXISTS (SELECT 1 FROM measurement m WHERE m.name = o.type AND m.unit = o.unit) THEN 'unknown_measurement'
    END AS lookup_error,
    k.kind
  FROM obs o LEFT JOIN kinds k ON k.name = o.type),
tok AS (
  SELECT rid, kind, type, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos
  FROM res WHERE says_something),
bad_tok AS (
  SELECT t.rid, arg_min(CASE WHEN t.kind = 'vocabulary' THEN 'unknown_term' ELSE 'invalid_number' END, t.pos) AS token_error
  FROM tok t
  WHERE (t.kind = 'vocabulary' AND NOT EXISTS (SELECT 1 FROM vocabulary v WHERE v.type = t.type AND v.value = t.token))
     OR (t.kind = 'measurement' AND NOT {_num('t.token')})
  GROUP BY t.rid),
judged AS (
  SELECT r.*,
    CASE WHEN r.precision IS NOT NULL AND NOT {_num('r.precision')} THEN 'invalid_number'
         WHEN r.uncertainty IS NOT NULL AND NOT {_num('r.uncertainty')} THEN 'invalid_number'
         WHEN r.accessed IS NOT NULL AND r.accessed_date IS NULL THEN 'invalid_date'
         WHEN r.says_something AND r.lookup_error IS NOT NULL THEN r.lookup_error
         WHEN r.says_something AND b.token_error IS NOT NULL THEN b.token_error
         WHEN r.says_something AND (r."values" IS NULL OR r.accessed IS NULL) THEN 'missing_required'
    END AS pre_error
  FROM res r LEFT JOIN bad_tok b ON b.rid = r.rid),
verdicts AS (
  SELECT j.*,
    CASE WHEN j.pre_error IS NOT NULL THEN j.pre_error
         WHEN j.property_input_id IS NOT NULL AND row_number() OVER (
              PARTITION BY j.property_input_id, j.pre_error IS NULL ORDER BY j.rid) > 1 THEN 'duplicate_key'
    END AS error
  FROM judged j)
"""
)

INGEST_SUMMARY_SQL = (
    "WITH "
    + VERDICTS_CTE
    + """
SELECT source_name,
  count(*)::BIGINT AS "rows",
  count(*) FILTER (WHERE error IS NULL)::BIGINT AS accepted,
  count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS rejected,
  COALESCE(sum(len(tokens)) FILTER (WHERE error IS NULL AND kind = 'vocabulary'), 0)::BIGINT AS vocabulary_facts,
  COALESCE(sum(len(tokens)) FILTER (WHERE error IS NULL AND kind = 'measurement'), 0)::BIGINT AS numeric_facts,
  COALESCE(sum(len(tokens)) FILTER (WHERE error IS NULL AND kind = 'tag'), 0)::BIGINT AS tag_facts
FROM verdicts GROUP BY source_name
"""
)

OBSERVATION_REJECTS_SQL = (
    "WITH "
    + VERDICTS_CTE
    + """
SELECT property_input_id, source_name, genus_name, species_name, organ_name, type, "values", error
FROM verdicts WHERE error IS NOT NULL
"""
)

# Categorical facts by name: one row per token of accepted vocabulary rows.
VOCABULARY_FACTS_SQL = (
    "WITH "
    + VERDICTS_CTE
    + """,
acc AS (SELECT * FROM verdicts WHERE error IS NULL AND kind = 'vocabulary' AND says_something)
SELECT a.genus_name, a.species_name, a.organ_name, a.type AS property, unnest(a.tokens) AS value,
  CASE WHEN a.data_source IN (SELECT doi FROM publication) THEN a.data_source END AS publication_doi,
  CASE WHEN a.data_source IN (SELECT doi FROM publication) THEN NULL
       WHEN a.data_source IN (SELECT url FROM website) THEN a.data_source
       ELSE regexp_extract(a.data_source, '^https?://[^/?#]+') END AS website_url,
  a.accessed_date AS accessed
FROM acc a
"""
)

# The cited publication DOI, or else the registered website URL, of an accepted row ``a``.
_CITATION = """
  CASE WHEN a.data_source IN (SELECT doi FROM publication) THEN a.data_source END AS publication_doi,
  CASE WHEN a.data_source IN (SELECT doi FROM publication) THEN NULL
       WHEN a.data_source IN (SELECT url FROM website) THEN a.data_source
       ELSE regexp_extract(a.data_source, '^https?://[^/?#]+') END AS website_url"""

# Numeric facts by name: one row per token of accepted measurement rows.
MEASUREMENT_FACTS_SQL = (
    "WITH "
    + VERDICTS_CTE
    + f""",
acc AS (SELECT * FROM verdicts WHERE error IS NULL AND kind = 'measurement' AND says_something),
a AS (SELECT acc.*, unnest(acc.tokens) AS token FROM acc)
SELECT a.genus_name, a.species_name, a.organ_name, a.type AS measurement, a.unit,
  TRY_CAST(trim(a.token) AS DOUBLE) AS value,
  TRY_CAST(trim(a.precision) AS DOUBLE) AS precision,
  TRY_CAST(trim(a.uncertainty) AS DOUBLE) AS uncertainty,
  {_CITATION},
  a.accessed_date AS accessed
FROM a
"""
)

# Free-text facts by name: one row per token of accepted tag rows, tokens as written.
TAG_FACTS_SQL = (
    "WITH "
    + VERDICTS_CTE
    + f""",
acc AS (SELECT * FROM verdicts WHERE error IS NULL AND kind = 'tag' AND says_something),
a AS (SELECT acc.*, unnest(acc.tokens) AS token FROM acc)
SELECT a.genus_name, a.species_name, a.organ_name, a.type AS tag, a.token AS value,
  CASE WHEN a.usda_zone IN (SELECT value FROM vocabulary WHERE type = 'usda_zone') THEN a.usda_zone END AS usda_zone,
  {_CITATION},
  a.accessed_date AS accessed
FROM a
"""
)

# Count, min, max and mean per numeric trait and unit; NaN counted but not aggregated.
NUMERIC_TRAIT_SUMMARY_SQL = f"""
WITH f AS ({MEASUREMENT_FACTS_SQL})
SELECT measurement, unit, count(*)::BIGINT AS facts,
  min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
  max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
  avg(value) FILTER (WHERE NOT isnan(value)) AS mean_value
FROM f GROUP BY measurement, unit
"""

# Oldest and newest accessed date of the accepted rows of each sheet.
SHEET_FRESHNESS_SQL = (
    "WITH "
    + VERDICTS_CTE
    + """
SELECT source_name, min(accessed_date) AS first_accessed, max(accessed_date) AS last_accessed,
  count(*)::BIGINT AS accepted
FROM verdicts WHERE error IS NULL GROUP BY source_name
"""
)

# Facts of all kinds per species, the first 20 by count, ties by names.
TOP_SPECIES_BY_FACTS_SQL = (
    "WITH "
    + VERDICTS_CTE
    + """,
n AS (
  SELECT genus_name, species_name, sum(len(tokens))::BIGINT AS facts
  FROM verdicts WHERE error IS NULL AND says_something GROUP BY genus_name, species_name)
SELECT (row_number() OVER (ORDER BY facts DESC, genus_name, species_name))::INTEGER AS rank,
  genus_name, species_name, facts
FROM n ORDER BY facts DESC, genus_name, species_name LIMIT 20
"""
)

# Per kind and trait: distinct species, facts and distinct cited sources.
TRAIT_COVERAGE_SQL = (
    "WITH "
    + VERDICTS_CTE
    + f""",
acc AS (SELECT * FROM verdicts WHERE error IS NULL AND says_something),
a AS (SELECT acc.*, unnest(acc.tokens) AS token FROM acc),
c AS (SELECT a.kind, a.type AS trait, a.genus_name, a.species_name, {_CITATION} FROM a)
SELECT kind, trait, count(DISTINCT (genus_name, species_name))::BIGINT AS species,
  count(*)::BIGINT AS facts,
  count(DISTINCT COALESCE(publication_doi, website_url))::BIGINT AS sources
FROM c GROUP BY kind, trait
"""
)

# Facts of all three kinds with their kind, trait and cited source.
_ALL_FACTS_CTE = f""",
acc_all AS (SELECT * FROM verdicts WHERE error IS NULL AND says_something),
a AS (SELECT acc_all.*, unnest(acc_all.tokens) AS token FROM acc_all),
facts AS (SELECT a.kind, a.type AS trait, a.genus_name, a.species_name, a.organ_name, a.token, {_CITATION} FROM a)"""

# Species, organ and categorical trait groups with two or more values from two or more sources.
CONFLICTING_VALUES_SQL = (
    "WITH "
    + VERDICTS_CTE
    + _ALL_FACTS_CTE
    + """,
v AS (SELECT *, COALESCE(publication_doi, website_url) AS source FROM facts WHERE kind = 'vocabulary')
SELECT genus_name, species_name, organ_name, trait AS property,
  list_sort(list(DISTINCT token)) AS "values", count(DISTINCT source)::BIGINT AS sources
FROM v GROUP BY genus_name, species_name, organ_name, trait
HAVING count(DISTINCT token) >= 2 AND count(DISTINCT source) >= 2
"""
)

# Facts and species per cited publication DOI or registered website URL.
CITATION_COUNTS_SQL = (
    "WITH "
    + VERDICTS_CTE
    + _ALL_FACTS_CTE
    + """
SELECT CASE WHEN publication_doi IS NOT NULL THEN 'publication' ELSE 'website' END AS source_kind,
  COALESCE(publication_doi, website_url) AS source,
  count(*)::BIGINT AS facts, count(DISTINCT (genus_name, species_name))::BIGINT AS species
FROM facts GROUP BY 1, 2
"""
)

# Every loaded species with every loaded hardiness zone term.
SPECIES_ZONE_GRID_SQL = (
    "WITH "
    + LOADED_KEYS_CTE
    + """
SELECT s.genus_name, s.species_name, v.value AS usda_zone
FROM species s CROSS JOIN (SELECT value FROM vocabulary WHERE type = 'usda_zone') v
"""
)

# Coldest and warmest zone per species: zone facts and zone cells of accepted rows.
ZONE_RANGE_BY_SPECIES_SQL = (
    "WITH "
    + VERDICTS_CTE
    + """,
acc AS (SELECT * FROM verdicts WHERE error IS NULL),
z AS (
  SELECT genus_name, species_name, unnest(tokens) AS zone FROM acc WHERE type = 'usda_zone' AND says_something
  UNION ALL
  SELECT genus_name, species_name, usda_zone FROM acc
  WHERE usda_zone IN (SELECT value FROM vocabulary WHERE type = 'usda_zone')),
k AS (
  SELECT DISTINCT z.genus_name, z.species_name, z.zone,
    TRY_CAST(regexp_extract(z.zone, '^([0-9]+)', 1) AS INTEGER) AS n,
    regexp_extract(z.zone, '^[0-9]+(.*)$', 1) AS l
  FROM z JOIN species s ON s.genus_name = z.genus_name AND s.species_name = z.species_name)
SELECT genus_name, species_name,
  first(zone ORDER BY n, l, zone) AS min_zone,
  first(zone ORDER BY n DESC, l DESC, zone DESC) AS max_zone,
  count(*)::BIGINT AS zones
FROM k GROUP BY genus_name, species_name
"""
)

# Each distinct (vocabulary type, untrimmed token) of the sheet, and whether it is a loaded term.
RESOLVE_VOCABULARY_TERM_SQL = (
    "WITH "
    + LOADED_KEYS_CTE
    + """,
t AS (
  SELECT o.type, unnest(CASE WHEN o."values" = '' THEN []::VARCHAR[] ELSE string_split(o."values", ',') END) AS token
  FROM observation_rows o WHERE o.type IN (SELECT name FROM seeded)),
d AS (SELECT DISTINCT type, token FROM t)
SELECT d.type, d.token,
  EXISTS (SELECT 1 FROM vocabulary v WHERE v.type = d.type AND v.value = d.token) AS known
FROM d
"""
)

TRAIT_PROFILE_SQL = (
    "WITH "
    + VERDICTS_CTE
    + """,
acc AS (SELECT * FROM verdicts WHERE error IS NULL AND kind = 'vocabulary' AND says_something),
f AS (SELECT genus_name, species_name, organ_name, type AS property, unnest(tokens) AS value FROM acc)
SELECT genus_name, species_name, organ_name, property, list_sort(list(DISTINCT value)) AS value
FROM f GROUP BY genus_name, species_name, organ_name, property
"""
)

CLASSIFY_PROPERTY_SQL = (
    "WITH "
    + LOADED_KEYS_CTE
    + """
SELECT DISTINCT o.type, k.kind FROM observation_rows o LEFT JOIN kinds k ON k.name = o.type
WHERE o.type IS NOT NULL
"""
)

RESOLVE_DATA_SOURCE_SQL = (
    "WITH "
    + LOADED_KEYS_CTE
    + """,
src AS (SELECT DISTINCT data_source FROM observation_rows WHERE data_source IS NOT NULL),
m AS (
  SELECT s.data_source,
    (SELECT p.doi FROM publication p WHERE p.doi = s.data_source) AS doi,
    (SELECT w.url FROM website w WHERE w.url = s.data_source) AS exact_url,
    (SELECT w.url FROM website w WHERE w.url = regexp_extract(s.data_source, '^https?://[^/?#]+')) AS origin_url
  FROM src s)
SELECT data_source,
  doi AS publication_doi,
  CASE WHEN doi IS NULL THEN COALESCE(exact_url, origin_url) END AS website_url,
  CASE WHEN doi IS NOT NULL THEN 'doi' WHEN exact_url IS NOT NULL THEN 'url'
       WHEN origin_url IS NOT NULL THEN 'origin' END AS "match"
FROM m
"""
)

CHECK_REQUIRED_SQL = """
SELECT * FROM (
  SELECT 'genus' AS "table", 'name' AS "column", count(*) FILTER (WHERE name IS NULL)::BIGINT AS missing FROM genus_rows
  UNION ALL SELECT 'species', 'genus_name', count(*) FILTER (WHERE genus_name IS NULL) FROM species_rows
  UNION ALL SELECT 'species', 'species_name', count(*) FILTER (WHERE species_name IS NULL) FROM species_rows
  UNION ALL SELECT 'organ', 'name', count(*) FILTER (WHERE name IS NULL) FROM organ_rows
  UNION ALL SELECT 'unit', 'name', count(*) FILTER (WHERE name IS NULL) FROM unit_rows
  UNION ALL SELECT 'tag_type', 'name', count(*) FILTER (WHERE name IS NULL) FROM tag_type_rows
  UNION ALL SELECT 'species_organ', 'genus_name', count(*) FILTER (WHERE genus_name IS NULL) FROM species_organ_rows
  UNION ALL SELECT 'species_organ', 'species_name', count(*) FILTER (WHERE species_name IS NULL) FROM species_organ_rows
  UNION ALL SELECT 'species_organ', 'organ_name', count(*) FILTER (WHERE organ_name IS NULL) FROM species_organ_rows
  UNION ALL SELECT 'measurement', 'name', count(*) FILTER (WHERE name IS NULL) FROM measurement_rows
  UNION ALL SELECT 'measurement', 'unit', count(*) FILTER (WHERE unit IS NULL) FROM measurement_rows
  UNION ALL SELECT 'publication', 'doi', count(*) FILTER (WHERE doi IS NULL) FROM publication_rows
  UNION ALL SELECT 'publication', 'title', count(*) FILTER (WHERE title IS NULL) FROM publication_rows
  UNION ALL SELECT 'website', 'name', count(*) FILTER (WHERE name IS NULL) FROM website_rows
  UNION ALL SELECT 'website', 'url', count(*) FILTER (WHERE url IS NULL) FROM website_rows
  UNION ALL SELECT 'vocabulary', 'type', count(*) FILTER (WHERE type IS NULL) FROM vocabulary_rows
  UNION ALL SELECT 'vocabulary', 'value', count(*) FILTER (WHERE value IS NULL) FROM vocabulary_rows
  UNION ALL SELECT 'observation', 'source_name', count(*) FILTER (WHERE source_name IS NULL) FROM observation_rows
  UNION ALL SELECT 'observation', 'genus_name', count(*) FILTER (WHERE genus_name IS NULL) FROM observation_rows
  UNION ALL SELECT 'observation', 'species_name', count(*) FILTER (WHERE species_name IS NULL) FROM observation_rows
  UNION ALL SELECT 'observation', 'values', count(*) FILTER (WHERE "values" IS NULL) FROM observation_rows
  UNION ALL SELECT 'observation', 'type', count(*) FILTER (WHERE type IS NULL) FROM observation_rows
  UNION ALL SELECT 'observation', 'data_source', count(*) FILTER (WHERE data_source IS NULL) FROM observation_rows
  UNION ALL SELECT 'observation', 'accessed', count(*) FILTER (WHERE accessed IS NULL) FROM observation_rows
)
"""

DUPLICATE_OBSERVATIONS_SQL = """
SELECT source_name, genus_name, species_name, type, "values", property_input_id, count(*)::BIGINT AS copies
FROM observation_rows
GROUP BY property_input_id, source_name, genus_name, species_name, organ_name, "values", type, unit,
  precision, uncertainty, data_source, accessed, comments, usda_zone
HAVING count(*) >= 2
"""

WEBSITE_URL_VARIANTS_SQL = """
WITH website AS (SELECT DISTINCT url FROM website_rows WHERE name IS NOT NULL AND url IS NOT NULL),
f AS (SELECT url, regexp_replace(regexp_replace(regexp_replace(lower(url), '^https?://', ''), '^www\\.', ''), '/$', '') AS form FROM website)
SELECT form, list_sort(list(DISTINCT url)) AS urls FROM f GROUP BY form HAVING count(DISTINCT url) >= 2
"""

# Latest change per edited row: one change per change_seq, the greatest
# (changed_at, change_seq) per (sheet, target_id).
CHANGE_FEED_LATEST_SQL = """
WITH d AS (SELECT DISTINCT change_seq, changed_at, sheet, op, target_id FROM change_feed),
r AS (
  SELECT *, row_number() OVER (PARTITION BY sheet, target_id ORDER BY changed_at DESC, change_seq DESC) AS rn
  FROM d WHERE target_id IS NOT NULL)
SELECT sheet, target_id, op, change_seq, changed_at AT TIME ZONE 'UTC' AS changed_at FROM r WHERE rn = 1
"""

# Distinct changes per UTC hour of event time, sheet and op.
CHANGE_FEED_HOURLY_SQL = """
WITH d AS (SELECT DISTINCT change_seq, changed_at, sheet, op FROM change_feed)
SELECT date_trunc('hour', changed_at AT TIME ZONE 'UTC') AS window_start, sheet, op, count(*)::BIGINT AS changes
FROM d GROUP BY ALL
"""

# The streaming ingest ends equal to one batch ingest.
INCREMENTAL_INGEST_SQL = INGEST_SUMMARY_SQL


# Keys and supplied id columns checked for repeats within each sheet: (table, sheet table, columns).
_UNIQUE = [
    ("genus", "genus_rows", ["name"]),
    ("organ", "organ_rows", ["name"]),
    ("unit", "unit_rows", ["name"]),
    ("species", "species_rows", ["genus_name", "species_name"]),
    ("publication", "publication_rows", ["doi"]),
    ("website", "website_rows", ["url"]),
    ("vocabulary", "vocabulary_rows", ["type", "value"]),
    ("observation", "observation_rows", ["property_input_id"]),
    ("genus", "genus_rows", ["genus_id"]),
    ("organ", "organ_rows", ["organ_id"]),
    ("unit", "unit_rows", ["unit_id"]),
    ("tag_type", "tag_type_rows", ["tag_type_id"]),
    ("species", "species_rows", ["species_id"]),
    ("species_organ", "species_organ_rows", ["species_organ_id"]),
    ("measurement", "measurement_rows", ["measurement_id"]),
    ("publication", "publication_rows", ["publication_id"]),
    ("website", "website_rows", ["website_id"]),
    ("vocabulary", "vocabulary_rows", ["controlled_vocabulary_id"]),
]


def _unique_part(table: str, sheet: str, cols: list[str]) -> str:
    present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    value = " || chr(9) || ".join(cols)
    return (
        f"SELECT '{table}' AS \"table\", '{','.join(cols)}' AS key_columns, {value} AS key_value, "
        f"count(*)::BIGINT AS copies FROM {sheet} WHERE {present} GROUP BY {', '.join(cols)} HAVING count(*) >= 2"
    )


# Key values and supplied ids that occur in two or more rows of a sheet.
CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(_unique_part(*u) for u in _UNIQUE)

# Sheet names that match no loaded parent, per table and reference.
CHECK_REFERENCES_SQL = (
    "WITH "
    + LOADED_KEYS_CTE
    + """
SELECT 'species' AS "table", 'genus' AS reference, genus_name AS value, count(*)::BIGINT AS "rows"
FROM species_rows WHERE genus_name IS NOT NULL AND genus_name NOT IN (SELECT name FROM genus) GROUP BY genus_name
UNION ALL
SELECT 'species_organ', 'species', so.genus_name || ' ' || so.species_name, count(*)::BIGINT
FROM species_organ_rows so WHERE so.genus_name IS NOT NULL AND so.species_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM species s WHERE s.genus_name = so.genus_name AND s.species_name = so.species_name)
GROUP BY so.genus_name, so.species_name
UNION ALL
SELECT 'species_organ', 'organ', organ_name, count(*)::BIGINT
FROM species_organ_rows WHERE organ_name IS NOT NULL AND organ_name NOT IN (SELECT name FROM organ) GROUP BY organ_name
UNION ALL
SELECT 'measurement', 'unit', unit, count(*)::BIGINT
FROM measurement_rows WHERE unit IS NOT NULL AND unit NOT IN (SELECT name FROM unit) GROUP BY unit
"""
)


# Refused rows per target and error across a whole import: every load rule, then the ingest.
REJECT_SUMMARY_SQL = (
    "WITH "
    + VERDICTS_CTE
    + """,
dim_errors AS (
  SELECT 'genus' AS target, CASE WHEN name IS NULL THEN 'missing_required' END AS error, name AS k1, NULL AS k2 FROM genus_rows
  UNION ALL SELECT 'organ', CASE WHEN name IS NULL THEN 'missing_required' END, name, NULL FROM organ_rows
  UNION ALL SELECT 'unit', CASE WHEN name IS NULL THEN 'missing_required' END, name, NULL FROM unit_rows
  UNION ALL SELECT 'tag_type', CASE WHEN name IS NULL THEN 'missing_required' END, NULL, NULL FROM tag_type_rows
  UNION ALL SELECT 'species',
    CASE WHEN genus_name IS NULL OR species_name IS NULL THEN 'missing_required'
         WHEN genus_name NOT IN (SELECT name FROM genus) THEN 'unknown_genus' END, genus_name, species_name
    FROM species_rows
  UNION ALL SELECT 'species_organ',
    CASE WHEN so.genus_name IS NULL OR so.species_name IS NULL OR so.organ_name IS NULL THEN 'missing_required'
         WHEN so.genus_name NOT IN (SELECT name FROM genus) THEN 'unknown_genus'
         WHEN NOT EXISTS (SELECT 1 FROM species s WHERE s.genus_name = so.genus_name AND s.species_name = so.species_name) THEN 'unknown_species'
         WHEN so.organ_name NOT IN (SELECT name FROM organ) THEN 'unknown_organ' END, NULL, NULL
    FROM species_organ_rows so
  UNION ALL SELECT 'measurement',
    CASE WHEN name IS NULL OR unit IS NULL THEN 'missing_required'
         WHEN unit NOT IN (SELECT name FROM unit) THEN 'unknown_unit' END, NULL, NULL
    FROM measurement_rows
  UNION ALL SELECT 'publication', CASE WHEN doi IS NULL OR title IS NULL THEN 'missing_required' END, doi, NULL FROM publication_rows
  UNION ALL SELECT 'website', CASE WHEN name IS NULL OR url IS NULL THEN 'missing_required' END, url, NULL FROM website_rows
  UNION ALL SELECT 'vocabulary',
    CASE WHEN type IS NULL OR value IS NULL THEN 'missing_required'
         WHEN type NOT IN (SELECT name FROM seeded) THEN 'unknown_vocabulary_type' END, type, value
    FROM vocabulary_rows),
keyed AS (SELECT * FROM dim_errors WHERE target NOT IN ('tag_type', 'species_organ', 'measurement')),
repeats AS (
  SELECT target, 'duplicate_key' AS error, count(*) - 1 AS n FROM keyed
  WHERE error IS NULL GROUP BY target, k1, k2 HAVING count(*) > 1),
all_errors AS (
  SELECT target, error, count(*) AS n FROM dim_errors WHERE error IS NOT NULL GROUP BY target, error
  UNION ALL SELECT target, error, sum(n) FROM repeats GROUP BY target, error
  UNION ALL SELECT 'observation', error, count(*) FROM verdicts WHERE error IS NOT NULL GROUP BY error)
SELECT target, error, sum(n)::BIGINT AS "rows" FROM all_errors GROUP BY target, error
"""
)


# Every sheet of a first import: one ledger row per (sheet, target), revision 1, with its row count.
SOURCE_LEDGER_SQL = "\nUNION ALL\n".join(
    f"SELECT source_name, '{target}' AS target, 1 AS revision, count(*)::BIGINT AS \"rows\" "
    f"FROM {table} GROUP BY source_name"
    for target, table in (
        ("genus", "genus_rows"),
        ("species", "species_rows"),
        ("organ", "organ_rows"),
        ("species_organ", "species_organ_rows"),
        ("unit", "unit_rows"),
        ("measurement", "measurement_rows"),
        ("tag_type", "tag_type_rows"),
        ("publication", "publication_rows"),
        ("website", "website_rows"),
        ("vocabulary", "vocabulary_rows"),
        ("observation", "observation_rows"),
    )
)


# The first ten loaded species by genus name, then species name.
SPECIES_PREVIEW_SQL = (
    "WITH "
    + LOADED_KEYS_CTE
    + """
SELECT s.genus_name, s.species_name, min(r.source_name) AS source_name
FROM species s JOIN species_rows r ON r.genus_name = s.genus_name AND r.species_name = s.species_name
GROUP BY s.genus_name, s.species_name
ORDER BY s.genus_name, s.species_name LIMIT 10
"""
)


# Categorical and numeric facts in one long relation, with zone and cited source.
PROPERTY_VIEW_SQL = (
    "WITH "
    + VERDICTS_CTE
    + f""",
acc AS (SELECT * FROM verdicts WHERE error IS NULL AND says_something AND kind IN ('vocabulary', 'measurement')),
a AS (SELECT acc.*, unnest(acc.tokens) AS token FROM acc),
c AS (SELECT a.*, {_CITATION} FROM a)
SELECT genus_name, species_name,
  CASE WHEN usda_zone IN (SELECT value FROM vocabulary WHERE type = 'usda_zone') THEN usda_zone END AS usda_zone,
  CASE WHEN kind = 'vocabulary' THEN type END AS vocabulary_type,
  CASE WHEN kind = 'vocabulary' THEN token END AS vocabulary_value,
  CASE WHEN kind = 'measurement' THEN type END AS measurement_name,
  CASE WHEN kind = 'measurement' THEN TRY_CAST(trim(token) AS DOUBLE) END AS measurement_value,
  CASE WHEN kind = 'measurement' THEN unit END AS measurement_unit,
  COALESCE(publication_doi, website_url) AS data_source
FROM c
"""
)
