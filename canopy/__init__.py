"""canopy: a Spark engine for curating and analysing species trait data.

Sheets of taxa, vocabularies, units, citations and observations are loaded
into keyed tables, multi-valued observations are normalised into categorical,
numeric and free-text facts that keep their provenance, every refused row is
reported with its reason, edits and deletions are carried through to derived
tables, and trait profiles and tolerance reports are served as DataFrames and
Spark SQL views.
"""

__version__ = "0.1.0"
