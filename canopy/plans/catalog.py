"""The catalogue of one import: sheets in, loaded tables and facts out.

``Catalog`` loads what a job needs and nothing more: asking for the species
table loads the genus sheet first, asking for facts loads every dimension and
runs the observation ingest.  Every loaded table, its rejects and the ingest's
outputs are written once to the catalogue's store in the shared checkpoint
folder and read back, so later stages plan against small Parquet scans rather
than the whole lineage of the import, and a lost executor costs only the
tasks of the stage that was running.

``Catalog.shared`` hands out one catalogue per session and sheet folder: the
import runs once, and every report of that session reads its stored tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy import schema as S
from canopy.operators.ledger import register_sheets, sheet_counts
from canopy.operators.load import LoadResult, load_dimension, result_from_verdicts
from canopy.operators.observations import Dimensions, IngestResult, ingest, rejected_rows
from canopy.session import work_dir
from canopy.sources.store import Store
from canopy.sources.tables import read_table, table_path, table_version

PARENTS = {
    "species": ("genus",),
    "species_organ": ("genus", "species", "organ"),
    "measurement": ("unit",),
}

_SHARED: dict[tuple[str, str, str], Catalog] = {}


def sheets_version(spark: SparkSession, folder: str) -> str:
    """Changes whenever a file of the sheet tables or of the change feed does."""
    names = (*S.SHEET_TABLES.values(), S.COMMON_NAME.table, S.SPECIES_LOCATION.table, S.CHANGE_FEED_TABLE)
    return table_version(spark, [table_path(folder, name) for name in names])


class Catalog:
    """Loads sheets from a folder of sheet tables into a store, on demand.

    ``sheets`` gives frames (with a row reference) to load in place of the
    folder's, by target.  With ``base``, an earlier catalogue, only those sheets
    are added to its tables: what it stores keeps its ids and values, and its
    keys and ids are taken.
    """

    def __init__(
        self,
        spark: SparkSession,
        sheets_folder: str,
        store: Store | None = None,
        job: str = "catalog",
        sheets: dict[str, DataFrame] | None = None,
        base: Catalog | None = None,
    ):
        self.spark = spark
        self.base = base
        self._sheets = sheets or {}
        self.folder = sheets_folder
        self.store = store or Store(spark, work_dir(spark, job))
        self._loaded: dict[str, LoadResult] = {}
        self._ingest: IngestResult | None = None
        self._ledger: DataFrame | None = None
        # Results that jobs derive from the stored tables, kept per catalogue.
        self.derived: dict[str, object] = {}

    @classmethod
    def shared(cls, spark: SparkSession, sheets_folder: str) -> Catalog:
        """The one catalogue of this session for ``sheets_folder`` as its files are now."""
        key = (spark.sparkContext.applicationId, sheets_folder.rstrip("/"), sheets_version(spark, sheets_folder))
        cat = _SHARED.get(key)
        if cat is None or cat.spark is not spark:
            cat = cls(spark, sheets_folder, job="catalog")
            _SHARED[key] = cat
        return cat

    def sheet(self, target: str) -> DataFrame:
        if target in self._sheets:
            return self._sheets[target]
        return read_table(self.spark, self.folder, S.SHEET_TABLES[target])

    def raw(self, name: str) -> DataFrame:
        """A sheet table as it is, without a row reference."""
        return read_table(self.spark, self.folder, name, row_ref=False)

    def load(self, target: str) -> LoadResult:
        """Load one dimension (and its parents first); written to the store.

        A target counts as written only once its completion record exists; a
        target found complete in the store (a resumed import) is read back
        instead of loaded again.
        """
        if target in self._loaded:
            return self._loaded[target]
        if self.base and target not in self._sheets:
            return self.base.load(target)
        stored = self.base.table(target) if self.base else None
        if not self.store.has_marker(f"done/{target}"):
            parents = {p: self.table(p) for p in PARENTS.get(target, ())}
            materialize = self.store.materializer(f"work/{target}")
            result = load_dimension(S.DIMENSIONS[target], self.sheet(target), parents, stored, materialize)
            self.store.write(f"loads/{target}", result.verdicts, partition_by="accepted")
            self.store.write_text(f"done/{target}", target)
        result = result_from_verdicts(self.store.read(f"loads/{target}"), stored)
        self._loaded[target] = result
        return result

    def table(self, target: str) -> DataFrame:
        return self.load(target).table

    def load_all(self, targets: tuple[str, ...] | None = None) -> None:
        """Load ``targets`` (default: every dimension) in waves of independent loads.

        A target waits only for its parents; the loads of one wave are
        submitted together from a thread pool, so Spark runs their small jobs
        side by side instead of one after another.
        """
        wanted = set(targets or S.DIMENSIONS)
        pending = set()
        for t in wanted:
            pending |= {t, *PARENTS.get(t, ())}
        pending -= set(self._loaded)
        while pending:
            wave = sorted(t for t in pending if not (set(PARENTS.get(t, ())) & pending))
            with ThreadPoolExecutor(max_workers=len(wave)) as pool:
                list(pool.map(self.load, wave))
            pending -= set(wave)

    def dimensions(self) -> Dimensions:
        self.load_all(tuple(Dimensions.__dataclass_fields__))
        return Dimensions(**{name: self.table(name) for name in Dimensions.__dataclass_fields__})

    def ingest(self) -> IngestResult:
        """Ingest the observation sheet against the loaded dimensions.

        The resolved rows and the per-row verdicts are written once; the
        stored raw rows and the rejects are the two halves of the verdicts,
        and the three fact tables are written from the tokens of accepted rows.
        These tables are mostly ids, which zstd stores in half the space.
        """
        if self._ingest is None:
            if self.store.has_marker("done/observation"):
                self._ingest = self._stored_ingest()
                return self._ingest
            result = ingest(
                self.spark,
                self.sheet("observation"),
                self.dimensions(),
                materialize=self.store.materializer("work/ingest", compression="zstd"),
                taken_ids=self.base.ingest().rows.select("property_input_id") if self.base else None,
            )
            # Files of each kind are ordered by species, so reads filtered on a
            # species skip row groups (what an index on species gives).
            facts = result.facts.sortWithinPartitions("kind", "species_id")
            self.store.write("tables/facts", facts, partition_by="kind", compression="zstd")
            self.store.write_text("done/observation", "observation")
            self._ingest = self._stored_ingest()
        return self._ingest

    def _stored_ingest(self) -> IngestResult:
        verdicts, facts = self.store.read("work/ingest/verdicts"), self.store.read("tables/facts")
        if self.base:
            stored = self.base.ingest()
            verdicts = stored.verdicts.filter(F.col("error").isNull()).unionByName(verdicts)
            facts = stored.facts.unionByName(facts)
        return IngestResult(verdicts, facts)

    def observation_verdicts(self) -> DataFrame:
        """Verdicts of this catalogue's own observation sheet, without those of its base."""
        self.ingest()
        return self.store.read("work/ingest/verdicts")

    def ledger(self) -> DataFrame:
        """The sheet ledger of this import, written once."""
        if self._ledger is None:
            sheets = {t: self.sheet(t).select("source_name") for t in S.SHEET_TABLES}
            earlier = self.base.ledger() if self.base else None
            self._ledger = self.store.write("tables/ledger", register_sheets(sheet_counts(sheets), earlier))
        return self._ledger

    def all_rejects(self) -> DataFrame:
        """Rejects of every dimension load and of the ingest, in one layout."""
        obs = rejected_rows(self.observation_verdicts()).select(
            F.lit("observation").alias("target"),
            "source_name",
            "row_ref",
            F.col("property_input_id").alias("supplied_id"),
            "error",
            F.to_json(F.struct(*S.OBSERVATION_COLUMNS)).alias("row"),
        )
        out = obs
        for t in S.IMPORT_ORDER:
            if t != "observation":
                out = out.unionByName(self.load(t).rejects)
        return out
