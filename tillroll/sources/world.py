"""A world: the retail tables of one currency and locale, read lazily.

A ``World`` maps table names to DataFrames. Tables are opened on first use
with their declared schema, so a query that touches three tables lists and
plans three files, not twelve.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import SCHEMAS, TABLES

# Dimensions that do not grow with the facts; load_world checks these
# bounds, which is what allows their broadcast in joins.
BOUNDED_DIMENSIONS = {"warehouse": 10_000, "reason": 10_000}


class SchemaMismatch(ValueError):
    """A stored table whose columns or types differ from its declaration."""


# Derived tables of worlds read from storage, shared by the jobs of one Spark
# application: (application id and input location, state of its files, key) -> materialized table.
_SHARED_DERIVED: dict[tuple, object] = {}


def files_state(spark: SparkSession, pattern: str) -> str:
    """A digest of the names, sizes and modification times of all files under a path pattern.

    The files' contents are not read.
    """
    row = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(pattern)
           .agg(F.count("*").alias("files"),
                F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("digest"))
           .first())
    return f"{row.files}:{row.digest}"


class World:
    """Named tables plus the world's currency and locale."""

    def __init__(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
                 currency: str = "USD", locale: str = "en", source: tuple | None = None,
                 state: Callable[[], str] | None = None):
        self._sources = dict(tables)
        self._opened: dict[str, DataFrame] = {}
        self._derived: dict[tuple, object] = {}
        self.currency = currency
        self.locale = locale
        self.source = source
        self._state = state

    @classmethod
    def read(cls, spark: SparkSession, path: str, fmt: str = "parquet", suffix: str = ".parquet",
             names: Iterable[str] = TABLES, currency: str = "USD", locale: str = "en",
             declared: bool = True) -> "World":
        """Open ``{path}/{name}{suffix}`` for each table, with its declared
        schema; ``declared=False`` keeps the stored types (for tables this
        library published itself, such as a world with widened money)."""
        root = path.rstrip("/")

        def opener(name: str) -> Callable[[], DataFrame]:
            # Selecting the declared columns drops partition columns of published tables.
            def open_table() -> DataFrame:
                reader = spark.read.format(fmt)
                if declared:
                    reader = reader.schema(SCHEMAS[name])
                return reader.load(f"{root}/{name}{suffix}").select(*SCHEMAS[name].fieldNames())
            return open_table

        names = tuple(names)
        source = (spark.sparkContext.applicationId, root, fmt, suffix, declared, names)
        return cls({name: opener(name) for name in names}, currency=currency, locale=locale, source=source,
                   state=lambda: files_state(spark, f"{root}/{{{','.join(names)}}}{suffix}"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            source = self._sources[name]
            self._opened[name] = source() if callable(source) else source
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return name in self._sources

    @property
    def names(self) -> list[str]:
        return list(self._sources)

    def replace(self, **tables: DataFrame) -> "World":
        """A new world with some tables swapped; the rest are shared. Its
        input differs, so it keeps none of the derived tables."""
        merged: dict[str, DataFrame | Callable[[], DataFrame]] = dict(self._sources)
        merged.update(self._opened)
        merged.update(tables)
        return World(merged, currency=self.currency, locale=self.locale)

    def state(self) -> str | None:
        """A digest of the world's input files when it was first asked for; None for a world that wasn't read from files."""
        if callable(self._state):
            self._state = self._state()
        return self._state

    def memo(self, key: tuple, build: Callable[[], object]):
        """A derived table of this world, built once (for example orders
        materialized as of a date) and shared by every step that needs it.

        For a world read from storage the table is shared by every job of
        the Spark application reading the same location, as the operational
        tables of one input are derived once and then read by many
        decisions. A world opened after its input files changed derives its
        tables anew; ``forget`` drops the derived tables of an input.
        """
        store, full = self._derived, key
        if self.source is not None:
            store, full = _SHARED_DERIVED, (self.source, self.state(), key)
        if full not in store:
            store[full] = build()
        return store[full]

    def forget(self) -> None:
        """Drop the derived tables built from this world's input."""
        self._derived.clear()
        for k in [k for k in _SHARED_DERIVED if k[0] == self.source]:
            del _SHARED_DERIVED[k]

    def dimension(self, name: str) -> DataFrame:
        """A dimension table, with a broadcast hint when its size is bounded."""
        df = self[name]
        return F.broadcast(df) if name in BOUNDED_DIMENSIONS else df


def check_schema(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> None:
    """Fail when the stored file's columns or types differ from the declaration.

    Only the file footer is read (schema discovery), not the data.
    """
    stored = spark.read.format(fmt).load(path).schema
    declared = SCHEMAS[name]
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored {got} differs from declared {want}")
