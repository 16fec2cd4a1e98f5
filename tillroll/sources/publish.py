"""Publishing tables: versioned writes, a marker written last, and steps
applied at most once.

Nothing is updated in place. A publication writes every table of a change
into a new version folder and then writes the marker; readers follow the
marker, so a change is seen whole or not at all, and a lost executor can
only leave an unmarked version behind.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.schemas import FACT_DATE, SCHEMAS, TABLES
from tillroll.sources.world import BOUNDED_DIMENSIONS, World, check_schema, files_state

MARKER = "_published"


def fingerprint(value: object) -> str:
    """A short stable digest of JSON-able parameters."""
    text = json.dumps(value, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def read_json_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """A small JSON table written by this module, or None when absent."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException:
        return None


MARKER_SCHEMA = "version string, table_name string, rows bigint, published_at string"


def published_version(spark: SparkSession, target: str) -> str | None:
    marker = read_json_table(spark, f"{target}/{MARKER}", MARKER_SCHEMA)
    if marker is None:
        return None
    row = marker.select("version").limit(1).collect()
    return row[0][0] if row else None


def publish_tables(tables: dict[str, DataFrame], target: str, version: str,
                   partition_by: dict[str, str] | None = None) -> DataFrame:
    """Write each table to ``{target}/{version}/{name}``, then the marker.

    Re-publishing a version whose marker exists changes nothing. Returns
    (table_name, rows) counted from the written files.
    """
    spark = next(iter(tables.values())).sparkSession
    if published_version(spark, target) != version:
        def write(name: str) -> tuple[str, int]:
            writer = tables[name].write.mode("overwrite")
            part = (partition_by or {}).get(name)
            if part:
                writer = writer.partitionBy(part)
            writer.parquet(f"{target}/{version}/{name}")
            return name, spark.read.parquet(f"{target}/{version}/{name}").count()

        # The tables are independent jobs; submitting them together lets the
        # cluster run small tables beside large ones instead of one at a time.
        with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
            written = dict(pool.map(write, list(tables)))
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        rows = [(version, name, written[name], now) for name in tables]
        (spark.createDataFrame(rows, MARKER_SCHEMA).coalesce(1)
         .write.mode("overwrite").json(f"{target}/{MARKER}"))
    marker = read_json_table(spark, f"{target}/{MARKER}", MARKER_SCHEMA)
    return marker.select("table_name", "rows")


def read_published(spark: SparkSession, target: str) -> World:
    """The world as last published under ``target``."""
    version = published_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"nothing published under {target}")
    return World.read(spark, f"{target}/{version}", suffix="", declared=False)


STEP_SCHEMA = "step string, params_fp string, params string, rows bigint, applied_at string"


class StepConflict(RuntimeError):
    """A step already applied with other parameters."""


def apply_once(spark: SparkSession, log_dir: str, step: str, params: dict, action) -> int:
    """Run ``action()`` (which publishes and returns a row count) at most once.

    The same step with the same parameters again is a no-op that returns the
    recorded count; the same step with other parameters is refused.
    """
    log = read_json_table(spark, f"{log_dir}/{step}", STEP_SCHEMA)
    if log is not None:
        done = log.collect()
        if done:
            if done[0].params_fp == fingerprint(params):
                return done[0].rows
            raise StepConflict(f"{step} already applied with {done[0].params}; refusing {params}")
    rows = int(action())
    record = [(step, fingerprint(params), json.dumps(params, sort_keys=True, default=str), rows,
               dt.datetime.now(dt.timezone.utc).isoformat())]
    spark.createDataFrame(record, STEP_SCHEMA).coalesce(1).write.mode("overwrite").json(
        f"{log_dir}/{step}")
    return rows


def trim_text(df: DataFrame) -> DataFrame:
    """Strip leading and trailing blanks from every text column."""
    return df.select(*[F.trim(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
                       else F.col(f.name) for f in df.schema.fields])


def check_bounds(world: World) -> None:
    """Fail when a dimension that is broadcast exceeds its row bound."""
    for name, bound in BOUNDED_DIMENSIONS.items():
        n = world[name].limit(bound + 1).count()
        if n > bound:
            raise ValueError(f"{name} has more than {bound} rows; it may not be broadcast")


def load_world(spark: SparkSession, source: str, target: str, suffix: str = ".parquet") -> DataFrame:
    """Load the raw tables under their declared schemas and publish them.

    Each file must match its declared columns and types. Text loses its
    blank padding (an emptied text stays ''), no row is dropped or added,
    facts are partitioned by month of their date, and the marker is written
    only after every table. Loading the same input again changes nothing; once
    a file is replaced, the input is published anew.
    Returns (table_name, rows) of the published tables.
    """
    paths = {name: f"{source.rstrip('/')}/{name}{suffix}" for name in TABLES}
    for name, path in paths.items():
        check_schema(spark, path, name)
    world = World.read(spark, source, suffix=suffix)
    check_bounds(world)
    inputs = files_state(spark, f"{source.rstrip('/')}/{{{','.join(TABLES)}}}{suffix}")
    version = "v" + fingerprint({"inputs": inputs,
                                 "schemas": {n: SCHEMAS[n].simpleString() for n in TABLES}})
    tables, parts = {}, {}
    for name in TABLES:
        clean = trim_text(world[name])
        if name in FACT_DATE:
            clean = clean.withColumn("month", F.trunc(FACT_DATE[name], "month"))
            parts[name] = "month"
        tables[name] = clean
    return publish_tables(tables, target, version, parts)
