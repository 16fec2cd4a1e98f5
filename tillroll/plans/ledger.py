"""Verdicts, actions and the ledger.

A decision job yields verdict rows ``(key, route, verdict_reason)``. This
module turns them into action rows, evidence rows and ledger entries, and
applies actions to state tables and obligations. Actions are rows: nothing
here sends a message or opens a task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.workdays import add_working_days
from tillroll.session import materialize
from tillroll.sources.publish import fingerprint, read_json_table

# ------------------------------------------------------------------ actions


@dataclass(frozen=True)
class ActionSpec:
    """One wiring line: ``route -> action {args}`` with an optional guard,
    an approving role and a due date in days or working days."""
    route: str
    action: str
    args: dict[str, Column] = field(default_factory=dict)
    when: Column | None = None
    approval: str | None = None
    due_days: int | None = None
    due_working_days: int | None = None


def verdict_actions(verdicts: DataFrame, wiring: Sequence[ActionSpec], key: str,
                    as_of: dt.date) -> DataFrame:
    """Fan each verdict out to the actions wired to its route.

    Output: key, route, action, args (text map), approval_role, due_date and
    a dry-run line describing what would happen.
    """
    specs = []
    for i, spec in enumerate(wiring):
        guard = F.col("route") == spec.route
        if spec.when is not None:
            guard = guard & F.coalesce(spec.when, F.lit(False))
        args = (F.create_map(*[x for k, v in spec.args.items() for x in (F.lit(k), v.cast("string"))])
                if spec.args else F.create_map().cast("map<string,string>"))
        specs.append(F.when(guard, F.struct(
            F.lit(spec.action).alias("action"), args.alias("args"),
            F.lit(spec.approval).cast("string").alias("approval_role"),
            F.lit(spec.due_days).cast("int").alias("_due_days"),
            F.lit(spec.due_working_days).cast("int").alias("_due_wd"),
            F.lit(i).alias("_order"))))
    fanned = (verdicts.withColumn("_a", F.explode(F.filter(F.array(*specs), lambda x: x.isNotNull())))
              .select(key, "route", "_a.*"))
    due = F.when(F.col("_due_days").isNotNull(), F.date_add(F.lit(as_of), F.col("_due_days")))
    out = fanned.withColumn("_as_of", F.lit(as_of)).withColumn("due_date", due)
    for n in sorted({s.due_working_days for s in wiring if s.due_working_days is not None}):
        out = add_working_days(out, "_as_of", n, f"_wd{n}")
        out = out.withColumn("due_date", F.when(F.col("_due_wd") == n, F.col(f"_wd{n}"))
                             .otherwise(F.col("due_date"))).drop(f"_wd{n}")
    dry = F.concat_ws(" ", F.lit("would"), F.col("action"), F.col(key).cast("string"),
                      F.when(F.size("args") > 0, F.to_json("args")),
                      F.when(F.col("approval_role").isNotNull(),
                             F.concat(F.lit("after approval by "), F.col("approval_role"))),
                      F.when(F.col("due_date").isNotNull(),
                             F.concat(F.lit("due "), F.col("due_date").cast("string"))))
    return out.select(key, "route", "action", "args", "approval_role", "due_date",
                      dry.alias("dry_run"), "_order").orderBy(key, "_order").drop("_order")


def verdict_detail(verdicts: DataFrame, contexts: dict[str, DataFrame], key: str) -> DataFrame:
    """Every evidence row per (key, route, context): the context rows of each
    verdict's key, with their number in ``of``."""
    frames = []
    for name, ctx in contexts.items():
        rows = ctx.select(key, F.to_json(F.struct(*ctx.columns)).alias("evidence"))
        frames.append(verdicts.select(key, "route").join(rows, key).withColumn("context", F.lit(name)))
    evidence = reduce(DataFrame.unionByName, frames)
    group = [key, "route", "context"]
    return evidence.join(evidence.groupBy(*group).agg(F.count("*").alias("of")), group)


# ------------------------------------------------------------------- ledger

LEDGER_COLUMNS = ["recipe", "run", "key", "route", "verdict_reason", "as_of", "parameters_fp",
                  "run_as", "written_at"]


def ledger_rows(verdicts: DataFrame, recipe: str, run: str | Column, key: Sequence[str], as_of: dt.date | Column,
                params: dict, run_as: str = "batch") -> DataFrame:
    """Verdicts as ledger rows; the key is a JSON text of the key columns."""
    day = as_of if isinstance(as_of, Column) else F.lit(dt.datetime.combine(as_of, dt.time()))
    return verdicts.select(
        F.lit(recipe).alias("recipe"), (run if isinstance(run, Column) else F.lit(run)).alias("run"),
        F.to_json(F.struct(*key)).alias("key"), "route", F.col("verdict_reason").cast("string"),
        day.cast("timestamp").alias("as_of"),
        F.lit(fingerprint(params)).alias("parameters_fp"), F.lit(run_as).alias("run_as"),
        F.current_timestamp().alias("written_at"))


def append_verdicts(verdicts: DataFrame, ledger_path: str, recipe: str, run: str,
                    key: Sequence[str], as_of: dt.date, params: dict) -> int:
    """Append one run to the ledger (a folder per run); writing the same run
    again replaces only that run's folder, so a retry never doubles it."""
    rows = ledger_rows(verdicts, recipe, run, key, as_of, params)
    path = f"{ledger_path}/recipe={recipe}/run={run}"
    rows.drop("recipe", "run").write.mode("overwrite").parquet(path)
    return verdicts.sparkSession.read.parquet(path).count()


def append_runs(verdicts: DataFrame, ledger_path: str, recipe: str, run: Column, key: Sequence[str], params: dict) -> None:
    """Append several runs at once. ``verdicts`` has ``as_of``, and ``run`` names each row's run.

    A run that is there already is replaced, other runs stay.
    """
    rows = ledger_rows(verdicts.withColumn("verdict_reason", F.lit(None)), recipe, run, key, F.col("as_of"), params)
    (rows.drop("recipe").hint("rebalance", "run").write.partitionBy("run").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(f"{ledger_path}/recipe={recipe}"))


def read_verdicts(spark, ledger_path: str, recipe: str, key: str) -> DataFrame:
    """The verdicts of all runs of a recipe, with the key's columns (``key`` declares them) and the day decided on."""
    rows = spark.read.parquet(f"{ledger_path}/recipe={recipe}")
    return rows.select(F.from_json("key", key).alias("_key"), F.to_date("as_of").alias("as_of"), "route", "run").select("_key.*", "as_of", "route", "run")


def read_ledger(spark, ledger_path: str) -> DataFrame:
    return spark.read.parquet(ledger_path)


def verdict_current(history: DataFrame) -> DataFrame:
    """Current verdicts: every route of each key's latest run (by as_of,
    then write time) per recipe."""
    latest = Window.partitionBy("recipe", "key").orderBy(F.col("as_of").desc(), F.col("written_at").desc())
    runs = (history.groupBy("recipe", "key", "run").agg(F.max("as_of").alias("as_of"),
                                                        F.max("written_at").alias("written_at"))
            .withColumn("_r", F.rank().over(latest)).where("_r = 1").select("recipe", "key", "run"))
    return history.join(runs, ["recipe", "key", "run"], "left_semi")


# ----------------------------------------------------------- state changes

ORDER_LIFECYCLE = [("placed", "held"), ("placed", "released"), ("held", "held"), ("held", "released")]
RETURN_LINE_LIFECYCLE = [
    ("received", "rejected"), ("received", "settling"), ("received", "awaiting_goods"),
    ("awaiting_goods", "goods_received"), ("awaiting_goods", "not_returned"),
    ("goods_received", "settling"), ("goods_received", "closed"), ("settling", "closed")]


def apply_transitions(table: DataFrame, actions: DataFrame, lifecycle: Sequence[tuple[str, str]],
                      key: str, state: str = "state") -> tuple[DataFrame, DataFrame]:
    """Apply (key, to_state, held_for, way) actions to a state table.

    Actions of one key are reduced first: several holds make one hold whose
    ``held_for`` is the single department or 'both'. Of several moves that the
    lifecycle allows for one key, the first in order of state name is applied and
    the others come back as rejects. A move the lifecycle allows is applied (held -> held changes nothing but ``held_for``); any
    other comes back as a reject. Returns (new table, rejects).
    """
    spark = table.sparkSession
    edges = F.broadcast(spark.createDataFrame(list(lifecycle), "_from string, _to string")
                        .withColumn("_ok", F.lit(True)))
    reduced = actions.groupBy(key, "to_state").agg(
        F.array_sort(F.collect_set("held_for")).alias("_depts"), F.max("way").alias("_way"))
    reduced = reduced.withColumn("_held_for", F.when(F.size("_depts") > 1, F.lit("both"))
                                 .otherwise(F.try_element_at("_depts", F.lit(1))))
    current = table.select(key, F.col(state).alias("_cur"))
    checked = (reduced.join(current, key, "left")
               .join(edges, (F.col("_cur") == F.col("_from")) & (F.col("to_state") == F.col("_to")), "left"))
    turn = F.row_number().over(Window.partitionBy(key, "_ok").orderBy("to_state"))
    checked = checked.withColumn("_turn", F.when(F.col("_ok"), turn))
    legal = checked.where(F.col("_turn") == 1)
    rejects = checked.where(F.col("_turn").isNull() | (F.col("_turn") > 1)).select(
        key, F.col("_cur").alias("from_state"), "to_state",
        F.when(F.col("_ok"), "another move of the same key came first")
        .otherwise("transition not allowed by the lifecycle").alias("reason"))
    moves = legal.select(key, F.col("to_state").alias("_new"), "_held_for", "_way")
    cols = []
    for c in table.columns:
        if c == state:
            cols.append(F.coalesce("_new", F.col(state)).alias(state))
        elif c == "held_for":
            cols.append(F.when(F.col("_new") == "held", F.col("_held_for"))
                        .when(F.col("_new").isNotNull(), F.lit(None)).otherwise(F.col(c)).alias(c))
        elif c == "way":
            cols.append(F.coalesce("_way", F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return table.join(moves, key, "left").select(*cols), rejects


OBLIGATION_SCHEMA = ("obligation_id bigint, recipe string, entity string, key bigint, kind string, "
                     "due date, state string, fulfilled_by string, fulfilled_at date, created_at date")


def apply_obligations(obligations: DataFrame, expects: DataFrame, fulfils: DataFrame,
                      run: str, as_of: dt.date) -> DataFrame:
    """``expects`` (recipe, entity, key, kind, due) open obligations with a
    stable id; ``fulfils`` (entity, key, kind, to) mark the live ones of
    that kind fulfilled or cancelled. Opening the same obligation twice (same
    entity, key, kind and due) keeps one."""
    live = F.col("state").isin("open", "overdue", "reopened")
    marks = fulfils.select("entity", "key", "kind", F.col("to").alias("_to")).distinct()
    updated = (obligations.join(marks, ["entity", "key", "kind"], "left")
               .withColumn("_hit", live & F.col("_to").isNotNull())
               .select(*[F.when(F.col("_hit"), F.col("_to")).otherwise(F.col("state")).alias(c) if c == "state"
                         else F.when(F.col("_hit"), F.lit(run)).otherwise(F.col(c)).alias(c)
                         if c == "fulfilled_by"
                         else F.when(F.col("_hit"), F.lit(as_of)).otherwise(F.col(c)).alias(c)
                         if c == "fulfilled_at" else F.col(c) for c in obligations.columns]))
    natural = ["entity", "key", "kind", "due"]
    new = expects.select(
        F.xxhash64(*natural).alias("obligation_id"),
        "recipe", "entity", F.col("key").cast("bigint"), "kind", "due", F.lit("open").alias("state"),
        F.lit(None).cast("string").alias("fulfilled_by"), F.lit(None).cast("date").alias("fulfilled_at"),
        F.lit(as_of).alias("created_at")).dropDuplicates(natural)
    known = obligations.select(*[F.col(c).alias(f"_{c}") for c in natural]).distinct()
    fresh = new.join(known, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in natural]), "left_anti")
    return updated.unionByName(fresh)


# --------------------------------------------------------------- write-back


class KeyConflict(RuntimeError):
    """A write-back row whose key is already taken."""


PROPOSAL_SCHEMA = ("proposal_id bigint, run string, item_sk bigint, warehouse_sk int, on_hand int, "
                   "weekly_demand decimal(12,2), proposed_qty bigint, state string")


def reorder_proposal_rows(verdicts: DataFrame, run: str) -> DataFrame:
    """Proposals with a retry-stable id (a hash of run, item and warehouse),
    state ``proposed`` and demand rounded to cents."""
    return verdicts.where(F.col("route") == "propose").select(
        F.xxhash64(F.lit(run), "item_sk", "warehouse_sk").alias("proposal_id"),
        F.lit(run).alias("run"), "item_sk", "warehouse_sk", F.col("on_hand").cast("int"),
        F.round(F.col("weekly_demand"), 2).cast("decimal(12,2)").alias("weekly_demand"),
        "proposed_qty", F.lit("proposed").alias("state"))


def write_reorder_proposals(verdicts: DataFrame, path: str, run: str) -> int:
    """Write a run's proposals once; rerunning the same run writes the same
    ids into the same folder, so a retry is a no-op."""
    rows = reorder_proposal_rows(verdicts, run)
    rows.write.mode("overwrite").parquet(f"{path}/run={run}")
    return verdicts.sparkSession.read.parquet(f"{path}/run={run}").count()


MAIL_SCHEMA = "customer_sk bigint, quarter string, offer string, run string, mailed_at timestamp"


def utc_quarter(ts: Column) -> Column:
    """'YYYY-Qn' of a UTC timestamp."""
    return F.concat(F.year(ts).cast("string"), F.lit("-Q"), F.quarter(ts).cast("string"))


def record_winback_mails(verdicts: DataFrame, path: str, run: str, mailed_at: dt.datetime) -> int:
    """Record one mail per customer and UTC quarter; a second mail to a
    customer in the same quarter is refused (raises ``KeyConflict``). A retry
    of a run adds only the mails that its first attempt did not record."""
    spark = verdicts.sparkSession
    rows = verdicts.select("customer_sk", utc_quarter(F.lit(mailed_at)).alias("quarter"),
                           F.col("route").alias("offer"), F.lit(run).alias("run"),
                           F.lit(mailed_at).alias("mailed_at"))
    existing = read_json_table(spark, path, MAIL_SCHEMA)
    if existing is not None:
        key = ["customer_sk", "quarter"]
        n = rows.join(existing.where(F.col("run") != run).select(*key), key, "left_semi").count()
        if n:
            raise KeyConflict(f"{n} customer(s) already mailed this quarter")
        rows = materialize(rows.join(existing.where(F.col("run") == run).select(*key), key, "left_anti"), "mails")
    rows.write.mode("append").json(path)
    return rows.count()


# ------------------------------------------------------------ approvals


def approval_lapses(actions: DataFrame, approvals: DataFrame, as_of: dt.date, key: str,
                    working_days: int = 2) -> DataFrame:
    """Confirmation actions still waiting for approval more than
    ``working_days`` working days after they were raised become a hold for
    Sales. At most one open approval per key counts (the oldest)."""
    open_ = (approvals.where(F.col("decided_at").isNull())
             .withColumn("_r", F.row_number().over(Window.partitionBy(key).orderBy("raised_on")))
             .where("_r = 1").drop("_r"))
    confirm = actions.where(F.col("action") == "release_confirmed").select(key).distinct()
    due = add_working_days(open_.join(confirm, key, "left_semi"), "raised_on", working_days, "_lapses_on")
    return due.where(F.col("_lapses_on") < F.lit(as_of)).select(
        key, F.lit("held").alias("to_state"), F.lit("Sales").alias("held_for"),
        F.lit(None).cast("string").alias("way"))


def action_digest(actions: DataFrame, who: str = "who", about: str = "about") -> DataFrame:
    """Each recipient's subjects, one row per subject, with how many notices
    it has and how many the recipient has in all."""
    subjects = actions.groupBy(who, F.col(about).cast("string").alias("subject")).agg(F.count("*").alias("notices"))
    return subjects.join(subjects.groupBy(who).agg(F.sum("notices").alias("all_notices")), who)
