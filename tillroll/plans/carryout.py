"""Carrying out the day's decisions on the order desk's books.

Each route of a decision is wired to the state its document moves to, to who holds or
settles it, and to what is awaited from then on. Moves that a document's state doesn't
allow come back as rows. The changed books are published together or not at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.desk import Desk, decide_returns
from tillroll.plans.ledger import ORDER_LIFECYCLE, RETURN_LINE_LIFECYCLE, ActionSpec, apply_transitions, verdict_actions
from tillroll.plans.release import AS_OF
from tillroll.plans.waiting import release_routes, waiting
from tillroll.session import materialize, source_dir
from tillroll.sources.publish import fingerprint, publish_tables, published_version
from tillroll.sources.world import files_state

INPUTS = ("sales_order", "sales_line", "order_term", "return_request_line", "inventory", "web_sales", "catalog_sales")
GOODS_DAYS, MONEY_WORKING_DAYS = 14, 5


def order_wiring() -> list[ActionSpec]:
    """The state that each route of a release decision leads to; an approval has to come first."""
    return [ActionSpec("hold_sales", "held", {"held_for": F.lit("Sales")}), ActionSpec("hold_ar", "held", {"held_for": F.lit("AR")}),
            ActionSpec("release", "released"), ActionSpec("release_confirmed", "released", approval="Sales")]


def return_wiring() -> list[ActionSpec]:
    """The same for return lines, with what is awaited and by when."""
    def settled(route: str, state: str, expects: str, **due: int) -> ActionSpec:
        return ActionSpec(route, state, {"way": F.lit(route), "expects": F.lit(expects)}, **due)
    return [*[ActionSpec(route, "rejected") for route in ("reject_not_ours", "reject_late", "reject_abuse")],
            settled("refund_no_return", "settling", "credit_note", due_working_days=MONEY_WORKING_DAYS),
            settled("replacement_no_return", "settling", "replacement", due_working_days=MONEY_WORKING_DAYS),
            settled("exchange", "awaiting_goods", "inbound", due_days=GOODS_DAYS),
            settled("refund_after_return", "awaiting_goods", "inbound", due_days=GOODS_DAYS),
            ActionSpec("to_customer_care", "settling", approval="Customer care")]


def carry_out(table: DataFrame, actions: DataFrame, lifecycle: list[tuple[str, str]], key: str, mark: str,
              document: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the actions to a table of documents.

    Returns the changed table, a row per decided document, and the moves that its state forbids.
    ``mark`` is the column that tells who holds or how a document is settled.
    """
    ready = actions.where("approval_role is null").select(key, F.col("action").alias("to_state"), F.col("args")["held_for"].alias("held_for"),
                                                          F.col("args")["way"].alias("way"))
    changed, rejects = apply_transitions(table, ready, lifecycle, key)
    decided = actions.groupBy(key).agg(F.bool_or(F.col("approval_role").isNotNull()).alias("awaits_approval"),
                                       F.max(F.col("args")["expects"]).alias("expects"), F.max("due_date").alias("due_date"))
    before = table.select(key, F.col("state").alias("old_state"))
    rows = (decided.join(before, key).join(changed.select(key, F.col("state").alias("new_state"), F.col(mark).alias("mark")), key)
            .select(F.lit(document).alias("document"), F.col(key).alias("id"), "old_state", "new_state", "mark", "awaits_approval", "expects", "due_date"))
    forbidden = rejects.select(F.lit(document).alias("document"), F.col(key).alias("id"), "from_state", "to_state", "reason")
    return changed, rows, forbidden


def add_awaited(lines: DataFrame, decided: DataFrame) -> DataFrame:
    """Return lines whose obligations list what is awaited from now on; what is listed already isn't added again."""
    awaited = decided.where("expects is not null").select(F.col("id").alias("line_id"), F.struct(
        F.col("expects").alias("kind"), "due_date", F.lit("open").alias("state")).alias("_awaited"))
    new = F.col("_awaited").isNotNull() & ~F.exists("obligations", lambda x: (x["kind"] == F.col("_awaited.kind")) & (x["due_date"] == F.col("_awaited.due_date")))
    return (lines.join(awaited, "line_id", "left")
            .withColumn("obligations", F.when(new, F.array_append("obligations", F.col("_awaited"))).otherwise(F.col("obligations")))
            .select(*lines.columns))


def apply_decisions(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, target: str | None = None) -> DataFrame:
    """Decide the waiting orders and received return lines as of a day, and publish the changed books under ``target``.

    Returns a row per decided document: its state before and after, who holds it or how it
    is settled, whether a person has to approve first, and what is awaited until when. The same
    decisions on the same books are carried out once; a second run only reads them back.
    """
    desk = Desk(spark, folder)
    target = target or source_dir(spark, "apply_decisions", folder)
    version = "v" + fingerprint({"as_of": as_of, "inputs": files_state(spark, f"{desk.folder}/{{{','.join(INPUTS)}}}.parquet")})
    if published_version(spark, target) != version:
        orders, lines = desk.orders(), desk.returns()
        order_actions = materialize(verdict_actions(release_routes(desk, waiting(orders), F.array(F.lit(as_of))), order_wiring(), "order_number", as_of))
        line_actions = materialize(verdict_actions(decide_returns(spark, folder, as_of), return_wiring(), "line_id", as_of))
        orders, decided_orders, forbidden_orders = carry_out(orders, order_actions, ORDER_LIFECYCLE, "order_number", "held_for", "order")
        lines, decided_lines, forbidden_lines = carry_out(lines, line_actions, RETURN_LINE_LIFECYCLE, "line_id", "way", "return_line")
        stored = lambda table, prefix: table.select(*[F.col(c).alias(prefix + c) for c in table.columns])
        publish_tables({"sales_order": stored(orders, "so_"), "return_request_line": stored(add_awaited(lines, decided_lines), "rl_"),
                        "decisions": decided_orders.unionByName(decided_lines), "forbidden_moves": forbidden_orders.unionByName(forbidden_lines)},
                       target, version)
    return spark.read.parquet(f"{target}/{version}/decisions")
