"""Stored user tables kept up to date by merging batches of log events.

* ``users_current``: one row per user with the attributes of the user's
  latest event (largest ts, then file_path, then line_no). The winning
  event's ts, file and line are stored too, so merging batches in any order
  gives the same table.
* ``users_level_history``: one row per run of equal level per user, valid
  from the run's first event to the next run's first event (open for the last
  run). A batch rebuilds the history of the users it touches from all their
  staged events (a late event can split a run, which the history alone cannot
  reveal) and keeps every other user's rows as they are.

Each merge publishes the whole table atomically (see
:class:`~starmart.sources.warehouse.Warehouse`); it reads the table it
replaces, so the merged rows are fixed in the checkpoint folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.temporal import epoch_ms_to_timestamp
from starmart.plans.log_reports import level_history_from, user_events_for_merge
from starmart.schema import USER_EVENTS_SPEC, USERS_CURRENT_SPEC, USERS_LEVEL_HISTORY_SPEC
from starmart.session import fix_small
from starmart.sources.landed import LandedSources
from starmart.sources.warehouse import Warehouse

CURRENT_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level", "as_of"]


def _latest(candidates: DataFrame) -> DataFrame:
    order = F.struct("as_of_ts", "as_of_file", "as_of_line")
    attrs = F.struct("first_name", "last_name", "gender", "level", "as_of_ts",
                     "as_of_file", "as_of_line")
    best = candidates.groupBy("user_id").agg(F.max_by(attrs, order).alias("a"))
    return best.select("user_id", "a.first_name", "a.last_name", "a.gender", "a.level",
                       epoch_ms_to_timestamp("a.as_of_ts").alias("as_of"),
                       "a.as_of_ts", "a.as_of_file", "a.as_of_line")


def merge_current_users(wh: Warehouse, log_batch: DataFrame) -> DataFrame:
    """Merge a batch of log rows into ``users_current``; returns the table."""
    events = user_events_for_merge(log_batch).select(
        "user_id", "first_name", "last_name", "gender", "level",
        F.col("ts").alias("as_of_ts"), F.col("file_path").alias("as_of_file"),
        F.col("line_no").alias("as_of_line"))
    if wh.exists(USERS_CURRENT_SPEC.name):
        stored = wh.read(USERS_CURRENT_SPEC.name).drop("as_of")
        events = stored.unionByName(events)
    wh.write(USERS_CURRENT_SPEC, fix_small(_latest(events)))
    return wh.read(USERS_CURRENT_SPEC.name)


def merge_level_history(wh: Warehouse, log_batch: DataFrame) -> DataFrame:
    """Keep a batch's logged-in events and rebuild the touched users' runs."""
    batch = log_batch.filter(F.col("userId") != "").select(
        F.col("userId").cast("string").alias("userId"), "ts", "file_path", "line_no", "level")
    wh.write(USER_EVENTS_SPEC, batch, "append")
    touched = batch.select("userId").distinct()
    events = wh.read(USER_EVENTS_SPEC.name).join(touched, "userId", "left_semi")
    rebuilt = level_history_from(events)
    if wh.exists(USERS_LEVEL_HISTORY_SPEC.name):
        others = wh.read(USERS_LEVEL_HISTORY_SPEC.name).join(
            touched.select(F.col("userId").cast("int").alias("user_id")), "user_id", "left_anti")
        rebuilt = others.unionByName(rebuilt)
    wh.write(USERS_LEVEL_HISTORY_SPEC, fix_small(rebuilt))
    return wh.read(USERS_LEVEL_HISTORY_SPEC.name)


def users_current_level(spark: SparkSession, source_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the landed log into ``users_current``; one row per user."""
    wh = warehouse or Warehouse.fresh(spark)
    merged = merge_current_users(wh, LandedSources(spark, source_dir).listen_events())
    return merged.select(*CURRENT_COLUMNS)


def users_level_history(spark: SparkSession, source_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the landed log into ``users_level_history``; one row per level run."""
    wh = warehouse or Warehouse.fresh(spark)
    return merge_level_history(wh, LandedSources(spark, source_dir).listen_events())
