"""Streaming jobs over log deliveries: ingest, hourly plays, sessions.

Input is a streaming DataFrame of log lines (file_path, line_no, modified_at,
line), for example a file source over a landing folder, where each delivered
file is picked up once and the source's checkpoint remembers which.

* :func:`start_log_ingest` stages every readable line exactly once: each
  micro-batch writes its own folder (a replayed batch overwrites it), and lines
  already staged by earlier batches are removed by an anti-join restricted to
  the batch's files. Unreadable lines go to a quarantine folder.
* :func:`start_hourly_song_plays` keeps plays per (UTC hour, artist, song) in
  the state store; late lines update past hours. Updated counts are appended
  to a changelog; the latest entry per key is the current count.
* :func:`start_sessionize` keeps each user's sessions (30-minute gap) in the
  state store; a late line can merge sessions. Changed sessions are upserted
  and merged-away ones tombstoned in a changelog.

Repeated deliveries of a line are dropped by a state-store deduplication on
(file_path, line_no) that never forgets a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from starmart.functions.temporal import epoch_ms_to_timestamp, epoch_ms_to_utc_hour
from starmart.operators.star import PLAY_PAGE
from starmart.schema import STAGING_EVENTS
from starmart.sources.json_load import classify

LINE_KEY = ["file_path", "line_no"]
SESSION_GAP_MS = 30 * 60 * 1000
ROWS_PER_STATE_TASK = 200_000


@contextmanager
def state_tasks_for(spark: SparkSession, rows: int) -> Iterator[int]:
    """Streams first started within keep their state in as many tasks as ``rows`` need.

    Each of these tasks loads and stores its state in every micro-batch, so many of them
    cost more than the work on few rows. There is at least one per core, and there are
    never more than the session's shuffle partitions. A restart keeps the first number.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    tasks = min(int(before), max(spark.sparkContext.defaultParallelism,
                                 -(-rows // ROWS_PER_STATE_TASK)))
    spark.conf.set(name, tasks)
    try:
        yield tasks
    finally:
        spark.conf.set(name, before)


def classified_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Each line parsed once: key, delivery time, reason, the 18 typed columns."""
    return classify(lines, "line", paths, STAGING_EVENTS,
                    keep=("file_path", "line_no", "modified_at"))


def readable_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Readable lines, each (file_path, line_no) once, however late or often it comes.

    There is no watermark: it would drop the lines of files written long before
    the newest one. The state store therefore keeps the key of every line.
    """
    good = classified_lines(lines, paths).filter(F.col("reason").isNull())
    return good.select(*LINE_KEY, *STAGING_EVENTS.fieldNames()).dropDuplicates(LINE_KEY)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Store a micro-batch in its own folder; a repeated batch replaces itself."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


# -- exactly-once ingest -----------------------------------------------------------------

STAGED_LINES = T.StructType([T.StructField("file_path", T.StringType()),
                             T.StructField("line_no", T.IntegerType())] + STAGING_EVENTS.fields)


def register_batch(spark: SparkSession, table: str, path: str, batch_id: int,
                   schema: T.StructType) -> None:
    """Expose the folder of :func:`write_batch` as a table partitioned by batch and add
    this batch's partition to it (a metadata update; idempotent on replay)."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}, batch_id INT) USING parquet "
              f"PARTITIONED BY (batch_id) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (batch_id={batch_id})")


def ingest_batch(batch: DataFrame, batch_id: int, paths: list[str], staging_path: str,
                 quarantine_path: str, table: str | None = None) -> None:
    """Stage one micro-batch: bad lines to quarantine, new good lines to staging.

    With ``table`` (a qualified catalog name), the staged batch is also added
    to that table as a partition.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        classified = classified_lines(batch, paths)
        bad = classified.filter(F.col("reason").isNotNull()).select(
            *LINE_KEY, F.col("_text").alias("line"), "reason")
        write_batch(bad, quarantine_path, batch_id)
        good = (classified.filter(F.col("reason").isNull())
                .select(*LINE_KEY, *STAGING_EVENTS.fieldNames())
                .dropDuplicates(LINE_KEY))
        # Only earlier deliveries of this batch's files can hold its lines.
        # A file index (one row per file and batch) names the batches to read,
        # so the staging scan is pruned to their folders. A batch names at
        # most the files of one trigger, so the lists stay small.
        files = batch.select("file_path").distinct()
        index_path = f"{staging_path}_files"
        index = _read_or_none(spark, index_path)
        if index is not None:
            earlier_batches = [r[0] for r in index.filter(F.col("batch_id") != batch_id)
                               .join(F.broadcast(files), "file_path", "left_semi")
                               .select("batch_id").distinct().collect()]
            if earlier_batches:
                earlier = (spark.read.parquet(staging_path)
                           .filter(F.col("batch_id").isin(earlier_batches))
                           .join(F.broadcast(files), "file_path", "left_semi")
                           .select(*LINE_KEY))
                good = good.join(earlier, LINE_KEY, "left_anti")
        write_batch(good, staging_path, batch_id)
        write_batch(files, index_path, batch_id)
        if table:
            register_batch(spark, table, staging_path, batch_id, STAGED_LINES)
    finally:
        batch.unpersist()


def start_log_ingest(lines: DataFrame, paths: list[str], staging_path: str,
                     quarantine_path: str, checkpoint_location: str,
                     available_now: bool = True, table: str | None = None) -> StreamingQuery:
    """Start the exactly-once staging of a stream of log lines; with
    ``table``, every staged batch is appended to that catalog table."""
    writer = (lines.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, paths, staging_path,
                                                         quarantine_path, table))
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_staged(spark: SparkSession, staging_path: str) -> DataFrame:
    """The staged lines: one row per (file_path, line_no), 18 typed columns."""
    staged = _read_or_none(spark, staging_path)
    cols = [*LINE_KEY, *STAGING_EVENTS.fieldNames()]
    if staged is None:
        return spark.createDataFrame([], STAGED_LINES)
    return staged.select(*cols)


# -- hourly plays ---------------------------------------------------------------------------

def hourly_song_plays(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Streaming plays per (UTC hour, artist, song); emits updated counts."""
    plays = readable_lines(lines, paths).filter(
        (F.col("page") == PLAY_PAGE) & F.col("artist").isNotNull() & F.col("song").isNotNull())
    return plays.groupBy(epoch_ms_to_utc_hour("ts").alias("hour"), "artist", "song").agg(
        F.count(F.lit(1)).cast("bigint").alias("plays"))


def start_hourly_song_plays(lines: DataFrame, paths: list[str], changelog_path: str,
                            checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Start the hourly play counts; each batch appends its updated rows."""
    writer = (hourly_song_plays(lines, paths).writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: write_batch(df, changelog_path, bid))
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_song_plays(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Current counts: the latest changelog entry per (hour, artist, song)."""
    log = spark.read.parquet(changelog_path)
    return (log.groupBy("hour", "artist", "song")
            .agg(F.max_by("plays", "batch_id").alias("plays")))


# -- sessions ----------------------------------------------------------------------------------

SESSION_OUT = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("session_start", T.LongType()),
    T.StructField("session_end", T.LongType()), T.StructField("events", T.LongType()),
    T.StructField("plays", T.LongType()), T.StructField("deleted", T.BooleanType())])
SESSION_STATE = T.StructType([
    T.StructField("starts", T.ArrayType(T.LongType())),
    T.StructField("ends", T.ArrayType(T.LongType())),
    T.StructField("events", T.ArrayType(T.LongType())),
    T.StructField("plays", T.ArrayType(T.LongType()))])


def _session_updates(gap_ms: int):
    """The per-user state function. It is self-contained (numpy and pandas
    only), so Python workers need nothing of this package to run it."""

    def update(key, batches, state):
        new = [(b["ts"].astype("int64").to_numpy(), b["is_play"].astype("int64").to_numpy())
               for b in batches]
        ts, is_play = (np.concatenate(c) for c in zip(*new))
        # Rows: start, end, events, plays; one column per session, ordered by start.
        old = np.array(state.get if state.exists else [[]] * 4, dtype="int64")
        atoms = np.stack([ts, ts, np.ones_like(ts), is_play])
        every = np.concatenate([old, atoms], axis=1)
        every = every[:, np.argsort(every[0], kind="stable")]
        # A session starts where the gap to all that came before is gap_ms or more.
        reach = np.maximum.accumulate(every[1])
        first = np.flatnonzero(np.append(True, every[0, 1:] - reach[:-1] >= gap_ms))
        merged = np.stack([every[0, first], np.maximum.reduceat(every[1], first),
                           np.add.reduceat(every[2], first), np.add.reduceat(every[3], first)])
        state.update(tuple(merged.tolist()))
        known = set(zip(*old.tolist()))
        changed = merged[:, [s not in known for s in zip(*merged.tolist())]]
        gone = old[:, ~np.isin(old[0], merged[0])]
        out = np.concatenate([changed, gone], axis=1)
        if out.size:
            yield pd.DataFrame({"user_id": key[0], "session_start": out[0], "session_end": out[1],
                                "events": out[2], "plays": out[3],
                                "deleted": np.arange(out.shape[1]) >= changed.shape[1]})
    return update


def sessionize(lines: DataFrame, paths: list[str], gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Streaming session changes per user (upserts and tombstones).

    A user's state holds one summary row (start, end, events, plays) per
    session, so its size follows the number of sessions (at most one per gap
    of active time), never the number of lines. Every session is kept, so lines
    arriving weeks late still merge exactly.
    """
    events = (readable_lines(lines, paths)
              .filter(F.col("userId").isNotNull())
              .select(F.col("userId").alias("user_id"), "ts",
                      (F.col("page") == PLAY_PAGE).alias("is_play")))
    return events.groupBy("user_id").applyInPandasWithState(
        _session_updates(gap_ms), SESSION_OUT, SESSION_STATE, "update",
        GroupStateTimeout.NoTimeout)


def start_sessionize(lines: DataFrame, paths: list[str], changelog_path: str,
                     checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Start the sessionization; each batch appends its session changes."""
    writer = (sessionize(lines, paths).writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: write_batch(df, changelog_path, bid))
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sessions(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Current sessions: latest entry per (user, start), tombstones removed."""
    log = spark.read.parquet(changelog_path)
    latest = log.groupBy("user_id", "session_start").agg(
        F.max_by(F.struct("session_end", "events", "plays", "deleted"), "batch_id").alias("s"))
    return latest.filter(~F.col("s.deleted")).select(
        "user_id", epoch_ms_to_timestamp("session_start").alias("session_start"),
        epoch_ms_to_timestamp("s.session_end").alias("session_end"),
        F.col("s.events").alias("events"), F.col("s.plays").alias("plays"))
