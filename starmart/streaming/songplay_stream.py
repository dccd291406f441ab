"""The songplays fact as a stream: plays meet catalog songs whichever comes first.

Log lines, song files and the catalog known at the start arrive as three streams.
Plays and songs wait for each other in the join's state, without a time limit, so a
song whose file comes months after its plays still completes them. The stored rows are
the same for every order of arrival, after restarts and with repeated deliveries:

* the join is an inner one, so each matching pair appears once both sides are there;
* a row of the fact is stored the first time one of its pairs appears, and its eight
  columns are remembered, so later pairs that give the same row add nothing;
* each micro-batch has its own folder, which a repeated batch overwrites.

A newer version of a song file adds a catalog row and withdraws none. Plays are dealt to
``salts`` tasks by a hash of their columns and every song is copied to each of them, so
one song with a large share of all plays doesn't wait in a single task's state.

State grows with the plays of the log. For more than executors' memory holds, start the
session with Spark's RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.temporal import epoch_ms_to_start_time
from starmart.operators.star import MATCH_KEYS, catalog_match_keys, plays
from starmart.schema import SONGPLAY_TUPLE, SONGPLAYS, SONGPLAYS_SPEC, STAGING_SONGS
from starmart.sources.json_load import classify, name_paths, readable_rows, readable_songs
from starmart.streaming.log_stream import classified_lines, register_batch, write_batch

STREAM_SALTS = 4
FACT_COLUMNS = T.StructType([f for f in SONGPLAYS.fields if f.name in SONGPLAY_TUPLE])


def _classified_bodies(bodies: DataFrame) -> DataFrame:
    return classify(bodies, "body", name_paths(), STAGING_SONGS, keep=("file_path",))


def streamed_songplays(lines: DataFrame, paths: list[str], bodies: DataFrame,
                       catalog: DataFrame, salts: int = STREAM_SALTS) -> DataFrame:
    """Streaming distinct songplay tuples of all plays and songs that have arrived.

    ``lines`` (file_path, line_no, modified_at, line), ``bodies`` (file_path, body) and
    ``catalog`` (typed staging songs) are streaming DataFrames. Unreadable lines and
    bodies are left out; a NULL artist, title or length matches nothing.
    """
    known = readable_songs(_classified_bodies(bodies)).unionByName(
        catalog.select(*STAGING_SONGS.fieldNames()))
    songs = (catalog_match_keys(known).dropDuplicates()
             .withColumn("song_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    played = plays(readable_rows(classified_lines(lines, paths))).select(
        *[name for name, _ in MATCH_KEYS],
        epoch_ms_to_start_time("ts").alias("start_time"), F.col("userId").alias("user_id"),
        "level", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent")).dropna(subset=[name for name, _ in MATCH_KEYS])
    played = played.withColumn("play_salt", F.pmod(F.xxhash64(*played.columns), F.lit(salts))
                               .cast("int"))
    same = [F.col(p) == F.col(s) for p, s in [*MATCH_KEYS, ("play_salt", "song_salt")]]
    return played.join(songs, same).select(*FACT_COLUMNS.fieldNames()).dropDuplicates()


def unreadable_deliveries(lines: DataFrame, paths: list[str], bodies: DataFrame) -> DataFrame:
    """Streaming (file_path, line_no, line, reason) of each unreadable line and body, once.

    A song file counts as one line. Another text under the same name is another row.
    """
    found = (classified_lines(lines, paths).select("file_path", "line_no", "_text", "reason")
             .unionByName(_classified_bodies(bodies).select(
                 "file_path", F.lit(1).alias("line_no"), "_text", "reason")))
    return (found.filter(F.col("reason").isNotNull())
            .withColumnRenamed("_text", "line").dropDuplicates())


def store_songplays(batch: DataFrame, batch_id: int, output_path: str,
                    table: str | None = None) -> None:
    """Store a micro-batch: complete rows in ``songplays``, which ``table`` names in the
    catalog, and rows that lack a required value in ``incomplete``."""
    complete = ~F.greatest(*[F.col(c).isNull() for c in SONGPLAYS_SPEC.required])
    batch = batch.persist()
    try:
        write_batch(batch.filter(complete), f"{output_path}/songplays", batch_id)
        write_batch(batch.filter(~complete), f"{output_path}/incomplete", batch_id)
    finally:
        batch.unpersist()
    if table:
        register_batch(batch.sparkSession, table, f"{output_path}/songplays", batch_id,
                       FACT_COLUMNS)


def start_songplays(lines: DataFrame, paths: list[str], bodies: DataFrame, catalog: DataFrame,
                    output_path: str, checkpoint_location: str, available_now: bool = True,
                    table: str | None = None, salts: int = STREAM_SALTS) -> list[StreamingQuery]:
    """Start the fact and the quarantine; both read on from ``checkpoint_location``.

    Results go to the folders ``songplays``, ``incomplete`` and ``quarantine`` under
    ``output_path``. ``salts`` and the number of shuffle partitions are fixed by the first
    start, as the waiting rows are stored by them.
    """
    fact = (streamed_songplays(lines, paths, bodies, catalog, salts).writeStream
            .foreachBatch(lambda df, bid: store_songplays(df, bid, output_path, table))
            .option("checkpointLocation", f"{checkpoint_location}/songplays"))
    unreadable = (unreadable_deliveries(lines, paths, bodies).writeStream
                  .foreachBatch(lambda df, bid: write_batch(df, f"{output_path}/quarantine", bid))
                  .option("checkpointLocation", f"{checkpoint_location}/quarantine"))
    jobs = [fact, unreadable]
    if available_now:
        jobs = [job.trigger(availableNow=True) for job in jobs]
    return [job.start() for job in jobs]


def read_songplays(spark: SparkSession, output_path: str) -> DataFrame:
    """The songplays stored so far under ``output_path``, each row once."""
    return (spark.read.schema(FACT_COLUMNS).parquet(f"{output_path}/songplays")
            .select(*FACT_COLUMNS.fieldNames()))
