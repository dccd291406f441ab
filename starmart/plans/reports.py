"""Analytic reports over the star schema.

All reports derive the fact and dimensions from the landed inputs
(:class:`~starmart.plans.star.StarFrames`) and aggregate them. Joins of the
fact to a dimension that may fan out are done after pre-aggregating the fact
to one row per join key, which shrinks the join input to the number of keys
and keeps a hot key (one song or artist holding a large share of all plays)
from concentrating raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.temporal import (
    calendar_parts, epoch_ms_to_start_time, epoch_ms_to_timestamp,
)
from starmart.operators.joins import balanced_join
from starmart.operators.topk import top_k
from starmart.plans.etl import run_warehouse_job
from starmart.plans.star import StarFrames
from starmart.sources.warehouse import Warehouse


def _count(name: str = "plays"):
    return F.count(F.lit(1)).cast("bigint").alias(name)


def _listeners(name: str = "listeners"):
    return F.countDistinct("user_id").cast("bigint").alias(name)


# -- counts of the seven tables -------------------------------------------------

def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """(table_name, row_count) for the two staging and the five star tables."""
    star = StarFrames(spark, source_dir, keep_fact=True)
    named = [("staging_events", star.staging_events), ("staging_songs", star.staging_songs),
             ("songplays", star.songplays), ("users", star.users), ("songs", star.songs),
             ("artists", star.artists), ("time", star.time)]
    out = None
    for name, df in named:
        part = df.agg(_count("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def users_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the users dimension per level; a NULL level counts 0."""
    users = StarFrames(spark, source_dir).users
    return users.groupBy("level").agg(F.count("level").cast("bigint").alias("count"))


# -- top-k over fact joined to a dimension ------------------------------------------

def top_artists_from(songplays: DataFrame, artists: DataFrame, k: int = 8) -> DataFrame:
    """Artist names by plays; a play counts once per artists row of its id."""
    per_id = songplays.groupBy("artist_id").agg(_count("n"))
    joined = per_id.join(artists.select("artist_id", "name"), "artist_id")
    per_name = joined.groupBy(F.col("name").alias("artist_name")).agg(
        F.sum("n").cast("bigint").alias("no_of_plays"))
    return top_k(per_name, "no_of_plays", ["artist_name"], k)


def top_songs_from(songplays: DataFrame, songs: DataFrame, k: int = 8) -> DataFrame:
    """Song titles by plays; songs sharing a title count together."""
    per_id = songplays.groupBy("song_id").agg(_count("n"))
    joined = per_id.join(songs.select("song_id", "title"), "song_id")
    per_title = joined.groupBy(F.col("title").alias("song_title")).agg(
        F.sum("n").cast("bigint").alias("no_of_plays"))
    return top_k(per_title, "no_of_plays", ["song_title"], k)


def top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight most-played artist names."""
    star = StarFrames(spark, source_dir)
    return top_artists_from(star.songplays, star.artists)


def top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight most-played song titles."""
    star = StarFrames(spark, source_dir)
    return top_songs_from(star.songplays, star.songs)


# -- the wide star view --------------------------------------------------------------

def star_view_from(songplays: DataFrame, users: DataFrame, songs: DataFrame,
                   artists: DataFrame, time: DataFrame | None = None) -> DataFrame:
    """Each fact row joined to all four dimensions (inner, fanning out).

    The fact is the large side and keeps its rows in place: each dimension is
    broadcast when its measured size allows, else joined by a salted shuffle.
    Songs and artists are first joined to the fact's distinct pairs of ids, so that
    the fact itself moves once for both. ``songplays`` is read several times.
    Without a stored ``time`` table, the time attributes are computed from
    ``start_time``: the time dimension holds exactly the calendar parts of
    every fact start time, so the join would match each fact row once with
    the same values.
    """
    fact = songplays.select("start_time", "user_id", "level", "session_id", "location",
                            "user_agent", "song_id", "artist_id")
    u = users.select(F.col("user_id").alias("u_user_id"), "first_name", "last_name",
                     F.col("level").alias("user_level"))
    s = songs.select(F.col("song_id").alias("s_song_id"), "title", "year", "duration")
    a = artists.select(F.col("artist_id").alias("a_artist_id"),
                       F.col("name").alias("artist_name"))
    if time is None:
        parts = calendar_parts("start_time")
        out = fact.select("*", *[parts[c].alias(c) for c in ("hour", "week", "weekday")])
    else:
        t = time.select(F.col("start_time").alias("t_start_time"), "hour", "week", "weekday")
        out = balanced_join(fact, t, [("start_time", "t_start_time")])
    out = balanced_join(out, u, [("user_id", "u_user_id")], keys_from=fact)
    pairs = fact.select(F.col("song_id").alias("p_song_id"),
                        F.col("artist_id").alias("p_artist_id")).distinct()
    played = balanced_join(balanced_join(pairs, s, [("p_song_id", "s_song_id")]),
                           a, [("p_artist_id", "a_artist_id")], keys_from=pairs)
    out = balanced_join(out, played.drop("s_song_id", "a_artist_id"),
                        [("song_id", "p_song_id"), ("artist_id", "p_artist_id")], keys_from=fact)
    return out.select("start_time", "user_id", "level", "session_id", "location",
                      "user_agent", "song_id", "artist_id", "first_name", "last_name",
                      "user_level", "title", "year", "duration", "artist_name", "hour",
                      "week", "weekday")


def songplays_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per fact row and matching dimension rows."""
    star = StarFrames(spark, source_dir, keep_fact=True)
    return star_view_from(star.songplays, star.users, star.songs, star.artists)


def stored_star_view(spark: SparkSession, source_dir: str,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """The wide view over the stored star tables; they are loaded first unless they exist."""
    wh = warehouse or Warehouse.fresh(spark)
    if not wh.exists("time"):
        run_warehouse_job(spark, source_dir, wh)
    return star_view_from(wh.read("songplays", bucketed=False), wh.read("users"), wh.read("songs"),
                          wh.read("artists", bucketed=False), wh.read("time"))


# -- fact profiles --------------------------------------------------------------------

def plays_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per hour of the day (0-23)."""
    fact = StarFrames(spark, source_dir).songplays
    return fact.groupBy(F.hour("start_time").cast("int").alias("hour")).agg(_count())


def plays_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and distinct listeners per weekday (0 Sunday .. 6 Saturday)."""
    fact = StarFrames(spark, source_dir).songplays
    weekday = (F.dayofweek("start_time") - 1).cast("int").alias("weekday")
    return fact.groupBy(weekday).agg(_count(), _listeners())


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct listeners and fact rows per calendar date."""
    fact = StarFrames(spark, source_dir).songplays
    return fact.groupBy(F.to_date("start_time").alias("day")).agg(
        _listeners("active_users"), _count())


def plays_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and distinct listeners per level."""
    fact = StarFrames(spark, source_dir).songplays
    return fact.groupBy("level").agg(_count(), _listeners())


def top_users(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most fact rows; ties by user id."""
    fact = StarFrames(spark, source_dir).songplays
    per_user = fact.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(_count())
    return top_k(per_user, "plays", ["user_id"], k)


def top_locations(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` listener locations with the most fact rows."""
    fact = StarFrames(spark, source_dir).songplays
    per_loc = fact.filter(F.col("location").isNotNull()).groupBy("location").agg(_count())
    return top_k(per_loc, "plays", ["location"], k)


def plays_by_user_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and distinct listeners per exact user-agent string."""
    fact = StarFrames(spark, source_dir).songplays
    return fact.groupBy("user_agent").agg(_count(), _listeners())


def weekly_artist_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per (year, week, artist_id), read through the time dimension."""
    star = StarFrames(spark, source_dir, keep_fact=True)
    per_second = star.songplays.groupBy("start_time", "artist_id").agg(_count("n"))
    joined = per_second.join(star.time.select("start_time", "year", "week"), "start_time")
    return joined.groupBy("year", "week", "artist_id").agg(
        F.sum("n").cast("bigint").alias("plays"))


def songs_never_played(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song ids of the songs dimension that no fact row refers to."""
    star = StarFrames(spark, source_dir)
    played = star.songplays.select("song_id").filter(F.col("song_id").isNotNull()).distinct()
    per_song = star.songs.groupBy("song_id").agg(F.min("artist_id").alias("artist_id"))
    return per_song.join(played, "song_id", "left_anti")


# -- the same reports over the stored star ---------------------------------------------

REPLICA_MAX_BYTES = 64 * 1024 * 1024


def plays_per_artist_on(wh) -> DataFrame:
    """(artist_id, name, plays): fact rows per artist id and name, each fact
    row counted once per artists row of its id, over the stored tables.

    The fact is read as plain splittable files: many tasks count a hot artist, and
    only one row per artist and task is shuffled."""
    per_id = wh.read("songplays", bucketed=False).groupBy("artist_id").agg(_count("n"))
    joined = per_id.join(wh.read("artists").select("artist_id", "name"), "artist_id")
    return joined.groupBy("artist_id", "name").agg(F.sum("n").cast("bigint").alias("plays"))


def plays_per_song_on(wh, max_bytes: int = REPLICA_MAX_BYTES) -> DataFrame:
    """(song_id, title, plays): fact rows per song id and title, each fact row
    counted once per songs row of its id; ``songs`` is broadcast when its
    measured size allows."""
    per_id = wh.read("songplays").groupBy("song_id").agg(_count("n"))
    songs = wh.replica("songs", max_bytes).select("song_id", "title")
    joined = per_id.join(songs, "song_id")
    return joined.groupBy("song_id", "title").agg(F.sum("n").cast("bigint").alias("plays"))


def top_artists_on(wh, k: int = 8) -> DataFrame:
    """Top artist names over the stored tables.

    The fact is read as plain splittable files, so that a hot artist is counted by many
    tasks; only its counts per artist id are shuffled to ``artists``.
    """
    return top_artists_from(wh.read("songplays", bucketed=False), wh.read("artists"), k)


def top_songs_on(wh, k: int = 8, max_bytes: int = REPLICA_MAX_BYTES) -> DataFrame:
    """Top song titles over the stored tables; ``songs`` is broadcast when its
    measured size (catalog statistics) is at most ``max_bytes``."""
    return top_songs_from(wh.read("songplays"), wh.replica("songs", max_bytes), k)


def _stored_star(spark: SparkSession, source_dir: str):
    wh = Warehouse.fresh(spark)
    run_warehouse_job(spark, source_dir, wh)
    return wh


def top_artists_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the warehouse job, then report top artists from the stored star."""
    return top_artists_on(_stored_star(spark, source_dir))


def top_songs_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the warehouse job, then report top songs from the stored star."""
    return top_songs_on(_stored_star(spark, source_dir))


def plays_per_artist_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the warehouse job, then count plays per artists row from the stored star."""
    return plays_per_artist_on(_stored_star(spark, source_dir))


def plays_per_song_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the warehouse job, then count plays per songs row from the stored star."""
    return plays_per_song_on(_stored_star(spark, source_dir))


# -- event time conversions over the whole log ------------------------------------------------

def event_start_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per log row: its epoch-millisecond ts, the zone-free start time (whole
    seconds) and the event instant (milliseconds kept)."""
    log = StarFrames(spark, source_dir).sources.listen_events()
    return log.select("file_path", "line_no", "ts",
                      epoch_ms_to_start_time("ts").alias("start_time"),
                      epoch_ms_to_timestamp("ts").alias("event_time"))


def event_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar parts of every distinct start time of the whole log."""
    log = StarFrames(spark, source_dir).sources.listen_events()
    starts = log.select(epoch_ms_to_start_time("ts").alias("start_time")).distinct()
    parts = calendar_parts("start_time")
    return starts.select("start_time", *[c.alias(n) for n, c in parts.items()])
