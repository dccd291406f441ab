"""Builders of the star schema from staging rows.

* ``songplay_rows``: plays (page 'NextSong') matched to catalog songs on
  artist name, title and exact length; start times truncated to the second;
  distinct over the eight songplay columns. Ids are assigned separately.
* ``user_rows``: distinct user attribute tuples of plays with a user id (one
  row per tier a user was seen on).
* ``song_rows`` / ``artist_rows``: distinct catalog tuples carrying an id.
* ``time_rows``: calendar parts of every distinct start time of the fact.

Matching is exact (case, white space, Unicode form and every decimal of the
length count) and NULL never matches. Every DISTINCT is a partial aggregation
first, so repeated rows (even a third of all rows on one key) collapse inside
each map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.temporal import calendar_parts, epoch_ms_to_start_time
from starmart.operators.joins import (
    DEFAULT_BROADCAST_BYTES, DEFAULT_SALTS, balanced_join,
)
from starmart.schema import SONGPLAY_TUPLE

PLAY_PAGE = "NextSong"
MATCH_KEYS = [("artist", "artist_name"), ("song", "title"), ("length", "duration")]


def plays(staging_events: DataFrame) -> DataFrame:
    """Log rows that are song plays (page exactly 'NextSong')."""
    return staging_events.filter(F.col("page") == PLAY_PAGE)


def catalog_match_keys(staging_songs: DataFrame, with_ids: bool = True) -> DataFrame:
    """The catalog side of the play match: the three match keys and the ids."""
    cols = ["artist_name", "title", "duration"]
    if with_ids:
        cols += ["song_id", "artist_id"]
    return staging_songs.select(*cols).filter(
        F.col("artist_name").isNotNull() & F.col("title").isNotNull()
        & F.col("duration").isNotNull())


def matched_plays(staging_events: DataFrame, staging_songs: DataFrame,
                  broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                  salts: int = DEFAULT_SALTS) -> DataFrame:
    """Every (play, matching catalog row) pair, before de-duplication."""
    play_cols = plays(staging_events).select(
        "artist", "song", "length", "ts", "userId", "level", "sessionId",
        "location", "userAgent")
    # Repeated catalog rows cannot change the distinct fact, so the catalog
    # side is made distinct before the join to keep it (and a broadcast) small.
    catalog = catalog_match_keys(staging_songs).distinct()
    return balanced_join(play_cols, catalog, MATCH_KEYS, "inner",
                         broadcast_bytes=broadcast_bytes, salts=salts)


def songplay_rows(staging_events: DataFrame, staging_songs: DataFrame,
                  broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                  salts: int = DEFAULT_SALTS) -> DataFrame:
    """The distinct songplay tuples (without ``songplay_id``)."""
    m = matched_plays(staging_events, staging_songs, broadcast_bytes, salts)
    return m.select(
        epoch_ms_to_start_time("ts").alias("start_time"),
        F.col("userId").cast("int").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").cast("int").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ).distinct()


def user_rows(staging_events: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) of plays."""
    return (plays(staging_events).filter(F.col("userId").isNotNull())
            .select(F.col("userId").cast("int").alias("user_id"),
                    F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"),
                    F.col("gender"), F.col("level"))
            .distinct())


def song_rows(staging_songs: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) with a song id."""
    return (staging_songs.filter(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration")
            .distinct())


def artist_rows(staging_songs: DataFrame) -> DataFrame:
    """Distinct artist attribute tuples with an artist id."""
    return (staging_songs.filter(F.col("artist_id").isNotNull())
            .select(F.col("artist_id"), F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude"))
            .distinct())


def time_rows(songplays: DataFrame) -> DataFrame:
    """Calendar parts of every distinct start time of the fact."""
    parts = calendar_parts("start_time")
    return (songplays.select("start_time").distinct()
            .select("start_time", *[c.alias(n) for n, c in parts.items()]))


def fact_columns() -> tuple[str, ...]:
    return SONGPLAY_TUPLE
