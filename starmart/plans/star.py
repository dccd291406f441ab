"""The star schema as DataFrames and as stored tables.

:class:`StarFrames` derives the fact and dimensions from the landed inputs
without storing anything; reports use it. The ``build_*`` jobs store a table
in a warehouse database and return it as read back from the catalog.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.ids import with_dense_ids
from starmart.operators.joins import DEFAULT_BROADCAST_BYTES, DEFAULT_SALTS
from starmart.operators.star import (
    artist_rows, song_rows, songplay_rows, time_rows, user_rows,
)
from starmart.schema import (
    ARTISTS_SPEC, SONGPLAY_TUPLE, SONGPLAYS_SPEC, SONGS_SPEC, TIME_SPEC, USERS_SPEC,
)
from starmart.session import materialize
from starmart.sources.landed import LandedSources
from starmart.sources.warehouse import Warehouse


class StarFrames:
    """Fact and dimension DataFrames over one source folder.

    Nothing is stored, unless ``keep_fact`` is set: plans that read the fact several times
    then match plays and songs once and read the result from the checkpoint folder.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                 salts: int = DEFAULT_SALTS, keep_fact: bool = False):
        self.sources = LandedSources(spark, source_dir)
        self.broadcast_bytes = broadcast_bytes
        self.salts = salts
        self.keep_fact = keep_fact

    @cached_property
    def staging_events(self) -> DataFrame:
        return self.sources.staging_events()

    @cached_property
    def staging_songs(self) -> DataFrame:
        return self.sources.staging_songs()

    @cached_property
    def songplays(self) -> DataFrame:
        """Distinct songplay tuples, without ids."""
        rows = songplay_rows(self.staging_events, self.staging_songs,
                             self.broadcast_bytes, self.salts)
        return materialize(rows) if self.keep_fact else rows

    @cached_property
    def users(self) -> DataFrame:
        return user_rows(self.staging_events)

    @cached_property
    def songs(self) -> DataFrame:
        return song_rows(self.staging_songs)

    @cached_property
    def artists(self) -> DataFrame:
        return artist_rows(self.staging_songs)

    @cached_property
    def time(self) -> DataFrame:
        return time_rows(self.songplays)


def write_songplays(wh: Warehouse, rows: DataFrame, mode: str = "overwrite") -> int:
    """Number ``rows`` and store them as the fact; returns the first new id.

    Overwrite numbers from 0; append continues after the largest stored id.
    """
    start = 0
    if mode == "append" and wh.exists("songplays"):
        top = wh.read("songplays").agg({"songplay_id": "max"}).first()[0]
        start = 0 if top is None else int(top) + 1
    # The fact rows come out of a DISTINCT over the eight columns (an appended
    # batch is then only filtered), so each partition's rows are fixed by the
    # shuffle and the eight columns, unique per row, fix their order.
    wh.write(SONGPLAYS_SPEC, with_dense_ids(rows, "songplay_id", start, order=SONGPLAY_TUPLE),
             mode)
    return start


def build_songplays(spark: SparkSession, source_dir: str,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Store the songplays fact: distinct matched plays, ids 0..n-1."""
    wh = warehouse or Warehouse.fresh(spark)
    write_songplays(wh, StarFrames(spark, source_dir).songplays)
    return wh.read("songplays")


def build_users(spark: SparkSession, source_dir: str,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Store the users dimension: one row per user attribute tuple and tier."""
    wh = warehouse or Warehouse.fresh(spark)
    wh.write(USERS_SPEC, StarFrames(spark, source_dir).users)
    return wh.read("users")


def build_songs(spark: SparkSession, source_dir: str,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Store the songs dimension: distinct catalog song tuples with an id."""
    wh = warehouse or Warehouse.fresh(spark)
    wh.write(SONGS_SPEC, StarFrames(spark, source_dir).songs)
    return wh.read("songs")


def build_artists(spark: SparkSession, source_dir: str,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Store the artists dimension: distinct artist tuples with an id."""
    wh = warehouse or Warehouse.fresh(spark)
    wh.write(ARTISTS_SPEC, StarFrames(spark, source_dir).artists)
    return wh.read("artists")


def build_time(spark: SparkSession, source_dir: str,
               warehouse: Warehouse | None = None) -> DataFrame:
    """Store the fact, then the time dimension derived from the stored fact."""
    wh = warehouse or Warehouse.fresh(spark)
    if not wh.exists("songplays"):
        write_songplays(wh, StarFrames(spark, source_dir).songplays)
    wh.write(TIME_SPEC, time_rows(wh.read("songplays")))
    return wh.read("time")
