"""The landed inputs of the warehouse, read from a source folder.

The source folder holds one Parquet dataset per input:

* ``listen_events``: the app's listening log, typed, one row per log line,
  with ``file_path`` and ``line_no`` giving each line's origin;
* ``song_meta``: the song catalog, typed, one row per song file;
* ``log_json`` / ``song_json``: later raw deliveries (one JSON text per row);
* ``event_paths``: the JSON path list that maps log keys to staging columns.

Only the columns a plan selects are read: Parquet column pruning and filter
pushdown apply to every reader below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import STAGING_EVENTS, STAGING_SONGS


def landed_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the landed dataset ``name`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def user_id_as_int(user_id: str | Column = "userId") -> Column:
    """A log user id as an integer: '' (not logged in) gives NULL.

    The cast is strict: a user id that is not a number fails the job.
    """
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.nullif(c.cast("string"), F.lit("")).cast("int")


def staging_events_from_log(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fit landed log rows to the ``staging_events`` layout (18 columns), after ``keep``."""
    cols = [F.col(c) for c in keep]
    for f in STAGING_EVENTS.fields:
        if f.name == "userId":
            cols.append(user_id_as_int("userId").alias("userId"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return log.select(*cols)


def staging_songs_from_catalog(catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fit landed catalog rows to the ``staging_songs`` layout (10 columns), after ``keep``."""
    return catalog.select(*keep, *[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in STAGING_SONGS.fields])


class LandedSources:
    """Lazily built DataFrames over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return landed_table(self.spark, self.source_dir, name)

    def listen_events(self) -> DataFrame:
        return self.table("listen_events")

    def song_meta(self) -> DataFrame:
        return self.table("song_meta")

    def log_json(self) -> DataFrame:
        return self.table("log_json")

    def song_json(self) -> DataFrame:
        return self.table("song_json")

    def event_paths(self) -> DataFrame:
        return self.table("event_paths")

    def staging_events(self) -> DataFrame:
        return staging_events_from_log(self.listen_events())

    def staging_songs(self) -> DataFrame:
        return staging_songs_from_catalog(self.song_meta())
