"""Constraint reports on the star schema.

Keys are declared, not enforced: these reports count violations and never
remove rows. The NOT NULL rule is also enforced when tables are written (see
:func:`starmart.sources.warehouse.enforce_required`); the report shows what a
write would reject before it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ids import with_dense_ids
from starmart.plans.star import StarFrames
from starmart.schema import SONGPLAY_TUPLE, SONGPLAYS_SPEC, SONGS_SPEC


def _null_counts(table: str, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.lit(table).alias("table_name"),
                         F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count)"))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every required fact and songs column, before writing.

    Rows are those about to be written: equal rows have already become one.
    """
    star = StarFrames(spark, source_dir)
    return (_null_counts("songplays", star.songplays, SONGPLAYS_SPEC.required)
            .unionByName(_null_counts("songs", star.songs, SONGS_SPEC.required)))


def _repeated(table: str, df: DataFrame, key: str, as_text) -> DataFrame:
    per_key = df.groupBy(as_text(F.col(key)).alias("key_value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return per_key.filter(F.col("row_count") > 1).select(
        F.lit(table).alias("table_name"), "key_value", "row_count")


def _as_text(c):
    return c.cast("string")


def _as_second(c):
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by two or more rows of each star table."""
    star = StarFrames(spark, source_dir)
    fact = with_dense_ids(star.songplays, "songplay_id", order=SONGPLAY_TUPLE)
    parts = [_repeated("songplays", fact, "songplay_id", _as_text),
             _repeated("users", star.users, "user_id", _as_text),
             _repeated("songs", star.songs, "song_id", _as_text),
             _repeated("artists", star.artists, "artist_id", _as_text),
             _repeated("time", star.time, "start_time", _as_second)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(fact: DataFrame, key: str, dimension: DataFrame, dim_key: str) -> DataFrame:
    """Number of fact rows whose non-NULL ``key`` matches no dimension row.

    The fact is first counted per key, so the anti-join sees one row per key.
    """
    per_key = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"))
    keys = dimension.select(F.col(dim_key).alias(key)).distinct()
    missing = per_key.join(keys, key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_count"))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan fact rows for each of the four dimension links."""
    star = StarFrames(spark, source_dir, keep_fact=True)
    links = [("time", "start_time", star.time), ("users", "user_id", star.users),
             ("songs", "song_id", star.songs), ("artists", "artist_id", star.artists)]
    out = None
    for name, key, dim in links:
        part = orphans(star.songplays, key, dim, key).select(F.lit(name).alias("link"),
                                                              "orphan_count")
        out = part if out is None else out.unionByName(part)
    return out
