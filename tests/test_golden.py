"""The star build and reports on the hand-written catalog and log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators.ids import with_dense_ids
from starmart.operators.star import artist_rows, song_rows, songplay_rows, time_rows, user_rows
from starmart.plans.quality import orphans
from starmart.plans.reports import top_artists_from, top_songs_from
from tests import golden


def _star(spark):
    events, songs = golden.staging_events(spark), golden.staging_songs(spark)
    fact = songplay_rows(events, songs)
    return fact, user_rows(events), song_rows(songs), artist_rows(songs), time_rows(fact)


def test_fact_rows(spark):
    fact = _star(spark)[0]
    got = sorted((r.user_id, r.song_id, r.level) for r in fact.collect())
    assert got == [(1, "SO1", "free"), (1, "SO2", "paid"), (2, "SO3", "free"), (2, "SO4", "free")]


def test_fact_ids_are_dense(spark):
    fact = with_dense_ids(_star(spark)[0], "songplay_id")
    assert sorted(r.songplay_id for r in fact.collect()) == [0, 1, 2, 3]


def test_dimensions(spark):
    _, users, songs, artists, time = _star(spark)
    assert sorted((r.user_id, r.level) for r in users.collect()) == [
        (1, "free"), (1, "paid"), (2, "free"), (3, "free")]
    assert sorted(r.song_id for r in songs.collect()) == ["SO1", "SO2", "SO3", "SO4"]
    assert sorted((r.artist_id, r.name) for r in artists.collect()) == [
        ("AR1", "Ana"), ("AR1", "Ana / Bo"), ("AR2", "Cy")]
    assert sorted(tuple(r) for r in time.collect()) == [
        (dt.datetime(2018, 11, 11, 2, 33, 56), 2, 11, 45, 11, 2018, 0),
        (dt.datetime(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, 1)]


def test_reports(spark):
    fact, users, songs, artists, _ = _star(spark)
    levels = {r.level: r["count"] for r in users.groupBy("level").agg(
        F.count("level").alias("count")).collect()}
    assert levels == {"free": 3, "paid": 1}
    assert [tuple(r) for r in top_artists_from(fact, artists).collect()] == [
        ("Ana", 2), ("Ana / Bo", 2), ("Cy", 2)]
    assert [tuple(r) for r in top_songs_from(fact, songs).collect()] == [("One", 3), ("Two", 1)]


def test_repeated_keys_and_orphans(spark):
    fact, users, songs, artists, time = _star(spark)
    repeated_users = [r.user_id for r in users.groupBy("user_id").count()
                      .filter("count > 1").collect()]
    repeated_artists = [r.artist_id for r in artists.groupBy("artist_id").count()
                        .filter("count > 1").collect()]
    assert repeated_users == [1] and repeated_artists == ["AR1"]
    for key, dim in (("start_time", time), ("user_id", users), ("song_id", songs),
                     ("artist_id", artists)):
        assert orphans(fact, key, dim, key).first()[0] == 0
