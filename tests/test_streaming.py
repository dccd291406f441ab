"""Streaming jobs on small made-up deliveries, with a restart and a re-delivery."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from starmart.schema import LOG_LINES, SONG_FILES, STAGING_EVENTS, STAGING_SONGS
from starmart.streaming import log_stream, songplay_stream

PATHS = [f"$['{f.name}']" for f in STAGING_EVENTS.fields]
MIN = 60_000
T0 = 1_543_000_000_000


def _line(user, ts, page="NextSong", song="One"):
    return json.dumps({"artist": "Ana" if page == "NextSong" else None,
                       "song": song if page == "NextSong" else None, "page": page,
                       "userId": str(user), "ts": ts, "level": "free", "sessionId": user,
                       "length": 100.5 if page == "NextSong" else None})


# Made-up deliveries: (file name, modified_at, lines). The third file brings
# late lines: one bridges user 1's two sessions, one is unreadable. It was written
# three weeks before the others, and the first file comes again a month later.
DELIVERIES = [
    ("log_data/2018/11/2018-11-23-events-000.json", dt.datetime(2018, 11, 24, 1),
     [_line(1, T0), _line(1, T0 + 10 * MIN), _line(2, T0 + 5 * MIN, "Home"),
      _line(1, T0 + 100 * MIN)]),
    ("log_data/2018/11/2018-11-24-events-000.json", dt.datetime(2018, 11, 25, 1),
     [_line(2, T0 + 90 * MIN, song="Two"), _line(1, T0 + 200 * MIN)]),
    ("log_data/2018/11/2018-11-26-events-000.json", dt.datetime(2018, 11, 3, 1),
     [_line(1, T0 + 35 * MIN), _line(1, T0 + 60 * MIN), _line(1, T0 + 85 * MIN),
      '{"userId": "1", "ts": ']),
]


def _land(spark, landing, index, name, modified, lines, tag=""):
    rows = [(name, i + 1, modified, text) for i, text in enumerate(lines)]
    rows.append(rows[0])                         # an exact copy of the first line
    spark.createDataFrame(rows, LOG_LINES).coalesce(1).write.parquet(
        os.path.join(landing, f"{index:03d}{tag}"))


def _run(spark, root, start_job, out):
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    for part in (1, 2):
        if part == 1:
            for i in (0, 1):
                _land(spark, landing, i, *DELIVERIES[i])
        else:
            _land(spark, landing, 2, *DELIVERIES[2])
            name, modified, lines = DELIVERIES[0]
            _land(spark, landing, 0, name, modified + dt.timedelta(days=30), lines, tag="-again")
        stream = (spark.readStream.schema(LOG_LINES).option("maxFilesPerTrigger", 1)
                  .parquet(os.path.join(landing, "*")))
        start_job(stream, PATHS, out, checkpoint).awaitTermination()


def _good_events():
    events = []
    for name, _, lines in DELIVERIES:
        for text in lines:
            try:
                events.append(json.loads(text))
            except json.JSONDecodeError:
                pass
    return events


def test_ingest_stages_each_line_once(spark, scratch_dir):
    root = os.path.join(scratch_dir, "stream_ingest")
    out = os.path.join(root, "out")

    def start(stream, paths, out_dir, checkpoint):
        return log_stream.start_log_ingest(stream, paths, f"{out_dir}/staging",
                                           f"{out_dir}/quarantine", checkpoint)
    _run(spark, root, start, out)
    staged = log_stream.read_staged(spark, f"{out}/staging").collect()
    keys = Counter((r.file_path, r.line_no) for r in staged)
    assert len(keys) == 9 and max(keys.values()) == 1
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert {(r.line_no, r.reason) for r in bad} == {(4, "not_json")}


def test_hourly_plays_include_late_lines(spark, scratch_dir):
    root = os.path.join(scratch_dir, "stream_hourly")
    out = os.path.join(root, "out")
    _run(spark, root, log_stream.start_hourly_song_plays, out)
    got = {(r.hour, r.song): r.plays for r in log_stream.read_hourly_song_plays(spark, out).collect()}
    expected = Counter()
    for e in _good_events():
        if e["page"] == "NextSong":
            hour = dt.datetime.fromtimestamp(e["ts"] // 3_600_000 * 3600, dt.timezone.utc)
            expected[(hour.replace(tzinfo=None), e["song"])] += 1
    assert got == dict(expected)


def test_late_line_merges_sessions(spark, scratch_dir):
    root = os.path.join(scratch_dir, "stream_sessions")
    out = os.path.join(root, "out")
    _run(spark, root, log_stream.start_sessionize, out)
    got = sorted((r.user_id, r.events, r.plays) for r in log_stream.read_sessions(spark, out).collect())
    # User 1: 0, 10, then late 35, 60, 85, then 100 minutes chain into one
    # session (every gap under 30); 200 stands alone. User 2: 5 and 90 are two.
    assert got == [(1, 1, 1), (1, 6, 6), (2, 1, 0), (2, 1, 1)]


def _song(song_id, title, length=100.5, artist_id="AR1"):
    return json.dumps({"song_id": song_id, "artist_id": artist_id, "artist_name": "Ana",
                       "title": title, "duration": length, "year": 2001, "num_songs": 1})


# Made-up song files. "Two" comes in two versions, one song has no id, one body is cut off.
SONGS = [("song_data/a.json", _song("SO1", "One")), ("song_data/b.json", _song("SO2", "Two")),
         ("song_data/b.json", _song("SO3", "Two")), ("song_data/c.json", _song(None, "One")),
         ("song_data/d.json", '{"song_id": "SO4", "title": ')]


@pytest.mark.parametrize("songs_first", [True, False])
def test_songplays_do_not_depend_on_the_order_of_arrival(spark, scratch_dir, songs_first):
    root = os.path.join(scratch_dir, f"stream_songplays_{songs_first}")
    modified = dt.datetime(2018, 11, 24)
    spark.createDataFrame([("SO9", "AR9", "Ana", "One", 100.5)],
                          "song_id string, artist_id string, artist_name string, title string, "
                          "duration double").write.parquet(os.path.join(root, "catalog"))

    def land_lines():
        for i, delivery in enumerate([*DELIVERIES, DELIVERIES[0]]):
            _land(spark, os.path.join(root, "lines"), i, *delivery)

    def land_songs():
        spark.createDataFrame([(path, modified, body) for path, body in SONGS + SONGS[:1]],
                              SONG_FILES).write.parquet(os.path.join(root, "bodies", "000"))

    for name, schema in (("lines", LOG_LINES), ("bodies", SONG_FILES)):
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, name, "empty"))
    for land in ((land_songs, land_lines) if songs_first else (land_lines, land_songs)):
        land()
        lines = (spark.readStream.schema(LOG_LINES).option("maxFilesPerTrigger", 3)
                 .parquet(os.path.join(root, "lines", "*")))
        bodies = spark.readStream.schema(SONG_FILES).parquet(os.path.join(root, "bodies", "*"))
        catalog = spark.readStream.schema(STAGING_SONGS).parquet(os.path.join(root, "catalog"))
        for query in songplay_stream.start_songplays(
                lines, PATHS, bodies, catalog, os.path.join(root, "out"),
                os.path.join(root, "checkpoint")):
            query.awaitTermination()

    ids = {"One": ["SO1", "SO9", None], "Two": ["SO2", "SO3"]}
    expected = {(e["ts"] // 1000, int(e["userId"]), song_id) for e in _good_events()
                if e["page"] == "NextSong" for song_id in ids[e["song"]]}
    epoch = dt.datetime(1970, 1, 1)

    def keys(rows):
        return sorted((int((r.start_time - epoch).total_seconds()), r.user_id, r.song_id)
                      for r in rows)
    out = os.path.join(root, "out")
    assert keys(songplay_stream.read_songplays(spark, out).collect()) == sorted(
        k for k in expected if k[2])
    assert len(spark.read.parquet(os.path.join(out, "incomplete")).collect()) == sum(
        k[2] is None for k in expected)
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert sorted((r.file_path, r.line_no, r.reason) for r in bad) == [
        (DELIVERIES[2][0], 4, "not_json"), ("song_data/d.json", 1, "not_json")]


def test_state_tasks_follow_rows(spark, tmp_path):
    root, name = str(tmp_path), "spark.sql.shuffle.partitions"
    before, cores = spark.conf.get(name), spark.sparkContext.defaultParallelism
    _land(spark, f"{root}/landing", 0, *DELIVERIES[0])
    stream = spark.readStream.schema(LOG_LINES).parquet(f"{root}/landing/*")
    spark.conf.set(name, cores + 40)
    try:
        with log_stream.state_tasks_for(spark, 5) as few:
            query = log_stream.start_hourly_song_plays(stream, PATHS, f"{root}/out", f"{root}/state")
        query.awaitTermination()
        with log_stream.state_tasks_for(spark, (cores + 7) * log_stream.ROWS_PER_STATE_TASK) as more:
            pass
        with log_stream.state_tasks_for(spark, 10 ** 12) as most:
            pass
        assert (few, more, most) == (cores, cores + 7, cores + 40)
        assert spark.conf.get(name) == str(cores + 40)
    finally:
        spark.conf.set(name, before)
    kept = [d for d in os.listdir(f"{root}/state/state/0") if d.isdigit()]
    assert len(kept) == cores
