"""Jobs that need a costly step several times store its rows and compute it once."""

from __future__ import annotations

import re

from starmart.plans import log_reports
from starmart.session import materialize

LOG = ("file_path string, line_no int, page string, artist string, song string, length double, "
       "ts bigint, userId string, level string, sessionId int, location string, userAgent string")


def _tables(spark):
    """Two plays, one with a near match only, and a visit; made up for the test."""
    rows = [("a.json", n, page, "Ada", song, 200.5, 1541032018047, "3", "free", 7, "Oslo", "agent")
            for n, (page, song) in enumerate([("NextSong", "Tide"), ("NextSong", "TIDE"), ("Home", None)])]
    songs = [("S1", "A1", "Ada", "Tide", 200.5)]
    return (materialize(spark.createDataFrame(rows, LOG)), materialize(spark.createDataFrame(
        songs, "song_id string, artist_id string, artist_name string, title string, duration double")))


def _plan(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_file_outcomes_search_the_log_for_copies_once(spark, monkeypatch):
    log, songs = _tables(spark)
    stored = []
    monkeypatch.setattr(log_reports, "materialize", lambda rows: stored.append(_plan(rows)) or materialize(rows))
    found = {(r.outcome, r.line_count) for r in log_reports.log_outcomes(log, songs).collect()}
    assert found == {("loaded", 1), ("unknown_title", 1), ("not_a_play", 1)}
    assert len(re.findall(r"Relation \[.*\bpage#", "\n".join(stored))) == 1
