"""Plans that read the fact several times match plays and songs only once."""

from __future__ import annotations

import re

import pytest

from starmart.plans import quality, reports
from starmart.schema import STAGING_EVENTS, STAGING_SONGS


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """One play and its song, made up for the test."""
    folder = str(tmp_path_factory.mktemp("landed"))
    play = {"artist": "Ada", "song": "Tide", "length": 200.5, "page": "NextSong", "level": "free",
            "ts": 1541032018047, "sessionId": 7, "userId": 3}
    song = {"artist_name": "Ada", "title": "Tide", "duration": 200.5, "song_id": "S1",
            "artist_id": "A1", "year": 1999}
    for name, row, schema in (("listen_events", play, STAGING_EVENTS),
                              ("song_meta", song, STAGING_SONGS)):
        rows = [tuple(row.get(f.name) for f in schema.fields)]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("plan, rows", [
    (quality.check_foreign_key, 4), (reports.songplays_star_view, 1),
    (reports.weekly_artist_plays, 1)])
def test_plan_reads_the_matched_fact(spark, landed, plan, rows):
    found = plan(spark, landed)
    planned = found._jdf.queryExecution().optimizedPlan().toString()
    # The length of a play is used by the match alone.
    used = [line for line in planned.splitlines() if "Relation [" not in line]
    assert not re.search(r"\blength#", "\n".join(used))
    assert found.count() == rows
