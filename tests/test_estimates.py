"""Reports without exact SQL: error bounds, brute-force PageRank, model outputs."""

from __future__ import annotations

import bisect
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from starmart.plans import approx_reports, graph_reports
from tests.compare import duckdb_rows
from tests.conftest import data_dir

SOURCE = "sf0.01"

FACT_SQL = """
SELECT DISTINCT make_timestamp((e.ts // 1000) * 1000000) AS start_time,
       CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId, e.location, e.userAgent
FROM listen_events e JOIN song_meta s
  ON e.artist = s.artist_name AND e.song = s.title AND e.length = s.duration
WHERE e.page = 'NextSong'
"""


def test_distinct_listeners_within_five_percent(spark):
    _, exact = duckdb_rows(data_dir(SOURCE), f"SELECT song_id, count(DISTINCT user_id) FROM ({FACT_SQL}) GROUP BY 1")
    got = {r.song_id: r.listeners for r in
           approx_reports.approx_distinct_listeners(spark, data_dir(SOURCE)).collect()}
    assert set(got) == {s for s, _ in exact}
    for song, n in exact:
        assert (got[song] == 0) if n == 0 else abs(got[song] - n) <= 0.05 * n


def test_daily_users_within_five_percent(spark):
    _, exact = duckdb_rows(data_dir(SOURCE), """
        SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT userId)
        FROM listen_events WHERE userId <> '' GROUP BY 1""")
    got = {r.day: r.users for r in approx_reports.approx_daily_active_users(spark, data_dir(SOURCE)).collect()}
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark):
    _, pairs = duckdb_rows(data_dir(SOURCE), """
        SELECT artist, song, count(*) FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2""")
    n = sum(c for _, _, c in pairs)
    got = {(r.artist, r.song): r.plays for r in approx_reports.approx_top_songs(spark, data_dir(SOURCE)).collect()}
    exact = {(a, s): c for a, s, c in pairs}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(v - exact[p]) <= 0.005 * n for p, v in got.items())


def test_length_quantile_ranks(spark):
    _, values = duckdb_rows(data_dir(SOURCE), """
        SELECT length FROM listen_events WHERE page = 'NextSong' AND length IS NOT NULL""")
    xs = sorted(v for (v,) in values)
    n = len(xs)
    got = {r.p: r.length for r in approx_reports.approx_length_quantiles(spark, data_dir(SOURCE)).collect()}
    assert sorted(got) == approx_reports.QUANTILES
    for p, v in got.items():
        # With ties a value covers the ranks from (count below) to (count at
        # or below); some rank in that range must be within 0.001 n of p n.
        below, at_or_below = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v)
        assert v in xs
        assert below - 0.001 * n <= p * n <= at_or_below + 0.001 * n


def test_transition_rank_is_the_pagerank_fixed_point(spark):
    _, plays = duckdb_rows(data_dir("sf0.001"), """
        SELECT DISTINCT ON (file_path, line_no) sessionId, ts, itemInSession, file_path, line_no,
               artist, song
        FROM listen_events WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL""")
    plays.sort(key=lambda r: (r[0], r[1], r[2], r[3], r[4]))
    nodes = sorted({(r[5], r[6]) for r in plays})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b in zip(plays, plays[1:]):
        if a[0] == b[0]:
            m[index[(b[5], b[6])], index[(a[5], a[6])]] += 1
    out = m.sum(axis=0)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, rank / np.where(out > 0, out, 1), 0)
        rank = 0.15 / n + 0.85 * (m @ spread + rank[out == 0].sum() / n)
    got = {(r.artist, r.song): r.rank for r in
           graph_reports.song_transition_rank(spark, data_dir("sf0.001")).collect()}
    assert set(got) == set(nodes)
    for node, i in index.items():
        assert got[node] == pytest.approx(rank[i], abs=1e-9)
