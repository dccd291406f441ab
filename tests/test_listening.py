"""Reports over listening histories, compared with sequential versions on made-up lines."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from starmart.operators.running import Running, with_running
from starmart.plans import listening
from starmart.sources.landed import landed_table
from tests.conftest import data_dir


@pytest.mark.parametrize("own_row", [False, True])
def test_running_values_equal_a_sequential_scan(spark, own_row):
    draw = random.Random(own_row)
    # One group holds most rows; ties in the first order column are broken by the second.
    rows = [(draw.choice("aaaaab"), draw.randrange(500), i, draw.choice([None, 1, 2, 3]))
            for i in range(1500)]
    table = spark.createDataFrame(rows, "g string, t int, i int, v int")
    values = {k: Running(k, F.col("v")) for k in ("last", "max", "sum")}
    got = {r.i: (r["last"], r["max"], r["sum"]) for r in with_running(
        table, ["g"], ["t", "i"], F.floor(F.col("t") / 40), values, own_row).collect()}
    for group in "ab":
        seen = []
        for _, _, i, v in sorted((r for r in rows if r[0] == group), key=lambda r: r[1:3]):
            held = [x for x in [*seen, v][:len(seen) + own_row] if x is not None]
            assert got[i] == ((held[-1], max(held), sum(held)) if held else (None,) * 3)
            seen.append(v)


def test_funnel_equals_a_search_over_all_visits(spark):
    draw, hour = random.Random(2), 3_600_000
    pages = ["Home", "Upgrade", "Submit Upgrade", "NextSong"]
    rows = [(str(u), draw.choice(pages), draw.randrange(60) * hour) for u in range(300)
            for _ in range(draw.randrange(1, 7))]
    got = {str(r.user_id): (r.steps, r.submitted) for r in listening.upgrade_funnel_of(
        spark.createDataFrame(rows, "userId string, page string, ts bigint"))
        .select("*", F.unix_millis("submitted_at").alias("submitted")).collect()}
    for user in {r[0] for r in rows}:
        times = [[t for u, p, t in rows if (u, p) == (user, page)] for page in pages[:3]]
        chains = {k: [c for c in product(*times[:k]) if list(c) == sorted(set(c)) and c[-1] - c[0] <= 24 * hour]
                  for k in (1, 2, 3)}
        steps = max([k for k, found in chains.items() if found], default=0)
        assert got[user] == (steps, min((c[2] for c in chains[3]), default=None))


def test_cube_estimates_are_within_five_percent(spark):
    source = data_dir("sf0.1")
    log = landed_table(spark, source, "listen_events").filter("page = 'NextSong' and userId != ''").select(
        F.to_date(F.timestamp_millis("ts")).alias("day"), "level", "location", "userId")
    exact = {}
    for chosen in product([True, False], repeat=3):
        names = [n for n, c in zip(("day", "level", "location"), chosen, strict=True) if c]
        for r in log.groupBy(*names).agg(F.countDistinct("userId").alias("n")).collect():
            exact[(",".join(names), *[r[n] if n in names else None for n in ("day", "level", "location")])] = r.n
    got = {tuple(r)[:4]: r.listeners for r in listening.listener_cube(spark, source).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_empty_logs_give_empty_reports(spark):
    log = landed_table(spark, data_dir("sf0.001"), "listen_events").limit(0)
    for report in (listening.play_context_of, listening.session_gaps_of, listening.concurrent_listeners_of,
                   listening.overlapping_sessions_of, listening.upgrade_funnel_of):
        assert report(log).count() == 0
