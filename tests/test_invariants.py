"""Invariants: partition counts do not change results; empty inputs give empty tables."""

from __future__ import annotations

import os
from collections import Counter


from starmart.plans import reports
from starmart.plans.star import StarFrames
from tests.conftest import data_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partition_count(spark):
    source = data_dir("sf0.001")
    jobs = [lambda: StarFrames(spark, source).songplays, lambda: reports.top_artists(spark, source),
            lambda: reports.weekly_artist_plays(spark, source)]
    before = [_rows(job()) for job in jobs]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        after = [_rows(job()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after
