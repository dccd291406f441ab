"""Calendar results do not depend on the session time zone."""

from __future__ import annotations

from collections import Counter

import pytest

from starmart.plans import log_reports, reports
from starmart.plans.star import StarFrames
from tests.conftest import data_dir

JOBS = [reports.plays_by_hour, reports.plays_by_weekday, reports.daily_active_users,
        reports.weekly_artist_plays, log_reports.late_arrivals, log_reports.match_rate_by_day,
        log_reports.monthly_active_users]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_zone(spark, job):
    source = data_dir("sf0.001")
    utc = Counter(tuple(r) for r in job(spark, source).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = Counter(tuple(r) for r in job(spark, source).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_time_dimension_in_another_zone(spark):
    source = data_dir("sf0.001")
    utc = sorted(tuple(r) for r in StarFrames(spark, source).time.collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = sorted(tuple(r) for r in StarFrames(spark, source).time.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
