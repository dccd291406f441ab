"""Physical plans: pushdown, pruning, no shuffle where the layout avoids it."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans import log_reports, reports
from starmart.plans.star import StarFrames
from starmart.schema import TableSpec
from starmart.sources.warehouse import Warehouse
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_play_filter_and_columns_reach_the_scan(spark):
    text = plan(StarFrames(spark, data_dir("sf0.001")).songplays)
    scan = next(line for line in text.splitlines() if "listen_events" in line)
    assert "EqualTo(page,NextSong)" in scan
    assert "registration" not in scan and "firstName" not in scan


def test_writers_of_a_hot_artist_follow_the_size(spark):
    # Made-up rows that all belong to one artist, so to one bucket.
    spec = TableSpec("plays", T.StructType.fromDDL("artist_id string, n bigint"), bucket_by="artist_id")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64k")
    try:
        files = []
        for rows in (100, 200_000):
            wh = Warehouse.fresh(spark)
            wh.write(spec, spark.range(0, rows, 1, 8).select(
                F.lit("A1").alias("artist_id"), F.xxhash64("id").alias("n")))
            assert wh.read("plays").count() == rows
            files.append(len(wh.read("plays", bucketed=False).inputFiles()))
    finally:
        spark.conf.set(setting, before)
    assert files[0] == 1 and files[1] >= 4


def test_top_k_does_not_sort_globally(spark):
    text = plan(reports.top_songs(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text


@pytest.mark.parametrize("job", [reports.top_songs, reports.songplays_star_view,
                                 reports.table_row_counts, log_reports.level_changes,
                                 log_reports.session_summary, log_reports.match_rate_by_day])
def test_core_plans_stay_in_the_jvm(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_hot_user_is_split_by_chunk(spark):
    text = plan(log_reports.level_changes(spark, data_dir("sf0.001")))
    assert "hashpartitioning(user_id#" in text and "_chunk" in text
