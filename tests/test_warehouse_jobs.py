"""Whole-warehouse jobs: constraints, reruns, appends, incremental and merge loads."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from starmart.plans import  star
from starmart.schema import ARTISTS_SPEC
from starmart.sources.landed import LandedSources
from starmart.sources.warehouse import Warehouse
from tests.conftest import data_dir

SMALL = "sf0.001"


def _rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_fact_write_fails_on_null_song_id(spark):
    # The odd tables hold plays that match catalog rows without ids.
    with pytest.raises(Exception, match="NULL in required column songplays"):
        star.build_songplays(spark, data_dir("odd"))


def test_songs_write_fails_on_null_title(spark):
    with pytest.raises(Exception, match="NULL in required column songs"):
        star.build_songs(spark, data_dir("odd"))


def test_time_dimension_reads_the_stored_fact(spark):
    wh = Warehouse.fresh(spark)
    time = star.build_time(spark, data_dir(SMALL), warehouse=wh)
    fact_times = {r[0] for r in wh.read("songplays").select("start_time").distinct().collect()}
    assert {r.start_time for r in time.collect()} == fact_times
    assert time.filter(F.col("weekday").isNull()).count() == 0


def test_user_merges_do_not_depend_on_batches(spark):
    from starmart.plans.user_tables import (
        CURRENT_COLUMNS, merge_current_users, merge_level_history,
    )
    log = LandedSources(spark, data_dir(SMALL)).listen_events()
    one = Warehouse.fresh(spark)
    current_once = _rows(merge_current_users(one, log), CURRENT_COLUMNS)
    history_once = _rows(merge_level_history(one, log))
    # Later files first, then the earlier ones: late rows reach the tables last.
    late_first = Warehouse.fresh(spark)
    cut = F.col("file_path") >= "log_data/2018/11/2018-11-20"
    for part in (log.filter(cut), log.filter(~cut)):
        current = merge_current_users(late_first, part)
        history = merge_level_history(late_first, part)
    assert _rows(current, CURRENT_COLUMNS) == current_once
    assert _rows(history) == history_once


def test_bucket_count_follows_the_size_of_the_log(spark):
    wh = Warehouse.fresh(spark)
    assert wh.buckets == 16
    spark.range(20000).write.saveAsTable(wh.qualified("log"))
    assert wh.fit_buckets("log") == 16
    assert wh.fit_buckets("log", bucket_bytes=wh.size_in_bytes("log") // 33) == 64
    rows = spark.createDataFrame([("AR1", "Ana", None, None, None)], ARTISTS_SPEC.schema)
    wh.write(ARTISTS_SPEC, rows)
    later = Warehouse(spark, wh.database)              # takes over the stored count
    later.write(ARTISTS_SPEC, rows, mode="append")
    assert later.buckets == 64 and later.read("artists").count() == 2
    assert Warehouse(spark, wh.database, buckets=8).fit_buckets("log", bucket_bytes=1) == 8
