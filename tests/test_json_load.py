"""Loading JSON deliveries: typing rules, failures, quarantine, nested folders."""

from __future__ import annotations

import json
import os

import pytest

from starmart.schema import LOG_LINES, STAGING_EVENTS
from starmart.sources.files import read_log_files

PATHS = [f"$['{f.name}']" for f in STAGING_EVENTS.fields]


def _line(**values):
    # A made-up log record; ``...`` as a value drops the key.
    base = {"artist": "Ana", "auth": "Logged In", "firstName": "F", "gender": "F",
            "itemInSession": 0, "lastName": "L", "length": 100.5, "level": "free",
            "location": "Town", "method": "PUT", "page": "NextSong",
            "registration": 1540000000000.0, "sessionId": 1, "song": "One", "status": 200,
            "ts": 1541903636100, "userAgent": "agent", "userId": "39"}
    base.update(values)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def _lines(spark, texts):
    rows = [("log_data/2018/11/2018-11-11-events-000.json", i + 1, None, t)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LOG_LINES)


@pytest.mark.parametrize("broadcast_bytes", [1 << 25, 0])
def test_line_numbers_of_a_file_read_in_many_splits(spark, scratch_dir, broadcast_bytes):
    folder = os.path.join(scratch_dir, f"split_log_{broadcast_bytes}")
    root = os.path.join(folder, "log_data", "2018", "11")
    os.makedirs(root)
    texts = [_line(ts=1541903636100 + i, userId=str(i)) for i in range(300)]
    texts[17] = ""                                   # a blank line keeps its number
    with open(os.path.join(root, "2018-11-12-events.json"), "w") as f:
        f.write("\n".join(texts) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_log_files(spark, folder, broadcast_bytes)
        read = spark.read.option("recursiveFileLookup", "true").text(folder)
        assert read.rdd.getNumPartitions() > 5
        if broadcast_bytes:
            assert lines.rdd.getNumPartitions() > 5
        got = {r.line_no: r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {i + 1: t for i, t in enumerate(texts) if t}
    assert got == expected
