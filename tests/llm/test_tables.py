"""Operators over whole tables, compared with brute force on made-up rows."""

from __future__ import annotations

import os
import random
import uuid

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import exact_dedup, jaccard_join, warc
from starmart.session import materialize


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, kept int")


def test_exact_copies(spark):
    texts = [None, "", "a", "A", "a", "a ", "a"] + ["hot"] * 300 + [f"t{i}" for i in range(50)]
    got = exact_dedup.mark_duplicates(_docs(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        same = [i for i, t in enumerate(texts) if (t or "") == (texts[r.doc_id] or "")]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
    assert exact_dedup.mark_duplicates(_docs(spark, [])).count() == 0


def test_directory_doubles_until_buckets_fit():
    sizes = np.array([1, 1, 1, 1, 9, 1, 1, 1])
    assert exact_dedup.bucket_of_slot(sizes, 100).tolist() == [0] * 8
    assert exact_dedup.bucket_of_slot(sizes, 4).tolist() == [0, 0, 0, 0, 4, 5, 6, 6]


def _classes(texts, size, percent):
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        width = min(size, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set())
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [(len(s), root(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_classes_equal_brute_force(spark, monkeypatch, size, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK", 20)  # several blocks in a class
    rng = random.Random(size)
    words = [f"w{i}" for i in range(300)]
    passage = rng.choices(words, k=40)
    texts = [None, "", "one", "One", "one two"]
    for family in range(12):
        base = rng.choices(words, k=rng.choice([12, 60, 150])) + passage * (family % 2)
        for _ in range(rng.choice([1, 3, 60])):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    want = _classes(texts, size, percent)
    got = jaccard_join.similar_classes(_docs(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == dict(enumerate(want))


def test_archives_round_trip_in_any_ranges(spark, scratch_dir):
    rng = random.Random(4)
    payloads = [b"", b"x", warc.MAGIC * 50, rng.randbytes(300_000)] + [rng.randbytes(900) for _ in range(60)]
    rows = [(i, f"http://a/{i} b", payloads[i % len(payloads)]) for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, payload binary")
    archives = warc.write_archives(warc.mark_revisits(pages, min_bytes=1),
                                   f"file://{scratch_dir}/{uuid.uuid4().hex}")
    for step in (1000, 1 << 22):
        got = {int(r.page_id): r for r in warc.read_archives(archives, step).collect()}
        assert len(got) == 100
        for i, _, payload in rows:
            later = i + len(payloads) if payload and i + len(payloads) < 100 else None
            r = got[i]
            assert r.payload_bytes == len(payload)
            assert r.refers_to == (None if later is None else str(later))
            assert (r.payload is None) if later else bytes(r.payload) == payload


def test_look_alike_bytes_are_no_record(scratch_dir):
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    record = warc.record(1, None, b"payload", None, "2020-01-01T00:00:00Z")
    with open(path, "wb") as f:
        f.write(warc.MAGIC + b"junk" + record + warc.MAGIC)
    with fs.LocalFileSystem().open_input_file(path) as source:
        found = list(warc.scan_range(warc.BlockReader(source), 0, 1 << 20))
    assert [warc.parse(c)["payload"] for c in found] == [b"payload"]


def test_different_texts_with_one_key_are_chained(spark):
    texts = ["a", "b", "a", "c", None, "b", "b"]
    got = exact_dedup.mark_duplicates(_docs(spark, texts), key=F.lit(7).cast("bigint")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {
        0: (2, 2), 1: (6, 3), 2: (2, 2), 3: (3, 1), 4: (4, 1), 5: (6, 3), 6: (6, 3)}
    rows = _docs(spark, texts[:4]).select("doc_id", F.lit(7).cast("bigint").alias("key"), "text")
    index = exact_dedup.build_index(rows, exact_dedup.directory(rows, 1)).collect()
    assert sorted(r.chain for r in index) == [1, 2, 3]


def test_repeated_and_missing_ids_keep_their_links(spark):
    base = [f"w{i}" for i in range(60)]
    near = [" ".join(base[:i] + ["x"] + base[i + 1:]) for i in (0, 59)]
    rows = [(5, "quite another text"), (5, near[0]), (8, near[1]), (None, " ".join(base)), (None, "alone"),
            (None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = jaccard_join.similar_classes(docs, 3, 80).collect()
    assert sorted(map(str, got)) == sorted(map(str, [
        Row(doc_id=5, n_shingles=1, component_id=5), Row(doc_id=5, n_shingles=58, component_id=5),
        Row(doc_id=8, n_shingles=58, component_id=5), Row(doc_id=None, n_shingles=58, component_id=5),
        Row(doc_id=None, n_shingles=1, component_id=None), Row(doc_id=None, n_shingles=0, component_id=None)]))


def test_pipeline_stages_keep_one_of_each_text(spark):
    draw = random.Random(9)

    def text():
        return " ".join(draw.choices(["the", "house", "was", "old", "and", "stood", "by", "river"], k=80))

    one, two = text(), text()
    near = one.rsplit(" ", 1)[0] + " end"
    rows = [(1, one), (1, one), (None, one), (None, two), (2, near), (3, None), (3, "12 34")]
    docs = materialize(spark.createDataFrame(
        [(*r, "en", "s", 0, 7) for r in rows],
        "doc_id bigint, text string, lang string, source string, n_chars bigint, kept int"))
    stages = dict(corpus_pipeline.STAGES)
    known = materialize(stages["language_id"](spark, docs, ""))
    assert known.columns == docs.columns and known.count() == 5
    exact = materialize(stages["exact_dedup"](spark, known, ""))
    assert sorted(r.text for r in exact.collect()) == sorted([one, two, near])
    left = stages["jaccard_join"](spark, exact, "").collect()
    assert len(left) == 2 and two in {r.text for r in left}
