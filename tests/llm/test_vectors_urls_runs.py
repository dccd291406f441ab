"""Vector clusters, URL verdicts and word runs, compared with plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from starmart.llm import centroid_clusters, url_filter, warc, word_runs


def _plain_clusters(rows, clusters, rounds):
    """(cluster, squared distance) of each row by comparing every centroid."""
    vectors = np.array([[math.floor(1024 * x) for x in v] for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: (
        hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), vectors[i].tolist()))
    points = vectors[order[:clusters]]
    for left in range(rounds, -1, -1):
        apart = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if left:
            points = np.array([vectors[nearest == i].sum(axis=0) // (nearest == i).sum()
                               if (nearest == i).any() else p for i, p in enumerate(points)])
    return list(zip(nearest.tolist(), apart.min(axis=1).tolist(), strict=True)), points


@pytest.mark.parametrize("count", [1, 5, 400])
def test_clusters_equal_full_comparison(spark, count):
    draw = np.random.default_rng(count)
    centres = draw.normal(0, 3, (6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(0, 1, 8)).tolist()) for i in range(count)]
    rows += [(1000 + i, [0.5] * 8) for i in range(count // 2)]  # many equal vectors
    unusable = [(2000, None), (2001, [1.0] * 7), (2002, [1.0] * 7 + [None]), (2003, []),
                (2004, [math.nan] + [0.0] * 7), (2005, [math.inf] + [0.0] * 7), (2006, [1e9] * 8)]
    table = spark.createDataFrame([(*r, 1) for r in rows + unusable],
                                  "vec_id bigint, embedding array<double>, cluster int")
    got, points = centroid_clusters.cluster_vectors(table, size=8, rounds=4)
    want, want_points = _plain_clusters(rows, 8, 4)
    assert points.tolist() == want_points.tolist()
    assert {r.id: (r.cluster, r.distance) for r in got.collect()} == dict(
        zip([i for i, _ in rows], want, strict=True))


def test_no_vectors_give_no_clusters(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert centroid_clusters.cluster_vectors(table)[0].collect() == []


def test_bounds_hold_and_leave_out_centroids():
    draw = np.random.default_rng(1)
    vectors = draw.integers(-900, 900, (500, 16))
    points = vectors[:8]
    simplex = centroid_clusters.Simplex(points)
    moved = points + draw.integers(-20, 20, points.shape)
    centroids = centroid_clusters.Centroids(moved, simplex.apexes(moved))
    possible = centroids.possible(simplex.apexes(vectors))
    apart = ((vectors[:, None] - moved[None]) ** 2).sum(axis=2)
    assert possible[np.arange(len(vectors)), apart.argmin(axis=1)].all()
    assert possible.mean() < 0.7


def test_url_parts_and_rules(spark):
    cases = {  # url: (host, path, rule)
        None: ("", "", None), "": ("", "", None), "no scheme/a": ("", "", None),
        "http://News.Example.ORG/ES/a?b": ("news.example.org", "/ES/a", "org/"),
        "http://example.org/es/a#b": ("example.org", "/es/a", "example.org/es/"),
        "http://a.example.org/en/12": ("a.example.org", "/en/12", "example.org/en/1"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "http://x.org": ("x.org", "", None), "http://x.org?/a": ("x.org", "", None),
        "http://x.com/fr/http://y": ("x.com", "/fr/http://y", "com/fr/"),
        "http://É.com/de/\n1": ("É.com", "/de/\n1", "com/de/"),
    }
    # ``prediction`` and ``verdict`` are columns that the judgement also uses.
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(cases)],
                                  "page_id bigint, url string, verdict string, prediction int")
    got = url_filter.judge(url_filter.url_parts(pages), None, url_filter.RULES).collect()
    verdicts = dict(url_filter.RULES) | {None: "allow"}
    assert {r.url: (r.host, r.path, r.rule) for r in got} == cases
    assert all(r.verdict == verdicts[r.rule] for r in got)


def test_trees_judge_unseen_hosts(spark):
    draw = random.Random(3)

    def name(size):
        return "".join(draw.choices("aeiounrst", k=size))

    rows = []
    for i in range(1500):  # made-up hosts: unwanted ones join two words with a hyphen
        word = draw.choice(["casino", "pills", name(6)])
        unwanted = i % 5 == 0
        host = f"{word}-{name(3)}" if unwanted else f"{name(7)}"
        rows.append((i, f"http://{host}.example/{draw.choice("ab")}/{i:04}", int(unwanted)))
    table = spark.createDataFrame(rows, "page_id bigint, url string, unwanted int")
    urls = url_filter.url_parts(table.where("page_id < 1000 and (unwanted = 0 or "
                                            "url like '%casino%' or url like '%pills%')"))
    model = url_filter.train(url_filter.label_by_host(urls, url_filter.UNWANTED_WORDS))
    judged = url_filter.judge(url_filter.url_parts(table.where("page_id >= 1000")), model, [])
    unwanted = {i for i, _, label in rows if label}
    right = [(r.verdict == "block") == (r.page_id in unwanted) for r in judged.collect()]
    assert sum(right) >= 0.97 * len(right)


def test_url_scoring_stays_on_the_jvm(spark):
    urls = url_filter.url_parts(spark.createDataFrame(
        [(i, f"http://{'ads-x' if i % 2 else 'news'}.com/{i}") for i in range(60)],
        "page_id bigint, url string"))
    model = url_filter.train(url_filter.label_by_host(urls, ["ads"]))
    plan = url_filter.judge(urls, model, [])._jdf.queryExecution().executedPlan().toString()
    assert model and "Python" not in plan and "Arrow" not in plan
    assert url_filter.train(url_filter.label_by_host(urls, ["none"])) is None


def _plain_runs(words, least, times):
    """All runs by comparing the text with itself at every distance."""
    count, found = len(words), []
    for period in range(1, count // times + 1):
        at = period
        while at < count:
            end = at
            while end < count and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            smaller = any(all(words[start + k] == words[start + k - q] for k in range(q, length))
                          for q in range(1, period))
            if end > at and length >= max(least, times * period) and not smaller:
                found.append((start, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least, times", [(6, 4), (2, 2), (4, 3)])
def test_runs_equal_comparison_at_every_distance(least, times):
    draw = random.Random(times)
    for _ in range(700):
        signs = draw.choice([1, 2, 3, 6])
        words = [draw.randrange(signs) for _ in range(draw.randrange(60))]
        if words and draw.random() < 0.5:  # a periodic ending
            at, period = draw.randrange(len(words)), draw.randrange(1, 9)
            words = (words[:at] + words[at:at + period] * 20)[:len(words)]
        numbers = np.array(words, int)
        back = word_runs.distances_back(numbers, np.array([len(words)]))
        assert word_runs.runs_of(numbers, back, least, times) == _plain_runs(words, least, times)


def test_repeated_words_collapse(spark):
    texts = {None: (0, ""), "": (0, ""), " \t ": (0, ""), "a b  c": (0, "a b c"),
             " ".join(["go"] * 70_000): (1, "go"), "so a b a b a b a b a end": (1, "so a b end"),
             "x x x x x": (0, "x x x x x"), "x x x x x x y y y y y y": (2, "x y")}
    docs = spark.createDataFrame([(i % 3 or None, t, 1) for i, t in enumerate(texts)],
                                 "doc_id int, text string, runs int")
    got = word_runs.find_runs(docs).collect()
    assert [(len(r.runs), r.collapsed) for r in got] == list(texts.values())
    last = word_runs.summarize_runs(word_runs.find_runs(docs)).collect()[-1]
    assert (last.start, last.length, last.period, last.exponent_milli) == (0, 6, 1, 6000)
    assert last.runs_sha256 == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert word_runs.find_runs(docs.limit(0)).count() == 0


def test_many_tasks_read_small_ranges(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "u", bytes(str(i) * 50, "ascii")) for i in range(2000)],
                                  "page_id bigint, url string, payload binary")
    archives = warc.write_archives(warc.mark_revisits(pages), f"file://{scratch_dir}/ranges")
    records = warc.read_archives(archives, range_bytes=2000)
    assert records.count() == 2000
    assert records.rdd.getNumPartitions() > 20
