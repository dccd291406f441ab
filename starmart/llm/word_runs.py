"""Periodic runs of words, found with a suffix automaton and link-cut access.

A run is a stretch of words that repeats with some period and can't be made longer.
For every prefix of a text, the suffix automaton's links lead from its state over ever
shorter suffixes to the root. The states on that path are coloured with the place where
they last ended. Appending a word recolours its path, piece by piece: if a piece last
ended ``d`` words ago and holds the suffix of ``d`` words, then the last ``2 * d``
words are a square, which is extended on both sides to its run. A link-cut forest
keeps pieces of one colour together, so that a path has few of them on average.

Most text repeats nothing in a row. In a run of period ``q`` and at least
``times * q`` words, each word after the first ``q`` stands at most ``q`` words after its
last occurrence. Only stretches where that holds are searched; they hold all runs.

Defined results: NULL counts as a text without words. Repeated rows and ids are
treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import keyed_text

SPACES = r"[\x20\x09-\x0D]+"


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton: (link and length of each state, state of each prefix)."""
    moves: list[dict[int, int]] = [{}]
    link, length, prefix = [-1], [0], []
    last = 0
    for size, word in enumerate(words, 1):
        new = len(link)
        moves.append({})
        link.append(0)
        length.append(size)
        prefix.append(new)
        at = last
        while at >= 0 and word not in moves[at]:
            moves[at][word] = new
            at = link[at]
        if at >= 0:
            to = moves[at][word]
            if length[to] > length[at] + 1:
                copy = len(link)
                moves.append(dict(moves[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(word) == to:
                    moves[at][word] = copy
                    at = link[at]
                link[to] = copy
                to = copy
            link[new] = to
        last = new
    return link, length, prefix


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(end, period) of squares, each of a primitive word: ``words[end - 2 * period:end]``.

    Every run of at least two periods is met at each end from its second period on.
    """
    link, length, prefix = suffix_links(words)
    # Splay trees over the paths of one colour, ordered by length; 0 stands for no node,
    # so states are numbered from 1. ``colour`` counts for a tree's root.
    up = [0] + [i + 1 for i in link]
    length = [0, *length]
    left, right, colour = [0] * len(up), [0] * len(up), [0] * len(up)

    def splay(x: int) -> None:
        """Bring ``x`` to the root of its tree, which keeps the colour."""
        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            if inner and (left[g] == p) == (left[p] == x):
                _rotate(p, up, left, right, colour)
            elif inner:
                _rotate(x, up, left, right, colour)
            _rotate(x, up, left, right, colour)

    for end, state in enumerate(prefix, 1):
        below, x = 0, state + 1
        while x:
            splay(x)
            ended, above = colour[x], up[x]
            period = end - ended
            if ended and length[above] < period <= length[x]:
                yield end, period
            if right[x]:
                colour[right[x]] = ended  # the rest of the path becomes its own tree
            right[x] = below
            below, x = x, above
        colour[below] = end


def _rotate(x: int, up: list, left: list, right: list, colour: list) -> None:
    p = up[x]
    g = up[p]
    if left[p] == x:
        left[p] = moved = right[x]
        right[x] = p
    else:
        right[p] = moved = left[x]
        left[x] = p
    if moved:
        up[moved] = p
    if g:
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
    up[x], up[p] = g, x
    colour[x] = colour[p]


def stretches(back: np.ndarray, least: int, times: int) -> list[tuple[int, int]]:
    """Parts of a text that hold all its runs, from each word's distance to its last copy.

    ``back`` exceeds the text's length where a word has no earlier copy.
    """
    found, largest = [], 1
    breaks = np.concatenate([[-1], np.flatnonzero(back > 1), [len(back)]])
    while True:
        # Periods from largest // 2 + 1 to largest.
        need = max((times - 1) * (largest // 2 + 1), least - largest)
        held = np.flatnonzero(np.diff(breaks) > need)
        found += [(max(breaks[i] + 1 - largest, 0), breaks[i + 1]) for i in held]
        if largest * times >= len(back):
            break
        largest *= 2
        inner = breaks[1:-1]
        breaks = np.concatenate([[-1], inner[back[inner] > largest], [len(back)]])
    merged: list[list[int]] = []
    for start, end in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], int(end))
        else:
            merged.append([int(start), int(end)])
    return [(start, end) for start, end in merged]


def runs_of(words: np.ndarray, back: np.ndarray, least: int, times: int
            ) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of at least ``times`` periods and ``least`` words.

    ``words`` are numbers that are equal for equal words; ``back`` is as in ``stretches``.
    """
    found = []
    for start, stop in stretches(back, least, times):
        part = words[start:stop].tolist()
        known: dict[int, int] = {}  # period -> end of its last run
        for end, period in squares(part):
            if known.get(period, 0) >= end:
                continue
            first = end - 2 * period
            while first and part[first - 1] == part[first - 1 + period]:
                first -= 1
            while end < len(part) and part[end] == part[end - period]:
                end += 1
            known[period] = end
            if end - first >= max(least, times * period):
                found.append((start + first, end - first, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def distances_back(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How far back each word's last copy in its text is; at least the count of all words
    where there is none. ``sizes`` are the counts of words of the texts in ``words``."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(words, kind="stable")
    same = (np.diff(words[order]) == 0) & (np.diff(text[order]) == 0)
    back = np.full(len(words), len(words) + 1)
    back[order[1:][same]] = np.diff(order)[same]
    return back


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6,
              times: int = 4) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``.

    ``runs`` holds each run of at least ``times`` periods and ``least`` words as (start,
    length, period), in words from 0, by start and then period. ``collapsed`` is the text
    without the words that any run repeats, joined by single spaces.
    """
    rows = keyed_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    places = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                split = pc.split_pattern_regex(part.column("text"), SPACES)
                words, owners = split.flatten(), pc.list_parent_indices(split)
                real = pc.greater(pc.binary_length(words), 0)  # none before or after outer spaces
                words, owners = words.filter(real), owners.filter(real).to_numpy()
                sizes = np.bincount(owners, minlength=part.num_rows)
                ends = np.cumsum(sizes)
                numbers = words.dictionary_encode().indices.to_numpy()
                back = distances_back(numbers, sizes)
                keep, runs = np.ones(len(words), bool), []
                for first, end in zip(ends - sizes, ends, strict=True):
                    runs.append([])
                    for start, length, period in runs_of(numbers[first:end], back[first:end], least, times):
                        keep[first + start + period:first + start + length] = False
                        runs[-1].append({"start": start, "length": length, "period": period})
                kept = np.concatenate([[0], np.cumsum(np.bincount(owners[keep], minlength=len(sizes)))])
                collapsed = pc.binary_join(pa.ListArray.from_arrays(
                    pa.array(kept, pa.int32()), words.filter(pa.array(keep))), " ")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(runs, places), collapsed],
                    ["doc_id", "runs", "collapsed"])

    return rows.mapInArrow(run, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, "
                                "period: bigint>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One line per text of ``find_runs``: its longest run, and digests of runs and text."""
    longest = F.get(F.array_sort("runs", lambda a, b: F.when(
        a["length"] != b["length"], F.sign(b["length"] - a["length"])).when(
        a["start"] != b["start"], F.sign(a["start"] - b["start"])).otherwise(
        F.sign(a["period"] - b["period"])).cast("int")), F.lit(0))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")),
        F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "longest.length",
        "longest.period", F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
