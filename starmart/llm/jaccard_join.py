"""Exact n-gram Jaccard join: which documents share nearly all their word shingles.

Linked documents are returned as classes (connected components), never as pairs.

1. Documents with equal shingle sets fall together by a digest of the set.
2. A partner must hold nearly all shingles of a document. So a document is alone
   as soon as it has more shingles found nowhere else than it may miss. Counting a
   quarter of the shingle space, the same for all documents, settles most of them.
3. The same is asked of the rest again, among themselves and for whole sets. What
   remains has its shingles ordered from rare to frequent. Linked documents must
   share one of their few rarest, which gives loose classes.
4. Within a class the token-group matrix decides: similar documents form groups,
   a group keeps the union of its shingles, and a document looks into a group only
   if it shares enough with that union. Whoever is linked already is not compared
   again. A large class is dealt out in pairs of blocks.

Steps 2 and 3 only rule out what cannot be linked; links are always decided on
whole sets of 64-bit shingle hashes.

Defined results: NULL and wordless texts have no shingles and are linked with
nothing; a text with fewer words than a shingle is one shingle. A row that repeats
an id counts like any other row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import keyed_text, map_rows, read_table
from starmart.operators.graph import connected_components
from starmart.session import materialize

ZONE_BITS = 2  # shingles whose hash starts with so many zero bits are counted first
BLOCK = 1000  # documents of a class compared in one task, times two
GROUP = 32  # documents in a group of the token-group matrix
BROADCAST_ROWS = 2_000_000  # ids sent to all tasks; more are joined by shuffle


class _Words(dict):
    """64-bit hashes of words, forgotten when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_words = _Words()


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes (uint64) of the whole text, A-Z lower-cased."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:len(words) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def may_miss(size, percent: int):
    """Most shingles of a set that a linked partner can lack."""
    return size - -(-size * percent // 100)


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect exactly the sets linked directly or through others.

    At most one link per set is returned: a spanning forest, not all pairs.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i][:4].tolist())  # alike sets side by side
    sizes = np.array([len(sets[i]) for i in order])
    _, tokens, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True,
                                  return_counts=True)
    owner = np.repeat(np.arange(len(order)), sizes)
    shared = counts[tokens] > 1  # the others cannot be common to two sets
    tokens, owner = tokens[shared], owner[shared]
    ends = np.searchsorted(owner, np.arange(len(order) + 1))
    groups = [np.arange(g, min(g + GROUP, len(order))) for g in range(0, len(order), GROUP)]
    unions = [np.unique(tokens[ends[g[0]]:ends[g[-1] + 1]]) for g in groups]
    union_tokens = np.concatenate(unions)
    union_group = np.repeat(np.arange(len(groups)), [len(u) for u in unions])
    held = np.zeros(len(counts), bool)
    waiting, links = np.ones(len(order), bool), []
    for seed in range(len(order)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        stack = [seed]
        while stack:
            query = stack.pop()
            own = tokens[ends[query]:ends[query + 1]]
            need = sizes[query] - may_miss(sizes[query], percent)
            if len(own) < need:
                continue
            held[own] = True
            bound = np.bincount(union_group[held[union_tokens]], minlength=len(groups))
            for g in np.flatnonzero(bound >= need):
                members = groups[g]
                if not waiting[members].any():
                    continue
                first, last = ends[members[0]], ends[members[-1] + 1]
                common = np.bincount(owner[first:last][held[tokens[first:last]]] - members[0],
                                     minlength=len(members))
                linked = waiting[members] & (
                    100 * common >= percent * (sizes[query] + sizes[members] - common))
                for member in members[linked]:
                    waiting[member] = False
                    links.append((order[query], order[member]))
                    stack.append(member)
            held[own] = False
    return links


def _suspects(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, text_hash, digest) of one row for each distinct set that may have a partner."""
    unique = (sets.select("digest", F.explode("zone").alias("token")).groupBy("token")
              .agg(F.min("digest").alias("digest"), F.max("digest").alias("other"))
              .where("digest = other").groupBy("digest").agg(F.count(F.lit(1)).alias("alone")))
    distinct = sets.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("row"), F.first("n_shingles").alias("n"))
    spare = F.expr(f"n - (n * {percent} + 99) div 100")
    return distinct.join(unique, "digest", "left").where(
        F.coalesce("alone", F.lit(0)) <= spare).select("row.*", "digest")


def _loose_classes(full: DataFrame, percent: int) -> DataFrame:
    """(digest, group_id): classes outside which nothing can be linked."""
    in_zone = F.col("token").between(0, (1 << (64 - ZONE_BITS)) - 1)
    # One row for each document with its number of shingles held by no other, and
    # one for each common shingle of the zone with its number of documents.
    tally = materialize(
        full.select("digest", F.explode("tokens").alias("token")).groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("digest"))
        .where((F.col("n") == 1) | in_zone)
        .groupBy(F.when(F.col("n") == 1, F.col("digest")).alias("digest"),
                 F.when(F.col("n") > 1, F.col("token")).alias("token"))
        .agg(F.sum("n").alias("n")))
    alone = tally.where("token is null").select("digest", F.col("n").alias("alone"))
    common = tally.where("token is not null").select("token", "n")
    kept = (full.join(alone, "digest", "left")
            .withColumn("most", F.expr(f"size(tokens) - (size(tokens) * {percent} + 99) div 100"))
            .where(F.coalesce("alone", F.lit(0)) <= F.col("most")))
    # Rarest first: shingles of the zone by count, then, where these are too few, others.
    zone = F.filter("tokens", lambda t: t.between(0, (1 << (64 - ZONE_BITS)) - 1))
    offered = kept.select("digest", "most", F.explode(
        F.when(F.size(zone) > F.col("most"), zone).otherwise(F.col("tokens"))).alias("token"))
    order = F.struct(F.when(in_zone, F.coalesce("n", F.lit(1))).otherwise(1 << 40).alias("n"), "token")
    rare = materialize(
        offered.join(common, "token", "left").groupBy("digest", "most")
        .agg(F.sort_array(F.collect_list(order)).alias("tokens"))
        .select("digest", F.explode(F.slice("tokens", F.lit(1), (F.col("most") + 1).cast("int"))).alias("t"))
        .where("t.n > 1").select("digest", "t.token"))
    hubs = (rare.groupBy("token").agg(F.min("digest").alias("hub"), F.max("digest").alias("last"))
            .where("hub < last").select("token", "hub"))
    return connected_components(rare.join(hubs, "token").select("digest", "hub"), "digest", "hub")


def _links(full: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(digest, hub) links that connect the true classes within the loose ones."""
    sizes = classes.groupBy("group_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    # Each document meets every other block of its class, or only its own if that is all.
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))
                   ).otherwise(F.transform(
                       F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: j != F.col("own")),
                       lambda j: F.struct(F.least(j, F.col("own")).alias("a"),
                                          F.greatest(j, F.col("own")).alias("b"))))
    dealt = (full.join(classes.join(sizes, "group_id").withColumn("own", own), "digest")
             .select("group_id", F.explode(pairs).alias("pair"), "digest", "tokens"))
    kind = full.schema["digest"].dataType.simpleString()

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("digest")
        found = link_sets([np.sort(np.array(t, np.int64).view(np.uint64))
                           for t in table.column("tokens").to_pylist()], percent)
        return pa.table({"digest": ids.take(pa.array([j for _, j in found], pa.int64())),
                         "hub": ids.take(pa.array([i for i, _ in found], pa.int64()))})

    return dealt.groupBy("group_id", "pair").applyInArrow(link, f"digest {kind}, hub {kind}")


def similar_classes(docs: DataFrame, size: int, percent: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents link when their common shingles of ``size`` words are at least
    ``percent`` of all shingles in either; component_id is the smallest id that is
    reachable by links.
    """
    # Ids may repeat or be NULL: inside, a distinct set of shingles goes by its digest, and
    # a row by its id and text.
    rows = keyed_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def describe(doc_id, text, text_hash):
        sets = [shingles(t, size) for t in text]
        return {"doc_id": doc_id, "text_hash": text_hash, "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets],
                "zone": [s[:np.searchsorted(s, np.uint64(1 << (64 - ZONE_BITS)))].view(np.int64)
                         for s in sets]}

    sets = materialize(map_rows(rows, f"doc_id {kind}, text_hash bigint, n_shingles bigint, digest bigint, "
                                "zone array<bigint>", describe))
    suspects = materialize(_suspects(sets, percent))
    few = suspects.count() <= BROADCAST_ROWS
    chosen = (F.broadcast(suspects) if few else suspects).alias("chosen")
    full = materialize(map_rows(
        rows.alias("row").join(chosen, F.expr("row.text_hash = chosen.text_hash AND row.doc_id <=> chosen.doc_id"))
        .select("digest", "text"),
        "digest bigint, tokens array<bigint>",
        lambda digest, text: {"digest": digest, "tokens": [
            shingles(t, size).view(np.int64) for t in text]}).dropDuplicates(["digest"]))
    links = materialize(_links(full, _loose_classes(full, percent), percent))
    classes = connected_components(links.union(links.select("hub", "hub")), "digest", "hub")
    members = (sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("least"))
               .join(classes, "digest", "left"))
    named = members.where("group_id is not null").groupBy("group_id").agg(F.min("least").alias("first"))
    members = members.join(named, "group_id", "left").select(
        "digest", F.coalesce("first", "least").alias("component_id"))
    return sets.join(members, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def group_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of documents that share 90% of their three-word shingles."""
    return similar_classes(read_table(spark, source_dir, "documents"), size=3, percent=90)
