"""Exact de-duplication with an extendible-hash index on shared files.

Every text has a 64-bit hash key. A directory maps the leading bits of a key to
a bucket. It starts with one bucket and doubles (one more leading bit counts)
as long as some bucket holds more than its share of text, so buckets stay small
however the keys fall. Buckets are key ranges: an owner task holds whole
buckets, compares the full texts of equal keys, chains different texts that
share a key, and writes the bucket's entries to the shared checkpoint folder.

Copies are combined before they are moved, so a text that fills a third of the
table reaches its owner once per input partition. The stored entries are thin
(key, chain position, digest, surviving row, copies). Rows find their entry in their
bucket by key and digest, in an ordinary join whose hot keys adaptive execution splits.

Defined results: NULL texts count as empty ones. Of rows with equal texts the
largest id survives; rows that repeat an id with the same text get the same
answer, and a NULL id survives only among rows that all have none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import keyed_text, read_table
from starmart.session import materialize

MAX_DEPTH = 16
HELD_BYTES = 64 << 20  # of distinct texts that a task holds while it combines copies


def bucket_of_slot(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of each directory slot, given the bytes behind each finest slot.

    ``sizes`` has 2**k entries. Buckets over ``capacity`` split in two, bit by
    bit; a bucket is named by its first slot. One slot is never split.
    """
    bucket = np.zeros(len(sizes), np.int64)
    width = len(sizes)
    while width > 1:
        held = np.bincount(bucket, weights=sizes, minlength=len(sizes))
        over = held[bucket] > capacity
        if not over.any():
            break
        width //= 2
        slots = np.arange(len(sizes))
        bucket = np.where(over, slots // width * width, bucket)
    return bucket


def directory(texts: DataFrame, capacity: int, depth: int = MAX_DEPTH) -> DataFrame:
    """(slot, bucket): the doubled directory for texts with a ``key`` column.

    Only one size per slot is collected, at most 2**depth of them.
    """
    spark = texts.sparkSession
    distinct = texts.groupBy("key").agg(F.max(F.octet_length("text")).alias("bytes"))
    found = distinct.groupBy(_slot(depth).alias("slot")).agg(F.sum("bytes").alias("bytes")).collect()
    sizes = np.zeros(1 << depth)
    for slot, held in found:
        sizes[slot] = held + 1
    bucket = bucket_of_slot(sizes, capacity)
    used = [(int(r[0]), int(bucket[r[0]])) for r in found]
    return spark.createDataFrame(used, "slot bigint, bucket bigint")


def _slot(depth: int):
    return F.shiftrightunsigned("key", 64 - depth)


def combine_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text, keep_id, group_size) of the distinct texts of a task, held up to a limit."""
    held: dict[tuple[int, bytes], list] = {}
    size, schema = 0, None

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"key": key, "text": text, "keep_id": keep, "group_size": n}
             for (key, text), (keep, n) in held.items()], schema=schema)

    for batch in batches:
        schema = pa.schema([("key", pa.int64()), ("text", pa.binary()),
                            ("keep_id", batch.schema.field("doc_id").type), ("group_size", pa.int64())])
        for start in range(0, batch.num_rows, 500):
            columns = (c.to_pylist() for c in batch.slice(start, 500).columns)
            for doc_id, key, text in zip(*columns, strict=True):
                found = held.get((key, text))
                if found is None:
                    held[key, text] = [doc_id, 1]
                    size += len(text) + 200
                else:
                    found[0] = _larger(found[0], doc_id)
                    found[1] += 1
            if size > HELD_BYTES:
                yield flush()
                held.clear()
                size = 0
    if held:
        yield flush()


def _larger(a, b):
    return a if b is None or a is not None and a >= b else b


def chain_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of an owner's buckets, whose rows come in the order of their keys.

    Texts with one key form a chain; a row belongs to the link with the same bytes.
    """
    chain: list[dict] = []  # of the key at hand

    def entries(links: list[dict]) -> list[dict]:
        return [{**link, "chain": i, "text_sha256": hashlib.sha256(link["text"]).hexdigest()}
                for i, link in enumerate(links, 1)]

    schema = None
    for batch in batches:
        schema = pa.schema([("bucket", pa.int64()), ("key", pa.int64()), ("chain", pa.int32()),
                            ("text_sha256", pa.string()), ("keep_id", batch.schema.field("keep_id").type),
                            ("group_size", pa.int64())])
        for start in range(0, batch.num_rows, 500):
            done = []
            for row in batch.slice(start, 500).to_pylist():
                if chain and chain[0]["key"] != row["key"]:
                    done += entries(chain)
                    chain = []
                link = next((x for x in chain if x["text"] == row["text"]), None)
                if link is None:
                    chain.append(row)
                else:
                    link["keep_id"] = _larger(link["keep_id"], row["keep_id"])
                    link["group_size"] += row["group_size"]
            yield pa.RecordBatch.from_pylist(done, schema=schema)
    if chain:
        yield pa.RecordBatch.from_pylist(entries(chain), schema=schema)


def build_index(texts: DataFrame, slots: DataFrame) -> DataFrame:
    """Index the distinct texts of (doc_id, key, text); returns the stored entries.

    Columns: bucket, key, chain (1, 2, ... among different texts with one key),
    text_sha256, keep_id, group_size. ``slots`` is the directory.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    distinct = texts.select("doc_id", "key", F.col("text").cast("binary").alias("text")).mapInArrow(
        combine_copies, f"key bigint, text binary, keep_id {kind}, group_size bigint")
    owned = with_bucket(distinct, slots).repartition("bucket").sortWithinPartitions("bucket", "key")
    return materialize(owned.mapInArrow(
        chain_texts, f"bucket bigint, key bigint, chain int, text_sha256 string, keep_id {kind}, "
                     "group_size bigint"))


def with_bucket(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """``rows`` with the bucket that the directory gives their ``key``."""
    return (rows.withColumn("slot", _slot(MAX_DEPTH))
            .join(F.broadcast(slots), "slot").drop("slot"))  # at most 2**MAX_DEPTH rows


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    capacity: int = 1 << 18, key: Column | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    ``capacity`` is the text a bucket should hold, in bytes. ``key`` replaces the
    hash of ``text`` by another 64-bit one.
    """
    texts = keyed_text(docs, id_col, text_col).withColumn(
        "key", F.xxhash64("text") if key is None else key)
    slots = directory(texts, capacity)
    index = build_index(texts, slots).drop("chain")
    rows = with_bucket(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), slots)
    return rows.join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def find_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return mark_duplicates(read_table(spark, source_dir, "documents"))
