"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes decides where a text is cut, so an inserted
word moves only the cuts beside it. Cutting is normalised: below the usual chunk
length a cut needs more hash bits than above it, which keeps lengths even.
Each chunk is digested; a fingerprint is the set of digests with the bytes each
one covers. Two fingerprints are compared by containment: the bytes in common
chunks as a share of the smaller fingerprint.

Defined results: NULL counts as an empty text. An empty text has the empty
fingerprint, which is wholly like another empty one and unlike any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from starmart.llm.common import keyed_text, read_table

SHORTEST, USUAL, LONGEST = 12, 32, 128  # chunk lengths in bytes
_STRICT, _LOOSE = np.uint32(0x3F << 26), np.uint32(0x0F << 28)  # 6 bits, then 4
_random = np.random.default_rng(20240229)
_GEAR = _random.integers(0, 1 << 32, 256, np.uint32)
_BYTE = _random.integers(0, 1 << 64, 256, np.uint64)
_POWER = np.multiply.accumulate(np.full(LONGEST, 0x9E3779B97F4A7C15, np.uint64))
_PIECE = 1 << 20


def _candidates(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions after which the text may be cut: (strict, loose) ones."""
    strict, loose = [], []
    for start in range(0, len(data), _PIECE):
        lead = min(start, 31)  # the hash reaches back 31 bytes
        rolling = _GEAR[data[start - lead:start + _PIECE]]
        for shift in (1, 2, 4, 8, 16):
            rolling[shift:] = rolling[shift:] + (rolling[:-shift] << np.uint32(shift))
        rolling = rolling[lead:]
        free = np.flatnonzero((rolling & _LOOSE) == 0)
        loose.append(free + start + 1)
        strict.append(free[(rolling[free] & _STRICT) == 0] + start + 1)
    return np.concatenate(strict), np.concatenate(loose)


def chunk_ends(data: np.ndarray) -> list[int]:
    """Ends of the chunks of ``data`` (bytes as uint8), ascending."""
    strict, loose = (c.tolist() + [len(data)] for c in _candidates(data))
    ends, start, i, j = [], 0, 0, 0
    while len(data) - start > SHORTEST:
        while strict[i] < start + SHORTEST and i < len(strict) - 1:
            i += 1
        end = strict[i]
        if end >= start + USUAL:
            while loose[j] < start + USUAL and j < len(loose) - 1:
                j += 1
            end = min(loose[j], start + LONGEST)
        ends.append(end)
        start = end
    if start < len(data):
        ends.append(len(data))
    return ends


def fingerprint(text: str) -> dict[int, int]:
    """Chunk digests of the whole text, each with the bytes it covers."""
    if not text:
        return {}
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    ends = np.array(chunk_ends(data))
    lengths = np.diff(ends, prepend=0)
    starts = ends - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    digests = np.add.reduceat(_BYTE[data] * _POWER[place], starts)
    digests ^= digests >> np.uint64(29)
    out: dict[int, int] = {}
    for digest, length in zip((digests >> np.uint64(16)).tolist(), lengths.tolist(), strict=True):
        out[digest] = out.get(digest, 0) + length
    return out


def encode(prints: dict[int, int]) -> str:
    """A fingerprint as text: ``digest:bytes`` in hexadecimal, by digest."""
    return " ".join([f"{d:012x}:{n:x}" for d, n in sorted(prints.items())])


def likeness(a: dict[int, int], b: dict[int, int]) -> float:
    """Bytes in common chunks as a share of the smaller fingerprint (0 to 1)."""
    if not a or not b:
        return float(not a and not b)
    common = sum([min(n, b[d]) for d, n in a.items() if d in b])
    return common / min(sum(a.values()), sum(b.values()))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the start of ``following``."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut] if cut else text


def _homes(limits: np.ndarray, firsts: np.ndarray, closes: np.ndarray):
    """Range of an id and, if it is a range's first id, the range it closes too."""
    @F.pandas_udf("part int, closes int")
    def home(ids: pd.Series) -> pd.DataFrame:
        values = ids.to_numpy("int64", na_value=np.iinfo("int64").min)
        place = np.minimum(np.searchsorted(firsts, values), len(firsts) - 1)
        closed = pd.Series(closes[place]).where(firsts[place] == values)
        return pd.DataFrame({"part": np.searchsorted(limits, values), "closes": closed})

    return home


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                      ) -> DataFrame:
    """Fingerprint every text, its edited text, and compare it with the next text.

    Rows are dealt out in ranges of ids, and the first row of a range also goes
    to the range before it (the first of all to the last), so that every text
    meets its successor. Only the limits and first ids of the ranges, one per
    shuffle partition, are collected. Equal ids follow one another in any order.
    """
    spark = docs.sparkSession
    rows = keyed_text(docs, id_col, text_col)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = np.array(sorted(set(rows.agg(F.percentile_approx(
        "doc_id", [i / ranges for i in range(1, ranges)] or [0.5], max(10_000, 20 * ranges))
        ).first()[0] or [])), np.int64)
    home = _homes(limits, np.zeros(1, np.int64), np.zeros(1, np.int64))
    first_ids = sorted(tuple(r) for r in rows.groupBy(home("doc_id")["part"].alias("part"))
                       .agg(F.coalesce(F.min("doc_id"), F.lit(np.iinfo("int64").min))).collect())
    if first_ids:
        parts, firsts = (np.array(c, np.int64) for c in zip(*first_ids, strict=True))
        home = _homes(limits, firsts, np.roll(parts, 1))
    dealt = (rows.withColumn("home", home("doc_id")).select(
        "doc_id", "text", F.explode(F.array(
            F.struct(F.col("home.part").alias("part"), F.lit(False).alias("guest")),
            F.struct(F.col("home.closes").alias("part"), F.lit(True).alias("guest")))).alias("to"))
        .where("to.part is not null").select("to.part", "to.guest", "doc_id", "text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    target = pa.schema([pa.field(f.name, to_arrow_type(f.dataType))
                        for f in T.StructType.fromDDL(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the row that waits for its successor
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                found = []
                columns = [c.to_pylist() for c in batch.slice(start, 500).columns]
                for part, guest, doc_id, text in zip(*columns, strict=True):
                    own = fingerprint(text)
                    if before and before[0] == part:
                        found.append(compare(*before[1:], text, own))
                    before = None if guest else (part, doc_id, text, own)
                yield pa.RecordBatch.from_pylist(found, schema=target)

    return (dealt.repartitionById(ranges, "part").sortWithinPartitions("part", "guest", "doc_id")
            .mapInArrow(run, schema))


def compare(doc_id, text: str, own: dict[int, int], following: str, other: dict[int, int]) -> dict:
    """The result row of one text and its successor."""
    edited = edited_text(text, following)
    changed = fingerprint(edited)
    return {"doc_id": doc_id, "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
            "fingerprint": encode(own), "edited_fingerprint": encode(changed),
            "near_edited": likeness(own, changed), "near_next": likeness(own, other)}


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document, compared with an edited copy and its successor."""
    return compare_with_next(read_table(spark, source_dir, "documents"))
