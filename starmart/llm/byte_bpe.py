"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

Text splits into words by a fixed pattern; each word starts as single bytes, and
the neighbouring pair of the lowest rank is merged until no pair has a rank.

The most frequent distinct words of the corpus, which make up most of its text,
are encoded by Spark: a higher-order function folds the merges over the byte
array of each word, with the ranks as a literal map. Their ids go to all tasks
(``FREQUENT`` words at most). Rarer words are folded where they are met, by the
same rule, and remembered. Decoding concatenates the bytes behind the ids.

Bytes are held as one-letter Latin-1 strings inside Spark SQL, because strings,
unlike binaries, can be the keys of a map read from JSON.

Defined results: NULL and empty texts have no ids and decode to nothing.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import keyed_text, map_rows, read_table
from starmart.session import materialize

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FREQUENT = 50_000
CACHED_WORDS = 600_000

_SLOTS = 1 << 13  # parts of the rank map, which Spark searches entry by entry
_NO_RANK = 1 << 30
_WIDE_SPACE = re.compile(r"\s | \s|\A\s|\s\Z")


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, which are their ids, from a rank file."""
    with open(path, "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}


class MergeFold:
    """Folds the merges of many words at once.

    All words lie in one array of ids, at first one id per byte. In each round the
    neighbours of the lowest rank within a word are joined, from the left, wherever
    they occur in it; a word without ranked neighbours is done.
    """

    def __init__(self, ranks: dict[bytes, int]):
        joined = {}
        for piece, rank in ranks.items():
            for k in range(1, len(piece)):
                left, right = ranks.get(piece[:k]), ranks.get(piece[k:])
                if left is not None and right is not None:
                    joined[left << 32 | right] = rank
        self.pairs = np.array(sorted(joined), np.int64)
        self.ranks = np.array([joined[p] for p in self.pairs.tolist()], np.int64)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def _rank(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the ids at ``at`` joined with the next ones of the same word."""
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] << 32 | ids[after]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        ranked = (self.pairs[found] == pair) & (word[at] == word[after]) & (after > at)
        return np.where(ranked, self.ranks[found], _NO_RANK)

    def __call__(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word; words are not empty."""
        if not words:
            return []
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        near = self._rank(ids, word, np.arange(len(ids)))
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(near, starts), np.diff(starts, append=len(ids)))
            open_ = least < _NO_RANK
            done.append((word[~open_], ids[~open_]))
            ids, word, near, least = ids[open_], word[open_], near[open_], least[open_]
            hits = np.flatnonzero(near == least)
            # Of neighbours that overlap, as in a run of one letter, every other pair.
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, hits, 0))
            hits = hits[(hits - run) % 2 == 0]
            ids[hits] = near[hits]
            kept = np.ones(len(ids), bool)
            kept[hits + 1] = False
            ids, word, near = ids[kept], word[kept], near[kept]
            hits -= np.arange(len(hits))
            changed = np.concatenate([hits, hits[hits > 0] - 1])
            near[changed] = self._rank(ids, word, changed)
        word, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        ids = ids[np.argsort(word, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def fold_merges_column(word: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of a word column, as :class:`MergeFold` gives them."""
    slots: list[dict[str, int]] = [{} for _ in range(_SLOTS)]
    for piece, rank in ranks.items():
        text = piece.decode("latin-1")
        slots[zlib.crc32(text.encode()) % _SLOTS][text] = rank
    literal = F.from_json(F.lit(json.dumps(slots)), "array<map<string,int>>")

    def rank(piece: Column) -> Column:
        slot = F.get(literal, (F.crc32(piece.cast("binary")) % _SLOTS).cast("int"))
        return F.coalesce(slot[piece], F.lit(_NO_RANK))

    def merge(parts: Column, _: Column) -> Column:
        near = F.when(F.size(parts) > 1, F.transform(
            F.sequence(F.lit(1), F.size(parts) - 1),
            lambda i: rank(F.concat(F.get(parts, i - 1), F.get(parts, i))))
        ).otherwise(F.array(F.lit(_NO_RANK)))
        return _let(near, lambda n: _let(F.array_min(n), lambda least: F.when(
            least == _NO_RANK, parts).otherwise(_let(
                F.array_position(n, least).cast("int"), lambda at: F.concat(
                    F.slice(parts, F.lit(1), at - 1),
                    F.array(F.concat(F.get(parts, at - 1), F.get(parts, at))),
                    F.slice(parts, at + 2, F.size(parts)))))))

    text = F.decode(word.cast("binary"), "ISO-8859-1")
    folded = F.aggregate(F.sequence(F.lit(1), F.length(text)), F.split(text, ""), merge)
    return F.transform(F.when(rank(text) < _NO_RANK, F.array(text)).otherwise(folded), rank)


def frequent_words(rows: DataFrame, limit: int = FREQUENT) -> DataFrame:
    """(word, n): the most frequent space-separated parts of ``text``, with their space.

    Counted over all rows. A part seen once among the several hundred thousand
    that a task counts together is not passed on: it is not frequent.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            often = {w: n for w, n in seen.items() if n > 1}
            seen.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(often.keys(), pa.string()),
                                               "n": pa.array(often.values(), pa.int64())})
        for batch in batches:
            for text in batch.column(0):
                seen.update([f" {w}" for w in text.as_py().split(" ") if w])
                if len(seen) > CACHED_WORDS:
                    yield flush()
        yield flush()

    return (rows.select("text").mapInArrow(count, "word string, n bigint").groupBy("word")
            .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit))


class Encoder:
    """Encodes and decodes whole texts; starts with the ids of known words."""

    def __init__(self, ranks: dict[bytes, int], known: dict[str, list[int]]):
        self.pieces = {rank: (str(rank), piece) for piece, rank in ranks.items()}
        self.fold = MergeFold(ranks)
        self.split = regex.compile(PATTERN)
        self.known = known
        self.met: dict[str, tuple[str, bytes]] = {}

    def parts(self, text: str) -> list[str]:
        """The text in parts that encode on their own.

        A single space between other characters always starts a new word, so texts
        without wider white space split there; other texts split by the pattern.
        """
        if not text:
            return []
        if _WIDE_SPACE.search(text):
            return self.split.findall(text)
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else self.split.findall(text)

    def learn(self, parts: set[str]) -> None:
        """Remember the ids, as text, and the decoded bytes of new parts."""
        # A space and letters are one word; the pattern splits all else.
        words = {p: [p] if p[1:].isalpha() and p[0] == " " else self.split.findall(p) for p in parts}
        rare = list({w for found in words.values() for w in found} - self.known.keys())
        folded = dict(zip(rare, self.fold([w.encode("utf-8", "replace") for w in rare]), strict=True))
        for part, found in words.items():
            pieces = [self.pieces[i] for w in found for i in (folded.get(w) or self.known[w])]
            self.met[part] = (" ".join([p[0] for p in pieces]), b"".join([p[1] for p in pieces]))

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Number of ids, digest of the ids and digest of the decoded bytes of each text."""
        split = [self.parts(t) for t in texts]
        if len(self.met) > CACHED_WORDS:
            self.met.clear()
        self.learn(set().union(*split) - self.met.keys())
        for parts in split:
            got = [self.met[p] for p in parts]
            ids = " ".join([g[0] for g in got])
            yield (ids.count(" ") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(),
                   hashlib.sha256(b"".join([g[1] for g in got])).hexdigest())


def _groups(texts: list[str], size: int = 1 << 21) -> Iterator[list[str]]:
    """The texts in order, in groups that end once they hold ``size`` characters."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    yield group


def encode_and_decode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``docs``."""
    ranks = read_ranks(ranks_file)
    rows = keyed_text(docs, id_col, text_col)
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored first: the plan that holds the rank map then is one scan, planned once.
    words = materialize(frequent_words(rows).select(F.explode(F.regexp_extract_all(
        "word", F.lit(f"(?U){PATTERN}"), F.lit(0))).alias("word")).distinct().repartition(spread, "word"))
    known = {r[0]: r[1] for r in words.select(
        "word", fold_merges_column(F.col("word"), ranks).alias("ids")).collect()}
    held: list[Encoder] = []

    def run(doc_id, text):
        if not held:
            held.append(Encoder(ranks, known))
        found = [row for group in _groups(text) for row in held[0].encode(group)]
        return {"doc_id": doc_id, "n_tokens": [r[0] for r in found],
                "ids_sha256": [r[1] for r in found], "decoded_sha256": [r[2] for r in found]}

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_rows(rows, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string", run)


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document, as digests, with those of the decoded text."""
    return encode_and_decode(read_table(spark, source_dir, "documents"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
