"""Packing documents into training sequences by bin completion.

Documents are tokenized, closed with an end id and cut into pieces only where
they are longer than a sequence. Which sequence a piece goes to depends on its
length alone, so the plan is made over the number of pieces of each length (at
most one number per length, whatever the size of the corpus). A first plan fills
sequences around the largest piece left, by best fit and by least waste. Where it needs
more sequences than the total length does, branch and bound tries to save one: it
enumerates the undominated completions of each sequence and leaves a branch as soon as
it wastes more than one sequence less allows. The first plan stands until a better one is
found, so the result never needs more sequences than best fit.

Spark numbers the pieces of each length (spread over salts, as one length may be
very common), and each piece looks up the sequence planned for its number.

Defined results: a NULL or empty text is a document of only the end id. Repeated
rows are packed once each. Without documents there are no sequences.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.common import keyed_text, map_rows, read_table
from starmart.session import materialize

SEQUENCE = 4096
END_ID = 1
SALTS = 256
CACHED_WORDS = 300_000

#: How the tokenizer's definition splits words.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_BEYOND_LATIN = "\u0250"
#: Byte-level vocabularies write printable bytes as themselves, others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LETTER_BYTES = {chr(b): b for b in _PRINTABLE} | {
    chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
_WORD_END = "\x01"  # stands for the vocabulary's end-of-word mark


class WordEncoder:
    """Encodes texts part by part, remembering the ids of parts it has met.

    The tokenizer drops white space and never merges across it, so the ids of a
    text are those of its space-separated parts. Its ids are also the order of its
    merges. Parts in Latin letters are therefore split and lower-cased here and
    merged by rank, which gives the same ids several times faster; other parts go
    through the tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        model = json.loads(definition)
        special = {token["content"] for token in model["added_tokens"]}
        mark, ranks = model["model"]["end_of_word_suffix"], {}
        for token, rank in model["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix(mark)
                ranks[bytes(map(_LETTER_BYTES.get, word)) + _WORD_END.encode() * (word != token)] = rank
        self.merger = tiktoken.Encoding("words", pat_str=f"[^{_WORD_END}]+{_WORD_END}",
                                        mergeable_ranks=ranks, special_tokens={})
        self.parts: dict[str, bytes] = {}

    def part_ids(self, part: str) -> bytes:
        """Ids of a part without spaces that has not been met."""
        if part and (max(part) >= _BEYOND_LATIN or _WORD_END in part):
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        else:
            part = part.lower()
            words = [part] if part.isalpha() else _WORD.findall(part)
            ids = self.merger.encode_ordinary("".join([w + _WORD_END for w in words]))
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit numbers."""
        found = []
        for part in text.replace("\n", " ").split(" "):
            ids = self.parts.get(part)
            if ids is None:
                if len(self.parts) > CACHED_WORDS:
                    self.parts.clear()
                ids = self.parts[part] = self.part_ids(part)
            found.append(ids)
        return b"".join(found)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE,
                     end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
                     ) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for every piece of every row."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()  # sent along: executors need no copy of the file
    held: list[WordEncoder] = []
    end = np.array([end_id], "<u4").tobytes()

    def run(doc_id, text):
        if not held:
            held.append(WordEncoder(definition))
        out = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32")}
        for key, t in zip(doc_id, text, strict=True):
            ids = held[0].ids(t) + end
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                part = ids[at:at + 4 * size]
                for name, value in zip(out, (key, piece, at // 4, len(part) // 4, zlib.crc32(part)),
                                       strict=True):
                    out[name].append(value)
        return out

    rows = keyed_text(docs, id_col, text_col)
    return map_rows(rows, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, "
                    "start bigint, length bigint, ids_crc32 bigint", run)


def best_filling(room: int, lengths: list[int], left: dict[int, int]) -> list[tuple[int, int]]:
    """(length, how many) that fill ``room`` with the least waste; ``lengths`` is ascending.

    Of the fillings with the least waste it is the one with the largest pieces.
    """
    best, rest = [], room
    for length in reversed(lengths[:bisect_right(lengths, room)]):
        if n := min(left[length], rest // length):
            best.append((length, n))
            rest -= n * length
    if not rest:
        return best
    # Bit t of reach[i] tells whether some of the i shortest lengths add up to t.
    full, reach = (1 << room + 1) - 1, [1]
    for length in lengths[:bisect_right(lengths, room)]:
        sums, n, step = reach[-1], min(left[length], room // length), 1
        while n and sums != full:
            step = min(step, n)
            sums |= sums << step * length & full
            n -= step
            step *= 2
        reach.append(sums)
    total = reach[-1].bit_length() - 1
    if total == room - rest:
        return best
    best = []
    for i in range(len(reach) - 2, -1, -1):
        length = lengths[i]
        n = min(left[length], total // length)
        while not reach[i] >> total - n * length & 1:
            n -= 1
        if n:
            best.append((length, n))
            total -= n * length
    return best


def least_waste_plan(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Fill one sequence after another, around the largest piece left, with least waste."""
    left = {n: c for n, c in counts.items() if c > 0}
    lengths = sorted(left)
    plan = []
    while lengths:
        largest = lengths[-1]
        left[largest] -= 1
        filling = dict(best_filling(size - largest, lengths, left))
        left[largest] += 1
        filling = {largest: filling.pop(largest, 0) + 1, **filling}
        times = min(left[length] // n for length, n in filling.items())
        plan.append(([length for length, n in filling.items() for _ in range(n)], times))
        for length, n in filling.items():
            left[length] -= times * n
            if not left[length]:
                lengths.remove(length)
    return plan


def best_fit_plan(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Put pieces, largest first, where they leave the least room.

    Sequences with one filling are kept together, so the work depends on the number
    of different lengths, not of pieces.
    """
    groups: list[tuple[int, list[int], int]] = []  # (room, filling, how many), by room
    for length in sorted((n for n, c in counts.items() if c > 0), reverse=True):
        pieces = counts[length]
        while pieces:
            at = bisect_left(groups, length, key=lambda g: g[0])
            room, filling, times = groups.pop(at) if at < len(groups) else (size, [], pieces)
            each = min(room // length, pieces)
            used = min(times, pieces // each)
            pieces -= used * each
            if filling and times > used:
                insort(groups, (room, filling, times - used), key=lambda g: g[0])
            insort(groups, (room - each * length, filling + [length] * each, used), key=lambda g: g[0])
    return [(filling, times) for _, filling, times in groups]


def completions(room: int, lengths: list[int], left: dict[int, int], steps: Iterator[int]
                ) -> Iterator[list[int]]:
    """Undominated fillings of ``room``; ``lengths`` is descending.

    Each filling looked at takes one of ``steps``; without any left, the rest is skipped.

    A filling is dominated if a piece left out fits in the place of some that it holds and
    is at least as long as these together: the smaller pieces are easier to place later.
    """
    def fill(at: int, room: int, held: list[int]) -> Iterator[tuple[int, list[int]]]:
        if at == len(lengths):
            yield room, held
            return
        length = lengths[at]
        for n in range(min(left[length], room // length), -1, -1):
            yield from fill(at + 1, room - n * length, held + [length] * n)

    for (waste, held), _ in zip(fill(0, room, []), steps):
        sums = {0: 0}  # total of some held pieces -> most pieces that give it
        for length in held:
            for total, n in list(sums.items()):
                sums[total + length] = max(sums.get(total + length, 0), n + 1)
        if not any(left[x] > held.count(x) and any(
                x - waste <= total <= x and (total < x or n > 1) for total, n in sums.items())
                for x in lengths):
            yield held


def complete_bins(counts: dict[int, int], size: int, limit: int, steps: int) -> list[list[int]] | None:
    """Fillings of at most ``limit`` sequences for all pieces, or None if none were found.

    Branch and bound: each level completes a sequence around the largest piece left. A
    branch ends where the waste so far exceeds what ``limit`` sequences can afford. The search
    gives up after it has looked at ``steps`` fillings.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    spare = [limit * size - sum(n * c for n, c in left.items())]
    done: list[list[int]] = []
    open_branches: list[Iterator[list[int]]] = []
    ahead = iter(range(steps))

    def branches() -> Iterator[list[int]]:
        lengths = sorted((n for n, c in left.items() if c), reverse=True)
        left[lengths[0]] -= 1
        found = list(completions(size - lengths[0], lengths, left, ahead))
        left[lengths[0]] += 1
        return iter(sorted(([lengths[0], *held] for held in found), key=sum, reverse=True))

    while spare[-1] >= 0:
        if not any(left.values()):
            return done
        if len(open_branches) == len(done):
            open_branches.append(branches())
        filling = next(open_branches[-1], None)
        if filling is None or size - sum(filling) > spare[-1]:  # the others waste more
            open_branches.pop()
            if not done:
                return None
            spare.pop()
            for n in done.pop():
                left[n] += 1
            continue
        done.append(filling)
        spare.append(spare[-1] - size + sum(filling))
        for n in filling:
            left[n] -= 1
    return None


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE, tail: int = 24, steps: int = 20_000
                   ) -> list[tuple[list[int], int]]:
    """Fillings and how many sequences use each, for ``counts`` pieces by length.

    The incumbent is the better of two plans, least waste and best fit. While it needs more
    sequences than the total length does, bin completion looks for a plan with one less,
    over the ``tail`` sequences with the most waste (few pieces: over all of them).
    """
    def needed(plan: list[tuple[list[int], int]]) -> int:
        return sum(times for _, times in plan)

    plan = min(least_waste_plan(counts, size), best_fit_plan(counts, size), key=needed)
    least = -(-sum(n * c for n, c in counts.items()) // size)
    while needed(plan) > least:
        plan.sort(key=lambda p: sum(p[0]))
        kept, again, room = [], Counter(), tail
        for filling, times in plan:
            taken = min(times, room)
            room -= taken
            for n in filling:
                again[n] += taken
            if times > taken:
                kept.append((filling, times - taken))
        better = complete_bins(again, size, tail - room - 1, steps)
        if better is None:
            break
        plan = kept + [(filling, 1) for filling in better]
    return plan


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length``.

    Collected are the counts by length and salt: at most ``size`` * SALTS numbers.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    before = np.zeros((size + 1, SALTS), np.int64)
    for length, salt, n in salted.groupBy("length", "salt").count().collect():
        before[length, salt] = n
    totals = before.sum(axis=1)
    before = np.cumsum(before, axis=1) - before  # pieces of the length in earlier salts
    # A planned place: from which number on the pieces of a length go to which
    # sequences, one each, and at which offset.
    places, used, sequence = [], np.zeros(size + 1, np.int64), 0
    for filling, times in plan_sequences(dict(enumerate(totals.tolist())), size):
        offset = 0
        for n in filling:
            places.append((n, int(used[n]), sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    places.sort()
    table = np.array(places, np.int64).reshape(-1, 4)
    span = int(totals.max(initial=0)) + 1
    keys = table[:, 0] * span + table[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, salt: pd.Series, number: pd.Series) -> pd.DataFrame:
        number = before[length, salt] + number.to_numpy() - 1
        at = np.searchsorted(keys, length.to_numpy() * span + number, "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + number - table[at, 1],
                             "offset": table[at, 3]})

    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    return (salted.withColumn("place", place("length", "salt", F.row_number().over(order)))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = SEQUENCE
                   ) -> DataFrame:
    """Tokenize and pack ``docs``; one row per piece with its place."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(materialize(tokenized_pieces(docs, path, size)), size)


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 4,096 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"))
