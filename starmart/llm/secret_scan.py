"""Finding secrets in texts: known forms, and novelty against their surroundings.

Three known forms are matched by pattern. Beyond them, strings that follow a
sensitive word (``bearer``, ``credential``, ``private`` ...) are candidates. A
candidate is compressed by zstandard with a dictionary made of the text around it
and of common identifiers. Names, paths and prose compress against such a
dictionary; a random key does not, and is reported if it costs nearly as many
bytes as it has.

Positions are code points, ends exclusive. Defined results: NULL and empty texts
hold no secrets. Repeated rows are reported alike.
"""

from __future__ import annotations

import re
from itertools import pairwise

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import keyed_text, map_rows, read_table

KINDS = ("assign", "access", "hex", "novel")
#: Shortest value of an assignment, shortest access key, shortest hexadecimal run.
SHORTEST = {"assign": 6, "access": 20, "hex": 24}
AROUND = 400  # code points of surrounding text in the dictionary
NOVEL_SHARE = 0.75  # compressed bytes per byte from which a candidate is novel
SLICE = 512  # longest string compressed at once: longer ones shrink by their alphabet alone

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")  # a shorter run can never reach the least length
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_CONTEXT_WORDS = (*_ASSIGN_WORDS, "bearer", "credential", "private", "authorization", "signature",
                  "access_key", "accesskey", "pwd")
_CONTEXT = re.compile("(?:" + "|".join(_CONTEXT_WORDS)
                      + r""")[^A-Za-z0-9\n]{1,8}(?:[a-z]{1,12}[ :="']{1,4})?"""
                      r"""(?=(?:[A-Za-z0-9+/_=-]|\.(?=[A-Za-z0-9+/_=-])){16})"""
                      r"""([A-Za-z0-9+/_=-]+(?:\.[A-Za-z0-9+/_=-]+)*)""",
                      re.ASCII | re.IGNORECASE)
_PART = re.compile(r"[^.]{16,}")
_IDENTIFIERS = (
    "access account address admin application argument array authorization backend balance buffer "
    "cache callback client command component config configuration connection constant container "
    "content context controller count create current database default delete description document "
    "element environment error example exception false field file function handler header host "
    "identifier implementation import index input instance interface internal item length library "
    "list local manager message method model module name namespace null number object option output "
    "package parameter parent password path placeholder private process production property "
    "protected provider public query reference request resource response result return secret "
    "server service session settings static status string system template test token type undefined "
    "update user username value variable version widget your_api_key_here").encode()


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the three known forms, by start and then by kind."""
    found = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text)
                  if len(m[2]) >= SHORTEST["assign"]]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)
                  if len(m[0]) >= SHORTEST["access"]]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def novelty(text: str, start: int, end: int) -> float:
    """Marginal compressed bytes of ``text[start:end]`` as a share of its bytes."""
    around = text[max(0, start - AROUND):start] + "\n" + text[end:end + AROUND]
    primed = zstandard.ZstdCompressionDict(_IDENTIFIERS + around.encode("utf-8", "replace"),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False)
    value = text[start:end].encode("utf-8", "replace")
    return (len(packer.compress(value)) - len(packer.compress(b""))) / len(value)


def is_novel(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` mixes digits with letters and does not compress."""
    value = text[start:end]
    if sum(c.isdigit() for c in value) < 2 or not any(c.isalpha() for c in value):
        return False
    slices = -(-len(value) // SLICE)
    cuts = [start + len(value) * i // slices for i in range(slices + 1)]
    return sum(novelty(text, a, b) * (b - a) for a, b in pairwise(cuts)) >= NOVEL_SHARE * len(value)


def novel_spans(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Incompressible strings in a sensitive context that no known form covers.

    A secret mixes digits with letters; words of letters alone are never taken. A
    string of parts joined by dots is a secret as a whole if any long part is one.
    """
    lower = text.lower()
    if not any(w in lower for w in _CONTEXT_WORDS):
        return []
    found = []
    for m in _CONTEXT.finditer(text):
        start, end = m.span(1)
        parts = [(start + p.start(), start + p.end()) for p in _PART.finditer(m[1])]
        if (not any(a <= start and end <= b for _, a, b in known)
                and any(is_novel(text, a, b) for a, b in dict.fromkeys([(start, end), *parts]))):
            found.append(("novel", start, end))
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of the whole text, by start and then by kind."""
    known = known_spans(text)
    return sorted(known + novel_spans(text, known), key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, mask: str = "[secret]") -> str:
    """The text with every secret replaced by ``mask`` (overlapping ones by one)."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, secrets) for every row; ``secrets`` holds kind, start_at and end_at."""
    rows = keyed_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_rows(
        rows, f"doc_id {kind}, secrets array<struct<kind:string,start_at:int,end_at:int>>",
        lambda doc_id, text: {"doc_id": doc_id, "secrets": [
            [dict(zip(("kind", "start_at", "end_at"), s, strict=True)) for s in find_secrets(t)]
            for t in text]})


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds secrets, with a digest of the known forms."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start_at"], s["end_at"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return scan(read_table(spark, source_dir, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))
