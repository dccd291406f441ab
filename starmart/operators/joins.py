"""Equi-joins that stay balanced when one key holds a large share of rows.

``balanced_join`` measures the right side exactly (rows and bytes of the
columns it carries) with one aggregation. A right side under the byte limit
is broadcast, which never skews. A larger one is joined by a shuffle in which
only hot keys are salted: the left rows of a key that holds at least
``HOT_SHARE`` of them are dealt to ``salts`` tasks by a hash of their columns,
and the right rows of that key are replicated once per salt. All other rows
are shuffled once. Adaptive execution may split skewed partitions further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
DEFAULT_SALTS = 16
HOT_SHARE = 0.01  # of the left rows; at most 1 / HOT_SHARE keys can be hot
_SALT = "_salt"


def estimated_bytes(df: DataFrame) -> tuple[int, int]:
    """Exact row count and an upper estimate of the in-memory bytes of ``df``.

    Strings and binaries count their byte length plus a fixed header; other
    values a fixed 8 bytes (16 for wide types). One aggregation job.
    """
    parts = [F.count(F.lit(1)).alias("_rows")]
    fixed = 0
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.sum(F.octet_length(F.col(f.name))), F.lit(0))
                         .alias(f"_b{len(parts)}"))
            fixed += 16
        elif isinstance(f.dataType, (T.DecimalType, T.ArrayType, T.MapType, T.StructType)):
            fixed += 32
        else:
            fixed += 8
    row = df.agg(*parts).first()
    rows = int(row[0])
    var = sum(int(v) for v in row[1:])
    return rows, var + rows * (fixed + 16)


def _salted(left: DataFrame, right: DataFrame, on: list[tuple[str, str]], salts: int,
            keys_from: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a salt column that spreads the hot keys of ``keys_from``.

    Hot keys are found in one pass over these keys without a shuffle. The pass
    may name a few keys too many, which only replicates their right rows.
    """
    left_key = F.xxhash64(*[F.col(a) for a, _ in on])
    right_key = F.xxhash64(*[F.col(b).cast(left.schema[a].dataType) for a, b in on])
    hot = keys_from.select(left_key.alias("key")).freqItems(["key"], HOT_SHARE).first()[0] or []
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts)).cast("int")
    every = F.sequence(F.lit(0), F.lit(salts - 1))
    return (left.withColumn(_SALT, F.when(left_key.isin(hot), spread).otherwise(0)),
            right.withColumn(_SALT, F.explode(F.when(right_key.isin(hot), every)
                                              .otherwise(F.array(F.lit(0))))))


def balanced_join(left: DataFrame, right: DataFrame, on: list[tuple[str, str]],
                  how: str = "inner", broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                  salts: int = DEFAULT_SALTS, keys_from: DataFrame | None = None) -> DataFrame:
    """Join ``left`` to ``right`` on column pairs ``(left_col, right_col)``.

    Semantics are those of a plain equi-join (NULL keys never match); only the
    physical strategy differs. ``how`` may be inner, left, left_semi or
    left_anti, which all keep the left side as the streamed side.

    The search for hot keys computes ``left`` once more. Where that is costly, as after
    another join, ``keys_from`` gives rows with about the same keys that are cheap to read.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    _, size = estimated_bytes(right)
    l, r = left.alias("_l"), right.alias("_r")
    if size <= broadcast_bytes:
        cond = [F.col(f"_l.{a}") == F.col(f"_r.{b}") for a, b in on]
        joined = l.join(F.broadcast(r), cond, how)
    else:
        l, r = _salted(left, right, on, salts, left if keys_from is None else keys_from)
        l, r = l.alias("_l"), r.alias("_r")
        cond = [F.col(f"_l.{a}") == F.col(f"_r.{b}") for a, b in on]
        cond.append(F.col(f"_l.{_SALT}") == F.col(f"_r.{_SALT}"))
        joined = l.join(r, cond, how)
    keep = [F.col(f"_l.{c}") for c in left.columns]
    if how not in ("left_semi", "left_anti"):
        keep += [F.col(f"_r.{c}") for c in right.columns]
    return joined.select(*keep)
