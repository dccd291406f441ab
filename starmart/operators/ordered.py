"""Per-group sequence operators that stay balanced on very large groups.

A window over one user's whole history puts that user's rows in one task;
when one user holds a large share of all rows, that task holds it all. These
operators split each group into time chunks, work inside each chunk with a
window, and stitch chunk boundaries together with a second, tiny window over
one summary row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_MS = 3_600_000


def value_changes(df: DataFrame, group: str, order: list[str], value: str,
                  chunk: Column) -> DataFrame:
    """Rows whose ``value`` differs from that of the previous row of its group.

    Rows are ordered within ``group`` by the ``order`` columns; ``chunk`` must
    be non-decreasing in that order (for example the hour of the first order
    column). Output: the changed rows' columns plus ``previous`` (the value
    before the change). A group's first row is never a change.
    """
    base = df.select("*", chunk.alias("_chunk"))
    in_chunk = Window.partitionBy(group, "_chunk").orderBy(*order)
    ranked = base.select("*", F.lag(value).over(in_chunk).alias("_prev_in_chunk"),
                         F.row_number().over(in_chunk).alias("_pos"))
    inner = (ranked.filter(F.col("_prev_in_chunk").isNotNull()
                           & ~F.col(value).eqNullSafe(F.col("_prev_in_chunk")))
             .withColumn("previous", F.col("_prev_in_chunk")))
    # One summary row per chunk: its first row and its last value.
    order_struct = F.struct(*[F.col(c) for c in order])
    summary = base.groupBy(group, "_chunk").agg(
        F.max_by(F.col(value), order_struct).alias("_last"))
    across = Window.partitionBy(group).orderBy("_chunk")
    prev_chunk = summary.select(group, "_chunk",
                                F.lag("_last").over(across).alias("_prev_chunk_last"),
                                F.lag("_chunk").over(across).alias("_prev_chunk"))
    firsts = ranked.filter(F.col("_pos") == 1).join(prev_chunk, [group, "_chunk"])
    boundary = (firsts.filter(F.col("_prev_chunk").isNotNull()
                              & ~F.col(value).eqNullSafe(F.col("_prev_chunk_last")))
                .withColumn("previous", F.col("_prev_chunk_last")))
    cols = df.columns + ["previous"]
    return inner.select(*cols).unionByName(boundary.select(*cols))


def consecutive_pairs(df: DataFrame, group: str, order: list[str], value: str,
                      chunk: Column) -> DataFrame:
    """(value, next_value) for every row and the row after it in its group.

    Rows are ordered within ``group`` by ``order``; ``chunk`` must be
    non-decreasing in that order. Pairs inside a chunk come from a window over
    the chunk; the pair across a chunk boundary joins each chunk's last value
    to the first value of the group's next chunk.
    """
    base = df.select(group, *order, value, chunk.alias("_chunk"))
    in_chunk = Window.partitionBy(group, "_chunk").orderBy(*order)
    inner = (base.select(F.col(value).alias("value"),
                         F.lead(value).over(in_chunk).alias("next_value"))
             .filter(F.col("next_value").isNotNull()))
    order_struct = F.struct(*[F.col(c) for c in order])
    ends = base.groupBy(group, "_chunk").agg(
        F.min_by(F.col(value), order_struct).alias("_first"),
        F.max_by(F.col(value), order_struct).alias("_last"))
    across = Window.partitionBy(group).orderBy("_chunk")
    boundary = (ends.select(F.col("_last").alias("value"),
                            F.lead("_first").over(across).alias("next_value"))
                .filter(F.col("next_value").isNotNull()))
    return inner.unionByName(boundary)
