"""Dense surrogate keys: number the rows of a DataFrame 0..n-1 without gaps.

Each partition counts its rows, the counts become running offsets (one row
per partition, broadcast), and every row takes its partition offset plus its
position in the partition. No step moves all rows through one task, and
nothing is sorted globally.

The numbering needs each partition to hold the same rows in the same order
every time it is computed (the counting and the numbering read it twice, and
tasks may be retried or executors lost). Two ways to get that:

* ``order`` given: the input must come straight out of a hash shuffle (a
  DISTINCT or GROUP BY), which fixes the set of rows in each partition, and
  ``order`` must be unique per row; each partition is then sorted by it.
  Nothing is written.
* otherwise the rows are first written as Parquet to the shared checkpoint
  folder (:func:`~starmart.session.materialize`); a file scan splits the same
  way every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize


def with_dense_ids(df: DataFrame, id_col: str, start: int = 0,
                   order: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """``df`` with a BIGINT ``id_col`` numbering its rows from ``start``.

    The order of the numbers is left open; they are unique and gap-free.
    """
    if order:
        fixed = df.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
    else:
        fixed = materialize(df)
    located = fixed.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mid"))
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the row position in the lower 33 bits.
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    numbered = located.join(F.broadcast(offsets), "_pid")
    new_id = (F.lit(start).cast("bigint") + F.col("_offset") + position).alias(id_col)
    return numbered.select(new_id, *[F.col(c) for c in df.columns])
