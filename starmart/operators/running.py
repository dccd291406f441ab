"""Running values per group that stay balanced on very large groups.

A window over a group's whole history puts the group into one task. Here each group is
cut into chunks of its order (say, minutes): a window works within each chunk, each
chunk is reduced to one row, and a second window passes values on from chunk to chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Running:
    """What to gather from the rows so far: the ``last`` non-NULL value, ``max`` or ``sum``."""

    kind: str
    value: Column

    def over(self, window, value: Column) -> Column:
        if self.kind == "last":
            return F.last(value, ignorenulls=True).over(window)
        return (F.max(value) if self.kind == "max" else F.sum(value)).over(window)

    def of_chunk(self, order: Column) -> Column:
        if self.kind == "last":
            return F.max_by(self.value, F.when(self.value.isNotNull(), order))
        return F.max(self.value) if self.kind == "max" else F.sum(self.value)

    def merged(self, own: Column, before: Column) -> Column:
        """Value within the chunk and of the chunks before it, as one."""
        if self.kind == "last":
            return F.coalesce(own, before)
        if self.kind == "max":
            return F.greatest(own, before)
        return F.coalesce(own + before, own, before)


def with_running(rows: DataFrame, group: list[str], order: list[str], chunk: Column,
                 values: dict[str, Running], own_row: bool = False) -> DataFrame:
    """``rows`` with one column per entry of ``values``, gathered from the rows before.

    Rows are ordered within ``group`` by ``order``, which must tell them apart; ``chunk`` must
    not fall in that order. With ``own_row`` the row itself counts too. NULL where no row
    has a value yet.
    """
    base = rows.withColumn("_chunk", chunk)
    last = Window.currentRow if own_row else -1
    within = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, last)
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (base.groupBy(*group, "_chunk")
              .agg(*[r.of_chunk(F.struct(*order)).alias(f"_{n}") for n, r in values.items()])
              .select(*group, "_chunk", *[r.over(before, F.col(f"_{n}")).alias(f"_{n}")
                                          for n, r in values.items()]))
    own = base.select("*", *[r.over(within, r.value).alias(n) for n, r in values.items()])
    keys = [*group, "_chunk"]
    equal = " AND ".join(f"own.`{k}` <=> chunks.`{k}`" for k in keys)
    return own.alias("own").join(chunks.alias("chunks"), F.expr(equal)).select(
        *[F.col(f"own.`{c}`") for c in rows.columns],
        *[r.merged(F.col(f"own.`{n}`"), F.col(f"chunks.`_{n}`")).alias(n) for n, r in values.items()])
