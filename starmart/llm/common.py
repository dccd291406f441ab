"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The landed Parquet table ``name``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def keyed_text(docs: DataFrame, id_col: str, text_col: str, null_as: str | None = "") -> DataFrame:
    """Only the two columns an operator reads, as ``doc_id`` and ``text``.

    Other columns are dropped here, so their names never clash with results.
    NULL texts become ``null_as`` (None keeps them NULL).
    """
    text = F.col(text_col) if null_as is None else F.coalesce(F.col(text_col), F.lit(null_as))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))


def fold_of(id_col: str, folds: int) -> Column:
    """Stable fold number of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all of a smaller label).

    Rows are chosen by a hash of their id, so the choice does not depend on
    how the table is partitioned. Only the count of each label is collected.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    if not counts:
        return rows
    share = F.element_at(F.create_map(*[F.lit(x) for label, n in counts.items()
                                        for x in (label, min(1.0, per_label / n))]),
                         F.col(label_col))
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(1 << 20)) / float(1 << 20)
    return rows.where(place < share)


def map_rows(df: DataFrame, schema: str, function: Callable[..., dict]) -> DataFrame:
    """Apply ``function(columns) -> columns`` to each Arrow batch.

    ``function`` gets one Python list per input column, as keywords, and
    returns one list per column of ``schema``. Long texts keep batches small:
    a batch is passed on in slices of at most 1,000 rows.
    """
    target = pa.schema([pa.field(f.name, to_arrow_type(f.dataType))
                        for f in T.StructType.fromDDL(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                out = function(**{n: part.column(i).to_pylist()
                                  for i, n in enumerate(part.schema.names)})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)

