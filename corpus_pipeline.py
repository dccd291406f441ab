"""A corpus made ready for training: STAGES in order, each on what the last kept.

Each stage takes ``(spark, docs, source_dir)``, where ``docs`` is read from Parquet files, and
returns a DataFrame; it is written as Parquet and read again as the next stage's ``docs``. All stages but the
last return the columns of ``docs``. Extra columns are carried along. NULL texts
count as texts without language, so the first stage removes them. Rows that repeat an
id, or have none, are documents like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import exact_dedup, jaccard_join, language_id, packing, secret_scan
from starmart.llm.common import map_rows, read_table
from starmart.session import materialize


def _choose(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` whose ``row_key`` is among the ``doc_id`` that ``choose`` returns.

    Ids may repeat or be NULL, so a row goes by its place: its file and its number there.
    """
    place = F.concat(F.hex(F.xxhash64("_metadata.file_path")), F.lit(":"), F.col("_metadata.row_index"))
    keyed = docs.withColumn("row_key", place)
    chosen = choose(keyed).select(F.col("doc_id").alias("row_key"))
    return keyed.join(chosen, "row_key", "left_semi").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised."""
    model = language_id.train(docs, "text", "lang", "doc_id")
    return _choose(docs, lambda keyed: language_id.identify(keyed, model, id_col="row_key").where("not rejected"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of documents with equal texts keep one."""
    return _choose(docs, lambda keyed: exact_dedup.mark_duplicates(keyed, id_col="row_key").where("kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class that shares 80% of its five-word shingles."""
    return _choose(docs, lambda keyed: jaccard_join.similar_classes(
        keyed, size=5, percent=80, id_col="row_key").where("doc_id = component_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    names = docs.columns

    def run(**columns):
        texts = [t if t is None else secret_scan.redact(t) for t in columns["text"]]
        return {**columns, "text": texts, "n_chars": [t if t is None else len(t) for t in texts]}

    return map_rows(docs, ", ".join(f"`{n}` {docs.schema[n].dataType.simpleString()}" for n in names), run)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4,096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("jaccard_join", keep_one_of_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the landed documents."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
