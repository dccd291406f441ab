"""Graph reports over listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import pagerank
from starmart.operators.ordered import DEFAULT_CHUNK_MS, consecutive_pairs
from starmart.operators.star import PLAY_PAGE
from starmart.sources.landed import LandedSources


def song_transitions(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weighted edges (src, dst, weight) between consecutive plays of a
    session, and the nodes (one row per play; ``node`` column).

    Nodes are (artist, song) structs. Plays are distinct lines; within a
    session they are ordered by ts, itemInSession, file_path, line_no.
    """
    plays = (log.filter((F.col("page") == PLAY_PAGE) & F.col("artist").isNotNull()
                        & F.col("song").isNotNull())
             .select("file_path", "line_no", "sessionId", "ts", "itemInSession",
                     F.struct("artist", "song").alias("node"))
             .dropDuplicates(["file_path", "line_no"]))
    # Sessions are cut into hour chunks so that no task holds a whole long
    # session; chunk boundaries are stitched by consecutive_pairs.
    steps = consecutive_pairs(plays, "sessionId", ["ts", "itemInSession", "file_path", "line_no"],
                              "node", F.floor(F.col("ts") / DEFAULT_CHUNK_MS))
    edges = (steps.groupBy(F.col("value").alias("src"), F.col("next_value").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    return edges, plays.select("node")


def song_transition_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of songs over the played-next graph."""
    log = LandedSources(spark, source_dir).listen_events()
    edges, nodes = song_transitions(log)
    ranks = pagerank(edges, nodes)
    return ranks.select(F.col("node.artist").alias("artist"), F.col("node.song").alias("song"),
                        "rank")
