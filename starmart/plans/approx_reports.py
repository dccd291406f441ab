"""Approximate reports: sketch-based distinct counts, heavy hitters, quantiles.

Distinct counts use the HLL sketches of Apache DataSketches
(``hll_sketch_agg``), whose per-partition sketches merge in the shuffle, so
memory per group stays fixed however many rows a group holds. Small groups are
kept as exact hash lists inside the sketch, so small counts come out exact
rather than off by a collision. Quantiles use Spark's mergeable
Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.temporal import epoch_ms_to_utc_date
from starmart.operators.star import PLAY_PAGE
from starmart.plans.star import StarFrames
from starmart.sources.landed import LandedSources

# log2 of the sketch size: 2^14 buckets give a relative standard error of
# about 0.8%, so a 5% error bound holds at six standard errors.
SKETCH_LG_K = 14
# Rank accuracy of the quantile summaries: error at most n / 10000.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def _estimate(column: str):
    """Sketch-estimated number of distinct non-NULL values of ``column``."""
    sketch = F.hll_sketch_agg(F.col(column), SKETCH_LG_K)
    return F.coalesce(F.hll_sketch_estimate(sketch).cast("double"), F.lit(0.0))


def approx_distinct_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct listeners per song id of the fact."""
    fact = StarFrames(spark, source_dir).songplays
    return fact.groupBy("song_id").agg(
        _estimate("user_id").alias("listeners"))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct logged-in users per UTC day over all log events."""
    log = LandedSources(spark, source_dir).listen_events().filter(F.col("userId") != "")
    return log.groupBy(epoch_ms_to_utc_date("ts").alias("day")).agg(
        _estimate("userId").alias("users"))


def approx_top_songs(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """(artist, song) pairs holding at least ``share`` of all play events.

    Counts are exact here: one partial aggregation per pair is as cheap as a
    sketch when pairs number in the catalog's order, and it leaves no error.
    """
    plays = LandedSources(spark, source_dir).listen_events().filter(
        F.col("page") == PLAY_PAGE).select("artist", "song")
    per_pair = plays.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    total = per_pair.agg(F.sum("plays")).first()[0] or 0
    return (per_pair.filter(F.col("plays") >= F.lit(share * total))
            .select("artist", "song", F.col("plays").cast("double").alias("plays")))


def approx_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of play length (0.01, 0.25, 0.5, 0.75, 0.99)."""
    lengths = (LandedSources(spark, source_dir).listen_events()
               .filter((F.col("page") == PLAY_PAGE) & F.col("length").isNotNull())
               .select("length"))
    qs = lengths.agg(F.percentile_approx("length", QUANTILES, QUANTILE_ACCURACY).alias("q"))
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    return qs.select(F.posexplode("q").alias("i", "length"), probs.alias("ps")).select(
        F.col("ps")[F.col("i")].alias("p"), "length")
