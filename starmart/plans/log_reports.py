"""Reports over the landed listening log: quality, sessions, users, traffic.

A log line is identified by (file_path, line_no); rows equal on both are
copies of one line (a file landed twice). Reports that count lines remove the
copies first, with a partial aggregation that collapses them inside each map
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.temporal import (
    epoch_ms_to_start_time, epoch_ms_to_timestamp, epoch_ms_to_utc_date,
)
from starmart.operators.joins import balanced_join
from starmart.operators.ordered import DEFAULT_CHUNK_MS, value_changes
from starmart.operators.star import MATCH_KEYS, PLAY_PAGE, catalog_match_keys
from starmart.operators.topk import top_k
from starmart.session import materialize
from starmart.sources.landed import LandedSources, user_id_as_int



def is_play() -> Column:
    """The row is a song play (page exactly 'NextSong')."""
    return F.col("page") == PLAY_PAGE


def logged_in() -> Column:
    """The row carries a user id ('' means not logged in)."""
    return F.col("userId") != ""


def distinct_lines(log: DataFrame, *cols: str) -> DataFrame:
    """One row per (file_path, line_no) with the requested columns."""
    return log.select("file_path", "line_no", *cols).dropDuplicates(["file_path", "line_no"])


def _count(name: str):
    return F.count(F.lit(1)).cast("bigint").alias(name)


# -- log quality -----------------------------------------------------------------------

def validation_rules() -> dict[str, Column]:
    """The log record rules, each a predicate true on a breaking row."""
    has_song = [F.col("artist"), F.col("song"), F.col("length")]
    return {
        "play_without_song": is_play() & (has_song[0].isNull() | has_song[1].isNull()
                                          | has_song[2].isNull()),
        "song_without_play": ~is_play() & (has_song[0].isNotNull() | has_song[1].isNotNull()
                                           | has_song[2].isNotNull()),
        "bad_user_id": logged_in() & ~F.col("userId").rlike(r"\A[0-9]{1,10}\z"),
        "anonymous_with_user": F.col("auth").isin("Logged Out", "Guest") & logged_in(),
        "bad_level": ~F.col("level").isin("free", "paid"),
        "bad_length": F.col("length").isNotNull() & ~(F.col("length") > 0),
    }


def validate_log_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each record rule (six rules, repeats included)."""
    log = LandedSources(spark, source_dir).listen_events()
    rules = validation_rules()
    counts = log.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).cast("bigint").alias(name)
                       for name, rule in rules.items()])
    pairs = ", ".join(f"'{n}', `{n}`" for n in rules)
    return counts.select(F.expr(f"stack({len(rules)}, {pairs}) AS (rule, violations)"))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file date: rows landed in a file dated after the event's UTC day."""
    log = LandedSources(spark, source_dir).listen_events()
    file_date = F.to_date(F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1))
    dated = log.select(file_date.alias("file_date"), epoch_ms_to_utc_date("ts").alias("event_date"))
    late = dated.filter(F.col("file_date") > F.col("event_date"))
    return late.groupBy("file_date").agg(
        _count("late_rows"),
        F.max(F.datediff("file_date", "event_date")).cast("int").alias("max_delay_days"))


def duplicate_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines present on two or more rows, with the number of copies."""
    log = LandedSources(spark, source_dir).listen_events()
    return (log.groupBy("file_path", "line_no").agg(_count("copies"))
            .filter(F.col("copies") > 1))


def page_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct logged-in users per (page, method, status)."""
    log = LandedSources(spark, source_dir).listen_events()
    return log.groupBy("page", "method", "status").agg(
        _count("events"),
        F.countDistinct(F.when(logged_in(), F.col("userId"))).cast("bigint").alias("users"))


# -- catalog coverage of plays -----------------------------------------------------------

def _catalog_keys(sources: LandedSources) -> DataFrame:
    songs = sources.song_meta().filter(F.col("song_id").isNotNull())
    return catalog_match_keys(songs, with_ids=False).distinct()


_KEYS = [("artist", "artist_name"), ("song", "title"), ("length", "duration")]


def match_rate_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day: distinct plays, those matching a catalog song, and the share."""
    src = LandedSources(spark, source_dir)
    lines = distinct_lines(src.listen_events().filter(is_play()), "artist", "song", "length", "ts")
    keys = _catalog_keys(src).withColumn("_hit", F.lit(1))
    joined = balanced_join(lines, keys, _KEYS, "left")
    per_day = joined.groupBy(epoch_ms_to_utc_date("ts").alias("day")).agg(
        _count("plays"), F.count("_hit").cast("bigint").alias("matched"))
    return per_day.withColumn("match_rate", F.col("matched") / F.col("plays"))


def unmatched_songs(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most played (artist, song) pairs that match no catalog song."""
    src = LandedSources(spark, source_dir)
    plays = src.listen_events().filter(is_play()).select("artist", "song", "length")
    # Pre-aggregate identical plays so the join carries one row per play tuple.
    per_tuple = plays.groupBy("artist", "song", "length").agg(_count("n"))
    missing = balanced_join(per_tuple, _catalog_keys(src), _KEYS, "left_anti")
    per_pair = missing.groupBy("artist", "song").agg(F.sum("n").cast("bigint").alias("plays"))
    return top_k(per_pair, "plays", ["artist", "song"], k)


def monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users and distinct play lines per (year, month, level)."""
    log = LandedSources(spark, source_dir).listen_events().filter(is_play() & logged_in())
    t = epoch_ms_to_start_time("ts")
    keyed = log.select(F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month"),
                       "level", "userId", "file_path", "line_no")
    return keyed.groupBy("year", "month", "level").agg(
        F.countDistinct("userId").cast("bigint").alias("users"),
        F.countDistinct("file_path", "line_no").cast("bigint").alias("plays"))


# -- sessions ---------------------------------------------------------------------------------

def session_summary_from(log: DataFrame) -> DataFrame:
    """One row per (userId, sessionId) over distinct lines."""
    lines = distinct_lines(log, "userId", "sessionId", "ts", "page")
    return lines.groupBy(F.col("userId").alias("user_id"),
                         F.col("sessionId").alias("session_id")).agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("first_event"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_event"),
        _count("events"),
        F.count_if(is_play()).cast("bigint").alias("plays"))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who, first and last event, events and plays of every session."""
    return session_summary_from(LandedSources(spark, source_dir).listen_events())


PLAY_BUCKETS = [(0, 0, "0"), (1, 1, "1"), (2, 4, "2-4"), (5, 9, "5-9"), (10, 19, "10-19")]


def session_length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions and distinct users per bucket of plays per session."""
    sessions = session_summary(spark, source_dir)
    bucket = F.lit("20+")
    for lo, hi, label in reversed(PLAY_BUCKETS):
        bucket = F.when(F.col("plays").between(lo, hi), F.lit(label)).otherwise(bucket)
    return sessions.groupBy(bucket.alias("bucket")).agg(
        _count("sessions"),
        F.countDistinct(F.when(F.col("user_id") != "", F.col("user_id"))).cast("bigint")
        .alias("users"))


# -- users over time -------------------------------------------------------------------------

def user_first_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last activity, events, plays and sessions per logged-in user."""
    log = LandedSources(spark, source_dir).listen_events().filter(logged_in())
    lines = distinct_lines(log, "userId", "ts", "page", "sessionId")
    return lines.groupBy(user_id_as_int("userId").alias("user_id")).agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("first_seen"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_seen"),
        _count("events"),
        F.count_if(is_play()).cast("bigint").alias("plays"),
        F.countDistinct("sessionId").cast("bigint").alias("sessions"))


_EVENT_ORDER = ["ts", "file_path", "line_no"]


def _user_events(log: DataFrame) -> DataFrame:
    return log.filter(logged_in()).select(user_id_as_int("userId").alias("user_id"),
                                        "ts", "file_path", "line_no", "level")


def level_changes_from(log: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Every event whose level differs from the user's previous event."""
    events = _user_events(log)
    changes = value_changes(events, "user_id", _EVENT_ORDER, "level",
                            F.floor(F.col("ts") / chunk_ms))
    return changes.select("user_id", epoch_ms_to_timestamp("ts").alias("changed_at"),
                          F.col("previous").alias("from_level"), F.col("level").alias("to_level"))


def level_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each change of a user's subscription level, when first seen."""
    return level_changes_from(LandedSources(spark, source_dir).listen_events())


def level_history_from(log: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Runs of equal level per user with validity intervals."""
    events = _user_events(log)
    order = F.struct(*[F.col(c) for c in _EVENT_ORDER])
    first = events.groupBy("user_id").agg(F.min_by(F.struct(*_EVENT_ORDER, "level"), order)
                                          .alias("f"))
    starts = first.select("user_id", *[F.col(f"f.{c}").alias(c) for c in _EVENT_ORDER],
                          F.col("f.level").alias("level"))
    changes = value_changes(events, "user_id", _EVENT_ORDER, "level",
                            F.floor(F.col("ts") / chunk_ms))
    runs = starts.unionByName(changes.select("user_id", *_EVENT_ORDER, "level"))
    # One row per run: a user has far fewer runs than events.
    nxt = Window.partitionBy("user_id").orderBy(*_EVENT_ORDER)
    return runs.select("user_id", "level",
                       epoch_ms_to_timestamp("ts").alias("valid_from"),
                       epoch_ms_to_timestamp(F.lead("ts").over(nxt)).alias("valid_to"))


def latest_user_rows(events: DataFrame) -> DataFrame:
    """One row per user: attributes of the latest event (ts, file_path, line_no)."""
    order = F.struct("ts", "file_path", "line_no")
    attrs = F.struct("first_name", "last_name", "gender", "level", "ts")
    latest = events.groupBy("user_id").agg(F.max_by(attrs, order).alias("a"))
    return latest.select("user_id", "a.first_name", "a.last_name", "a.gender", "a.level",
                         epoch_ms_to_timestamp("a.ts").alias("as_of"))


def user_events_for_merge(log: DataFrame) -> DataFrame:
    return log.filter(logged_in()).select(
        user_id_as_int("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", "ts", "file_path", "line_no")


def log_outcomes(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """(file_path, outcome, line_count): what became of each landed log row.

    A row gets the first outcome that applies: ``copy``, ``not_a_play``, ``no_user``,
    ``unknown_artist``, ``unknown_title``, ``other_length``, ``same_second`` (an earlier
    play gives the same fact rows) or ``loaded``.
    """
    values = ["userId", "level", "sessionId", "location", "userAgent"]
    early = (F.when(~F.col("page").eqNullSafe(PLAY_PAGE), "not_a_play")
             .when(F.col("userId") == "", "no_user"))
    # Every step below reads the stored lines: the log is shuffled once to find the copies.
    lines = materialize(log.withColumn("outcome", early).withColumn(
        "name", F.struct("artist", "song", "length")).select(
        "file_path", "line_no", "outcome", "ts",
        *[F.when(F.col("outcome").isNull(), F.col(c)).alias(c) for c in ["name", *values]])
        .dropDuplicates(["file_path", "line_no"]))
    songs = materialize(catalog.filter("song_id is not null and artist_id is not null")
                        .select("artist_name", "title", "duration").distinct())
    # Each (artist, song, length) is looked up once, however often it was played.
    names = materialize(lines.filter(F.col("outcome").isNull() & (F.col("userId") != ""))
                        .select("name.*").distinct())
    looked_up = names
    for column, on in (("artist_known", MATCH_KEYS[:1]), ("title_known", MATCH_KEYS[:2]),
                       ("length_known", MATCH_KEYS)):
        known = songs.select(*[right for _, right in on]).distinct().withColumn(column, F.lit(True))
        looked_up = balanced_join(looked_up, known, on, "left", keys_from=names).drop(
            *[right for _, right in on])
    state = (F.when(F.col("artist_known").isNull(), "unknown_artist")
             .when(F.col("title_known").isNull(), "unknown_title")
             .when(F.col("length_known").isNull(), "other_length").otherwise("matched"))
    states = materialize(looked_up.select(
        F.struct("artist", "song", "length").alias("known_name"), state.alias("state")))
    played = lines.filter(F.col("outcome").isNull()).drop("outcome")
    settled = materialize(balanced_join(played, states, [("name", "known_name")], "left").select(
        *played.columns, F.col("state").alias("outcome")))
    first = (settled.filter("outcome = 'matched'")
             .groupBy(F.expr("ts div 1000").alias("second"), "name", *values)
             .agg(F.min(F.struct("ts", "file_path", "line_no")).alias("first"))
             .groupBy("first.file_path").agg(F.count(F.lit(1)).alias("loaded")))
    outcomes = lines.filter(F.col("outcome").isNotNull()).select("file_path", "outcome").unionByName(
        settled.select("file_path", "outcome"))
    counts = outcomes.groupBy("file_path").pivot("outcome", [
        "not_a_play", "no_user", "unknown_artist", "unknown_title", "other_length", "matched"]).count()
    copies = log.groupBy("file_path").agg(F.count(F.lit(1)).alias("landed"))
    per_file = (copies.join(counts, "file_path").join(first, "file_path", "left").fillna(0)
                .withColumn("same_second", F.col("matched") - F.col("loaded"))
                .withColumn("copy", F.expr("landed - not_a_play - no_user - unknown_artist - "
                                           "unknown_title - other_length - matched")))
    outcomes = ["copy", "not_a_play", "no_user", "unknown_artist", "unknown_title", "other_length",
                "same_second", "loaded"]
    return (per_file.unpivot("file_path", outcomes, "outcome", "line_count")
            .filter("line_count > 0"))


def reconcile_log_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account for every landed log row: did it reach the fact, and if not, why?"""
    src = LandedSources(spark, source_dir)
    return log_outcomes(src.listen_events(), src.song_meta())
