"""Reports on how people listen over time: context of plays, gaps, concurrency, sessions.

Per-user histories are worked through in chunks of minutes (``operators/running``), so one
user may hold any share of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.temporal import epoch_ms_to_timestamp, epoch_ms_to_utc_date
from starmart.operators.joins import balanced_join
from starmart.operators.running import Running, with_running
from starmart.operators.star import PLAY_PAGE
from starmart.plans.approx_reports import SKETCH_LG_K
from starmart.schema import LISTENER_SKETCHES_SPEC
from starmart.sources.landed import LandedSources, user_id_as_int
from starmart.sources.warehouse import Warehouse

LINE_ORDER = ["ts", "file_path", "line_no"]
MINUTE_MS = 60_000
DAY_MS = 86_400_000


def user_lines(log: DataFrame, *columns: str) -> DataFrame:
    """Each log line of a logged-in user once, with the named columns."""
    return (log.filter(F.col("userId") != "")
            .select("file_path", "line_no", "userId", "ts", *columns)
            .dropDuplicates(["file_path", "line_no"]))


def _minute(ts: str = "ts"):
    return F.floor(F.col(ts) / MINUTE_MS)


def play_context_of(log: DataFrame) -> DataFrame:
    """Each play with the level and last page that were valid for its user at that moment."""
    lines = user_lines(log, "level", "page")
    other_page = F.when(F.col("page") != PLAY_PAGE, F.struct("page", "ts"))
    seen = with_running(lines, ["userId"], LINE_ORDER, _minute(), {
        "level_before": Running("last", F.col("level")), "last_page": Running("last", other_page)})
    level_start = F.when(~F.col("level").eqNullSafe(F.col("level_before")), F.col("ts"))
    since = with_running(seen, ["userId"], LINE_ORDER, _minute(),
                         {"level_since": Running("last", level_start)}, own_row=True)
    return since.filter(F.col("page") == PLAY_PAGE).select(
        "file_path", "line_no", user_id_as_int("userId").alias("user_id"),
        epoch_ms_to_timestamp("ts").alias("played_at"), "level",
        epoch_ms_to_timestamp("level_since").alias("level_since"),
        F.col("last_page.page").alias("last_page"),
        epoch_ms_to_timestamp(F.col("last_page.ts")).alias("last_page_at"))


def play_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each play with the user's level, since when, and the page visited last."""
    return play_context_of(LandedSources(spark, source_dir).listen_events())


def session_gaps_of(log: DataFrame) -> DataFrame:
    """Gaps between a user's lines per whole minute, and the sessions each would give."""
    lines = user_lines(log)
    timed = with_running(lines, ["userId"], LINE_ORDER, _minute(),
                         {"before": Running("last", F.col("ts"))})
    gaps = (timed.filter("before is not null")
            .groupBy(_minute_of(F.col("ts") - F.col("before")).alias("gap_minutes"))
            .agg(F.count(F.lit(1)).alias("gaps")))
    users = lines.agg(F.countDistinct("userId").alias("users"))
    # Longer gaps come first, day by day, so that no task holds all lengths.
    longest_first = gaps.withColumn("place", -F.col("gap_minutes"))
    return (with_running(longest_first, [], ["place"], F.floor(F.col("place") / 1440),
                         {"longer": Running("sum", F.col("gaps"))}, own_row=True)
            .join(F.broadcast(users))  # one row
            .select("gap_minutes", "gaps", (F.col("users") + F.col("longer")).alias("sessions")))


def _minute_of(ms):
    return F.floor(ms / MINUTE_MS)


def session_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long users pause between events, to choose the gap that ends a session."""
    return session_gaps_of(LandedSources(spark, source_dir).listen_events())


def concurrent_listeners_of(log: DataFrame) -> DataFrame:
    """Number of listening users at each second where it changes."""
    start = F.expr("ts div 1000")
    covers = (log.filter((F.col("page") == PLAY_PAGE) & (F.col("userId") != "") & (F.col("length") > 0))
              .select("userId", start.alias("start"), (start + F.ceil("length")).alias("end"))
              .groupBy("userId", "start").agg(F.max("end").alias("end")))
    # What a play adds to the user's earlier ones; pieces of one user never overlap.
    seen = with_running(covers, ["userId"], ["start"], F.floor(F.col("start") / 60),
                        {"covered": Running("max", F.col("end"))})
    pieces = seen.withColumn("start", F.greatest("start", "covered")).filter("end > start")
    steps = (pieces.select(F.explode(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("second"), F.lit(-1).alias("step")))).alias("s"))
        .groupBy("s.second").agg(F.sum("s.step").alias("step")).filter("step != 0"))
    return with_running(steps, [], ["second"], F.floor(F.col("second") / 3600),
                        {"listeners": Running("sum", F.col("step"))}, own_row=True).select(
        F.timestamp_seconds("second").alias("at_second"), "listeners")


def concurrent_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users listening at the same time, second by second, to plan streaming capacity."""
    return concurrent_listeners_of(LandedSources(spark, source_dir).listen_events())


def overlapping_sessions_of(log: DataFrame, cell_ms: int = 3_600_000) -> DataFrame:
    """Pairs of sessions at one location that overlap in time.

    A session is present in every cell of time that it touches, and starts in one. Of
    two overlapping sessions the earlier is present where the later starts, so each
    pair is found once, by an equality join on location and cell.
    """
    sessions = (log.filter((F.col("userId") != "") & F.col("location").isNotNull())
                .groupBy("location", user_id_as_int("userId").alias("user"),
                         F.col("sessionId").alias("session"))
                .agg(F.min("ts").alias("start"), F.max("ts").alias("end")))
    cell = F.floor(F.col("start") / cell_ms)
    later = sessions.select("location", "user", "session", "start", "end", cell.alias("cell"))
    earlier = sessions.select("location", "user", "session", "start", "end", F.explode(
        F.sequence(cell, F.floor(F.col("end") / cell_ms))).alias("cell")).toDF(
        "at", "other_user", "other_session", "other_start", "other_end", "present")
    first = F.expr("(other_start, other_user, other_session) < (start, user, session)")
    pairs = balanced_join(later, earlier, [("location", "at"), ("cell", "present")]).filter(
        first & (F.col("start") <= F.col("other_end")))
    own, other = F.struct("user", "session"), F.struct(
        F.col("other_user").alias("user"), F.col("other_session").alias("session"))
    return pairs.select("location", F.least(own, other).alias("a"), F.greatest(own, other).alias("b"),
                        (F.least("end", "other_end") - F.col("start")).alias("overlap_ms")).select(
        "location", F.col("a.user").alias("user_a"), F.col("a.session").alias("session_a"),
        F.col("b.user").alias("user_b"), F.col("b.session").alias("session_b"), "overlap_ms")


def overlapping_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions at one location at the same time: households and shared accounts."""
    return overlapping_sessions_of(LandedSources(spark, source_dir).listen_events())


def upgrade_funnel_of(log: DataFrame, steps: tuple[str, str, str] = ("Home", "Upgrade", "Submit Upgrade"),
                      within_ms: int = DAY_MS) -> DataFrame:
    """How many of three pages each user saw in order, the last soon enough after the first."""
    users = log.filter(F.col("userId") != "").select("userId").distinct()
    place = F.array_position(F.array(*map(F.lit, steps)), F.col("page"))
    # At equal times a later page comes first, so pages seen before have a smaller time.
    visits = (log.filter((F.col("userId") != "") & F.col("page").isin(*steps))
              .select("userId", "ts", (-place).alias("place")).distinct())

    def before(rows: DataFrame, name: str, value) -> DataFrame:
        return with_running(rows, ["userId"], ["ts", "place"], _minute(), {name: Running("last", value)})

    # The latest first page before the latest second page leaves the most time.
    begun = before(visits, "home", F.when(F.col("place") == -1, F.col("ts")))
    ready = before(begun, "start", F.when(F.col("place") == -2, F.col("home")))
    second = (F.col("place") == -2) & (F.col("ts") - F.col("home") <= within_ms)
    third = (F.col("place") == -3) & (F.col("ts") - F.col("start") <= within_ms)
    reached = F.when(third, 3).when(second, 2).when(F.col("place") == -1, 1).otherwise(0)
    per_user = ready.groupBy("userId").agg(F.max(reached).alias("steps"),
                                           F.min(F.when(third, F.col("ts"))).alias("submitted"))
    return users.join(per_user, "userId", "left").select(
        user_id_as_int("userId").alias("user_id"), F.coalesce("steps", F.lit(0)).alias("steps"),
        epoch_ms_to_timestamp("submitted").alias("submitted_at"))


def upgrade_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each user gets from the home page to a submitted upgrade within a day."""
    return upgrade_funnel_of(LandedSources(spark, source_dir).listen_events())


def store_listener_sketches(wh: Warehouse, log: DataFrame) -> None:
    """Store one mergeable summary of listeners per day, level and location."""
    listeners = log.filter((F.col("page") == PLAY_PAGE) & (F.col("userId") != ""))
    wh.write(LISTENER_SKETCHES_SPEC, listeners.groupBy(
        epoch_ms_to_utc_date("ts").alias("day"), "level", "location").agg(
        F.hll_sketch_agg("userId", SKETCH_LG_K).alias("sketch")))


def listener_cube(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Estimated distinct listeners for every grouping by day, level and location."""
    wh = warehouse or Warehouse.fresh(spark)
    store_listener_sketches(wh, LandedSources(spark, source_dir).listen_events())
    names = ["day", "level", "location"]
    grouped = F.concat_ws(",", *[F.when(F.grouping(n) == 0, F.lit(n)) for n in names])
    return (wh.read("listener_sketches").cube(*names)
            .agg(grouped.alias("grouped_by"), F.hll_union_agg("sketch").alias("sketch"))
            # The grand total of no rows is no grouping that occurs.
            .filter("sketch is not null")
            .select("grouped_by", *names, F.hll_sketch_estimate("sketch").cast("double").alias("listeners")))


def weekly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each week's new listeners who play songs again in later weeks."""
    monday = F.date_trunc("week", epoch_ms_to_utc_date("ts")).cast("date")
    weeks = (LandedSources(spark, source_dir).listen_events()
             .filter((F.col("page") == PLAY_PAGE) & (F.col("userId") != ""))
             .select("userId", monday.alias("week")).distinct())
    # One row per user and week: a user's rows are as few as the log has weeks.
    first = F.min("week").over(Window.partitionBy("userId"))
    cohorts = weeks.select(first.alias("cohort_week"), "week").groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("users"))
    started = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("users"))).over(
        Window.partitionBy("cohort_week"))
    return cohorts.select("cohort_week", F.expr("cast(datediff(week, cohort_week) div 7 as int)")
                          .alias("weeks_later"), "users", (F.col("users") / started).alias("retention"))
