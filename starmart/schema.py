"""Table layouts of the warehouse: staging, fact and dimensions.

Each ``TableSpec`` carries the schema, the declared key (documented and
reported on, never enforced), the columns that must not be NULL (enforced at
write time), and the physical layout used when the table is stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS_NTZ = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The log layout, in staging column order. The order matters: the path-mapped
# loader fills column p from the p-th JSON path.
STAGING_EVENTS = _struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
    ("itemInSession", I), ("lastName", S), ("length", D), ("level", S),
    ("location", S), ("method", S), ("page", S), ("registration", D),
    ("sessionId", I), ("song", S), ("status", I), ("ts", L),
    ("userAgent", S), ("userId", I),
)

STAGING_SONGS = _struct(
    ("song_id", S), ("artist_id", S), ("artist_latitude", D),
    ("artist_longitude", D), ("artist_location", S), ("artist_name", S),
    ("duration", D), ("num_songs", I), ("title", S), ("year", I),
)

SONGPLAYS = _struct(
    ("songplay_id", L), ("start_time", TS_NTZ), ("user_id", I), ("level", S),
    ("song_id", S), ("artist_id", S), ("session_id", I), ("location", S),
    ("user_agent", S),
)

USERS = _struct(("user_id", I), ("first_name", S), ("last_name", S),
                ("gender", S), ("level", S))

SONGS = _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I),
                ("duration", D))

ARTISTS = _struct(("artist_id", S), ("name", S), ("location", S),
                  ("latitude", D), ("longitude", D))

TIME = _struct(("start_time", TS_NTZ), ("hour", I), ("day", I), ("week", I),
               ("month", I), ("year", I), ("weekday", I))

# Raw deliveries: one row per log line, one row per song file.
LOG_LINES = _struct(("file_path", S), ("line_no", I),
                    ("modified_at", T.TimestampType()), ("line", S))
SONG_FILES = _struct(("file_path", S), ("modified_at", T.TimestampType()),
                     ("body", S))

QUARANTINE = _struct(("file_path", S), ("line_no", I), ("line", S),
                     ("reason", S))

# The eight columns that identify a songplay; the fact is distinct over them.
SONGPLAY_TUPLE = ("start_time", "user_id", "level", "song_id", "artist_id",
                  "session_id", "location", "user_agent")


@dataclass(frozen=True)
class TableSpec:
    """Schema, constraints and storage layout of one warehouse table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    references: dict[str, str] = field(default_factory=dict)
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()
    replicated: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


STAGING_EVENTS_SPEC = TableSpec("staging_events", STAGING_EVENTS)
STAGING_SONGS_SPEC = TableSpec("staging_songs", STAGING_SONGS)
SONGPLAYS_SPEC = TableSpec(
    "songplays", SONGPLAYS, key=("songplay_id",),
    required=("start_time", "user_id", "level", "song_id", "artist_id",
              "session_id"),
    references={"start_time": "time", "user_id": "users", "song_id": "songs",
                "artist_id": "artists"},
    bucket_by="artist_id", sort_by=("songplay_id",))
USERS_SPEC = TableSpec("users", USERS, key=("user_id",), sort_by=("user_id",),
                       replicated=True)
SONGS_SPEC = TableSpec("songs", SONGS, key=("song_id",),
                       required=("title", "artist_id", "year", "duration"),
                       sort_by=("song_id",), replicated=True)
ARTISTS_SPEC = TableSpec("artists", ARTISTS, key=("artist_id",),
                         bucket_by="artist_id")
TIME_SPEC = TableSpec("time", TIME, key=("start_time",),
                      sort_by=("start_time",))
QUARANTINE_SPEC = TableSpec("quarantine", QUARANTINE)
SONG_QUARANTINE_SPEC = TableSpec("song_quarantine", QUARANTINE)
# What later deliveries brought, by file: a file delivered again replaces its rows.
_FILE = (("file_path", S),)
DELIVERED_EVENTS_SPEC = TableSpec("delivered_events", T.StructType(
    _struct(*_FILE).fields + STAGING_EVENTS.fields))
DELIVERED_SONGS_SPEC = TableSpec("delivered_songs", T.StructType(
    _struct(*_FILE).fields + STAGING_SONGS.fields))
# Latest attributes per user; the winning event's ts, file and line are kept so
# that merging batches in any order gives the same rows.
USERS_CURRENT = _struct(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S),
                        ("level", S), ("as_of", T.TimestampType()), ("as_of_ts", L),
                        ("as_of_file", S), ("as_of_line", I))
USERS_CURRENT_SPEC = TableSpec("users_current", USERS_CURRENT, key=("user_id",),
                               sort_by=("user_id",))
# Level runs per user with validity intervals.
USERS_LEVEL_HISTORY = _struct(("user_id", I), ("level", S),
                              ("valid_from", T.TimestampType()), ("valid_to", T.TimestampType()))
USERS_LEVEL_HISTORY_SPEC = TableSpec("users_level_history", USERS_LEVEL_HISTORY,
                                     key=("user_id", "valid_from"), sort_by=("user_id",))
# Logged-in events kept for rebuilding level histories.
USER_EVENTS_SPEC = TableSpec("user_events", _struct(("userId", S), ("ts", L), ("file_path", S),
                                                    ("line_no", I), ("level", S)))
# Mergeable summaries of who listened, per day, level and location.
LISTENER_SKETCHES_SPEC = TableSpec("listener_sketches", _struct(
    ("day", T.DateType()), ("level", S), ("location", S), ("sketch", T.BinaryType())),
    key=("day", "level", "location"), sort_by=("day",))
# Files whose lines an incremental load has already taken in.
LOADED_FILES_SPEC = TableSpec("loaded_files", _struct(("file_path", S)))

STAR_SPECS = (SONGPLAYS_SPEC, USERS_SPEC, SONGS_SPEC, ARTISTS_SPEC, TIME_SPEC)
ALL_SPECS = (STAGING_EVENTS_SPEC, STAGING_SONGS_SPEC) + STAR_SPECS
SPECS = {s.name: s for s in ALL_SPECS + (QUARANTINE_SPEC,)}
