"""A small catalog and log, made up for the tests, with the cases the star build
must get right. Names, ids and times are invented."""

from __future__ import annotations

from starmart.schema import STAGING_EVENTS, STAGING_SONGS

# (song_id, artist_id, artist_name, title, duration, year)
SONGS = [
    ("SO1", "AR1", "Ana", "One", 100.5, 2001),          # base row
    ("SO1", "AR1", "Ana", "One", 100.5, 2001),          # exact duplicate
    ("SO2", "AR1", "Ana / Bo", "Two", 200.25, 0),       # second name for one artist id
    ("SO3", "AR2", "Cy", "One", 187.40625, 1999),       # title shared with SO1
    ("SO4", "AR2", "Cy", "One", 187.40625, 1999),       # same match key as SO3
    (None, None, "Dee", "Three", 10.0, 0),              # no ids
]

# (userId, level, page, artist, song, length, ts, sessionId)
EVENTS = [
    (1, "free", "NextSong", "Ana", "One", 100.5, 1541903636100, 1),          # match, a Sunday
    (1, "free", "NextSong", "Ana", "One", 100.5, 1541903636900, 1),          # same second
    (1, "paid", "NextSong", "Ana / Bo", "Two", 200.25, 1546214400000, 2),    # tier change
    (2, "free", "NextSong", "Cy", "One", 187.40625, 1541903636500, 3),       # two songs match
    (3, "free", "NextSong", "Cy", "One", 187.41, 1541903700000, 4),          # length differs
    (3, "free", "NextSong", "ana", "One", 100.5, 1541903800000, 4),          # case differs
    (4, "free", "Home", "Ana", "One", 100.5, 1541903900000, 5),              # not a play
    (None, "free", "NextSong", None, None, None, 1541904000000, 6),          # no user, no match
]


def staging_songs(spark):
    rows = []
    for song_id, artist_id, name, title, duration, year in SONGS:
        rows.append((song_id, artist_id, None, None, None, name, duration, 1, title, year))
    return spark.createDataFrame(rows, STAGING_SONGS)


def staging_events(spark):
    rows = []
    for user, level, page, artist, song, length, ts, session in EVENTS:
        rows.append((artist, "Logged In", f"F{user}" if user else None, "F" if user else None,
                     0, f"L{user}" if user else None, length, level, "Town", "PUT", page,
                     None, session, song, 200, ts, "agent", user))
    return spark.createDataFrame(rows, STAGING_EVENTS)
