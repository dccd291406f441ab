"""Zone-free conversions of epoch-millisecond event times.

Every function here is plain arithmetic on the epoch value or on a
``TIMESTAMP_NTZ``, so results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MS_PER_DAY = 86_400_000
_MS_PER_HOUR = 3_600_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_start_time(ms: str | Column) -> Column:
    """Whole seconds since the epoch as a zone-free timestamp.

    Milliseconds are dropped by integer division, so events in the same second
    share one start time.
    """
    seconds = F.floor(_col(ms) / 1000).cast("bigint")
    return F.expr(_EPOCH_NTZ) + seconds * F.expr("INTERVAL '1' SECOND")


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    """The instant of an epoch-millisecond value, milliseconds kept (UTC)."""
    return F.timestamp_millis(_col(ms).cast("bigint"))


def epoch_ms_to_utc_date(ms: str | Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / _MS_PER_DAY).cast("int"))


def epoch_ms_to_utc_hour(ms: str | Column) -> Column:
    """The UTC hour an epoch-millisecond value falls in, as an instant."""
    return F.timestamp_millis(F.floor(_col(ms) / _MS_PER_HOUR) * _MS_PER_HOUR)


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """Calendar parts of a zone-free timestamp.

    ``week`` is the ISO 8601 week and ``year`` the calendar year, taken
    independently (2018-12-31 is week 1 of year 2018); ``weekday`` runs from
    0 for Sunday to 6 for Saturday.
    """
    t = _col(ts)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "weekday": (F.dayofweek(t) - 1).cast("int"),
    }
