"""Time column functions that do not depend on the session time zone unless asked."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstate.functions.text import ColumnOrName, col

# Whole seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
STATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

_STATE_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def epoch_seconds_in_range(seconds: ColumnOrName) -> Column:
    s = col(seconds)
    return s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def utc_wall_clock(seconds: ColumnOrName) -> Column:
    """Whole epoch seconds as a ``timestamp_ntz`` holding the UTC wall-clock time."""
    return F.timestamp_add("SECOND", col(seconds), _ntz_epoch())


def format_epoch(ts_seconds: ColumnOrName, fmt: str = STATE_TIME_FORMAT, zone: str | None = "UTC") -> Column:
    """Format fractional epoch seconds, truncated toward zero, as text.

    ``zone="UTC"`` (the default) or any fixed zone id gives a result independent of
    the session; ``zone=None`` follows the session time zone. NULL when the time is
    NULL or its year falls outside 1 to 9999.
    """
    secs = col(ts_seconds).try_cast("long")
    wall = utc_wall_clock(secs)
    if zone is not None and zone.upper() == "UTC" and fmt == STATE_TIME_FORMAT:
        return F.when(epoch_seconds_in_range(secs), wall.cast("string"))
    if zone is None:
        wall = F.timestamp_seconds(secs)
    elif zone.upper() != "UTC":
        wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), wall)
    return F.when(epoch_seconds_in_range(secs), F.date_format(wall, fmt))


def epoch_millis(ts: ColumnOrName | None = None, ntz: bool = False) -> Column:
    """Whole milliseconds since 1970-01-01 UTC, rounded down; the current time by default.

    ``ntz=True`` reads a ``timestamp_ntz`` column as UTC wall-clock time.
    """
    if ts is None:
        return F.unix_millis(F.current_timestamp())
    if ntz:
        return F.timestamp_diff("MILLISECOND", _ntz_epoch(), col(ts))
    return F.unix_millis(col(ts))


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def utc_minute(ts: ColumnOrName) -> Column:
    """An instant truncated to its whole UTC minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(ts)) / F.lit(60)) * F.lit(60))


def millis_to_timestamp(ms: ColumnOrName) -> Column:
    """Epoch milliseconds as an instant; NULL outside years 1 to 9999."""
    ms = col(ms)
    secs = F.floor(ms / F.lit(1000))
    return F.when(epoch_seconds_in_range(secs), F.timestamp_millis(ms))


def parse_state_time(text: ColumnOrName) -> Column:
    """Epoch seconds of ``yyyy-MM-dd HH:mm:ss`` text read as UTC; NULL for any other text."""
    t = col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    parsed = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(t.rlike(_STATE_TIME_PATTERN), F.timestamp_diff("SECOND", _ntz_epoch(), parsed))


def utc_hour(ts: ColumnOrName) -> Column:
    """The UTC hour of the day (0 to 23) of an instant."""
    return F.floor(F.pmod(F.unix_seconds(col(ts)), F.lit(86400)) / F.lit(3600)).cast("int")
