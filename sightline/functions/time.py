"""Time expressions.

All bucketing is done on epoch microseconds, so results do not depend on the
session time zone and stay inside generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` containing ``ts``."""
    micros = F.unix_micros(_col(ts))
    width = F.lit(int(seconds * MICROS_PER_SECOND))
    return F.timestamp_micros(micros - F.pmod(micros, width))


def second_of(ts: Column | str) -> Column:
    """``ts`` cut to the whole second."""
    return bucket_start(ts, 1)


def minute_of(ts: Column | str) -> Column:
    """``ts`` cut to the minute (UTC)."""
    return bucket_start(ts, 60)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    micros = F.unix_micros(_col(ts))
    day_micros = F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    return F.date_from_unix_date(((micros - F.pmod(micros, day_micros)) / day_micros).cast("int"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of ``ts``, the fraction dropped."""
    return F.unix_seconds(_col(ts))


def clock_label(ts: Column | str) -> Column:
    """``HH:mm:ss`` of ``ts`` in UTC, 24-hour clock, fraction dropped."""
    secs = F.pmod(F.unix_seconds(_col(ts)), F.lit(SECONDS_PER_DAY))
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                           (F.pmod(secs, F.lit(3600)) / 60).cast("int"), F.pmod(secs, F.lit(60)))


def plus_seconds(ts: Column | str, seconds: float) -> Column:
    """``ts`` shifted by a fixed number of seconds (no calendar logic)."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(round(seconds * MICROS_PER_SECOND))))


def parse_bound(value: str | dt.datetime | None, default: dt.datetime) -> dt.datetime:
    """A range bound as an aware UTC datetime.

    Text is ISO 8601; a value without a zone is UTC. Malformed text raises
    ``ValueError`` rather than silently falling back to the default.
    """
    if value is None:
        return default
    if isinstance(value, str):
        try:
            parsed = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
        except ValueError as exc:
            raise ValueError(f"not an ISO timestamp: {value!r}") from exc
    else:
        parsed = value
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc)


def resolve_range(start, end, now=None,
                  default_span: dt.timedelta = dt.timedelta(hours=1)) -> tuple[dt.datetime, dt.datetime]:
    """Bounds of a report range as aware UTC datetimes.

    Each missing bound defaults on its own: ``start`` to ``now`` minus one
    hour, ``end`` to ``now`` (the current time unless given).
    """
    current = parse_bound(now, dt.datetime.now(dt.timezone.utc))
    return parse_bound(start, current - default_span), parse_bound(end, current)


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def in_range(ts: Column | str, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts <= end``, both ends inclusive."""
    c = _col(ts)
    return (c >= ts_literal(start)) & (c <= ts_literal(end))
