"""Market-clock Column expressions.

Timestamps are instants. The market clock (its date, time of day and weekday)
is derived from the instant and an explicit market time zone, never from the
Spark session time zone or the host clock, so results do not depend on where
the job runs. All expressions are built-in Spark functions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.params import DEFAULT_SESSION, SessionParams

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hms_micros(hms: str) -> int:
    """'HH:MM:SS[.ffffff]' as microseconds after midnight."""
    h, m, s = hms.split(":")
    return int(h) * 3600 * MICROS_PER_SECOND + int(m) * MICROS_PER_MINUTE + round(float(s) * MICROS_PER_SECOND)


def utc_wall_clock(ts) -> Column:
    """The instant as a UTC wall-clock TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def market_wall_clock(ts, tz: str = DEFAULT_SESSION.market_tz) -> Column:
    """The instant as the market's wall-clock TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


@lru_cache(maxsize=None)
def fixed_offset_micros(tz: str) -> int | None:
    """The zone's UTC offset in microseconds if it has not changed since 1970 (nor is scheduled to), else None."""
    zone = ZoneInfo(tz)
    offsets = {
        dt.datetime(year, month, 15, 12, tzinfo=zone).utcoffset()
        for year in range(1970, 2101)
        for month in (1, 4, 7, 10)
    }
    if len(offsets) != 1:
        return None
    return int(offsets.pop().total_seconds()) * MICROS_PER_SECOND


def market_micros(ts, tz: str = DEFAULT_SESSION.market_tz) -> Column:
    """Microseconds from 1970-01-01 00:00 market wall clock to the instant's wall clock.

    Zones with one fixed offset (such as Asia/Kolkata) use plain arithmetic;
    others convert through the zone's rules row by row.
    """
    offset = fixed_offset_micros(tz)
    if offset is not None:
        return F.unix_micros(_col(ts)) + F.lit(offset)
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), market_wall_clock(ts, tz))


def market_date(ts, tz: str = DEFAULT_SESSION.market_tz) -> Column:
    """Calendar date of the instant on the market clock."""
    return F.date_from_unix_date(F.floor(market_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(date) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.next_day(_col(date), "Monday"), 7).alias("week_start")


def market_time_micros(ts, tz: str = DEFAULT_SESSION.market_tz) -> Column:
    """Microseconds after market midnight."""
    return F.pmod(market_micros(ts, tz), F.lit(MICROS_PER_DAY))


def market_time_text(ts, tz: str = DEFAULT_SESSION.market_tz) -> Column:
    """Time of day on the market clock as 'HH:mm:ss'."""
    return F.date_format(market_wall_clock(ts, tz), "HH:mm:ss")


def is_weekday(ts, tz: str = DEFAULT_SESSION.market_tz) -> Column:
    """Monday to Friday on the market clock (dayofweek: 1 is Sunday, 7 Saturday)."""
    dow = F.dayofweek(market_date(ts, tz))
    return (dow >= 2) & (dow <= 6)


def in_session(ts, session: SessionParams = DEFAULT_SESSION) -> Column:
    """Weekday and session_open <= time < session_close."""
    tod = market_time_micros(ts, session.market_tz)
    return (
        is_weekday(ts, session.market_tz)
        & (tod >= F.lit(hms_micros(session.session_open)))
        & (tod < F.lit(hms_micros(session.session_close)))
    )


def in_entry_window(ts, session: SessionParams = DEFAULT_SESSION) -> Column:
    """entry_start <= time <= entry_end, both inclusive; no weekday test."""
    tod = market_time_micros(ts, session.market_tz)
    return (tod >= F.lit(hms_micros(session.entry_start))) & (tod <= F.lit(hms_micros(session.entry_end)))


def at_or_after_square_off(ts, session: SessionParams = DEFAULT_SESSION) -> Column:
    return market_time_micros(ts, session.market_tz) >= F.lit(hms_micros(session.square_off))


def bar_start(ts, session: SessionParams = DEFAULT_SESSION) -> Column:
    """Start of the bar holding the instant; bars are aligned to the session open."""
    width = session.bar_minutes * MICROS_PER_MINUTE
    local = market_micros(ts, session.market_tz)
    shift = F.pmod(local - F.lit(hms_micros(session.session_open)), F.lit(width))
    return F.timestamp_micros(F.unix_micros(_col(ts)) - shift)


def epoch_seconds_to_ts(seconds) -> Column:
    """UTC instant a whole or fractional number of epoch seconds after 1970-01-01."""
    return F.timestamp_micros((_col(seconds) * F.lit(MICROS_PER_SECOND)).cast("long"))


def seconds_between(start, end) -> Column:
    """(end - start) in fractional seconds."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))


def add_minutes(ts, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), _col(ts))
