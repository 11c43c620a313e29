"""UTC time arithmetic based on epoch offsets, so results don't depend on the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from shoptally.functions.sql import ceil_div, floor_div, matches

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000
SCRAPE_SECONDS = 15
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_HOUR_AND_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_RFC_3339 = rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[Tt ]{_HOUR_AND_MINUTE}:[0-5][0-9](?:\.[0-9]+)?(?:[Zz]|[+-]{_HOUR_AND_MINUTE})"


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be UTC, and ``None`` means the current time."""
    if dt is None:
        return datetime.now(UTC)
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def epoch_seconds(dt: datetime | None) -> int:
    """Return whole seconds since the Unix epoch."""
    return (as_utc(dt) - EPOCH) // timedelta(seconds=1)


def to_day_key(dt: datetime) -> int:
    """Return the UTC date of a datetime as a yyyymmdd integer."""
    return int(as_utc(dt).strftime("%Y%m%d"))


def timestamp_literal(dt: datetime) -> str:
    """Format a datetime as a SQL timestamp literal."""
    return f"TIMESTAMP '{as_utc(dt).isoformat()}'"


def in_time_range(ts: str, start: datetime, end: datetime) -> str:
    """Check whether ``ts`` is in the half-open range ``[start, end)``."""
    return f"({ts} >= {timestamp_literal(start)} AND {ts} < {timestamp_literal(end)})"


def slot(ts: str, seconds: int) -> str:
    """Return the index of the interval containing ``ts``, counted from the epoch."""
    return floor_div(f"unix_seconds({ts})", seconds)


def interval_start(index: str, seconds: int) -> str:
    """Return the start timestamp of the interval with the given index."""
    return f"timestamp_seconds(bigint({index}) * {seconds})"


def ceil_interval_index(ts: str, seconds: int) -> str:
    """Return the index of the first interval that starts at or after ``ts``."""
    return ceil_div(f"unix_micros({ts})", seconds * MICROS)


def floor_time(ts: str, seconds: int) -> str:
    """Round ``ts`` down to a multiple of ``seconds``."""
    return (
        f"timestamp_seconds(unix_seconds({ts}) - pmod(unix_seconds({ts}), {seconds}))"
    )


def utc_date(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({slot(ts, DAY)}))"


def date_key(date: str) -> str:
    """Convert a date to a yyyymmdd integer."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def day_key(ts: str) -> str:
    """Return the UTC date of a timestamp as a yyyymmdd integer."""
    return date_key(utc_date(ts))


def day_keys(start: str, end: str) -> str:
    """Return the UTC dates from ``start`` to ``end``, inclusive, as an array of yyyymmdd integers."""
    return f"transform(sequence({slot(start, DAY)}, {slot(end, DAY)}), n -> {date_key('date_from_unix_date(int(n))')})"


def storage_time(seconds: str) -> str:
    """Convert epoch seconds to a fact table timestamp: unsigned 32-bit, so times outside 1970 to 2106 wrap."""
    return f"timestamp_seconds(pmod({seconds}, {2**32}))"


def timestamp_from_parts(seconds: str, nanos: str) -> str:
    """Build a timestamp from epoch seconds and nanoseconds, truncated to microseconds."""
    return f"timestamp_micros({seconds} * {MICROS} + {nanos} DIV 1000)"


def rfc3339_seconds(value: str) -> str:
    """Parse an RFC 3339 string to whole epoch seconds; null for a missing offset, invalid date or leap second."""
    days = f"bigint(unix_date(try_cast(substr({value}, 1, 10) AS date)))"
    time_of_day = f"int(substr({value}, 12, 2)) * {HOUR} + int(substr({value}, 15, 2)) * 60 + int(substr({value}, 18, 2))"
    offset = f"(int(substr({value}, -5, 2)) * {HOUR} + int(substr({value}, -2)) * 60)"
    signed_offset = f"CASE substr({value}, -6, 1) WHEN '+' THEN {offset} WHEN '-' THEN -{offset} ELSE 0 END"
    return f"IF({matches(value, _RFC_3339)}, {days} * {DAY} + {time_of_day} - {signed_offset}, NULL)"


def rfc3339_nanos(value: str) -> str:
    """Extract the fractional seconds of an RFC 3339 string as nanoseconds, truncating to nine digits."""
    return f"int(rpad(regexp_extract({value}, '[.]([0-9]+)'), 9, '0'))"


@dataclass(frozen=True)
class TimeGrid:
    """Epoch-aligned ticks every ``step`` seconds, indexed from ``first`` to ``last`` inclusive."""

    step: int
    first: int
    last: int

    @classmethod
    def trailing(
        cls,
        as_of: datetime | None = None,
        span: int = 15 * MINUTE,
        step: int = SCRAPE_SECONDS,
    ) -> TimeGrid:
        """Build a grid over the ``span`` seconds up to ``as_of``, start exclusive. Defaults to the dashboard window."""
        end = epoch_seconds(as_of)
        return cls(step, (end - span) // step + 1, end // step)

    def time(self, index: int) -> datetime:
        """Return the time of the tick with the given index."""
        return EPOCH + timedelta(seconds=index * self.step)
