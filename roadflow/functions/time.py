"""Event-time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, a space, time, and an optional fraction of
# one to six digits.  Anything else (other orders, words, empty) is no time.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

MICROS_PER_SECOND = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column) -> Column:
    """UTC timestamp of an event-time text, or null when the text is not a valid time.

    The shape check rejects look-alikes that a lenient cast would accept
    (a bare date, a ``T`` separator, a zone suffix, seven fraction digits);
    the cast then rejects impossible dates and times (30 February, hour 25)
    and reads ``.5`` as half a second.  Never fails, so one bad row cannot
    stop a job, and it stays a native expression inside generated code.
    """
    text = _col(text)
    return F.when(text.rlike(EVENT_TIME_SHAPE), text.try_cast("timestamp"))


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``.

    Buckets are half-open, ``[start, start + seconds)``, and aligned to
    1970-01-01 00:00 UTC, which is what a tumbling window with no offset does.
    """
    micros = F.unix_micros(_col(ts))
    size = F.lit(seconds * MICROS_PER_SECOND).cast("long")
    return F.timestamp_micros(micros - F.pmod(micros, size))


def add_seconds(ts: str | Column, seconds: int | Column) -> Column:
    """``ts`` shifted by a whole number of seconds."""
    step = (seconds if isinstance(seconds, Column) else F.lit(seconds)).cast("long")
    return F.timestamp_micros(F.unix_micros(_col(ts)) + step * F.lit(MICROS_PER_SECOND).cast("long"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("long")


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def iso_weekday(ts: str | Column) -> Column:
    """ISO day of week of the UTC date, 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(ts)) + F.lit(1)).cast("int")
