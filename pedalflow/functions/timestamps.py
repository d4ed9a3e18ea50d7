"""Parsing the feed's time texts and deriving day keys.

The feed writes times as ``yyyy-MM-dd HH:mm:ss.SSSSSS+00:00``. A stored ride
keeps millisecond wall-clock time without a zone: the text is trimmed, cut to
its first 23 characters and parsed. Digits below the millisecond are dropped,
never rounded, and the offset is ignored. Text that does not have exactly the
shape below after the cut, or names an impossible date or time, gives null.
Everything here is a built-in expression, so it stays inside whole-stage code
generation and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a cut feed time: date, one space, time, optional 1-3 digit fraction.
FEED_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?\z"
FEED_TIME_WIDTH = 23


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_timestamp(text: Column | str) -> Column:
    """Parse a feed time text to ``timestamp_ntz`` (null when it does not fit)."""
    cut = F.substring(F.trim(_col(text)), 1, FEED_TIME_WIDTH)
    return F.when(cut.rlike(FEED_TIME_SHAPE), cut.try_cast("timestamp_ntz"))


def start_day(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def day_epoch(day: Column | str) -> Column:
    """Epoch seconds of a date's midnight, UTC, as a 64-bit number.

    Computed from the day number, so it does not depend on the session time
    zone and does not overflow after 2038.
    """
    return F.unix_date(_col(day)).cast("long") * F.lit(86400)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, read as UTC.

    Built from the day number and the time-of-day fields, which do not pass
    through the session time zone (``timestamp_diff`` on wall-clock
    timestamps does, and is off by an hour across a daylight-saving change).
    """
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
        + (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * F.lit(1_000_000)
        + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    )


def month_label(day: Column | str, sep: str = "-") -> Column:
    """``yyyy<sep>MM`` of a date (dates format without any time zone)."""
    return F.date_format(_col(day), f"yyyy{sep}MM")
