"""Parsing of delivered time text and whole-day differences.

Accepted text is ``YYYY-MM-DD``, optionally followed by ``T`` or one space and
``HH:MM:SS``, optionally followed by ``Z`` or ``+HH:MM`` / ``-HH:MM``.  The
date and time must exist on the calendar.  Nothing is trimmed.  The wall time
is the date and time as written; the UTC instant subtracts the offset.
Both are ``TIMESTAMP_NTZ`` so results never depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSET_PATTERN = r"^[+-]\d{2}:\d{2}\z"


def _digits(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def wall_time(text: Column | str) -> Column:
    """Date and time as written (offset ignored), NULL unless the text parses."""
    return parse_time(text)["wall_time"]


def parse_time(text: Column | str) -> Column:
    """Struct of ``wall_time``, ``utc_time`` (both TIMESTAMP_NTZ) and ``parse_ok``.

    ``parse_ok`` is NULL for NULL or empty text, TRUE when the text parsed and
    FALSE for non-empty text that did not.
    """
    t = F.col(text) if isinstance(text, str) else text
    # The cast reads digits and gives NULL for unreal dates and times, but it also takes shorter parts, white space at the
    # ends and more.  The accepted texts are fixed-width, so their length and a few characters leave nothing else; a
    # pattern match of the whole text would take most of the time of a ledger scan.
    n = F.length(t)

    def has(position: int, first: str, last: str | None = None) -> Column:
        return F.substring(t, position, 1).between(first, last or first)

    date = has(5, "-") & has(8, "-") & has(10, "0", "9")
    time = has(14, ":") & has(17, ":") & has(19, "0", "9")
    zone = (n == 19) | ((n == 20) & has(20, "Z")) | ((n == 25) & F.substring(t, 20, 6).rlike(OFFSET_PATTERN))
    wall = F.when(date & ((n == 10) | (time & zone)), F.substring(t, 1, 19).try_cast("timestamp_ntz"))
    sign = F.when(has(20, "-"), F.lit(1)).otherwise(F.lit(-1))
    offset_minutes = _digits(t, 21, 2) * 60 + _digits(t, 24, 2)
    utc = F.when(n == 25, F.timestamp_add("MINUTE", sign * offset_minutes, wall)).otherwise(wall)
    ok = F.when(t.isNull() | (t == ""), F.lit(None).cast("boolean")).otherwise(wall.isNotNull())
    return F.struct(wall.alias("wall_time"), utc.alias("utc_time"), ok.alias("parse_ok"))


def time_by_pattern(text: Column | str, pattern: str) -> Column:
    """TIMESTAMP_NTZ of text in a fixed-width ``pattern`` such as ``dd/MM/yyyy HH:mm``; NULL for other text and unreal times.

    The pattern needs ``yyyy``, ``MM`` and ``dd`` and may have ``HH``, ``mm`` and ``ss``; each stands for as many digits.
    """
    t = F.col(text) if isinstance(text, str) else text
    shape = "".join(r"\d" if c in "yMdHms" else re.escape(c) for c in pattern)
    year, month, day, hour, minute, second = (
        _digits(t, pattern.index(part) + 1, len(part)) if part in pattern else F.lit(0) for part in ("yyyy", "MM", "dd", "HH", "mm", "ss"))
    return F.when(t.rlike(f"^{shape}\\z") & (second < 60), F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)")))


def elapsed_days(later: Column, earlier: Column) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, floored toward minus infinity.

    Works on TIMESTAMP_NTZ values by subtracting them into a day-time interval,
    so calendar midnights and daylight-saving rules play no part.
    """
    seconds = (later - earlier).cast("decimal(38,6)")
    return F.floor(seconds / F.lit(86400)).cast("long")


def add_one_day(ts: Column) -> Column:
    """Exactly 24 hours later, keeping the time of day."""
    return F.timestamp_add("HOUR", F.lit(24), ts)
