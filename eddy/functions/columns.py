"""Column helpers: epoch-aligned windows, durations, words and number text.

All helpers return Spark Column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"ms": 1_000, "s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000}


def micros(duration: str | int) -> int:
    """Parse a duration such as ``"5 s"``, ``"10 seconds"``, ``"1 hour"`` into microseconds.

    An integer is taken as microseconds already.
    """
    if isinstance(duration, int):
        return duration
    text = duration.strip().lower()
    number, _, unit = text.partition(" ")
    if not unit:
        for suffix in ("ms", "s", "m", "h"):
            if text.endswith(suffix):
                number, unit = text[: -len(suffix)], suffix
                break
    unit = unit.strip()
    aliases = {
        "millisecond": "ms", "milliseconds": "ms", "ms": "ms",
        "second": "s", "seconds": "s", "sec": "s", "s": "s",
        "minute": "m", "minutes": "m", "min": "m", "m": "m",
        "hour": "h", "hours": "h", "h": "h",
    }
    return int(float(number) * MICROS[aliases[unit]])


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(col_of(ts))


def plus(ts: str | Column, duration: str | int) -> Column:
    """``ts + duration`` as a timestamp, exact to the microsecond."""
    return F.timestamp_micros(ts_micros(ts) + F.lit(micros(duration)))


def bucket_of(ts: str | Column, width: str | int) -> Column:
    """Index of the epoch-aligned bucket of ``width`` holding ``ts``."""
    return F.floor(ts_micros(ts) / F.lit(micros(width))).cast("long")


def window_start(ts: str | Column, size: str | int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` holding ``ts``."""
    w = micros(size)
    return F.timestamp_micros(bucket_of(ts, w) * F.lit(w))


def window_bounds(ts: str | Column, size: str | int) -> tuple[Column, Column]:
    """(start, end) of the half-open tumbling window ``[start, end)`` holding ``ts``."""
    w = micros(size)
    b = bucket_of(ts, w)
    return F.timestamp_micros(b * F.lit(w)), F.timestamp_micros((b + 1) * F.lit(w))


def space_words(text: str | Column) -> Column:
    """Words of a text split at each U+0020 space, empty pieces dropped.

    Tabs and every other character stay inside words; no case folding or
    Unicode normalisation happens.
    """
    pieces = F.split(col_of(text), " ", -1)
    return F.filter(pieces, lambda w: w != F.lit(""))


def digits(c: str | Column, max_len: int = 18) -> Column:
    """True when ``c`` is 1 to ``max_len`` ASCII digits and nothing else."""
    return col_of(c).rlike(rf"^[0-9]{{1,{max_len}}}\z")


def seconds_to_ts(c: str | Column) -> Column:
    """Epoch seconds (a long) to a timestamp; null when out of range."""
    return F.timestamp_micros(F.try_multiply(col_of(c), F.lit(1_000_000)))


def millis_to_ts(c: str | Column) -> Column:
    """Epoch milliseconds (a long) to a timestamp; null when out of range."""
    return F.timestamp_micros(F.try_multiply(col_of(c), F.lit(1_000)))


def double_text(c: str | Column) -> Column:
    """Shortest decimal text that reads back as the same double, with at
    least one digit after the point (``65.3``, ``-18.0``, ``100.25``).

    Spark's double-to-string cast already gives the shortest round-trip
    digits; it switches to scientific notation outside [1e-3, 1e7), which
    is rewritten here as plain decimal text.
    """
    x = col_of(c)
    text = x.cast("string")
    plain = F.regexp_replace(
        F.format_number(x, 20), ",", ""
    )  # only used when the cast gives an exponent
    plain = F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1")
    plain = F.regexp_replace(plain, r"\.$", ".0")
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        text.contains("E"), plain
    ).otherwise(text)
