"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020 that a log field is trimmed of at both
# ends; a no-break space (U+00A0) is not among them.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts_ms: str | Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window ``[start, start + size)`` holding ``ts_ms``.

    ``floor((ts - offset) / size) * size + offset``, written with ``pmod`` so
    negative times floor as well.
    """
    ts = col_of(ts_ms)
    return ts - F.pmod(ts - F.lit(offset_ms), F.lit(size_ms))


def floor_div(value: str | Column, divisor: int) -> Column:
    """``floor(value / divisor)`` in whole numbers, for any 64-bit value."""
    value, by = col_of(value), F.lit(divisor).cast("long")
    return F.call_function("div", value, by) - F.when(value % by < 0, 1).otherwise(0)


def to_timestamp_ms(ts_ms: str | Column) -> Column:
    """Epoch milliseconds as a UTC ``timestamp``."""
    return F.timestamp_millis(col_of(ts_ms))


def trim_control(c: str | Column) -> Column:
    """Trim U+0000..U+0020 at both ends (Spark's plain ``trim`` only strips spaces)."""
    return F.trim(col_of(c), F.lit(CONTROL_AND_SPACE))


def space_pieces(line: str | Column) -> Column:
    """Pieces of a line split at every single space U+0020.

    Leading and inner empty pieces are kept and trailing empty pieces dropped;
    an empty line gives one empty piece and a line of only spaces none. Tabs
    and other whitespace are ordinary characters.
    """
    value = col_of(line)
    stripped = F.rtrim(value, F.lit(" "))
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def event_line(user: str | Column, url: str | Column, ts_ms: str | Column) -> Column:
    """A click as the text line ``Event{user='U', url='L', timestamp=T}``.

    A null field is written as the bare word ``null`` without quotes.
    """

    def quoted(c: Column) -> Column:
        return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit("'"), c, F.lit("'")))

    return F.concat(
        F.lit("Event{user="),
        quoted(col_of(user)),
        F.lit(", url="),
        quoted(col_of(url)),
        F.lit(", timestamp="),
        F.coalesce(col_of(ts_ms).cast("string"), F.lit("null")),
        F.lit("}"),
    )
