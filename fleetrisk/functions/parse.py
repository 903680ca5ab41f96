"""Parsing of spreadsheet text into numbers and times.

Exports store every cell as text. Numbers may read ``'nan'``, ``'n/a'``,
``'-'`` or ``'47 km/h'``; times may read ``'NaT'`` or use a day-first layout.
Unparseable cells become null rather than failing the job or poisoning
aggregates with NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetrisk.functions.keys import _col, strip_whitespace

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted time layouts: a shape check, the Spark datetime pattern that
# validates the calendar, and where year, month, day, hour, minute and second
# sit in the text (1-based start, length); second is None when absent.
ISO_SECONDS = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    "yyyy-MM-dd HH:mm:ss",
    ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)),
)
DAY_FIRST_MINUTES = (
    r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$",
    "dd/MM/yyyy HH:mm",
    ((7, 4), (4, 2), (1, 2), (12, 2), (15, 2), None),
)
# Dates without a time, in the same two layouts.
ISO_DATE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd", ((1, 4), (6, 2), (9, 2), None, None, None))
DAY_FIRST_DATE = (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy", ((7, 4), (4, 2), (1, 2), None, None, None))

TimeFormat = tuple


def to_number(c: Column | str) -> Column:
    """Text to double; anything that is not a finite decimal number becomes null."""
    text = strip_whitespace(_col(c).cast("string"))
    value = text.try_cast("double")
    return F.when(
        text.rlike(NUMBER_PATTERN)
        & value.isNotNull()
        & ~F.isnan(value)
        & (F.abs(value) != F.lit(float("inf"))),
        value,
    )


def _matches(text: Column, fmt: TimeFormat) -> Column:
    shape, pattern, _ = fmt
    return text.rlike(shape) & F.try_to_timestamp(text, F.lit(pattern)).isNotNull()


def _part(text: Column, pos) -> Column:
    if pos is None:
        return F.lit(0)
    return F.substring(text, pos[0], pos[1]).cast("int")


def parse_time(c: Column | str, formats: Sequence[TimeFormat] = (ISO_SECONDS,)) -> Column:
    """Parse text into a zone-less timestamp using the first layout that fits.

    Text that fits no layout, or names an impossible date or time, is null.
    The wall-clock fields are taken from the text itself, so the session time
    zone never shifts the result.
    """
    text = _col(c).cast("string")
    out = None
    for fmt in formats:
        y, mo, d, h, mi, s = (_part(text, p) for p in fmt[2])
        ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
        cond = _matches(text, fmt)
        out = F.when(cond, ts) if out is None else out.when(cond, ts)
    return out


def event_hour(c: Column | str, formats: Sequence[TimeFormat] = (ISO_SECONDS,)) -> Column:
    """Hour of day (0-23) of a time written in one of ``formats``; null otherwise."""
    text = _col(c).cast("string")
    out = None
    for fmt in formats:
        hour = _part(text, fmt[2][3])
        cond = _matches(text, fmt)
        out = F.when(cond, hour) if out is None else out.when(cond, hour)
    return out


def parse_date(c: Column | str) -> Column:
    """The date written as ``YYYY-MM-DD`` or ``DD/MM/YYYY``; null for anything else."""
    return F.to_date(parse_time(c, (ISO_DATE, DAY_FIRST_DATE)))
