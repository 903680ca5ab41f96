"""Driver-key normalisation.

Employee numbers arrive as spreadsheet text: ``'1000123.0'`` from a numeric
cell, surrounding tabs, no-break or ideographic spaces, and tokens such as
``'nan'``. Alarms and accidents are matched on the normalised text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode White_Space code point: the ASCII controls tab to carriage
# return, next-line (U+0085) and the separator categories Zs, Zl and Zp
# (space, no-break space, ideographic space and the rest).
WHITESPACE = "\t\n\x0b\f\r\x85 \xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_id(c: Column | str) -> Column:
    """Normalise an employee number: strip white space, then one trailing ``.0``.

    Leading zeros and inner characters stay, so ``'0123'`` and ``'123'`` are
    different keys. Null stays null.
    """
    text = strip_whitespace(_col(c).cast("string"))
    return F.when(text.endswith(".0"), F.substring(text, F.lit(1), F.length(text) - 2)).otherwise(text)


def invalid_key_reason(raw: Column | str) -> Column:
    """Why a raw driver key is unusable: ``'null'``, ``'blank'``, ``'nan'`` or null when usable."""
    raw = _col(raw)
    norm = normalize_id(raw)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(norm == "", F.lit("blank"))
        .when(F.lower(norm) == "nan", F.lit("nan"))
    )


def is_usable_key(raw: Column | str) -> Column:
    """True when the raw key survives cleaning (never null)."""
    return invalid_key_reason(raw).isNull()


def is_usable_normalized(key: Column | str) -> Column:
    """True for an already normalised key that is not null, empty or ``'nan'``."""
    k = _col(key)
    return k.isNotNull() & (k != "") & (F.lower(k) != "nan")


def text_or_blank(c: Column | str) -> Column:
    """Text without surrounding white space; null, blank and ``'nan'`` in any case become ``''``."""
    text = strip_whitespace(_col(c).cast("string"))
    return F.when(text.isNull() | (F.lower(text) == "nan"), F.lit("")).otherwise(text)
