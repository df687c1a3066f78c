"""Lenient typing of sheet and forecast text.

Every parser returns NULL for text it cannot read instead of failing the job:
sheet cells are typed by hand and a single bad cell must not stop a refresh.
Timestamps are built from their parts with ``try_make_timestamp_ntz`` so the
result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z: in Java, $ also matches before a final line break.
# Sign, digits, then an optional fraction: the integer part is the amount.
INT_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

# A number with a type suffix, or one in hexadecimal.
LITERAL_TEXT = r"[0-9.][dDfF]\s*\z|0[xX]"

# dd/MM/yyyy H:mm:ss -- two-digit day and month, one- or two-digit hour.
DAY_FIRST_TEXT = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"

# yyyy-MM-dd HH:mm:ss, after ISO 'T' and 'Z' have been dropped.
ISO_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def lenient_int(c: Column) -> Column:
    """Text to int: outer spaces dropped, the integer part of
    '[+-]digits[.digits]' kept ('50.000' -> 50, '12.9' -> 12), NULL for any
    other text and outside the 32-bit range.

    One regex test, then the text before the '.' is cast: cheaper than
    extracting a regex group."""
    text = F.trim(c)
    return F.when(text.rlike(INT_TEXT), F.substring_index(text, ".", 1)).try_cast("int")


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Half-up rounding to ``scale`` places (1.005 -> 1.01)."""
    return F.round(c, scale)


def lenient_double(c: Column) -> Column:
    """Text to double, NULL when unreadable.

    A cast alone would also take numbers written for a programming language, such as
    '5d' or '0x1p3'; a reading in that form is a typing error."""
    return F.when(~c.rlike(LITERAL_TEXT), c).try_cast("double")


def _timestamp(text: Column, pattern: str, year, month, day, hour, minute, second) -> Column:
    """Once ``text`` matches ``pattern`` (one regex test), its parts sit at
    known places and are cut out with plain substring functions."""
    parts = [p.cast("int") for p in (year, month, day, hour, minute, second)]
    stamp = F.try_make_timestamp_ntz(*parts)
    return F.when(text.rlike(pattern) & (parts[0] >= 1), stamp)


def parse_dayfirst_timestamp(c: Column, fmt: str | None = None) -> Column:
    """Read 'dd/MM/yyyy H:mm:ss' as a zone-less timestamp.

    One-digit days or months, missing seconds, surrounding text and impossible
    dates ('30/02/2026') give NULL.  A caller that wants to accept other
    layouts (say 'd/M/yyyy H:mm:ss') passes ``fmt``; text that does not fit
    it is NULL as well.
    """
    if fmt is not None:
        return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
    clock = F.substring(c, 12, 8)
    return _timestamp(
        c, DAY_FIRST_TEXT,
        F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2),
        F.substring_index(clock, ":", 1),
        F.substring_index(F.substring_index(clock, ":", 2), ":", -1),
        F.substring_index(clock, ":", -1),
    )


def parse_iso_timestamp(c: Column) -> Column:
    """Read forecast time text: every 'T' becomes a space and every 'Z' is
    removed (the zone marker is dropped, not applied), then the text is read
    as 'yyyy-MM-dd HH:mm:ss'."""
    t = F.translate(c, "TZ", " ")
    return _timestamp(
        t, ISO_TEXT,
        F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2),
        F.substring(t, 12, 2), F.substring(t, 15, 2), F.substring(t, 18, 2),
    )


def parse_local_timestamp(c: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' local wall-clock text."""
    return parse_iso_timestamp(c)
