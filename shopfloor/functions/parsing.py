"""Strict parsing of feed text into typed values.

A value that does not fully match its form becomes NULL; nothing is guessed.
All patterns use ASCII digits only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.model import MONEY, ZIP


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Text with spaces removed at both ends; NULL stays NULL."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    return F.nullif(clean_text(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL, empty or only spaces."""
    return F.coalesce(clean_text(c) == F.lit(""), F.lit(True))


def is_zero_date(c: Column | str) -> Column:
    """The placeholder date ``0000-00-00``, optionally with ``00:00:00``."""
    return F.coalesce(clean_text(c).rlike(r"^0000-00-00( 00:00:00)?\z"), F.lit(False))


def is_cancelled(c: Column | str) -> Column:
    """The ship-date marker ``Cancelled`` in any case."""
    return F.coalesce(F.lower(clean_text(c)) == F.lit("cancelled"), F.lit(False))


def parse_id(c: Column | str) -> Column:
    """An id: 1 to 18 ASCII digits, leading zeros allowed; otherwise NULL."""
    t = clean_text(c)
    return F.when(t.rlike(r"^[0-9]{1,18}\z"), t.cast("bigint"))


def parse_zip(c: Column | str) -> Column:
    """A zip code: 1 to 5 ASCII digits as decimal(5,0); otherwise NULL."""
    t = clean_text(c)
    return F.when(t.rlike(r"^[0-9]{1,5}\z"), t.cast(ZIP))


def parse_money(c: Column | str) -> Column:
    """Money text such as ``$1,200.50`` as an exact decimal(6,2).

    Every ``$`` and ``,`` is dropped; the rest must be an optional minus, digits
    and at most two decimals, within -9999.99..9999.99.
    """
    t = F.translate(clean_text(c), "$,", "")
    exact = t.try_cast("decimal(38,2)")
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?\z") & (F.abs(exact) <= F.lit(9999.99)),
                  exact.cast(MONEY))


def parse_int32(c: Column | str) -> Column:
    """An optional minus and digits that fit a 32-bit integer; otherwise NULL."""
    t = clean_text(c)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("int"))


# Date and date-time layouts the feeds use.  Month, day, hour, minute and second
# take one or two digits; the year four digits, or two (below 70 means 20yy,
# otherwise 19yy).  The layouts never overlap, so "the first that matches" is
# simply the one whose shape the text has.
_DATE = r"(\d{4}|\d{2})-\d{1,2}-\d{1,2}"
_MDY = r"(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})"
_TIME = r" \d{1,2}:\d{1,2}:\d{1,2}"
BIRTHDATE_LAYOUTS = ("M/d/y", "y-M-d")
ORDER_DATE_LAYOUTS = ("y-M-d H:m:s", "y-M-d", "M/d/y H:m:s", "M/d/y")


def parse_date(c: Column | str, layouts: tuple[str, ...]) -> Column:
    """The date of the layout that matches the whole text as a real date.

    Blank text and zero dates give NULL; a time of day, when a layout allows
    one, must be a valid time and is dropped.  Month/day/year text is first
    rewritten as year-month-day and two-digit years get their century, so one
    strict parse per shape does the rest.
    """
    t = clean_text(c)
    with_time = any(" " in name for name in layouts)
    mdy = any(name.startswith("M/d/y") for name in layouts)
    time_part = f"({_TIME})?" if with_time else "()"
    text = F.regexp_replace(t, rf"^{_MDY}{time_part}\z", "$3-$1-$2$4") if mdy else t
    shape = text.rlike(rf"^{_DATE}{time_part}\z")
    text = F.regexp_replace(F.regexp_replace(text, r"^([0-6]\d)-", "20$1-"), r"^([7-9]\d)-", "19$1-")
    day = F.try_to_date(text, "y-M-d")
    if with_time:
        day = F.coalesce(day, F.to_date(F.try_to_timestamp(text, F.lit("y-M-d H:m:s"))))
    return F.when(shape & ~text.startswith("0000-") & ~is_blank(t) & ~is_zero_date(t), day)
