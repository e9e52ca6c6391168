"""Lenient coercion: force dirty text into a column's domain instead of NULL.

This mirrors a database load with strict mode off: the longest leading number
is taken, values are clamped to the column's range, text is cut to its length
and missing required values get the type's zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions.parsing import clean_text, is_zero_date
from shopfloor.model import MONEY

_LONG_MAX = 9223372036854775807
_INT_MIN, _INT_MAX = -2147483648, 2147483647


def _strip_zeros(digits: Column) -> Column:
    return F.regexp_replace(digits, r"^0+", "")


def leading_id(c: Column | str) -> Column:
    """The value of the leading ASCII digits, NULL when there are none."""
    digits = F.regexp_extract(clean_text(c), r"^[0-9]+", 0)
    core = _strip_zeros(digits)
    return (F.when(digits == "", F.lit(None).cast("bigint"))
            .when(F.length(core) > 18,
                  F.least(core.try_cast("decimal(38,0)"), F.lit(_LONG_MAX).cast("decimal(38,0)"))
                  .cast("bigint"))
            .otherwise(digits.cast("bigint")))


def truncated_text(c: Column | str, limit: int) -> Column:
    """Trimmed text cut to ``limit`` characters; '' when NULL."""
    return F.coalesce(F.substring(clean_text(c), 1, limit), F.lit(""))


def leading_money(c: Column | str) -> Column:
    """Money from the longest leading number, rounded half away from zero, clamped.

    ``$`` and ``,`` are dropped first; no number at all gives 0.00.
    """
    t = F.translate(clean_text(c), "$,", "")
    pattern = r"^(-?)([0-9]+)(?:\.([0-9]+))?"
    sign = F.regexp_extract(t, pattern, 1)
    whole = F.coalesce(F.regexp_extract(t, pattern, 2), F.lit(""))
    frac = F.coalesce(F.regexp_extract(t, pattern, 3), F.lit(""))
    core = _strip_zeros(whole)
    cents = (F.coalesce(F.nullif(core, F.lit("")), F.lit("0")).try_cast("bigint") * 100
             + F.rpad(F.substring(frac, 1, 2), 2, "0").cast("bigint")
             + F.when(F.substring(frac, 3, 1) >= F.lit("5"), 1).otherwise(0))
    cents = F.when(F.length(core) > 6, F.lit(999999)).otherwise(F.least(cents, F.lit(999999)))
    signed = F.when(sign == "-", -cents).otherwise(cents)
    value = (signed.cast("decimal(12,0)") / F.lit(100)).cast(MONEY)
    return F.when(whole == "", F.lit(0).cast(MONEY)).otherwise(value)


def leading_int32(c: Column | str) -> Column:
    """The longest leading optional minus and digits, clamped to 32 bits; 0 when none."""
    t = clean_text(c)
    pattern = r"^(-?)([0-9]+)"
    sign = F.regexp_extract(t, pattern, 1)
    whole = F.coalesce(F.regexp_extract(t, pattern, 2), F.lit(""))
    core = _strip_zeros(whole)
    magnitude = F.when(F.length(core) > 10, F.lit(10_000_000_000)).otherwise(
        F.coalesce(F.nullif(core, F.lit("")), F.lit("0")).cast("bigint"))
    signed = F.when(sign == "-", -magnitude).otherwise(magnitude)
    clamped = F.greatest(F.least(signed, F.lit(_INT_MAX)), F.lit(_INT_MIN)).cast("int")
    return F.when(whole == "", F.lit(0)).otherwise(clamped)


def leading_date(c: Column | str) -> Column:
    """The date that the text starts with, as yyyy-MM-dd text; NULL when there is none.

    The longest year-month-day or month/day/year counts and the rest is ignored.
    Month or day may be 0, which a date column can't hold (``2023-00-15``); other
    dates must exist.  Two-digit years below 70 are in the 2000s, others in the 1900s.
    """
    t = clean_text(c)
    t = F.regexp_replace(t, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})", "$3-$1-$2 ")
    pattern = r"^([0-9]{4}|[0-9]{2})-([0-9]{1,2})-([0-9]{1,2})"
    year, month, day = [F.nullif(F.regexp_extract(t, pattern, i), F.lit("")).cast("int") for i in (1, 2, 3)]
    short = F.length(F.regexp_extract(t, pattern, 1)) == 2
    year = F.when(short, year + F.when(year < 70, 2000).otherwise(1900)).otherwise(year)
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    partial = ((month == 0) | (day == 0)) & (month <= 12) & (day <= 31)
    exists = (year > 0) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    return F.when((partial | exists) & ~is_zero_date(c), text)
