"""How names, addresses, keys and documents are printed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(c: Column | str) -> Column:
    """A numeric key as decimal digits without leading zeros."""
    return _col(c).cast("decimal(38,0)").cast("string")


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def buyer_label(cid: Column | str, first: Column | str, last: Column | str) -> Column:
    """``id first last`` as the buyers view prints a customer."""
    return F.concat(_col(cid).cast("string"), F.lit(" "), _col(first), F.lit(" "), _col(last))


def address_line_1(address1: Column | str, address2: Column | str) -> Column:
    """``address1``, plus `` #address2`` when the second line is not blank."""
    a2 = _col(address2)
    return F.when(a2.isNull() | (F.trim(a2) == F.lit("")), _col(address1)) \
        .otherwise(F.concat(_col(address1), F.lit(" #"), a2))


def zip5(c: Column | str) -> Column:
    """A zip printed as five digits with leading zeros."""
    return F.lpad(_col(c).cast("string"), 5, "0")


def address_line_2(city: Column | str, state: Column | str, zip_code: Column | str) -> Column:
    """``City, ST   zip5`` (three spaces before the zip)."""
    return F.concat(_col(city), F.lit(", "), _col(state), F.lit("   "), zip5(zip_code))


def json_doc(struct: Column) -> Column:
    """Compact JSON of a struct, keeping NULL fields as ``null``."""
    return F.to_json(struct, {"ignoreNullFields": "false"})
