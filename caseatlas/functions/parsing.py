"""Text-to-value parsing rules of the raw feeds."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from caseatlas.rules import LAST_UPDATE_FORMATS

# A finite decimal number, optionally signed and with an exponent.
FINITE_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# An optional minus sign followed by digits only.
SIGNED_DIGITS = r"^-?\d+$"

_BYTE_ORDER_MARK = "﻿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_count(c: Column | str) -> Column:
    """Count from text read as a finite number and truncated toward zero.

    ``"12.9"`` gives 12 and ``"-3"`` gives -3; blank, ``"n/a"``, ``"inf"``
    and values beyond the 64-bit range give NULL.
    """
    text = F.trim(_col(c))
    number = text.try_cast("double")
    finite = text.rlike(FINITE_DECIMAL) & (F.abs(number) < F.lit(float("inf")))
    return F.when(finite, number.try_cast("bigint"))


def strict_count(c: Column | str) -> Column:
    """Count from text that is an optional minus sign and digits, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def parse_last_update(c: Column | str) -> Column:
    """Zoneless timestamp from any of the daily files' formats, else NULL."""
    text = _col(c)
    parsed = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in LAST_UPDATE_FORMATS]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def pad_county_code(c: Column | str) -> Column:
    """Prefix ``0`` to a 4-character county code; other codes stay as they are."""
    code = _col(c)
    return F.when(F.length(code) == 4, F.concat(F.lit("0"), code)).otherwise(code)


def strip_bom(c: Column | str) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(_col(c), "^" + _BYTE_ORDER_MARK, "")


def file_date_of_path(c: Column | str) -> Column:
    """Report date from a path whose base name starts with ``MM-DD-YYYY``."""
    base = F.regexp_extract(_col(c), r"([^/]*)$", 1)
    return F.try_to_date(F.substring(base, 1, 10), "MM-dd-yyyy")
