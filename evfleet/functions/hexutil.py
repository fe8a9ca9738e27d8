"""Hex text validation and conversion (validated first: Spark's ``conv``
silently stops at the first bad digit)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_ID = r"^[0-9A-Fa-f]{1,8}$"
#: Hex digits that fit a bigint.
HEX_DIGITS = r"^0*[0-9A-Fa-f]{1,15}$"
HEX_BYTES = r"^([0-9A-Fa-f]{2})*$"
HEX_BYTE = r"^[0-9A-Fa-f]{2}$"
SEPARATORS = r"[\s,]"


def hex_id(text: Column, pattern: str = HEX_ID) -> Column:
    """Hex text to a long, NULL unless the whole text matches ``pattern``."""
    return F.when(text.rlike(pattern), F.conv(text, 16, 10).cast("bigint"))


def hex_payload(text: Column) -> Column:
    """Byte text with blanks and commas removed, NULL on a bad digit or odd length."""
    digits = F.regexp_replace(text, SEPARATORS, "")
    return F.when(digits.rlike(HEX_BYTES), F.try_to_binary(digits, F.lit("hex")))


def hex_byte_list(text: Column) -> Column:
    """Byte text split on blanks or commas into ints 0-255; NULL if any part is not two hex digits."""
    parts = F.split(F.trim(text), r"[\s,]+")
    ok = F.forall(parts, lambda p: p.rlike(HEX_BYTE))
    return F.when(ok, F.transform(parts, lambda p: F.conv(p, 16, 10).cast("int")))
