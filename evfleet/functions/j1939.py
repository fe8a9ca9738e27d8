"""J1939 identifier arithmetic on 29-bit CAN ids.

Bit layout of the id: priority 28-26, reserved 25, data page 24,
PF (PDU format) 23-16, PS (PDU specific) 15-8, source address 7-0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_MASK = 0x1FFFFFFF          # 29-bit extended id; bit 31 of a DBC id flags "extended"
KEY_MASK = 0x1FFFFF00         # everything but the source address
KEY_FILL = 0xFE               # dictionary ids carry source address 0xFE
FALLBACK_MASK = 0x1FFF0000    # everything but PS and source address
FALLBACK_FILL = 0xFEFE        # PS and source address wildcarded


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(can_id, shift: int, bits: int) -> Column:
    return F.shiftright(_col(can_id), shift).bitwiseAND(F.lit((1 << bits) - 1)).cast("int")


def id_fields(can_id="can_id") -> list[Column]:
    """priority, reserved, data_page, pf, ps, source_address, pgn, pgn_hex, lookup_key."""
    pf, ps = _field(can_id, 16, 8), _field(can_id, 8, 8)
    return [
        _field(can_id, 26, 3).alias("priority"),
        _field(can_id, 25, 1).alias("reserved"),
        _field(can_id, 24, 1).alias("data_page"),
        pf.alias("pf"),
        ps.alias("ps"),
        _field(can_id, 0, 8).alias("source_address"),
        _field(can_id, 8, 18).alias("pgn"),
        hex4(F.shiftright(_col(can_id), 8).bitwiseAND(F.lit(0xFFFF))).alias("pgn_hex"),
        lookup_key(can_id).alias("lookup_key"),
    ]


def hex4(value: Column) -> Column:
    """A 16-bit number as four upper-case hex digits."""
    return F.lpad(F.upper(F.hex(value)), 4, "0")


def hex8(value: Column) -> Column:
    """A number as eight upper-case hex digits, or as many more as it needs."""
    digits = F.upper(F.hex(value))
    return F.when(F.length(digits) > 8, digits).otherwise(F.lpad(digits, 8, "0"))


def lookup_key(can_id="can_id") -> Column:
    """Dictionary key: priority and PGN kept, source address set to 0xFE."""
    return _col(can_id).bitwiseAND(F.lit(KEY_MASK)).bitwiseOR(F.lit(KEY_FILL))


def fallback_key(can_id="can_id") -> Column:
    """Second-chance key with the PS byte wildcarded as well."""
    return _col(can_id).bitwiseAND(F.lit(FALLBACK_MASK)).bitwiseOR(F.lit(FALLBACK_FILL))


def dbc_frame_id(raw_id: Column) -> Column:
    """A DBC message id (extended flag in bit 31) as a 29-bit frame id."""
    return raw_id.bitwiseAND(F.lit(ID_MASK))
