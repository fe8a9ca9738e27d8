"""Signal extraction from CAN payloads as pure column expressions.

Payloads are cut once per frame into 64-bit words held in one array:
elements ``1..n`` are little-endian words (bytes 8k..8k+7, bit k of the
payload is bit k mod 64 of word k div 64), elements ``n+1..2n`` the same bytes
big-endian. Everything that depends only on a signal's layout (which word,
which shifts, the mask) is computed once on the dictionary side
(``signal_layout``); per frame and signal the work is two array lookups, two
shifts and a mask (``extract_bits``), all inside generated code.

Bit numbering follows the DBC format: bit k is bit k mod 8 of byte k div 8.
Little-endian signals run upward from ``start``; big-endian signals have their
most significant bit at ``start`` and continue into bit 7 of the next byte.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_64 = 18446744073709551616
RAW_TYPE = "decimal(20,0)"


def words_needed(max_length_bytes: int) -> int:
    """Words covering a payload plus one spare word for fields that straddle."""
    return max(1, (max_length_bytes + 7) // 8) + 1


def byte_swap(word: Column) -> Column:
    """The 8 bytes of a long in reverse order."""
    parts = []
    for i in range(8):
        shift = 56 - 16 * i
        moved = F.shiftleft(word, shift) if shift >= 0 else F.shiftrightunsigned(word, -shift)
        parts.append(moved.bitwiseAND(F.lit(0xFF << (56 - 8 * i)).cast("long")) if 0 < i < 7 else moved)
    out = parts[0]
    for p in parts[1:]:
        out = out.bitwiseOR(p)
    return out


def payload_words(data: Column, n_words: int) -> Column:
    """array<long> of 2 * ``n_words``: little-endian words then big-endian words; missing bytes are 0.

    Each 8-byte chunk is read once as a big-endian long (hex text through
    ``conv`` with a signed target, so all 64 bits survive); its little-endian
    twin is a byte swap in plain shifts and masks.
    """
    hexed = F.rpad(F.hex(data), 16 * n_words, "0")
    be = [F.conv(F.substring(hexed, 16 * k + 1, 16), 16, -10).cast("long") for k in range(n_words)]
    return F.array(*[byte_swap(w) for w in be], *be)


def _shl(x: Column, n: Column) -> Column:
    return F.call_function("shiftleft", x, n)


def _shr(x: Column, n: Column) -> Column:
    return F.call_function("shiftright", x, n)


def _shru(x: Column, n: Column) -> Column:
    return F.call_function("shiftrightunsigned", x, n)


def signal_layout(start: Column, width: Column, little_endian: Column, n_words: int) -> Column:
    """Per-signal extraction plan (dictionary side).

    struct(i1, left1, a1, i2, left2, a2, mask, sign_shift): the field is
    ``(w[i1] <<|>>> a1) | (w[i2] <<|>>> a2)`` masked, with ``i2`` NULL when one
    word holds the whole field; 1-based indexes into ``payload_words``.
    """
    # Little-endian: the field starts at bit off of word k.
    le_k = F.floor(start / 64).cast("int")
    off = F.pmod(start, F.lit(64))
    le_cross = off + width > 64
    # Big-endian: q is the most significant bit's position from bit 7 of byte 0 within word k.
    p = F.floor(start / 8).cast("int") * 8 + 7 - F.pmod(start, F.lit(8))
    be_k = F.floor(p / 64).cast("int")
    q = F.pmod(p, F.lit(64))
    be_cross = q + width > 64
    base = F.lit(n_words + 1)
    le = little_endian
    return F.struct(
        F.when(le, le_k + 1).otherwise(base + be_k).alias("i1"),
        F.when(le, F.lit(False)).otherwise(be_cross).alias("left1"),
        F.when(le, off).when(be_cross, q + width - 64).otherwise(F.lit(64) - q - width).cast("int").alias("a1"),
        F.when(le & le_cross, le_k + 2).when(~le & be_cross, base + be_k + 1).alias("i2"),
        F.when(le, F.lit(True)).otherwise(F.lit(False)).alias("left2"),
        F.when(le, F.lit(64) - off).otherwise(F.lit(128) - q - width).cast("int").alias("a2"),
        _shru(F.lit(-1).cast("long"), F.lit(64) - width).alias("mask"),
        (F.lit(64) - width).cast("int").alias("sign_shift"),
    )


def _shift(word: Column, left: Column, amount: Column) -> Column:
    return F.when(left, _shl(word, amount)).otherwise(_shru(word, amount))


def extract_bits(words: Column, layout) -> Column:
    """The unsigned field as a 64-bit pattern (a long; negative when bit 63 is set)."""
    first = _shift(F.try_element_at(words, layout["i1"]), layout["left1"], layout["a1"])
    second = F.when(layout["i2"].isNull(), F.lit(0).cast("long")).otherwise(
        _shift(F.try_element_at(words, layout["i2"]), layout["left2"], layout["a2"]))
    return first.bitwiseOR(second).bitwiseAND(layout["mask"])


def raw_value(bits: Column, sign_shift: Column, signed: Column) -> Column:
    """The field as an exact decimal(20,0): two's complement when signed."""
    extended = _shr(_shl(bits, sign_shift), sign_shift)
    unsigned = F.when(bits < 0, bits.cast(RAW_TYPE) + F.lit(str(TWO_POW_64)).cast(RAW_TYPE)).otherwise(bits.cast(RAW_TYPE))
    return F.when(signed, extended.cast(RAW_TYPE)).otherwise(unsigned).cast(RAW_TYPE)


def physical_value(raw: Column, scale: Column, offset: Column) -> Column:
    """raw * scale + offset in double precision, unclamped."""
    return raw.cast("double") * scale + offset
