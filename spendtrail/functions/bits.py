"""64-id words: the compact, exact form of a set of 64-bit order ids.

An id ``i`` lives in word ``i >> 6`` (arithmetic shift, so negative ids get
negative words) at bit ``i & 63``. A word's ``bits`` is the 64-bit integer with
bit ``b`` set (bit 63 being the sign bit) when id ``word * 64 + b`` is present.
Membership is exact for every 64-bit value, unlike a Bloom filter or sketch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SHIFT = 6
BIT_MASK = 63


def word_of(order_id: Column) -> Column:
    return F.shiftright(order_id.cast("bigint"), WORD_SHIFT)


def bit_of(order_id: Column) -> Column:
    return (order_id.cast("bigint").bitwiseAND(F.lit(BIT_MASK))).cast("int")


def shift_left(value: Column, bits: Column) -> Column:
    """``value << bits`` with a per-row shift count."""
    return F.call_function("shiftleft", value, bits)


def shift_right(value: Column, bits: Column) -> Column:
    """Arithmetic ``value >> bits`` with a per-row shift count."""
    return F.call_function("shiftright", value, bits)


def mask_of(order_id: Column) -> Column:
    """The single-bit mask of an id within its word."""
    return shift_left(F.lit(1).cast("bigint"), bit_of(order_id))


def has_bit(bits: Column, bit: Column) -> Column:
    """True when ``bits`` has ``bit`` set; false for a null word."""
    return F.coalesce(shift_right(bits, bit).bitwiseAND(F.lit(1).cast("bigint")) == F.lit(1), F.lit(False))


def id_from(word: Column, bit: Column) -> Column:
    return F.shiftleft(word.cast("bigint"), WORD_SHIFT).bitwiseOR(bit.cast("bigint"))
