"""Decoding of ABI-encoded event payloads.

A payload is ``0x`` followed by 64-digit hex words; word ``n`` starts 64n
characters after the prefix. Amounts are unsigned 256-bit integers. Spark's
``conv`` saturates at 2^64 - 1, so a word is read as two 64-bit limbs folded
into DECIMAL(38,0) with overflow-checked arithmetic; anything at or above
10^38 cannot be represented and decodes to NULL.
"""

from pyspark.sql import Column, functions as F

WORD_DIGITS = 64
_TWO_POW_64 = "18446744073709551616"
_HIGH_HALF_ZERO = "0" * 32


def hex_word(data, n: int) -> Column:
    """Word ``n`` of a payload (may be short or empty if the payload is)."""
    data = F.col(data) if isinstance(data, str) else data
    return F.substring(data, 3 + WORD_DIGITS * n, WORD_DIGITS)


def is_hex_word(word: Column) -> Column:
    """True when the word holds exactly 64 hex digits of either case."""
    return F.coalesce(word.rlike("^[0-9a-fA-F]{64}$"), F.lit(False))


def decode_uint(word: Column) -> Column:
    """A valid word as DECIMAL(38,0); NULL if invalid or at least 10^38."""
    hi = F.conv(F.substring(word, 33, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(word, 49, 16), 16, 10).cast("decimal(20,0)")
    value = F.try_add(F.try_multiply(hi, F.lit(_TWO_POW_64).cast("decimal(20,0)")), lo)
    fits = is_hex_word(word) & (F.substring(word, 1, 32) == F.lit(_HIGH_HALF_ZERO))
    return F.when(fits, value.cast("decimal(38,0)"))


def to_coins(raw: Column, decimals: int = 18) -> Column:
    """Base units to coins as a double."""
    return raw.cast("double") / F.lit(float(10 ** decimals))


def payload_well_formed(data) -> Column:
    """True when the payload is 0x and a whole number of 64-digit hex words."""
    data = F.col(data) if isinstance(data, str) else data
    return F.coalesce(data.rlike("^0x([0-9a-fA-F]{64})*$"), F.lit(False))
