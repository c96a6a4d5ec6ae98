"""Byte codecs for wide-column keys and message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_to_be_bytes(col: Column | str, width: int = 4) -> Column:
    """An integer as ``width`` big-endian two's-complement bytes (4 or 8)."""
    if width not in (4, 8):
        raise ValueError("width must be 4 or 8")
    v = _c(col).cast("bigint")
    if width == 4:
        v = v.bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(v), width * 2, "0"))


def be_bytes_to_int(col: Column | str) -> Column:
    """A 4-byte big-endian two's-complement value read as a signed int."""
    unsigned = F.conv(F.hex(_c(col)), 16, 10).cast("bigint")
    return (
        F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    ).cast("int")


def be_bytes_to_long(col: Column | str) -> Column:
    """An 8-byte big-endian two's-complement value read as a signed bigint."""
    h = F.lpad(F.hex(_c(col)), 16, "0")
    hi = F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint")
    lo = F.conv(F.substring(h, 9, 8), 16, 10).cast("bigint")
    signed_hi = F.when(hi >= F.lit(2**31), hi - F.lit(2**32)).otherwise(hi)
    return signed_hi * F.lit(2**32) + lo


def utf8_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_c(col).cast("string"))


def is_utf8(col: Column | str) -> Column:
    """Whether the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(_c(col).cast("string"))


def utf8_bytes(col: Column | str) -> Column:
    """Text encoded as UTF-8 bytes."""
    return F.encode(_c(col), "UTF-8")
