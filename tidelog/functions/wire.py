"""Message wire format for counts: UTF-8 text keys and 8-byte big-endian longs.

A count travels as exactly eight bytes of big-endian two's complement (3 is
``00 00 00 00 00 00 00 03``). Spark's ``hex`` of a long already prints the
two's complement digits, so padding to sixteen digits and ``unhex`` gives the
bytes; ``conv`` with a negative target base reads them back as signed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_text(text: Column) -> Column:
    """UTF-8 bytes of a string (the empty string gives zero bytes)."""
    return F.encode(text, "UTF-8")


def decode_text(data: Column) -> Column:
    return F.decode(data, "UTF-8")


def encode_long(n: Column) -> Column:
    """8-byte big-endian two's complement encoding of a 64-bit integer."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def decode_long(data: Column) -> Column:
    """Signed 64-bit value of exactly eight bytes; null for any other length."""
    return F.when(F.octet_length(data) == 8,
                  F.conv(F.hex(data), 16, -10).cast("bigint"))
