"""Bitsets stored as 64-bit words: the integer ``n`` maps to bit ``n mod 64`` of word ``n div 64``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def single_bit(position: Column | str) -> Column:
    """Return a 64-bit mask with only bit ``position mod 64`` set."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(position, F.lit(WORD_BITS)).cast("int"),
    )
