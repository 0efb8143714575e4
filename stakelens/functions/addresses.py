"""Address literals and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakelens.functions.numeric import col_


def address(text: str | bytes) -> bytes:
    """A 20-byte address from ``0x``-prefixed hex text of either case."""
    if isinstance(text, bytes):
        return text
    text = text.strip()
    if text[:2].lower() == "0x":
        text = text[2:]
    return bytes.fromhex(text)


def address_hex(c: Column | str) -> Column:
    """``0x`` followed by lower-case hex digits; NULL stays NULL."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("0x"), F.lower(F.hex(c)))
    )
