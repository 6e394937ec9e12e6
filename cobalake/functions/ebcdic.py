"""EBCDIC code page 500 text as a pure Spark expression.

Bytes are first read as ISO-8859-1 (one character per byte, every byte valid), then mapped
character by character with ``translate``. The table is derived from Python's ``cp500``
codec. Byte 0x00 is left out of both strings: ``translate`` deletes characters mapped to
NUL, so leaving it out keeps NUL as U+0000 and keeps every text field at its byte length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_NUL_BYTES = bytes(range(1, 256))

# Characters of bytes 0x01..0xFF read as ISO-8859-1, and the same bytes read as cp500.
LATIN1_CHARS = _NON_NUL_BYTES.decode("latin-1")
CP500_CHARS = _NON_NUL_BYTES.decode("cp500")


def ebcdic_text(binary: Column) -> Column:
    """Decode a binary column from code page 500 to a Unicode string, one char per byte."""
    return F.translate(F.decode(binary, "ISO-8859-1"), LATIN1_CHARS, CP500_CHARS)


def ebcdic_field(payload: Column, offset: int, length: int) -> Column:
    """Decode ``length`` bytes of ``payload`` starting at 0-based ``offset``."""
    return ebcdic_text(F.substring(payload, offset + 1, length))


def lower_hex(binary: Column) -> Column:
    """Lower-case hexadecimal text of a binary column."""
    return F.lower(F.hex(binary))


def encode_cp500(text: str) -> bytes:
    """Encode text to code page 500 (used to build fixtures and to check round trips)."""
    return text.encode("cp500")
