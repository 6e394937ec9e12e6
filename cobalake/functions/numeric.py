"""Mainframe numeric storage formats as built-in Spark expressions.

Every decoder returns ``(value, valid)``: ``value`` is NULL whenever ``valid`` is false, so
callers can both fill the column and name the field in ``_decode_errors``. No Python UDF is
involved; the expressions stay inside whole-stage code generation. ANSI mode is on in Spark 4,
so every cast is guarded by a pattern check or done with ``try_cast``.

Formats (public IBM COBOL storage rules):

* packed decimal (COMP-3): two digits per byte, the last half-byte is the sign,
  C or F positive, B or D negative;
* zoned decimal (display): one digit per byte with zone F; a signed field carries its
  sign in the zone of the last byte (C or F positive, D negative);
* binary (COMP): big-endian two's complement (signed) or plain (unsigned) integers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType


def _slice(payload: Column, offset: int, length: int) -> Column:
    return F.substring(payload, offset + 1, length)


def packed_type(length: int, scale: int) -> DataType:
    """Spark type of a packed field: decimal(2 x bytes, scale), bigint when unscaled."""
    return DecimalType(2 * length, scale) if scale > 0 else LongType()


def zoned_type(length: int, scale: int) -> DataType:
    """Spark type of a display numeric: decimal(bytes, scale), bigint when unscaled."""
    return DecimalType(length, scale) if scale > 0 else LongType()


def binary_type(length: int, scale: int = 0, signed: bool = True) -> DataType:
    """Spark type of a binary field; an unsigned 8-byte value needs decimal(20)."""
    if scale > 0:
        return DecimalType(20, scale)
    if length >= 8 and not signed:
        return DecimalType(20, 0)
    return LongType()


def _scaled(sign: Column, digits: Column, n_digits: int, scale: int, target: DataType) -> Column:
    if scale > 0:
        text = F.concat(
            sign,
            F.substring(digits, 1, n_digits - scale),
            F.lit("."),
            F.substring(digits, n_digits - scale + 1, scale),
        )
    else:
        text = F.concat(sign, digits)
    return text.try_cast(target)


def decode_packed(
    payload: Column, offset: int, length: int, scale: int = 0, target: DataType | None = None
) -> tuple[Column, Column]:
    """COMP-3 field of ``length`` bytes at 0-based ``offset``."""
    n_digits = 2 * length - 1
    h = F.hex(_slice(payload, offset, length))
    valid = F.coalesce(h.rlike(f"^[0-9]{{{n_digits}}}[BCDF]$"), F.lit(False))
    digits = F.substring(h, 1, n_digits)
    sign = F.when(F.substring(h, 2 * length, 1).isin("B", "D"), F.lit("-")).otherwise(F.lit(""))
    value = _scaled(sign, digits, n_digits, scale, target or packed_type(length, scale))
    return F.when(valid, value), valid


def decode_zoned(
    payload: Column,
    offset: int,
    length: int,
    scale: int = 0,
    signed: bool = False,
    target: DataType | None = None,
    sign_first: bool = False,
) -> tuple[Column, Column]:
    """Display (zoned) numeric of ``length`` bytes; signed fields use an overpunched last byte,
    or an overpunched first one where ``sign_first`` is set."""
    h = F.hex(_slice(payload, offset, length))
    sign_zone, plain = "[CDF][0-9]" if signed else "F[0-9]", f"(F[0-9]){{{length - 1}}}"
    pattern = f"^{sign_zone}{plain}$" if sign_first else f"^{plain}{sign_zone}$"
    valid = F.coalesce(h.rlike(pattern), F.lit(False))
    digits = F.regexp_replace(h, "(?s).(.)", "$1")
    sign = F.when(F.substring(h, 1 if sign_first else 2 * length - 1, 1) == "D", F.lit("-")).otherwise(F.lit(""))
    value = _scaled(sign, digits, length, scale, target or zoned_type(length, scale))
    return F.when(valid, value), valid


def decode_binary(
    payload: Column,
    offset: int,
    length: int,
    signed: bool = True,
    scale: int = 0,
    target: DataType | None = None,
) -> tuple[Column, Column]:
    """Big-endian binary integer (2, 4 or 8 bytes); every bit pattern of full length is valid."""
    raw = _slice(payload, offset, length)
    valid = F.coalesce(F.octet_length(raw) == length, F.lit(False))
    unsigned = F.conv(F.hex(raw), 16, 10).try_cast(DecimalType(20, 0))
    if signed:
        half = F.lit(2 ** (8 * length - 1)).cast(DecimalType(20, 0))
        full = F.lit(2 ** (8 * length)).cast(DecimalType(20, 0))
        number = F.when(unsigned >= half, unsigned - full).otherwise(unsigned)
    else:
        number = unsigned
    tgt = target or binary_type(length, scale, signed)
    if scale > 0:
        number = number * F.lit(Decimal(1).scaleb(-scale))
    return F.when(valid, number.try_cast(tgt)), valid


def display_digits(text: Column, width: int, scale: int = 0, signed: bool = False) -> tuple[Column, Column]:
    """A display numeric already decoded to text (text feeds): digits only, implied scale.

    Signed fields may carry one leading '+' or '-'. Anything else (spaces, letters) is invalid.
    """
    pattern = "^[+-]?[0-9]+$" if signed else "^[0-9]+$"
    valid = F.coalesce(text.rlike(pattern), F.lit(False))
    target = zoned_type(width, scale)
    if scale > 0:
        sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
        digits = F.regexp_replace(text, "^[+-]", "")
        body = F.when(F.length(digits) > scale, digits).otherwise(F.lpad(digits, scale + 1, "0"))
        num = F.concat(
            sign,
            F.regexp_extract(body, f"^([0-9]+)[0-9]{{{scale}}}$", 1),
            F.lit("."),
            F.regexp_extract(body, f"([0-9]{{{scale}}})$", 1),
        )
        value = num.try_cast(target)
    else:
        value = text.try_cast(target)
    return F.when(valid, value), valid
