"""Exact integer arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, when

from streamtally.functions.columns import ColumnLike, as_column

INT64_MIN = -(2**63)
INT64_MAX = 2**63 - 1


def floor_to(value: ColumnLike, step: int) -> Column:
    """Round down to a multiple of `step`; negative values round towards negative infinity."""
    value = as_column(value)
    return value - pmod(value, lit(step))


def floor_div(value: ColumnLike, divisor: int) -> Column:
    """Perform integer division, rounding towards negative infinity."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def widen_to_decimal(value: ColumnLike) -> Column:
    """Cast a 64-bit integer to a decimal wide enough to sum 10^19 values without overflow."""
    return as_column(value).cast("decimal(38,0)")


def wrap_int64(value: ColumnLike) -> Column:
    """Narrow a widened integer to 64 bits, with two's complement wraparound on overflow."""
    value = as_column(value)
    offset = lit(Decimal(2**63))
    modulus = lit(Decimal(2**64))
    wrapped = pmod(value + offset, modulus) - offset
    return (
        when(value.between(INT64_MIN, INT64_MAX), value)
        .otherwise(wrapped)
        .cast("bigint")
    )
