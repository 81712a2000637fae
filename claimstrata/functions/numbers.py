"""Strict parsers for numeric strings, and exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,5)"
MONEY_TOTAL = "decimal(38,5)"


def is_integer(text: Column) -> Column:
    """Return true if the string consists of one or more ASCII digits with an optional sign."""
    return text.rlike(r"\A[+-]?[0-9]+\z")


def is_decimal(text: Column) -> Column:
    """Return true if the string is an integer, optionally followed by a decimal point and fractional digits."""
    return text.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z")


def strict_integer(text: Column, type_name: str = "bigint") -> Column:
    """Parse a string as an integer. Returns null on overflow or invalid input, including any whitespace."""
    return F.when(is_integer(text), text.try_cast(type_name))


def strict_decimal(text: Column, type_name: str = MONEY) -> Column:
    """Parse a plain decimal string, rounding half away from zero. Returns null on overflow or invalid input."""
    return F.when(is_decimal(text), text.try_cast(type_name))


def money(value: Column) -> Column:
    """Cast a double to `MONEY`, rounding half away from zero. Returns null for NaN, infinity or overflow."""
    return value.try_cast(MONEY)


def money_or_zero(value: Column) -> Column:
    """Like `money`, but return 0 instead of null."""
    return F.coalesce(money(value), F.lit(0).cast(MONEY))


def total(amount: Column) -> Column:
    """Sum amounts exactly, widening the decimal type to avoid overflow. Returns null if there are no non-null amounts."""
    return F.sum(amount.cast(MONEY_TOTAL))


def total_or_zero(amount: Column) -> Column:
    """Like `total`, but return 0 instead of null."""
    return F.coalesce(total(amount), F.lit(0).cast(MONEY_TOTAL))
