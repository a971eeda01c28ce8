"""Numeric parsing and rendering functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstate.functions.text import ColumnOrName, col

# An optional sign and digits, optionally followed by a dot and more digits; the
# integer part is group 1. \A and \z anchor the whole text (no trailing newline).
INTEGER_PART_PATTERN = r"\A([+-]?[0-9]+)(?:\.[0-9]*)?\z"
PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
DIGITS_PATTERN = r"\A[0-9]+\z"


def parse_long(c: ColumnOrName) -> Column:
    """Text to a 64-bit integer, dropping a decimal fraction.

    NULL for NULL, padded or otherwise malformed text, and values beyond 64 bits.
    """
    return F.regexp_extract(col(c), INTEGER_PART_PATTERN, 1).try_cast("long")


def millis_to_seconds(c: ColumnOrName) -> Column:
    """Milliseconds to fractional seconds."""
    return col(c) / F.lit(1000)


def parse_plain_decimal(c: ColumnOrName) -> Column:
    """Text to double when it is a plain decimal (sign, digits, optional dot and digits)."""
    c = col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast("double"))


def parse_digits(c: ColumnOrName) -> Column:
    """Text made only of ASCII digits to bigint; NULL otherwise or beyond 64 bits."""
    c = col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("long"))


def shortest_decimal(c: ColumnOrName, scientific: ColumnOrName | None = None) -> Column:
    """Shortest plain decimal text, always with a dot, that reads back to the same double.

    ``3.0`` stays ``3.0``, ``24.5`` stays ``24.5`` and ``1e-7`` becomes ``0.0000001``; no
    exponent is ever used. The fewest significant digits that read back are found
    with scientific formatting (17 always suffice), then the decimal point is moved
    into place. NaN and infinities are written as Java writes them. Where two decimals
    of the same shortest length read back, either may be chosen.

    The digit search is a large expression; pass ``scientific``, a column already
    holding :func:`shortest_scientific` of ``c`` from an earlier projection, so the
    search is evaluated once per row and code generation stays within limits.
    """
    c = col(c)
    sci = col(scientific) if scientific is not None else shortest_scientific(c)
    special = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(special, c.cast("string")).otherwise(
        _plain_from_scientific(sci)
    )


def shortest_scientific(c: ColumnOrName) -> Column:
    """The fewest significant digits, as Java's ``%.Ne`` text, that read back to the same double."""
    c = col(c)
    branches = None
    for digits in range(0, 17):
        text = F.format_string(f"%.{digits}e", c)
        cond = text.try_cast("double") == c
        branches = F.when(cond, text) if branches is None else branches.when(cond, text)
    return branches.otherwise(F.format_string("%.16e", c))


def _plain_from_scientific(text: Column) -> Column:
    """``-1.25e-03`` → ``-0.00125``; ``2.5e+01`` → ``25.0``; the mantissa has no trailing zeros."""
    negative = text.startswith("-")
    mantissa = F.regexp_extract(text, r"\A-?([0-9](?:\.[0-9]+)?)e", 1)
    exponent = F.regexp_extract(text, r"e([+-][0-9]+)\z", 1).cast("int")
    digits = F.regexp_replace(mantissa, r"\.", "")
    point = exponent + F.lit(1)
    n = F.length(digits)
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + F.lit(1), n)))
    )
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), plain)
