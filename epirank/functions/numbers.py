"""Column expressions that turn count cells into numbers and rates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same whatever the session's ANSI setting is:
every conversion goes through ``try_cast`` and guarded patterns instead of a
plain cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction, or a bare
# fraction such as ".5".
LENIENT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# The same with an optional exponent, as a float parser accepts it.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_long(cell) -> Column:
    """Lenient integer conversion of a count cell.

    Spaces around the text are ignored.  A sign, digits and an optional
    fraction give the integer part, truncated toward zero ('12.7' -> 12,
    '-3.9' -> -3, '.5' -> 0, '5.' -> 5).  Exponents, blanks, words and values
    outside the 64-bit range give null; nothing raises.

    A cell that is an integer in its shortest form, as nearly all are, needs no
    more than its conversion and back.  Else one pattern test validates the text, and
    the integer part is the text before the '.'.
    """
    plain = _col(cell).try_cast("bigint")
    text = F.trim(_col(cell))
    whole = F.substring_index(text, ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    return F.when(plain.cast("string") == _col(cell), plain).when(text.rlike(LENIENT_NUMBER), value).cast("bigint")


def truncate_number(cell) -> Column:
    """Strict conversion: any decimal number, exponents allowed, truncated
    toward zero ('1.5e3' -> 1500, '-0.5' -> 0) without going through a float.
    Text that is not a number, including 'nan' and 'inf', gives null, and so
    does a number beyond 64 bits; see ``parses_as_number``.
    """
    text = F.trim(_col(cell))
    with_exponent = F.when(text.rlike(DECIMAL_NUMBER), _shifted(F.upper(text)))
    return F.coalesce(cast_long(text), with_exponent)


def _shifted(text: Column) -> Column:
    """The integer part of a decimal number with an exponent: its digits up to
    where the exponent moves the point, filled up with zeros."""
    number, exponent = F.substring_index(text, "E", 1), F.substring_index(text, "E", -1)
    whole = F.regexp_replace(F.substring_index(number, ".", 1), "[+-]", "")
    digits = F.regexp_replace(number, "[+.-]", "")
    significant = F.ltrim(digits, F.lit("0"))
    # An exponent too large for an integer moves the point out of sight either way.
    shift = F.coalesce(exponent.try_cast("int"), F.when(exponent.startswith("-"), -(10**9)).otherwise(10**9)).cast("bigint")
    point = F.length(whole) + shift - (F.length(digits) - F.length(significant))
    kept = F.rpad(significant, F.least(point, F.lit(20)).cast("int"), "0")
    value = F.concat(F.when(text.startswith("-"), "-").otherwise(""), kept).try_cast("bigint")
    return F.when((significant == "") | (point <= 0), F.lit(0).cast("bigint")).otherwise(value)


def parses_as_number(cell) -> Column:
    """True when the cell is a decimal number of any size."""
    return F.coalesce(F.trim(_col(cell)).rlike(DECIMAL_NUMBER), F.lit(False))


def percentage(numerator, denominator) -> Column:
    """``numerator / denominator * 100`` in double precision, dividing first.

    Not capped at 100; null when the denominator is 0 or null.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.try_divide(n, d) * F.lit(100.0)


def round_half_up(x, places: int = 2) -> Column:
    """Round on the shortest decimal text of the double, halves away from zero
    (3.125 -> 3.13, 2.675 -> 2.68)."""
    return F.round(_col(x), places)


def round_binary(x, places: int = 2) -> Column:
    """Round on the exact binary value of the double, exact ties to even
    (3.125 -> 3.12, 2.675 -> 2.67 because it is stored just below).

    ``format_number`` rounds the exact binary value half-even; ``bround``
    would round the decimal text instead and is therefore not used.
    """
    text = F.regexp_replace(F.format_number(_col(x), places), ",", "")
    return F.when(_col(x).isNotNull(), text.try_cast("double"))
