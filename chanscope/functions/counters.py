"""Parsing of lifetime counters that were written as text.

A collector that goes through pandas writes a whole integer column as ``12.0`` as
soon as one value in it is missing, so a counter can arrive as ``12``, ``12.0``, an
empty string or null.  ``to_count`` accepts both integer forms exactly (no trip
through floating point, so values above 2**53 stay exact) and turns anything else
into null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, optionally followed by a dot and one or more zeros: "12" or "12.0".  The
# patterns end with \z because $ would also accept a final newline.
WHOLE_TEXT = r"^([0-9]+)(\.0+)?\z"
# Digits only: the form the API itself uses for counters.
DIGITS_TEXT = r"^[0-9]+\z"
# Digits followed by a dot and zeros: the form pandas writes for a float column.
WHOLE_FLOAT_TEXT = r"^[0-9]+\.0+\z"

# 64-bit bounds for whole doubles; 2**63 itself is out of range.
_LONG_MIN = -9.223372036854775808e18
_LONG_MAX_EXCLUSIVE = 9.223372036854775808e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_count(c: Column | str) -> Column:
    """Text counter to bigint: ``12`` and ``12.0`` give 12; other text, empty or
    null gives null, as does a value beyond 64 bits."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_TEXT), F.regexp_extract(c, WHOLE_TEXT, 1).try_cast("bigint"))


def digits_count(c: Column | str) -> Column:
    """Strict form for API payloads: only decimal digits give a number."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast("bigint"))


def counter_form(c: Column | str) -> Column:
    """Classify how a counter was written: integer, whole_float, empty, null or other."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit("null"))
            .when(c == "", F.lit("empty"))
            .when(c.rlike(DIGITS_TEXT), F.lit("integer"))
            .when(c.rlike(WHOLE_FLOAT_TEXT), F.lit("whole_float"))
            .otherwise(F.lit("other")))


def resolve_long_branch(c: Column | str) -> Column:
    """Keep only the integer branch of a crawler's mixed-type counter struct."""
    return _col(c).getField("long")


def resolve_whole_branch(c: Column | str) -> Column:
    """Lossless resolution of a mixed-type counter struct.

    The integer branch wins; else a whole double inside the 64-bit range; else a
    string branch holding a whole number; else null.
    """
    c = _col(c)
    as_long = c.getField("long")
    dbl = c.getField("double")
    whole_double = F.when(
        (dbl == F.floor(dbl)) & (dbl >= F.lit(_LONG_MIN)) & (dbl < F.lit(_LONG_MAX_EXCLUSIVE)),
        dbl.cast("bigint"))
    return F.coalesce(as_long, whole_double, to_count(c.getField("string")))


def in_thousands(c: Column | str) -> Column:
    """A counter in thousands, as an unrounded double (true division)."""
    return _col(c).cast("double") / F.lit(1000)
