"""Strict parsing of numbers written as text.

Spark's casts accept more than a data contract usually allows (``1d``,
``0x1p3``, tabs), so every parse is guarded by a pattern first:

* integer: optional spaces, optional sign, ASCII digits, optional spaces;
* number: optional spaces, optional sign, digits with an optional fraction (or
  a fraction alone), an optional exponent, optional spaces; ``nan``, ``inf``
  and ``infinity`` in any case, optionally signed, stand for NaN and the
  infinities;
* year: exactly four ASCII digits, optionally padded with spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
NUMBER_TEXT = r"^ *[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity)) *\z"
YEAR_TEXT = r"^ *[0-9]{4} *\z"


def parse_integer(text: Column) -> Column:
    """INT value of ``text``, NULL when it is not an integer."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("int"))


def parse_number(text: Column) -> Column:
    """DOUBLE value of ``text``, NULL when it is not a number.

    One pattern covers all spellings: a line has a dozen numbers, and code that tests
    each for several patterns grows too long for the JVM to compile.
    """
    # Of the texts that match, the cast refuses only some signed spellings of NaN.
    return F.when(text.rlike(NUMBER_TEXT), F.coalesce(F.trim(text).try_cast("double"), F.lit(float("nan"))))


def parse_year(text: Column) -> Column:
    """INT year of ``text`` written as four digits, NULL otherwise."""
    return F.when(text.rlike(YEAR_TEXT), F.trim(text).try_cast("int"))


def is_finite(value: Column) -> Column:
    """True for a value that is neither NaN nor infinite."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
