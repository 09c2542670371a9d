"""Decimal text to numbers.

The providers send every measure as decimal text with 16 fraction digits; some
messages carry ``n/a``, empty text or JSON null instead.  Spark's own cast is
more lenient than "a decimal number" (it trims, and accepts ``Infinity`` and
``1.5d``), so the text is checked against a pattern first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, optionally with an exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# An optionally signed whole number.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def to_number(text: Column, exact: bool = False) -> Column:
    """DOUBLE (or DECIMAL(38,16) when ``exact``) of decimal text, else NULL.

    Exact values are rounded half up to 16 fraction digits; values needing more
    than 22 integer digits become NULL.
    """
    target = "decimal(38,16)" if exact else "double"
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(target))


def to_int(text: Column) -> Column:
    """INT of whole-number text, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def variant_number(value: Column) -> Column:
    """DOUBLE of a VARIANT holding a JSON number or numeric text, else NULL."""
    as_text = F.try_variant_get(value, "$", "string")
    return to_number(as_text)
