"""Conversions of numbers that arrive as client-written text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Amounts are kept exactly with four decimal places; 10^14 and more overflow.
AMOUNT_TYPE = DecimalType(18, 4)

# A decimal numeral: optional sign, digits, optional fraction, optional exponent.
_DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# An integer numeral: optional sign and digits.
_INTEGER_NUMERAL = r"^[+-]?[0-9]+\z"


def exact_amount(text: Column) -> Column:
    """Text to DECIMAL(18,4), rounded half up; NULL when it is not a numeral
    (NaN, Infinity, words, empty) or its magnitude reaches 10^14."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL_NUMERAL), trimmed.try_cast(AMOUNT_TYPE))


def number_text(text: Column) -> Column:
    """Text to DOUBLE; NULL when it is not a numeral (NaN, Infinity, ``5d``, words)."""
    return F.when(text.rlike(_DECIMAL_NUMERAL), text.try_cast("double"))


def int_text(text: Column) -> tuple[Column, Column]:
    """Text to INT after trimming spaces.

    Returns ``(value, ok)``: NULL text converts to NULL with ``ok`` true; text
    that is not an integer numeral within INT range gives ``ok`` false.
    """
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(_INTEGER_NUMERAL), trimmed.try_cast("int"))
    ok = text.isNull() | value.isNotNull()
    return value, ok
