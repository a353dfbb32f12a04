"""Column expressions built only from Spark's built-in functions."""

from topwatch.functions.records import RECORD_FIELDS, parse_record, record_field, record_is_object, record_kinds
from topwatch.functions.times import ts17_is_valid, ts17_millis
from topwatch.functions.numbers import exact_amount, int_text, number_text

__all__ = [
    "RECORD_FIELDS",
    "parse_record",
    "record_field",
    "record_is_object",
    "record_kinds",
    "ts17_is_valid",
    "ts17_millis",
    "exact_amount",
    "int_text",
    "number_text",
]
