"""Parsing of the JSON log record."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# The six top-level fields the jobs read, with their exact, case-sensitive names.
RECORD_FIELDS = (
    "serviceName",
    "bussinessRst",
    "chargefee",
    "requestId",
    "receiveNotifyTime",
    "provinceCode",
)

# Every field is read as text: a JSON string keeps its content, a JSON number
# its value, JSON null and absent fields become NULL. The last field marks the
# end of the text (see `parse_record`).
_END = "end of record"


def _schema(names: tuple[str, ...]) -> ArrayType:
    return ArrayType(StructType([StructField(name, StringType()) for name in (*names, _END)]))


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# How the parser writes a number that has a fraction or an exponent.
_FRACTION = r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"


def _mark(value: Column) -> Column:
    """A number that the text can't contain by chance, since it depends on the whole text."""
    return F.xxhash64(value).cast("string")


def _marked(value: Column) -> Column:
    """The text and its mark as the two elements of a JSON array."""
    return F.concat(F.lit("["), value, F.lit(f',{{"{_END}":"'), _mark(value), F.lit('"}]'))


def parse_record(value: Column, also: tuple[str, ...] = ()) -> Column:
    """The record text as an array of its six fields and an end mark; ``also`` names further fields to read.

    The text is read as the first of two elements of a JSON array; the second
    holds a hash of the text. Anything beside one object shows: text after it,
    a second object, or a bracket that closes the array early all keep the
    mark from being the second element.
    """
    return F.from_json(_marked(value), _schema((*RECORD_FIELDS, *also)), STRICT)


def record_kinds(value: Column) -> Column:
    """Each top-level field of the record with the JSON type of its value, in order of names; NULL
    unless the text is exactly one JSON object."""
    parsed = F.from_json(_marked(value), "array<map<string, variant>>", STRICT)
    last = F.try_variant_get(F.get(parsed, F.lit(1))[_END], "$", "string")
    kind = F.schema_of_variant
    fields = F.transform(
        F.map_entries(F.get(parsed, F.lit(0))),
        lambda e: F.struct(
            e["key"].alias("field"),
            F.when(e["value"].isNull() | (kind(e["value"]) == "VOID"), "null")
            .when(kind(e["value"]) == "STRING", "string")
            .when(kind(e["value"]) == "BOOLEAN", "boolean")
            .when(kind(e["value"]).startswith("OBJECT"), "object")
            .when(kind(e["value"]).startswith("ARRAY"), "array")
            .otherwise("number")
            .alias("value_type"),
        ),
    )
    return F.when((F.size(parsed) == 2) & (last == _mark(value)), F.array_sort(F.array_distinct(fields)))


def record_is_object(parsed: Column, value: Column) -> Column:
    """True only when the text was exactly one JSON object."""
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[_END] == _mark(value))
    return F.coalesce(whole & F.get(parsed, F.lit(0)).isNotNull(), F.lit(False))


def record_field(parsed: Column, value: Column, name: str) -> Column:
    """A field of a parsed record as text; numbers keep every digit as they were written.

    The parser turns a number with a fraction or an exponent into a double, so
    such a number is looked up in the text: the first one behind the field's
    name that has the same value, in quotes or not.
    """
    text = F.get(parsed, F.lit(0))[name]
    written = F.regexp_extract_all(value, F.lit(rf'"{name}"\s*:\s*"?(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.get(F.filter(written, lambda x: x.try_cast("double") == text.try_cast("double")), F.lit(0))
    return F.when(text.rlike(_FRACTION), F.coalesce(same, text)).otherwise(text)
