"""JSON objects as rows: case-insensitive field lookup and typed conversion.

Records are decoded once into `map<string, variant>`, which keeps each value's JSON type
(string, integral or fractional number, null, object), so type rules are exact without
parsing the text twice or leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.dates import parse_wallclock

NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def is_one_object(text: Column) -> Column:
    """Whether text that begins with a JSON object holds nothing after it.

    Parsers stop after the first value. So the text is put first in an array with one and with
    two more items: only a single value gives two and three items.
    """
    items = lambda more: F.json_array_length(F.concat(F.lit("["), text, F.lit(more)))
    return F.coalesce(text.rlike(r"^\s*\{") & (items(",0]") == 2) & (items(",0,0]") == 3), F.lit(False))


def parse_object(text: Column) -> Column:
    """`map<string, variant>` of text holding exactly one JSON object, else null."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.when(is_one_object(text), F.from_json(text, "map<string,variant>", strict))


def lowered_entries(obj: Column) -> Column:
    """The object's fields as an array of (k: lower-cased name, v: value)."""
    return F.transform(F.map_entries(obj), lambda e: F.struct(
        F.lower(e["key"]).alias("k"), e["value"].alias("v")))


def field(entries: Column, name: str) -> Column:
    """Value of the field called `name`, ignoring case; the last one wins on repeats.

    SQL null when the field is absent; a JSON null stays a variant null.
    """
    return F.try_element_at(F.filter(entries, lambda e: e["k"] == name.lower()),
                            F.lit(-1))["v"]


def is_missing(v: Column) -> Column:
    """Absent or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    t = json_type(v)
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def _as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def to_int(v: Column) -> Column:
    """An integral JSON number within int range as int, else null."""
    d = _as_double(v)
    ok = is_number(v) & (d == F.floor(d)) & d.between(INT_MIN, INT_MAX)
    return F.when(ok, d.cast("int"))


def to_double(v: Column) -> Column:
    """Any JSON number as double, else null."""
    return F.when(is_number(v), _as_double(v))


def to_text_strict(v: Column) -> Column:
    """A JSON string as text, else null."""
    return F.when(json_type(v) == "STRING", v.cast("string"))


def to_text_lenient(v: Column) -> Column:
    """Any JSON value as text: strings unquoted, numbers in their JSON spelling."""
    return F.when(~is_missing(v), v.cast("string"))


def to_timestamp(v: Column, fractions: bool = False) -> Column:
    """A JSON string in one of the wall-clock forms as TIMESTAMP_NTZ, else null."""
    return F.when(json_type(v) == "STRING", parse_wallclock(v.cast("string"), fractions))


def typed(v: Column, dtype: T.DataType, strict: bool, fractions: bool = False) -> Column:
    """The value converted to `dtype`; null when missing or not convertible.

    strict: string columns take JSON strings only; otherwise numbers become their text.
    fractions: whether timestamps may have a fraction of a second.
    """
    if isinstance(dtype, T.StringType):
        out = to_text_strict(v) if strict else to_text_lenient(v)
    elif isinstance(dtype, T.IntegerType):
        out = to_int(v)
    elif isinstance(dtype, T.DoubleType):
        out = to_double(v)
    elif isinstance(dtype, T.TimestampNTZType):
        out = to_timestamp(v, fractions)
    else:
        raise TypeError(f"no JSON conversion to {dtype}")
    return F.when(~is_missing(v), out).cast(dtype)
