"""Tolerant reading of JSON event messages, entirely with built-in functions.

A message is accepted when, after surrounding whitespace is removed, it is
exactly one JSON object.  Repeated keys keep their last value and the bare
tokens NaN, Infinity and -Infinity count as numbers; single-quoted text,
truncated objects, arrays, scalars, ``null`` and trailing junk are rejected.
Rejection never fails the job: it yields NULL.

How it is done: the line is wrapped as ``[line]`` and parsed with
``from_json`` into an array whose element is a struct of VARIANT fields.  A
well-formed single object gives an array of exactly one element; trailing
text either breaks the array or adds elements.  Trailing text that starts
with ``]`` would close the wrapper early, so lines containing ``]`` are also
parsed as ``{"k": line}``, which fails unless the object ends the line.
VARIANT fields keep the JSON type of each value, which the typed extraction
below needs (a number and a numeric string are different inputs).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strict JSON apart from NaN/Infinity tokens: Spark's reader would otherwise
# also accept single-quoted strings.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# A string holding a plain decimal number, surrounding whitespace allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def strip_ws(text: Column) -> Column:
    """Remove surrounding whitespace, including a trailing carriage return."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def _struct_ddl(keys: Iterable[str]) -> str:
    return "struct<" + ",".join(f"`{k}`:variant" for k in keys) + ">"


def parse_object(stripped: Column, keys: Iterable[str]) -> Column:
    """Struct of VARIANT values for ``keys`` if the text is one JSON object, else NULL.

    Absent keys give a NULL field; a JSON null gives a VARIANT null.
    """
    wrapped = F.from_json(F.concat(F.lit("["), stripped, F.lit("]")),
                          f"array<{_struct_ddl(keys)}>", JSON_OPTIONS)
    closed = F.from_json(F.concat(F.lit('{"k":'), stripped, F.lit("}")),
                         "struct<k:string>", JSON_OPTIONS)
    single = (
        stripped.startswith("{")
        & (F.coalesce(F.size(wrapped), F.lit(0)) == 1)
        & (~stripped.contains("]") | closed["k"].isNotNull())
    )
    return F.when(single, wrapped.getItem(0))


def object_rows(df: DataFrame, stripped: Column, keys: Iterable[str], keep: Iterable) -> DataFrame:
    """Rows of ``df`` whose text is one JSON object, with ``_o``: the struct of VARIANT fields.

    The parse runs once per row in a projection, and rejected rows are dropped
    by exploding a zero- or one-element array instead of a filter: a filter on
    the parsed value would be pushed below projections and repartitions and
    would parse every line twice, the first time before the work is spread.
    """
    keep = list(keep)
    wrapped = F.from_json(F.concat(F.lit("["), F.col("_t"), F.lit("]")),
                          f"array<{_struct_ddl(keys)}>", JSON_OPTIONS)
    closed = F.from_json(F.concat(F.lit('{"k":'), F.col("_t"), F.lit("}")),
                         "struct<k:string>", JSON_OPTIONS)
    step = df.select(*keep, stripped.alias("_t")).select(*keep, "_t", wrapped.alias("_w"))
    single = (F.col("_t").startswith("{")
              & (F.coalesce(F.size("_w"), F.lit(0)) == 1)
              & (~F.col("_t").contains("]") | closed["k"].isNotNull()))
    return step.select(*keep, "_t", F.explode(F.when(single, F.col("_w"))).alias("_o"))


def is_object(stripped: Column) -> Column:
    """True when the text is exactly one JSON object (the acceptance rule)."""
    return parse_object(stripped, ("_",)).isNotNull()


def parse_entries(stripped: Column) -> Column:
    """All top-level (key, value) pairs of an accepted object, last value per key.

    Returns an array of struct<key string, value variant>, or NULL when the text
    is not one JSON object.
    """
    m = F.from_json(stripped, "map<string,variant>", JSON_OPTIONS)
    entries = F.map_entries(m)
    # A key repeated later in the object is dropped here: its last value wins.
    # Repeats are rare, so the quadratic filter only runs when one exists.
    last = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(1))),
        lambda x: x["key"] == e["key"]) | (i + 1 == F.size(entries)))
    unique = F.size(F.array_distinct(F.map_keys(m))) == F.size(m)
    return F.when(is_object(stripped), F.when(unique, entries).otherwise(last))


def json_kind(v: Column) -> Column:
    """JSON type of a VARIANT value: string, number, boolean, null, object or array."""
    k = F.schema_of_variant(v)
    return (
        F.when(k == "STRING", "string")
        .when(k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL"), "number")
        .when(k == "BOOLEAN", "boolean")
        .when(k == "VOID", "null")
        .when(k.startswith("OBJECT"), "object")
        .when(k.startswith("ARRAY"), "array")
    )


def as_text(v: Column) -> Column:
    """String column value: a JSON string as is, a number or boolean as its JSON text."""
    return F.try_variant_get(v, "$", "string")


def as_written(v: Column, payload: Column, key: str) -> Column:
    """Like :func:`as_text`, but a number keeps the spelling it has in the object (``7.0``, ``1e3``, ``NaN``).

    A key inside a string has escaped quotes, so it is not mistaken for one.
    Nested objects may repeat the key, so the spelling must have the value that
    was parsed; of several the last counts, as it does for repeated keys.
    """
    k = F.schema_of_variant(v)
    spelt = F.regexp_extract_all(payload, F.lit(rf'"{key}"\s*:\s*(-?(?:[0-9][0-9.eE+-]*|NaN|Infinity))'), 1)
    value = F.try_variant_get(v, "$", "double")
    number = F.try_element_at(F.filter(spelt, lambda s: s.try_cast("double") == value), F.lit(-1))
    return F.when(k.rlike("^(DECIMAL|DOUBLE|FLOAT|[A-Z]*INT)"), number).otherwise(as_text(v))


def as_string_only(v: Column) -> Column:
    """The value if it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """Double column value: a JSON number, or a string that is entirely a decimal number."""
    k = F.schema_of_variant(v)
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(k == "STRING", F.when(s.rlike(DECIMAL_TEXT), F.try_variant_get(v, "$", "double")))
        .when(k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL"), F.try_variant_get(v, "$", "double"))
    )


def as_number_only(v: Column) -> Column:
    """The value if it is a JSON number, else NULL."""
    k = F.schema_of_variant(v)
    return F.when(k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL"),
                  F.try_variant_get(v, "$", "double"))
