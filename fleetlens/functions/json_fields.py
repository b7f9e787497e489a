"""Strictly typed JSON field extraction.

Messages are parsed once with ``from_json`` into a struct whose fields are VARIANT, so the
JSON type of each value is kept. A field is then taken only when its JSON type matches the
declared one: a number written as a string, a flag written as ``1`` or ``"yes"``, or an
object where a string belongs all give null instead of being coerced. Unknown keys are
never materialized, so large unknown fields (diagnostic blobs) cost only a skip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


_NUMERIC = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
_INTEGRAL = "^(BIGINT|INT|SMALLINT|TINYINT)$"
_MAP = "map<string, variant>"
_END = "_end"  # key of the element that marks the end of a text


def typed_field(value: Column, kind: str) -> Column:
    """Cast a VARIANT holding one JSON value to ``kind`` when its JSON type matches.

    kind is ``string``, ``double`` (any JSON number), ``int`` (a JSON integer that fits)
    or ``boolean``. Anything else, JSON null included, gives null.
    """
    vtype = F.schema_of_variant(value)
    if kind == "string":
        ok = vtype == F.lit("STRING")
        target = "string"
    elif kind == "double":
        ok = vtype.rlike(_NUMERIC)
        target = "double"
    elif kind == "int":
        ok = vtype.rlike(_INTEGRAL)
        target = "int"
    elif kind == "boolean":
        ok = vtype == F.lit("BOOLEAN")
        target = "boolean"
    else:
        raise ValueError(f"unsupported JSON field kind: {kind}")
    return F.when(ok, F.try_variant_get(value, "$", target))


def _strict(text: Column, opening: str, element: str, closing: str) -> Column:
    """Parses ``text`` as the first of two array elements; the second one holds the length of ``text``.

    Read by itself, what follows the first JSON value would be ignored. Here the second element is
    only found where the text was one valid value to its end.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{opening}{{"{_END}":'), F.char_length(text).cast("string"),
                       F.lit(f"}}{closing}]"))
    return F.from_json(wrapped, f"array<{element}>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _ends(parsed: Column, end: Column, text: Column) -> Column:
    """True when ``text`` was one valid JSON value."""
    return F.coalesce((F.size(parsed) == 2) & (F.try_variant_get(end, "$", "long") == F.char_length(text)), F.lit(False))


def _variant_struct(fields: list[tuple[str, str]]) -> str:
    return "struct<" + ", ".join(f"`{name}` variant" for name in [n for n, _ in fields] + [_END]) + ">"


def parse_object(text: Column, fields: list[tuple[str, str]]) -> Column:
    """Parse ``text`` once into a struct of VARIANT fields; null unless it is one valid JSON object.

    Text after the object, single quotes, ``NaN`` and infinities make it invalid. Of a repeated key
    the last value counts. Select the result into its own column and pass that column to
    :func:`object_columns`, so the parse runs once per row however many fields are read from it.
    """
    return _whole_object(text, _variant_struct(fields))


def parse_object_map(text: Column) -> Column:
    """As :func:`parse_object`, but a map of all keys to their VARIANT values; repeated keys stay repeated."""
    return _whole_object(text, _MAP)


def _whole_object(text: Column, element: str) -> Column:
    parsed = _strict(text, "", element, "")
    return F.get(F.transform(F.array(parsed), lambda p: F.when(
        _ends(p, F.get(p, F.lit(1))[_END], text), F.get(p, F.lit(0)))), F.lit(0))


def object_columns(parsed: Column, fields: list[tuple[str, str]]) -> list[Column]:
    """``is_object`` and the typed fields of a column produced by :func:`parse_object`.

    ``is_object`` is false when the text was null, empty, not valid JSON or valid JSON that
    is not an object; such rows get all fields null.
    """
    return [parsed.isNotNull().alias("is_object"), *[typed_field(parsed[name], kind).alias(name) for name, kind in fields]]


def parse_array(text: Column, fields: list[tuple[str, str]]) -> Column:
    """Parse ``text`` as one complete JSON array, each element as by :func:`parse_object`; null when it is none.

    Elements that are not objects are null. An array of objects alone is parsed straight into
    their fields; one that also holds other values is read as VARIANT first, which takes no
    repeated keys: such an array counts as invalid.
    """
    def fields_of(value: Column) -> Column:
        return F.when(is_json_object(value), F.struct(*[
            F.variant_get(value, f"$.{name}", "variant").alias(name) for name in [n for n, _ in fields] + [_END]]))

    return _whole_array(text, _variant_struct(fields), fields_of)


def parse_array_of_maps(text: Column) -> Column:
    """As :func:`parse_array`, but each element is a map of all its keys to their VARIANT values."""
    return _whole_array(text, _MAP, lambda value: F.when(is_json_object(value), F.try_variant_get(value, "$", _MAP)))


def _whole_array(text: Column, element: str, from_variant: Callable[[Column], Column]) -> Column:
    def checked(element: str, end: Callable[[Column], Column]) -> Column:
        parsed = _strict(text, "[", f"array<{element}>", "]")
        return F.get(F.transform(F.array(parsed), lambda p: F.when(
            _ends(p, end(F.get(F.get(p, F.lit(1)), F.lit(0))), text), F.get(p, F.lit(0)))), F.lit(0))

    return F.coalesce(checked(element, lambda e: e[_END]), F.transform(
        checked("variant", lambda e: F.try_variant_get(e, f"$.{_END}", "variant")), from_variant))


def json_type(value: Column) -> Column:
    """JSON's name for the type of a VARIANT: string, number, boolean, object, array or null."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind.rlike(_NUMERIC), "number").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("null"))


def is_json_object(element: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.schema_of_variant(element).startswith("OBJECT")
