"""JSON text columns decoded strictly: malformed text never counts as data.

Spark's parser is lenient. It stops after the first value, so text behind it goes
unseen, and takes single quotes. Here the text is parsed as the first element
of an array that has a known second one, which shows whether it is one whole value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _first_of_two(text: Column, end: str, kind: T.DataType) -> Column:
    whole = F.from_json(F.concat(F.lit("["), text, F.lit(f",{end}]")), T.ArrayType(kind), STRICT)
    # The filter binds the parsed value, so that it is parsed once.
    return F.get(F.get(F.filter(F.array(whole), lambda w: F.size(w) == 2), 0), 0)


def _is_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def json_object(text: Column, schema: T.StructType) -> Column:
    """The object that a text holds; null if it is missing, malformed or anything else."""
    return F.when(_is_object(text), _first_of_two(text, "{}", schema))


def json_array(text: Column, array: T.ArrayType) -> Column:
    """The array that a text holds, with a lone object as an array of one; missing, malformed and other text gives []."""
    lone = _is_object(text)
    parsed = _first_of_two(F.when(lone, F.concat(F.lit("["), text, F.lit("]"))).otherwise(text), "[]", array)
    # Two objects with a comma between them are no value.
    whole = F.get(F.filter(F.array(parsed), lambda a: ~lone | (F.size(a) == 1)), 0)
    return F.coalesce(whole, F.array().cast(array))
