"""Strict reading of JSON texts with built-in functions.

Spark's JSON functions stop reading where the first document ends, so text after it would go
unnoticed. A text is therefore read as the first item of an array whose second item is a
seal, a hash of the text: only when the text is one complete document is the seal found there.

They also rewrite numbers (`12.50` becomes `12.5`). Numbers with a point, an exponent or over 18
digits are therefore read as marked strings, and the mark is taken off the values read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: Key of the seal where the items are objects.
SEAL = "_seal"

#: A Unicode noncharacter, which texts do not hold.
MARK = "\ufdd0"

# Such a number after a key, a bracket or a comma, but not the seconds of a time; cheap to look for.
MAY_CHANGE = r"[\[:,](?<![0-9]:)\s*+-?(?:[0-9]++[.eE]|[0-9]{19})"
# From the end of the last match: whole strings, whole numbers and signs between values, then such a number.
NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9]{1,18}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?![0-9.eE+-])"
)


def seal(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def is_document(text: Column) -> Column:
    """True when `text` is one complete JSON document with nothing but white space around it."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), seal(text), F.lit('"]')), "ARRAY<STRING>", STRICT_JSON)
    return F.coalesce(F.get(items, F.lit(1)) == seal(text), F.lit(False))


def sealed_objects(text: Column, fields: str, digits: bool = True) -> Column:
    """`text` and its seal parsed as an array of objects with the given fields; see `sealed_object`.

    Without `digits`, numbers may be rewritten, which saves a search of the text.
    """
    sealed = F.concat(F.lit("["), marked_numbers(text) if digits else text, F.lit(f',{{"{SEAL}":"'), seal(text), F.lit('"}]'))
    return F.from_json(sealed, f"ARRAY<STRUCT<{fields}, `{SEAL}`: STRING>>", STRICT_JSON)


def sealed_object(objects: Column, own_seal: Column) -> Column:
    """The object of a text parsed by `sealed_objects`, NULL unless the text was exactly that object."""
    return F.when(F.get(objects, F.lit(1)).getField(SEAL) == own_seal, F.get(objects, F.lit(0)))


def marked_numbers(text: Column) -> Column:
    """JSON text whose numbers that would be rewritten are strings starting with `MARK`."""
    return F.when(text.rlike(MAY_CHANGE), F.regexp_replace(text, NEXT_NUMBER, f'$1"{MARK}$2"')).otherwise(text)


def unmarked(value: Column) -> Column:
    """A text read from marked JSON, its numbers with the digits they were sent with."""
    return F.when(value.contains(MARK), F.regexp_replace(value, f'"{MARK}([^"]*+)"|{MARK}', "$1")).otherwise(value)
