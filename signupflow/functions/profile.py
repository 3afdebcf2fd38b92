"""Column functions over landed profile replies (`{"results": [profile, ...], ...}`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signupflow.functions import json_text as J
from signupflow.schemas import PROFILE_PATHS

REASON_NOT_JSON = "not_json"
REASON_NO_RESULTS = "no_results"
REASON_MISSING_FIELD = "missing_field"


def reply_variant(body: Column) -> Column:
    """The reply parsed as a VARIANT, NULL unless it is one complete JSON document."""
    return F.when(J.is_document(body), F.call_function("try_parse_json", J.marked_numbers(body)))


def _get(v: Column, path: str, kind: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit(path), F.lit(kind))


def result_count(v: Column) -> Column:
    """Number of elements of `results`, NULL when it is missing or not an array."""
    return F.array_size(_get(v, "$.results", "array<variant>"))


def leaf_present(v: Column, path: str) -> Column:
    """True when the first result holds `path`; a leaf holding JSON null counts as present."""
    return _get(v, f"$.results[0].{path}", "variant").isNotNull()


def leaf_text(v: Column, path: str) -> Column:
    """Text of a leaf of the first result: a number gives its digits, JSON null gives NULL."""
    return J.unmarked(_get(v, f"$.results[0].{path}", "string"))


def reject_reason(v: Column) -> Column:
    """First reason the publisher must reject a parsed reply, NULL when it is accepted."""
    n = result_count(v)
    all_present = F.lit(True)
    for path in PROFILE_PATHS:
        all_present = all_present & leaf_present(v, path)
    return (
        F.when(v.isNull(), F.lit(REASON_NOT_JSON))
        .when(F.coalesce(n, F.lit(0)) == 0, F.lit(REASON_NO_RESULTS))
        .when(~all_present, F.lit(REASON_MISSING_FIELD))
    )


def format_address(number: Column, street: Column, city: Column, state: Column, country: Column) -> Column:
    """`<number> <street>, <city>, <state>, <country>`; NULL when any part is NULL."""
    sep = F.lit(", ")
    return F.concat(number, F.lit(" "), street, sep, city, sep, state, sep, country)
