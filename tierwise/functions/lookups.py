"""Column expressions that map codes to labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as sf


def first_match(cases: Mapping[object, Column], otherwise: object = None) -> Column:
    """Return the first key of ``cases`` whose condition is true. A null condition does not match."""
    (value, condition), *rest = cases.items()
    case_expr = sf.when(condition, value)
    for value, condition in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def lookup_name(code: Column, names: Mapping[int, str]) -> Column:
    """Return the name for a code, or null if the code is unmapped."""
    entries = [sf.lit(item) for entry in names.items() for item in entry]
    return sf.try_element_at(sf.create_map(*entries).cast("map<int,string>"), code)
