"""Literals and inline lookup expressions that avoid joins against small lookup tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, when


def nested_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)


def string_array_literal(values: Iterable[str]) -> Column:
    return nested_literal(list(values), "array<string>")


def case_when(
    selector: Column, cases: Mapping[object, object], default: object
) -> Column:
    """Build a SQL `CASE selector WHEN ...` expression from zero or more cases."""
    case_expr = when(lit(False), default)
    for value, result in cases.items():
        case_expr = case_expr.when(selector == value, result)
    return case_expr.otherwise(default)
