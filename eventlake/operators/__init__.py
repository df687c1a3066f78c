"""Reusable DataFrame operators."""

from .aggregates import (
    conditional_count,
    conditional_sum_expr,
    distinct_rows,
    dominant_value,
    frequency_order,
    grouped_count,
    min_max,
    row_count,
    sum_avg,
)
from ..functions.parse import round_half_up
from .relational import (
    as_timestamp,
    audit_columns,
    filter_contains,
    filter_equals,
    explode_nested,
    filter_not_null,
    flatten_struct,
    forecast_slots,
    project,
)

__all__ = [
    "as_timestamp",
    "audit_columns",
    "conditional_count",
    "conditional_sum_expr",
    "distinct_rows",
    "explode_nested",
    "dominant_value",
    "filter_contains",
    "filter_equals",
    "filter_not_null",
    "flatten_struct",
    "forecast_slots",
    "frequency_order",
    "grouped_count",
    "min_max",
    "project",
    "round_half_up",
    "row_count",
    "sum_avg",
]
