"""Column-expression helpers shared by the operators (all JVM-side)."""

from cargowatch.functions.columns import (
    as_of_literal,
    count_where,
    exact_div,
    micros_between,
    percent_2dp,
    round_half_up_quotient,
    sorted_distinct_keep_null,
    stable_uuid,
    arrival_order,
)

__all__ = [
    "as_of_literal",
    "count_where",
    "exact_div",
    "micros_between",
    "percent_2dp",
    "round_half_up_quotient",
    "sorted_distinct_keep_null",
    "stable_uuid",
    "arrival_order",
]
