"""Column expressions shared by the jobs: all built-in Spark functions, so they stay in codegen."""

from wardline.functions.parsing import (
    parse_date,
    parse_local_datetime,
    parse_instant,
    parse_number,
    parse_int,
    is_number_text,
    is_int_text,
)
from wardline.functions.derive import (
    band,
    cost_category,
    age_group,
    age_at_admission,
    length_of_stay_days,
    full_name,
    present_text,
    valid_cost,
    usable_cost,
    finite_cost,
)
from wardline.functions.cleaning import fill_default, clamp, floor_at

__all__ = [
    "parse_date",
    "parse_local_datetime",
    "parse_instant",
    "parse_number",
    "parse_int",
    "is_number_text",
    "is_int_text",
    "band",
    "cost_category",
    "age_group",
    "age_at_admission",
    "length_of_stay_days",
    "full_name",
    "present_text",
    "valid_cost",
    "usable_cost",
    "finite_cost",
    "fill_default",
    "clamp",
    "floor_at",
]
