"""Column expressions shared by the operators: text casts, local time, hour arithmetic, XML."""

from nightjar.functions.text import bool_to_text, key_to_text, norm_text, norm_in, suffix_name
from nightjar.functions.time import (
    day_range,
    hour_boundary_diff,
    local_time,
    local_time_text,
    ntz_literal,
    ntz_micros,
    reporting_date,
    truncate_to_minute,
)
from nightjar.functions.xml import xml_first_value, xml_first_values, xml_has, xml_parts

__all__ = [
    "bool_to_text",
    "key_to_text",
    "norm_text",
    "norm_in",
    "suffix_name",
    "day_range",
    "hour_boundary_diff",
    "local_time",
    "local_time_text",
    "ntz_literal",
    "ntz_micros",
    "reporting_date",
    "truncate_to_minute",
    "xml_first_value",
    "xml_first_values",
    "xml_has",
    "xml_parts",
]
