"""Column expressions shared by the domain jobs."""

from bizlytics.functions.calendar import (
    iso_week,
    month_name,
    month_start,
    parse_day_month_year,
    parse_month_year,
    weekday_name,
)
from bizlytics.functions.numeric import half_up_decimal_ratio, half_up_ratio, round_half_up
from bizlytics.functions.text import (
    clean_missing,
    id_list_is_valid,
    id_list_pieces,
    is_missing,
    leading_decimal_text,
    leading_integer_text,
    parse_id_list,
    safe_id_list,
)

__all__ = [
    "clean_missing",
    "half_up_decimal_ratio",
    "half_up_ratio",
    "id_list_is_valid",
    "id_list_pieces",
    "is_missing",
    "iso_week",
    "leading_decimal_text",
    "leading_integer_text",
    "month_name",
    "month_start",
    "parse_day_month_year",
    "parse_id_list",
    "parse_month_year",
    "round_half_up",
    "safe_id_list",
    "weekday_name",
]
