"""Column expressions shared by the transforms."""

from tillroll.functions.calendar import month_label, month_start, month_start_text, next_month
from tillroll.functions.rates import percent_half_up, round_money
from tillroll.functions.text import (
    clean_location,
    first_digit_run,
    iso_date,
    json_decimal,
    json_integer,
    money,
    product_number,
)

__all__ = [
    "clean_location",
    "first_digit_run",
    "iso_date",
    "json_decimal",
    "json_integer",
    "money",
    "month_label",
    "month_start",
    "month_start_text",
    "next_month",
    "percent_half_up",
    "product_number",
    "round_money",
]
