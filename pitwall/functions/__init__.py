"""Column expressions shared by the cleaning, modelling and reporting steps."""

from pitwall.functions.columns import (
    flag_podium,
    flag_points,
    flag_win,
    join_name,
    key_text,
    season_number,
    sum_points,
    title_case,
)

__all__ = [
    "flag_podium",
    "flag_points",
    "flag_win",
    "join_name",
    "key_text",
    "season_number",
    "sum_points",
    "title_case",
]
