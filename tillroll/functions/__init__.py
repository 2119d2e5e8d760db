"""Column expressions shared by the jobs; all of them run inside the JVM."""

from tillroll.functions.columns import (
    MICROS_PER_DAY,
    amount,
    col_of,
    days_between,
    delay_micros,
    is_iso_date,
    iso_date,
    money_total,
    split_unit,
    to_cents,
)

__all__ = [
    "MICROS_PER_DAY",
    "amount",
    "col_of",
    "days_between",
    "delay_micros",
    "is_iso_date",
    "iso_date",
    "money_total",
    "split_unit",
    "to_cents",
]
