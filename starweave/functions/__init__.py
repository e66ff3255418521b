"""Column expressions shared by the operators: calendar attributes, digests and sales measures."""

from starweave.functions.calendar import (
    date_key,
    day_name,
    is_weekend,
    month_name,
    week_of_year,
)
from starweave.functions.digest import field_digest, flag_text, money_text, utf16_md5, with_row_hash
from starweave.functions.sales import (
    compared_code,
    gross_amount,
    has_discount,
    is_promo,
    net_amount,
)

__all__ = [
    "compared_code",
    "date_key",
    "day_name",
    "field_digest",
    "flag_text",
    "gross_amount",
    "has_discount",
    "is_promo",
    "is_weekend",
    "money_text",
    "month_name",
    "net_amount",
    "utf16_md5",
    "week_of_year",
    "with_row_hash",
]
