"""Column expressions shared by the operators."""

from demandcast.functions.parsing import parse_number, month_start, year_month_label, month_index
from demandcast.functions.codes import (
    CARD_TYPE_CODES,
    DEFAULT_CARD_TYPE,
    UNKNOWN_SHOP,
    encode_card_type,
)
from demandcast.functions.metrics import regression_metrics, clip_at_zero, close_to

__all__ = [
    "parse_number",
    "month_start",
    "year_month_label",
    "month_index",
    "CARD_TYPE_CODES",
    "DEFAULT_CARD_TYPE",
    "UNKNOWN_SHOP",
    "encode_card_type",
    "regression_metrics",
    "clip_at_zero",
    "close_to",
]
