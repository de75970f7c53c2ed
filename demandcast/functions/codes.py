"""Fixed code dictionaries of the distribution network.

The numeric card-type code is fixed rather than learned from the data (a ``StringIndexer`` would number types by
frequency, so the same card could get a different code in another run).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric model code per card type: A (poorest households) 0, PH (priority household) 1, S (state priority) 2.
CARD_TYPE_CODES = {"A": 0, "PH": 1, "S": 2}
# Code given to any other or missing card type.
OTHER_CARD_TYPE_CODE = 1

# Card types that get their own column in the shop x type pivot, in display order.
REPORT_CARD_TYPES = ("A", "PH", "S")


# Type given to a forecast whose card has no type, and shop given to a card with no known shop.
DEFAULT_CARD_TYPE = "PH"
UNKNOWN_SHOP = "UNKNOWN"


def encode_card_type(c: Column | str) -> Column:
    """Exact, case-sensitive type code; anything else (null, `` ph``) gets the default code."""
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(OTHER_CARD_TYPE_CODE)
    for code, value in CARD_TYPE_CODES.items():
        expr = F.when(col == code, F.lit(value)).otherwise(expr)
    return expr.cast("int")
