"""Lenient parsing of raw text columns and month arithmetic.

Raw inputs carry numbers as text with blanks, ``NA``, ``NaN``, ``-``, typos such as ``1O.00`` and padding.
A value counts as a number only when, with surrounding white space removed, it is an optional sign, digits,
an optional decimal point and an optional exponent.  Everything else becomes NULL, so NaN never reaches an
aggregate (in Spark ``NaN > 0`` is true, which would corrupt activity counts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a decimal number after trimming: sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# White space removed around raw text: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number becomes NULL."""
    text = trimmed(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE (mid-month values join their month)."""
    return F.trunc(F.to_date(_col(c)), "month")


def year_month_label(c: Column | str) -> Column:
    """``YYYY-MM`` label of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def month_index(c: Column | str) -> Column:
    """Calendar month number ``year * 12 + month``; differences count calendar months."""
    col = _col(c)
    return F.year(col) * 12 + F.month(col)


def trimmed(c: Column | str) -> Column:
    """Text without surrounding white space."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def card_key(c: Column | str) -> Column:
    """What all spellings of one card share: no surrounding white space, no leading zeros."""
    return F.regexp_replace(trimmed(c), "^0+", "")


def shop_id(c: Column | str) -> Column:
    """A shop id without the ``.0`` that tools add when they read it as a number."""
    return F.regexp_replace(_col(c), r"\.0$", "")


def clean_key(c: Column | str) -> Column:
    """One spelling for text that names an entity: trimmed, without a trailing ``.0``, upper case; blank is NULL."""
    return F.nullif(F.upper(shop_id(trimmed(c))), F.lit(""))
