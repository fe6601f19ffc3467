"""Typing raw text values: decimals, dates, integers and trimmed text.

Raw product histories hold every value as text.  Typing never fails a job: a value
that does not convert becomes NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"


def to_price(text: Column) -> Column:
    """Text to decimal(10,2), rounding half up; NaN, commas and overflow give NULL."""
    return text.try_cast(PRICE_TYPE)


def to_day(text: Column) -> Column:
    """Strict ``yyyy-MM-dd`` text to a date; other spellings and impossible days give NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def to_calendar_day(text: Column) -> Column:
    """Year, month and day of a text as a date; month and day may have one digit or be missing.

    White space around it and a time after the day are ignored.  Everything else gives NULL.
    """
    return F.when(text.rlike(r"(?s)^\s*\d{4}(-\d{1,2}(-\d{1,2}([T ].*)?)?)?\s*\z"), text.try_cast("date"))


def to_integer(text: Column) -> Column:
    """Text made only of an optional sign and digits to a long, else NULL."""
    return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("long"))


def strip_space(text: Column) -> Column:
    """Removes surrounding white space, tabs and carriage returns included."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
