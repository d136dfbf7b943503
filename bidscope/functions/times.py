"""Request times: text written ``yyyy-MM-dd HH:mm:ss``, judged strictly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def date_of(text: Column) -> Column:
    """The date in the first ten characters, null if there is no such day."""
    return F.substring(text, 1, 10).try_cast("date")


def valid_time(text: Column) -> Column:
    """The text if it is a time that exists, else null."""
    return F.when(text.rlike(_TIME) & date_of(text).isNotNull(), text)


def day_of(time: Column) -> Column:
    """The day of a valid time as ``yyyy-MM-dd``, else null."""
    return F.substring(valid_time(time), 1, 10)


def valid_day(text: Column) -> Column:
    """The date of a text written ``yyyy-MM-dd``, else null."""
    return F.when(text.rlike(_DAY), date_of(text))
