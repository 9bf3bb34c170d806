"""Run date, whole predicted days and the predicted sale date.

Dates are calendar dates (``DateType``), so adding days never depends on a time zone or on
daylight-saving changes: 2017-11-01 plus 10 days is 2017-11-11 everywhere.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def as_of_literal(as_of: "dt.date | str | None" = None) -> Column:
    """The run date as a date literal. ``None`` means today, fixed once when the job starts, so a
    job running across midnight stamps every row with the same date."""
    if as_of is None:
        as_of = dt.date.today()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def whole_days(prediction: Column) -> Column:
    """Predicted days truncated toward zero: 12.9 gives 12 and -0.9 gives 0. A value outside the
    integer range gives null instead of failing the job."""
    return prediction.try_cast("int")


def predicted_date(as_of: Column, days: Column) -> Column:
    """The run date plus whole days, as a date."""
    return F.date_add(as_of, days)


def format_date(date: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(date, DATE_FORMAT)


def calendar_day(text: Column) -> Column:
    """The date written yyyy-MM-dd, or null if the text is anything else or no real day."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def file_day(file_name: Column) -> Column:
    """The date in a feed file's name (``history/yyyy-MM-dd/...``), or null if there is none."""
    return calendar_day(F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})", 1))
