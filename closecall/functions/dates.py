"""Date parsing for the string formats used by the feeds. All results are independent of time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_MONTH_FIRST_DATE = rf"\A([0-9][0-9]?)/([0-9][0-9]?)/({_YEAR})\z"


def extract_trade_date(bar_time: Column) -> Column:
    """Extract the leading ``yyyy-MM-dd`` date of a local timestamp, or null. The UTC offset is ignored."""
    return F.when(
        bar_time.rlike(rf"\A{_ISO_DATE}"), F.substring(bar_time, 1, 10).try_cast("date")
    )


def parse_calendar_date(text: Column) -> Column:
    """Parse a string that exactly matches ``yyyy-MM-dd`` or ``M/d/yyyy``; return null otherwise."""
    year_first = F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text).when(
        text.rlike(_MONTH_FIRST_DATE),
        F.regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2"),
    )
    return year_first.try_cast("date")


def future_dates(as_of: Column, days: int) -> Column:
    """Return an array of the ``days`` calendar dates after ``as_of``, including weekends."""
    return F.slice(F.sequence(as_of, F.date_add(as_of, days)), 2, days)
