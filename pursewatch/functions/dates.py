"""Date parsing and calendar month arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SLASH_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_ISO_DATE_PATTERN = r"^(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_MONTH_NAME_DATE_PATTERN = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})\z"
_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_SPREADSHEET_EPOCH = "1899-12-30"


def parse_day_first(text: Column | str) -> Column:
    """Parse a day/month/year date, returning null if it is invalid or has surrounding text."""
    return _parse_date(text, _SLASH_DATE_PATTERN, "$3-$2-$1")


def parse_month_first(text: Column | str) -> Column:
    """Parse a month/day/year date, returning null if invalid."""
    return _parse_date(text, _SLASH_DATE_PATTERN, "$3-$1-$2")


def parse_iso(text: Column | str) -> Column:
    """Parse an ISO date such as '2025-02-01', returning null if invalid."""
    return _parse_date(text, _ISO_DATE_PATTERN, "$1-$2-$3")


def parse_month_name(text: Column | str) -> Column:
    """Parse a date such as '1-Feb-25' (years 2000-2099), returning null if invalid."""
    month = F.find_in_set(
        F.lower(F.regexp_extract(text, _MONTH_NAME_DATE_PATTERN, 2)),
        F.lit(_MONTH_NAMES),
    )
    return _parse_date(
        text, _MONTH_NAME_DATE_PATTERN, F.format_string("20$3-%d-$1", month)
    )


def parse_serial(text: Column | str) -> Column:
    """Parse a five-digit spreadsheet serial date, returning null if invalid."""
    days = F.regexp_substr(text, F.lit(r"^[0-9]{5}\z")).cast("int")
    return F.date_add(F.lit(_SPREADSHEET_EPOCH), days)


def month_number(date: str) -> Column:
    """Return the months since January of year 0, so month differences are a simple subtraction."""
    return F.expr(f"year({date}) * 12 + month({date}) - 1")


def month_label(number: str) -> Column:
    """Format a month number as 'YYYY-MM'."""
    return F.expr(
        f"date_format(make_date({number} div 12, {number} % 12 + 1, 1), 'yyyy-MM')"
    )


def _parse_date(text: Column | str, pattern: str, replacement: Column | str) -> Column:
    normalised = F.regexp_replace(text, pattern, replacement)
    return F.when(F.regexp_like(text, F.lit(pattern)), normalised.try_cast("date"))
