"""Creation date parsing. Dates are read as written, with no time zone conversion."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = date | str

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5][0-9]"
_FRACTION = "(?:[.,][0-9]+)?"
_TIME = f"{_HOUR}(?::{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND}{_FRACTION})?|{_MINUTE_OR_SECOND}(?:{_MINUTE_OR_SECOND}{_FRACTION})?)?"
_ZONE = f"(?:Z|[+-]{_HOUR}(?::?{_MINUTE_OR_SECOND})?)"
_ISO_8601 = rf"\A({_DATE})(?:[T ]{_TIME}{_ZONE}?)?\z"


def to_date_strict(value: Column) -> Column:
    """Parse an exact YYYY-MM-DD date in the years 1 to 9999, returning null for anything else."""
    text = value.cast("string")
    return F.when(text.rlike(rf"\A(?!0000){_DATE}\z"), text.try_cast("date"))


def extract_date_string(text: Column) -> Column:
    """Extract the first dddd-dd-dd substring, or '' if there is none. The match need not be a valid date."""
    return F.regexp_extract(text, _DATE, 0)


def date_of_parts(date_parts: Column) -> Column:
    """Parse the first entry of `[[year, month, day], ...]`, returning null if it is incomplete or invalid."""
    ymd = F.get(date_parts, 0)
    return to_date_strict(
        F.format_string("%04d-%02d-%02d", F.get(ymd, 0), F.get(ymd, 1), F.get(ymd, 2))
    )


def date_of_iso(text: Column) -> Column:
    """Return the date of an ISO 8601 date or timestamp in its original time zone, or null if invalid."""
    return to_date_strict(F.regexp_extract(text, _ISO_8601, 1))


def format_month(date_col: Column) -> Column:
    """Format a date as YYYY-MM."""
    return F.substring(date_col.cast("string"), 1, 7)


def parse_date(value: DateLike | None, name: str = "date") -> date:
    """Parse and validate a YYYY-MM-DD date argument."""
    if not re.fullmatch(_DATE, str(value)):
        raise ValueError(f"the {name} must be given as YYYY-MM-DD, but is {value!r}")
    try:
        return date.fromisoformat(str(value))
    except ValueError:
        raise ValueError(f"the {name} {value} is not a day of the calendar") from None


def parse_date_range(start: DateLike | None, end: DateLike | None) -> tuple[date, date]:
    """Parse and validate an inclusive date range."""
    start_date = parse_date(start, "start date")
    end_date = parse_date(end, "end date")
    if start_date > end_date:
        raise ValueError(
            f"the start date {start_date} lies after the end date {end_date}"
        )
    return start_date, end_date
