"""Date parsing for billing system records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as sf

_SLASH_DATE_PATTERN = r"\d{4}/\d\d?/\d\d?"
_ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3])(?::[0-5]\d){1,2}"


def parse_pay_date(text: Column, accept_iso: bool = False) -> Column:
    """Parse a date like ``2016/7/5`` or ``2016/07/05``, with an optional time. Return null for any other input.

    ``accept_iso`` also allows ``2016-07-05``. A regex validates the format and a cast validates the calendar date,
    so the result does not depend on the session's time zone, ANSI mode or date parser policy.
    """
    date_pattern = (
        f"(?:{_SLASH_DATE_PATTERN}|{_ISO_DATE_PATTERN})"
        if accept_iso
        else _SLASH_DATE_PATTERN
    )
    iso_date = sf.replace(sf.substring_index(text, " ", 1), sf.lit("/"), sf.lit("-"))
    return sf.when(
        text.rlike(rf"\A(?!0000){date_pattern}(?: {_TIME_PATTERN})?\z"),
        iso_date.try_cast("date"),
    )
