"""Column expressions that parse dates from strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from acequia.functions.text import column

MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"

# Date formats used by the laboratories: '2019 Jan 05 12:00:00 AM', '2019-01-05' and '1/5/2019'.
NAMED_MONTH_PATTERN = r"(?i)\A(?!0000)\d{4} +[a-z]{3} +\d\d +\d\d:\d\d:\d\d +[ap]m\z"
YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]|\z)"
MONTH_FIRST_PATTERN = r"(?s)\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})(?:[ T].*)?\z"


def parse_day(text: Column | str, other_formats: Sequence[str] = ()) -> Column:
    """Parse a string as a date, discarding the time. Unrecognized formats and invalid dates become null.

    The three common formats are rewritten as year-month-day and cast, which is much cheaper than trying a
    formatter for each in turn. ``other_formats`` are Spark datetime patterns to try as fallbacks.
    """
    text = F.trim(column(text))
    compact = F.replace(text, F.lit(" "))
    month = F.find_in_set(F.upper(compact.substr(5, 3)), F.lit(MONTHS))
    year_month_day = (
        F.when(
            text.rlike(NAMED_MONTH_PATTERN),
            F.concat_ws("-", compact.substr(1, 4), month, compact.substr(8, 2)),
        )
        .when(text.rlike(YEAR_FIRST_PATTERN), text.substr(1, 10))
        .when(
            text.rlike(MONTH_FIRST_PATTERN),
            F.regexp_replace(text, MONTH_FIRST_PATTERN, "$3-$1-$2"),
        )
    )
    return F.coalesce(
        year_month_day.try_cast("date"),
        *[F.try_to_date(text, fmt) for fmt in other_formats],
    )
