"""Parse ISO and US date strings, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A *+[0-9]{4}-[0-9]{2}-[0-9]{2}(?:\z|[ T])"
_MONTH_DAY_YEAR_PATTERN = r"\A *+([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *+\z"
_MONTH_DAY_YEAR_TIME_PATTERN = (
    r"\A *+([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ++[0-9]{1,2}:[0-9]{2}"
)
_YEAR_FIRST_PATTERN = r"\A *+([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})(?:\z| )"
_NAMED_MONTH_PATTERN = r"\A *+([A-Za-z]{3,9})\.? ([0-9]{1,2}),? ([0-9]{4})(?:\z| )"
_MONTHS = "january february march april may june july august september october november december"


def parse_date(text: Column) -> Column:
    """Parse a date formatted as ``2024-03-09`` (ignoring any trailing time) or ``3/9/2024``.

    Return null for other formats and invalid dates.
    """
    reordered = F.regexp_replace(text, _MONTH_DAY_YEAR_PATTERN, "$3-$1-$2")
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), text)
        .when(text.rlike(_MONTH_DAY_YEAR_PATTERN), reordered)
        .try_cast("date")
    )


def parse_spreadsheet_date(text: Column) -> Column:
    """Parse ``parse_date`` formats plus ``3/9/2024 10:30``, ``2024/03/09``, ``Mar 9, 2024`` and ``March 9, 2024``."""

    def extract(pattern: str, group: int) -> Column:
        return F.regexp_extract(text, pattern, group)

    def build_date(year: Column, month: Column, day: Column) -> Column:
        return F.concat_ws("-", year, month, day).try_cast("date")

    month_names = F.split(
        F.lit(" ".join(f"{name} {name[:3]}" for name in _MONTHS.split())), " "
    )
    month_number = F.ceil(
        F.array_position(month_names, F.lower(extract(_NAMED_MONTH_PATTERN, 1))) / 2
    )
    return F.coalesce(
        parse_date(text),
        F.when(
            text.rlike(_MONTH_DAY_YEAR_TIME_PATTERN),
            build_date(
                *(extract(_MONTH_DAY_YEAR_TIME_PATTERN, group) for group in (3, 1, 2))
            ),
        )
        .when(
            text.rlike(_YEAR_FIRST_PATTERN),
            build_date(*(extract(_YEAR_FIRST_PATTERN, group) for group in (1, 2, 3))),
        )
        .when(
            text.rlike(_NAMED_MONTH_PATTERN),
            build_date(
                extract(_NAMED_MONTH_PATTERN, 3),
                month_number,
                extract(_NAMED_MONTH_PATTERN, 2),
            ),
        ),
    )
