"""Calendar helpers: seasons, month starts and month lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season of a calendar month: June-August summer, December-February winter,
# everything else shoulder.  Winter uses the months of one calendar year.
SUMMER_MONTHS = (6, 7, 8)
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_of(month) -> Column:
    m = _col(month)
    return (
        F.when(m.isin(*SUMMER_MONTHS), F.lit("summer"))
        .when(m.isin(*WINTER_MONTHS), F.lit("winter"))
        .otherwise(F.lit("shoulder"))
    )


def month_start(year, month) -> Column:
    return F.make_date(_col(year), _col(month), F.lit(1))


def days_in_month(year, month) -> Column:
    """Days in the month, leap years counted."""
    return F.dayofmonth(F.last_day(month_start(year, month)))
