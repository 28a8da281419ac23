"""Hour-ending text to a local wall-clock ``TIMESTAMP_NTZ``.

Load workbooks write the hour-ending column in one of three ways:

* ``MM/dd/yyyy HH:mm`` with ``24:00`` for the last hour of a day and a trailing
  `` DST`` on the repeated autumn hour;
* ``yyyy-MM-dd HH:mm:ss`` where the last hour is 00:00:00 of the next day;
* ``yyyy-MM-dd HH:59:59.997``, one instant before the hour.

The text is parsed into its parts with regular expressions and rebuilt with
``try_make_timestamp_ntz``, so the session time zone never moves a reading
(parsing through an instant would shift times that fall in a DST gap).
Anything that does not parse gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})([.][0-9]+)?$"
_CANONICAL = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"

# The usual layouts with all their digits, whose parts stand at fixed places.
_USUAL = (
    r"^(?:[12][0-9]{3}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,6})?"
    r"|[0-9]{2}/[0-9]{2}/[12][0-9]{3} [0-9]{2}:[0-5][0-9])\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_hour_ending(text, rollover: bool = False) -> Column:
    """Parse hour-ending text and round it to the nearest hour.

    ``24:00`` becomes ``00:00`` of the *same* date by default, which places the
    reading a day early but keeps yearly figures comparable with earlier
    results; ``rollover=True`` adds the day and gives true hour-ending times.  Rounding
    is half-to-even on whole hours, so 00:30 gives 00:00 and 01:30 gives 02:00.
    """
    t = F.replace(F.trim(_col(text)), F.lit(" DST"), F.lit(""))
    is24 = t.rlike(r"(^|\s)24:00$")
    t = F.when(is24, F.concat(F.substring_index(t, " ", 1), F.lit(" 00:00"))).otherwise(t)

    # Both layouts are validated by one pattern each; the numbers are then
    # taken by position from a split on non-digits.
    us = t.rlike(_US)
    iso = t.rlike(_ISO)
    parts = F.split(t, "[^0-9]+")

    def part(i: int) -> Column:
        return F.get(parts, i).cast("int")

    year = F.when(us, part(2)).when(iso, part(0))
    month = F.when(us, part(0)).when(iso, part(1))
    day = F.when(us, part(1)).when(iso, part(2))
    hour = part(3)
    minute = part(4)
    second = F.when(iso, part(5)).otherwise(F.lit(0))
    fraction = F.when(
        iso & (F.size(parts) > 6), F.concat(F.lit("0."), F.get(parts, 6)).cast("double")
    ).otherwise(F.lit(0.0))

    valid = (us | iso) & (second < 60) & (minute < 60)
    base = F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0)))
    offset = minute * 60 + second + fraction
    up = (offset > 1800) | ((offset == 1800) & (hour % 2 == 1))
    hours = F.when(up, F.lit(1)).otherwise(F.lit(0))
    if rollover:
        hours = hours + F.when(is24, F.lit(24)).otherwise(F.lit(0))
    return F.timestamp_add("HOUR", hours, base)


def _usual_hour(t: Column) -> Column:
    """The hour that a text matching ``_USUAL`` begins with, ``24`` as ``00``."""
    us_hour = F.when(F.endswith(t, F.lit(" 24:00")), F.lit(" 00")).otherwise(F.substring(t, 11, 3))
    us = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-"), F.substring(t, 4, 2), us_hour, F.lit(":00:00"))
    iso = F.concat(F.substring(t, 1, 13), F.lit(":00:00"))
    return F.when(F.substring(t, 3, 1) == "/", us).otherwise(iso).try_cast("timestamp_ntz")


def _usual_hour_ending(t: Column, base: Column, rollover: bool) -> Column:
    """:func:`parse_hour_ending` of a text that matches ``_USUAL`` and its :func:`_usual_hour`."""
    # Minutes and what follows compare as text; half past goes to the even hour.
    past = F.substring(t, 15, 12)
    up = (past > "30:00.000000") | F.substring(t, 13, 1).isin("1", "3", "5", "7", "9")
    rounded = F.when((past >= "30") & up, F.timestamp_add("HOUR", F.lit(1), base))
    if rollover:
        rounded = rounded.when(F.endswith(t, F.lit(" 24:00")), F.timestamp_add("HOUR", F.lit(24), base))
    return rounded.otherwise(base)


def with_hour_ending(df: DataFrame, text: str, out: str, rollover: bool = False) -> DataFrame:
    """``df`` with ``out`` = :func:`parse_hour_ending` of column ``text``.

    Texts in the usual layouts are cut at fixed places, which is several times faster than what
    the rest needs: these are rewritten into one canonical
    ``yyyy-MM-dd HH:mm:ss[.f]`` text, validated by a single pattern and split
    into numbers, staged through intermediate columns so each step is
    computed once per row.
    """
    c = F.col
    # Most texts are in a usual layout as they stand, so only the rest are trimmed.
    d = df.withColumn("_he_usual", F.when(c(text).rlike(_USUAL), c(text)))
    d = d.withColumn("_he_hour", _usual_hour(c("_he_usual")))
    d = d.withColumn("_he_raw", F.when(c("_he_usual").isNull(), F.replace(F.trim(c(text)), F.lit(" DST"), F.lit(""))))
    d = d.withColumn("_he_24", c("_he_raw").rlike(r"(^|\s)24:00$"))
    d = d.withColumn(
        "_he_t",
        F.regexp_replace(
            F.when(c("_he_24"), F.concat(F.substring_index(c("_he_raw"), " ", 1), F.lit(" 00:00"))).otherwise(
                c("_he_raw")
            ),
            _US,
            "$3-$1-$2 $4:$5:00",
        ),
    )
    d = d.withColumn("_he_p", F.when(c("_he_t").rlike(_CANONICAL), F.split(c("_he_t"), "[^0-9]+")))

    def part(i: int) -> Column:
        return F.get(c("_he_p"), i).cast("int")

    d = d.select(
        "*",
        part(0).alias("_he_y"),
        part(1).alias("_he_mo"),
        part(2).alias("_he_d"),
        part(3).alias("_he_h"),
        part(4).alias("_he_mi"),
        part(5).alias("_he_s"),
        F.coalesce(F.concat(F.lit("0."), F.get(c("_he_p"), 6)).cast("double"), F.lit(0.0)).alias("_he_f"),
    )
    valid = (c("_he_s") < 60) & (c("_he_mi") < 60)
    d = d.withColumn(
        "_he_base",
        F.when(valid, F.try_make_timestamp_ntz(c("_he_y"), c("_he_mo"), c("_he_d"), c("_he_h"), F.lit(0), F.lit(0))),
    )
    offset = c("_he_mi") * 60 + c("_he_s") + c("_he_f")
    up = (offset > 1800) | ((offset == 1800) & (c("_he_h") % 2 == 1))
    hours = F.when(up, F.lit(1)).otherwise(F.lit(0))
    if rollover:
        hours = hours + F.when(c("_he_24"), F.lit(24)).otherwise(F.lit(0))
    d = d.withColumn(out, F.coalesce(_usual_hour_ending(c("_he_usual"), c("_he_hour"), rollover), F.timestamp_add("HOUR", hours, c("_he_base"))))
    return d.drop(*[x for x in d.columns if x.startswith("_he_")])
