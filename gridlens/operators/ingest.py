"""Ingestion: raw landing tables to validated long base tables.

* load cells: repeated and revised workbook deliveries are merged so every
  workbook cell keeps its latest value, then times are parsed and zones
  standardised (``load`` table);
* generation reports: the latest release per series, melted from one column
  per month to rows, mapped onto seven standard fuels (``generation`` table);
* daily gas prices to monthly statistics per hub (``fuel_prices`` table);
* outage reports: the latest report of each outage (``outages`` table);
* the cold-event month and its baseline months (``event_load`` table).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import month_start
from gridlens.functions.labels import (
    FUEL_TYPES,
    file_name,
    file_name_year,
    generation_fuel_type,
    normalise_zone,
    outage_fuel_type,
    workbook_of,
)
from gridlens.functions.numeric import parse_number, round_half_even, safe_divide
from gridlens.functions.timeparse import with_hour_ending
from gridlens.operators.common import deal, latest_per_key, null_low_desc

DEFAULT_YEARS = (2015, 2024)

# What comes before the first four digits in a row of a path's file name.
_BEFORE_YEAR = r"^(?:.*/)?(?:(?![0-9]{4})[^/])*+(?=[^/]*$)"

LOAD_COLUMNS = ("market_id", "datetime", "year", "month", "day", "hour", "zone", "load_mw")
CELL_KEY = ("market_id", "workbook", "sheet_row", "zone_header")
READING_COLUMNS = (
    "market_id",
    "source_file",
    "received_at",
    "sheet_row",
    "time_header",
    "time_text",
    "zone_header",
    "load_mw",
)

# ---------------------------------------------------------------------------
# Load


def _latest_delivery_order():
    return [
        F.col("received_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        null_low_desc(F.col("load_mw")),
        F.isnan(F.col("load_mw")).desc_nulls_last(),
        F.col("time_text").desc_nulls_last(),
        F.col("time_header").desc_nulls_last(),
    ]


def merge_load_revisions(readings: DataFrame, n_readings: int | None = None) -> DataFrame:
    """Latest delivered value of every workbook cell.

    A cell is (market, workbook, sheet row, column header); the workbook is the
    delivery's path without a ``_rev<n>`` suffix.  The greatest ``received_at``
    wins, then the greatest source file, then the greatest value (NULL and NaN
    lowest).  Identical repeated deliveries collapse into one row.  With the number of
    readings, the memory of a task stays the same however many there are.
    """
    r = readings.select(*READING_COLUMNS).withColumn("workbook", workbook_of("source_file"))
    # Most cells are delivered once, so thinning them out before the shuffle would only sort whole input splits in memory.
    return latest_per_key(deal(r, CELL_KEY, n_readings), CELL_KEY, _latest_delivery_order())


def names_a_year(path: Column, years: Sequence[int] | None = None) -> Column:
    """Whether the first four digits in a row of a workbook's file name are a year in ``years`` (any by default).

    A workbook without a year can't be placed in time, so it stops the job.
    """
    # Most names start with letters and a wanted year, so one short pattern is all that their rows need.
    wanted = "[0-9]{4}" if years is None else "(?:" + "|".join(str(y) for y in range(years[0], years[1] + 1)) + ")"
    refused = F.raise_error(F.concat(F.lit("no year in the name of load workbook "), path)).cast("boolean")
    return file_name(path).rlike("^[^0-9]*" + wanted) | path.rlike(_BEFORE_YEAR + wanted) | F.when(~path.rlike(_BEFORE_YEAR + "[0-9]{4}"), refused).otherwise(False)


def load_cells(
    readings: DataFrame,
    markets: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    rollover: bool = False,
    zones: Sequence[str] | None = None,
    n_readings: int | None = None,
) -> DataFrame:
    """Merged, classified load cells of qualifying workbooks.

    Only workbooks whose file-name year lies in ``years`` are read.  Each cell
    gets its standard ``zone`` (attached before the merge, since the zone is a
    property of the cell, so a ``zones`` filter shrinks the merge shuffle),
    its parsed ``datetime`` and a ``reason`` that is NULL for a clean cell,
    ``bad_time`` or ``bad_value`` otherwise.  ``n_readings`` as in :func:`merge_load_revisions`.
    """
    r = readings.select(*READING_COLUMNS).withColumn("workbook", workbook_of("source_file"))
    return merge_cells(r.where(names_a_year(F.col("workbook"), years)), markets, rollover, zones, n_readings)


def merge_cells(
    r: DataFrame,
    markets: DataFrame,
    rollover: bool = False,
    zones: Sequence[str] | None = None,
    n_readings: int | None = None,
) -> DataFrame:
    """:func:`load_cells` of readings that have their ``workbook`` and are all wanted; further columns stay."""
    codes = markets.select("market_id", "market_code")
    r = r.join(codes, "market_id", "left").withColumn(
        "zone", normalise_zone("zone_header", "market_code")
    )
    if zones is not None:
        r = r.where(F.col("zone").isin(*zones))
    # The merge needs the cells clustered by their key; shuffling on it here
    # (the merge window reuses this exchange) also spreads the time parsing
    # below over all shuffle partitions, whatever the input split count.
    # Times are parsed before the merge, so filters on the parsed time above
    # the merge refer to a column instead of repeating the parse.
    r = deal(r.drop("market_code"), CELL_KEY, n_readings)
    r = with_hour_ending(r, "time_text", "datetime", rollover)
    order = _latest_delivery_order()[:4] + [F.col("datetime").desc_nulls_last(), F.col("time_text").desc_nulls_last()]
    merged = latest_per_key(r, CELL_KEY + ("zone",), order)
    v = F.col("load_mw")
    return merged.withColumn(
        "reason",
        F.when(F.col("datetime").isNull(), F.lit("bad_time")).when(
            v.isNull() | F.isnan(v), F.lit("bad_value")
        ),
    )


def clean_load(
    readings: DataFrame,
    markets: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    rollover: bool = False,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """Hourly load per market and zone: one row per clean merged cell.

    The repeated autumn hour keeps both rows; zeros and negatives stay.
    """
    cells = load_cells(readings, markets, years, rollover, zones)
    return load_rows(cells.where(F.col("reason").isNull()))


def load_rows(clean_cells: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    ts = F.col("datetime")
    return clean_cells.select(
        *extra,
        "market_id",
        "datetime",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        "zone",
        "load_mw",
    )


def rejected_rows(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("reason").isNotNull()).select(
        "market_id", "workbook", "sheet_row", "zone_header", "time_text", "load_mw", "reason"
    )


def system_load(readings: DataFrame, markets: DataFrame, **kw) -> DataFrame:
    """Rows of the reported system total (zone ``TOTAL``) only."""
    return clean_load(readings, markets, zones=("TOTAL",), **kw)


def event_slices(
    load: DataFrame,
    year: int = 2021,
    month: int = 2,
    baseline_years: Sequence[int] = (2019, 2020),
) -> DataFrame:
    """The event month (slice ``event``) and the same month of the baseline
    years (slice ``baseline``), all zones, repeated hours kept."""
    y = F.col("year")
    return (
        load.where((F.col("month") == month) & (y.isin(year, *baseline_years)))
        .withColumn(
            "slice",
            F.when(y == year, F.lit("event")).otherwise(F.lit("baseline")),
        )
    )


# ---------------------------------------------------------------------------
# Generation

_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
_MONTH_COLUMN = re.compile(r"^([a-z]{3})_([0-9]{4})$")


def month_columns(columns: Sequence[str]) -> list[tuple[str, int, int]]:
    """``(column, year, month)`` of every column named like ``jan_2015``."""
    out = []
    for c in columns:
        m = _MONTH_COLUMN.match(c)
        if m and m.group(1) in _MONTHS:
            out.append((c, int(m.group(2)), _MONTHS.index(m.group(1)) + 1))
    return out


def match_series_to_markets(reports: DataFrame, markets: DataFrame) -> DataFrame:
    """Attach ``market_id`` and the lower-case ``fuel_label`` to report rows.

    A description (quotes removed, trimmed) belongs to the market whose
    ``region_label`` followed by `` :`` starts it.  Every prefix ending before a
    `` :`` is a candidate, so the match is an equi-join on the label rather
    than a scan of all markets; the longest matching label wins.
    """
    desc = F.trim(F.replace(F.col("description"), F.lit('"'), F.lit("")))
    parts = F.split(desc, " :")
    candidates = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda k: F.array_join(F.slice(parts, 1, k), " :"),
    )
    r = reports.withColumn("_desc", desc).withColumn(
        "region_label", F.explode(F.when(F.size(parts) > 1, candidates))
    )
    labels = markets.select("market_id", "region_label")
    matched = r.join(labels, "region_label", "inner").withColumn(
        "fuel_label", F.lower(F.trim(F.expr("substring(_desc, length(region_label) + 3)")))
    )
    # The candidates depend on the description alone, so the longest match
    # is found per description.
    w = Window.partitionBy("_desc")
    return (
        matched.withColumn("_best", F.max(F.length("region_label")).over(w))
        .where(F.length("region_label") == F.col("_best"))
        .drop("_best", "_desc")
    )


def wide_cells(reports: DataFrame) -> Column:
    """The month columns of report rows as an array of ``year, month, cell``."""
    months = month_columns(reports.columns)
    return F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month"), F.col(c).alias("cell")) for c, y, m in months])


def generation_long(reports: DataFrame, markets: DataFrame, cells: Column | None = None, every_release: bool = False) -> DataFrame:
    """Report cells as rows: market, fuel label, year, month, MWh.

    ``cells`` are a row's ``year, month, cell``; by default they come from columns like ``jan_2015``.
    A series is read from its latest release, or with ``every_release`` from each one, whose date
    is then a column.  Only values above 0 stay, in MWh (reports are in thousand MWh).
    """
    release = ["release_date"] if every_release else []
    latest = match_series_to_markets(reports.dropDuplicates(), markets)
    if not every_release:
        w = Window.partitionBy("market_id", "fuel_label")
        latest = latest.withColumn("_latest", F.max("release_date").over(w)).where(F.col("release_date") == F.col("_latest"))
    long = latest.select("market_id", *release, "fuel_label", F.inline(wide_cells(reports) if cells is None else cells))
    value = parse_number("cell", strip_commas=True)
    return (
        long.withColumn("value", value)
        .where(F.col("value") > 0)
        .select(
            "market_id",
            *release,
            "fuel_label",
            "year",
            "month",
            (F.col("value") * F.lit(1000.0)).alias("generation_mwh"),
        )
    )


def generation_by_fuel(long: DataFrame, *keys: str) -> DataFrame:
    """MWh per market, month and standard fuel: six labels map onto fuels, seven more are summed into ``other``, the rest are ignored."""
    long = long.withColumn("fuel_type", generation_fuel_type(F.col("fuel_label"))).where(F.col("fuel_type").isNotNull())
    return long.groupBy("market_id", *keys, "year", "month", "fuel_type").agg(F.sum("generation_mwh").alias("generation_mwh"))


def clean_generation(reports: DataFrame, markets: DataFrame, cells: Column | None = None) -> DataFrame:
    """Month-by-fuel generation per market with each fuel's share of the month.

    ``pct_of_total_monthly`` is rounded half-to-even to 4 places.
    """
    per_fuel = generation_by_fuel(generation_long(reports, markets, cells))
    total = F.sum("generation_mwh").over(Window.partitionBy("market_id", "year", "month"))
    return per_fuel.select(
        "market_id",
        month_start("year", "month").alias("date"),
        "year",
        "month",
        "fuel_type",
        "generation_mwh",
        round_half_even(safe_divide(F.col("generation_mwh") * 100.0, total), 4).alias(
            "pct_of_total_monthly"
        ),
    )


def generation_revisions(reports: DataFrame, markets: DataFrame) -> DataFrame:
    """How much the latest release changed what the first one said of a market's month and fuel.

    Every release is cleaned by itself.  Months and fuels that only one release gives have no row.
    ``change_pct`` is rounded half away from zero to 3 places.
    """
    releases = generation_by_fuel(generation_long(reports, markets, every_release=True), "release_date")
    value = F.struct("release_date", "generation_mwh")
    spans = releases.groupBy("market_id", month_start("year", "month").alias("date"), "fuel_type").agg(
        F.count("*").alias("n_releases"), F.min(value).alias("first"), F.max(value).alias("latest")
    )
    change = F.round((F.col("latest.generation_mwh") / F.col("first.generation_mwh") - 1) * 100, 3)
    return spans.where("n_releases > 1").select(
        "market_id", "date", "fuel_type", "n_releases",
        F.col("first.release_date").alias("first_release"), F.col("latest.release_date").alias("latest_release"),
        F.col("first.generation_mwh").alias("first_mwh"), F.col("latest.generation_mwh").alias("latest_mwh"), change.alias("change_pct"),
    )


# ---------------------------------------------------------------------------
# Gas prices


def parse_day(text) -> F.Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.try_to_date(t, "yyyy-MM-dd"), F.try_to_date(t, "MM/dd/yyyy"))


def daily_prices(daily: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Distinct valid (hub, day, price) rows of ``years``, with the year."""
    return (
        daily.select(
            "hub_code",
            parse_day("day_text").alias("day"),
            parse_number("price_text").alias("price"),
        )
        .where(F.col("day").isNotNull() & F.col("price").isNotNull())
        .dropDuplicates(["hub_code", "day", "price"])
        .withColumn("year", F.year("day"))
        .where(F.col("year").between(*years))
    )


def clean_fuel_prices(daily: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Monthly average, minimum and maximum gas price per hub, with the last
    priced day of the month as ``date``; negative prices stay."""
    d = daily_prices(daily, years)
    return d.groupBy("hub_code", "year", F.month("day").alias("month")).agg(
        F.max("day").alias("date"),
        F.avg("price").alias("monthly_avg"),
        F.min("price").alias("monthly_min"),
        F.max("price").alias("monthly_max"),
    )


# ---------------------------------------------------------------------------
# Outages

OUTAGE_COLUMNS = (
    "outage_id",
    "market_id",
    "unit_name",
    "fuel_type",
    "capacity_mw",
    "outage_start",
    "outage_end",
    "cause",
    "reported_at",
)


def latest_outages(outages: DataFrame) -> DataFrame:
    """The latest report of every outage with a standard fuel type.

    The greatest ``reported_at`` wins, then the greatest capacity (NULL lowest).
    """
    order = [
        F.col("reported_at").desc_nulls_last(),
        null_low_desc(F.col("capacity_mw")),
        F.col("outage_end").desc_nulls_first(),
        F.col("outage_start").desc_nulls_last(),
        F.col("fuel_label").desc_nulls_last(),
        F.col("unit_name").desc_nulls_last(),
        F.col("cause").desc_nulls_last(),
        F.col("market_id").desc_nulls_last(),
    ]
    latest = latest_per_key(outages, ["outage_id"], order)
    return latest.withColumn("fuel_type", outage_fuel_type("fuel_label")).select(*OUTAGE_COLUMNS)


__all__ = [
    "FUEL_TYPES",
    "merge_load_revisions",
    "load_cells",
    "clean_load",
    "load_rows",
    "rejected_rows",
    "system_load",
    "event_slices",
    "month_columns",
    "match_series_to_markets",
    "generation_long",
    "clean_generation",
    "generation_revisions",
    "daily_prices",
    "clean_fuel_prices",
    "latest_outages",
]
