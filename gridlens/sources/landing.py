"""The landing-zone file listing: which load workbooks to read, and which
expected workbooks never arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.labels import file_name, file_name_year

DEFAULT_YEARS = (2015, 2024)


def classify_landing_files(
    landing_files: DataFrame, years: Sequence[int] = DEFAULT_YEARS, kind: str = "load"
) -> DataFrame:
    """Load files with the market and the data year their name carries.

    A file qualifies when its name ends with ``.xlsx`` (any case), is not a
    hidden (``.``) or lock (``~$``) file, is not empty and carries a year in
    range.  A load file with no year in its name is reported unqualified;
    :func:`require_years` makes an ingest refuse it.
    """
    lo, hi = years
    name = file_name(F.col("file_path"))
    year = file_name_year(F.col("file_path"))
    qualified = (
        F.lower(name).endswith(".xlsx")
        & ~name.startswith(".")
        & ~name.startswith("~$")
        & (F.col("size_bytes") > 0)
        & year.between(lo, hi)
    )
    return landing_files.where(F.col("kind") == kind).select(
        "file_path",
        "market_id",
        year.alias("year"),
        F.coalesce(qualified, F.lit(False)).alias("qualified"),
        "size_bytes",
    )


def landing_file_selection(
    landing_files: DataFrame, years: Sequence[int] = DEFAULT_YEARS, kind: str = "load"
) -> DataFrame:
    """Listed load files with their market, data year and whether an ingest
    reads them (see :func:`classify_landing_files`)."""
    return classify_landing_files(landing_files, years, kind).drop("size_bytes")


def _yearless_workbook(selection: DataFrame) -> F.Column:
    name = file_name(F.col("file_path"))
    return (
        F.lower(name).endswith(".xlsx")
        & ~name.startswith(".")
        & ~name.startswith("~$")
        & F.col("year").isNull()
    )


def require_years(selection: DataFrame) -> DataFrame:
    """The qualified rows of a selection; fails the job on a listed load
    workbook without a year in its name (it cannot be placed in time)."""
    message = F.concat(F.lit("load file without a year in its name: "), F.col("file_path"))
    guard = F.when(_yearless_workbook(selection), F.raise_error(message).cast("boolean")).otherwise(F.col("qualified"))
    return selection.where(guard)


def file_manifest(
    markets: DataFrame, landing_files: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Every market x expected year: whether qualifying workbooks arrived,
    how many (revised deliveries count separately) and their bytes."""
    lo, hi = years
    arrived = (
        classify_landing_files(landing_files, years)
        .where("qualified")
        .groupBy("market_id", "year")
        .agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes"))
    )
    grid = markets.select(
        "market_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("year")
    ).distinct()
    j = grid.join(arrived, ["market_id", "year"], "left")
    n = F.coalesce(F.col("n_files"), F.lit(0)).cast("long")
    return j.select(
        "market_id",
        F.col("year").cast("int").alias("year"),
        (n > 0).alias("present"),
        n.alias("n_files"),
        F.coalesce(F.col("total_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
    )


def qualified_load_files(landing_files: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Paths of the load workbooks an ingest reads; evaluating it fails the
    job if a listed load workbook carries no year in its name."""
    return require_years(landing_file_selection(landing_files, years)).select(
        "file_path", "market_id", "year"
    )
