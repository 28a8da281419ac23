"""Readers for the raw landing-zone tables.

Each raw table is one Parquet dataset named ``<folder>/<table>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The six raw inputs of the power-market jobs.
RAW_TABLES = (
    "markets",
    "load_readings",
    "generation_reports",
    "gas_prices_daily",
    "outages",
    "landing_files",
)


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class RawInputs:
    """Lazy handles on the raw tables of one landing folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_raw_table(self.spark, self.folder, name)

    @property
    def markets(self) -> DataFrame:
        return self.table("markets")

    @property
    def load_readings(self) -> DataFrame:
        return self.table("load_readings")

    @property
    def generation_reports(self) -> DataFrame:
        return self.table("generation_reports")

    @property
    def gas_prices_daily(self) -> DataFrame:
        return self.table("gas_prices_daily")

    @property
    def outages(self) -> DataFrame:
        return self.table("outages")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")
