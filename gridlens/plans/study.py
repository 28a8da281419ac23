"""A market study: the base tables and analyses of one landing folder.

``MarketStudy`` wires the operators together lazily.  Each property is a
DataFrame plan; nothing runs until an action, so Catalyst sees the whole
plan of whatever result is asked for and prunes what that result does not
need (the system-total analyses, for example, merge only ``TOTAL`` cells).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import (
    adequacy,
    events,
    forecast,
    ingest,
    loadstats,
    mix,
    netload,
    prices,
    quality,
    stats,
)
from gridlens.plans.store import new_run_dir, write_table
from gridlens.sources.raw import RawInputs


@dataclass
class StudyParams:
    """The analysis constants, all overridable."""

    years: tuple[int, int] = (2015, 2024)
    event_year: int = 2021
    event_month: int = 2
    baseline_years: tuple[int, ...] = (2019, 2020)
    event_window: tuple[dt.datetime, dt.datetime] = events.EVENT_WINDOW
    flagged_period: tuple[dt.datetime, dt.datetime] = events.FLAGGED_PERIOD
    scarcity_ratio: float = 0.90
    curtailment_q: float = 0.10
    index_baseline_years: tuple[int, ...] = (2015, 2016, 2017)
    forecast_cutoff: dt.date = forecast.CUTOFF
    forecast_params: tuple[float, float, float] = forecast.FIXED_PARAMS
    horizon: int = forecast.HORIZON
    rollover: bool = False
    extra: dict = field(default_factory=dict)


class MarketStudy:
    """Base tables and analyses of one landing folder.

    ``stored`` maps base-table names (``load``, ``generation``,
    ``fuel_prices``, ``outages``) to tables an earlier ingest wrote, so
    analyses read those instead of re-deriving them from the raw cells:
    ``MarketStudy.from_stored(spark, folder, {"load": spark.read.parquet(p)})``.

    With ``materialise=True`` each base table is written once as Parquet
    under the shared work folder (``spark.checkpoint.dir``) the first time a
    result needs it and read back from there, so a result that reads the
    system load several times (a peak and the hours near it, a quantile and
    the hours below it) merges the load cells once, and a lost executor
    re-reads the written table rather than re-merging raw cells.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        params: StudyParams | None = None,
        materialise: bool = False,
        stored: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.raw = RawInputs(spark, folder)
        self.p = params or StudyParams()
        self.materialise = materialise
        self.stored = dict(stored or {})
        self._run: str | None = None

    @classmethod
    def from_stored(cls, spark: SparkSession, folder: str, stored: dict[str, DataFrame], **kw) -> "MarketStudy":
        return cls(spark, folder, stored=stored, **kw)

    def _base(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialise:
            return df
        if self._run is None:
            self._run = new_run_dir(self.spark)
        return write_table(df, f"{self._run}/{name}")

    # -- base tables ---------------------------------------------------------
    @cached_property
    def markets(self) -> DataFrame:
        return self.raw.markets

    @cached_property
    def n_readings(self) -> int:
        """Read from the footers of the files, not from their rows."""
        return self.raw.load_readings.count()

    @cached_property
    def load_cells(self) -> DataFrame:
        return ingest.load_cells(self.raw.load_readings, self.markets, self.p.years, self.p.rollover, n_readings=self.n_readings)

    @cached_property
    def load(self) -> DataFrame:
        if "load" in self.stored:
            return self.stored["load"]
        return self._base(ingest.load_rows(self.load_cells.where("reason IS NULL")), "load")

    @cached_property
    def system_load(self) -> DataFrame:
        if "load" in self.stored:
            return self.stored["load"].where("zone = 'TOTAL'")
        if self.materialise and "load" in self.__dict__:  # written before, so its cells need no second merge
            return self.load.where("zone = 'TOTAL'")
        return self._base(
            ingest.system_load(self.raw.load_readings, self.markets, years=self.p.years, rollover=self.p.rollover),
            "system_load",
        )

    @cached_property
    def generation(self) -> DataFrame:
        if "generation" in self.stored:
            return self.stored["generation"]
        return self._base(ingest.clean_generation(self.raw.generation_reports, self.markets), "generation")

    @cached_property
    def fuel_prices(self) -> DataFrame:
        if "fuel_prices" in self.stored:
            return self.stored["fuel_prices"]
        return ingest.clean_fuel_prices(self.raw.gas_prices_daily, self.p.years)

    @cached_property
    def outages(self) -> DataFrame:
        if "outages" in self.stored:
            return self.stored["outages"]
        return ingest.latest_outages(self.raw.outages)

    def event_load_of(self, load: DataFrame) -> DataFrame:
        return ingest.event_slices(load, self.p.event_year, self.p.event_month, self.p.baseline_years)

    @cached_property
    def event_load(self) -> DataFrame:
        return self.event_load_of(self.load)

    # -- fuel mix --------------------------------------------------------------
    @cached_property
    def mix(self) -> DataFrame:
        return mix.monthly_generation_mix(self.generation)

    @cached_property
    def share(self) -> DataFrame:
        return mix.renewable_share_monthly(self.mix)

    @cached_property
    def annual_share(self) -> DataFrame:
        return mix.annual_renewable_share(self.share)

    # -- net load --------------------------------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        return netload.hourly_profile(self.system_load)

    @cached_property
    def avg_power(self) -> DataFrame:
        return mix.energy_to_avg_power(self.generation)

    @cached_property
    def net_load(self) -> DataFrame:
        return netload.net_load_monthly(self.profile, self.avg_power)

    @cached_property
    def duck(self) -> DataFrame:
        return netload.duck_curve(self.net_load)

    # -- event -----------------------------------------------------------------
    @cached_property
    def baseline(self) -> DataFrame:
        return events.hourly_baseline(self.system_load, self.p.event_month, self.p.baseline_years)

    @cached_property
    def event(self) -> DataFrame:
        ev = self.event_load_of(self.system_load).where("slice = 'event'")
        return events.event_vs_baseline(ev, self.baseline, self.p.event_window, self.p.flagged_period)

    # -- adequacy --------------------------------------------------------------
    @cached_property
    def scarcity(self) -> DataFrame:
        return adequacy.scarcity_hours(self.system_load, self.annual_share, self.p.scarcity_ratio)

    @cached_property
    def curtailment(self) -> DataFrame:
        return adequacy.curtailment_pressure(self.system_load, self.annual_share, self.p.curtailment_q)

    @cached_property
    def adequacy_index(self) -> DataFrame:
        return adequacy.revenue_adequacy_index(self.scarcity, self.curtailment, self.p.index_baseline_years)

    # -- prices and models -------------------------------------------------------
    @cached_property
    def price_data(self) -> DataFrame:
        return prices.price_dataset(self.share, self.fuel_prices, self.markets)

    @cached_property
    def features(self) -> DataFrame:
        return prices.regression_features(self.price_data)

    @cached_property
    def split(self) -> DataFrame:
        return forecast.series_split(self.share, self.p.forecast_cutoff)

    @cached_property
    def hw_fixed(self) -> DataFrame:
        return forecast.holt_winters_fixed(self.split, self.p.forecast_params, self.p.horizon)

    @cached_property
    def holdout_fixed(self) -> DataFrame:
        return forecast.forecast_holdout_fixed(self.split, self.p.forecast_params)

    @cached_property
    def forecast_fixed(self) -> DataFrame:
        return forecast.forecast_with_band(self.hw_fixed, self.holdout_fixed)

    @cached_property
    def holdout_optimised(self) -> DataFrame:
        return forecast.forecast_holdout(self.split)

    @cached_property
    def forecast_optimised(self) -> DataFrame:
        curve = forecast.holt_winters_optimised(self.split, self.p.horizon)
        return forecast.forecast_with_band(curve, self.holdout_optimised)

    # -- named tables ------------------------------------------------------------
    def base_tables(self) -> dict[str, DataFrame]:
        return {
            "generation": self.generation,
            "load": self.load,
            "fuel_prices": self.fuel_prices,
            "event_load": self.event_load,
        }

    def raw_tables(self) -> dict[str, DataFrame]:
        names = ("markets", "load_readings", "generation_reports", "gas_prices_daily", "outages", "landing_files")
        return {n: self.raw.table(n) for n in names}


__all__ = ["MarketStudy", "StudyParams", "loadstats", "quality", "stats"]
