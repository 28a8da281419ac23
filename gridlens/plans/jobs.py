"""One job per analysis: ``job(spark, folder) -> DataFrame``.

``folder`` holds the raw landing tables (``markets``, ``load_readings``,
``generation_reports``, ``gas_prices_daily``, ``outages``,
``landing_files``).  Jobs that store a table or an export write a new version,
which replaces the one before for readers (see :mod:`gridlens.plans.store`), and return
what they wrote, read back; jobs that publish register a temporary view of the same name; jobs
that export also write headed CSV.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.labels import FUEL_TYPES
from gridlens.operators import adequacy, anomalies, events, ingest, loadstats, mix, netload, planning, prices, quality, stationarity, stats
from gridlens.operators import forecast as fc
from gridlens.plans.study import MarketStudy, StudyParams
from gridlens.plans.store import new_run_dir, point_to, store_export, store_table, write_table
from gridlens.sources import landing

log = logging.getLogger(__name__)


def _publish(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def _export(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as headed CSV and return the export as read back."""
    log.info("exporting %s", name)
    return store_export(df, name, out_dir)


# ---------------------------------------------------------------------------
# Landing zone and ingestion


def landing_file_selection(spark, folder):
    return landing.landing_file_selection(MarketStudy(spark, folder).raw.landing_files)


def file_manifest(spark, folder):
    s = MarketStudy(spark, folder)
    return landing.file_manifest(s.markets, s.raw.landing_files)


def load_merge_revisions(spark, folder):
    s = MarketStudy(spark, folder)
    return ingest.merge_load_revisions(s.raw.load_readings, s.n_readings)


def store_load_cells(spark: SparkSession, cells: DataFrame, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store classified load cells in one pass: the load table, partitioned by year, and the quarantine of dropped cells.

    Returns ``(load, rejected)`` as read back from storage."""
    quarantined = F.col("reason").isNotNull()
    staged = ingest.load_rows(cells, extra=("workbook", "sheet_row", "zone_header", "time_text", "reason"))
    # Quarantine columns are kept only on rejected rows.
    staged = staged.withColumns({c: F.when(quarantined, F.col(c)) for c in ("workbook", "sheet_row", "zone_header", "time_text")})
    staged = staged.withColumn("status", F.coalesce("reason", F.lit("ok"))).drop("reason")
    base = f"{new_run_dir(spark, out_dir)}/load_cells"
    # Rows arrive dealt by cell; without the rebalance each task would write a file per year.
    staged.hint("rebalance", "status", "year").write.mode("overwrite").partitionBy("status", "year").parquet(base)
    stored = spark.read.schema(staged.schema).parquet(base)
    point_to(staged, "load_cells", base, out_dir)
    load = stored.where("status = 'ok'").select(*ingest.LOAD_COLUMNS)
    rejected = stored.where("status <> 'ok'").select("market_id", "workbook", "sheet_row", "zone_header", "time_text", "load_mw", F.col("status").alias("reason"))
    for row in rejected.groupBy("reason").count().collect():
        log.info("load cells dropped for %s: %d", row["reason"], row["count"])
    return load, rejected


def ingest_load_tables(spark, folder, rollover: bool = False, out_dir: str | None = None):
    """Merge, clean and store the load cells of a folder (see :func:`store_load_cells`)."""
    s = MarketStudy(spark, folder)
    s.p.rollover = rollover
    return store_load_cells(spark, s.load_cells, out_dir)


def ingest_load(spark, folder):
    return ingest_load_tables(spark, folder)[0]


def ingest_load_rollover(spark, folder):
    return ingest_load_tables(spark, folder, rollover=True)[0]


def load_rejected_cells(spark, folder):
    """The quarantine alone, without storing the load table."""
    rejected = ingest.rejected_rows(MarketStudy(spark, folder).load_cells)
    return write_table(rejected, f"{new_run_dir(spark)}/load_rejected")


def split_load(spark, folder, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the load table, true hour-ending times, without readings far out of line, and those
    readings as a quarantine table, in one pass.  Returns both as read back; together they are the whole load."""
    judged = anomalies.judge_load(MarketStudy(spark, folder, StudyParams(rollover=True)).load)
    stored = store_table(judged.withColumn("kind", F.coalesce("kind", F.lit("in line"))), "judged_load", out_dir, ("kind", "year"))
    kept, flagged = stored.where("kind = 'in line'"), stored.where("kind <> 'in line'")
    return kept.select(*ingest.LOAD_COLUMNS), flagged.select("market_id", "zone", "datetime", "load_mw", "typical_mw", "kind")


def load_anomalies(spark, folder):
    return split_load(spark, folder)[1]


def load_series_filled(spark, folder, out_dir: str | None = None):
    """Store the hourly load without spikes and short gaps, by year of the hour's start."""
    load = MarketStudy(spark, folder, StudyParams(rollover=True)).load
    series = planning.fill_hours(anomalies.without_anomalies(load)).withColumn("year", F.year(planning.hour_start()))
    return store_table(series, "load_series_filled", out_dir, ("year",)).drop("year")


def ingest_generation(spark, folder, out_dir: str | None = None):
    s = MarketStudy(spark, folder)
    return store_table(s.generation, "generation", out_dir, ("year",))


def generation_revisions(spark, folder):
    s = MarketStudy(spark, folder)
    return ingest.generation_revisions(s.raw.generation_reports, s.markets)


def ingest_fuel_prices(spark, folder, out_dir: str | None = None):
    s = MarketStudy(spark, folder)
    return store_table(s.fuel_prices, "fuel_prices", out_dir, ("year",))


def outage_latest_reports(spark, folder):
    return MarketStudy(spark, folder).outages


def event_slices(spark, folder, out_dir: str | None = None):
    s = MarketStudy(spark, folder)
    return store_table(s.event_load, "event_load", out_dir, ("slice",))


def table_inventory(spark, folder):
    return quality.table_inventory(MarketStudy(spark, folder).base_tables())


def coverage_profile(spark, folder):
    s = MarketStudy(spark, folder)
    return quality.coverage_profile(
        {
            "generation": (s.generation, "date"),
            "load": (s.load, "datetime"),
            "fuel_prices": (s.fuel_prices, "date"),
            "event_load": (s.event_load, "datetime"),
        }
    )


# ---------------------------------------------------------------------------
# Fuel mix


def monthly_generation_mix(spark, folder):
    return _publish(MarketStudy(spark, folder).mix, "monthly_generation_mix")


def renewable_share_monthly(spark, folder):
    s = MarketStudy(spark, folder)
    return _publish(_export(s.share, "renewable_share_monthly"), "renewable_share_monthly")


def generation_pivot(spark, folder):
    return mix.generation_pivot(MarketStudy(spark, folder).generation)


def annual_renewable_share(spark, folder):
    return MarketStudy(spark, folder).annual_share


def period_comparison(spark, folder):
    return mix.period_comparison(MarketStudy(spark, folder).mix)


def solar_growth(spark, folder):
    s = MarketStudy(spark, folder)
    return mix.fuel_growth(s.generation, s.markets, "solar", 2019, 2024)


def linear_trend(spark, folder):
    return mix.linear_trend(MarketStudy(spark, folder).share)


def record_month(spark, folder):
    return mix.record_month(MarketStudy(spark, folder).share)


def share_first_crossing(spark, folder):
    return mix.share_first_crossing(MarketStudy(spark, folder).share)


def describe_columns(spark, folder):
    return mix.describe_columns(MarketStudy(spark, folder).share)


def generation_mix_calendar_yoy(spark, folder):
    return mix.generation_mix_calendar_yoy(MarketStudy(spark, folder).mix)


def fuel_distribution(spark, folder):
    return mix.fuel_distribution(MarketStudy(spark, folder).generation)


def period_end_value(spark, folder):
    return mix.period_end_value(MarketStudy(spark, folder).share)


def energy_to_avg_power(spark, folder):
    return MarketStudy(spark, folder).avg_power


# ---------------------------------------------------------------------------
# Net load


def hourly_profile(spark, folder):
    return MarketStudy(spark, folder).profile


def net_load_monthly(spark, folder):
    return MarketStudy(spark, folder).net_load


def duck_curve(spark, folder):
    return _publish(MarketStudy(spark, folder).duck, "duck_curve")


def duck_curve_calendar_weighted(spark, folder):
    return netload.duck_curve(MarketStudy(spark, folder).net_load, by_days=True)


def depth_by_year(spark, folder):
    return netload.depth_by_year(MarketStudy(spark, folder).duck)


# ---------------------------------------------------------------------------
# Cold event


def hourly_baseline(spark, folder):
    return MarketStudy(spark, folder).baseline


def event_vs_baseline(spark, folder):
    return _publish(MarketStudy(spark, folder, materialise=True).event, "event_vs_baseline")


def event_summary(spark, folder):
    return events.event_summary(MarketStudy(spark, folder).event)


def outage_attribution(spark, folder):
    return events.outage_attribution(MarketStudy(spark, folder).outages)


def outage_energy_lost(spark, folder):
    return events.outage_energy_lost(MarketStudy(spark, folder).outages)


def outage_capacity_hourly(spark, folder):
    s = MarketStudy(spark, folder)
    return events.outage_capacity_hourly(s.outages, s.markets)


def outage_capacity_by_fuel_hourly(spark, folder):
    s = MarketStudy(spark, folder)
    return events.outage_capacity_hourly(s.outages, s.markets, fuels=FUEL_TYPES)


def outages_by_demand_level(spark, folder):
    s = MarketStudy(spark, folder, StudyParams(rollover=True))
    return planning.outages_by_demand_level(planning.fill_hours(anomalies.without_anomalies(s.system_load)), s.outages)


# ---------------------------------------------------------------------------
# Load statistics


def coincident_peak_shares(spark, folder):
    return planning.coincident_peak_shares(load_series_filled(spark, folder))


def peak_hours_topk(spark, folder):
    return loadstats.peak_hours_topk(MarketStudy(spark, folder).system_load)


def annual_peak(spark, folder):
    return loadstats.annual_peak(MarketStudy(spark, folder).system_load)


def load_quantile(spark, folder):
    return loadstats.load_quantile(MarketStudy(spark, folder).system_load)


def load_quantiles_approx(spark, folder):
    return loadstats.load_quantiles_approx(MarketStudy(spark, folder).system_load)


def load_range_check(spark, folder):
    return loadstats.load_range_check(MarketStudy(spark, folder).system_load)


def load_hour_coverage(spark, folder):
    return loadstats.load_hour_coverage(MarketStudy(spark, folder).load)


def scarcity_ratio_sweep(spark, folder):
    return loadstats.scarcity_ratio_sweep(MarketStudy(spark, folder).system_load)


# ---------------------------------------------------------------------------
# Revenue adequacy


def scarcity_hours(spark, folder):
    return _export(MarketStudy(spark, folder).scarcity, "scarcity_hours")


def scarcity_episodes(spark, folder):
    load = MarketStudy(spark, folder, StudyParams(rollover=True)).system_load
    return adequacy.scarcity_episodes(anomalies.without_anomalies(load))


def curtailment_pressure(spark, folder):
    return _export(MarketStudy(spark, folder, materialise=True).curtailment, "curtailment_pressure")


def revenue_adequacy_index(spark, folder):
    return _export(MarketStudy(spark, folder, materialise=True).adequacy_index, "revenue_adequacy_index")


def index_first_crossing(spark, folder):
    return adequacy.index_first_crossing(MarketStudy(spark, folder, materialise=True).adequacy_index)


def adequacy_regressions(spark, folder):
    s = MarketStudy(spark, folder, materialise=True)
    a = stats.ols_simple_hc1(
        s.scarcity.withColumn("response", F.lit("scarcity_hours")),
        "scarcity_hours",
        "renewable_pct",
        keys=("market_id", "response"),
    )
    b = stats.ols_simple_hc1(
        s.curtailment.withColumn("response", F.lit("curtailment_risk_hours")),
        "curtailment_risk_hours",
        "renewable_pct",
        keys=("market_id", "response"),
    )
    return a.unionByName(b)


def adequacy_projection_fixed(spark, folder):
    s = MarketStudy(spark, folder, materialise=True)
    return adequacy.adequacy_projection(s.adequacy_index, s.forecast_fixed)


def adequacy_projection(spark, folder):
    s = MarketStudy(spark, folder, materialise=True)
    return adequacy.adequacy_projection(s.adequacy_index, s.forecast_optimised)


# ---------------------------------------------------------------------------
# Prices, correlation and regression


def price_dataset(spark, folder):
    s = MarketStudy(spark, folder)
    return _publish(_export(s.price_data, "price_dataset"), "price_dataset")


def load_weighted_price(spark, folder):
    s = MarketStudy(spark, folder)
    return prices.load_weighted_price(s.system_load, ingest.daily_prices(s.raw.gas_prices_daily, s.p.years), s.markets)


def regression_features(spark, folder):
    return MarketStudy(spark, folder).features


def correlation_matrix(spark, folder):
    return stats.correlation_matrix(MarketStudy(spark, folder).price_data)


def pearson_test(spark, folder):
    return stats.pearson_test(MarketStudy(spark, folder).price_data)


def spearman_test(spark, folder):
    return stats.spearman_test(MarketStudy(spark, folder).price_data)


def correlation_by_year(spark, folder):
    return stats.correlation_by_year(MarketStudy(spark, folder).price_data)


def correlation_by_season(spark, folder):
    return stats.correlation_by_season(MarketStudy(spark, folder).price_data)


def ols_simple_hc1(spark, folder):
    return stats.ols_simple_hc1(
        MarketStudy(spark, folder).features, "implied_wholesale_price_proxy", "renewable_pct"
    )


def ols_multiple_hc1(spark, folder):
    return stats.ols_multiple_hc1(MarketStudy(spark, folder, materialise=True).features)


def ols_diagnostics(spark, folder):
    return stats.ols_diagnostics(MarketStudy(spark, folder, materialise=True).features)


# ---------------------------------------------------------------------------
# Forecasts


def series_split(spark, folder):
    return MarketStudy(spark, folder).split


def holt_winters_fixed(spark, folder):
    return MarketStudy(spark, folder).hw_fixed


def forecast_holdout_fixed(spark, folder):
    return MarketStudy(spark, folder).holdout_fixed


def renewable_forecast_fixed(spark, folder):
    return _export(MarketStudy(spark, folder).forecast_fixed, "renewable_forecast_fixed")


def forecast_share_crossing(spark, folder):
    return fc.forecast_share_crossing(MarketStudy(spark, folder).forecast_fixed)


def forecast_error_by_horizon(spark, folder):
    return fc.forecast_error_by_horizon(MarketStudy(spark, folder).split)


def stationarity_test(spark, folder):
    return stationarity.stationarity_test(MarketStudy(spark, folder).split)


def holt_winters_fit(spark, folder):
    return fc.holt_winters_fit(MarketStudy(spark, folder).split)


def holt_winters_optimised(spark, folder):
    """Fitted values and 72-month forecast of the optimised smoothing."""
    s = MarketStudy(spark, folder)
    return fc.holt_winters_optimised(s.split, s.p.horizon)


def forecast_holdout(spark, folder):
    return MarketStudy(spark, folder).holdout_optimised


def renewable_forecast(spark, folder):
    return _export(MarketStudy(spark, folder).forecast_optimised, "renewable_forecast")


# ---------------------------------------------------------------------------
# Summary


def market_key_findings(spark, folder):
    """One row per market with the headline figure of each analysis, NULL where it has none."""
    s = MarketStudy(spark, folder, materialise=True)
    first, last = s.p.years
    depth = netload.depth_by_year(s.duck)
    change = F.max(F.when(F.col("year") == last, F.col("depth_gw"))) - F.max(F.when(F.col("year") == 2019, F.col("depth_gw")))

    def figures(df: DataFrame, where: str, **columns: str) -> DataFrame:
        return df.where(where).select("market_id", *[F.col(c).alias(name) for name, c in columns.items()])

    scarcity = s.scarcity
    found = [
        figures(s.annual_share, f"year = {first}", renewable_pct_2015="renewable_pct"),
        figures(s.annual_share, f"year = {last}", renewable_pct_2024="renewable_pct"),
        figures(mix.period_comparison(s.mix), "fuel_type = 'coal'", coal_change_ppts="change_ppts"),
        figures(mix.fuel_growth(s.generation, s.markets, "solar", 2019, last), "true", solar_growth_pct="growth_pct"),
        figures(events.event_summary(s.event), "true", event_peak_mw="peak_demand_mw", event_peak_time="peak_time", max_surge_mw="max_surge_mw"),
        figures(events.outage_attribution(s.outages), "fuel_type = 'natural_gas'", gas_outage_pct="pct_of_offline"),
        depth.groupBy("market_id").agg(change.alias("duck_depth_change_gw")),
        figures(stats.pearson_test(s.price_data), "true", price_r="r"),
        figures(scarcity, f"year = {first}", scarcity_hours_2015="scarcity_hours"),
        figures(scarcity, f"year = {last}", scarcity_hours_2024="scarcity_hours"),
        figures(s.adequacy_index, f"year = {last}", adequacy_index_2024="revenue_adequacy_index"),
        figures(s.forecast_fixed, "date = '2030-12-01'", forecast_2030_pct="forecast_pct"),
    ]
    findings = s.markets.select("market_id")
    for figure in found:
        findings = findings.join(figure, "market_id", "left")
    return findings


# ---------------------------------------------------------------------------
# Quality and gates


def null_counts(spark, folder):
    return quality.null_counts(MarketStudy(spark, folder).raw_tables())


def share_sum_violations(spark, folder):
    return quality.share_sum_violations(MarketStudy(spark, folder).generation)


def year_coverage(spark, folder):
    return quality.year_coverage(MarketStudy(spark, folder).generation)


def distinct_values(spark, folder):
    s = MarketStudy(spark, folder)
    return quality.distinct_values(s.generation, s.load)


def ingestion_gate(spark, folder):
    s = MarketStudy(spark, folder, materialise=True)
    verdict = quality.ingestion_gate(s.generation, s.load, s.fuel_prices, s.event_load, s.markets)
    return store_table(verdict, "ingestion_gate")


def export_frames(s: MarketStudy) -> dict[str, DataFrame]:
    return {
        "monthly_generation_mix": s.mix,
        "renewable_share_monthly": s.share,
        "price_dataset": s.price_data,
        "event_vs_baseline": s.event,
        "duck_curve": s.duck,
        "scarcity_hours": s.scarcity,
        "curtailment_pressure": s.curtailment,
        "revenue_adequacy_index": s.adequacy_index,
    }


def _publish_exports(spark: SparkSession, s: MarketStudy, out_dir: str | None = None) -> dict[str, int]:
    """Write every main result as headed CSV, register a view of each and
    count the rows read back from each export."""
    counts = {}
    for name, df in export_frames(s).items():
        counts[name] = _export(_publish(df, name), name, out_dir).count()
    return counts


def publish_analysis_exports(spark, folder, out_dir: str | None = None):
    """The main results as views and headed CSV, with the row count of each export."""
    counts = _publish_exports(spark, MarketStudy(spark, folder, materialise=True), out_dir)
    return spark.createDataFrame(list(counts.items()), "export_name string, row_count long")


def analysis_gate(spark, folder, out_dir: str | None = None):
    """Publish the main results, then judge them and their exports by market."""
    s = MarketStudy(spark, folder, materialise=True)
    exports = _publish_exports(spark, s, out_dir)
    views = all(spark.catalog.tableExists(name) for name in exports)
    return quality.analysis_gate(
        s.mix, s.share, s.price_data, s.event, s.duck, s.annual_share, s.markets, exports, views_published=views
    )


def quality_report(spark, folder, out_dir: str | None = None):
    """Coverage, null, fuel-distribution, share-sum, range and year-coverage
    checks as one long report table, saved as Parquet.  Figures stand in
    ``value``; the earliest and latest time of a table in ``time``."""
    s = MarketStudy(spark, folder, materialise=True)
    cov = quality.coverage_profile(
        {
            "generation": (s.generation, "date"),
            "load": (s.load, "datetime"),
            "fuel_prices": (s.fuel_prices, "date"),
            "event_load": (s.event_load, "datetime"),
        }
    )
    parts = [
        cov.select(
            F.lit("coverage").alias("section"),
            F.lit(None).cast("long").alias("market_id"),
            "table_name",
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"), F.lit(None).cast("timestamp_ntz").alias("time"))
                        for c in ("row_count", "distinct_years")
                    ],
                    *[
                        F.struct(F.lit(c).alias("metric"), F.lit(None).cast("double").alias("value"), F.col(c).alias("time"))
                        for c in ("earliest", "latest")
                    ],
                )
            ),
        ).withColumnRenamed("table_name", "subject"),
        quality.null_counts(s.base_tables()).select(
            F.lit("nulls").alias("section"),
            F.lit(None).cast("long").alias("market_id"),
            F.concat_ws(".", "table_name", "column_name").alias("subject"),
            F.lit("null_count").alias("metric"),
            F.col("null_count").cast("double").alias("value"),
        ),
    ]
    fd = mix.fuel_distribution(s.generation)
    parts.append(
        fd.select(
            F.lit("fuel_distribution").alias("section"),
            "market_id",
            F.col("fuel_type").alias("subject"),
            F.inline(
                F.array(
                    F.struct(F.lit("months").alias("metric"), F.col("months").cast("double").alias("value")),
                    F.struct(F.lit("total_twh").alias("metric"), F.col("total_twh").alias("value")),
                    F.struct(F.lit("avg_monthly_share_pct").alias("metric"), F.col("avg_monthly_share_pct").alias("value")),
                )
            ),
        )
    )
    ss = quality.share_sum_violations(s.generation)
    parts.append(
        ss.select(
            F.lit("share_sum").alias("section"),
            "market_id",
            F.format_string("%04d-%02d", "year", "month").alias("subject"),
            F.lit("total_pct").alias("metric"),
            F.col("total_pct").alias("value"),
        )
    )
    rc = loadstats.load_range_check(s.system_load)
    parts.append(
        rc.select(
            F.lit("load_range").alias("section"),
            "market_id",
            F.lit("TOTAL").alias("subject"),
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                        for c in ("min_load", "max_load", "avg_load", "negative_values", "extreme_values")
                    ]
                )
            ),
        )
    )
    yc = quality.year_coverage(s.generation)
    parts.append(
        yc.select(
            F.lit("year_coverage").alias("section"),
            "market_id",
            F.col("year").cast("string").alias("subject"),
            F.inline(
                F.array(
                    F.struct(F.lit("n_months").alias("metric"), F.col("n_months").cast("double").alias("value")),
                    F.struct(F.lit("n_fuels").alias("metric"), F.col("n_fuels").cast("double").alias("value")),
                )
            ),
        )
    )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p, allowMissingColumns=True)
    return store_table(report, "quality_report", out_dir, ("section",))
