"""Stored tables and the refusal of load workbooks without a year."""

import pytest
from pyspark.sql import functions as F

from gridlens.operators.ingest import load_cells
from gridlens.plans import jobs
from gridlens.plans.store import current_table, new_run_dir, store_export, store_table, write_table


def test_empty_partitioned_table_keeps_its_columns(spark):
    empty = spark.range(3).withColumn("year", F.lit(2020)).where("id > 9")
    back = write_table(empty, f"{new_run_dir(spark)}/empty", ("year",))
    assert back.columns == ["id", "year"] and back.count() == 0


def test_workbook_without_year_stops_the_ingest(spark, data_dir):
    readings = spark.read.parquet(f"{data_dir}/sf0.001/load_readings.parquet").limit(20)
    markets = spark.read.parquet(f"{data_dir}/sf0.001/markets.parquet")
    with pytest.raises(Exception, match="no year in the name"):
        load_cells(readings.withColumn("source_file", F.lit("landing/load/m1/native.xlsx")), markets).count()


def test_a_second_run_is_what_readers_see(spark, tmp_path):
    first = store_table(spark.range(3).withColumn("year", F.lit(2020)), "numbers", str(tmp_path), ("year",))
    opened = current_table(spark, "numbers", str(tmp_path))
    store_table(spark.range(5).select(F.lit("a").alias("letter"), "id"), "numbers", str(tmp_path))
    assert current_table(spark, "numbers", str(tmp_path)).columns == ["letter", "id"]
    assert (opened.count(), first.count(), current_table(spark, "numbers", str(tmp_path)).count()) == (3, 3, 5)
    for n in (2, 0):
        store_export(spark.range(n), "numbers", str(tmp_path))
        assert current_table(spark, "exports/numbers", str(tmp_path)).count() == n


def test_load_without_clean_rows_is_an_empty_table(spark, tmp_path):
    """All readings are made up and lack a time."""
    (tmp_path / "raw").mkdir()
    readings = spark.createDataFrame(
        [(1, "load/a_2020.xlsx", 2, "Hour Ending", None, "TOTAL", 5.0)],
        "market_id bigint, source_file string, sheet_row int, time_header string, time_text string, zone_header string, load_mw double",
    ).withColumn("received_at", F.current_timestamp())
    readings.write.parquet(f"{tmp_path}/raw/load_readings.parquet")
    spark.createDataFrame([(1, "M")], "market_id bigint, market_code string").write.parquet(f"{tmp_path}/raw/markets.parquet")
    load, rejected = jobs.ingest_load_tables(spark, f"{tmp_path}/raw")
    assert load.count() == 0 and [r["reason"] for r in rejected.collect()] == ["bad_time"]
