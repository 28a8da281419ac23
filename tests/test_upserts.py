"""Maintained tables after late revisions, withdrawals and deliveries from two feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlens.plans.store import new_run_dir
from gridlens.streaming import upserts

CELLS = "market_id long, source_file string, received_at timestamp, sheet_row int, time_header string, time_text string, zone_header string, load_mw double"


def _cell(file, month, row, value, hour="01:00", day="01/01/2019"):
    return (1, f"load/m1/{file}.xlsx", dt.datetime(2020, month, 1), row, "Hour_End", f"{day} {hour}", "TOTAL", value)


@pytest.fixture
def deliver(spark):
    """Append a delivery to a feed and run its stream to the end; all feeds fill one table."""
    base = new_run_dir(spark)
    markets = spark.createDataFrame([(1, "M1")], "market_id long, market_code string")

    def run(feed, *cells):
        spark.createDataFrame(list(cells), CELLS).write.mode("append").parquet(f"{base}/{feed}")
        stream = spark.readStream.schema(CELLS).parquet(f"{base}/{feed}")
        upserts.load_stream_upsert(stream, markets, f"{base}/out", f"{base}/{feed}-checkpoint").awaitTermination()
        load = [(r["hour"], r["load_mw"]) for r in upserts.maintained_load(spark, f"{base}/out").collect()]
        months = upserts.maintained_monthly(spark, f"{base}/out").collect()
        return sorted(load), sorted((r["month"], r["n_rows"], r["avg_load_mw"], r["max_load_mw"]) for r in months)

    return run


def test_withdrawn_reading_leaves_no_row(deliver):
    assert deliver("a", _cell("load_2019", 1, 2, 10.0)) == ([(1, 10.0)], [(1, 1, 10.0, 10.0)])
    assert deliver("a", _cell("load_2019_rev1", 2, 2, None)) == ([], [])
    assert deliver("a", _cell("load_2019_rev2", 3, 2, 12.0)) == ([(1, 12.0)], [(1, 1, 12.0, 12.0)])


def test_first_delivery_without_clean_rows(deliver):
    assert deliver("a", _cell("load_2019", 1, 2, None)) == ([], [])
    assert deliver("a", _cell("load_2013", 1, 2, 5.0, day="01/01/2013")) == ([], [])


def test_two_feeds_fill_one_table(deliver):
    deliver("a", _cell("load_2019", 1, 2, 10.0))
    both = deliver("b", _cell("load_2019", 1, 3, 20.0, hour="02:00"))
    assert both == ([(1, 10.0), (2, 20.0)], [(1, 2, 15.0, 20.0)])


def test_workbook_without_year_stops_the_stream(deliver):
    with pytest.raises(Exception, match="no year in the name"):
        deliver("a", _cell("native", 1, 2, 10.0))


def test_latest_outage_report_wins(spark):
    base = new_run_dir(spark)
    schema = "outage_id long, market_id long, unit_name string, fuel_label string, capacity_mw double, outage_start timestamp_ntz, outage_end timestamp_ntz, cause string, reported_at timestamp"
    start, end = dt.datetime(2021, 2, 15), dt.datetime(2021, 2, 16)
    for day, capacity in ((3, 30.0), (1, 10.0), (2, 20.0)):
        report = (7, 1, "Unit 1", "Natural Gas", capacity, start, end, None, dt.datetime(2021, 3, day))
        spark.createDataFrame([report], schema).write.mode("append").parquet(f"{base}/feed")
        stream = spark.readStream.schema(schema).parquet(f"{base}/feed")
        upserts.outage_stream_latest(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert [r["capacity_mw"] for r in upserts.maintained_outages(spark, f"{base}/out").collect()] == [30.0]


def test_a_batch_is_read_once_and_keeps_its_place(spark):
    base, read = new_run_dir(spark), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(path):
        read.add(1)
        return path

    cells = [_cell("load_2019", 1, 2, 10.0), _cell("load_2020_rev1", 1, 2, None), _cell("load_2013", 1, 2, 5.0)]
    batch = upserts.with_workbook_parts(spark.createDataFrame(cells, CELLS).withColumn("source_file", counted("source_file")), 1)
    rebuild = upserts.rebuild_load(spark.createDataFrame([(1, "M1")], "market_id long, market_code string"))
    stored = upserts.upsert_batch(batch, 0, "checkpoint", f"{base}/history", f"{base}/load", upserts.LOAD_PARTS, rebuild)
    assert sorted((r["workbook_year"], r["workbook_bucket"], r["reason"]) for r in stored.collect()) == [(2019, 0, None), (2020, 0, "bad_value")]
    assert read.value == len(cells)
