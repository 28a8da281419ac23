"""Jobs that start from landed files instead of tables.

What is known of a file besides its content stands in ``name=value`` folders of
its path, as Spark writes partitions: ``release_date`` of a generation report,
``hub_code`` of a price file, and ``market_id``, ``source_file`` and ``received_at``
(microseconds since 1970) of a load workbook.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.labels import folder_value
from gridlens.operators import ingest, mix, prices
from gridlens.plans.jobs import store_load_cells
from gridlens.plans.store import new_run_dir, write_table
from gridlens.sources.preamble_csv import generation_rows, price_rows, read_preamble_csv
from gridlens.sources.workbooks import hidden, load_readings_from_workbooks, workbook_files


def price_dataset_from_csv(spark: SparkSession, generation_files: str, price_files: str, markets: DataFrame) -> DataFrame:
    """The monthly price dataset from CSV files whose header follows four metadata lines.

    Stores the cleaned generation and monthly price tables on the way.
    """
    folder = new_run_dir(spark)
    reports = generation_rows(read_preamble_csv(spark, generation_files)).withColumn("release_date", folder_value("source_file", "release_date").cast("date"))
    generation = write_table(ingest.clean_generation(reports, markets, F.col("cells")), f"{folder}/generation", ("year",))
    daily = price_rows(read_preamble_csv(spark, price_files)).withColumn("hub_code", folder_value("source_file", "hub_code"))
    monthly = write_table(ingest.clean_fuel_prices(daily), f"{folder}/fuel_prices", ("year",))
    share = mix.renewable_share_monthly(mix.monthly_generation_mix(generation))
    return prices.price_dataset(share, monthly, markets)


def load_table_from_workbooks(spark: SparkSession, folder: str, markets: DataFrame) -> DataFrame:
    """The clean load table, stored by year, from all load workbooks under ``folder``."""
    files = workbook_files(spark, folder, "*")
    known = {name: folder_value("file_path", name) for name in ("market_id", "source_file", "received_at")}
    files = files.select(
        known["market_id"].cast("bigint").alias("market_id"), known["source_file"].alias("source_file"),
        F.timestamp_micros(known["received_at"].cast("bigint")).alias("received_at"), "content",
    )
    # Judged by name, so a workbook without a year stops the job even if it has no cells.
    files = files.where(F.when(hidden(F.col("source_file")), False).otherwise(ingest.names_a_year(F.col("source_file"))))
    readings = load_readings_from_workbooks(files)
    return store_load_cells(spark, ingest.load_cells(readings, markets))[0]
