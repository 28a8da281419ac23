"""Streaming upserts without a transactional table format.

Each job reads deliveries with Structured Streaming and handles every
micro-batch in ``foreachBatch``:

1. the batch is appended to a *history* folder partitioned by an upsert
   partition, the feed and the batch id, with dynamic partition overwrite,
   so a replayed batch rewrites exactly its own files (idempotent);
2. the partitions the batch touches are rebuilt from the whole history of
   those partitions with the same batch operators the one-off ingest uses
   (latest delivery per key wins, wherever it arrived);
3. the rebuilt partitions replace the old ones in the maintained table,
   again with dynamic partition overwrite.

Progress is the stream's checkpoint (offsets and commits), so a stopped job
restarts at the next uncommitted batch; a batch replayed after a failure
rewrites the same history files and the same partitions.  Upsert
partitions are chosen so that every key lives in exactly one of them
(year and hash bucket of the workbook for load cells, a hash bucket for
outages), which makes the rebuild of a touched partition exact.

Several feeds, each with its own checkpoint, can fill one table if they run
one after another: the history is kept by feed and batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.functions.labels import file_name_year, workbook_of
from gridlens.operators import ingest

_DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def _write_partitions(df: DataFrame, path: str, *cols: str) -> None:
    """Replace the partitions that ``df`` has rows for, in files of a good size."""
    df.hint("rebalance", *cols).write.mode("overwrite").options(**_DYNAMIC).partitionBy(*cols).parquet(path)


def _record(batch: DataFrame, batch_id: int, checkpoint: str, history: str, *parts: str) -> tuple[DataFrame, DataFrame]:
    """Add a micro-batch to the history; the checkpoint tells its feed from others.

    Returns the whole history and the batch, both as stored."""
    feed = f"feed-{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:16]}"
    tagged = batch.withColumns({"feed": F.lit(feed), "batch_id": F.lit(batch_id)})
    _write_partitions(tagged, history, *parts, "feed", "batch_id")
    stored = batch.sparkSession.read.schema(tagged.schema).parquet(history)
    return stored.drop("feed", "batch_id"), stored.where((F.col("feed") == feed) & (F.col("batch_id") == batch_id))


def upsert_batch(
    batch: DataFrame,
    batch_id: int,
    checkpoint: str,
    history: str,
    table: str,
    parts: tuple[str, ...],
    rebuild: Callable[[DataFrame], DataFrame],
) -> DataFrame | None:
    """Record one micro-batch and rebuild the table partitions it touches.

    ``rebuild`` must return a row for every partition it gets, since a
    partition without rows would keep its old ones.  Returns the rebuilt
    partitions as stored, or None for an empty batch.
    """
    spark, part = batch.sparkSession, F.concat_ws("/", *parts)
    deliveries, recorded = _record(batch, batch_id, checkpoint, history, *parts)
    # Names of partitions, never rows; the stored batch has them in its folders' names.
    touched = [r[0] for r in recorded.select(*parts).distinct().select(part).collect()]
    if not touched:
        return None
    rebuilt = rebuild(deliveries.where(part.isin(touched)))
    _write_partitions(rebuilt, table, *parts)
    return spark.read.schema(rebuilt.schema).parquet(table).where(part.isin(touched))


def _run(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    name: str,
) -> StreamingQuery:
    w = stream.writeStream.queryName(name).foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---------------------------------------------------------------------------
# Load cells

LOAD_PARTS = ("workbook_year", "workbook_bucket")


def with_workbook_parts(df: DataFrame, buckets: int) -> DataFrame:
    """The upsert partition of a load cell: its workbook's file-name year and hash bucket.

    A workbook without a year in its name stops the stream.
    """
    workbook = F.col("workbook")
    # Only a name without a year needs the closer look, which stops the stream.
    year = F.coalesce(file_name_year(workbook), ingest.names_a_year(workbook).cast("int"))
    bucket = F.pmod(F.xxhash64(workbook), F.lit(buckets)).cast("int")
    return df.withColumn("workbook", workbook_of("source_file")).withColumns(dict(zip(LOAD_PARTS, (year, bucket)))).drop("workbook")


def rebuild_load(markets: DataFrame, rollover: bool = False, years: tuple[int, int] = ingest.DEFAULT_YEARS) -> Callable[[DataFrame], DataFrame]:
    """Merged load cells of a set of upsert partitions whose workbooks are of ``years``.

    Rejected cells stay, with their ``reason``: so a partition whose readings
    are all withdrawn still replaces the one before.
    """

    def rebuild(cells: DataFrame) -> DataFrame:
        # A cell's upsert partition was found when it was recorded and follows from its workbook, so it stays through the merge.
        wanted = cells.where(F.col("workbook_year").between(*years)).withColumn("workbook", workbook_of("source_file"))
        return ingest.load_rows(ingest.merge_cells(wanted, markets, rollover), extra=("reason", *LOAD_PARTS))

    return rebuild


def monthly_partials(cells: DataFrame) -> DataFrame:
    """Mergeable monthly statistics of stored load cells per upsert partition; rejected cells count as none."""
    load = F.when(F.col("reason").isNull(), F.col("load_mw"))
    return cells.groupBy(*LOAD_PARTS, "market_id", "zone", "year", "month").agg(
        F.count(load).alias("n_rows"), F.sum(load).alias("sum_mw"), F.max(load).alias("max_mw")
    )


def load_stream_upsert(
    stream: DataFrame,
    markets: DataFrame,
    out_dir: str,
    checkpoint: str,
    rollover: bool = False,
    with_monthly: bool = True,
    available_now: bool = True,
    buckets: int = 4,
) -> StreamingQuery:
    """Keep the clean load table (and monthly statistics) current from a
    stream of load cells.

    Tables under ``out_dir``: ``history`` (every delivery), ``load`` (merged
    cells, rejected ones with a ``reason``) and ``monthly_parts`` (mergeable
    monthly partials), all partitioned by year and bucket of the workbook.
    A revision landing months later rewrites the bucket its workbook belongs
    to; no lateness limit drops it.  Choose ``buckets`` so that one holds a
    few hundred MB, and keep it for the life of the table.
    """
    history, table, parts = f"{out_dir}/history", f"{out_dir}/load", f"{out_dir}/monthly_parts"
    rebuild = rebuild_load(markets, rollover)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = with_workbook_parts(batch, buckets)
        cells = upsert_batch(tagged, batch_id, checkpoint, history, table, LOAD_PARTS, rebuild)
        if with_monthly and cells is not None:
            _write_partitions(monthly_partials(cells), parts, *LOAD_PARTS)

    return _run(stream, handle, checkpoint, available_now, "load_stream_upsert")


def maintained_load(spark: SparkSession, out_dir: str) -> DataFrame:
    """Clean load rows as the stream left them."""
    return spark.read.parquet(f"{out_dir}/load").where("reason is null").select(*ingest.LOAD_COLUMNS)


def maintained_monthly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly statistics per market and zone merged across workbooks."""
    p = spark.read.parquet(f"{out_dir}/monthly_parts").where("n_rows > 0")
    out = p.groupBy("market_id", "zone", "year", "month").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("sum_mw").alias("_s"), F.max("max_mw").alias("max_load_mw")
    )
    return out.select(
        "market_id", "zone", "year", "month", "n_rows", (F.col("_s") / F.col("n_rows")).alias("avg_load_mw"), "max_load_mw"
    )


# ---------------------------------------------------------------------------
# Outage reports

OUTAGE_PART = "outage_bucket"


def with_outage_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(OUTAGE_PART, F.pmod(F.xxhash64("outage_id"), F.lit(buckets)).cast("int"))


def outage_stream_latest(
    stream: DataFrame, out_dir: str, checkpoint: str, buckets: int = 16, available_now: bool = True
) -> StreamingQuery:
    """Keep the current outage table (latest report per outage) from a
    stream of reports; only the hash buckets of the batch's outages are
    rebuilt."""
    history, table = f"{out_dir}/history", f"{out_dir}/outages"

    def rebuild(reports: DataFrame) -> DataFrame:
        latest = ingest.latest_outages(reports.drop(OUTAGE_PART))
        return with_outage_bucket(latest, buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(with_outage_bucket(batch, buckets), batch_id, checkpoint, history, table, (OUTAGE_PART,), rebuild)

    return _run(stream, handle, checkpoint, available_now, "outage_stream_latest")


def maintained_outages(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/outages").select(*ingest.OUTAGE_COLUMNS)


# ---------------------------------------------------------------------------
# Generation releases


def generation_release_stream(
    stream: DataFrame, markets: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Apply generation report releases as they arrive.

    The latest release of a series replaces earlier ones, so a release can
    change any month of any market it covers, and a month it leaves missing
    loses its row.  Releases are rare and a report is small (a few dozen
    rows per market), so each release rebuilds the generation table from
    the release history and replaces it whole, partitioned by year.
    """
    history, table = f"{out_dir}/history", f"{out_dir}/generation"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _record(batch, batch_id, checkpoint, history)
        reports = spark.read.parquet(history).drop("feed", "batch_id")
        ingest.clean_generation(reports, markets).write.mode("overwrite").partitionBy("year").parquet(table)

    return _run(stream, handle, checkpoint, available_now, "generation_release_stream")


def maintained_generation(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = ("market_id", "date", "year", "month", "fuel_type", "generation_mwh", "pct_of_total_monthly")
    return spark.read.parquet(f"{out_dir}/generation").select(*cols)
