"""Where jobs write their tables.

Written tables go under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh temporary folder; a cluster session without it is an error,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="gridlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """A fresh folder for one job run (never reused, so nothing is deleted)."""
    base = out_dir.rstrip("/") if out_dir else f"{work_root(spark)}/gridlens"
    return f"{base}/run-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write Parquet (replacing earlier output at ``path``) and read it back,
    which also cuts the lineage of what follows."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write headed CSV (replacing earlier output at ``path``) and read it back."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", True).csv(path)


def point_to(df: DataFrame, name: str, path: str, out_dir: str | None = None, form: str = "parquet") -> None:
    """Make the files of ``df`` at ``path`` the current version of table ``name`` for readers of ``out_dir``.

    Each version adds one line to a list, so nothing is deleted: readers that have begun
    keep the version they opened, and later ones get the new one.
    """
    spark = df.sparkSession
    line = [(time.time_ns(), path, form, df.schema.json())]
    versions = spark.createDataFrame(line, "published_at bigint, path string, format string, schema string").coalesce(1)
    versions.write.mode("append").json(f"{tables_dir(spark, out_dir)}/{name}")


def tables_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where the lists of versions lie."""
    return f"{out_dir.rstrip('/') if out_dir else work_root(spark) + '/gridlens'}/tables"


def current_table(spark: SparkSession, name: str, out_dir: str | None = None) -> DataFrame:
    """The table ``name`` as the latest run stored it."""
    versions = spark.read.schema("published_at bigint, path string, format string, schema string").json(f"{tables_dir(spark, out_dir)}/{name}")
    latest = versions.orderBy(F.desc("published_at"), "path").first()
    schema = StructType.fromJson(json.loads(latest["schema"]))
    return spark.read.schema(schema).format(latest["format"]).option("header", True).load(latest["path"]).select(*schema.names)


def store_table(df: DataFrame, name: str, out_dir: str | None = None, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a new version of table ``name`` that replaces the one before for readers, and read it back."""
    path = f"{new_run_dir(df.sparkSession, out_dir)}/{name}"
    stored = write_table(df, path, partition_by)
    point_to(df, name, path, out_dir)
    return stored


def store_export(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """As :func:`store_table`, as headed CSV."""
    path = f"{new_run_dir(df.sparkSession, out_dir)}/exports/{name}"
    stored = write_csv(df, path)
    point_to(df, f"exports/{name}", path, out_dir, "csv")
    return stored
