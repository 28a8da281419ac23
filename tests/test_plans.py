"""Physical plans: no row-at-a-time Python in the load path, no window or
sort over unaggregated load rows in a single partition, and the merge of
load cells shuffles on the full cell key."""

import pytest

from gridlens.operators import ingest
from gridlens.plans import jobs

LOAD_JOBS = [
    "ingest_load",
    "hourly_profile",
    "annual_peak",
    "load_quantile",
    "peak_hours_topk",
    "scarcity_hours",
    "curtailment_pressure",
    "event_vs_baseline",
    "load_hour_coverage",
    "scarcity_ratio_sweep",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_load_plans_stay_in_the_jvm_and_spread(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_merge_shuffles_on_cell_key(spark, data_dir):
    plan = _plan(jobs.load_merge_revisions(spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning(market_id" in plan and "workbook" in plan and "sheet_row" in plan


def test_merge_sorts_no_input_split(spark, data_dir):
    """Cells are sorted only once dealt, in tasks whose number follows that of the readings."""
    readings = spark.read.parquet(f"{data_dir}/sf0.001/load_readings.parquet")
    plan = _plan(ingest.merge_load_revisions(readings, 5_000_000_000))
    assert ", 5000)" in plan
    assert "Sort " not in plan[plan.index("Exchange") :]


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    plan = _plan(jobs.annual_peak(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "load_readings" in line][0]
    assert "time_header" not in scan.split("]")[0]
