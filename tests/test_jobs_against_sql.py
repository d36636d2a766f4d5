"""Check that every job fully expressible in SQL exactly matches its reference query."""

from importlib import import_module

import pytest

from tests.compare import assert_tables_equal, run_sql
from tieout.jobs import JOBS

SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}

# Core jobs, plus those that use a different code path for small tables.
SAMPLE_TABLE_JOBS = [
    "reconcile_day",
    "reconcile_dates",
    "reconcile_folder_detail",
    "strict_breaks",
    "stale_answers",
    "duplicate_loads",
    "multi_pass_matching",
    "unit_price_outliers",
    "break_aging",
]


@pytest.mark.usefixtures("awkward_as_if_large")
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_tables_equal(
        JOBS[name](spark, data_dir), run_sql(data_dir, SQL_BY_JOB[name])
    )
    assert (
        not spark.sparkContext._jsc.getPersistentRDDs()
    ), "nothing may be left to live on the executors"


@pytest.mark.parametrize("name", SAMPLE_TABLE_JOBS)
def test_job_matches_reference_sql_on_sample_tables(spark, sample_root, name):
    data_dir = str(sample_root / "sf0.001")
    assert_tables_equal(
        JOBS[name](spark, data_dir), run_sql(data_dir, SQL_BY_JOB[name])
    )
