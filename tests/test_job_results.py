"""Check that each job with a reference SQL query returns the same result as that query."""

import pytest

from larder.cli import find_jobs
from larder.settings import MAX_FRAME_ROWS, MIN_SLICE_ROWS
from tests.support import REFERENCE_QUERIES, assert_matches_sql, get_physical_plan

JOBS = find_jobs()

# Force the code paths that jobs use for large tables with hot keys.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS.key: "5",
    MAX_FRAME_ROWS.key: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("name", sorted(REFERENCE_QUERIES))
def test_matches_sql_on_dirty_data_with_hot_key_slicing(
    spark, settings, rough_dir, name
):
    with settings(LARGE_SCALE_CONF):
        result = JOBS[name](spark, rough_dir)
        assert_matches_sql(result, name, rough_dir)
    plan = get_physical_plan(result)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert forbidden_operator not in plan


@pytest.mark.parametrize("name", sorted(REFERENCE_QUERIES))
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), name, empty_dir)
