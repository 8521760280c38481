"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from holdfast.jobs import discover_jobs
from tests.support import get_physical_plan

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, tiny_tables):
    return lambda job_name: get_physical_plan(JOBS[job_name](spark, tiny_tables))


@pytest.mark.parametrize(
    "name",
    ["bind_shadow_matrix", "impute_pair_median", "missing_case_summary"],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "category_domains",
        "churn_dashboard",
        "correlation_matrix",
        "missing_variable_summary",
        "null_audit",
    ],
)
def test_multi_column_jobs_scan_and_shuffle_once_with_partial_aggregation(
    plan_of, name
):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_" in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("negative_charge_values")
    assert "LessThan(monthly_charge,0.0)" in plan
    assert (
        "ReadSchema: struct<value_deal:string,monthly_charge:double,customer_status:string>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "describe_numeric",
        "mann_whitney_tests",
        "missing_runs_by_state",
        "missing_variable_span",
        "threshold_sweep",
    ],
)
def test_order_dependent_jobs_avoid_single_partition_execution(plan_of, name):
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan_of(name))
