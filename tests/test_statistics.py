"""Verify significance tests and approximate metrics against in-memory reference implementations on the full data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from holdfast.functions.tails import chi_square_p, normal_two_sided_p
from holdfast.jobs import discover_jobs, get_reference_sql
from holdfast.operators import evaluation
from holdfast.plans.exploration import reports, statistics, summaries
from holdfast.schema import (
    CUMULATIVE_COLUMNS,
    NUMERIC_COLUMNS,
    STATUSES,
    STRUCTURAL_FILL_VALUES,
)
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    pairwise_auc,
    read_arrow,
)


@pytest.fixture(params=["tiny_tables", "spoiled_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_analysis_base(input_dir: str) -> pd.DataFrame:
    customers = read_arrow(input_dir, "customer_data").to_pandas()
    is_eligible = customers.customer_status.isin(["Stayed", "Churned"]) & (
        customers.monthly_charge >= 0
    )
    return customers[is_eligible].fillna(STRUCTURAL_FILL_VALUES)


def chi_square_tail(statistic: float, dof: int) -> float:
    """Compute the upper-tail probability by applying Simpson's rule to the density of the statistic's square root."""
    if dof == 0 or statistic <= 0:
        return 1.0
    grid, step = np.linspace(
        math.sqrt(statistic), math.sqrt(statistic + dof) + 12, 400_001, retstep=True
    )
    density = np.exp(
        (dof - 1) * np.log(grid)
        - grid**2 / 2
        - (dof / 2 - 1) * math.log(2)
        - math.lgamma(dof / 2)
    )
    return float(
        step
        / 3
        * (
            density[0]
            + 4 * density[1::2].sum()
            + 2 * density[2:-1:2].sum()
            + density[-1]
        )
    )


def reference_chi_square(base_df: pd.DataFrame, variable: str) -> tuple:
    observed = pd.crosstab(base_df[variable], base_df.customer_status).to_numpy()
    n = int(observed.sum())
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
    abs_residuals = np.abs(observed - expected)
    chi2 = float(((abs_residuals - 0.5 * (dof == 1)).clip(0) ** 2 / expected).sum())
    p_value = chi_square_tail(chi2, dof)
    return (
        variable,
        n,
        dof,
        chi2,
        p_value,
        math.sqrt((abs_residuals**2 / expected).sum() / n),
        p_value < 0.05,
    )


def reference_mann_whitney(base_df: pd.DataFrame, variable: str) -> tuple:
    a, b = (
        base_df[variable][base_df.customer_status == status].dropna().to_numpy()
        for status in ("Churned", "Stayed")
    )
    u = float((a[:, None] > b).sum() + (a[:, None] == b).sum() / 2)
    n_pairs = len(a) * len(b)
    n = len(a) + len(b)
    tie_counts = np.unique(np.concatenate([a, b]), return_counts=True)[1]
    p_value = None
    if n_pairs and len(tie_counts) > 1:
        variance = (
            n_pairs / 12 * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
        )
        p_value = min(
            1.0, math.erfc((abs(u - n_pairs / 2) - 0.5) / math.sqrt(2 * variance))
        )
    medians = [float(np.median(sample)) if len(sample) else None for sample in (a, b)]
    return (
        variable,
        len(a),
        len(b),
        *medians,
        u,
        p_value,
        p_value is not None and p_value < 0.05,
    )


def test_normal_tail_is_accurate_until_truncated_to_zero(spark):
    cases = (-1.0, 1e-9, 0.5, 1.96, 2.82, 2.83, 6.0, 20.0, 37.0, 38.0)
    df = spark.createDataFrame([(z,) for z in cases], "z double")
    for z, actual in df.select("z", normal_two_sided_p(col("z"))).collect():
        assert actual == pytest.approx(
            min(1, math.erfc(z / math.sqrt(2))) if z < 38 else 0, rel=1e-12, abs=0
        )


def test_chi_square_tail_is_accurate_for_low_and_high_degrees_of_freedom(spark):
    cases = [
        (0.01, 1),
        (3.84, 1),
        (900.0, 1),
        (5.0, 2),
        (0.2, 7),
        (1300.0, 6),
        (4100.0, 4000),
        (5200.0, 4001),
    ]
    df = spark.createDataFrame(cases, "statistic double, dof int")
    for statistic, dof, actual in df.select(
        "*", chi_square_p(col("statistic"), col("dof"))
    ).collect():
        assert actual == pytest.approx(chi_square_tail(statistic, dof), rel=1e-9, abs=0)


def test_chi_square_matches_reference(spark, tables):
    base_df = read_analysis_base(tables)
    expected = [
        reference_chi_square(base_df, name)
        for name in statistics.CHI_SQUARE_COLUMNS
        if base_df[name].count()
    ]
    assert_rows_equal(statistics.chi_square_tests(spark, tables), expected)


def test_mann_whitney_matches_reference(spark, tables):
    base_df = read_analysis_base(tables)
    expected = [reference_mann_whitney(base_df, name) for name in NUMERIC_COLUMNS]
    assert_rows_equal(statistics.mann_whitney_tests(spark, tables), expected)


def test_screening_reports_all_variables_and_writes_datasets(spark, tables, workspace):
    base_df, expected = read_analysis_base(tables), []
    for name in statistics.CHI_SQUARE_COLUMNS:
        p_value = (
            reference_chi_square(base_df, name)[4] if base_df[name].count() else 1.0
        )
        expected.append(
            (
                name,
                "chi_square",
                int(base_df[name].count()),
                p_value,
                p_value < 0.05,
                False,
            )
        )
    for name in NUMERIC_COLUMNS:
        significance = reference_mann_whitney(base_df, name)[-2:]
        expected.append(
            (
                name,
                "mann_whitney",
                int(base_df[name].count()),
                *significance,
                name in CUMULATIVE_COLUMNS,
            )
        )
    assert_rows_equal(
        reports.statistical_screening(spark, tables, output_dir=workspace.root),
        expected,
    )
    assert workspace.dataset("screening/low_exposure").first().n_known == len(base_df)


def test_exploratory_report_datasets_match_standalone_jobs(
    spark, spoiled_tables, workspace
):
    reports.exploratory_report(spark, spoiled_tables, output_dir=workspace.root)
    job_by_dataset = {
        "numeric_summary": "describe_numeric",
        "churn_by_segment": "churn_rate_by_segment",
        "negative_charges": "negative_charge_profile",
        "missing_patterns": "missing_patterns",
        "internet_gaps": "structural_missing_check",
        "box_stats": "box_stats_by_status",
        "correlation_matrix": "correlation_matrix",
    }
    for dataset, job in job_by_dataset.items():
        assert_matches_sql(
            workspace.dataset(f"exploration/{dataset}"),
            get_reference_sql(discover_jobs()[job]),
            spoiled_tables,
        )


def test_approximate_quantiles_are_within_rank_error_tolerance(spark, supplied_tables):
    customers = read_arrow(supplied_tables, "customer_data").to_pandas()
    actual = summaries.approx_numeric_quantiles(spark, supplied_tables).collect()
    assert len(actual) == len(NUMERIC_COLUMNS) * len(STATUSES) * 4
    for variable, status, percentile, n, value in actual:
        values = customers[variable][customers.customer_status == status].dropna()
        assert n == len(values)
        assert (values < value).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= value).sum() >= (percentile / 100 - 0.001) * n - 1


def test_approximate_auc_is_accurate_for_tied_and_clustered_scores(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 12_000)
    baseline = (rng.random(len(labels)) + 0.4 * labels) / 1.4
    scores_by_model = {
        "spread": baseline,
        "tied": baseline.round(1),
        "crowded": 0.5 + baseline * 1e-9,
        "constant": 0 * baseline,
    }
    rows = [
        (name, int(label), float(score))
        for name, scores in scores_by_model.items()
        for label, score in zip(labels, scores)
    ]
    rows += [("one_class", 1, 0.3), ("spread", None, 0.2), ("spread", 1, NAN)]
    predictions = spark.createDataFrame(
        rows, "model_name string, churn_flag int, score double"
    )
    actual = {
        row.model_name: row[1:]
        for row in evaluation.approx_roc_auc(predictions).collect()
    }
    assert actual.pop("one_class") == (1, 0, None)
    for name, scores in scores_by_model.items():
        assert actual[name] == (
            labels.sum(),
            (1 - labels).sum(),
            pytest.approx(pairwise_auc(labels, scores), abs=0.001),
        )
