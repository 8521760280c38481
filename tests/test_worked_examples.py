"""Verify jobs on small synthetic datasets against manually calculated results."""

import math
from datetime import datetime

import pytest

from holdfast.jobs import discover_jobs
from holdfast.schema import CUSTOMER_COLUMNS
from tests.support import NAN, assert_rows_equal
from tests.worked import make_rows

JOBS = discover_jobs()
NUMERIC_DEFAULTS = {
    "age": 40,
    "number_of_referrals": 0,
    "tenure_in_months": 6,
    "monthly_charge": 50.0,
}
TERM_COLUMNS = "feature source_column category mean scale coefficient"
# Version 2 log odds are (age - 40) / 10, plus 2 for a monthly contract. Version 1 predicts churn for every customer.
SAVED_MODELS = make_rows(
    "model_version threshold terms",
    (1, 0.1, make_rows(TERM_COLUMNS, ("age", "age", None, 0.0, 1.0, 0.0))),
    (
        2,
        0.4,
        make_rows(
            TERM_COLUMNS,
            ("age", "age", None, 40.0, 10.0, 1.0),
            ("contract_M", "contract", "M", 0.0, 1.0, 2.0),
        ),
    ),
    model_name="logistic_regression",
    intercept=0.0,
)


@pytest.fixture
def run(spark, tables_of):
    return lambda job_name, **tables: JOBS[job_name](spark, tables_of(**tables))


def scores(*rows: tuple) -> list[dict]:
    return make_rows("customer_id churn_risk_score risk_tier predicted_churn", *rows)


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


def test_churn_dashboard(run):
    customers = make_rows(
        "customer_status monthly_charge total_revenue",
        ("Churned", 19.99, 100.0),
        ("Churned", 20.0, NAN),
        ("Stayed", 49.0, 7.0),
        ("Joined", None, 1.0),
        ("churned", 100.0, 9.0),
    )
    actual = run("churn_dashboard", customer_data=customers).filter(
        "dimension IN ('all', 'monthly_charge_range')"
    )
    charge_ranges = [
        ("<20", 1, 0, 1, 1.0, 100.0),
        ("20-50", 2, 0, 1, 0.5, 0.0),
        (">100", 2, 1, 0, None, 0.0),
    ]
    assert_rows_equal(
        actual.drop("dimension"), [("all", 5, 1, 2, 2 / 3, 100.0), *charge_ranges]
    )


def test_churn_reasons(run):
    reasons = [
        ("Price", "b", 1.0),
        ("Price", "b", 2.0),
        ("Price", None, None),
        ("Price", "z", 4.0),
        (None, "b", 8.0),
    ]
    customers = make_rows(
        "churn_category churn_reason total_revenue", *reasons, customer_status="Churned"
    )
    price_rows = [
        ("Price", "b", 2, 50.0, 3.0, 1),
        ("Price", "z", 1, 25.0, 4.0, 2),
        ("Price", None, 1, 25.0, 0.0, 3),
    ]
    actual = run(
        "churn_reasons",
        customer_data=[
            *customers,
            {"customer_status": "Stayed", "churn_category": "Price"},
        ],
    )
    assert_rows_equal(actual, [*price_rows, (None, "b", 1, 100.0, 8.0, 1)])


def test_service_adoption(run):
    rows = [
        ("Yes", "Churned"),
        ("Yes", "Stayed"),
        ("Yes", "Joined"),
        ("No", "Joined"),
        (None, "Churned"),
    ]
    actual = run(
        "service_adoption",
        customer_data=make_rows("streaming_tv customer_status", *rows),
    )
    assert_rows_equal(
        actual,
        [
            ("streaming_tv", "Yes", 3, 75.0, 1, 0.5),
            ("streaming_tv", "No", 1, 25.0, 0, None),
        ],
    )


def test_describe_numeric(run):
    customers = make_rows(
        "age",
        (1,),
        (2,),
        (4,),
        (9,),
        (None,),
        customer_status="Stayed",
        total_charges=NAN,
    )
    actual = run(
        "describe_numeric",
        customer_data=[*customers, {"age": 99, "customer_status": "Joined"}],
    )
    expected = [
        ("age", 4, 4.0, math.sqrt(38 / 3), 1.0, 1.75, 3.0, 5.25, 9.0),
        ("total_charges", 0, *[None] * 7),
    ]
    assert_rows_equal(actual.filter("variable IN ('age', 'total_charges')"), expected)


def test_box_stats_by_status(run):
    # The outlier fences (1.5 * IQR beyond the quartiles) are 5 and 45.
    customers = make_rows(
        "age",
        (4,),
        (20,),
        (25,),
        (30,),
        (45,),
        customer_status="Churned",
        monthly_charge=0.0,
    )
    actual = run("box_stats_by_status", customer_data=customers).filter(
        "variable = 'age'"
    )
    assert_rows_equal(actual, [("age", "Churned", 5, 20.0, 25.0, 30.0, 20.0, 45.0, 1)])


def test_correlation_matrix(run):
    rows = [(1, 1, "Stayed"), (2, 3, "Stayed"), (3, 2, "Churned"), (None, 9, "Churned")]
    customers = make_rows(
        "age tenure_in_months customer_status", *rows, monthly_charge=5.0
    )
    actual = (
        run("correlation_matrix", customer_data=customers)
        .filter("variable_a = 'age' AND n > 0")
        .drop("variable_a")
    )
    off_diagonal = [
        ("tenure_in_months", 3, 0.5),
        ("monthly_charge", 3, None),
        ("churn_flag", 3, math.sqrt(3) / 2),
    ]
    assert_rows_equal(actual, [("age", 3, 1.0), *off_diagonal])


def test_one_hot_encode_joined(run):
    rows = [
        ("Male", "No", "Stayed"),
        (None, "Yes", "Churned"),
        (None, "Maybe", "Joined"),
    ]
    actual = run(
        "one_hot_encode_joined",
        customer_data=make_rows(
            "gender married customer_status", *rows, **NUMERIC_DEFAULTS
        ),
    )
    numeric_features = [
        (3, position, name, float(NUMERIC_DEFAULTS[name]))
        for position, name in enumerate(NUMERIC_DEFAULTS, start=1)
    ]
    assert_rows_equal(
        actual.filter("position <= 9"),
        [*numeric_features, (3, 6, "gender_nan", 1.0), (3, 9, "state_nan", 1.0)],
    )


def test_standardize_features(run):
    rows = [(20, "Male", "Stayed"), (40, "Female", "Churned"), (60, "Male", "Joined")]
    actual = run(
        "standardize_features",
        customer_data=make_rows(
            "age gender customer_status", *rows, **NUMERIC_DEFAULTS
        ),
    )
    expected = [
        ("age", 30.0, 10.0, 3.0),
        ("gender_Female", 0.5, 0.5, -1.0),
        ("monthly_charge", 50.0, 1.0, 0.0),
    ]
    assert_rows_equal(
        actual.filter("feature IN ('age', 'gender_Female', 'monthly_charge')"), expected
    )


def test_backtest_saved_models(run):
    rows = [
        (20, "Stayed"),
        (30, "Churned"),
        (40, "Stayed"),
        (50, "Churned"),
        (60, "Churned"),
    ]
    customers = make_rows("age customer_status", *rows, **NUMERIC_DEFAULTS)
    actual = run(
        "backtest_saved_models", customer_data=customers, saved_models=SAVED_MODELS
    )
    assert_rows_equal(
        actual,
        [(1, 0.1, 0.6, 0.6, 1.0, 0.75, 0.5), (2, 0.4, 0.6, 2 / 3, 2 / 3, 2 / 3, 5 / 6)],
    )


def test_unseen_categories(run):
    rows = [
        ("M", "Joined"),
        ("Y", "Joined"),
        ("Y", "Joined"),
        (None, "Joined"),
        ("Z", "Stayed"),
    ]
    customers = make_rows("contract customer_status", *rows, **NUMERIC_DEFAULTS)
    actual = run(
        "unseen_categories", customer_data=customers, saved_models=SAVED_MODELS
    )
    assert_rows_equal(actual.filter("column_name = 'contract'"), [("contract", "Y", 2)])


def test_risk_tier_migration_uses_uploaded_tier_as_baseline(run):
    customers = make_rows(
        "customer_id age",
        ("a", 20),
        ("b", 40),
        ("c", 60),
        customer_status="Joined",
        **NUMERIC_DEFAULTS
    )
    uploaded_scores = scores(
        ("a", 0.9, "Medium", 1),
        ("a", 0.2, "High", 1),
        ("b", 0.1, "Critical", 0),
        ("d", 0.7, "High", 1),
    )
    actual = run(
        "risk_tier_migration",
        customer_data=customers,
        customer_scores=uploaded_scores,
        saved_models=SAVED_MODELS,
    )
    assert_rows_equal(
        actual,
        [
            ("Medium", "Low", 1),
            ("Critical", "Medium", 1),
            (None, "High", 1),
            ("High", None, 1),
        ],
    )


def test_gains_by_decile(run):
    predictions = [(0.9, 1), (0.8, 1), (0.8, 0), *[(0.1, 0)] * 7]
    actual = run(
        "gains_by_decile",
        holdout_scores=make_rows("score churn_flag", *predictions, model_name="m"),
    )
    expected = [
        (1, 0.9, 1.0, 0.5, 5.0),
        (2, 0.8, 0.75, 0.75, 3.75),
        (10, 0.1, 0.2, 1.0, 1.0),
    ]
    assert_rows_equal(
        actual.filter("decile IN (1, 2, 10)").drop("model_name"), expected
    )


def test_churn_by_missingness(run):
    rows = [(None, "Churned"), (NAN, "Stayed"), (1.0, "Stayed"), (None, "Joined")]
    actual = run(
        "churn_by_missingness",
        customer_data=make_rows("monthly_charge customer_status", *rows),
    )
    rates = actual.filter("variable = 'monthly_charge'").select(
        "n_missing", "churn_rate_missing", "churn_rate_present"
    )
    assert_rows_equal(rates, [(2, 0.5, 0.0)])


def test_published_score_outcomes(run):
    customers = make_rows(
        "customer_id customer_status",
        *[(customer_id, "Joined") for customer_id in "abcde"],
        ("e", "Stayed")
    )
    uploaded_scores = make_rows(
        "customer_id churn_risk_score",
        ("a", 0.6),
        ("a", 0.1),
        ("b", 0.8),
        ("c", 1.0),
        ("d", 0.2),
        ("e", 0.3),
    )
    changes = [
        (9, day(1), "a", "Stayed"),
        (1, day(2), "a", "Churned"),
        (2, day(1), "b", "Churned"),
    ]
    changes += [(3, day(1), "b", "Stayed"), (4, day(1), "d", "Churned")]
    updates = make_rows("update_id changed_at customer_id customer_status", *changes)
    expected = [
        ("High", 3, 1, 1, 1, 0.7, 0.5, 0.5),
        ("Medium", 0, 0, 0, 0, None, None, 0.0),
        ("Low", 1, 0, 0, 1, 0.2, 1.0, 0.5),
        ("All", 4, 1, 1, 2, 1.6 / 3, 2 / 3, 1.0),
    ]
    tables = {
        "customer_data": customers,
        "customer_scores": uploaded_scores,
        "customer_updates": updates,
    }
    assert_rows_equal(run("published_score_outcomes", **tables), expected)


def test_customer_history(run):
    customers = make_rows(
        "customer_id monthly_charge", ("a", 5.0), ("a", NAN), ("b", 0.0), (None, 1.0)
    )
    changes = [
        (7, day(1), "a", NAN),
        (2, day(2), "a", 9.0),
        (3, day(2), "a", None),
        (3, day(2), "a", None),
    ]
    changes += [(1, day(3), "a", NAN), (4, day(1), "b", -0.0), (5, day(4), "c", 1.0)]
    updates = make_rows("update_id changed_at customer_id monthly_charge", *changes)
    actual = run(
        "build_customer_history", customer_data=customers, customer_updates=updates
    )
    expected = [
        ("a", 1, None, None, day(2), False),
        ("a", 2, 3, day(2), day(3), False),
        ("a", 3, 1, day(3), None, True),
        ("b", 1, None, None, None, True),
        ("c", 1, 5, day(4), None, True),
    ]
    assert_rows_equal(actual.drop(*CUSTOMER_COLUMNS[1:]), expected)
