"""Test that customer history shuffles non-skewed records once and versions skewed customers by the same rules."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from holdfast.jobs import get_reference_sql
from holdfast.plans.warehouse import history
from holdfast.sources.inputs import read_customers, read_table
from tests.support import NAN, assert_matches_sql, count_shuffled_rows

TABLES = ("customer_data", "customer_updates")


@pytest.fixture
def folder(tables_of) -> str:
    """Write synthetic customer tables with duplicate records, tied timestamps and no-op updates."""
    rng = np.random.default_rng(3)
    charges = [0.0, -0.0, NAN, None, 5.0]
    snapshot = [
        {"customer_id": f"c{n % 30}" if n else None, "monthly_charge": charges[n % 4]}
        for n in range(40)
    ]
    updates = [
        {
            "update_id": n,
            "changed_at": datetime(2024, 1, 1) + timedelta(days=int(rng.integers(40))),
            "customer_id": "c1" if n % 3 == 0 else f"c{rng.integers(20, 40)}",
            "monthly_charge": charges[rng.integers(5)],
        }
        for n in range(200)
    ]
    return tables_of(customer_data=snapshot, customer_updates=updates + updates[:20])


@pytest.mark.parametrize("most_records", [20, 4000])
def test_history_matches_reference_sql_for_skewed_and_non_skewed_customers(
    spark, folder, monkeypatch, most_records
):
    monkeypatch.setattr(history, "MOST_RECORDS_PER_WINDOW", most_records)
    job = history.build_customer_history
    assert_matches_sql(job(spark, folder), get_reference_sql(job), folder, TABLES)


def test_non_skewed_records_are_read_from_source_and_shuffled_once(spark, folder):
    versions = history.customer_history(
        read_customers(spark, folder), read_table(spark, folder, "customer_updates")
    )
    versions.collect()
    assert sorted(path.rsplit("/", 1)[1] for path in versions.inputFiles()) == [
        f"{name}.parquet" for name in TABLES
    ]
    assert count_shuffled_rows(versions) == 39 + 220
