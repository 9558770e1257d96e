"""Test that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from pursewatch.operators import sketches
from pursewatch.plans import estimates
from pursewatch.sources.tables import Tables
from tests import awkward
from tests.builders import create_data_dir, rows, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, samples, tmp_path_factory):
    if request.param == "sample":
        return str(samples / "sf0.1")
    tables = awkward.tables(seed=8) if request.param == "awkward" else {}
    return create_data_dir(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture(scope="module")
def payments(data_dir):
    columns = "department, strftime(date, '%Y-%m'), supplier, amount::DOUBLE"
    return run_sql(data_dir, f"SELECT {columns} FROM payments ORDER BY amount")[1]


def test_quantile_rank_error_is_within_one_percent(spark, data_dir, payments):
    amounts_by_group = defaultdict(list)
    for department, month, _, amount in payments:
        for group in ((department, month), (department, None), (None, None)):
            amounts_by_group[group].append(amount)
    actual = rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert len(actual) == 4 * len(amounts_by_group)
    for department, month, percentile, transactions, estimate in actual:
        sorted_amounts = amounts_by_group[department, month]
        min_rank = math.floor((percentile - 1) * (len(sorted_amounts) - 1) / 100)
        max_rank = math.ceil((percentile + 1) * (len(sorted_amounts) - 1) / 100)
        assert transactions == len(sorted_amounts)
        assert sorted_amounts[min_rank] <= estimate <= sorted_amounts[max_rank]


def check_supplier_counts(actual, payments):
    suppliers_by_department = defaultdict(lambda: defaultdict(list))
    for department, month, supplier, _ in payments:
        suppliers_by_department[department][month].append(supplier)
    assert len(actual) == sum(map(len, suppliers_by_department.values()))
    for department, month, transactions, *counts in actual:
        suppliers_by_month = suppliers_by_department[department]
        year_ago = f"{int(month[:4]) - 1}{month[4:]}"
        months_to_date = [m for m in suppliers_by_month if m <= month]
        windows = [[month], [m for m in months_to_date if m > year_ago], months_to_date]
        assert transactions == len(suppliers_by_month[month])
        for estimate, window in zip(counts, windows, strict=True):
            exact = len(
                set().union(*(suppliers_by_month[m] for m in window)) - {None, ""}
            )
            assert abs(estimate - exact) <= min(exact, max(2, 0.05 * exact))


def test_supplier_counts_are_within_five_percent(spark, data_dir, payments):
    check_supplier_counts(
        rows(estimates.approx_supplier_counts(spark, data_dir)), payments
    )


def test_incremental_load_updates_existing_sketches(spark, data_dir, payments):
    ledger_df = Tables(spark, data_dir).payments
    existing_df = sketches.build_supplier_sketches(ledger_df.filter("amount > 100"))
    updated_df = sketches.update_supplier_sketches(
        existing_df, ledger_df.filter("amount <= 100")
    )
    check_supplier_counts(
        rows(sketches.estimate_distinct_suppliers(updated_df)), payments
    )


def test_supplier_counts_ignore_duplicates_and_row_order(spark, data_dir):
    def estimate_counts(df):
        estimates_df = sketches.estimate_distinct_suppliers(
            sketches.build_supplier_sketches(df)
        )
        return rows(estimates_df.drop("transactions"))

    ledger_df = Tables(spark, data_dir).payments
    assert estimate_counts(
        ledger_df.union(ledger_df).repartition(5)
    ) == estimate_counts(ledger_df.coalesce(1))


def test_finds_all_frequent_suppliers_and_excludes_rare_ones(spark, data_dir, payments):
    department_counts = Counter(department for department, *_ in payments)
    exact_counts = Counter(
        (department, supplier) for department, _, supplier, _ in payments if supplier
    )
    actual = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_frequent_suppliers(spark, data_dir))
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count > 0.02 * department_counts[key[0]]
    } <= set(actual)
    for key, (department_rows, estimate) in actual.items():
        assert department_rows == department_counts[key[0]]
        assert exact_counts[key] >= 0.01 * department_rows
        assert abs(estimate - exact_counts[key]) <= 0.005 * department_rows
