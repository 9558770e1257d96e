"""Tests for the statistics document and briefings, with the underlying reports' SQL as reference."""

import json
from collections import defaultdict
from datetime import date

import pytest

from pursewatch.plans import reporting
from pursewatch.plans.catalogue import load_sql_definitions
from tests import awkward
from tests.builders import create_data_dir, assign_payment_ids, payment, run_sql


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return create_data_dir(tmp_path_factory.mktemp("data"), **awkward.tables(seed=6))


def run_report_sql(data_dir, job_name) -> list[dict]:
    """Run a job's SQL and return its rows sorted by rank, with the rank column dropped."""
    columns, result_rows = run_sql(data_dir, load_sql_definitions()[job_name])
    records = [dict(zip(columns, row, strict=True)) for row in result_rows]
    records.sort(key=lambda record: record.get("rank", 0))
    return [
        {key: value for key, value in record.items() if key != "rank"}
        for record in records
    ]


def flatten(value, path=()):
    if isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from flatten(child, (*path, str(key)))
    elif isinstance(value, str | date):
        yield ".".join(path), str(value), None
    elif value is not None:
        yield ".".join(path), None, float(value)


def build_expected_document(data_dir) -> dict:
    (overview,) = run_report_sql(data_dir, "spend_overview")
    overview["date_range"] = {
        "start": overview.pop("start_date"),
        "end": overview.pop("end_date"),
    }
    distributions = run_report_sql(data_dir, "amount_distribution")
    (overall_distribution,) = (
        row for row in distributions if row["scope"] == "overall"
    )
    uncategorised = max(
        run_report_sql(data_dir, "tier_coverage"), key=lambda row: row["tier"]
    )
    anomaly_counts = defaultdict(dict)
    for row in run_report_sql(data_dir, "anomaly_breakdowns"):
        anomaly_counts[row["breakdown"]][row["value"]] = row["count"]

    def build_breakdown(breakdown, label):
        return [
            {label: value, "count": count}
            for value, count in anomaly_counts[breakdown].items()
        ]

    return {
        "overview": overview,
        "amount_distribution": dict(list(overall_distribution.items())[3:]),
        "top_departments": run_report_sql(data_dir, "top_departments"),
        "top_categories": run_report_sql(data_dir, "category_spend")[:5],
        "top_suppliers": run_report_sql(data_dir, "top_suppliers"),
        "monthly_trends": run_report_sql(data_dir, "monthly_trends"),
        "classification": {
            "uncategorised_transactions": uncategorised["transactions"],
            "uncategorised_pct": uncategorised["pct"],
        },
        "anomalies": {
            "total": anomaly_counts["total"][""],
            "by_type": build_breakdown("type", "anomaly_type"),
            "by_severity": build_breakdown("severity", "severity"),
            "by_department": build_breakdown("department", "department"),
            "high_severity": anomaly_counts["severity"]["high"],
            "medium_severity": anomaly_counts["severity"]["medium"],
            "info_severity": 0,
            "examples": run_report_sql(data_dir, "top_anomalies"),
        },
    }


def test_anomalies_section_contains_only_total_when_no_findings(spark, tmp_path):
    payments = assign_payment_ids([payment(supplier=str(n)) for n in range(10)])
    clean_data_dir = create_data_dir(tmp_path / "data", payments=payments)
    briefing = reporting.policy_briefing(spark, clean_data_dir, str(tmp_path)).first()
    assert "no findings" in briefing.text
    (stats_file,) = (tmp_path / "statistics").glob("*.json")
    assert json.loads(stats_file.read_text("utf-8"))["anomalies"] == {"total": 0}


def test_summary_stats_raises_on_empty_ledger(spark, tmp_path):
    with pytest.raises(ValueError, match="no payments"):
        reporting.summary_stats_document(
            spark, create_data_dir(tmp_path / "data"), str(tmp_path)
        )
    assert not (tmp_path / "statistics").exists()


def build_expected_lines(data_dir) -> list[tuple]:
    """Return (scope, section, rank, subject, amount, details, scope net spend in pence) tuples."""
    spend_pence = defaultdict(lambda: defaultdict(int))
    classified_rows = run_report_sql(data_dir, "classify_payments")
    category_by_id = {row["payment_id"]: row["category"] for row in classified_rows}
    columns = "payment_id, department, date, supplier, (amount * 100)::BIGINT"
    _, payments = run_sql(data_dir, f"SELECT {columns} FROM payments")
    for payment_id, department, payment_date, supplier, amount in payments:
        spend_pence["overall", "departments"][department] += amount
        for scope in ("overall", f"department:{department}"):
            spend_pence[scope, "months"][f"{payment_date:%Y-%m}"] += amount
            spend_pence[scope, "categories"][category_by_id[payment_id]] += amount
            spend_pence[scope, "suppliers"][supplier] += amount
    entries = defaultdict(list)
    for key, totals in spend_pence.items():
        entries[key] = [
            (-net_pence / 100, (), name is not None, name, "")
            for name, net_pence in totals.items()
        ]
    for row in run_report_sql(data_dir, "detect_anomalies"):
        tiebreakers, name = (row["anomaly_type"], row["department"]), row["supplier"]
        for scope in ("overall", f"department:{row['department']}"):
            entries[scope, "risks"].append(
                (-row["amount"], tiebreakers, name is not None, name, row["details"])
            )
    return [
        (
            scope,
            section,
            rank,
            name,
            -amount,
            details,
            sum(spend_pence[scope, "months"].values()),
        )
        for (scope, section), section_entries in entries.items()
        for rank, (amount, _, _, name, details) in enumerate(
            sorted(section_entries)[:5], start=1
        )
    ]
