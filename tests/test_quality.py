from pursewatch.operators import quality
from pursewatch.plans import validation
from tests.builders import (
    create_data_dir,
    create_ledger_df,
    assign_payment_ids,
    payment,
    rows,
)


def test_quality_checks_report_each_failure(spark):
    transaction_numbers = ["A", "A", "B", "", "", "", None, None]
    payments = [payment(transaction_number=number) for number in transaction_numbers]
    payments[0] |= {"date": None, "amount": None, "supplier": ""}
    payments[1] |= {"amount": -payments[1]["amount"], "supplier": " "}
    assert rows(
        quality.run_quality_checks(create_ledger_df(spark, payments)),
        "level",
        "message",
    ) == [
        ("issue", "amount: 1 null values (12.50%)"),
        ("issue", "date: 1 null values (12.50%)"),
        ("warning", "Duplicate transaction numbers: 3 IDs with 7 total occurrences"),
        ("warning", "Negative amounts: 1 (12.50%) - likely refunds"),
        ("warning", "supplier: 1 empty strings (12.50%)"),
    ]


def test_percentages_are_rounded_from_exact_binary_value(spark):
    payments_df = spark.range(20_000).selectExpr(
        "IF(id < 1, NULL, 'A') AS department",
        "IF(id < 25, NULL, DATE '2024-01-01') AS date",
        "IF(id < 95, 0, 1) AS amount",
        "IF(id < 75, '', 'A') AS supplier",
        "'A' AS expense_type",
        "string(id) AS transaction_number",
    )
    findings = rows(
        quality.run_quality_checks(payments_df), "affected", "pct", "message"
    )
    assert [message[-7:] for *_, message in findings] == [
        "(0.01%)",
        "(0.12%)",
        "(0.38%)",
        "(0.47%)",
    ]
    assert all(pct == affected / 20_000 * 100 for affected, pct, _ in findings)


def test_empty_descriptions_are_subtracted_twice_only_in_uncorrected_metric(spark):
    descriptions = {10: "", 20: "", 30: "short", 40: "0123456789", None: None}
    payments_df = create_ledger_df(
        spark,
        [payment(amount, description=text) for amount, text in descriptions.items()],
    )
    metrics = quality.validate(payments_df).metrics.first()
    assert (metrics.description_useful, metrics.useful_corrected) == (-1, 1)
    assert (metrics.amount_q25, metrics.amount_median, metrics.amount_q95) == (
        20,
        25,
        40,
    )


def test_missing_column_skips_other_checks(spark, tmp_path):
    create_ledger_df(spark, [payment(-1)]).drop("postcode").write.parquet(
        str(tmp_path / "payments.parquet")
    )
    report_df = validation.quality_report(spark, str(tmp_path), str(tmp_path / "out"))
    assert report_df.first().asDict() == {"total_rows": 1}
    findings_df = spark.read.parquet(str(tmp_path / "out" / "findings"))
    assert rows(findings_df, "level", "message") == [
        ("issue", "Missing columns: ['postcode']")
    ]


def test_quality_report_writes_department_counts_and_findings(spark, tmp_path):
    payments = assign_payment_ids([payment(0, department=name) for name in "ABBBCC"])
    validation.quality_report(
        spark, create_data_dir(tmp_path / "in", payments=payments), str(tmp_path)
    )
    department_counts = spark.read.parquet(str(tmp_path / "departments")).collect()
    assert department_counts == [("B", 3), ("C", 2), ("A", 1)]
    findings_df = spark.read.parquet(str(tmp_path / "findings"))
    assert rows(findings_df, "check_name") == [("repeated_number",), ("zero_amount",)]
