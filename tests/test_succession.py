"""Tests for carrying review verdicts forward to the matching lines of a republished file."""

from pursewatch.plans.maintenance import carry_reviews_forward
from tests.builders import (
    NOON,
    csv_bytes,
    create_data_dir,
    deliveries,
    line,
    assign_payment_ids,
    payment,
    rows,
)


def test_matches_lines_by_amount_then_by_order(spark, tmp_path):
    payments = [
        *map(payment, [10, 10, 10, 30, 40]),
        payment(7, supplier=None, transaction_number=None),
        payment(10, day=1),
        payment(10, source_file="emptied.csv"),
        payment(10, source_file="untouched.csv"),
    ]
    corrected_lines = [
        *map(line, ["99", "?", "10", "40", "10"]),
        line("7", supplier="", number=""),
    ]
    files = {
        "1/HMRC/old.csv": csv_bytes(line("30")),
        "2/HMRC/old.csv": csv_bytes(*corrected_lines),
        "3/HMRC/old.csv": b"not the agreed header",
        "3/HMRC/emptied.csv": csv_bytes(),
    }
    # The first payment is unlabelled, but is still matched to the first line with the same amount.
    reviews = [(id_, id_, f"Kind {id_}", NOON) for id_ in range(2, 10)]
    tables = {
        "payments": assign_payment_ids(payments),
        "spend_files": deliveries(files),
    }
    data_dir = create_data_dir(tmp_path / "data", category_reviews=reviews, **tables)
    assert rows(carry_reviews_forward(spark, data_dir, str(tmp_path))) == [
        (2, "Kind 2", "carried", "2/HMRC/old.csv", 5, 10, 10),
        (3, "Kind 3", "restated", "2/HMRC/old.csv", 1, 10, 99),
        (4, "Kind 4", "orphaned", "2/HMRC/old.csv", None, 30, None),
        (5, "Kind 5", "carried", "2/HMRC/old.csv", 4, 40, 40),
        (6, "Kind 6", "carried", "2/HMRC/old.csv", 6, 7, 7),
        (7, "Kind 7", "orphaned", "2/HMRC/old.csv", None, 10, None),
        (8, "Kind 8", "orphaned", "3/HMRC/emptied.csv", None, 10, None),
    ]
    carried_df = spark.read.parquet(str(tmp_path / "carried"))
    assert rows(carried_df, "record_no", "payment_id") == [
        (1, 3),
        (4, 5),
        (5, 2),
        (6, 6),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "orphaned")), "payment_id") == [
        (4,),
        (7,),
        (8,),
    ]
