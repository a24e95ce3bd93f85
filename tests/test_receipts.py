"""Receipts rebuilt from small made-up records."""

from dimforge.plans.receipts import rebuild_receipts
from dimforge.plans.staging import stage
from tests.records import make_records


def test_runs_of_equal_records_become_receipts(spark):
    rows = [
        {},
        {"sale_quantity": None, "sale_total_price": "1.50"},
        {"record_no": 2, "sale_quantity": None, "sale_total_price": "1.50"},  # landed twice
        {"record_no": 3, "customer_email": "ANA@example.test"},  # other letter case: another receipt
        {"record_no": 4},  # the first customer again, but not consecutive
        {"record_no": 6},  # record 5 is missing
        {"record_no": 7, "customer_email": " ", "sale_quantity": None, "sale_total_price": ""},
        {"record_no": 8, "customer_email": None, "sale_quantity": None, "sale_total_price": None},
        {"record_no": 9, "file_name": "f2.csv"},
    ]
    found = rebuild_receipts(stage(make_records(spark, rows), keep=("file_name", "record_no"))).collect()
    got = {(r.file_name, r.first_record_no): (r.line_count, r.customer_email, r.units, r.receipt_total and float(r.receipt_total)) for r in found}
    assert got == {
        ("f1.csv", 1): (2, "ana@example.test", 2, 21.5),
        ("f1.csv", 3): (1, "ANA@example.test", 2, 20.0),
        ("f1.csv", 4): (1, "ana@example.test", 2, 20.0),
        ("f1.csv", 6): (1, "ana@example.test", 2, 20.0),
        ("f1.csv", 7): (2, None, None, None),
        ("f2.csv", 9): (1, "ana@example.test", 2, 20.0),
    }
