"""Landing from CSV files on disk. The file contents are made up for the tests."""

import os

import pytest

from dimforge.model import EXPORT_FIELDS
from dimforge.sources.csv_files import land_csv_files

HEADER = ",".join(EXPORT_FIELDS)


def row(**values) -> str:
    return ",".join(values.get(f, str(i)) for i, f in enumerate(EXPORT_FIELDS))


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_list_order_duplicates_and_quoting(spark, scratch):
    a = write(scratch, "till export (1).csv", HEADER + "\n" + row(customer_first_name='"A, ""x"""', customer_last_name='""',
                                                                customer_age="", product_description='"l1\nl2"') + "\n" + row() + "\n")
    b = write(scratch, "till export.csv", HEADER + "\r\n" + row(source_id="9") + "\r\n")
    bad = write(scratch, "short.csv", HEADER + "\n" + row() + "\n" + ",".join(["x"] * 49) + "\n")
    raw, rejected = land_csv_files(spark, [b, a, b, bad])
    rows = sorted(raw.collect(), key=lambda r: r["raw_id"])
    assert [(r["raw_id"], r["file_name"], r["record_no"]) for r in rows] == [
        (1, "till export.csv", 1), (2, "till export (1).csv", 1), (3, "till export (1).csv", 2), (4, "till export.csv", 1)
    ]
    first = rows[1]
    assert first["customer_first_name"] == 'A, "x"'
    assert first["customer_last_name"] == ""
    assert first["customer_age"] is None
    assert first["product_description"] == "l1\nl2"
    assert rows[0]["source_id"] == "9"
    assert [(r["file_name"], r["first_bad_record"]) for r in rejected.collect()] == [("short.csv", 2)]


def test_missing_file_fails(spark, scratch):
    with pytest.raises(Exception):
        land_csv_files(spark, [os.path.join(scratch, "nope.csv")])[0].count()
