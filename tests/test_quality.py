"""Data-quality jobs on small made-up records."""

from dimforge.plans.quality import profile_extract_columns
from tests.records import make_records


def test_profile_counts_values_as_delivered(spark):
    rows = [{"store_phone": v} for v in (None, "", "  ", " a", "a ", "a", "b", "\tb")]
    found = {r.column_name: tuple(r)[1:] for r in profile_extract_columns(make_records(spark, rows)).collect()}
    assert len(found) == 50
    assert found["store_phone"] == (8, 1, 2, 2, 3)
    assert found["store_name"] == (8, 0, 0, 0, 1)
    empty = profile_extract_columns(make_records(spark, rows).limit(0)).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, 0, 0, 0)} and len(empty) == 50
