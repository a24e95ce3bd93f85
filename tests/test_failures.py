"""A refused refresh tells every broken rule."""

from dimforge.plans.failures import FAILURES, try_refresh
from dimforge.plans.storage import RunStore
from tests.records import make_records


def test_all_broken_rules_are_reported(spark, scratch):
    assert try_refresh(spark, make_records(spark, [{}]), scratch, fingerprint="good").collect() == []
    published = RunStore(spark, scratch).published_run().run_id
    rows = [
        {}, {}, {"customer_age": "35"}, {"store_phone": None},
        {"customer_age": "forty", "sale_date": "2/30/2021"}, {"customer_age": " forty "}, {"sale_date": "02/30/2021", "supplier_phone": "other"},
        {"seller_email": None, "seller_first_name": "Cy"},
    ]
    found = try_refresh(spark, make_records(spark, rows), scratch, fingerprint="bad")
    assert sorted(map(tuple, found.collect())) == [
        ("type", "raw_mock_data", "customer_age", 1, 2),
        ("type", "raw_mock_data", "sale_date", 2, 2),
        ("unique", "dim_customer", "email", 1, 5),
        ("unique", "dim_store", "email", 1, 5),
    ]
    store = RunStore(spark, scratch)
    assert store.published_run().run_id == published
    assert store.start_run("bad").read(FAILURES).count() == 4
