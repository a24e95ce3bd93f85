"""Building the warehouse by delivery day takes waiting days together and gives the keys of one merge per day."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame

from dimforge.operators.dimensions import ConflictingAttributes
from dimforge.plans.incremental import incremental_refresh
from dimforge.plans.storage import RunStore
from tests.records import make_records


def deliver(spark, days):
    """One file per day; the later it comes, the smaller its name."""
    names = [f"{9 - day}.csv" for day in range(1, len(days) + 1)]
    records = reduce(DataFrame.unionByName, [make_records(spark, rows, name) for rows, name in zip(days, names, strict=True)])
    sent = [(name, f"2024-01-0{day} 10:00:00") for day, name in enumerate(names, start=1)]
    deliveries = spark.createDataFrame(sent, "file_name string, delivered_at string")
    return records, deliveries.withColumn("delivered_at", deliveries.delivered_at.cast("timestamp"))


def customer(name, age="34"):
    return {"customer_email": f"{name}@example.test", "customer_age": age}


def test_waiting_days_are_merged_together_with_the_keys_of_single_merges(spark, scratch):
    days = [[customer("m")], [customer("z"), customer("y")], [customer("a"), customer("z", "50")], [customer("a", "60"), customer("b")]]
    finished = []
    records, deliveries = deliver(spark, days)
    counts = incremental_refresh(spark, records, deliveries, scratch, "in", on_batch=finished.append)
    assert {r.table_name: r.row_count for r in counts.collect()}["fact_sale"] == 7
    store = RunStore(spark, scratch)
    run = store.published_run()
    assert finished == [1, 2, 3, 4] and len(store.run_ids()) == 2
    # New members follow those of earlier days, and keep the attributes of their first day.
    members = sorted((r.customer_id, r.email[0], r.age) for r in run.read("dim_customer").collect())
    assert members == [(1, "m", 34), (2, "y", 34), (3, "z", 34), (4, "a", 34), (5, "b", 34)]
    raw = sorted((r.raw_id, r.file_name, r.record_no) for r in run.read("raw_mock_data").collect())
    assert [r[1:] for r in raw] == [("8.csv", 1), ("7.csv", 1), ("7.csv", 2), ("6.csv", 1), ("6.csv", 2), ("5.csv", 1), ("5.csv", 2)]
    assert [r[0] for r in raw] == list(range(1, 8))


def test_days_before_a_bad_one_are_published(spark, scratch):
    records, deliveries = deliver(spark, [[customer("m")], [customer("z")], [customer("a"), customer("a", "60")]])
    with pytest.raises(ConflictingAttributes):
        incremental_refresh(spark, records, deliveries, scratch, "in")
    emails = {r.email[0] for r in RunStore(spark, scratch).published_run().read("dim_customer").collect()}
    assert emails == {"m", "z"}
