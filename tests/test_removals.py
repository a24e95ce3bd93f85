"""Removing requested records and surplus copies from a published warehouse."""

from dimforge.plans import audit
from dimforge.plans.storage import RunStore
from dimforge.plans.warehouse import load_run, refresh
from tests.records import make_records


def rows_of(run, table, *columns):
    return sorted(map(tuple, run.read(table).select(*columns).collect()))


def test_removals_and_double_landings(spark, scratch):
    rows = [{}, {"sale_date": "1/1/2020"}, {"sale_total_price": None}, {"customer_email": None}]
    records = make_records(spark, rows, "a.csv")
    landed = records.unionByName(records).unionByName(make_records(spark, [{}, {}], "b.csv"))
    refresh(spark, landed, scratch, fingerprint="base")
    base = RunStore(spark, scratch).published_run()
    raw = {r.raw_id: (r.file_name, r.record_no) for r in base.read("raw_mock_data").collect()}

    asked = [(1, "a.csv", 2), (2, "a.csv", 2), (3, "a.csv", 4), (4, "c.csv", 1), (5, "b.csv", 1)]
    requests = spark.createDataFrame(asked, "request_id long, file_name string, record_no long")
    found = audit.apply_removals(spark, base, requests, scratch + "/less", "r")
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2), (2, 2, 2), (3, 2, 0), (4, 0, 0), (5, 1, 1)]
    less = RunStore(spark, scratch + "/less").published_run()
    wanted = {place for _, *place in map(tuple, asked) for place in [tuple(place)]}
    assert rows_of(less, "raw_mock_data", "raw_id") == [(i,) for i in sorted(raw) if raw[i] not in wanted]
    facts = rows_of(base, "fact_sale", "sale_id", "raw_id", "sale_year")
    assert rows_of(less, "fact_sale", "sale_id", "raw_id", "sale_year") == [f for f in facts if raw[f[1]] not in wanted]
    assert load_run(less).keys() == load_run(base).keys()

    once = audit.undo_double_landings(spark, base, scratch + "/once", "o")
    assert [(r.file_name, r.removed_raw_rows, r.removed_facts, str(r.removed_revenue)) for r in once.collect()] == [("a.csv", 4, 3, "40.00")]
    cleaned = RunStore(spark, scratch + "/once").published_run()
    first = {place: min(i for i in raw if raw[i] == place) for place in raw.values()}
    assert rows_of(cleaned, "raw_mock_data", "raw_id") == sorted((i,) for i in first.values())
    assert audit.undo_double_landings(spark, cleaned, scratch + "/twice", "t").collect() == []
