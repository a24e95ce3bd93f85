"""Numbering of landed records."""

from dimforge.operators.dimensions import product_lookup
from dimforge.operators.facts import resolve_facts
from dimforge.plans.staging import stage
from dimforge.plans.storage import RunStore
from dimforge.plans.warehouse import load_run, refresh
from dimforge.sources.landing import build_raw_table
from tests.records import make_records


def test_numbers_follow_files_and_record_numbers(spark):
    # Whole files, one that landed twice, one with a gap and one whose gap hides a missing number.
    keys = [("b.csv", n) for n in (3, 1, 2)] + [("c.csv", n) for n in (1, 2, 1, 2)] + [("a.csv", n) for n in (4, 1)]
    keys += [("e.csv", n) for n in (5, 6)] + [("d.csv", n) for n in (None, 1, 3)]
    records = make_records(spark, [{"file_name": f, "record_no": n, "source_id": f"{f} {n}"} for f, n in keys])
    rows = sorted(build_raw_table(records.repartition(3), start=11).collect(), key=lambda r: r.raw_id)
    assert [r.raw_id for r in rows] == list(range(11, 11 + len(keys)))
    assert [(r.file_name, r.record_no) for r in rows] == sorted(keys, key=lambda k: (k[0], k[1] or 0))
    assert all(r.source_id == f"{r.file_name} {r.record_no}" for r in rows)


def test_records_of_whole_files_stay_where_they_lie(spark):
    raw = build_raw_table(make_records(spark, [{}, {}, {}]))
    plan = raw._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_sales_find_their_product_without_its_texts(spark, scratch):
    # Two products that differ only in which attribute the one value stands for.
    rows = [{"product_color": "mint", "product_size": None}, {"product_color": None, "product_size": "mint"}, {}]
    refresh(spark, make_records(spark, rows), scratch, fingerprint="x")
    tables = load_run(RunStore(spark, scratch).published_run())
    sold = tables["fact_sale"].join(tables["dim_product"], "product_id").orderBy("raw_id").select("product_color", "product_size").collect()
    assert [tuple(r) for r in sold] == [("mint", None), (None, "mint"), ("red", "S")]
    facts = resolve_facts(stage(tables["raw_mock_data"]), tables, product_lookup(tables["dim_product"], tables["dim_product_category"]))
    joins = [line for line in facts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert joins and not any("description" in line for line in joins)
