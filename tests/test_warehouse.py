"""Warehouse build on small made-up records with the odd cases of the model."""

import pytest

from dimforge.operators.dimensions import ConflictingAttributes
from dimforge.plans import audit
from dimforge.plans.storage import RunStore
from dimforge.plans.warehouse import load_run, refresh
from tests.records import make_records


def build(spark, rows, root, fp="t"):
    counts = {r["table_name"]: r["row_count"] for r in refresh(spark, make_records(spark, rows), root, fingerprint=fp).collect()}
    return counts, load_run(RunStore(spark, root).published_run())


def test_odd_rows(spark, scratch):
    rows = [
        {},  # 1: complete
        {},  # 2: identical copy of 1 (its own record number)
        {"customer_email": " "},  # 3: blank customer email -> dropped
        {"customer_email": "ANA@example.test", "customer_pet_type": None, "customer_pet_breed": "Dog"},  # 4: case variant
        {"customer_email": "x@example.test", "customer_pet_type": "Dog", "customer_pet_breed": None},  # 5
        {"product_category": None, "pet_category": None},  # 6: no category -> no product, no fact
        {"pet_category": None},  # 7: NULL pet category stays
        {"product_price": "12.00"},  # 8: same product, other price
        {"product_quantity": "9"},  # 9: other stock level -> other product
        {"customer_email": "y@example.test", "customer_country": None, "customer_postal_code": None,
         "customer_pet_type": None, "customer_pet_breed": None},  # 10: no place, no pet
        {"sale_total_price": "999.00", "sale_date": None},  # 11: total kept as given, NULL date kept
    ]
    counts, t = build(spark, rows, scratch)
    assert counts["raw_mock_data"] == 11
    assert counts["fact_sale"] == 9
    assert counts["dim_customer"] == 4
    assert counts["dim_pet"] == 3  # (Dog, Collie), (NULL, Dog), (Dog, NULL)
    assert counts["dim_product_category"] == 2
    assert counts["dim_product"] == 3  # (Toys, Dogs) stock 5, (Toys, NULL) stock 5, (Toys, Dogs) stock 9
    facts = {r["raw_id"]: r for r in t["fact_sale"].collect()}
    assert sorted(facts) == [1, 2, 4, 5, 7, 8, 9, 10, 11]
    assert [facts[k]["sale_id"] for k in sorted(facts)] == list(range(1, 10))
    assert str(facts[11]["sale_total_price"]) == "999.00" and facts[11]["sale_date"] is None
    assert facts[8]["product_id"] == facts[1]["product_id"] and str(facts[8]["unit_price"]) == "12.00"
    assert facts[9]["product_id"] != facts[1]["product_id"]
    no_place = t["dim_customer"].filter("email = 'y@example.test'").collect()[0]
    assert no_place["location_id"] is None and no_place["pet_id"] is None
    dropped = {r["raw_id"]: r for r in audit.dropped_sales(t).collect()}
    assert sorted(dropped) == [3, 6]
    assert dropped[3]["no_customer_email"] and dropped[6]["no_category"]
    assert counts["fact_sale"] + len(dropped) == counts["raw_mock_data"]


def test_customer_and_seller_in_same_place_are_two_locations(spark, scratch):
    counts, t = build(spark, [{"seller_country": "Arvania", "seller_postal_code": "00123"}], scratch)
    roles = sorted(r["location_role"] for r in t["dim_location"].filter("postal_code = '00123'").collect())
    assert roles == ["customer", "seller"]


def test_conflicting_email_fails_and_keeps_previous_run(spark, scratch):
    counts, _ = build(spark, [{}], scratch, fp="a")
    before = RunStore(spark, scratch).published_run().run_id
    with pytest.raises(ConflictingAttributes):
        build(spark, [{}, {"customer_age": "35"}], scratch, fp="b")
    assert RunStore(spark, scratch).published_run().run_id == before


def test_checks_are_clean_on_a_valid_build(spark, scratch):
    _, t = build(spark, [{}, {"customer_email": "z@example.test"}], scratch)
    assert audit.check_primary_keys(t).count() == 0
    assert audit.check_unique_emails(t).count() == 0
    assert all(r["null_rows"] == 0 for r in audit.check_required_columns(t).collect())
    fk = audit.check_foreign_keys(t).collect()
    assert len(fk) == 12 and all(r["orphan_rows"] == 0 for r in fk)


def test_checks_find_planted_violations(spark, scratch):
    _, t = build(spark, [{}], scratch)
    broken = dict(t)
    broken["fact_sale"] = t["fact_sale"].unionByName(t["fact_sale"].selectExpr(
        *[c if c != "store_id" else "store_id + 100 AS store_id" for c in t["fact_sale"].columns]))
    pk = audit.check_primary_keys(broken).collect()
    assert [(r["table_name"], r["problem"], r["occurrences"]) for r in pk] == [("fact_sale", "repeated_key", 2)]
    orphans = {(r["child_table"], r["child_column"]): r["orphan_rows"] for r in audit.check_foreign_keys(broken).collect()}
    assert orphans[("fact_sale", "store_id")] == 1
    uniq = audit.check_unique_emails(broken).collect()
    assert [(r["table_name"], r["column_name"]) for r in uniq] == [("fact_sale", "raw_id")]


def test_resume_after_stop_publishes_one_complete_run(spark, scratch):
    rows = [{}, {"customer_email": "q@example.test", "product_quantity": "3"}, {"store_email": None}]
    records = make_records(spark, rows)

    class Stop(Exception):
        pass

    def stop_at_store(name):
        if name == "dim_store":
            raise Stop()

    with pytest.raises(Stop):
        refresh(spark, records, scratch, fingerprint="same", on_table=stop_at_store)
    assert RunStore(spark, scratch).published_run() is None
    counts = refresh(spark, records, scratch, fingerprint="same").collect()
    runs = RunStore(spark, scratch).run_ids()
    assert len(runs) == 1  # the stopped run was resumed, not duplicated
    fresh_root = scratch + "-fresh"
    expected = refresh(spark, records, fresh_root, fingerprint="same").collect()
    assert [tuple(r) for r in counts] == [tuple(r) for r in expected]
    a = load_run(RunStore(spark, scratch).published_run())
    b = load_run(RunStore(spark, fresh_root).published_run())
    for name in a:
        cols = [c for c in a[name].columns if c != "sale_year"]
        assert sorted(map(tuple, a[name].select(*cols).collect()), key=str) == sorted(
            map(tuple, b[name].select(*cols).collect()), key=str
        )


def test_views_answer_sql(spark, scratch):
    from dimforge.plans.warehouse import register_views

    _, t = build(spark, [{}, {}, {"pet_category": None}], scratch)
    register_views(t, prefix="w_")
    rows = spark.sql(
        "SELECT pc.pet_category, count(*) AS n FROM w_fact_sale f JOIN w_dim_product p USING (product_id) "
        "JOIN w_dim_product_category pc USING (category_id) GROUP BY pc.pet_category ORDER BY n DESC"
    ).collect()
    assert [(r[0], r[1]) for r in rows] == [("Dogs", 2), (None, 1)]
