"""Approximate and graph jobs checked against brute-force answers."""

import math

from pyspark.sql import functions as F

from dimforge.operators.components import connected_components
from dimforge.operators.sketches import heavy_hitters
from dimforge.plans import quality
from dimforge.plans.reports import facts_by_category
from dimforge.plans.staging import stage
from dimforge.plans.warehouse import published_tables


def test_heavy_hitters_error_bound(spark):
    rows = [("hot", 50)] * 40 + [(f"i{i}", (i % 13) + 1) for i in range(3000)] + [("warm", 7)] * 60
    df = spark.createDataFrame(rows, "item string, w int").repartition(6)
    k = 100
    est = {r["item"]: r["estimate"] for r in heavy_hitters(df, "item", "w", k=k, top=5).collect()}
    exact = {}
    for item, w in rows:
        exact[item] = exact.get(item, 0) + w
    total = sum(exact.values())
    assert "hot" in est and "warm" in est
    for item, e in est.items():
        assert exact[item] - total / (k + 1) - 1e-9 <= e <= exact[item]


def test_heavy_hitters_with_empty_partitions(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("a", 2)], "item string, w int").repartition(8)
    est = {r["item"]: r["estimate"] for r in heavy_hitters(df, "item", "w", k=10, top=5).collect()}
    assert est == {"a": 5.0, "b": 1.0}


def test_approx_jobs_within_bounds(spark, small_dir):
    t = published_tables(spark, small_dir)
    raw = t["raw_mock_data"]
    staged = stage(raw)
    exact = {r["customer_country"]: r["n"] for r in staged.groupBy("customer_country").agg(F.countDistinct("customer_email").alias("n")).collect()}
    est = {r["customer_country"]: r["customers_est"] for r in quality.approx_distinct_customers_by_country(raw).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.1 * n, 0.0)

    units = {r["product_name"]: r["u"] for r in staged.filter("product_name IS NOT NULL AND sale_quantity IS NOT NULL").groupBy("product_name").agg(F.sum("sale_quantity").alias("u")).collect()}
    total = sum(units.values())
    u20 = sorted(units.values(), reverse=True)[19]
    top = {r["product_name"]: r["units_est"] for r in quality.approx_top_products(raw).collect()}
    assert len(top) <= 20
    for name, e in top.items():
        assert abs(e - units[name]) <= 0.001 * total
    for name, u in units.items():
        if u > u20 + 0.002 * total:
            assert name in top

    facts = facts_by_category(t).filter("sale_total_price IS NOT NULL")
    values = {}
    for r in facts.select("pet_category", "sale_total_price").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in quality.approx_sale_total_quantiles(t).collect():
        vals = sorted(values[r["pet_category"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_sample_rate_per_stratum(spark, small_dir):
    t = published_tables(spark, small_dir)
    f = 0.2
    sample = quality.sample_facts_by_pet_category(t, fraction=f)
    got = {r[0]: r[1] for r in sample.groupBy("pet_category").count().collect()}
    sizes = {r[0]: r[1] for r in facts_by_category(t).groupBy("pet_category").count().collect()}
    assert sample.select("sale_id").distinct().count() == sample.count()
    for k, n in sizes.items():
        assert abs(got.get(k, 0) - f * n) <= 3 * math.sqrt(n * f * (1 - f)) + 1


def brute_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for m, k in pairs:
        find(m)
        if k is not None:
            by_key.setdefault(k, []).append(m)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for m in parent:
        groups.setdefault(find(m), []).append(m)
    return {m: min(g) for g in groups.values() for m in g}


def test_connected_components_match_union_find(spark):
    # A chain a-b-c-d through alternating keys, a star, and a loner.
    pairs = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("c", "k3"), ("d", "k3"),
             ("s1", "hub"), ("s2", "hub"), ("s3", "hub"), ("z", None)]
    df = spark.createDataFrame(pairs, "member string, key string")
    got = {r["member"]: r["component"] for r in connected_components(df).collect()}
    assert got == brute_components(pairs)


def test_identity_groups_on_data(spark, small_dir):
    t = published_tables(spark, small_dir)
    staged = stage(t["raw_mock_data"]).filter("customer_email IS NOT NULL")
    pairs = []
    for r in staged.select("customer_email", "customer_first_name", "customer_last_name", "customer_postal_code").collect():
        pairs.append((r[0], "m:" + r[0].lower()))
        if r[1] is not None and r[2] is not None and r[3] is not None:
            pairs.append((r[0], "p:" + "\x00".join(r[1:4])))
    expected = brute_components(pairs)
    got = {r["email"]: (r["group_id"], r["group_size"]) for r in quality.customer_identity_groups(t["raw_mock_data"]).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    sizes = {}
    for m, g in expected.items():
        sizes[g] = sizes.get(g, 0) + 1
    assert all(got[m][1] == sizes[g] for m, g in expected.items())
