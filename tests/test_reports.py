"""Every report against plain Python over the same records.

The records are made up: they hold NULLs, ties, copies, a web shop, products
without a pet category and sales without a date or a total.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

import pytest

from dimforge.model import EXPORT_FIELDS, UNUSED_ID_FIELDS
from dimforge.plans import reports
from dimforge.plans.staging import stage
from dimforge.plans.storage import RunStore
from dimforge.plans.warehouse import load_run, refresh
from tests.conftest import new_folder
from tests.records import make_records


def made_up_records() -> list[dict]:
    customers = [
        {"customer_email": "ana@example.test"},
        {"customer_email": "ben@example.test", "customer_age": "39", "customer_country": None, "customer_postal_code": None, "customer_pet_breed": None},
        {"customer_email": "cy@example.test", "customer_age": None, "customer_country": "Borland", "customer_pet_type": None, "customer_pet_breed": None},
        {"customer_email": "di@example.test", "customer_age": "40", "customer_pet_type": "Cat", "customer_pet_breed": "Manx"},
    ]
    products = [
        {},
        {"product_name": "Ball", "pet_category": "Cats", "product_rating": "3", "product_expiry_date": "1/31/2021"},
        {"product_name": "Ball", "pet_category": "Cats", "product_quantity": "8", "product_rating": None, "product_description": None},
        {"product_name": "Net", "product_category": "Tools", "pet_category": None, "product_rating": "2.5"},
        {"product_name": "Apple", "product_category": None, "pet_category": "Fish", "product_expiry_date": None},
    ]
    stores = [{}, {"store_email": "web@store.test", "store_state": None, "store_city": "Web", "store_country": "Borland"}]
    suppliers = [{}, {"supplier_email": "z@supply.test", "supplier_name": "Zed", "supplier_city": None, "supplier_country": None}]
    days = ["1/5/2021", "01/05/2021", "2/1/2021", None, "2/28/2021", "3/1/2021", "1/15/2022", "12/31/2022", "1/1/2023"]
    totals = ["10.00", "20.5", None, "0.005", "10", "19.99"]
    rows = []
    for i in range(60):
        row = customers[(i * 7 // 3) % 4] | products[(i * 3 + i // 7) % 5] | stores[i % 3 == 0] | suppliers[i % 4 == 1]
        row |= {"sale_date": days[i % 9], "sale_total_price": totals[i % 6], "sale_quantity": None if i % 11 == 0 else str(i % 4)}
        row |= {"seller_email": f"s{i % 5}@shop.test", "product_price": f"{i % 7}.125"}
        rows.append(row)
    rows += [rows[3], rows[3], rows[4] | {"customer_email": " "}, rows[5] | {"product_name": None}]
    # Someone who never bought anything, and a product nobody bought.
    rows.append(customers[0] | {"customer_email": "eve@example.test", "product_name": "Unsold", "seller_email": None})
    return rows


@pytest.fixture(scope="module")
def warehouse(spark):
    root = new_folder(spark)
    refresh(spark, make_records(spark, made_up_records()), root, fingerprint="reports")
    return load_run(RunStore(spark, root).published_run())


@pytest.fixture(scope="module")
def staged(warehouse):
    """All staged rows, and those of them that are sales, as dicts."""
    rows = [r.asDict() for r in stage(warehouse["raw_mock_data"]).orderBy("raw_id").collect()]
    needed = ("customer_email", "seller_email", "store_email", "supplier_email", "product_name")
    sales = [r for r in rows if all(r[c] for c in needed) and (r["product_category"] or r["pet_category"])]
    for number, row in enumerate(sales, 1):
        row["sale_id"] = number
    return rows, sales


def grouped(rows, *columns):
    """Rows by their values of ``columns``, each a name or a function."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(c(row) if callable(c) else row[c] for c in columns)].append(row)
    return groups


def total(rows, column="sale_total_price"):
    values = [r[column] for r in rows if r[column] is not None]
    return sum(values) if values else None


def values(rows, column):
    return {r[column] for r in rows if r[column] is not None}


def check(found, expected):
    found = [tuple(r) for r in found.collect()]
    key = lambda row: tuple((v is not None, str(v)) for v in row)
    assert sorted(found, key=key) == sorted(expected, key=key)


def dated(sales):
    return [s for s in sales if s["sale_date"]]


def month(row):
    return row["sale_date"] and row["sale_date"].replace(day=1)


CATEGORY = ("product_category", "pet_category")
PRODUCT = ("product_name", *CATEGORY, *[f for f in EXPORT_FIELDS if f.startswith("product_") and f not in ("product_name", "product_category", "product_price")])


def test_flagship_and_counts(warehouse, staged):
    rows, sales = staged
    groups = [(key[0], len(g), total(g)) for key, g in grouped(sales, "pet_category").items()]
    ordered = sorted(groups, key=lambda g: (g[2] is not None, -(g[2] or 0), g[0] is None, g[0]))
    found = [tuple(r) for r in reports.revenue_by_pet_category(warehouse).collect()]
    assert found == [(*g, i) for i, g in enumerate(ordered, 1)]
    counts = {r.table_name: r.row_count for r in reports.table_row_counts(warehouse).collect()}
    assert (counts["raw_mock_data"], counts["fact_sale"]) == (len(rows), len(sales))
    assert counts["dim_customer"] == 5 and counts["dim_seller"] == 5 and counts["dim_store"] == 2
    assert [r.sort_order for r in reports.table_row_counts(warehouse).collect()] == list(range(1, 11))
    check(reports.sales_count(warehouse), [(len(sales),)])


def test_flagship_order_of_ties_and_nulls(spark, scratch):
    rows = [
        {"pet_category": "Dogs"}, {"pet_category": "Cats"}, {"pet_category": None}, {"pet_category": "Fish", "sale_total_price": None},
        {"pet_category": "birds", "sale_total_price": "20.005"}, {"pet_category": "Birds", "sale_total_price": "5"},
    ]
    refresh(spark, make_records(spark, rows), scratch, fingerprint="ties")
    found = reports.revenue_by_pet_category(load_run(RunStore(spark, scratch).published_run())).collect()
    assert [(r.position, r.pet_category, r.revenue) for r in found] == [
        (1, "Fish", None), (2, "birds", Decimal("20.01")), (3, "Cats", Decimal("20.00")), (4, "Dogs", Decimal("20.00")),
        (5, None, Decimal("20.00")), (6, "Birds", Decimal("5.00")),
    ]


def test_revenue_cuts(warehouse, staged):
    sales = staged[1]
    check(reports.revenue_by_category(warehouse), [(*k, len(g), total(g, "sale_quantity"), total(g)) for k, g in grouped(sales, *CATEGORY).items()])
    band = lambda r: r["customer_age"] and r["customer_age"] // 10 * 10
    buyers = lambda g: len(values(g, "customer_email"))
    check(reports.revenue_by_customer_age_band(warehouse), [(*k, buyers(g), len(g), total(g)) for k, g in grouped(sales, band).items()])
    check(reports.revenue_by_customer_country(warehouse), [(*k, buyers(g), len(g), total(g)) for k, g in grouped(sales, "customer_country").items()])
    places = grouped(sales, "store_country", "store_city", "store_state")
    check(reports.revenue_by_store_location(warehouse), [(*k, len(values(g, "store_email")), len(g), total(g)) for k, g in places.items()])
    suppliers = grouped(sales, "supplier_email", "supplier_name")
    check(reports.revenue_by_supplier(warehouse), [(*k, len(g), total(g, "sale_quantity"), len(grouped(g, *PRODUCT)), total(g)) for k, g in suppliers.items()])
    for report, columns in (
        (reports.supplier_to_store_country_flows, ("supplier_country", "store_country")),
        (reports.pet_type_vs_pet_category, ("customer_pet_type", "pet_category")),
        (reports.monthly_revenue_by_pet_category, (month, "pet_category")),
    ):
        check(report(warehouse), [(*k, len(g), total(g)) for k, g in grouped(sales, *columns).items()])
    rolled = [("pair", *k, len(g), total(g)) for k, g in grouped(sales, *CATEGORY).items()]
    rolled += [("pet_category", None, *k, len(g), total(g)) for k, g in grouped(sales, "pet_category").items()]
    check(reports.revenue_rollup_by_category(warehouse), [*rolled, ("total", None, None, len(sales), total(sales))])
    yearly = {k: total(g) for k, g in grouped(dated(sales), lambda r: r["sale_date"].year, "pet_category").items()}
    growth = []
    for (year, pet), revenue in yearly.items():
        before = yearly.get((year - 1, pet))
        growth.append((year, pet, revenue, before, float(round((revenue - before) / before, 6)) if before and revenue is not None else None))
    check(reports.yearly_pet_category_growth(warehouse).selectExpr("year", "pet_category", "revenue", "prev_revenue", "round(growth, 6)"), growth)


def test_customer_reports(warehouse, staged):
    rows, sales = staged
    people = {r["customer_email"]: r for r in rows if r["customer_email"]}
    bought = values(sales, "customer_email")
    pets = grouped(people.values(), "customer_pet_type", "customer_pet_breed")
    check(reports.customers_by_pet(warehouse), [(*k, len(g), sum(p["customer_email"] in bought for p in g)) for k, g in pets.items()])

    by_customer = {k[0]: g for k, g in grouped(sales, "customer_email").items()}
    day = lambda g, pick: pick(values(g, "sale_date"), default=None)
    value = []
    for email, g in by_customer.items():
        priced = [s for s in g if s["sale_total_price"] is not None]
        value.append((email, len(g), total(g), round(float(total(g)) / len(priced), 6) if priced else None, day(g, min), day(g, max)))
    lifetime = reports.customer_lifetime_value(warehouse)
    check(lifetime.selectExpr("email", "sales_count", "revenue", "round(avg_sale, 6)", "first_sale", "last_sale"), value)

    newest = max(s["sale_date"] for s in dated(sales))
    facts = {e: (day(g, max), len(g), total(g) or Decimal(0)) for e, g in by_customer.items()}
    age = {e: (newest - last).days if last else None for e, (last, *_) in facts.items()}
    worse = lambda mine, all_values: 1 + 5 * sum(v < mine for v in all_values) // len(facts)
    recency = lambda e: float("-inf") if age[e] is None else -age[e]
    check(reports.customer_rfm_scores(warehouse), [
        (e, last, age[e], n, money, worse(recency(e), map(recency, facts)), worse(n, [f[1] for f in facts.values()]), worse(money, [f[2] for f in facts.values()]))
        for e, (last, n, money) in facts.items()
    ])

    gaps, months = [], {}
    for email, g in by_customer.items():
        days = sorted(values(g, "sale_date"))
        steps = [(b - a).days for a, b in zip(days, days[1:])]
        if steps:
            gaps.append((email, len(days), days[0], days[-1], round(fmean(steps), 6), max(steps)))
        months[email] = sorted({d.replace(day=1) for d in days})
    found = reports.repeat_purchase_gaps(warehouse)
    check(found.selectExpr("email", "purchase_days", "first_purchase", "last_purchase", "round(mean_gap_days, 6)", "max_gap_days"), gaps)
    cohorts = defaultdict(list)
    for m in months.values():
        cohorts[m[0]].append(m)
    active = defaultdict(int)
    for first, members in cohorts.items():
        for m in (m for member in members for m in member):
            active[first, (m.year - first.year) * 12 + m.month - first.month] += 1
    check(reports.monthly_cohort_retention(warehouse), [(f, o, len(cohorts[f]), n, n / len(cohorts[f])) for (f, o), n in active.items()])

    history = ("sale_id", "sale_date", "product_name", "pet_category", "sale_quantity", "product_price", "sale_total_price")
    check(reports.customer_purchase_history(warehouse, " ben@example.test "), [tuple(s[c] for c in history) for s in by_customer["ben@example.test"]])
    check(reports.customer_purchase_history(warehouse, "nobody@example.test"), [])


def test_seller_and_store_reports(warehouse, staged):
    sales = staged[1]
    sellers = grouped(sales, "seller_email")
    revenue = {k[0]: total(g) for k, g in sellers.items()}
    rank = lambda mine: 1 + sum(r is not None and (mine is None or r > mine) for r in revenue.values())
    check(reports.seller_performance(warehouse), [
        (*k, len(g), total(g), len(values(g, "store_email")), len(values(g, "customer_email")), min(values(g, "sale_date")), max(values(g, "sale_date")), rank(total(g)))
        for k, g in sellers.items()
    ])
    rolling = []
    for (store,), g in grouped(dated(sales), "store_email").items():
        for day in values(g, "sale_date"):
            recent = [s for s in g if 0 <= (day - s["sale_date"]).days < 28]
            rolling.append((store, day, len(recent), total(recent)))
    check(reports.rolling_28_day_store_revenue(warehouse), rolling)
    start, end = dt.date(2021, 2, 1), dt.date(2022, 12, 31)
    days = grouped([s for s in dated(sales) if start <= s["sale_date"] <= end], "sale_date")
    check(reports.daily_sales_in_range(warehouse, str(start), str(end)), [(*k, len(g), total(g, "sale_quantity"), total(g)) for k, g in days.items()])


def test_product_reports(warehouse, staged):
    rows, sales = staged
    day = lambda g, pick: pick(values(g, "sale_date"), default=None)
    names = grouped(sales, "product_name", *CATEGORY)
    check(reports.product_sales_summary(warehouse), [(*k, len(g), total(g, "sale_quantity"), total(g), day(g, min), day(g, max)) for k, g in names.items()])
    top = []
    for (pet,), g in grouped(sales, "pet_category").items():
        best = sorted(((-(total(p) or 0), name[0]) for name, p in grouped(g, "product_name").items()))[:1]
        top += [(pet, i, name, -money) for i, (money, name) in enumerate(best, 1)]
    check(reports.top_products_per_pet_category(warehouse, k=1), top)

    products = [g[0] for g in grouped([r for r in rows if r["product_name"] and (r["product_category"] or r["pet_category"])], *PRODUCT).values()]
    rated = []
    for key, g in grouped(products, *CATEGORY).items():
        ratings = [p["product_rating"] for p in g if p["product_rating"] is not None]
        rated.append((*key, len(g), len(ratings), round(float(fmean(ratings)), 6) if ratings else None, min(ratings, default=None), max(ratings, default=None)))
    found = reports.product_rating_by_category(warehouse)
    check(found.selectExpr("category_name", "pet_category", "products", "rated", "round(avg_rating, 6)", "min_rating", "max_rating"), rated)
    check(reports.product_variants(warehouse), [
        (*k, len(g), len(values(g, "product_quantity")), len(grouped(g, *CATEGORY)), len(values(g, "product_description"))) for k, g in grouped(products, "product_name").items()
    ])
    late = [s for s in dated(sales) if s["product_expiry_date"] and s["sale_date"] > s["product_expiry_date"]]
    check(reports.expired_product_sales(warehouse), [
        (s["sale_id"], s["sale_date"], s["product_name"], s["product_expiry_date"], (s["sale_date"] - s["product_expiry_date"]).days) for s in late
    ])
    assert late


def test_flat_sales_equal_their_records(warehouse, staged):
    fields = [f for f in EXPORT_FIELDS if f not in UNUSED_ID_FIELDS]
    check(reports.flat_sales(warehouse), [(s["sale_id"], s["raw_id"], *[s[f] for f in fields]) for s in staged[1]])
    assert staged[1][0]["product_price"] == Decimal("0.125").quantize(Decimal("0.01"), ROUND_HALF_UP)
