"""Baskets, recency and forecasts on small made-up facts."""

import datetime as dt

from dimforge.plans import analytics


def tables(spark, sales):
    """Warehouse tables for (customer_id, sale_date, product_id, units); product 1 is called P1."""
    facts = "customer_id long, sale_date date, product_id long, sale_quantity int, sale_total_price decimal(10,2)"
    return {
        "fact_sale": spark.createDataFrame([(*s, None) for s in sales], facts),
        "dim_product": spark.range(1, 5).selectExpr("id AS product_id", "concat('P', id) AS product_name", "1L AS category_id", "date'2030-01-01' AS product_expiry_date"),
        "dim_product_category": spark.sql("SELECT 1L AS category_id, 'Toys' AS category_name, 'Dogs' AS pet_category"),
    }


def test_pairs_need_enough_baskets(spark):
    day = dt.date(2024, 1, 1)
    sales = [(c, day, p, 1) for c in (1, 2, 3) for p in (1, 2, 2, 3)] + [(4, day, 1, 1), (4, day, 4, 1), (5, None, 1, 1), (5, None, 2, 1)]
    pairs = {tuple(r) for r in analytics.frequent_product_pairs(tables(spark, sales)).collect()}
    assert pairs == {("P1", "P2", 3), ("P1", "P3", 3), ("P2", "P3", 3)}


def test_one_basket_gives_no_pairs(spark):
    sales = [(1, dt.date(2024, 1, 1), p, 1) for p in (1, 2, 3)]
    assert analytics.frequent_product_pairs(tables(spark, sales)).collect() == []


def test_undated_buyers_are_least_recent(spark):
    sales = [(1, dt.date(2024, 1, 1), 1, 1), (2, dt.date(2024, 1, 31), 1, 1), (3, None, 1, 1)]
    found = {r["customer_id"]: r["recency_days"] for r in analytics.customer_features(tables(spark, sales)).collect()}
    assert found == {1: 30, 2: 0, 3: 30}


def test_forecast_ignores_future_dates_and_unsettled_weeks(spark):
    monday = dt.date(2024, 1, 1)
    steady = [(1, monday + dt.timedelta(weeks=w), 1, 10) for w in range(8)]
    odd = [(1, monday + dt.timedelta(weeks=8), 1, 1), (1, dt.date(2042, 1, 1), 1, 1)]
    as_of = monday + dt.timedelta(weeks=9)
    found = analytics.weekly_demand_forecast(tables(spark, steady + odd), as_of=as_of).orderBy("horizon").collect()
    assert [r["week_start"] for r in found] == [monday + dt.timedelta(weeks=8 + h) for h in range(4)]
    assert all(abs(r["units_forecast"] - 10) < 1e-6 for r in found)
