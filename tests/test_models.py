"""Learning jobs: held-out accuracy, segment shape and forecast shape."""

import os

from pyspark.sql import functions as F

from dimforge.plans import analytics
from dimforge.plans.warehouse import published_tables
from tests.conftest import data_root


def test_pet_category_classifier_held_out_accuracy(spark):
    # sf0.01 has about 480 labelled products: enough for a held-out quarter to be a stable measure.
    t = published_tables(spark, os.path.join(data_root(), "sf0.01"))
    texts = analytics.product_texts(t).filter(F.col("pet_category").isNotNull())
    train, test = texts.randomSplit([0.75, 0.25], seed=3)
    model = analytics.pet_category_model(train)
    labels = model.stages[0].labels
    scored = model.transform(test).collect()
    correct = sum(1 for r in scored if labels[int(r["prediction"])] == r["pet_category"])
    assert scored and correct / len(scored) >= 0.8


def test_classifier_fills_every_product(spark, small_dir):
    t = published_tables(spark, small_dir)
    out = analytics.pet_category_classifier(t)
    assert out.count() == t["dim_product"].count()
    assert out.filter("pet_category_filled IS NULL").count() == 0


def test_segments_and_forecast_shapes(spark, small_dir):
    t = published_tables(spark, small_dir)
    seg = analytics.customer_segments_kmeans(t, k=4)
    buyers = t["fact_sale"].select("customer_id").distinct().count()
    assert seg.count() == buyers
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(4))
    fc = analytics.weekly_demand_forecast(t, horizon=3)
    series = analytics.weekly_units(t).select("category_name", "pet_category").distinct().count()
    assert fc.count() == 3 * series
    assert fc.filter("units_forecast < 0").count() == 0
