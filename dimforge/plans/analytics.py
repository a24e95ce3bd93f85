"""Market-basket, segmentation, classification and forecasting jobs.

They run on Spark's aggregates and its own distributed algorithms (k-means,
logistic regression over hashed term frequencies) or, for the per-series
forecast, on a grouped pandas function whose groups are bounded by the
calendar span of one category pair's history.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.plans.reports import facts_by_category


def basket_items(tables: dict) -> DataFrame:
    """The distinct product names that each customer bought on each sale day."""
    facts = facts_by_category(tables).filter(F.col("sale_date").isNotNull() & F.col("product_name").isNotNull())
    return facts.select("customer_id", "sale_date", "product_name").distinct()


def frequent_product_pairs(tables: dict, min_baskets: int = 3) -> DataFrame:
    """Product-name pairs bought together in at least ``min_baskets`` baskets.

    A pair is never more frequent than its rarer name, so rare names leave
    before pairs are formed. What is left of a basket is one customer's
    shopping on one day; its pairs are summed before the shuffle.
    """
    items = basket_items(tables).checkpoint(eager=True)
    frequent = items.groupBy("product_name").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_baskets)
    baskets = items.join(frequent.select("product_name"), "product_name").groupBy("customer_id", "sale_date")
    names = baskets.agg(F.collect_list("product_name").alias("names")).filter(F.size("names") > 1)
    first = names.select("names", F.explode("names").alias("product_a"))
    pairs = first.select("product_a", F.explode(F.expr("filter(names, name -> name > product_a)")).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= min_baskets)


def customer_features(tables: dict) -> DataFrame:
    """Recency, frequency, monetary value and pet-category mix per buying customer.

    Customers without any dated sale count as the least recent buyers.
    """
    facts = facts_by_category(tables)
    earliest, latest = facts.agg(F.min("sale_date"), F.max("sale_date")).first()
    base = facts.groupBy("customer_id").agg(
        F.datediff(F.lit(latest).cast("date"), F.max("sale_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce(F.col("sale_total_price"), F.lit(0))).cast("double").alias("monetary"),
    )
    # The pivot needs the list of pet categories: read it from the category
    # dimension (a handful of animal groups), not from the facts.
    pets = [
        r[0]
        for r in tables["dim_product_category"].select(F.coalesce("pet_category", F.lit("(none)"))).distinct().collect()
    ]
    mix = (
        facts.withColumn("__pc", F.coalesce("pet_category", F.lit("(none)")))
        .groupBy("customer_id").pivot("__pc", sorted(pets)).count().na.fill(0)
    )
    share_cols = [F.col(f"`{p}`").cast("double").alias(f"share_{i}") for i, p in enumerate(sorted(pets))]
    feats = base.join(mix, "customer_id").select(
        "customer_id", "recency_days", "frequency", "monetary", *share_cols
    )
    for i in range(len(pets)):
        feats = feats.withColumn(f"share_{i}", F.col(f"share_{i}") / F.col("frequency"))
    return feats.na.fill({"recency_days": (latest - earliest).days if latest else 0})


def customer_segments_kmeans(tables: dict, k: int = 5, seed: int = 7) -> DataFrame:
    """k-means segments of buying customers on standardised RFM and pet-mix features."""
    feats = customer_features(tables).checkpoint(eager=True)
    inputs = [c for c in feats.columns if c != "customer_id"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=30),
    ])
    model = pipeline.fit(feats)
    scored = model.transform(feats)
    return scored.join(tables["dim_customer"].select("customer_id", "email"), "customer_id").select(
        "email", F.col("segment").cast("int"), F.col("recency_days").cast("int"), "frequency",
        F.col("monetary").cast("decimal(22,2)").alias("monetary"),
    )


def product_texts(tables: dict) -> DataFrame:
    products = tables["dim_product"].join(tables["dim_product_category"], "category_id")
    text = F.concat_ws(" ", "product_name", "category_name", "product_description")
    return products.select("product_id", "product_name", "category_name", "pet_category", text.alias("text"))


def pet_category_model(train: DataFrame):
    """Hashed TF-IDF of product text into a multinomial logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol="pet_category", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="\\W+", minTokenLength=2),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, family="multinomial"),
    ]).fit(train)


def pet_category_classifier(tables: dict) -> DataFrame:
    """Predicted pet category for every product; fills the ones that lack one."""
    texts = product_texts(tables).checkpoint(eager=True)
    train = texts.filter(F.col("pet_category").isNotNull())
    model = pet_category_model(train)
    labels = model.stages[0].labels
    scored = model.transform(texts)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_pet_category", labels=labels)
    out = to_label.transform(scored)
    confidence = F.array_max(vector_to_array("probability"))
    return out.select(
        "product_id", "product_name", "category_name", "pet_category", "predicted_pet_category",
        confidence.alias("confidence"),
        F.col("pet_category").isNull().alias("filled"),
        F.coalesce("pet_category", "predicted_pet_category").alias("pet_category_filled"),
    )


FORECAST_SCHEMA = (
    "category_name string, pet_category string, week_start date, horizon int, units_forecast double"
)


def _holt_forecast(horizon: int, alpha: float, beta: float, last_week):
    """Per-series forecaster; self-contained so tasks need no package import."""

    def run(pdf):
        import datetime as dt

        import pandas as pd

        pdf = pdf.sort_values("week_start")
        start, end = pdf["week_start"].iloc[0], last_week
        weeks = pd.date_range(start, end, freq="7D").date
        units = pdf.set_index("week_start")["units"].reindex(weeks, fill_value=0).astype(float).tolist()
        level, trend = units[0], 0.0
        for y in units[1:]:
            prev = level
            level = alpha * y + (1 - alpha) * (level + trend)
            trend = beta * (level - prev) + (1 - beta) * trend
        rows = []
        for h in range(1, horizon + 1):
            rows.append({
                "category_name": pdf["category_name"].iloc[0],
                "pet_category": pdf["pet_category"].iloc[0],
                "week_start": end + dt.timedelta(days=7 * h),
                "horizon": h,
                "units_forecast": max(level + h * trend, 0.0),
            })
        return pd.DataFrame(rows, columns=["category_name", "pet_category", "week_start", "horizon", "units_forecast"])

    return run


def weekly_units(tables: dict) -> DataFrame:
    """Units sold per category pair and week (weeks start on Monday)."""
    facts = facts_by_category(tables).filter(F.col("sale_date").isNotNull())
    return facts.groupBy("category_name", "pet_category", F.date_trunc("week", "sale_date").cast("date").alias("week_start")).agg(
        F.sum(F.coalesce("sale_quantity", F.lit(0))).cast("double").alias("units")
    )


def last_delivery_day(tables: dict, deliveries: DataFrame):
    """Day on which the newest of the landed files arrived; None if no landed file has a delivery."""
    landed = tables["raw_mock_data"].select("file_name").distinct()
    return deliveries.join(landed, "file_name", "left_semi").agg(F.to_date(F.max("delivered_at"))).first()[0]


def weekly_demand_forecast(
    tables: dict, horizon: int = 4, alpha: float = 0.3, beta: float = 0.1, *, as_of=None, settle_days: int = 7
) -> DataFrame:
    """Next ``horizon`` weeks of units per category pair by Holt's linear smoothing.

    Sales reach the warehouse up to ``settle_days`` after their date. With
    ``as_of``, the day of the newest delivery, only weeks that were complete
    by then count: later ones are still filling up or hold mistyped dates.
    Every series is forecast from the last counted week with sales in any
    series; weeks without sales count as zero. Each series is one group of at
    most one row per calendar week.
    """
    series = weekly_units(tables)
    if as_of is not None:
        series = series.filter(F.date_add("week_start", 7 + settle_days) <= F.lit(as_of))
    series = series.checkpoint(eager=True)
    last_week = series.agg(F.max("week_start")).first()[0]
    if last_week is None:
        return series.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    return series.groupBy("category_name", "pet_category").applyInPandas(
        _holt_forecast(horizon, alpha, beta, last_week), FORECAST_SCHEMA
    )
