"""Reports over one published warehouse run.

Every function takes the run's tables (a dict of DataFrames keyed by table
name, as :func:`dimforge.plans.warehouse.published_tables` returns them) and
returns a DataFrame. Revenue sums skip NULL totals and are NULL when nothing
was summed, as SQL ``SUM`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.model import CATEGORY_COLUMNS, ENTITIES, EXPORT_FIELDS, PET_COLUMNS, PRODUCT_ATTRIBUTES, TABLE_NAMES, UNUSED_ID_FIELDS
from dimforge.operators.keys import count_before


def _revenue(col: str = "sale_total_price") -> F.Column:
    return F.sum(col).cast("decimal(22,2)").alias("revenue")


def facts_by_category(t: dict) -> DataFrame:
    """Facts with their product's name, expiry date and category pair."""
    product = t["dim_product"].select("product_id", "product_name", "category_id", "product_expiry_date")
    category = t["dim_product_category"].select("category_id", "category_name", "pet_category")
    return t["fact_sale"].join(product, "product_id").join(category, "category_id")


# --- flagship and audit -----------------------------------------------------

def revenue_by_pet_category(t: dict) -> DataFrame:
    """Sales and revenue per pet category of the sold product, highest revenue first.

    ``position`` states the report order: revenue descending with NULL first,
    then pet category ascending with NULL last.
    """
    grouped = facts_by_category(t).groupBy("pet_category").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.round(F.sum("sale_total_price"), 2).alias("revenue"),
    )
    order = Window.orderBy(F.col("revenue").desc_nulls_first(), F.col("pet_category").asc_nulls_last())
    # One row per pet category: the report is small, so a global window is fine here.
    return grouped.select(
        "pet_category", "sales_count", "revenue", F.row_number().over(order).cast("int").alias("position")
    ).orderBy("position")


def table_row_counts(t: dict) -> DataFrame:
    """Row counts of the raw table and the nine warehouse tables, in model order."""
    frames = [
        t[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(i).cast("int").alias("sort_order"), F.lit(name).alias("table_name"), "row_count"
        )
        for i, name in enumerate(TABLE_NAMES, start=1)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("sort_order")


def sales_count(t: dict) -> DataFrame:
    return t["fact_sale"].agg(F.count(F.lit(1)).alias("sales_count"))


def flat_sales(t: dict) -> DataFrame:
    """One row per fact with everything its keys lead to, under the names of the export fields.

    Places, pets and categories join their members first, which are far fewer
    than sales. The small tables meet the facts before the wide ones, so most
    joins move narrow rows.
    """
    sales = t["fact_sale"].withColumnRenamed("unit_price", "product_price").drop("sale_year")
    for role in ("store", "supplier", "seller", "customer"):
        spec = ENTITIES[role]
        places = t["dim_location"].select("location_id", *[F.col(c).alias(s) for c, s in spec.location.place().items() if s])
        members = t[spec.table].join(places, "location_id", "left")
        if spec.link_pet:
            members = members.join(t["dim_pet"].select("pet_id", *[F.col(d).alias(s) for d, s in PET_COLUMNS]), "pet_id", "left")
            members = members.drop("pet_id")
        members = members.drop("location_id").withColumnsRenamed({d: s for d, s in spec.columns if s})
        sales = sales.join(members, spec.key)
    categories = t["dim_product_category"].select("category_id", *[F.col(d).alias(s) for d, s in CATEGORY_COLUMNS])
    products = t["dim_product"].withColumnsRenamed(dict(PRODUCT_ATTRIBUTES)).join(categories, "category_id")
    fields = [f for f in EXPORT_FIELDS if f not in UNUSED_ID_FIELDS]
    return sales.join(products, "product_id").select("sale_id", "raw_id", *fields)


# --- revenue cuts -------------------------------------------------------------

def revenue_by_category(t: dict) -> DataFrame:
    return facts_by_category(t).groupBy("category_name", "pet_category").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("sale_quantity").cast("bigint").alias("units"),
        _revenue(),
    )


def revenue_by_customer_age_band(t: dict) -> DataFrame:
    customers = t["dim_customer"].select("customer_id", "age")
    joined = t["fact_sale"].join(customers, "customer_id")
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return joined.groupBy(band.alias("age_band")).agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("sales_count"),
        _revenue(),
    )


def revenue_by_customer_country(t: dict) -> DataFrame:
    customers = t["dim_customer"].select("customer_id", "location_id")
    places = t["dim_location"].filter(F.col("location_role") == "customer").select("location_id", "country")
    joined = t["fact_sale"].join(customers, "customer_id").join(places, "location_id", "left")
    return joined.groupBy("country").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("sales_count"),
        _revenue(),
    )


def revenue_by_store_location(t: dict) -> DataFrame:
    stores = t["dim_store"].select("store_id", "location_id")
    places = t["dim_location"].filter(F.col("location_role") == "store").select(
        "location_id", "country", "city", "state"
    )
    joined = t["fact_sale"].join(stores, "store_id").join(places, "location_id", "left")
    return joined.groupBy("country", "city", "state").agg(
        F.countDistinct("store_id").alias("stores"),
        F.count(F.lit(1)).alias("sales_count"),
        _revenue(),
    )


def revenue_by_supplier(t: dict) -> DataFrame:
    suppliers = t["dim_supplier"].select("supplier_id", "email", "supplier_name")
    per_key = t["fact_sale"].groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("sale_quantity").cast("bigint").alias("units"),
        F.countDistinct("product_id").alias("products"),
        _revenue(),
    )
    return per_key.join(suppliers, "supplier_id").select(
        "email", "supplier_name", "sales_count", "units", "products", "revenue"
    )


def supplier_to_store_country_flows(t: dict) -> DataFrame:
    loc = t["dim_location"]
    sup_place = t["dim_supplier"].join(
        loc.filter(F.col("location_role") == "supplier").select("location_id", F.col("country").alias("supplier_country")),
        "location_id",
        "left",
    ).select("supplier_id", "supplier_country")
    store_place = t["dim_store"].join(
        loc.filter(F.col("location_role") == "store").select("location_id", F.col("country").alias("store_country")),
        "location_id",
        "left",
    ).select("store_id", "store_country")
    # Aggregate per (supplier, store) first: far fewer rows reach the place lookups.
    pairs = t["fact_sale"].groupBy("supplier_id", "store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sale_total_price").alias("r")
    )
    joined = pairs.join(sup_place, "supplier_id").join(store_place, "store_id")
    return joined.groupBy("supplier_country", "store_country").agg(
        F.sum("n").cast("bigint").alias("sales_count"), F.sum("r").cast("decimal(22,2)").alias("revenue")
    )


def pet_type_vs_pet_category(t: dict) -> DataFrame:
    customers = t["dim_customer"].select("customer_id", "pet_id")
    pets = t["dim_pet"].select("pet_id", "pet_type")
    joined = facts_by_category(t).join(customers, "customer_id").join(pets, "pet_id", "left")
    return joined.groupBy("pet_type", "pet_category").agg(F.count(F.lit(1)).alias("sales_count"), _revenue())


def monthly_revenue_by_pet_category(t: dict) -> DataFrame:
    month = F.trunc("sale_date", "month").alias("month")
    return facts_by_category(t).groupBy(month, "pet_category").agg(
        F.count(F.lit(1)).alias("sales_count"), _revenue()
    )


def revenue_rollup_by_category(t: dict) -> DataFrame:
    """Pair rows, pet-category subtotals and a grand total, told apart by ``level``."""
    rolled = facts_by_category(t).rollup("pet_category", "category_name").agg(
        F.count(F.lit(1)).alias("sales_count"),
        _revenue(),
        F.grouping_id().alias("__g"),
    )
    level = F.when(F.col("__g") == 0, "pair").when(F.col("__g") == 1, "pet_category").otherwise("total")
    return rolled.select(level.alias("level"), "category_name", "pet_category", "sales_count", "revenue")


def yearly_pet_category_growth(t: dict) -> DataFrame:
    yearly = (
        facts_by_category(t).filter(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), "pet_category")
        .agg(_revenue())
    )
    prev = yearly.select(
        (F.col("year") + 1).alias("__y"), F.col("pet_category").alias("__pc"), F.col("revenue").alias("prev_revenue")
    )
    joined = yearly.join(
        prev, (yearly["year"] == prev["__y"]) & yearly["pet_category"].eqNullSafe(prev["__pc"]), "left"
    )
    growth = F.when(
        F.col("revenue").isNotNull() & F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        ((F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")).cast("double"),
    )
    return joined.select(
        F.col("year").cast("int"), "pet_category", "revenue", "prev_revenue", growth.alias("growth")
    )


# --- customers ----------------------------------------------------------------

def customers_by_pet(t: dict) -> DataFrame:
    buyers = t["fact_sale"].select("customer_id").distinct().withColumn("__buyer", F.lit(1))
    customers = t["dim_customer"].select("customer_id", "pet_id").join(buyers, "customer_id", "left")
    per_pet = customers.groupBy("pet_id").agg(
        F.count(F.lit(1)).alias("customers"), F.count("__buyer").alias("buyers")
    )
    pets = t["dim_pet"].select("pet_id", "pet_type", "pet_breed")
    return per_pet.join(pets, "pet_id", "left").select("pet_type", "pet_breed", "customers", "buyers")


def customer_lifetime_value(t: dict) -> DataFrame:
    per_key = t["fact_sale"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales_count"),
        _revenue(),
        F.count("sale_total_price").alias("__priced"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    avg = F.when(F.col("__priced") > 0, F.col("revenue").cast("double") / F.col("__priced"))
    return per_key.join(t["dim_customer"].select("customer_id", "email"), "customer_id").select(
        "email", "sales_count", "revenue", avg.alias("avg_sale"), "first_sale", "last_sale"
    )


def customer_rfm_scores(t: dict) -> DataFrame:
    """Recency, frequency and monetary quintile scores per buying customer.

    A score is ``1 + floor(5 * c / n)`` where ``c`` counts customers with a
    worse value; those counts come from :func:`count_before`, never from a
    window over all customers.
    """
    facts = t["fact_sale"]
    latest = facts.agg(F.max("sale_date")).first()[0]
    per_key = facts.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce(F.col("sale_total_price"), F.lit(0))).cast("decimal(22,2)").alias("monetary"),
    )
    per_key = per_key.select(
        "customer_id",
        "last_sale",
        F.datediff(F.lit(latest).cast("date"), "last_sale").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    per_key = per_key.checkpoint(eager=True)
    n = per_key.count()
    scored = count_before(per_key, "frequency", "__cf")
    scored = count_before(scored, "monetary", "__cm")
    # NULL recency (no dated sale) counts as the largest, i.e. the worst.
    scored = count_before(scored, "recency_days", "__cr", descending=True, nulls_first=True)
    score = lambda c: (1 + F.floor(F.lit(5) * F.col(c) / F.lit(max(n, 1)))).cast("int")
    return scored.join(t["dim_customer"].select("customer_id", "email"), "customer_id").select(
        "email",
        "last_sale",
        "recency_days",
        "frequency",
        "monetary",
        score("__cr").alias("r_score"),
        score("__cf").alias("f_score"),
        score("__cm").alias("m_score"),
    )


def repeat_purchase_gaps(t: dict) -> DataFrame:
    days = t["fact_sale"].filter(F.col("sale_date").isNotNull()).select("customer_id", "sale_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("sale_date")
    gaps = days.withColumn("__gap", F.datediff("sale_date", F.lag("sale_date").over(w)))
    per_key = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("sale_date").alias("first_purchase"),
        F.max("sale_date").alias("last_purchase"),
        F.max("__gap").cast("int").alias("max_gap_days"),
    ).filter("purchase_days >= 2")
    mean_gap = F.datediff("last_purchase", "first_purchase") / (F.col("purchase_days") - 1)
    return per_key.join(t["dim_customer"].select("customer_id", "email"), "customer_id").select(
        "email", "purchase_days", "first_purchase", "last_purchase",
        mean_gap.cast("double").alias("mean_gap_days"), "max_gap_days",
    )


def monthly_cohort_retention(t: dict) -> DataFrame:
    months = (
        t["fact_sale"].filter(F.col("sale_date").isNotNull())
        .select("customer_id", F.trunc("sale_date", "month").alias("month"))
        .distinct()
    )
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(firsts, "customer_id")
        .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def customer_purchase_history(t: dict, email: str) -> DataFrame:
    """Every fact of one customer, found by exact email (outer spaces of the argument removed)."""
    wanted = email.strip(" ")
    # Email is unique in the dimension: resolve it to at most one key first, so
    # the fact scan gets a literal key filter (row-group statistics, bloom filter).
    keys = [r[0] for r in t["dim_customer"].filter(F.col("email") == F.lit(wanted)).select("customer_id").take(2)]
    facts = t["fact_sale"].filter(F.col("customer_id").isin(keys) if keys else F.lit(False))
    product = t["dim_product"].select("product_id", "product_name", "category_id")
    category = t["dim_product_category"].select("category_id", "pet_category")
    return facts.join(product, "product_id").join(category, "category_id").select(
        "sale_id", "sale_date", "product_name", "pet_category", "sale_quantity", "unit_price", "sale_total_price"
    )


# --- sellers and stores -----------------------------------------------------------

def seller_performance(t: dict) -> DataFrame:
    per_key = t["fact_sale"].groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("sales_count"),
        _revenue(),
        F.countDistinct("store_id").alias("stores"),
        F.countDistinct("customer_id").alias("customers"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    ranked = count_before(per_key, "revenue", "__above", descending=True)
    return ranked.join(t["dim_seller"].select("seller_id", "email"), "seller_id").select(
        "email", "sales_count", "revenue", "stores", "customers", "first_sale", "last_sale",
        (F.col("__above") + 1).cast("int").alias("revenue_rank"),
    )


def rolling_28_day_store_revenue(t: dict) -> DataFrame:
    """Trailing 28-day totals per store on each day it sold.

    Facts are first reduced to one row per store and day, so each window
    partition holds at most one row per calendar day of the store.
    """
    daily = (
        t["fact_sale"].filter(F.col("sale_date").isNotNull())
        .groupBy("store_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sale_total_price").alias("r"), F.count("sale_total_price").alias("k"))
    )
    day = F.datediff("sale_date", F.lit("1970-01-01"))
    w = Window.partitionBy("store_id").orderBy(day).rangeBetween(-27, 0)
    rolled = daily.select(
        "store_id",
        "sale_date",
        F.sum("n").over(w).cast("bigint").alias("sales_28d"),
        F.when(F.sum("k").over(w) > 0, F.sum("r").over(w)).cast("decimal(22,2)").alias("revenue_28d"),
    )
    return rolled.join(t["dim_store"].select("store_id", F.col("email").alias("store_email")), "store_id").select(
        "store_email", "sale_date", "sales_28d", "revenue_28d"
    )


def daily_sales_in_range(t: dict, start_date: str, end_date: str) -> DataFrame:
    """Daily totals between two dates (inclusive).

    The year predicate lets the reader skip whole ``sale_year`` partitions of
    the clustered fact table; the date predicate then prunes row groups.
    """
    facts = t["fact_sale"]
    s, e = F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
    if "sale_year" in facts.columns:
        facts = facts.filter(F.col("sale_year").between(F.year(s), F.year(e)))
    return facts.filter(F.col("sale_date").between(s, e)).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("sale_quantity").cast("bigint").alias("units"),
        _revenue(),
    )


# --- products -------------------------------------------------------------------

def product_sales_summary(t: dict) -> DataFrame:
    return facts_by_category(t).groupBy("product_name", "category_name", "pet_category").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("sale_quantity").cast("bigint").alias("units"),
        _revenue(),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def top_products_per_pet_category(t: dict, k: int = 10) -> DataFrame:
    """The ``k`` product names with the highest revenue per pet category.

    The rank filter lets Spark cut each group to ``k`` rows before the
    shuffle (a partial window group limit), so a large category never moves
    whole.
    """
    per_name = facts_by_category(t).groupBy("pet_category", "product_name").agg(
        F.sum(F.coalesce(F.col("sale_total_price"), F.lit(0))).cast("decimal(22,2)").alias("revenue")
    )
    w = Window.partitionBy("pet_category").orderBy(F.col("revenue").desc(), F.col("product_name").asc_nulls_last())
    return (
        per_name.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("pet_category", "rank", "product_name", "revenue")
    )


def product_rating_by_category(t: dict) -> DataFrame:
    joined = t["dim_product"].join(t["dim_product_category"], "category_id")
    return joined.groupBy("category_name", "pet_category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("product_rating").alias("rated"),
        F.avg(F.col("product_rating").cast("double")).alias("avg_rating"),
        F.min("product_rating").alias("min_rating"),
        F.max("product_rating").alias("max_rating"),
    )


def product_variants(t: dict) -> DataFrame:
    return t["dim_product"].groupBy("product_name").agg(
        F.count(F.lit(1)).alias("members"),
        F.countDistinct("stock_quantity").alias("stock_levels"),
        F.countDistinct("category_id").alias("categories"),
        F.countDistinct("product_description").alias("descriptions"),
    )


def expired_product_sales(t: dict) -> DataFrame:
    facts = facts_by_category(t).filter(
        F.col("sale_date").isNotNull() & F.col("product_expiry_date").isNotNull()
        & (F.col("sale_date") > F.col("product_expiry_date"))
    )
    return facts.select(
        "sale_id", "sale_date", "product_name", "product_expiry_date",
        F.datediff("sale_date", "product_expiry_date").cast("int").alias("days_past"),
    )


