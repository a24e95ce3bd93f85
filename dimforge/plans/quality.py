"""Data-quality jobs over landed and staged records.

They answer the questions a load raises before it fails or silently drops
rows: how dirty each field is, which records landed twice, which values
cannot be typed, which sales are late, which totals disagree with price times
quantity, and which emails or identities look like duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.model import ENTITIES, EXPORT_FIELDS, LANDING_KEY
from dimforge.operators.components import connected_components
from dimforge.operators.sketches import heavy_hitters
from dimforge.plans.staging import stage


def profile_extract_columns(records: DataFrame) -> DataFrame:
    """Per export field: total, NULL, blank, padded and distinct trimmed values."""
    trimmed = {f: F.trim(F.col(f)) for f in EXPORT_FIELDS}
    fields = [
        F.struct(
            F.lit(f).alias("column_name"),
            F.count(F.lit(1)).alias("total_values"),
            F.count_if(F.col(f).isNull()).alias("null_values"),
            F.count_if(t == "").alias("blank_values"),
            F.count_if((t != "") & (t != F.col(f))).alias("padded_values"),
        ).alias(f)
        for f, t in trimmed.items()
    ]
    counts = records.agg(*fields).select(F.inline(F.array(*EXPORT_FIELDS)))
    # Only the distinct count needs a row per value; equal values collapse before they move.
    cells = records.select(F.inline(F.array(*[F.struct(F.lit(f).alias("column_name"), t.alias("value")) for f, t in trimmed.items()])))
    distinct = cells.where("value != ''").distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return counts.join(distinct, "column_name", "left").select(
        "column_name", "total_values", "null_values", "blank_values", "padded_values",
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
    )


def relanded_records(records: DataFrame) -> DataFrame:
    """Records held more than once, and whether all copies are identical.

    Copies are compared by a digest of their fields, so no record text moves.
    Identical copies collapse in the map-side part of the first aggregation.
    """
    digest = F.sha2(F.to_json(F.struct(*EXPORT_FIELDS)), 256).alias("__digest")
    versions = records.select(*LANDING_KEY, digest).groupBy(*LANDING_KEY, "__digest").agg(F.count(F.lit(1)).alias("__n"))
    per_key = versions.groupBy(*LANDING_KEY).agg(
        F.sum("__n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("__versions")
    )
    return per_key.filter("copies > 1").select(
        *LANDING_KEY, "copies", (F.col("__versions") == 1).alias("identical")
    )


RELANDED_RECORDS_SQL = """
WITH v AS (SELECT file_name, record_no, count(*) AS n FROM sale_extract GROUP BY ALL)
SELECT file_name, record_no, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM v GROUP BY file_name, record_no HAVING sum(n) > 1
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(["file_name", "record_no", *EXPORT_FIELDS]))


def earliest_delivery(deliveries: DataFrame) -> DataFrame:
    """Earliest ``delivered_at`` per file name of the delivery manifest."""
    return deliveries.groupBy("file_name").agg(F.min("delivered_at").alias("first_delivered_at"))


def late_sales(raw: DataFrame, deliveries: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Sales dated more than ``max_lag_days`` before, or after, their file's delivery."""
    staged = stage(raw, keep=("raw_id", "file_name", "record_no"), fields=("sale_date",))
    delivered = earliest_delivery(deliveries).select(
        "file_name", F.to_date("first_delivered_at").alias("delivered_on")
    )
    joined = staged.filter(F.col("sale_date").isNotNull()).join(delivered, "file_name")
    lag = F.datediff("delivered_on", "sale_date")
    flagged = joined.withColumn("lag_days", lag.cast("int")).withColumn(
        "kind", F.when(F.col("lag_days") > max_lag_days, "late").when(F.col("lag_days") < 0, "future")
    )
    return flagged.filter(F.col("kind").isNotNull()).select(
        "raw_id", "file_name", "record_no", "sale_date", "delivered_on", "lag_days", "kind"
    )


def total_price_mismatches(raw: DataFrame) -> DataFrame:
    """Sales whose total differs from unit price times quantity (computed exactly)."""
    staged = stage(raw, fields=("product_price", "sale_quantity", "sale_total_price"))
    expected = (F.col("product_price") * F.col("sale_quantity")).cast("decimal(21,2)")
    rows = staged.filter(
        F.col("product_price").isNotNull() & F.col("sale_quantity").isNotNull() & F.col("sale_total_price").isNotNull()
    ).withColumn("expected_total", expected)
    return rows.filter(F.col("sale_total_price") != F.col("expected_total")).select(
        "raw_id", "expected_total", "sale_total_price",
        (F.col("sale_total_price") - F.col("expected_total")).cast("decimal(22,2)").alias("difference"),
    )


def product_price_history(raw: DataFrame) -> DataFrame:
    """Each product name's unit prices with their sales and first and last sale."""
    staged = stage(raw, keep=(), fields=("product_name", "product_price", "sale_date"))
    per_price = (
        staged.filter(F.col("product_name").isNotNull() & F.col("product_price").isNotNull())
        .groupBy("product_name", F.col("product_price").alias("unit_price"))
        .agg(F.count(F.lit(1)).alias("sales_count"), F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"))
    )
    # One window partition per product name holds one row per distinct price.
    w = Window.partitionBy("product_name").orderBy("unit_price")
    return per_price.withColumn("price_rank", F.dense_rank().over(w).cast("int"))


def role_emails(staged: DataFrame) -> DataFrame:
    """Distinct (role, email) pairs of the four entity roles, in one scan."""
    structs = [F.struct(F.lit(role).alias("role"), F.col(spec.email).alias("email")) for role, spec in ENTITIES.items()]
    return staged.select(F.inline(F.array(*structs))).filter(F.col("email").isNotNull()).distinct()


def case_variant_emails(raw: DataFrame) -> DataFrame:
    """Emails of one role that differ only in letter case."""
    staged = stage(raw, keep=(), fields=tuple(spec.email for spec in ENTITIES.values()))
    emails = role_emails(staged).withColumn("folded_email", F.lower("email"))
    variants = emails.groupBy("role", "folded_email").agg(F.count(F.lit(1)).alias("variants")).filter("variants > 1")
    return emails.join(variants, ["role", "folded_email"]).select("role", "email", "folded_email", "variants")


def customer_identity_groups(raw: DataFrame) -> DataFrame:
    """Customer emails that probably belong to one person, as connected groups.

    Links: same lower-cased mailbox, or rows sharing first name, last name and
    postal code. ``group_id`` is the group's smallest email.
    """
    staged = stage(
        raw,
        keep=(),
        fields=("customer_email", "customer_first_name", "customer_last_name", "customer_postal_code"),
    ).filter(F.col("customer_email").isNotNull())
    by_mailbox = staged.select(
        F.col("customer_email").alias("member"), F.concat(F.lit("m:"), F.lower("customer_email")).alias("key")
    )
    person = F.when(
        F.col("customer_first_name").isNotNull() & F.col("customer_last_name").isNotNull()
        & F.col("customer_postal_code").isNotNull(),
        F.to_json(F.array("customer_first_name", "customer_last_name", "customer_postal_code")),
    )
    by_person = staged.select(F.col("customer_email").alias("member"), F.concat(F.lit("p:"), person).alias("key"))
    links = by_mailbox.unionByName(by_person)
    groups = connected_components(links, "member", "key")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("member").alias("email"), F.col("component").alias("group_id"), "group_size"
    )


def approx_distinct_customers_by_country(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer emails per customer country."""
    staged = stage(raw, keep=(), fields=("customer_country", "customer_email"))
    return staged.groupBy("customer_country").agg(
        F.approx_count_distinct("customer_email", rsd).cast("double").alias("customers_est")
    )


def approx_top_products(raw: DataFrame, top: int = 20, k: int = 2000) -> DataFrame:
    """Best-selling product names by units from a mergeable heavy-hitters summary."""
    staged = stage(raw, keep=(), fields=("product_name", "sale_quantity"))
    est = heavy_hitters(staged, "product_name", "sale_quantity", k=k, top=top)
    return est.select(F.col("item").alias("product_name"), F.col("estimate").alias("units_est"))


def approx_sale_total_quantiles(tables: dict, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile sale totals per pet category (rank error <= n/accuracy)."""
    from dimforge.plans.reports import facts_by_category

    facts = facts_by_category(tables).filter(F.col("sale_total_price").isNotNull())
    q = F.percentile_approx("sale_total_price", [0.5, 0.9, 0.99], accuracy)
    return facts.groupBy("pet_category").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "pet_category",
        "n",
        F.col("__q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("__q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("__q")[2].cast("decimal(12,2)").alias("p99"),
    )


def sample_facts_by_pet_category(tables: dict, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each fact kept independently with probability ``fraction`` (Bernoulli, so every stratum gets the same rate)."""
    from dimforge.plans.reports import facts_by_category

    # Sampling before the joins keeps most facts out of them.
    sampled = tables["fact_sale"].filter(F.rand(seed) < fraction)
    return facts_by_category({**tables, "fact_sale": sampled}).select("sale_id", "pet_category")
