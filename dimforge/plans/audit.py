"""Checks and audits of one warehouse run.

The four rule sets gate publication; the audits explain what a run did with
the landed records: which were dropped and why, how each delivered file
reconciles, and what a batch of removal requests takes out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.model import FACT_COLUMNS, LANDING_KEY, TABLE_NAMES
from dimforge.operators.facts import EMAIL_COLUMNS
from dimforge.operators.integrity import (
    orphan_references,
    primary_key_violations,
    repeated_values,
    required_column_nulls,
    validate,
)
from dimforge.plans.nightly import remove_records
from dimforge.plans.staging import stage
from dimforge.plans.storage import RunStore
from dimforge.plans.warehouse import load_run, row_counts


check_primary_keys = primary_key_violations
check_required_columns = required_column_nulls
check_unique_emails = repeated_values
check_foreign_keys = orphan_references


def dropped_sales(tables: dict) -> DataFrame:
    """Raw records that produced no fact, with every reason that applies."""
    raw = tables["raw_mock_data"]
    kept = tables["fact_sale"].select("raw_id")
    dropped = raw.join(kept, "raw_id", "left_anti")
    staged = stage(
        dropped,
        fields=EMAIL_COLUMNS + ("product_name", "product_category", "pet_category"),
    )
    return staged.select(
        "raw_id",
        F.col("customer_email").isNull().alias("no_customer_email"),
        F.col("seller_email").isNull().alias("no_seller_email"),
        F.col("store_email").isNull().alias("no_store_email"),
        F.col("supplier_email").isNull().alias("no_supplier_email"),
        F.col("product_name").isNull().alias("no_product_name"),
        (F.col("product_category").isNull() & F.col("pet_category").isNull()).alias("no_category"),
    )


def reconcile_fact_to_extract(tables: dict) -> DataFrame:
    """Per delivered file: raw records and revenue against the facts built from them."""
    raw = stage(tables["raw_mock_data"], keep=("raw_id", "file_name"), fields=("sale_total_price",))
    facts = tables["fact_sale"].select("raw_id", F.lit(1).alias("__fact"))
    joined = raw.join(facts, "raw_id", "left")
    fact_total = F.when(F.col("__fact").isNotNull(), F.col("sale_total_price"))
    per_file = joined.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("__fact").alias("facts"),
        F.sum("sale_total_price").cast("decimal(22,2)").alias("raw_total"),
        F.sum(fact_total).cast("decimal(22,2)").alias("fact_total"),
    )
    return per_file.select(
        "file_name", "raw_rows", "facts", (F.col("raw_rows") - F.col("facts")).alias("dropped"), "raw_total", "fact_total"
    )


def removal_effects(tables: dict, requests: DataFrame) -> DataFrame:
    """Per request: raw rows it matches (copies included) and facts of those rows."""
    raw = tables["raw_mock_data"].select("raw_id", "file_name", "record_no")
    facts = tables["fact_sale"].select("raw_id", F.lit(1).alias("__fact"))
    per_record = (
        raw.join(facts, "raw_id", "left")
        .groupBy("file_name", "record_no")
        .agg(F.count(F.lit(1)).alias("matched_raw_rows"), F.count("__fact").alias("removed_facts"))
    )
    wanted = requests.select("request_id", "file_name", "record_no")
    joined = wanted.join(per_record, ["file_name", "record_no"], "left")
    return joined.select(
        "request_id",
        F.coalesce("matched_raw_rows", F.lit(0)).alias("matched_raw_rows"),
        F.coalesce("removed_facts", F.lit(0)).alias("removed_facts"),
    )


def apply_removals(spark, base_run, requests: DataFrame, root: str, fingerprint: str) -> DataFrame:
    """Remove requested raw rows and, in cascade, their facts, as a new published run.

    Dimensions and unchanged files are shared with the base run; other rows
    keep their ``raw_id`` and ``sale_id``. Returns the per-request effects.
    """
    base = load_run(base_run)
    keys = requests.select(*LANDING_KEY).distinct()
    publish_without(spark, base_run, lambda: base["raw_mock_data"].join(keys, list(LANDING_KEY), "left_semi").select("raw_id"), root, fingerprint)
    return removal_effects(base, requests)


def publish_without(spark, base_run, removed, root: str, fingerprint: str) -> None:
    """Publish the base run less the raw_ids that ``removed()`` returns, and their facts, below ``root``."""
    store = RunStore(spark, root)
    run = store.start_run(fingerprint, kind="removal")
    remove_records(run, base_run, run.table("_removed", removed))
    for name in TABLE_NAMES:
        if not run.has_table(name):
            run.share(name, base_run)
    if not run.checked:
        validate(load_run(run))
        run.mark_checked()
    store.publish(run)


def undo_double_landings(spark, base_run, root: str, fingerprint: str) -> DataFrame:
    """Take out records that landed again, with their facts; the copy with the lowest ``raw_id`` stays.

    Returns removed rows, facts and revenue for each file that had copies.
    """
    base = load_run(base_run)
    raw = base["raw_mock_data"].select("raw_id", *LANDING_KEY)
    first = raw.groupBy(*LANDING_KEY).agg(F.min("raw_id").alias("__first"), F.count(F.lit(1)).alias("__n")).where("__n > 1")
    surplus = raw.join(first, list(LANDING_KEY)).where(F.col("raw_id") != F.col("__first")).select("raw_id", "file_name")
    publish_without(spark, base_run, lambda: surplus.select("raw_id"), root, fingerprint)
    facts = base["fact_sale"].select("raw_id", "sale_id", "sale_total_price")
    return surplus.join(facts, "raw_id", "left").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("removed_raw_rows"),
        F.count("sale_id").alias("removed_facts"),
        F.sum("sale_total_price").cast("decimal(22,2)").alias("removed_revenue"),
    )


def clustered_facts(tables: dict) -> DataFrame:
    """The stored fact table read back in its model columns."""
    return tables["fact_sale"].select(*FACT_COLUMNS)


__all__ = [
    "apply_removals",
    "check_foreign_keys",
    "check_primary_keys",
    "check_required_columns",
    "check_unique_emails",
    "clustered_facts",
    "dropped_sales",
    "reconcile_fact_to_extract",
    "publish_without",
    "removal_effects",
    "row_counts",
    "undo_double_landings",
]
