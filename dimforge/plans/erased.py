"""The lasting list of erased records of a warehouse store.

It keeps a digest of each erased customer's email, not the email itself, and
the place of erased records that had none. Every refresh and merge of the store
leaves out the records on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.cleaning import clean_text
from dimforge.model import LANDING_KEY
from dimforge.plans.storage import RunStore


def email_digest() -> Column:
    """Digest of a raw record's customer email; NULL if it has none."""
    return F.sha2(clean_text(F.col("customer_email")), 256).alias("email_digest")


def _folder(store: RunStore) -> str:
    return f"{store.root}/erased"


def add_to_erased(store: RunStore, named: DataFrame, name: str) -> None:
    """Put raw records on the list as its part ``name``: their customers, or just the records if they name none."""
    entries = named.select(email_digest(), *LANDING_KEY).distinct()
    lone = F.col("email_digest").isNull()
    entries = entries.select("email_digest", *[F.when(lone, F.col(c)).alias(c) for c in LANDING_KEY]).distinct()
    entries.write.mode("overwrite").parquet(f"{_folder(store)}/{name}")


def _matches(store: RunStore, records: DataFrame, how: str) -> list[DataFrame]:
    erased = store.spark.read.option("recursiveFileLookup", "true").parquet(_folder(store))
    emails = erased.where("email_digest IS NOT NULL").select("email_digest").distinct()
    lone = erased.where("email_digest IS NULL").select(*LANDING_KEY).distinct()
    by_email = records.withColumn("email_digest", email_digest()).join(emails, "email_digest", how).select(*records.columns)
    return [by_email, (by_email if how == "left_anti" else records).join(lone, list(LANDING_KEY), how).select(*records.columns)]


def erased_records(store: RunStore, records: DataFrame) -> DataFrame:
    """The ``records`` that are on the list."""
    by_email, lone = _matches(store, records, "left_semi")
    # A record without an email can't match by email, so no row comes twice.
    return by_email.unionByName(lone.where(email_digest().isNull()))


def without_erased(store: RunStore, records: DataFrame) -> DataFrame:
    """The ``records`` that are not on the list."""
    return _matches(store, records, "left_anti")[1] if store.fs.exists(_folder(store)) else records
