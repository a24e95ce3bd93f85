"""Resolution of staged sales into facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.model import ENTITIES, FACT_COLUMNS
from dimforge.operators.dimensions import PRODUCT_SOURCES, version_digest, version_members
from dimforge.operators.keys import number_rows

EMAIL_COLUMNS = tuple(spec.email for spec in ENTITIES.values())
PRODUCT_DIGEST = ("__product_hash", "__product_hash_2")


def fact_candidates(staged: DataFrame) -> DataFrame:
    """Rows that can become facts: all four emails, a product name and a category.

    These are exactly the rows that survive the inner lookups; filtering first
    keeps dropped rows out of every shuffle.
    """
    cond = F.col("product_name").isNotNull() & (
        F.col("product_category").isNotNull() | F.col("pet_category").isNotNull()
    )
    for e in EMAIL_COLUMNS:
        cond = cond & F.col(e).isNotNull()
    return staged.filter(cond)


def product_digest() -> list[Column]:
    """Two 64-bit hashes of a product's whole attribute tuple, so that sales need not carry its texts.

    A hash passes over NULLs, so where they stand is hashed as well.
    """
    values = [*PRODUCT_SOURCES, *[F.col(c).isNull() for c in PRODUCT_SOURCES]]
    return [F.xxhash64(F.lit(i), *values).alias(name) for i, name in enumerate(PRODUCT_DIGEST)]


def resolve_product(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Swap the digest of the product attributes for ``product_id``."""
    return rows.join(products.select("product_id", *product_digest()), list(PRODUCT_DIGEST)).drop(*PRODUCT_DIGEST)


def resolve_entity(rows: DataFrame, dim: DataFrame, role: str) -> DataFrame:
    """Swap one email for the member key; NULL never matches."""
    spec = ENTITIES[role]
    keys = dim.select(spec.key, F.col("email").alias("__email"))
    joined = rows.join(keys, rows[spec.email] == keys["__email"], "inner")
    return joined.drop(spec.email, "__email")


def resolve_facts(staged: DataFrame, dims: dict, products: DataFrame, *, versioned: bool = False) -> DataFrame:
    """Facts without ``sale_id``: keys resolved, measures copied as staged.

    When ``versioned``, a fact leads to the members that carry its record's
    own attributes, and not to any member of its emails.
    """
    if versioned:
        dims = {spec.table: version_members(dims[spec.table], spec, dims["dim_location"], dims["dim_pet"]) for spec in ENTITIES.values()}
    who = [(version_digest(spec) if versioned else F.col(spec.email)).alias(spec.email) for spec in ENTITIES.values()]
    rows = fact_candidates(staged).select(
        "raw_id",
        "sale_date",
        *who,
        *product_digest(),
        F.col("product_price").alias("unit_price"),
        "sale_quantity",
        "sale_total_price",
    )
    rows = resolve_product(rows, products)
    for role in ("customer", "seller", "store", "supplier"):
        rows = resolve_entity(rows, dims[ENTITIES[role].table], role)
    return rows


def number_facts(facts: DataFrame, *, start: int = 1) -> DataFrame:
    """``sale_id`` is the rank of ``raw_id`` among surviving facts.

    Always the checkpointed partition path: counting first would evaluate the
    six lookups twice.
    """
    numbered = number_rows(facts, ["raw_id"], "sale_id", start=start, split_ties=False)
    return numbered.select(*FACT_COLUMNS)
