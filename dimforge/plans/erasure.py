"""Erase customers from a whole warehouse store.

Removing single records leaves a customer's name, age and place in the
dimensions. An erasure takes out all records of the customer, their facts, and
every member that no other record mentions. It also gives up all earlier runs
and keeps the customer out of later ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.predicates import null_safe_match
from dimforge.model import CATEGORY_COLUMNS, ENTITIES, LANDING_KEY, PET_COLUMNS, PLACE_COLUMNS, TABLE_NAMES
from dimforge.operators.dimensions import PRODUCT_SOURCES, location_members, pair_members, product_lookup, product_versions
from dimforge.operators.integrity import validate
from dimforge.plans.erased import add_to_erased, erased_records
from dimforge.plans.merge import growth, unseen
from dimforge.plans.nightly import remove_records
from dimforge.plans.staging import stage
from dimforge.plans.storage import Run, RunStore
from dimforge.plans.warehouse import in_parallel, load_run

REASON = "customer erasure"


def unmentioned(dim: DataFrame, key: str, columns: list[str], removed: DataFrame, kept: DataFrame) -> DataFrame:
    """Keys of members whose values of ``columns`` only removed rows mention.

    Kept rows count only where they mention a member of the removed ones, which are few.
    """
    asked = removed.select(*[F.col(c).alias("__a_" + c) for c in columns])
    still = kept.join(asked, null_safe_match([(kept[c], asked["__a_" + c]) for c in columns]), "left_semi")
    lost = unseen(removed, still, columns).select(*[F.col(c).alias("__l_" + c) for c in columns])
    return dim.join(lost, null_safe_match([(dim[c], lost["__l_" + c]) for c in columns]), "left_semi").select(key)


def _remove_members(run: Run, base: Run, gone: DataFrame) -> None:
    """Write the dimensions of ``base`` without members that only the raw rows of ``gone`` mention."""
    old = load_run(base)
    # Held in executor storage only for as long as this takes: no file may outlast the erasure.
    removed = stage(old["raw_mock_data"].join(gone, "raw_id", "left_semi"), keep=()).persist()
    try:
        removed.count()
        _remove_unmentioned(run, base, old, removed, stage(run.read("raw_mock_data"), keep=()))
    finally:
        removed.unpersist()


def _remove_unmentioned(run: Run, base: Run, old: dict, removed: DataFrame, kept: DataFrame) -> None:
    def remove(name: str, find_keys) -> None:
        """The keys are stored, so that finding them takes one pass over the records."""
        run.remove(name, base, run.table(f"_removed_{name}", find_keys))

    def entity(spec):
        emails = [rows.where(F.col(spec.email).isNotNull()).select(F.col(spec.email).alias("email")).distinct() for rows in (removed, kept)]
        remove(spec.table, lambda: unmentioned(old[spec.table], spec.key, ["email"], *emails))

    def product():
        known = product_lookup(old["dim_product"], old["dim_product_category"])
        remove("dim_product", lambda: unmentioned(known, "product_id", list(PRODUCT_SOURCES), product_versions(removed), product_versions(kept)))

    in_parallel([lambda spec=spec: entity(spec) for spec in ENTITIES.values()] + [product])

    def linked(name: str, key: str, columns: list[str], members, users: list[str]) -> None:
        """Members that others link to stay as long as one of them does."""
        used = reduce(DataFrame.unionByName, [run.read(u).select(key) for u in users])
        lost = unmentioned(old[name], key, columns, members(removed), members(kept))
        remove(name, lambda: lost.join(used, key, "left_anti"))

    in_parallel([
        lambda: linked("dim_location", "location_id", ["location_role", *PLACE_COLUMNS], location_members, [s.table for s in ENTITIES.values()]),
        lambda: linked("dim_pet", "pet_id", [d for d, _ in PET_COLUMNS], lambda rows: pair_members(rows, PET_COLUMNS), ["dim_customer"]),
        lambda: linked("dim_product_category", "category_id", [d for d, _ in CATEGORY_COLUMNS], lambda rows: pair_members(rows, CATEGORY_COLUMNS), ["dim_product"]),
    ])


def erase_customers(spark: SparkSession, store: RunStore, requests: DataFrame, fingerprint: str) -> DataFrame:
    """Erase the customers of all records that a request of reason ``customer erasure`` names.

    A named record without a customer email goes alone. Remaining rows keep
    their keys. Returns (table_name, rows_before, rows_removed, rows_after).
    All earlier runs of the store are given up (see ``RunStore.discard``);
    files of runs that another process made are left to whoever looks after
    the storage, and ``store.outdated()`` lists them.
    """
    base = store.published_run()
    if base is None:
        raise RuntimeError(f"no published warehouse in {store.root}")
    run = store.start_run(fingerprint, kind="erasure")
    raw = base.read("raw_mock_data")
    wanted = requests.where(F.col("reason") == REASON).select(*LANDING_KEY).distinct()
    # On the list first: should this run stop, no other one brings the records back.
    add_to_erased(store, raw.join(wanted, list(LANDING_KEY), "left_semi"), run.run_id)
    gone = run.table("_removed", lambda: erased_records(store, raw).select("raw_id"))
    remove_records(run, base, gone)
    _remove_members(run, base, gone)
    if not run.checked:
        validate(load_run(run))
        run.mark_checked()
    changes = growth(spark, load_run(base), load_run(run))
    store.publish(run)
    store.discard([other for other in store.runs() if other.run_id != run.run_id], keep=[run])
    return changes.select("table_name", "rows_before", (-F.col("rows_added")).alias("rows_removed"), "rows_after")
