"""The full refresh: raw table, staging, eight dimensions and the fact table.

Layers are written in dependency order and read back before the next layer
uses them, so surrogate keys are fixed once written. The run is published only
after the key, required-column, uniqueness and reference rules pass; until
then readers keep seeing the previously published run.
"""

from __future__ import annotations

import hashlib
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dimforge.model import ENTITIES, TABLE_NAMES, TYPED_FIELDS, UNIQUE_COLUMNS
from dimforge.operators.dimensions import (
    build_category,
    build_entity,
    build_location,
    build_pet,
    build_product,
    product_lookup,
)
from dimforge.operators.facts import number_facts, resolve_facts
from dimforge.operators.integrity import validate
from dimforge.plans.erased import without_erased
from dimforge.plans.layout import FACT_PARTITION, FACT_WRITE_OPTIONS, cluster_facts
from dimforge.plans.staging import stage
from dimforge.plans.storage import Run, RunStore
from dimforge.session import checkpoint_root, configure
from dimforge.sources.landing import build_raw_table
from dimforge.sources.tables import EXTRACT, input_fingerprint, read_table, table_path


def assert_typable(staged: DataFrame) -> None:
    """Type every value of every row once (``max`` needs each cast to run)."""
    staged.agg(*[F.max(F.col(c)).alias(c) for c in TYPED_FIELDS]).collect()


# Tables each table is built from (besides the staged raw table).
DEPENDS_ON = {
    "raw_mock_data": (),
    "dim_location": ("raw_mock_data",),
    "dim_pet": ("raw_mock_data",),
    "dim_product_category": ("raw_mock_data",),
    "dim_customer": ("raw_mock_data", "dim_location", "dim_pet"),
    "dim_seller": ("raw_mock_data", "dim_location"),
    "dim_store": ("raw_mock_data", "dim_location"),
    "dim_supplier": ("raw_mock_data", "dim_location"),
    "dim_product": ("raw_mock_data", "dim_product_category"),
    "fact_sale": tuple(TABLE_NAMES[:-1]),
}


# Dependency layers of one run, in build order.
LAYERS = (
    ("raw_mock_data",),
    ("dim_location", "dim_pet", "dim_product_category"),
    ("dim_customer", "dim_seller", "dim_store", "dim_supplier", "dim_product"),
    ("fact_sale",),
)


def build_tables(run: Run, records: DataFrame, *, want=TABLE_NAMES, on_table=None, versioned: bool = False) -> dict:
    """Build (or finish) the tables ``want`` of ``run``, and what they need, from landed records.

    When ``versioned``, an email may have several members, one per attribute
    tuple, and each fact leads to the member with its record's attributes.

    Tables already finished in ``run`` are read back instead of rebuilt, which
    is how a stopped refresh resumes.
    """
    tables: dict[str, DataFrame] = {}
    staged_holder: dict[str, DataFrame] = {}

    def staged() -> DataFrame:
        if "s" not in staged_holder:
            staged_holder["s"] = stage(get("raw_mock_data"))
        return staged_holder["s"]

    def builder(name: str):
        if name == "raw_mock_data":
            return lambda: build_raw_table(records)
        if name == "dim_location":
            return lambda: build_location(staged())
        if name == "dim_pet":
            return lambda: build_pet(staged())
        if name == "dim_product_category":
            return lambda: build_category(staged())
        if name == "dim_product":
            return lambda: build_product(staged(), get("dim_product_category"))
        if name == "fact_sale":
            return lambda: number_facts(
                resolve_facts(
                    staged(),
                    {n: get(n) for n in TABLE_NAMES[:-1]},
                    product_lookup(get("dim_product"), get("dim_product_category")),
                    versioned=versioned,
                )
            )
        spec = next(s for s in ENTITIES.values() if s.table == name)
        return lambda: build_entity(
            staged(), spec, get("dim_location"), get("dim_pet") if spec.link_pet else None, check=not versioned
        )

    lock = threading.Lock()

    def get(name: str) -> DataFrame:
        with lock:
            if name in tables:
                return tables[name]
        kw = {}
        if name == "fact_sale":
            kw = {"layout": cluster_facts, "partition_by": [FACT_PARTITION], "options": FACT_WRITE_OPTIONS}
        df = run.table(name, builder(name), **kw)
        with lock:
            tables[name] = df
        if on_table is not None:
            on_table(name)
        return df

    needed: set[str] = set()

    def need(name: str) -> None:
        if name not in needed:
            needed.add(name)
            for dep in DEPENDS_ON[name]:
                need(dep)

    for name in want:
        need(name)
    get("raw_mock_data")
    staged()

    def check_types() -> None:
        assert_typable(staged())
        run.write("_typed", run.read("raw_mock_data").limit(0).select("raw_id"))

    # Every value must type, even in columns no table reads. A run remembers only a passed check,
    # so tables that were written beside a failed one don't hide it.
    checks = [] if run.has_table("_typed") else [check_types]
    # Tables of one layer do not depend on each other: submit their jobs together.
    for layer in LAYERS[1:]:
        todo = [n for n in layer if n in needed]
        in_parallel(checks + [lambda n=n: get(n) for n in todo])
        checks = []
    return tables


def in_parallel(tasks):
    """Run independent Spark actions from driver threads; the scheduler interleaves their jobs."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def row_counts(tables: dict) -> DataFrame:
    """(sort_order, table_name, row_count) in model order, in one job."""
    frames = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(i).alias("sort_order"), F.lit(name).alias("table_name"), "row_count"
        )
        for i, name in enumerate(TABLE_NAMES, start=1)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def counts_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        [Row(sort_order=r["sort_order"], table_name=r["table_name"], row_count=r["row_count"]) for r in rows],
        "sort_order int, table_name string, row_count bigint",
    )


def refresh(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    *,
    fingerprint: str,
    resume: bool = True,
    on_table=None,
    versioned: bool = False,
) -> DataFrame:
    """Rebuild, validate and publish one warehouse run; return its row counts.

    A restart with the same ``fingerprint`` resumes the unfinished run. On a
    typing failure, an email conflict or a broken rule the job raises and the
    earlier published run stays the one readers see. A ``versioned`` warehouse
    (see :func:`build_tables`) allows emails to repeat.
    """
    configure(spark)
    store = RunStore(spark, root)
    run = store.start_run(fingerprint, resume=resume)
    tables = build_tables(run, without_erased(store, records), on_table=on_table, versioned=versioned)
    if not run.checked:
        validate(tables, unique=[u for u in UNIQUE_COLUMNS if u[1] != "email"] if versioned else UNIQUE_COLUMNS)
        run.mark_checked()
    counts = row_counts(tables).collect()
    audit = counts_frame(spark, counts)
    run.write("_audit_row_counts", audit.coalesce(1))
    store.publish(run)
    return audit


def changed_emails(tables: dict) -> DataFrame:
    """Per entity table, emails with more than one member: (table_name, changed_emails)."""
    frames = []
    for spec in ENTITIES.values():
        repeated = tables[spec.table].groupBy("email").count().where("count > 1")
        frames.append(repeated.agg(F.count(F.lit(1)).alias("changed_emails")).select(F.lit(spec.table).alias("table_name"), "changed_emails"))
    return reduce(DataFrame.unionByName, frames)


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Warehouse location for one data folder, below the shared checkpoint root."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/dimforge-warehouse/{digest}"


def extract_fingerprint(spark: SparkSession, data_dir: str) -> str:
    return input_fingerprint(spark, [table_path(data_dir, EXTRACT)])


def refresh_from_folder(spark: SparkSession, data_dir: str, *, root: str | None = None, on_table=None) -> DataFrame:
    """Full refresh from the landed extract of a data folder."""
    root = root or warehouse_root(spark, data_dir)
    records = read_table(spark, data_dir, EXTRACT)
    return refresh(spark, records, root, fingerprint=extract_fingerprint(spark, data_dir), on_table=on_table)


def load_run(run: Run) -> dict:
    return {name: run.read(name) for name in TABLE_NAMES}


def published_run(spark: SparkSession, data_dir: str, *, root: str | None = None) -> Run:
    """The latest published run of this folder's warehouse.

    Only the first reader builds one. Later changes of the extract show after
    the next refresh, so a refused refresh leaves the earlier run readable.
    """
    configure(spark)
    root = root or warehouse_root(spark, data_dir)
    store = RunStore(spark, root)
    if store.published_fingerprint() is None:
        refresh_from_folder(spark, data_dir, root=root)
    return store.published_run()


def published_tables(spark: SparkSession, data_dir: str, *, root: str | None = None) -> dict:
    """Tables of :func:`published_run`."""
    return load_run(published_run(spark, data_dir, root=root))


def register_views(tables: dict, *, prefix: str = "") -> list[str]:
    """Expose a run's tables to ``spark.sql`` as temporary views named after the tables."""
    names = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c != FACT_PARTITION] if name == "fact_sale" else df.columns
        df.select(*cols).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
