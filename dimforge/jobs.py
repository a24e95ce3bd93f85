"""Runnable jobs, one per report or build, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(``sale_extract``, ``extract_files``, ``extract_csv``, ``removal_requests``).
Reports read the latest published run of that folder's warehouse. The first
reader builds and publishes one; later changes show after the next refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.model import FACT_COLUMNS
from dimforge.operators.keys import max_key
from dimforge.plans import analytics, audit, catalog, erasure, failures, incremental, layout, merge, nightly, pending, quality, receipts, reports
from dimforge.plans.staging import stage
from dimforge.plans.storage import RunStore
from dimforge.plans.warehouse import (
    assert_typable,
    build_tables,
    changed_emails,
    extract_fingerprint,
    load_run,
    published_run,
    published_tables,
    refresh,
    refresh_from_folder,
    warehouse_root,
)
from dimforge.session import configure, scratch_path
from dimforge.sources import malformed
from dimforge.sources.landing import build_raw_table, land_as_text
from dimforge.sources.tables import (
    DELIVERIES,
    EXTRACT,
    PENDING_CSV,
    REMOVALS,
    input_fingerprint,
    read_table,
    table_path,
)

# Default lookup parameters of the parameterised reports.
DEFAULT_RANGE = ("2023-01-01", "2023-12-31")


def _published(spark: SparkSession, data_dir: str) -> dict:
    return published_tables(spark, data_dir)


# --- builds ---------------------------------------------------------------------

def build_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered all-text raw table of the landed extract."""
    return _build_one(spark, data_dir, "raw_mock_data")


def stage_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record cleaned and typed; fails on any untypable value."""
    configure(spark)
    staged = stage(build_raw_table(read_table(spark, data_dir, EXTRACT)))
    assert_typable(staged)
    return staged


def _build_run(spark: SparkSession, data_dir: str):
    """The unpublished run that single-table builds share (resumed while the extract is unchanged)."""
    configure(spark)
    store = RunStore(spark, warehouse_root(spark, data_dir))
    return store.start_run(extract_fingerprint(spark, data_dir), kind="build")


def _build_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build one table (and what it needs) into an unpublished run and read it back."""
    run = _build_run(spark, data_dir)
    tables = build_tables(run, read_table(spark, data_dir, EXTRACT), want=(name,))
    df = tables[name]
    if name == "fact_sale":
        df = df.select(*FACT_COLUMNS)
    return df


def build_dim_location(spark, data_dir):
    return _build_one(spark, data_dir, "dim_location")


def build_dim_pet(spark, data_dir):
    return _build_one(spark, data_dir, "dim_pet")


def build_dim_product_category(spark, data_dir):
    return _build_one(spark, data_dir, "dim_product_category")


def build_dim_customer(spark, data_dir):
    return _build_one(spark, data_dir, "dim_customer")


def build_dim_seller(spark, data_dir):
    return _build_one(spark, data_dir, "dim_seller")


def build_dim_store(spark, data_dir):
    return _build_one(spark, data_dir, "dim_store")


def build_dim_supplier(spark, data_dir):
    return _build_one(spark, data_dir, "dim_supplier")


def build_dim_product(spark, data_dir):
    return _build_one(spark, data_dir, "dim_product")


def build_fact_sale(spark, data_dir):
    return _build_one(spark, data_dir, "fact_sale")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh from the landed extract; returns the published row counts."""
    return refresh_from_folder(spark, data_dir)


def refresh_versioned_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse that keeps every version of a customer, seller, store or supplier.

    Landed and pending records are built together, so a birthday or a new
    phone number gives an email one more member instead of refusing the
    refresh. Returns row counts and, per entity table, emails with several members.
    """
    root = warehouse_root(spark, data_dir) + "/versions"
    landed, added = land_as_text(_extract(spark, data_dir)), land_as_text(_admitted(spark, data_dir))
    fingerprint = input_fingerprint(spark, [table_path(data_dir, name) for name in (EXTRACT, PENDING_CSV)])
    counts = refresh(spark, landed.unionByName(added), root, fingerprint=fingerprint, versioned=True)
    changed = changed_emails(load_run(RunStore(spark, root).published_run()))
    return counts.join(changed, "table_name", "left").select("sort_order", "table_name", "row_count", "changed_emails").orderBy("sort_order")


def refresh_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try a refresh with all well-formed pending files; return the rules that refuse it."""
    landed = land_as_text(_extract(spark, data_dir))
    added = land_as_text(pending.new_files_only(_accepted(spark, data_dir), landed))
    fingerprint = input_fingerprint(spark, [table_path(data_dir, name) for name in (EXTRACT, PENDING_CSV)])
    return failures.try_refresh(spark, landed.unionByName(added), warehouse_root(spark, data_dir) + "/with-pending", fingerprint=fingerprint)


def export_flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published warehouse as one wide table with a row per sale."""
    run = published_run(spark, data_dir)
    return run.table("_flat_sales", lambda: reports.flat_sales(load_run(run)))


def save_as_tables(spark: SparkSession, data_dir: str, database: str = "dimforge") -> DataFrame:
    """Save the published warehouse and its staged view as tables of ``database``; return their columns."""
    names = catalog.save_as_tables(spark, _published(spark, data_dir), database, warehouse_root(spark, data_dir))
    return catalog.describe_columns(spark, names)


# --- reports on the published run ---------------------------------------------------

def revenue_by_pet_category(spark, data_dir):
    return reports.revenue_by_pet_category(_published(spark, data_dir))


def table_row_counts(spark, data_dir):
    return reports.table_row_counts(_published(spark, data_dir))


def sales_count(spark, data_dir):
    return reports.sales_count(_published(spark, data_dir))


def revenue_by_category(spark, data_dir):
    return reports.revenue_by_category(_published(spark, data_dir))


def revenue_by_customer_age_band(spark, data_dir):
    return reports.revenue_by_customer_age_band(_published(spark, data_dir))


def revenue_by_customer_country(spark, data_dir):
    return reports.revenue_by_customer_country(_published(spark, data_dir))


def revenue_by_store_location(spark, data_dir):
    return reports.revenue_by_store_location(_published(spark, data_dir))


def revenue_by_supplier(spark, data_dir):
    return reports.revenue_by_supplier(_published(spark, data_dir))


def supplier_to_store_country_flows(spark, data_dir):
    return reports.supplier_to_store_country_flows(_published(spark, data_dir))


def pet_type_vs_pet_category(spark, data_dir):
    return reports.pet_type_vs_pet_category(_published(spark, data_dir))


def monthly_revenue_by_pet_category(spark, data_dir):
    return reports.monthly_revenue_by_pet_category(_published(spark, data_dir))


def revenue_rollup_by_category(spark, data_dir):
    return reports.revenue_rollup_by_category(_published(spark, data_dir))


def yearly_pet_category_growth(spark, data_dir):
    return reports.yearly_pet_category_growth(_published(spark, data_dir))


def customers_by_pet(spark, data_dir):
    return reports.customers_by_pet(_published(spark, data_dir))


def customer_lifetime_value(spark, data_dir):
    return reports.customer_lifetime_value(_published(spark, data_dir))


def customer_rfm_scores(spark, data_dir):
    return reports.customer_rfm_scores(_published(spark, data_dir))


def repeat_purchase_gaps(spark, data_dir):
    return reports.repeat_purchase_gaps(_published(spark, data_dir))


def monthly_cohort_retention(spark, data_dir):
    return reports.monthly_cohort_retention(_published(spark, data_dir))


def seller_performance(spark, data_dir):
    return reports.seller_performance(_published(spark, data_dir))


def rolling_28_day_store_revenue(spark, data_dir):
    return reports.rolling_28_day_store_revenue(_published(spark, data_dir))


def daily_sales_in_range(spark, data_dir, start_date=DEFAULT_RANGE[0], end_date=DEFAULT_RANGE[1]):
    return reports.daily_sales_in_range(_published(spark, data_dir), start_date, end_date)


def most_active_customer_email(spark, data_dir) -> str | None:
    """Email of the customer with the most facts (ties: smallest email)."""
    t = _published(spark, data_dir)
    row = (
        t["fact_sale"].groupBy("customer_id").count()
        .join(t["dim_customer"].select("customer_id", "email"), "customer_id")
        .orderBy(F.col("count").desc(), F.col("email"))
        .select("email")
        .first()
    )
    return None if row is None else row[0]


def customer_purchase_history(spark, data_dir, email: str | None = None):
    if email is None:
        email = most_active_customer_email(spark, data_dir) or ""
    return reports.customer_purchase_history(_published(spark, data_dir), email)


def product_sales_summary(spark, data_dir):
    return reports.product_sales_summary(_published(spark, data_dir))


def top_products_per_pet_category(spark, data_dir):
    return reports.top_products_per_pet_category(_published(spark, data_dir))


def product_rating_by_category(spark, data_dir):
    return reports.product_rating_by_category(_published(spark, data_dir))


def product_variants(spark, data_dir):
    return reports.product_variants(_published(spark, data_dir))


def expired_product_sales(spark, data_dir):
    return reports.expired_product_sales(_published(spark, data_dir))


# --- checks and audits ---------------------------------------------------------------



def check_primary_keys(spark, data_dir):
    return audit.check_primary_keys(_published(spark, data_dir))


def check_required_columns(spark, data_dir):
    return audit.check_required_columns(_published(spark, data_dir))


def check_unique_emails(spark, data_dir):
    return audit.check_unique_emails(_published(spark, data_dir))


def check_foreign_keys(spark, data_dir):
    return audit.check_foreign_keys(_published(spark, data_dir))


def dropped_sales(spark, data_dir):
    return audit.dropped_sales(_published(spark, data_dir))


def reconcile_fact_to_extract(spark, data_dir):
    return audit.reconcile_fact_to_extract(_published(spark, data_dir))


def write_clustered_fact(spark, data_dir):
    """The fact table as stored (year partitions, sorted by date, customer, product), read back."""
    return audit.clustered_facts(_published(spark, data_dir))


def apply_removal_requests(spark, data_dir):
    """Apply the removal requests to the refreshed warehouse as a new run of its own.

    The result run is published below ``<warehouse>/after-removals``; the
    refreshed run that reports read stays as it is, so the job can be rerun
    and gives the same tables and report.
    """
    base = published_run(spark, data_dir)
    requests = read_table(spark, data_dir, REMOVALS)
    fingerprint = base.run_id + "|" + input_fingerprint(spark, [table_path(data_dir, REMOVALS)])
    root = warehouse_root(spark, data_dir) + "/after-removals"
    return audit.apply_removals(spark, base, requests, root, fingerprint)


def undo_double_landings(spark, data_dir):
    """Take records of files that landed twice out of the refreshed warehouse, as a run of its own."""
    base = published_run(spark, data_dir)
    return audit.undo_double_landings(spark, base, warehouse_root(spark, data_dir) + "/landed-once", base.run_id)


def store_fact_for_lookups(spark, data_dir, file_count: int = 64):
    """Store the facts for lookups by date, customer or product; the share of files that each kind must read."""
    columns = ["sale_date", "customer_id", "product_id"]
    facts = _published(spark, data_dir)["fact_sale"].select(*FACT_COLUMNS)
    return layout.read_shares(layout.write_in_cells(facts, columns, "sale_id", file_count, scratch_path(spark, "facts-in-cells")), columns)


def daily_warehouse(spark, data_dir) -> str:
    """Root of the warehouse that nightly updates keep up to date.

    It lies apart from the one that ``refresh_warehouse`` rebuilds from the
    landed extract alone. To run any report on it, pass its tables:
    ``reports.revenue_by_supplier(published_tables(spark, data_dir, root=daily_warehouse(spark, data_dir)))``.
    """
    return warehouse_root(spark, data_dir) + "/daily"


def run_nightly_update(spark, data_dir, root: str | None = None):
    """Merge new deliveries, apply removal requests, publish both at once; the flagship report on the outcome.

    ``root`` names the warehouse to update (default: ``daily_warehouse``). Its
    first update starts from a refresh.
    """
    root = root or daily_warehouse(spark, data_dir)
    published_run(spark, data_dir, root=root)
    parsed = pending.parsed_pending(_pending(spark, data_dir))
    fingerprint = input_fingerprint(spark, [table_path(data_dir, name) for name in (PENDING_CSV, REMOVALS)])
    run = nightly.nightly_update(spark, RunStore(spark, root), parsed, read_table(spark, data_dir, REMOVALS), fingerprint)
    return reports.revenue_by_pet_category(load_run(run))


def erase_customers(spark, data_dir, root: str | None = None):
    """Erase the customers whom removal requests name for erasure; rows before and after by table.

    ``root`` names the warehouse to clean. Without it the job works on a new
    warehouse of its own, so that a trial changes nothing that reports read.
    """
    root = root or scratch_path(spark, "erasure-trial")
    published_run(spark, data_dir, root=root)
    fingerprint = input_fingerprint(spark, [table_path(data_dir, REMOVALS)])
    return erasure.erase_customers(spark, RunStore(spark, root), read_table(spark, data_dir, REMOVALS), fingerprint)


# --- data quality -------------------------------------------------------------------------

def _extract(spark, data_dir):
    configure(spark)
    return read_table(spark, data_dir, EXTRACT)


def _typable_extract(spark, data_dir):
    """The landed records for jobs that need no ``raw_id``; fails on any untypable value."""
    records = _extract(spark, data_dir)
    assert_typable(stage(records, keep=()))
    return records


def _raw(spark, data_dir):
    """The numbered raw table on its own: these jobs need no dimension or check."""
    return _build_one(spark, data_dir, "raw_mock_data")


def profile_extract_columns(spark, data_dir):
    return quality.profile_extract_columns(_extract(spark, data_dir))


def relanded_records(spark, data_dir):
    return quality.relanded_records(_extract(spark, data_dir))


def rebuild_receipts(spark, data_dir):
    """The receipts that the sale records came from; fails on any untypable value."""
    fields = (*receipts.SHARED, "sale_quantity", "sale_total_price")
    return receipts.rebuild_receipts(stage(_typable_extract(spark, data_dir), keep=("file_name", "record_no"), fields=fields))


def late_sales(spark, data_dir, max_lag_days: int = 7):
    return quality.late_sales(_raw(spark, data_dir), read_table(spark, data_dir, DELIVERIES), max_lag_days)


def total_price_mismatches(spark, data_dir):
    return quality.total_price_mismatches(_raw(spark, data_dir))


def product_price_history(spark, data_dir):
    return quality.product_price_history(_typable_extract(spark, data_dir))


def case_variant_emails(spark, data_dir):
    return quality.case_variant_emails(_typable_extract(spark, data_dir))


def customer_identity_groups(spark, data_dir):
    return quality.customer_identity_groups(_typable_extract(spark, data_dir))


def approx_distinct_customers_by_country(spark, data_dir):
    return quality.approx_distinct_customers_by_country(_typable_extract(spark, data_dir))


def approx_top_products(spark, data_dir):
    return quality.approx_top_products(_typable_extract(spark, data_dir))


def approx_sale_total_quantiles(spark, data_dir):
    return quality.approx_sale_total_quantiles(_published(spark, data_dir))


def sample_facts_by_pet_category(spark, data_dir, fraction: float = 0.01):
    return quality.sample_facts_by_pet_category(_published(spark, data_dir), fraction)


# --- pending files, merges and history ------------------------------------------------------

def _pending(spark, data_dir) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, PENDING_CSV)


def _accepted(spark, data_dir) -> DataFrame:
    return pending.accepted_records(pending.parsed_pending(_pending(spark, data_dir)))


def _admitted(spark, data_dir) -> DataFrame:
    """Admitted pending records of files not landed yet."""
    fresh = pending.new_files_only(_accepted(spark, data_dir), _extract(spark, data_dir))
    return pending.admitted_records(fresh).checkpoint(eager=True)


def land_pending_files(spark, data_dir):
    return pending.land_pending_files(_pending(spark, data_dir))


def quarantined_files(spark, data_dir):
    return pending.quarantined_files(_pending(spark, data_dir))


def quarantined_records(spark, data_dir):
    """The faulty record of each rejected pending file, as it stands in the file."""
    files = _pending(spark, data_dir)
    return malformed.quarantined_records(files, pending.quarantined_files(files))


def header_mismatches(spark, data_dir):
    """Columns of pending files that are moved, renamed, missing or added."""
    return malformed.header_mismatches(_pending(spark, data_dir))


def cast_failures(spark, data_dir):
    return pending.all_cast_failures(_extract(spark, data_dir), _accepted(spark, data_dir))


def append_pending_to_landing(spark, data_dir):
    """The raw table with accepted pending files appended, stored as its own run."""
    base = _build_run(spark, data_dir)
    build_tables(base, read_table(spark, data_dir, EXTRACT), want=("raw_mock_data",))
    fresh = pending.new_files_only(_accepted(spark, data_dir), base.read("raw_mock_data"))
    store = RunStore(spark, warehouse_root(spark, data_dir) + "/appended")
    fingerprint = base.run_id + "|" + input_fingerprint(spark, [table_path(data_dir, PENDING_CSV)])
    run = store.start_run(fingerprint, kind="append")
    start = max_key(base.read("raw_mock_data"), "raw_id") + 1
    return run.extend("raw_mock_data", base, build_raw_table(fresh, start=start))


def merge_pending_into(spark, data_dir, root: str):
    """Merge admitted pending files into the warehouse at ``root``, built first if it has no published run."""
    base = published_run(spark, data_dir, root=root)
    return merge.merge_records(spark, base, _admitted(spark, data_dir), RunStore(spark, root), input_fingerprint(spark, [table_path(data_dir, PENDING_CSV)]))


def _merged(spark, data_dir):
    base = published_run(spark, data_dir)
    store = RunStore(spark, warehouse_root(spark, data_dir) + "/merged")
    fingerprint = base.run_id + "|" + input_fingerprint(spark, [table_path(data_dir, PENDING_CSV)])
    return merge.merge_records(spark, base, _admitted(spark, data_dir), store, fingerprint)


def merge_pending_batch(spark, data_dir):
    """Merge admitted pending files into the refreshed warehouse; report table growth."""
    return _merged(spark, data_dir)[1]


def upsert_dim_customer(spark, data_dir):
    """The customer dimension after admitted pending files were merged in."""
    run, _ = _merged(spark, data_dir)
    return run.read("dim_customer")


def _staged_with_pending(spark, data_dir) -> DataFrame:
    landed = stage(_extract(spark, data_dir), keep=("file_name", "record_no"))
    admitted = stage(_admitted(spark, data_dir), keep=("file_name", "record_no"))
    return landed.unionByName(admitted)


def email_attribute_conflicts(spark, data_dir):
    return pending.email_attribute_conflicts(_staged_with_pending(spark, data_dir))


def customer_history_scd2(spark, data_dir):
    first = quality.earliest_delivery(read_table(spark, data_dir, DELIVERIES))
    return pending.customer_history(_staged_with_pending(spark, data_dir), first)


def reconcile_deliveries(spark, data_dir):
    return pending.reconcile_deliveries(
        read_table(spark, data_dir, DELIVERIES), _extract(spark, data_dir), _pending(spark, data_dir)
    )


def incremental_refresh_by_delivery(spark, data_dir):
    """Warehouse built batch by batch in delivery-day order; returns the final row counts."""
    configure(spark)
    root = warehouse_root(spark, data_dir) + "/incremental"
    fingerprint = input_fingerprint(spark, [table_path(data_dir, EXTRACT), table_path(data_dir, DELIVERIES)])
    return incremental.incremental_refresh(
        spark, _extract(spark, data_dir), read_table(spark, data_dir, DELIVERIES), root, fingerprint
    )


# --- analytics and whole-job entry points ------------------------------------------------

def frequent_product_pairs(spark, data_dir, min_baskets: int = 3):
    return analytics.frequent_product_pairs(_published(spark, data_dir), min_baskets)


def customer_segments_kmeans(spark, data_dir):
    return analytics.customer_segments_kmeans(_published(spark, data_dir))


def pet_category_classifier(spark, data_dir):
    return analytics.pet_category_classifier(_published(spark, data_dir))


def weekly_demand_forecast(spark, data_dir):
    tables = _published(spark, data_dir)
    as_of = analytics.last_delivery_day(tables, read_table(spark, data_dir, DELIVERIES))
    return analytics.weekly_demand_forecast(tables, as_of=as_of)


def run_etl_end_to_end(spark, data_dir):
    """Land, rebuild, validate and publish the warehouse, then return the flagship report.

    The refresh writes the row-count audit into the run before publishing.
    """
    refresh_from_folder(spark, data_dir)
    return reports.revenue_by_pet_category(_published(spark, data_dir))


def resume_refresh_after_stop(spark, data_dir):
    """Refresh that first looks for a run a stopped refresh left unfinished.

    Finished tables of that run are kept, unfinished ones rebuilt, and the
    run is published only after every check passes.
    """
    return refresh_from_folder(spark, data_dir)
