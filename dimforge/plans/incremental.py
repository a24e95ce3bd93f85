"""Building the warehouse one delivery day at a time.

Files are grouped by the calendar date of their first delivery; landed files
without a delivery form the last batch. The first batch is a full build, later
batches are merged, so keys never change once given. Days that wait together
are merged together, as the steps of one merge, up to ``GROWTH`` times as many
as are done: a long backlog takes few merges, and a stop costs only the days
in work. Each merge publishes a run whose input fingerprint names its last
batch, which is how a restart finds the first unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.model import TABLE_NAMES
from dimforge.operators.integrity import validate
from dimforge.plans.merge import merge_records
from dimforge.plans.quality import earliest_delivery
from dimforge.plans.storage import RunStore
from dimforge.plans.warehouse import build_tables, row_counts


GROWTH = 4


def delivery_batches(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(file_name, batch) for every landed file, batches numbered from 1 by delivery date."""
    files = records.select("file_name").distinct()
    first = earliest_delivery(deliveries).select("file_name", F.to_date("first_delivered_at").alias("day"))
    dated = files.join(first, "file_name", "left")
    days = dated.filter(F.col("day").isNotNull()).select("day").distinct()
    # One row per delivery day: bounded by the calendar span, not by the data volume.
    numbered = days.withColumn("batch", F.row_number().over(Window.orderBy("day")))
    last = days.count() + 1
    return dated.join(numbered, "day", "left").select(
        "file_name", F.coalesce(F.col("batch"), F.lit(last)).cast("int").alias("batch")
    )


def incremental_refresh(
    spark: SparkSession, records: DataFrame, deliveries: DataFrame, root: str, fingerprint: str, *, on_batch=None
) -> DataFrame:
    """Run all unfinished batches and return the final run's row counts.

    If a day can't be merged, all days before it are still published.
    """
    batches = delivery_batches(records, deliveries).checkpoint(eager=True)
    numbers = sorted(r["batch"] for r in batches.select("batch").distinct().collect())
    store = RunStore(spark, root)
    key = lambda k: f"{fingerprint}|batch={k}"
    base, start = None, 0
    latest = store.published_run()
    if latest is not None:
        stamp = store.fs.read_text(f"{latest.path}/_INPUT") or ""
        if stamp.startswith(fingerprint + "|batch="):
            base, start = latest, int(stamp.rsplit("=", 1)[1])
    todo, refused = [k for k in numbers if k > start], None
    while todo:
        done = len(numbers) - len(todo)
        taken = todo[: refused or max(1, GROWTH * done)]
        chosen = batches.filter(F.col("batch").between(taken[0], taken[-1]))
        part = records.join(F.broadcast(chosen.select("file_name")), "file_name", "left_semi")
        try:
            if base is None:
                run = store.start_run(key(taken[-1]), kind="refresh")
                tables = build_tables(run, part)
                if not run.checked:
                    validate(tables)
                    run.mark_checked()
                store.publish(run)
            else:
                steps = chosen.select("file_name", F.col("batch").alias("step"))
                run, _ = merge_records(spark, base, part, store, key(taken[-1]), report=False, steps=steps)
        except Exception:
            if len(taken) == 1:
                raise
            # One of these days is bad: take half as many, until it stands alone.
            refused = len(taken) // 2
            continue
        base, todo = run, todo[len(taken) :]
        if on_batch is not None:
            for k in taken:
                on_batch(k)
    tables = {n: base.read(n) for n in TABLE_NAMES}
    return row_counts(tables).orderBy("sort_order")
