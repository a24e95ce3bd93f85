"""Facts stored in a grid of files answer lookups by any of its columns from few of them."""

import datetime as dt
import pathlib
import random

from dimforge.plans.layout import FACT_PARTITION, FACT_WRITE_OPTIONS, cluster_facts, read_shares, write_in_cells

COLUMNS = ["sale_date", "customer_id", "product_id"]


def rows_of(n: int) -> list[tuple]:
    rng = random.Random(2)
    days = [None, *[dt.date(2020, 1, 1) + dt.timedelta(days=d) for d in range(400)]]
    return [(i, rng.choice(days), 7 if rng.random() < 0.1 else rng.randrange(300), rng.randrange(90)) for i in range(n)]


def store(spark, rows, files, path):
    df = spark.createDataFrame(rows, "sale_id long, sale_date date, customer_id long, product_id long")
    return write_in_cells(df.repartition(3), COLUMNS, "sale_id", files, path)


def test_each_lookup_reads_few_files(spark, scratch):
    rows = rows_of(3000)
    stored = store(spark, rows, 27, f"{scratch}/a")
    assert sorted(map(tuple, stored.drop("cell").collect())) == rows
    found = {r.lookup_column: r for r in read_shares(stored, COLUMNS).collect()}
    files: dict = {}
    for row in stored.withColumn("file", stored["_metadata.file_path"]).collect():
        files.setdefault(row.file, []).append(row)
    assert len(files) == 27
    assert {len(r) for r in files.values()} <= {111, 112}
    for c in COLUMNS:
        ranges = [(min(v), max(v)) for f in files.values() if (v := [r[c] for r in f if r[c] is not None])]
        values = {r[c] for f in files.values() for r in f if r[c] is not None}
        share = sum(low <= v <= high for v in values for low, high in ranges) / len(values) / 27
        assert (found[c].lookup_values, found[c].files, round(found[c].read_share, 9)) == (len(values), 27, round(share, 9))
        assert share < 0.5


def test_any_number_of_files_and_rows(spark, scratch):
    for number, (n, files) in enumerate([(50, 11), (5, 8), (0, 4)]):
        stored = store(spark, rows_of(n), files, f"{scratch}/{number}")
        assert stored.count() == n
        assert {r.files for r in read_shares(stored, COLUMNS).collect()} == {min(n, files)}
    assert FACT_PARTITION not in stored.columns


def test_small_fact_files_have_small_key_filters(spark, scratch):
    facts = spark.range(8000).selectExpr("id AS sale_id", "DATE'2021-01-01' AS sale_date", "id * 7919 AS customer_id", "id * 104729 AS product_id")
    cluster_facts(facts).write.options(**FACT_WRITE_OPTIONS).parquet(f"{scratch}/facts")
    assert sum(f.stat().st_size for f in pathlib.Path(scratch, "facts").glob("*.parquet")) < 2_000_000
