import random

from pyspark.sql import functions as F

from dimforge.operators.keys import count_before, number_rows


def test_number_rows_dense_and_ordered(spark):
    rows = [(random.Random(i).choice(["a", "b", None, "c"]), i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = number_rows(df, ["k", "v"], "id", start=1, partitions=5).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(1, 501))
    by_id = sorted(out, key=lambda r: r["id"])
    keys = [((r["k"] is not None, r["k"] or ""), r["v"]) for r in by_id]
    assert keys == sorted(keys)


def test_number_rows_hot_key_and_start(spark):
    # One key holding most rows is spread by the tiebreaker and still numbered densely.
    df = spark.createDataFrame([("hot",)] * 300 + [("cold",)] * 3, "k string")
    ids = sorted(r["n"] for r in number_rows(df, ["k"], "n", start=11, partitions=4).collect())
    assert ids == list(range(11, 314))


def test_number_rows_independent_of_partitions(spark):
    df = spark.createDataFrame([(f"x{i:03d}",) for i in range(200)], "k string")
    a = {r["k"]: r["id"] for r in number_rows(df.repartition(3), ["k"], "id", partitions=2).collect()}
    b = {r["k"]: r["id"] for r in number_rows(df.repartition(7), ["k"], "id", partitions=9).collect()}
    c = {r["k"]: r["id"] for r in number_rows(df.repartition(5), ["k"], "id").collect()}
    assert a == b == c


def test_count_before_matches_rank(spark):
    vals = [None, 3, 3, 1, 7, None, 2, 7, 7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int")
    asc = {r["i"]: r["c"] for r in count_before(df, "v", "c").collect()}
    desc = {r["i"]: r["c"] for r in count_before(df, "v", "c", descending=True).collect()}
    for i, v in enumerate(vals):
        smaller = sum(1 for w in vals if (w is None and v is not None) or (w is not None and v is not None and w < v))
        larger = sum(1 for w in vals if v is None and w is not None or (w is not None and v is not None and w > v))
        assert asc[i] == smaller
        assert desc[i] == larger


def test_count_before_nulls_first_descending(spark):
    vals = [None, 3, 1, None, 3]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int")
    got = {r["i"]: r["c"] for r in count_before(df, "v", "c", descending=True, nulls_first=True).collect()}
    # NULL is the largest value: nothing is larger than NULL, both NULLs are larger than 3.
    assert got == {0: 0, 3: 0, 1: 2, 4: 2, 2: 4}
