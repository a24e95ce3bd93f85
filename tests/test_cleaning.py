import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimforge.plans.staging import cast_failures, stage
from tests.records import make_records


def staged_row(spark, **over):
    raw = make_records(spark, [over]).withColumn("raw_id", F.lit(1).cast("bigint"))
    return stage(raw).collect()[0]


def test_trim_and_blank(spark):
    r = staged_row(spark, customer_first_name=" a ", customer_last_name="", store_name="  ", store_phone="\t")
    assert r["customer_first_name"] == "a"
    assert r["customer_last_name"] is None
    assert r["store_name"] is None
    assert r["store_phone"] == "\t"


def test_leading_zeros_kept(spark):
    assert staged_row(spark, customer_postal_code="00123")["customer_postal_code"] == "00123"


def test_dates_padded_and_unpadded(spark):
    a = staged_row(spark, sale_date="5/4/2021")["sale_date"]
    b = staged_row(spark, sale_date=" 05/04/2021 ")["sale_date"]
    assert a == b == dt.date(2021, 5, 4)


def test_decimals_round_half_away_from_zero(spark):
    r = staged_row(spark, product_price="1.005", product_weight="-1.005", product_rating="4.25")
    assert r["product_price"] == Decimal("1.01")
    assert r["product_weight"] == Decimal("-1.01")
    assert r["product_rating"] == Decimal("4.3")


@pytest.mark.parametrize(
    "field,value",
    [("customer_age", "abc"), ("customer_age", "1.5"), ("customer_age", "2147483648"),
     ("product_rating", "99.95"), ("sale_date", "2/30/2021")],
)
def test_untypable_values_fail(spark, field, value):
    with pytest.raises(Exception):
        staged_row(spark, **{field: value})


def test_cast_failures_lists_bad_values_once(spark):
    # Made-up bad values: a worded age in a record landed twice, and a 30 February date.
    recs = make_records(
        spark,
        [{"customer_age": " forty"}, {"customer_age": " forty", "record_no": 1}, {"sale_date": "2/30/2021"}, {"customer_age": "  "}],
    )
    rows = sorted(tuple(r) for r in cast_failures(recs).collect())
    assert rows == [("f1.csv", 1, "customer_age", " forty"), ("f1.csv", 3, "sale_date", "2/30/2021")]
