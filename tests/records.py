"""Builders of small landed-record tables for tests.

All names, emails and values below are made up for the tests.
"""

from __future__ import annotations

from dimforge.model import EXPORT_FIELDS

TEXT_SCHEMA = ", ".join(["file_name string", "record_no bigint"] + [f"{f} string" for f in EXPORT_FIELDS])


def base_record(i: int = 1) -> dict:
    """A complete, valid record; tests override single fields."""
    return {
        "source_id": str(i),
        "customer_first_name": "Ana",
        "customer_last_name": "Lee",
        "customer_age": "34",
        "customer_email": "ana@example.test",
        "customer_country": "Arvania",
        "customer_postal_code": "00123",
        "customer_pet_type": "Dog",
        "customer_pet_name": "Rex",
        "customer_pet_breed": "Collie",
        "seller_first_name": "Bo",
        "seller_last_name": "Kim",
        "seller_email": "bo@shop.test",
        "seller_country": "Arvania",
        "seller_postal_code": "11111",
        "product_name": "Chew Toy",
        "product_category": "Toys",
        "product_price": "10.00",
        "product_quantity": "5",
        "sale_date": "5/4/2021",
        "sale_customer_id": "1",
        "sale_seller_id": "2",
        "sale_product_id": "3",
        "sale_quantity": "2",
        "sale_total_price": "20.00",
        "store_name": "Main",
        "store_location": "1 Main St",
        "store_city": "Oldtown",
        "store_state": "ST",
        "store_country": "Arvania",
        "store_phone": "555-1",
        "store_email": "main@store.test",
        "pet_category": "Dogs",
        "product_weight": "1.25",
        "product_color": "red",
        "product_size": "S",
        "product_brand": "Acme",
        "product_material": "rubber",
        "product_description": 'A "tough" toy, red\nfor dogs',
        "product_rating": "4.5",
        "product_reviews": "12",
        "product_release_date": "01/02/2020",
        "product_expiry_date": "12/31/2030",
        "supplier_name": "Supply Co",
        "supplier_contact": "Cy",
        "supplier_email": "cy@supply.test",
        "supplier_phone": "556-1",
        "supplier_address": "2 Side St",
        "supplier_city": "Newtown",
        "supplier_country": "Arvania",
    }


def make_records(spark, rows, file_name: str = "f1.csv"):
    """Landed records from a list of field overrides, numbered within one file."""
    out = []
    for i, over in enumerate(rows, start=1):
        rec = base_record(i)
        rec.update(over)
        fname = rec.pop("file_name", file_name)
        rno = rec.pop("record_no", i)
        out.append(tuple([fname, rno] + [rec[f] for f in EXPORT_FIELDS]))
    return spark.createDataFrame(out, TEXT_SCHEMA)
