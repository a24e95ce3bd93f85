"""Staging: trim, blank to NULL and type every raw record, dropping none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.cleaning import staged_column, try_staged_column
from dimforge.model import EXPORT_FIELDS, TYPED_FIELDS


def stage(raw: DataFrame, *, keep=("raw_id",), fields=EXPORT_FIELDS) -> DataFrame:
    """Staged view of raw records.

    Casting is lazy: a column that a later step prunes is never typed. Jobs
    that must reject bad values materialise all columns (see
    :func:`dimforge.plans.warehouse.assert_typable`).
    """
    return raw.select(*[F.col(k) for k in keep], *[staged_column(f) for f in fields])


def cast_failures(records: DataFrame) -> DataFrame:
    """Every non-blank raw value that staging could not type.

    One row per (file_name, record_no, column_name); copies of a record give
    one row. ``raw_value`` is the text as it arrived, untrimmed.
    """
    checks = [
        F.struct(
            F.lit(f).alias("column_name"),
            F.col(f).alias("raw_value"),
            (F.col("__clean_" + f).isNotNull() & try_staged_column(f).isNull()).alias("bad"),
        )
        for f in TYPED_FIELDS
    ]
    cleaned = records.select(
        "file_name",
        "record_no",
        *[F.col(f) for f in TYPED_FIELDS],
        *[F.nullif(F.trim(F.col(f)), F.lit("")).alias("__clean_" + f) for f in TYPED_FIELDS],
    )
    exploded = cleaned.select(
        "file_name", "record_no", F.inline(F.array(*checks))
    ).filter("bad")
    return exploded.select("file_name", "record_no", "column_name", "raw_value").distinct()
