"""Why a refresh was refused: every broken rule with its extent, not only the first.

A refresh stops at the first rule that its records break. This report checks
the same raw table against all rules that records can break, and is stored in
the refused run, where it stays readable while the published run goes on.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.cleaning import clean_text, try_staged_column
from dimforge.model import ENTITIES, EXPORT_FIELDS, TYPED_FIELDS
from dimforge.operators.dimensions import ConflictingAttributes
from dimforge.plans.pending import email_attribute_conflicts
from dimforge.plans.storage import RunStore
from dimforge.plans.warehouse import refresh

FAILURES = "_failures"
SCHEMA = "rule string, table_name string, column_name string, failed_values bigint, failed_rows bigint"


def refresh_failures(raw: DataFrame) -> DataFrame:
    """One row per rule that the records of ``raw`` break.

    * ``type``: texts of a field that can't be typed, and the rows that hold them;
    * ``unique``: emails with several attribute sets, and their rows. Rows that
      break a type rule take no part.
    """
    failed = [
        F.when(clean_text(F.col(f)).isNotNull() & try_staged_column(f).isNull(), F.struct(F.lit(f).alias("column_name"), clean_text(F.col(f)).alias("value")))
        for f in TYPED_FIELDS
    ]
    judged = raw.select("*", F.array_compact(F.array(*failed)).alias("__failed"))
    untyped = judged.select(F.inline("__failed")).groupBy("column_name").agg(
        F.countDistinct("value").alias("failed_values"), F.count(F.lit(1)).alias("failed_rows")
    )
    types = untyped.select(F.lit("type").alias("rule"), F.lit("raw_mock_data").alias("table_name"), "column_name", "failed_values", "failed_rows")

    staged = judged.where(F.size("__failed") == 0).select(*[try_staged_column(f) for f in EXPORT_FIELDS])
    conflicts = email_attribute_conflicts(staged).groupBy("role").agg(F.count(F.lit(1)).alias("failed_values"), F.sum("rows").alias("failed_rows"))
    table = F.element_at(F.create_map(*[F.lit(x) for role, spec in ENTITIES.items() for x in (role, spec.table)]), F.col("role"))
    unique = conflicts.select(F.lit("unique").alias("rule"), table.alias("table_name"), F.lit("email").alias("column_name"), "failed_values", "failed_rows")
    return types.unionByName(unique)


def try_refresh(spark: SparkSession, records: DataFrame, root: str, *, fingerprint: str) -> DataFrame:
    """Refresh the warehouse at ``root``; return the rules that refused it, or no rows if it was published."""
    try:
        refresh(spark, records, root, fingerprint=fingerprint)
    except (ConflictingAttributes, PySparkException):
        run = RunStore(spark, root).start_run(fingerprint)
        if not run.has_table("raw_mock_data"):
            raise  # it failed before any rule was checked
        failures = run.table(FAILURES, lambda: refresh_failures(run.read("raw_mock_data")))
        if failures.isEmpty():
            raise
        return failures
    return spark.createDataFrame([], SCHEMA)
