"""Key and reference checks that gate publication of a warehouse run.

Parquet tables enforce no constraints, so each rule is a table-wide job that
returns its violations; an empty (or all-zero) result means the rule holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.model import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, TABLE_NAMES, UNIQUE_COLUMNS


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


def primary_key_violations(tables: dict) -> DataFrame:
    """NULL or repeated surrogate keys: (table_name, key_value, problem, occurrences)."""
    frames = []
    for name in TABLE_NAMES:
        key = PRIMARY_KEYS[name]
        counted = tables[name].groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        frames.append(
            counted.filter(F.col("key_value").isNull() | (F.col("occurrences") > 1)).select(
                F.lit(name).alias("table_name"),
                F.col("key_value").cast("bigint"),
                F.when(F.col("key_value").isNull(), "null_key").otherwise("repeated_key").alias("problem"),
                "occurrences",
            )
        )
    return _union(frames)


def required_column_nulls(tables: dict) -> DataFrame:
    """NULL count of each required column: (table_name, column_name, null_rows), 13 rows."""
    by_table: dict[str, list[str]] = {}
    for t, c in REQUIRED_COLUMNS:
        by_table.setdefault(t, []).append(c)
    frames = []
    for t, cols in by_table.items():
        counts = tables[t].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        stack = F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows")) for c in cols])
        )
        frames.append(counts.select(F.lit(t).alias("table_name"), stack))
    return _union(frames)


def repeated_values(tables: dict, unique=UNIQUE_COLUMNS) -> DataFrame:
    """Non-NULL values held by more than one row: (table_name, column_name, value, occurrences)."""
    frames = []
    for t, c in unique:
        counted = (
            tables[t].filter(F.col(c).isNotNull())
            .groupBy(F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter("occurrences > 1")
        )
        frames.append(counted.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences"))
    return _union(frames)


def orphan_references(tables: dict, parents: dict | None = None) -> DataFrame:
    """Per reference rule, child rows whose non-NULL value has no parent (12 rows).

    ``parents`` (default: ``tables``) supplies the parent tables, so the child
    rows of an increment can be checked against whole parent tables.
    """
    parents = tables if parents is None else parents
    frames = []
    for child, col, parent, key in FOREIGN_KEYS:
        refs = tables[child].select(F.col(col).alias("__ref")).filter(F.col("__ref").isNotNull())
        parent_keys = parents[parent].select(F.col(key).alias("__ref"))
        orphans = refs.join(parent_keys, "__ref", "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))
        frames.append(
            orphans.select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
            )
        )
    return _union(frames)


def overlaps(before: dict, added: dict) -> DataFrame:
    """Added keys and unique values that already exist in the earlier tables."""
    frames = []
    rules = [(t, PRIMARY_KEYS[t]) for t in TABLE_NAMES] + list(UNIQUE_COLUMNS)
    for t, c in rules:
        hits = added[t].select(F.col(c).alias("__v")).filter(F.col("__v").isNotNull()).join(
            before[t].select(F.col(c).alias("__v")), "__v", "left_semi"
        )
        frames.append(hits.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), F.lit(c).alias("c"), "n"))
    return _union(frames)


class IntegrityError(RuntimeError):
    """A warehouse run broke a key or reference rule and must not be published."""


def validate(tables: dict, *, before: dict | None = None, after: dict | None = None, unique=UNIQUE_COLUMNS) -> dict:
    """Run all four rule sets; raise :class:`IntegrityError` on any violation.

    With ``before`` and ``after``, ``tables`` holds only the rows a merge
    added to a run that already passed: the rules then run on those rows,
    references are checked against the whole ``after`` tables, and added
    keys or unique values must not exist in ``before``. The work then grows
    with the increment, not with the warehouse. ``unique`` lists the columns
    whose values must not repeat.

    Returns the number of violations of the first and third rule set, and the
    small result tables of the others.
    """
    from dimforge.plans.warehouse import in_parallel

    # The unbounded violation lists are counted, not collected.
    tasks = [
        lambda: primary_key_violations(tables).count(),
        lambda: required_column_nulls(tables).collect(),
        lambda: repeated_values(tables, unique).count(),
        lambda: orphan_references(tables, after).collect(),
    ]
    if before is not None:
        tasks.append(lambda: [r for r in overlaps(before, tables).collect() if r["n"] > 0])
    results = in_parallel(tasks)
    pk, req, uniq, fk = results[:4]
    if before is not None and results[4]:
        raise IntegrityError(
            "added rows repeat existing values in " + ", ".join(f"{r['t']}.{r['c']}" for r in results[4])
        )
    problems = []
    if pk:
        problems.append(f"{pk} primary key violations")
    bad_req = [r for r in req if r["null_rows"] > 0]
    if bad_req:
        problems.append("NULLs in " + ", ".join(f"{r['table_name']}.{r['column_name']}" for r in bad_req))
    if uniq:
        problems.append(f"{uniq} repeated unique values")
    bad_fk = [r for r in fk if r["orphan_rows"] > 0]
    if bad_fk:
        problems.append("orphans in " + ", ".join(f"{r['child_table']}.{r['child_column']}" for r in bad_fk))
    if problems:
        raise IntegrityError("; ".join(problems))
    return {"primary_keys": pk, "required": req, "unique": uniq, "foreign_keys": fk}
