"""Session helpers: where durable intermediate data goes and sane defaults."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Fallback roots of sessions whose cluster names no checkpoint folder.
_FALLBACK_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and run directories.

    The cluster names it in ``spark.checkpoint.dir``; only when that is unset
    (a laptop or a test) does this pick a fresh local folder, once per Spark
    context, so every later call agrees.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = _FALLBACK_ROOTS.get(id(sc))
        if root is None:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="dimforge-")
            _FALLBACK_ROOTS[id(sc)] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), *parts, uuid.uuid4().hex)


def configure(spark: SparkSession) -> SparkSession:
    """Settings the warehouse jobs rely on.

    ANSI mode makes bad casts fail instead of yielding NULL; adaptive
    execution coalesces small shuffle partitions and splits skewed join
    partitions at run time.
    """
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_root(spark)
    return spark


# Bytes per partition when a job picks a partition count itself.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def _as_int(value) -> int:
    return value if isinstance(value, int) else int(value.toString())


def input_bytes(df) -> int | None:
    """Sum of the estimated sizes of the plan's inputs (file sizes for scans).

    Join estimates without table statistics can be far too large, so only the
    leaves are summed; a leaf of unknown size (Spark reports a huge default)
    is skipped, and so is a checkpoint, which keeps the estimate of the plan
    that it came from. None when no input size is known.
    """
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        it = leaves.iterator()
        total, known = 0, False
        while it.hasNext():
            leaf = it.next()
            size = _as_int(leaf.stats().sizeInBytes())
            if size < (1 << 60) and leaf.nodeName() != "LogicalRDD":
                total += size
                known = True
        return total if known else None
    except Exception:
        return None


def partitions_for(df, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Partition count for repartitioning ``df``: its input size over ``target_bytes``.

    Never below ``spark.sql.shuffle.partitions``, so a setting tuned for small
    data does not leave huge partitions on large data.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = input_bytes(df)
    if size is None:
        return floor
    return int(max(floor, size // target_bytes + 1))
