"""Warehouse runs on shared storage: write each run apart, publish atomically.

Layout below a warehouse root::

    runs/<run_id>/<table>/        Parquet, one folder per table
    runs/<run_id>/_INPUT          fingerprint of the input the run was built from
    runs/<run_id>/_CHECKED        written after every integrity rule passed
    runs/<run_id>/_PUBLISHED      renamed into place when the run is published

A table need not lie in its run's own folder: ``_<table>.link`` then lists the
folders of earlier runs that hold its files, with the files that no longer
count. Merges and removals so write only what they change.

Run ids start with a zero-padded clock reading, so the published run is the
greatest id carrying ``_PUBLISHED``. The marker appears by one rename, so
readers never see a half-written or unchecked run. A run that
stopped part-way has no ``_CHECKED``; a restart with the same input reuses its
finished tables (those with Spark's ``_SUCCESS`` marker) and rebuilds the rest.
All file operations go through the Hadoop FileSystem API, so the root may be on
HDFS or an object store as well as a local disk.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Storage:
    """Small wrapper over the Hadoop FileSystem for marker files."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def write_text(self, p: str, text: str) -> None:
        out = self._fs(p).create(self._path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str | None:
        if not self.exists(p):
            return None
        fs = self._fs(p)
        stream = fs.open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def create_atomically(self, p: str, text: str) -> None:
        """Make ``p`` appear complete in one step: write aside, then rename."""
        tmp = f"{p}.{uuid.uuid4().hex}.tmp"
        self.write_text(tmp, text)
        self.rename(tmp, p)

    def rename(self, p: str, to: str) -> None:
        if not self._fs(p).rename(self._path(p), self._path(to)):
            raise OSError(f"could not create {to}")

    def files_below(self, p: str) -> dict[str, int]:
        """Size of each file below ``p``, by its full path as Spark reports it."""
        found = {}
        listed = self._fs(p).listFiles(self._path(p), True)
        while listed.hasNext():
            status = listed.next()
            uri = status.getPath().toUri()
            host = f"//{uri.getAuthority()}" if uri.getAuthority() else ""
            found[f"{uri.getScheme()}:{host}{uri.getRawPath()}"] = status.getLen()
        return found

    def delete(self, p: str) -> None:
        """Delete one file or empty folder; callers make sure that this process made it."""
        self._fs(p).delete(self._jvm.org.apache.hadoop.fs.Path(self._jvm.java.net.URI(p)), False)

    def delete_empty(self, p: str) -> None:
        """Delete the folder ``p`` and those in it, as far as they hold no files."""
        for name in self.list_dirs(p):
            self.delete_empty(f"{p}/{name}")
        if self.exists(p) and not self._fs(p).listStatus(self._path(p)):
            self._fs(p).delete(self._path(p), False)

    def list_files(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p)) if s.isFile()]

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p)) if s.isDirectory()]


# A merged table is read as the union of its parts; past this many it is rewritten whole.
MAX_PARTS = 16

# Column that names the file of a row while rows are removed.
FILE = "__file"


@dataclass(frozen=True)
class Part:
    """A folder with files of a table, less those whose rows were written anew elsewhere."""

    path: str
    without: tuple[str, ...] = ()

    def line(self) -> str:
        return "\t".join([self.path, *self.without])


class Run:
    """One warehouse run folder."""

    def __init__(self, store: "RunStore", run_id: str):
        self.store = store
        self.run_id = run_id
        self.path = f"{store.root}/runs/{run_id}"

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _link_path(self, name: str) -> str:
        return f"{self.path}/_{name}.link"

    def has_table(self, name: str) -> bool:
        return self.store.fs.exists(f"{self.table_path(name)}/_SUCCESS") or self.store.fs.exists(
            self._link_path(name)
        )

    def table_names(self) -> list[str]:
        """All finished tables of the run, those with notes on it included."""
        linked = [f[1:-5] for f in self.store.fs.list_files(self.path) if f.endswith(".link")]
        return sorted({*linked, *(name for name in self.store.fs.list_dirs(self.path) if self.has_table(name))})

    def parts(self, name: str) -> list[Part]:
        """Where the table's files lie: the run's own folder, or parts shared with earlier runs."""
        linked = self.store.fs.read_text(self._link_path(name))
        lines = [line.split("\t") for line in (linked or "").splitlines() if line.strip()]
        return [Part(path, tuple(without)) for path, *without in lines] or [Part(self.table_path(name))]

    def _link(self, name: str, parts: list[Part]) -> None:
        self.store.fs.create_atomically(self._link_path(name), "\n".join(part.line() for part in parts))

    def read(self, name: str, *, with_files: bool = False) -> DataFrame:
        """The table, as the union of its parts; ``with_files`` adds the file of each row."""
        frames = []
        for part in self.parts(name):
            df = self.store.spark.read.parquet(part.path)
            path = F.col("_metadata.file_path")
            if part.without:  # Spark leaves these files out before it reads any
                df = df.where(~path.isin(*part.without))
            frames.append(df.withColumn(FILE, path) if with_files else df)
        return reduce(DataFrame.unionByName, frames)

    def data_files(self, name: str) -> dict[str, int]:
        """Size of each data file of the table."""
        found = {}
        for part in self.parts(name):
            found |= {f: n for f, n in self.store.fs.files_below(part.path).items() if f.endswith(".parquet") and f not in part.without}
        return found

    def share(self, name: str, other: "Run") -> None:
        """Take an unchanged table from ``other`` without copying its files."""
        if not self.store.fs.exists(self._link_path(name)):
            self._link(name, other.parts(name))

    def extend(self, name: str, other: "Run", added: DataFrame, *, compact=None, **kw) -> DataFrame:
        """The table of ``other`` plus the rows ``added``; only the added rows are written.

        Once a table consists of ``MAX_PARTS`` parts, the next merge rewrites
        it whole (``compact`` reshapes the union, e.g. re-clusters facts), so
        reads never fan out over an ever-growing list of folders.
        """
        link = self._link_path(name)
        if not self.store.fs.exists(link) and len(other.parts(name)) >= MAX_PARTS:
            if not self.store.fs.exists(f"{self.table_path(name)}/_SUCCESS"):
                whole = other.read(name).unionByName(added.select(*other.read(name).columns))
                self.write(name, compact(whole) if compact else whole, **kw)
            return self.read(name)
        if not self.store.fs.exists(link):
            if not self.store.fs.exists(f"{self.table_path(name)}/_SUCCESS"):
                self.write(name, added, **kw)
            self._link(name, [*other.parts(name), Part(self.table_path(name))])
        return self.read(name)

    def remove(self, name: str, other: "Run", gone: DataFrame, *, layout=None, **kw) -> DataFrame:
        """The table of ``other`` without the rows whose values equal a row of ``gone``.

        Only files that hold such rows are written anew, without them; all
        other files are shared. Their names pass through the driver, like every
        file listing.
        """
        if not self.store.fs.exists(self._link_path(name)):
            on, rows = gone.columns, other.read(name, with_files=True)
            touched = {r[0] for r in rows.join(gone, on, "left_semi").select(FILE).distinct().collect()}
            parts = []
            for part in other.parts(name):
                files = {f for f in self.store.fs.files_below(part.path) if f.endswith(".parquet")} if touched else set()
                without = (*part.without, *sorted(touched & files))
                if not touched or files - set(without):
                    parts.append(Part(part.path, without))
            if touched:
                rest = rows.where(F.col(FILE).isin(*touched)).join(gone, on, "left_anti").select(*other.read(name).columns)
                self.write(name, rest, layout=layout, **kw)
                parts.append(Part(self.table_path(name)))
            self._link(name, parts)
        return self.read(name)

    def _is_whole(self, name: str, other: "Run") -> bool:
        return len(other.parts(name)) >= MAX_PARTS

    def added(self, name: str, other: "Run | None" = None) -> DataFrame:
        """Rows this run added to a table it extends (relative to ``other`` when it was compacted)."""
        own = self.store.spark.read.parquet(self.table_path(name))
        if other is not None and self._is_whole(name, other):
            key = [c for c in own.columns if c.endswith("_id")][:1]
            return own.join(other.read(name).select(*key), key, "left_anti")
        return own

    def write(self, name: str, df: DataFrame, *, partition_by=None, layout=None, options=None) -> DataFrame:
        """Store a table of this run and return it read back, so keys are fixed."""
        if layout is not None:
            df = layout(df)
        writer = df.write.mode("overwrite").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(name))
        if partition_by and not any(f.endswith(".parquet") for f in self.store.fs.files_below(self.table_path(name))):
            # Without rows there are no partitions: one empty file keeps the columns.
            df.limit(0).write.mode("overwrite").parquet(self.table_path(name))
        return self.store.spark.read.parquet(self.table_path(name))

    def table(self, name: str, build, **kw) -> DataFrame:
        """The finished table ``name``, built and written only if missing."""
        if self.has_table(name):
            return self.read(name)
        return self.write(name, build(), **kw)

    @property
    def made_here(self) -> bool:
        """Whether this process started the run."""
        return self.path in _STARTED

    @property
    def checked(self) -> bool:
        return self.store.fs.exists(f"{self.path}/_CHECKED")

    @property
    def published(self) -> bool:
        return self.store.fs.exists(f"{self.path}/_PUBLISHED") and not self.outdated

    @property
    def outdated(self) -> bool:
        return self.store.fs.exists(f"{self.path}/_OUTDATED")

    def mark_checked(self) -> None:
        self.store.fs.write_text(f"{self.path}/_CHECKED", str(time.time()))


# Runs that this process started: only their files may be deleted again.
_STARTED: set[str] = set()


class RunStore:
    """All runs below one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = Storage(spark)

    def run_ids(self) -> list[str]:
        return sorted(self.fs.list_dirs(f"{self.root}/runs"))

    def runs(self) -> list[Run]:
        """All runs, the newest first."""
        return [Run(self, run_id) for run_id in reversed(self.run_ids())]

    def published_run(self) -> Run | None:
        return next((run for run in self.runs() if run.published), None)

    def outdated(self) -> list[str]:
        """Folders of runs that ``discard`` found outdated but could not delete."""
        return [run.path for run in self.runs() if run.outdated]

    def discard(self, runs: list[Run], keep: list[Run]) -> None:
        """Give up ``runs`` and delete their files, but for those that the runs of ``keep`` share.

        A run that an earlier process started is not deleted: it is only
        marked as outdated, no longer counts as published, and ``outdated``
        lists its folder for whoever looks after the storage.
        """
        used = {f for run in keep for name in run.table_names() for f in run.data_files(name)}
        for run in runs:
            self.fs.write_text(f"{run.path}/_OUTDATED", "")
            if not run.made_here:
                continue
            files = self.fs.files_below(run.path)
            # The markers of publication go first, so that no reader starts on half a run.
            for f in sorted(files, key=lambda f: (f.endswith(".parquet"), not f.endswith("_PUBLISHED"))):
                if f not in used:
                    self.fs.delete(f)
            self.fs.delete_empty(run.path)

    def published_fingerprint(self) -> str | None:
        run = self.published_run()
        if run is None:
            return None
        return self.fs.read_text(f"{run.path}/_INPUT")

    def start_run(self, fingerprint: str, *, resume: bool = True, kind: str = "refresh") -> Run:
        """Resume the newest unfinished run built from the same input, or start a new one."""
        if resume:
            published = self.published_run()
            for run_id in reversed(self.run_ids()):
                if run_id.split("-")[1:2] != [kind]:
                    continue
                if published is not None and run_id <= published.run_id:
                    break
                run = Run(self, run_id)
                if run.checked or run.outdated:
                    continue
                if self.fs.read_text(f"{run.path}/_INPUT") == fingerprint:
                    return run
        run_id = f"{time.time_ns():020d}-{kind}-{uuid.uuid4().hex[:8]}"
        run = Run(self, run_id)
        _STARTED.add(run.path)
        self.fs.write_text(f"{run.path}/_INPUT", fingerprint)
        return run

    def publish(self, run: Run) -> None:
        if not run.checked:
            raise RuntimeError(f"run {run.run_id} has not passed its checks")
        if not run.published:
            self.fs.create_atomically(f"{run.path}/_PUBLISHED", str(time.time()))
