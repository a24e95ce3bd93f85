"""Link documents whose sets of word shingles are similar, and group linked documents.

Documents with equal sets form one class and are represented by the smallest
doc_id. Representatives are joined on few shingles each: with all shingles in
one order, rare ones first, two similar sets must share one among their first
few (their prefixes). Candidates must also have compatible set sizes, and
enough room for common shingles behind the shared one. Remaining pairs are
verified on the whole sets, once each.

Groups of near copies share their prefixes, and listing all their pairs would
grow with the square of their number. So the first pass compares every document
only with the smallest one that shares a prefix shingle. A second pass compares
all remaining pairs that may be similar and are not yet in one group. Links
within a group can't change it, so no result is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.batches import slices, stored
from dimforge.operators.components import component_labels

#: Counters for the frequency order. Shingles that share one count as equally
#: frequent, which leaves the order total and the join exact.
COUNTERS = 1 << 20
#: Text that a task turns into shingles at a time; their hashes take some 20 times as much memory.
SLICE_BYTES = 4_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; one-to-one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (runs without ASCII white space), and where each text's words end.

    ``lower`` first turns A-Z into a-z. A null text has no words.
    """
    if lower:
        texts = pc.ascii_lower(texts)
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    ends = words.offsets.to_numpy()[1:].astype(np.int64) - words.offsets[0].as_py()
    flat = words.flatten()
    full = pc.not_equal(pc.binary_length(flat), 0)
    keep = full.to_numpy(zero_copy_only=False)
    if not keep.all():
        ends = np.concatenate([[0], np.cumsum(keep)])[ends]
        flat = flat.filter(full)
    return string_hashes(flat), ends


def string_hashes(strings: pa.Array) -> np.ndarray:
    """64-bit hashes of strings, from their bytes read in steps of eight."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    data = np.concatenate([np.frombuffer(strings.buffers()[2] or b"", np.uint8)[: offsets[-1] if len(offsets) else 0], np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    start, length = offsets[:-1], np.diff(offsets)
    hashes = length.astype(np.uint64) * MIX
    left = np.arange(len(start))
    while len(left):
        part = np.ascontiguousarray(eight[start]).view("<u8").ravel()
        spare = np.maximum(0, 8 - length).astype(np.uint64) * np.uint64(8)
        hashes[left] = mixed(hashes[left] ^ (part << spare >> spare) + MIX)
        more = length > 8
        left, start, length = left[more], start[more] + 8, length[more] - 8
    return hashes


def shingle_sets(texts: pa.Array, size: int, lower: bool) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than ``size`` words are one shingle."""
    hashes, ends = word_hashes(texts, lower)
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(size):
        rolled[: len(hashes) - i] = mixed(rolled[: len(hashes) - i] + hashes[i:] + MIX)
    at = 0
    for end in ends.tolist():
        own = hashes[at:end]
        if 0 < len(own) < size:
            value = np.zeros(1, np.uint64)
            for h in own:
                value = mixed(value + h + MIX)
            yield value + np.uint64(len(own))
        else:
            yield np.unique(rolled[at : max(at, end - size + 1)])
        at = end


def needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Least intersection with which sets of sizes ``a`` and ``b`` are similar."""
    return -(-percent * (a + b) // (100 + percent))


def describe_sets(docs: DataFrame, counts: Broadcast, size: int, percent: int, lower: bool) -> DataFrame:
    """One row per document: the size and fingerprint of its shingle set, its prefix, and how its shingles spread over 8 parts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            rows = []
            for own in shingle_sets(batch.column("text"), size, lower):
                n = len(own)
                order = np.lexsort((own, counts.value[(own % np.uint64(COUNTERS)).astype(np.int64)]))
                prefix = own[order[: n + percent * -n // 100 + 1]] if n else own
                rows.append((n, int(mixed(own).sum().view(np.int64)), int(mixed(own * MIX).sum().view(np.int64)), prefix.view(np.int64), np.bincount((own >> np.uint64(61)).astype(np.int64), minlength=8)))
            columns = list(zip(*rows, strict=True))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=["doc_id", "n", "print1", "print2", "prefix", "parts"])

    return docs.mapInArrow(describe, "doc_id long, n long, print1 long, print2 long, prefix array<long>, parts array<int>")


def shingle_counts(docs: DataFrame, size: int, lower: bool) -> np.ndarray:
    """How many shingles of all documents fall to each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            for own in shingle_sets(batch.column("text"), size, lower):
                np.add.at(total, (own % np.uint64(COUNTERS)).astype(np.int64), 1)
        for piece, part in enumerate(np.split(total, 64)):
            yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([part], pa.list_(pa.int64()))], names=["piece", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.asarray(c.values) for c in table.column("counts")], axis=0)
        return pa.table({"piece": table.column("piece")[:1], "counts": pa.array([total], pa.list_(pa.int64()))})

    schema = "piece long, counts array<long>"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("piece").applyInArrow(add, schema).toArrow()
    total = np.zeros(COUNTERS, np.int64)
    for piece, counts in zip(rows.column("piece").to_pylist(), rows.column("counts"), strict=True):
        total[piece * (COUNTERS // 64) :][: COUNTERS // 64] = np.asarray(counts.values)
    return total


def whole_sets(docs: DataFrame, size: int, lower: bool) -> DataFrame:
    """The shingle set of each document."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            sets = [own.view(np.int64) for own in shingle_sets(batch.column("text"), size, lower)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return docs.mapInArrow(hashes, "doc_id long, shingles array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, facts: DataFrame, size: int, percent: int, lower: bool) -> DataFrame:
    """Keep the pairs (a, b) of documents whose whole sets are similar.

    Whole sets are large, so only documents of pairs that pass the bound on
    their common shingles get theirs computed and moved.
    """
    for side in "ab":
        pairs = pairs.join(facts.select(F.col("doc_id").alias(side), F.col("parts").alias(f"parts_{side}"), F.col("n").alias(f"n_{side}")), side)
    # Sets can't share more shingles than the smaller of them has in each part.
    most = "aggregate(zip_with(parts_a, parts_b, (x, y) -> least(x, y)), 0, (s, x) -> s + x)"
    pairs = stored(pairs.where(f"{100 + percent} * {most} >= {percent} * (n_a + n_b)").select("a", "b", "n_a", "n_b"), "likely-pairs")
    members = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "likely-documents")
    sets = stored(whole_sets(docs.join(members, "doc_id", "left_semi"), size, lower), "shingle-sets")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return pairs.where(f"{100 + percent} * size(array_intersect(set_a, set_b)) >= {percent} * (n_a + n_b)").select("a", "b")


def equal_sets(facts: DataFrame) -> DataFrame:
    """Documents whose set equals that of a document with a smaller doc_id, and the smallest such one as ``class``.

    A set that at least one in a thousand documents has would fill a task of
    its own. There are at most a thousand of those, so they are broadcast.
    """
    known = ["n", "print1", "print2"]
    common = max(2, -(-facts.count() // 1000))
    facts = facts.where("n > 0").select("doc_id", *known)
    classes = facts.groupBy(*known).agg(F.min("doc_id").alias("class"), F.count("*").alias("copies")).where("copies > 1")
    classes = stored(classes, "equal-sets")
    large = F.broadcast(classes.where(F.col("copies") >= common).drop("copies"))
    small = classes.where(F.col("copies") < common).drop("copies")
    copies = facts.join(large, known).union(facts.join(large, known, "left_anti").join(small, known).select(*known, "doc_id", "class"))
    return copies.where("doc_id != class").select("doc_id", "class").distinct()


def group_similar(docs: DataFrame, *, size: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """Group documents that are linked by similar shingle sets, over any number of links.

    ``docs`` has doc_id and text. Two documents are linked when their sets of
    shingles (``size`` words in a row) have a Jaccard similarity of at least
    ``percent`` percent. Returns doc_id, n_shingles and component_id, the
    smallest doc_id of the group. A document without words is linked with
    nothing. Rows that repeat a doc_id with other text are not supported:
    results come one per row, grouped by that doc_id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, size, lower))
    facts = stored(describe_sets(docs, counts, size, percent, lower), "shingle-facts")
    # Copies that another document stands for.
    copies = stored(equal_sets(facts), "copies")
    single = facts.where("n > 0").join(copies, "doc_id", "left_anti")
    index = single.select("doc_id", "n", F.posexplode("prefix").alias("at", "token"))
    shared = index.groupBy("token").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min_by(F.struct("n", "at"), "doc_id").alias("f")).where("first < last")
    index = stored(index.join(shared.select("token", "first", "f"), "token"), "shared-shingles")

    def room(a: str, b: str) -> str:
        """Whether pair sizes and the places of the common shingle leave room for a similar rest."""
        common = f"least({a}.n - {a}.at, {b}.n - {b}.at)"
        return f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) AND {100 + percent} * {common} >= {percent} * ({a}.n + {b}.n)"

    own = index.withColumn("d", F.struct("n", "at"))
    stars = stored(own.where("doc_id != first").where(room("f", "d")).select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct(), "first-pairs")
    links = stored(_verified(stars, docs, facts, size, percent, lower), "links")

    labels = stored(component_labels(links), "groups")
    tagged = index.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("token", "doc_id", "n", "at", F.coalesce("component", "doc_id").alias("group"))
    sizes = tagged.groupBy("token", "group").agg(F.count("*").alias("size"))
    main = sizes.groupBy("token").agg(F.count("*").alias("groups"), F.max_by("group", F.struct("size", "group")).alias("main")).where("groups > 1").select("token", "main")
    tagged = stored(tagged.join(main, "token"), "open-shingles")
    rest = tagged.where("group != main").alias("x").join(tagged.alias("y"), F.expr(f"x.token = y.token AND x.group != y.group AND (y.group = y.main OR x.doc_id < y.doc_id) AND {room('x', 'y')}"))
    rest = rest.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct().join(stars, ["a", "b"], "left_anti")
    links = links.union(_verified(stored(rest, "further-pairs"), docs, facts, size, percent, lower)).union(copies.select(F.col("class").alias("a"), F.col("doc_id").alias("b")))
    groups = component_labels(links)
    result = facts.select("doc_id", F.col("n").alias("n_shingles")).join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
