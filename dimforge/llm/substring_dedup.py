"""Remove passages that an earlier document holds, by looking up all their word windows.

The corpus itself is the reference. Its word windows are indexed in blocks by
content, so a text meets each reference block that can hold a passage of it.
Neighbouring windows whose first source is the same document form a factor, which
may be shorter than the longest match with some document. Windows across the border of two factors are
looked up like all others, so a passage that different documents supply in
parts is still found whole. Words of all sufficiently long factors are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimforge.llm.exchange import Anchors, Messages, answer_repeated, exchange, in_blocks, map_blocks, split_by
from dimforge.llm.ngram_join import MIX, mixed, word_hashes

NO_SOURCE = np.iinfo(np.int64).max


def _texts(ends: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` symbols from each position on, put together from runs of 1, 2, 4 and so on."""

    def joined(left: np.ndarray, right: np.ndarray, size: int, factor: int) -> np.ndarray:
        total = left * np.uint64(factor)
        total[: max(0, len(total) - size)] += right[size:]
        return total

    whole, done, run, size, factor = np.zeros(len(symbols), np.uint64), 0, symbols, 1, int(MIX)
    while done < length:
        if length & size:
            whole = joined(whole, run, done, factor)
            done += size
        if done < length:
            run = joined(run, run, size, factor)
            size, factor = 2 * size, factor * factor % 2**64
    return mixed(whole)


def first_sources(ids: np.ndarray, windows: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct window hashes, the smallest doc_id of each, and which one each window has."""
    distinct, inverse = np.unique(windows, return_inverse=True)
    least = np.full(len(distinct), NO_SOURCE)
    np.minimum.at(least, inverse, ids[owners])
    return distinct, least, inverse


def answer_sources(messages: list) -> list:
    """One reference block: index its windows and tell each asking block which have an earlier source."""
    windows, sources = (np.concatenate([m[i] for m in messages]) for i in (0, 1))
    order = np.lexsort((sources, windows))
    new = np.flatnonzero(np.diff(windows[order], prepend=windows[order[:1]] + np.uint64(1)) != 0)
    best = np.empty(len(order), np.int64)
    best[order] = np.repeat(sources[order[new]], np.diff(np.append(new, len(order))))
    earlier = best < sources
    cuts = np.cumsum([len(m[0]) for m in messages])[:-1]
    return [[np.flatnonzero(e).astype(np.uint32), b[e]] for e, b in zip(np.split(earlier, cuts), np.split(best, cuts), strict=True)]


def factors(sources: np.ndarray, doc_id: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse one document: start, end and source of each run of words that an earlier document supplies.

    ``sources`` has the smallest doc_id for the window from each word on.
    """
    known = sources < doc_id
    changes = np.flatnonzero(np.diff(np.where(known, sources, NO_SOURCE), prepend=NO_SOURCE, append=NO_SOURCE))
    starts = changes[:-1][known[changes[:-1]]] if len(changes) else changes
    ends = changes[np.searchsorted(changes, starts, side="right")] if len(starts) else starts
    return starts, ends + length - 1, sources[starts]


def remove_repeated_passages(docs: DataFrame, *, length: int = 13, part: int = 4) -> DataFrame:
    """Remove each word in a run of ``length`` words that also starts in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed, n_factors and ``kept``, the remaining
    words joined by spaces. Runs are judged on the input. A null text has no
    words; rows with one doc_id count as one document for each other.
    """
    blocks = in_blocks(docs)
    buckets = max(1, blocks.count())

    def parse(arrays: list) -> tuple[np.ndarray, np.ndarray, Anchors]:
        ids, ends, data = arrays
        words, word_ends = word_hashes(_texts(ends, data), lower=False)
        return words, word_ends, Anchors(run_hashes(words, part), word_ends, length, part)

    def ask_repeated(arrays: list) -> Messages:
        return parse(arrays)[2].ask(buckets)

    def open_windows(arrays: list, repeated: dict) -> tuple:
        words, word_ends, anchors = parse(arrays)
        chosen = anchors.repeated(repeated, buckets)[anchors.of_window] if len(anchors.window) else np.zeros(0, bool)
        places = anchors.window[chosen]
        return word_ends, places, *first_sources(arrays[0], run_hashes(words, length)[places], anchors.doc[chosen])

    def ask_sources(arrays: list, repeated: dict) -> Messages:
        _, _, windows, sources, _ = open_windows(arrays, repeated)
        return {bucket: [windows[at], sources[at]] for bucket, at in split_by(windows, buckets)}

    def finish(block: int, arrays: list, repeated: dict, found: dict) -> list[pa.Array]:
        word_ends, places, windows, least, inverse = open_windows(arrays, repeated)
        for bucket, at in split_by(windows, buckets):
            which, source = found[bucket]
            least[at[which]] = source
        sources = np.full(word_ends[-1] if len(word_ends) else 0, NO_SOURCE)
        sources[places] = least[inverse]
        ids, ends, data = arrays
        rows, start, first = [], 0, 0
        for doc_id, end, last in zip(ids.tolist(), ends.tolist(), word_ends.tolist(), strict=True):
            begins, stops, _ = factors(sources[first:last], doc_id, length)
            words = data[start:end].tobytes().split()
            change = np.bincount(begins, minlength=len(words) + 1) - np.bincount(stops, minlength=len(words) + 1)
            gone = np.cumsum(change)[:-1] > 0
            kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if len(begins) else words
            rows.append((doc_id, len(words), len(words) - len(kept), len(begins), b" ".join(kept).decode()))
            start, first = end, last
        return [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.string()], strict=True)]

    blocks = exchange(blocks, ask_repeated, answer_repeated, "repeated")
    blocks = exchange(blocks, ask_sources, answer_sources, "sources")
    return map_blocks(blocks, finish, "doc_id long, n_words long, n_removed long, n_factors long, kept string")
