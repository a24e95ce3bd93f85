"""Remove byte strings that an earlier document holds, with suffix arrays.

Only places whose surroundings also occur in another document are sorted. Each
such place is sent, with the bytes around it, to a bucket chosen by its content,
so all occurrences of a string meet there. A bucket sorts the suffixes of its
distinct surroundings. Suffixes that share their first ``length`` bytes are then
neighbours, and the smallest doc_id among them is their source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimforge.llm.exchange import Anchors, Messages, answer_repeated, exchange, in_blocks, map_blocks, split_by
from dimforge.llm.substring_dedup import run_hashes


def lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Group all suffixes by their longest Lyndon prefix.

    Returns each suffix's group, the length of each group's prefix, and the
    groups in ascending order. Groups are handled from the highest down. For
    each suffix of a group, the nearest earlier suffix in a lower group (its
    previous smaller one) gets the group's prefix appended to its own. Those
    which get it more often rank higher.
    """
    size = len(symbols)
    distinct = sorted(set(symbols))
    number = {symbol: i for i, symbol in enumerate(distinct)}
    group = [number[s] for s in symbols]
    members: list[list[int]] = [[] for _ in distinct]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * len(distinct)
    below = list(range(-1, len(distinct) - 1))
    above = [*range(1, len(distinct)), -1]
    smaller = [-2] * size  # previous smaller suffix; -2: not known yet
    order, now = [], len(distinct) - 1
    while now >= 0:
        order.append(now)
        raised: dict[int, int] = {}
        for i in members[now]:
            if group[i] == now:
                before = i - 1
                while before >= 0 and smaller[before] != -2:
                    before = smaller[before]
                smaller[i] = before
                if before >= 0:
                    raised[before] = raised.get(before, 0) + 1
        new: dict[tuple[int, int], int] = {}
        places = raised if len(raised) < 2 else sorted(raised, key=lambda p: -raised[p])
        for place in places:
            old, times = group[place], raised[place]
            target = new.get((old, times))
            if target is None:
                target = new[old, times] = len(length)
                length.append(length[old] + times * length[now])
                members.append([])
                up = above[old]
                above.append(up)
                below.append(old)
                above[old] = target
                if up >= 0:
                    below[up] = target
            group[place] = target
            members[target].append(place)
        now = below[now]
    return group, length, order[::-1]


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes in ascending order, in linear time and without recursion.

    A suffix is its longest Lyndon prefix followed by a smaller suffix. Going
    through the suffixes in ascending order therefore meets the members of each
    group in their order.
    """
    size = len(symbols)
    group, length, order = lyndon_groups(symbols)
    count = [0] * len(length)
    for g in group:
        count[g] += 1
    free, at = [0] * len(length), 0
    for g in order:
        free[g] = at
        at += count[g]
    behind: list[list[int] | None] = [None] * (size + 1)
    for i in range(size):
        rest = i + length[group[i]]
        if behind[rest] is None:
            behind[rest] = [i]
        else:
            behind[rest].append(i)
    result = [0] * size
    for r in range(-1, size):
        for i in behind[result[r] if r >= 0 else size] or ():
            result[free[group[i]]] = i
            free[group[i]] += 1
    return result


def _rows(*columns: np.ndarray) -> np.ndarray:
    """Rows of bytes as single values that sort and compare as a whole."""
    table = np.column_stack([c.astype(np.uint8) for c in columns])
    return table.view(f"V{table.shape[1]}").ravel()


def earliest(around: np.ndarray, low: np.ndarray, high: np.ndarray, docs: np.ndarray, length: int, together: int = 6) -> np.ndarray:
    """The smallest doc_id that holds each string of ``length`` bytes in the given surroundings.

    ``around`` has one row of bytes per place, known from ``low`` up to
    ``high``. All rows agree in size, and a string starts at each of their
    first offsets. ``together`` neighbouring offsets are handled at a time.
    Their strings share a core, which counts as one symbol when the suffixes
    are sorted. Rows equal in all bytes concerned need no sorting.
    """
    offsets = around.shape[1] - length + 1
    found = np.repeat(docs[:, None], offsets, axis=1)
    for first in range(0, offsets, together):
        last = min(first + together, offsets) - 1
        side = last - first
        start = np.clip(low - first, 0, side + 1)
        stop = np.clip(high - first - length, -1, side)
        fits = np.flatnonzero(start <= stop)
        if not len(fits):
            continue
        part = around[fits, first : last + length]
        _, one, which = np.unique(_rows(start[fits], stop[fits] + 1, part), return_index=True, return_inverse=True)
        least = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(least, which, docs[fits])
        part, start, stop = part[one], start[fits][one], stop[fits][one]
        _, core = np.unique(_rows(part[:, side:length]), return_inverse=True)
        mixed = np.flatnonzero(np.bincount(core)[core] > 1)
        best = np.repeat(least[:, None], side + 1, axis=1)
        mixed = mixed[np.argsort(core[mixed], kind="stable")]
        cuts = np.flatnonzero(np.diff(core[mixed], prepend=-1))
        while len(mixed):
            # Whole cores at a time, to keep the sorted text short.
            to = cuts[cuts >= 20_000][:1]
            now, mixed = (mixed[: to[0]], mixed[to[0] :]) if len(to) else (mixed, mixed[:0])
            cuts = cuts[cuts >= len(now)] - len(now)
            text = np.full((len(now), 2 * side + 2), -1)
            text[:, :side], text[:, side], text[:, side + 1 : -1] = part[now, :side], 256 + core[now], part[now, length:]
            places = np.array(suffix_array(text.ravel().tolist()))
            row, offset = places // text.shape[1], places % text.shape[1]
            valid = (offset >= start[now][row]) & (offset <= stop[now][row])
            places, row, offset = places[valid], row[valid], offset[valid]
            strings = np.lib.stride_tricks.sliding_window_view(text.ravel(), side + 1)[places]
            new = np.flatnonzero(np.append(True, (strings[1:] != strings[:-1]).any(axis=1)))
            group = np.minimum.reduceat(least[now][row], new)
            best[now[row], offset] = np.repeat(group, np.diff(np.append(new, len(row))))
        found[fits, first : last + 1] = best[which]
    return found


def remove_repeated_bytes(docs: DataFrame, *, length: int = 50, part: int = 28) -> DataFrame:
    """Remove each byte in a string of ``length`` bytes that also starts in a document with a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (unbroken removed runs) and
    ``kept``, the remaining bytes. Texts are UTF-8; matches never cross
    documents and are judged on the input. A null text is empty; rows with one
    doc_id count as one document for each other.
    """
    blocks = in_blocks(docs)
    buckets = max(1, blocks.count())
    reach = length - part

    def parse(arrays: list) -> Anchors:
        """The anchors of a block. Each byte takes many times its size on the way, so this goes by about 1 MB of documents."""
        _, ends, data = arrays

        def parts() -> Iterator[Anchors]:
            first = start = 0
            while first < len(ends):
                last = max(first + 1, int(np.searchsorted(ends, start + 1_000_000, side="right")))
                end = int(ends[last - 1])
                yield Anchors(run_hashes(data[start:end].astype(np.uint64), part), ends[first:last] - start, length, part)
                first, start = last, end

        return Anchors.joined(parts())

    def ask_repeated(arrays: list) -> Messages:
        return parse(arrays).ask(buckets)

    def surroundings(arrays: list, repeated: dict) -> tuple:
        """The distinct surroundings of repeated anchors, and which one each anchor has (-1: none)."""
        ids, ends, data = arrays
        anchors = parse(arrays)
        chosen = np.flatnonzero(anchors.repeated(repeated, buckets)) if len(anchors.keys) else np.zeros(0, np.int64)
        place, owner = anchors.place[chosen], anchors.owner[chosen]
        low = np.maximum(0, np.append(0, ends)[owner] - (place - reach))
        high = np.minimum(length + reach, ends[owner] - (place - reach))
        padded = np.concatenate([np.zeros(reach, np.uint8), data, np.zeros(length, np.uint8)])
        around = np.lib.stride_tricks.sliding_window_view(padded, length + reach)[place].copy()
        column = np.arange(length + reach)
        around[(column < low[:, None]) | (column >= high[:, None])] = 0
        _, one, which = np.unique(_rows(low, high, around), return_index=True, return_inverse=True)
        least = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(least, which, ids[owner])
        of_anchor = np.full(len(anchors.keys), -1)
        of_anchor[chosen] = which
        return anchors, of_anchor, anchors.keys[chosen][one], around[one], low[one], high[one], least

    def ask_sources(arrays: list, repeated: dict) -> Messages:
        _, _, keys, around, low, high, least = surroundings(arrays, repeated)
        return {bucket: [around[at].ravel(), low[at].astype(np.uint8), high[at].astype(np.uint8), least[at]] for bucket, at in split_by(keys, buckets)}

    def answer(messages: list) -> list:
        around, low, high, least = (np.concatenate([m[i] for m in messages]) for i in range(4))
        found = earliest(around.reshape(-1, length + reach), low.astype(np.int64), high.astype(np.int64), least, length)
        return [[part.ravel()] for part in np.split(found, np.cumsum([len(m[1]) for m in messages])[:-1])]

    def finish(block: int, arrays: list, repeated: dict, found: dict) -> list[pa.Array]:
        ids, ends, data = arrays
        anchors, of_anchor, keys, *_ = surroundings(arrays, repeated)
        earlier = np.full((len(keys) + 1, reach + 1), np.iinfo(np.int64).max)
        for bucket, at in split_by(keys, buckets):
            earlier[at] = found[bucket][0].reshape(-1, reach + 1)
        shared = np.flatnonzero((of_anchor >= 0)[anchors.of_window])
        window, anchor = anchors.window[shared], anchors.of_window[shared]
        starts = window[earlier[of_anchor[anchor], window - anchors.place[anchor] + reach] < ids[anchors.doc[shared]]]
        # No window starts twice, so the number of open ones changes by one at most.
        change = np.zeros(len(data) + 1, np.int8)
        change[starts] += 1
        change[starts + length] -= 1
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        rows, start = [], 0
        for doc_id, end in zip(ids.tolist(), ends.tolist(), strict=True):
            own = gone[start:end]
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            rows.append((doc_id, end - start, int(own.sum()), spans, data[start:end][~own].tobytes()))
            start = end
        return [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.binary()], strict=True)]

    blocks = exchange(blocks, ask_repeated, answer_repeated, "repeated")
    blocks = exchange(blocks, ask_sources, answer, "sources")
    return map_blocks(blocks, finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
