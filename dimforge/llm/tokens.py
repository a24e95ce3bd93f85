"""Token ids of whole texts, with each distinct word encoded once.

The tokenizer drops white space and never joins characters across it, so the
ids of a text are the ids of its words in order. Corpora repeat their words:
encoding the distinct ones and looking the rest up gives the same ids in a
fraction of the time.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dimforge.llm.batches import ragged_take

#: Letters, then punctuation: such a word's ids are those of its two parts.
PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,!?:;*#$%&]*)$"
#: Words that one worker process remembers; further ones are encoded each time.
REMEMBERED = 400_000


class _Ids:
    """Ids of distinct strings: ``flat[start[i]:start[i] + length[i]]`` belong to string i."""

    def __init__(self) -> None:
        self.flat, self.start, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, flat: np.ndarray, length: np.ndarray) -> None:
        self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(length) - length])
        self.flat, self.length = np.concatenate([self.flat, flat]), np.concatenate([self.length, length])


class WordEncoder:
    """Encodes texts with a tokenizer whose words end in ``</w>`` and whose ids skip white space."""

    def __init__(self, path: str, end_id: int = 1) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words, self.ids = pa.array([], pa.string()), _Ids()

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _letters(self, words: pa.Array) -> _Ids:
        """Ids of distinct words of letters, remembered between calls."""
        place = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(place))
        known = pc.fill_null(place, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        table = _Ids()
        table.flat, table.start, table.length = self.ids.flat, self.ids.start, self.ids.length
        if len(new):
            texts = new.to_pylist()
            lines = [" ".join(texts[i : i + 500]) for i in range(0, len(texts), 500)]
            flat, _ = self._one_by_one(lines)
            ends = np.flatnonzero(self.ends_word[flat]) + 1
            assert len(ends) == len(texts), "the tokenizer splits words of letters"
            length = np.diff(ends, prepend=0)
            known[known < 0] = len(table.start) + np.arange(len(texts))
            table.add(flat, length)
            if len(self.words) + len(new) <= REMEMBERED:
                self.words, self.ids = pa.concat_arrays([self.words, new]), table
        found = _Ids()
        found.flat, found.start, found.length = table.flat, table.start[known], table.length[known]
        return found

    def _distinct(self, words: pa.Array) -> _Ids:
        """Ids of distinct words of any kind."""
        parts = pc.extract_regex(words, PLAIN_WORD)
        plain = pc.is_valid(parts)
        letters = pc.utf8_lower(parts.filter(plain).field("letters")).dictionary_encode()
        marks = parts.filter(plain).field("marks").dictionary_encode()
        pool, own = _Ids(), self._letters(letters.dictionary)
        pool.flat, pool.start, pool.length = own.flat, own.start, own.length
        for more in (marks.dictionary, words.filter(pc.invert(plain))):
            pool.add(*self._one_by_one(more.to_pylist()))
        which = np.full((len(words), 2), len(pool.start))
        is_plain = plain.to_numpy(zero_copy_only=False)
        first_mark, first_other = len(letters.dictionary), len(letters.dictionary) + len(marks.dictionary)
        which[is_plain, 0] = letters.indices
        which[is_plain, 1] = marks.indices.to_numpy() + first_mark
        which[~is_plain, 0] = first_other + np.arange(len(words) - is_plain.sum())
        pool.add(np.zeros(0, np.uint32), np.zeros(1, np.int64))
        found = _Ids()
        found.add(ragged_take(pool.flat, pool.start[which.ravel()], pool.length[which.ravel()]), pool.length[which].sum(axis=1))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by the end id, and where each text ends among them.

        A null text counts as empty.
        """
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        found = self._distinct(coded.dictionary)
        found.add(np.array([self.end_id], np.uint32), np.ones(1, np.int64))
        codes = np.insert(coded.indices.to_numpy(), ends, len(found.start) - 1)
        length = found.length[codes]
        ids = ragged_take(found.flat, found.start[codes], length)
        return ids, np.cumsum(length)[ends + np.arange(len(ends))]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and tokenizer file."""
    return WordEncoder(path)
