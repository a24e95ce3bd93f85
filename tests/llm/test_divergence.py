"""Source divergence against a plain count; the documents are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from dimforge.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count long"


def plain_divergence(docs, min_docs, top_terms):
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for _, text, lang, source, *_ in docs]
    rows = []
    for lang in {t[0] for t in texts}:
        held = Counter(w for x, _, words in texts if x == lang for w in set(words))
        kept = sorted(w for w, n in held.items() if n >= min_docs)

        def shares(counts):
            total = sum(counts[w] for w in kept)
            return {w: 1 + 1_000_000_000 * (counts[w] + 1) // (total + len(kept)) for w in kept}

        counts = {s: Counter(w for x, y, words in texts if (x, y) == (lang, s) for w in words) for s in {t[1] for t in texts if t[0] == lang}}
        share, typical = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in counts:
            pairs = [(o, sum((share[s][w] - share[o][w]) ** 2 // share[o][w] for w in kept)) for o in counts if o != s]
            terms = [(w, (share[s][w] - typical[w]) ** 2 // typical[w]) for w in kept if counts[s][w] and share[s][w] > typical[w]]
            for part, found, top in (("pair", pairs, None), ("term", terms, top_terms)):
                found = sorted(found, key=lambda f: (-f[1], f[0].encode()))[:top]
                rows += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(found, 1)]
    return rows


def test_equals_a_plain_count(spark):
    rng = random.Random(11)
    words = ["Tea", "tea", "ÉTÉ", "été", "x1y", "naïve", "日本", "it's", "b_c", "😀", "rare", "Zz"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(12))), rng.choice(["en", "fr", "a b"]), rng.choice(["web", "books", "src 1", None]), "extra", i) for i in range(60)]
    docs += [(100, None, "en", "silent", None, 0), (101, "alone", "xx", "p", None, 0), (102, "", "xx", "q", None, 0), (103, "tea " * 5000, None, None, None, 0)] + [docs[0]] * 3
    docs += [(110 + i, "same words", None, "t", None, 0) for i in range(3)]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(5)
    for top in (200, 3):
        found = source_divergence(frame, top_terms=top)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, found.collect())) == sorted(plain_divergence(docs, 3, top))


def test_tables_without_terms(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert source_divergence(empty).collect() == []
    lone = spark.createDataFrame([(1, "word", "en", "a", None, 0), (2, None, "en", "b", None, 0)], SCHEMA)
    assert sorted(map(tuple, source_divergence(lone).collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_every_ascii_character_but_letters_parts_terms(spark):
    words = [f"a{chr(c)}b" for c in range(128)] + ["a\x80b", "aéb", "a\u2028b"]
    docs = [(i, " ".join(words), "en", source, None, 0) for i, source in enumerate(["web", "web", "books"])] + [(3, "a c", "en", "web", None, 0)]
    found = source_divergence(spark.createDataFrame(docs, SCHEMA))
    assert sorted(map(tuple, found.collect())) == sorted(plain_divergence(docs, 3, 200))
