"""Corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm.mixing import fit_rates, mix_to_targets
from dimforge.llm.neighbours import nearest
from dimforge.llm.ngram_join import group_similar
from dimforge.llm.packing import best_fit, pack_documents
from dimforge.llm.quality_rules import apply_quality_rules
from dimforge.llm.range_coder import decode, encode
from dimforge.llm.secret_scan import find_secrets, redact, scan_secrets
from dimforge.llm.substring_dedup import remove_repeated_passages
from dimforge.llm.suffix_dedup import remove_repeated_bytes, suffix_array
from dimforge.llm.token_files import read_token_files, with_starts, write_token_files
from dimforge.llm.warc import read_records, write_archives

WORD = re.compile("[^\x20\x09-\x0d]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts() -> list[tuple[int, str | None]]:
    """Null, empty, blank, short, repeated and overlapping texts, some with accents or odd spaces."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mé", "ru", "ti") for b in ("n", "sk", "ß", "vo")]
    base = [" ".join(rng.choices(words, k=90)) for _ in range(6)]
    texts = [None, "", " \t\n", "one", "a b c", "x\x0by\r\nz"]
    texts += [base[0], base[0], base[1][:200] + " new words " + base[2][100:], base[1], base[2], base[3].upper(), base[3]]
    texts += [base[4].replace(" ", "  ", 3), base[4] + " end", base[5], "ab " * 80, "line here\nline here\n\nline there\n" * 3]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").withColumn("spans", F.lit("an extra column")).repartition(3)


def test_passages_of_earlier_documents_go(docs, texts):
    first, words = {}, {d: WORD.findall(t or "") for d, t in texts}
    for d, w in words.items():
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), d)
    for row in remove_repeated_passages(docs).collect():
        w = words[row.doc_id]
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < row.doc_id for j in range(i, i + 13)}
        assert (row.n_words, row.n_removed, row.kept) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))


def test_bytes_of_earlier_documents_go(docs, texts):
    first, data = {}, {d: (t or "").encode() for d, t in texts}
    for d, b in data.items():
        for i in range(len(b) - 49):
            first.setdefault(b[i : i + 50], d)
    for row in remove_repeated_bytes(docs).collect():
        b = data[row.doc_id]
        gone = {j for i in range(len(b) - 49) if first[b[i : i + 50]] < row.doc_id for j in range(i, i + 50)}
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(b), len(gone), bytes(x for j, x in enumerate(b) if j not in gone))
        assert row.n_spans == sum(j - 1 not in gone for j in gone)


def test_suffix_array_sorts_suffixes():
    rng = random.Random(1)
    for _ in range(300):
        text = [rng.randint(0, rng.choice([0, 1, 3])) for _ in range(rng.randint(0, 30))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 30)])
def test_similar_documents_share_a_group(docs, texts, size, percent):
    sets = {}
    for d, t in texts:
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(docs, size=size, percent=percent).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}


def test_statistics_and_verdicts(docs, texts):
    rows = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    for d, t in texts:
        w, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        repeated = {j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(i, i + 5)}
        row = rows[d]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    assert rows[6].kept and rows[11].failed_rule == "capitals"
    assert apply_quality_rules(docs).where("kept AND n_words > 20").count() == sum(r.kept and r.n_words > 20 for r in rows.values())


def test_secrets_in_nested_layers():
    import base64
    import gzip

    # A made-up credential, hidden in ever more layers.
    plain = "password = abcdef123456XYZ"
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    twice = base64.b64encode(("note " + packed).encode()).decode()
    for hidden in (packed, twice, plain.replace("=", "%3D"), plain.replace("=", "\\u003d")):
        text = f"é start {hidden} end"
        direct, spans = find_secrets(text)
        assert not direct and len(spans) == 1
        assert text[spans[0][1] : spans[0][2]] in hidden
        assert "abcdef" not in redact(text, spans)
    assert find_secrets("token: short") == ([], [])
    assert find_secrets(plain)[1] == [("assign", 0, len(plain))]


def test_secrets_behind_long_and_joined_archives():
    import base64
    import bz2
    import gzip

    # A made-up credential behind 34 MB of filler, in a second member, and behind text that is cut inside a character.
    plain = b"password = abcdef123456XYZ"
    long = b"some filler, " * 2_600_000 + plain
    for data in (gzip.compress(long), gzip.compress(b"first") + gzip.compress(plain), bz2.compress(b"first") + bz2.compress(plain), gzip.compress(gzip.compress("é".encode() * 999_999 + plain))):
        text = f"see {base64.b64encode(data).decode()} end"
        assert find_secrets(text)[1] == [("assign", 4, len(text) - 4)]


def test_secrets_in_codes_longer_than_the_kept_end(monkeypatch):
    import base64
    import gzip

    monkeypatch.setattr("dimforge.llm.secret_scan.PIECE", 1 << 13)
    monkeypatch.setattr("dimforge.llm.secret_scan.LONGEST_END", 1 << 15)
    # A made-up credential at the end of a long archive, which is encoded within another one.
    noise = np.random.default_rng(1).bytes(30_000).hex(" ").encode()
    inner = base64.b64encode(gzip.compress(noise + b"; password = abcdef123456XYZ"))
    text = f"see {base64.b64encode(gzip.compress(inner)).decode()} end"
    assert find_secrets(text)[1] == [("assign", 4, len(text) - 4)]


def test_secrets_in_wrapped_and_prefixed_base64():
    import base64
    import gzip

    # A made-up credential, encoded over several lines or directly behind other characters.
    plain = b"some words before it, and then password = abcdef123456XYZ; words behind it"
    for data in (plain, gzip.compress(plain)):
        code = base64.b64encode(data).decode()
        for width in (16, 57, 76):
            wrapped = "\n".join(code[i : i + width] for i in range(0, len(code), width))
            text = f"start:\n\n{wrapped}\n\nend"
            clean = redact(text, find_secrets(text)[1])
            assert "[secret]" in clean and clean.startswith("start:") and clean.endswith("end")
        for before in ("/data/", "/a/b-c/", "x_", "/"):
            assert "[secret]" in redact(before + code, find_secrets(before + code)[1])


def test_secrets_beside_undecodable_escapes_and_in_wide_letters():
    import base64
    import gzip

    # A made-up credential in escapes with a damaged character before it, and in UTF-16.
    plain = "password = abcdef123456XYZ"
    hex_codes = [f"{ord(c):02x}" for c in plain]
    hidden = ["%E9" + "".join(f"%{h}" for h in hex_codes), "\\ud83d" + "".join(f"\\u00{h}" for h in hex_codes), "\\xff" + "".join(f"\\x{h}" for h in hex_codes)]
    for encoding in ("utf-16", "utf-16-le", "utf-16-be"):
        data = f"naïve words, {plain} and more".encode(encoding)
        hidden += [base64.b64encode(data).decode(), base64.b64encode(gzip.compress(data)).decode(), "".join(f"%{b:02X}" for b in data)]
    for code in hidden:
        text = f"start {code} end"
        assert find_secrets(text)[1] == [("assign", 6, len(text) - 4)], code


def test_places_of_secrets_behind_several_escapes():
    # A made-up credential between escapes that end and begin elsewhere.
    text = "a%20b%20 token%3Dabcdef%31%32%33456 c%20d"
    assert [text[a:b] for _, a, b in find_secrets(text)[1]] == ["token%3Dabcdef%31%32%33456"]
    wide = "see " + "\0".join("token=abcdef123456") + "\0 end"
    assert [wide[a:b].replace("\0", "") for _, a, b in find_secrets(wide)[1]] == ["token=abcdef123456"]


def test_scan_keeps_rows_and_columns(docs, texts):
    rows = {r.doc_id: r for r in scan_secrets(docs).collect()}
    assert {d: r.redacted for d, r in rows.items()} == dict(texts)


def test_packing_equals_plain_best_fit():
    for seed in range(60):
        rng = random.Random(seed)
        capacity = rng.choice([7, 16, 50])
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 80))), reverse=True)
        room: list[int] = []
        for length in lengths:
            fits = [(r, i) for i, r in enumerate(room) if r >= length]
            if fits:
                room[min(fits)[1]] -= length
            else:
                room.append(capacity - length)
        plan, filled = best_fit({x: lengths.count(x) for x in set(lengths)}, capacity), {}
        for length in sorted(set(lengths), reverse=True):
            rows = plan[plan[:, 0] == length]
            for piece in range(lengths.count(length)):
                _, first, sequence, offset = rows[np.searchsorted(rows[:, 1], piece, side="right") - 1].tolist()
                at = sequence + piece - first
                assert filled.get(at, 0) == offset
                filled[at] = offset + length
        assert sorted(capacity - f for f in filled.values()) == sorted(room)


def test_packed_pieces_fill_sequences(docs, texts):
    from tokenizers import Tokenizer

    tokenizer, used = Tokenizer.from_file(TOKENIZER), {}
    ids = {d: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for d, t in texts}
    for row in pack_documents(docs, TOKENIZER, capacity=64).collect():
        assert zlib.crc32(ids[row.doc_id][row.start : row.start + row.length].tobytes()) == row.ids_crc32
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 64


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(3)
    for size, top in ((1, 5), (4096, 1), (9000, 40000)):
        ids = rng.integers(0, top, size).astype(np.uint32)
        assert (decode(encode(ids)) == ids).all()
    data = bytearray(encode(ids))
    data[-9000] ^= 255
    with pytest.raises(ValueError, match="damaged"):
        decode(bytes(data))


def test_token_files_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer, at = Tokenizer.from_file(TOKENIZER), 0
    rows = {r.doc_id: r for r in read_token_files(with_starts(write_token_files(docs, TOKENIZER))).collect()}
    for d, t in texts:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert (rows[d].start, rows[d].n_tokens, rows[d].ids) == (at, len(ids), ids)
        at += len(ids)


def test_archives_round_trip(spark):
    page = "<p>" + "same é " * 30
    pages = [(1, "http://a/", None), (2, None, page), (5, "http://b/ c", page), (3, "http://c/", "short"), (4, "http://d/", "short"), (9, "http://e/", page + "!")]
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = {r.page_id: r for r in read_records(index).collect()}
    assert {p: r.refers_to for p, r in rows.items() if r.record_type == "revisit"} == {5: 2}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert page_id == 5 or bytes(rows[page_id].payload) == data
    assert read_records(index.where("page_id = 9")).count() == 1


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10).collect()
    hits = 0
    for query in range(0, 3000, 100):
        score = data @ data[query]
        score[query] = -np.inf
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)]
        assert len(own) == 10
        hits += len(set(own) & set(np.argsort(-score)[:10].tolist()))
    assert hits >= 0.9 * 300


def test_neighbours_beside_very_long_vectors(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((30_000, 24))
    data /= np.linalg.norm(data, axis=1)[:, None]
    data[:3] *= 10
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 500 = 7"), k=10).collect()
    hits = 0
    for query in range(7, 30_000, 500):
        score = data @ data[query]
        score[query] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(-score)[:10].tolist()))
    assert hits >= 0.9 * 600, hits


def test_mixture_drops_toxic_documents(spark):
    rng = random.Random(4)
    # Invented words; "grumbag" stands for an insult.
    rows = [(i, " ".join(rng.choices(["sun", "tree", "river", "stone", "cloud"], k=30)) + (" grumbag" if i % 5 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame([*rows, (1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)] + [(1000, None, None)], "doc_id long, quality int, toxic int")
    copies = {r.doc_id: r.copies for r in mix_to_targets(docs, labels).collect()}
    held_out = range(200, 300)
    assert sum((copies[i] == 0) == (i % 5 == 0) for i in held_out) >= 95


def test_labels_without_documents_do_not_count(spark):
    rng = random.Random(6)
    # Invented words; "zzspam" stands for the junk of a poor page.
    rows = [(i, " ".join(rng.choices(["sun", "tree", "river", "stone"], k=30)) + (" zzspam" if i % 10 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0), 0) for i in range(300)] + [(i, 0, 0) for i in range(1000, 6000)], "doc_id long, quality int, toxic int")
    poor = {r.doc_id: r.posteriors["poor"] for r in mix_to_targets(docs, labels).collect()}
    assert max(p for i, p in poor.items() if i % 10) < 0.02
    assert min(p for i, p in poor.items() if i % 10 == 0) > 0.5


@pytest.mark.parametrize(("targets", "gap"), [([0.97, 0.03, 0.0], 0.02), ([0.4, 0.35, 0.25], 0.002), ([0.5, 0.1, 0.4], 0.002)])
def test_rates_equal_a_plain_solver(spark, targets, gap):
    """The first targets are out of reach, as no document is certain not to be of the last domain."""
    rng = np.random.default_rng(3)
    n, p = rng.integers(0, 500, 300), rng.dirichlet([0.05, 0.05, 0.05], 300)
    parts = spark.createDataFrame([(int(a), b.tolist()) for a, b in zip(n, p, strict=True)], "n_tokens long, posteriors array<double>")
    rate, reached = fit_rates(parts, targets, p[0].tolist())
    found = np.array([r.rate for r in parts.select("posteriors", rate.alias("rate")).collect()])
    # The plain solver takes many short steps along the gradient itself.
    weights, wanted = np.ones(300), np.array(targets) * (n @ p[:, 0]) / targets[0] / n.sum()
    for _ in range(20_000):
        weights = np.maximum(0, weights - 0.5 * p @ (n @ (weights[:, None] * p) / n.sum() - wanted))
    best = n @ (weights[:, None] * p)
    mixed = n @ (found[:, None] * p)
    assert np.allclose(mixed / mixed.sum(), reached)
    assert np.abs(reached - best / best.sum()).max() < gap


def test_low_rates_keep_their_share(spark):
    rng = random.Random(8)
    # Invented words; "zzspam" stands for the junk of a poor page. Poor pages hold as many words as good ones.
    rows = [(i, " ".join(rng.choices(["sun", "tree", "river", "stone"], k=30)) + (" zzspam" if i % 2 else " cloud")) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(2000)], "doc_id long, quality int, toxic int")
    copies = {r.doc_id: r.copies for r in mix_to_targets(docs, labels).collect()}
    assert 0.02 < sum(c for i, c in copies.items() if i % 2) / sum(copies.values()) < 0.04


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (remove_repeated_passages(docs), remove_repeated_bytes(docs), group_similar(docs), apply_quality_rules(docs), scan_secrets(docs), pack_documents(docs, TOKENIZER), mix_to_targets(docs, labels)):
        assert result.count() == 0
