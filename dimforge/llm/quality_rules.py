"""Document quality rules as a short-circuit cascade of SQL conditions.

Every document gets its word, symbol and repetition counts. The rules of the
cascade are then tried one after another until one rejects the document. Their
order comes from a small sample: each rule is timed on it and its share of
rejected documents is measured, and rules that reject most per second run
first. The order changes the running time and which rule is named for a
document that several rules reject, never whether it is kept.

All expressions are Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: A document that meets a condition is rejected. The conditions may use
#: ``text``, ``words`` and the columns of ``text_statistics``.
RULES = {
    "capitals": r"regexp_count(text, '\\p{Lu}') > 0.3 * word_chars",
    "symbols": "length(text) - length(translate(text, '#*$%&<>', '')) > 0.3 * n_words",
    "stutter": "size(filter(words, (w, i) -> i > 0 AND w = get(words, i - 1))) > 0.3 * size(words)",
    "no_spaces": "word_chars > 40 * n_words",
    "undecodable": r"length(text) - length(translate(text, '�', '')) > 0.05 * word_chars",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``words`` and the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs of characters other than ASCII white space. A null text
    counts as empty. A word counts as repeated when it lies in a window of
    five words that occurs twice or more in the text. Windows are compared by
    hash first and by their words then. Only a text with two equal hashes goes
    on to find their places: its sort key holds the hash in its upper bits and
    the position in its lower ones, so one sort of plain longs brings equal
    windows together.
    """
    blanks_to_space = F.translate("text", BLANKS, " " * len(BLANKS))
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("words", F.array_remove(F.split(blanks_to_space, " "), ""))
    docs = docs.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long"),
        "_lines": F.expr(r"filter(split(text, '\n'), line -> line rlike '[^ \\t-\\r]')"),
        "_hashes": F.expr("transform(words, w -> xxhash64(w))"),
        "_bits": F.expr("cast(ceil(log2(size(words) + 1)) AS int)"),
    })
    docs = docs.withColumns({
        "n_dup_lines": F.expr("cast(size(_lines) - size(array_distinct(_lines)) AS long)"),
        "_windows": F.expr(
            "CASE WHEN n_words > 5 THEN transform(sequence(0, cast(n_words AS int) - 5), i -> xxhash64(get(_hashes, i), "
            "get(_hashes, i + 1), get(_hashes, i + 2), get(_hashes, i + 3), get(_hashes, i + 4))) ELSE array() END"),
    })
    docs = docs.withColumn("_keys", F.expr(
        "CASE WHEN size(array_distinct(_windows)) < size(_windows) THEN sort_array(transform(_windows, (h, i) -> "
        "shiftleft(shiftright(h, _bits), _bits) + i)) ELSE array() END"))
    place = "cast(get(_keys, {0}) & (shiftleft(1L, _bits) - 1) AS int) + 1"
    equal = (
        "(shiftright(get(_keys, {0}), _bits) <=> shiftright(get(_keys, {1}), _bits)"
        f" AND slice(words, {place}, 5) = slice(words, {place.replace('{0}', '{1}')}, 5))"
    )
    docs = docs.withColumn("_found", F.expr(
        "sort_array(transform(filter(sequence(0, greatest(size(_keys), 1) - 1), i -> size(_keys) > 1 AND ("
        f"(i > 0 AND {equal.format('i', 'i - 1')}) OR (i < size(_keys) - 1 AND {equal.format('i', 'i + 1')}))), "
        f"i -> {place.format('i')}))"))
    docs = docs.withColumn("n_repeat_words", F.expr(
        "cast(aggregate(transform(_found, (p, i) -> least(5, coalesce(get(_found, i + 1) - p, 5))), 0, (a, b) -> a + b) AS long)"))
    return docs.drop("_lines", "_hashes", "_bits", "_keys", "_found")


def order_rules(docs: DataFrame, rules: dict[str, str], sample_rows: int = 500, sample_chars: int = 50_000) -> list[str]:
    """Names of ``rules``, those with the most rejections per second of work first.

    Measures at most ``sample_rows`` documents, each cut to ``sample_chars``
    characters: the measurement only sets the order. An empty table keeps the
    given order.
    """
    spark = docs.sparkSession
    rows = docs.select(F.substring("text", 1, sample_chars).alias("text")).take(sample_rows)
    if not rows:
        return list(rules)
    sample = text_statistics(spark.createDataFrame(rows, "text string").coalesce(1)).persist()
    sample.count()
    gain = {}
    for name, condition in rules.items():
        seconds = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(F.expr(condition))).first()[0]
            seconds.append(time.perf_counter() - began)
        gain[name] = rejected / min(seconds)
    sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def apply_quality_rules(docs: DataFrame, rules: dict[str, str] | None = None, *, min_words: int = 10, max_repeated_percent: int = 20) -> DataFrame:
    """Judge every document; returns the input columns, the counts, and the verdict.

    ``base_failed``: fewer than ``min_words`` words, or over
    ``max_repeated_percent`` of them repeated. ``failed_rule``: the first
    cascade rule that rejects the document, else null. ``kept``: neither.
    Repeated rows are judged alike; columns named like a count are replaced.
    """
    rules = RULES if rules is None else rules
    base = f"(n_words < {int(min_words)} OR 100 * n_repeat_words > {int(max_repeated_percent)} * n_words)"
    cascade = " ".join(f"WHEN {rules[name]} THEN '{name}'" for name in order_rules(docs, rules))
    judged = text_statistics(docs).withColumn("base_failed", F.expr(base))
    # Spark would copy all counts into a filter on the verdict; it does not move filters below a generated row.
    verdict = F.struct("base_failed", F.expr(f"CASE WHEN base_failed THEN NULL {cascade} END").alias("failed_rule"))
    judged = judged.drop("failed_rule", "kept").withColumn("verdict", F.explode(F.array(verdict))).drop("words", "base_failed")
    return judged.select("*", "verdict.*", F.expr("NOT verdict.base_failed AND verdict.failed_rule IS NULL").alias("kept")).drop("verdict")
