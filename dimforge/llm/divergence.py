"""Compare the word use of a language's sources with each other and with the language.

A term is a run of letters, with A-Z in lower case. Each language keeps the
terms that enough of its documents hold. A ``CountVectorizer`` for each
language turns its documents into exact sparse vectors over the kept terms. The
vectors add up to sparse counts of each source; a pair of sources meets only in
the terms that both use, and all other terms enter by number.

Languages are fitted one after the other. The vocabulary of one at a time lies
in the memory of the driver and of each executor (about 100 bytes a term);
``min_docs`` is what bounds it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.batches import stored
from dimforge.session import scratch_path

#: Everything in ASCII but letters parts terms; all characters beyond ASCII belong to them.
#: Java looks single characters up in one table, but tries ranges one after the other.
BETWEEN_TERMS = "[" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalpha()) + "]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The largest vocabulary that CountVectorizer can be asked for.
ALL_TERMS = 2**31 - 1


def _share(count: Column, total: Column) -> Column:
    """Smoothed share of a term with ``count`` occurrences; ``total`` has one more for each kept term.

    Divides three digits at a time, so that whole numbers of 64 bits are
    enough for corpora of up to 9 * 10^15 terms.
    """
    share, rest = F.lit(0).cast("long"), count + 1
    for _ in range(3):
        share, rest = share * 1000 + F.call_function("div", rest * 1000, total), (rest * 1000) % total
    return share + 1


def _distance(p: Column, q: Column) -> Column:
    """One term's part of the chi-squared distance of share ``p`` from share ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def _terms(text: str) -> Column:
    """The terms of a text in order; an empty one may come first and last."""
    # Lower-casing pure ASCII is cheaper than replacing single characters.
    plain = F.length(text) == F.octet_length(text)
    return F.split(F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), BETWEEN_TERMS)


def _count_language(docs: DataFrame, number: int, lang: str, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Kept terms of one language's documents (place, lang, term), and their sums by source (source, place, count)."""
    spark = docs.sparkSession
    # Rows with an empty term: the fit refuses documents without any term to keep.
    empty = spark.range(min_docs).select(F.array(F.lit("")).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=ALL_TERMS).fit(docs.select("terms").unionByName(empty))
    path = scratch_path(spark, "vocabulary")
    model.save(path)
    # Places count from 0 in each language; above them stands the language's number.
    place = (F.lit(number << 32) + F.col("place")).alias("place")
    vocabulary = spark.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("place", "term")).where("term != ''")
    vector = F.unwrap_udt("vector")
    entries = model.transform(docs).select("source", F.inline(F.arrays_zip(vector["indices"].alias("place"), vector["values"].alias("n"))))
    sums = entries.groupBy("source", "place").agg(F.sum(F.col("n").cast("long")).alias("count"))
    return vocabulary.select(place, F.lit(lang).alias("lang"), "term"), stored(sums.select("source", place, "count"), "term-counts")


def _term_counts(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """The kept terms of all languages, and how often each source has them."""
    spark = docs.sparkSession
    path = scratch_path(spark, "terms")
    docs.select("lang", "source", _terms("text").alias("terms")).write.partitionBy("lang").parquet(path)
    # An empty language reads back as null from its folder.
    terms = spark.read.schema("source string, terms array<string>, lang string").parquet(path).fillna("", "lang")
    vocabulary = [spark.createDataFrame([], "place long, lang string, term string")]
    counts = [spark.createDataFrame([], "source string, place long, count long")]
    for number, (lang,) in enumerate(docs.select("lang").distinct().orderBy("lang").collect()):
        kept, sums = _count_language(terms.where(F.col("lang") == lang).drop("lang"), number, lang, min_docs)
        vocabulary.append(kept)
        counts.append(sums)
    # An empty term is not in the vocabulary, so the join drops its counts.
    vocabulary = stored(reduce(DataFrame.unionByName, vocabulary), "kept-terms")
    return vocabulary, reduce(DataFrame.unionByName, counts)


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """How far each source of a language departs from its other sources, and by which terms.

    ``docs`` has text, lang and source; null counts as '' in all three, and
    other columns are ignored. The result has lang, source, part, item, value
    and rank, the largest value first and equal ones by item:

    * part ``pair``: item is another source of the language, value the distance from it over all kept terms;
    * part ``term``: item is one of the ``top_terms`` terms that the source uses more than its language does.

    A source without any kept term has all its pairs too; a language without
    kept terms gives pairs of value 0. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    vocabulary, counts = _term_counts(docs, min_docs)
    counts = counts.join(vocabulary.select("place", "lang"), "place")
    by_source = counts.groupBy("lang", "source").agg(F.count("place").alias("used"), F.sum("count").alias("total"))
    by_lang = vocabulary.groupBy("lang").agg(F.count("place").alias("kept")).join(by_source.groupBy("lang").agg(F.sum("total").alias("lang_total")), "lang")
    groups = docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").fillna(0)
    # ``absent`` is the share of a term that the source lacks; a language without kept terms needs none.
    size = F.greatest(F.col("total") + F.col("kept"), F.lit(1))
    groups = stored(groups.select("*", size.alias("size"), _share(F.lit(0), size).alias("absent")), "sources")
    lang_counts = counts.groupBy("place").agg(F.sum("count").alias("lang_count"))
    shares = counts.join(lang_counts, "place").join(groups, ["lang", "source"]).select(
        "lang", "source", "place", "absent", _share(F.col("count"), F.col("size")).alias("share"),
        _share(F.col("lang_count"), F.col("lang_total") + F.col("kept")).alias("typical"),
    )
    shares = stored(shares, "term-shares")

    a, b = groups.alias("a"), groups.alias("b")
    other = (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") != F.col("b.source"))
    pair = [F.col("a.lang"), F.col("a.source"), F.col("b.source").alias("item")]
    # Every term as if neither source had it, less those that one has ...
    neither = a.join(b, other).select(*pair, ((F.col("a.kept") - F.col("a.used") - F.col("b.used")) * _distance(F.col("a.absent"), F.col("b.absent"))).alias("value"))
    # ... which enter by the number of terms with the same share ...
    equal = shares.groupBy("lang", "source", "share").agg(F.count("place").alias("terms"))
    first = equal.alias("a").join(b, other).select(*pair, (F.col("terms") * _distance(F.col("a.share"), F.col("b.absent"))).alias("value"))
    second = a.join(equal.alias("b"), other).select(*pair, (F.col("terms") * _distance(F.col("a.absent"), F.col("b.share"))).alias("value"))
    # ... and terms of both sources, with what the steps above took for them.
    both = shares.alias("a").join(shares.alias("b"), (F.col("a.place") == F.col("b.place")) & (F.col("a.source") != F.col("b.source"))).select(
        *pair,
        (
            _distance(F.col("a.share"), F.col("b.share")) - _distance(F.col("a.share"), F.col("b.absent"))
            - _distance(F.col("a.absent"), F.col("b.share")) + _distance(F.col("a.absent"), F.col("b.absent"))
        ).alias("value"),
    )
    pairs = neither.unionByName(first).unionByName(second).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    terms = shares.where("share > typical").join(vocabulary.select("place", F.col("term").alias("item")), "place")
    terms = terms.select("lang", "source", "item", _distance(F.col("share"), F.col("typical")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        found.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, found in (("pair", pairs), ("term", terms))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
