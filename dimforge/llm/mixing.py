"""Weight documents so that the corpus reaches target shares of its domains.

A classifier learned from labelled documents gives every document a probability
for each domain, so a document may belong to several in part. The weights then
solve a least-squares problem: tokens times weight times probability, summed
over the corpus, shall equal the target total of each domain, with no weight
below zero. Projected gradient steps solve it. A step needs one aggregate over
the narrow table of token counts and probabilities, and the weights themselves
follow from the few numbers that describe each step.

All of it is Spark SQL and Spark ML; no Python runs on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.batches import stored

#: Shares of all tokens after mixing.
TARGETS = {"good": 0.97, "poor": 0.03, "toxic": 0.0}
#: Traits that single words don't show, added to a text's words as further features.
TRAITS = {
    r"\capitals": r"regexp_count(text, '\\p{Lu}') > 0.3 * length(text)",
    r"\symbols": "regexp_count(text, '[#*$%&<>]') > 0.05 * length(text)",
    r"\cells": "regexp_count(text, '[|]') > 0.03 * length(text)",
    r"\repeats": r"text RLIKE '\\s(\\S++)(?:\\s\\1){4}\\s'",
}


def with_features(docs: DataFrame) -> DataFrame:
    """Add ``words`` (lower case, without marks) and ``features``, the names of its traits."""
    text = F.coalesce("text", F.lit(""))
    plain = F.regexp_replace(F.lower(text), r"[.,!?;:#*$%&|<>]+", "")
    docs = docs.withColumn("text", text).withColumn("words", F.array_remove(F.split(plain, r"[\t-\r ]"), ""))
    traits = [F.when(F.expr(condition), F.lit(name)) for name, condition in TRAITS.items()]
    return docs.withColumn("features", F.array_compact(F.array(*traits)))


def learn_domains(docs: DataFrame, labels: DataFrame, domains: list[str], *, max_labelled: int = 4000, max_features: int = 300, least_documents: int = 5, least_ratio: float = 6.0) -> tuple[dict[str, list[float]], list[float]]:
    """Learn how much each feature speaks for each domain, from at most ``max_labelled`` labelled documents.

    ``labels`` has doc_id and domain; labels without a document don't count. Returns the coefficients of a logistic
    regression: by kept feature, what it adds to each domain's score, and the scores of a document without any of them.
    Its probabilities add up to the labelled shares, which mixing relies on. Kept
    are features of at least ``least_documents`` sampled documents that are
    ``least_ratio`` times likelier in some further domain than in the first, the
    most frequent first: ordinary words would mostly tell languages apart.
    """
    present = docs.select("doc_id").join(labels.where(F.col("domain").isin(domains)), "doc_id").distinct()
    sample = present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    known = with_features(docs.join(F.broadcast(sample), "doc_id")).select("domain", F.concat("features", F.array_distinct("words")).alias("feature"))
    known = stored(known, "labelled")
    totals = {row["domain"]: row["n"] for row in known.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    size = np.array([totals.get(d, 0) for d in domains], float)
    counts = [F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)]
    chance = [f"ln((n{i} + 0.5D) / {n + 1}D)" for i, n in enumerate(size)]
    seen = " + ".join(f"n{i}" for i in range(len(domains)))
    # A plain explode makes Spark test its input in a filter below the join, for all documents.
    held = known.select("domain", F.explode_outer("feature").alias("feature")).where("feature IS NOT NULL").groupBy("feature").agg(*counts)
    held = held.where(f"{seen} >= {least_documents}")
    telling = " OR ".join(f"(n{i} > 0 AND {chance[i]} - {chance[0]} >= ln({least_ratio}))" for i in range(1, len(domains))) or "false"
    names = [row["feature"] for row in held.where(telling).orderBy(F.desc(F.expr(seen)), "feature").limit(max_features).collect()]
    if not names:
        return {}, np.log((size + 1) / (size.sum() + len(domains))).tolist()
    # One plain document more for each domain, so that none is held to be impossible.
    plain = docs.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, domains))).alias("domain"), F.array().cast("array<string>").alias("feature"))
    rows = known.unionByName(plain).select((F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1).cast("double").alias("label"), "feature")
    found = CountVectorizerModel.from_vocabulary(names, inputCol="feature", outputCol="features").setBinary(True).transform(rows).select("label", "features")
    model = LogisticRegression(family="multinomial", regParam=1e-4, standardization=False, maxIter=50).fit(found.coalesce(1))
    return dict(zip(names, model.coefficientMatrix.toArray().T.tolist(), strict=True)), model.interceptVector.toArray().tolist()


def domain_posteriors(weights: dict[str, list[float]], shares: list[float]) -> Column:
    """Probability of each domain as an array column, for documents that went through ``with_features``."""
    if not weights:
        total = sum(np.exp(shares))
        return F.array(*(F.lit(float(np.exp(s) / total)) for s in shares))
    names = sorted(weights)
    known = F.array(*map(F.lit, names))
    found = F.array_intersect(F.concat("features", "words"), known)
    table = F.create_map(*(x for name in names for x in (F.lit(name), F.array(*map(F.lit, weights[name])))))
    score = F.aggregate(found, F.array(*map(F.lit, shares)), lambda total, name: F.zip_with(total, table[name], lambda a, b: a + b))
    softmax = lambda scores: F.transform(scores, lambda x: 1 / F.aggregate(scores, F.lit(0.0), lambda a, y: a + F.exp(F.least(y - x, F.lit(700.0)))))
    # Spark computes an expression anew for each mention within a function, but a function's argument once.
    return F.transform(F.array(score), softmax)[0]


def fit_rates(parts: DataFrame, targets: list[float], plain: list[float], *, steps: int = 40, tolerance: float = 1e-3) -> tuple[Column, list[float]]:
    """Find nonnegative document rates; returns them as an expression on ``parts`` and the shares they reach.

    ``parts`` has n_tokens and posteriors. Starting from 1, each step lowers a
    document's rate along the gradient of the squared error, measured in the
    metric in which a step of length 1 is the longest safe one. It ends when all
    totals are within ``tolerance`` of the corpus, or when a step moves them by less
    than a tenth of that: targets out of reach could then be approached only by repeating the
    few surest documents in place of all others. As only shares matter, the
    rates are scaled so that a document with the probabilities ``plain`` has rate 1,
    unless it is to lose more than half of its weight.
    """
    k = len(targets)
    p = [F.col("posteriors")[i] for i in range(k)]
    first = parts.agg(F.sum("n_tokens"), *(F.sum(F.col("n_tokens") * p[i]) for i in range(k)), *(F.sum(F.col("n_tokens") * p[i] * p[j]) for i in range(k) for j in range(k))).first()
    rate, plain_rate = F.lit(1.0), 1.0
    if not first[0]:
        return rate, [0.0] * k
    inverse = np.linalg.pinv(np.array(first[1 + k :], float).reshape(k, k) / first[0])
    wanted = np.array(targets) * (first[1] / first[0] / targets[0])
    reached, before = np.array(first[1 : 1 + k], float) / first[0], np.inf
    for _ in range(steps):
        if np.abs(reached - wanted).max() <= tolerance or np.abs(reached - before).max() <= tolerance / 10:
            break
        move = inverse @ (reached - wanted)
        rate = F.greatest(F.lit(0.0), rate - sum((p[i] * float(move[i]) for i in range(1, k)), p[0] * float(move[0])))
        plain_rate = max(0.0, plain_rate - float(np.dot(plain, move)))
        before, reached = reached, np.array(parts.agg(*(F.sum(F.col("n_tokens") * p[i] * rate) for i in range(k))).first(), float) / first[0]
    return rate / (plain_rate if plain_rate > 0.5 else 1.0), (reached / (reached.sum() or 1.0)).tolist()


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Rate of every document: how often it should occur in the mixed corpus.

    Returns doc_id, n_tokens (words), ``posteriors`` (map of domain to
    probability), rate, ``copies``: the rate rounded up or down by a hash of
    doc_id, so that the copies reach the same totals on average, and ``reached``
    (map of domain to its share of the mixed corpus, the same in every row). It
    differs from the targets where no rates can meet them. Documents without
    any sign of an unwanted domain occur once. A null or empty text has no tokens. Repeated rows are rated alike. Labels with a null are
    ignored; without any labels every document is rated by the domains' equal
    shares.
    """
    targets = TARGETS if targets is None else targets
    domains = list(targets)
    labels = labels.select("doc_id", F.expr("CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 1 AND toxic = 0 THEN 'good' WHEN quality = 0 AND toxic = 0 THEN 'poor' END").alias("domain")).dropDuplicates(["doc_id"])
    docs = docs.select("doc_id", "text")
    weights, shares = learn_domains(docs, labels, domains)
    featured = with_features(docs)
    parts = stored(featured.select("doc_id", F.size("words").cast("long").alias("n_tokens"), domain_posteriors(weights, shares).alias("posteriors")), "posteriors")
    plain = np.exp(np.array(shares) - max(shares))
    rate, reached = fit_rates(parts, [targets[d] for d in domains], (plain / plain.sum()).tolist())
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(F.round("rate", 9) + chance).cast("int")
    by_domain = lambda values: F.map_from_arrays(F.array(*map(F.lit, domains)), values)
    return parts.withColumn("rate", rate).select("doc_id", "n_tokens", by_domain(F.col("posteriors")).alias("posteriors"), "rate", copies.alias("copies"), by_domain(F.array(*map(F.lit, reached))).alias("reached"))
