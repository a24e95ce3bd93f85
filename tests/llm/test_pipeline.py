"""Each pipeline stage, and all of them in a row, on small documents made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, spans int, copies int"
#: A made-up credential.
SECRET = "password = abcdef123456XYZ"


def made_up_documents() -> list[tuple]:
    rng = random.Random(9)
    syllables = ["ka", "lo", "mi", "ru", "ta", "ve", "so", "ne"]
    text = lambda n: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n)) + "."
    texts = [(i, text(80)) for i in range(40)]
    texts += [(40, texts[3][1]), (41, texts[4][1] + " more"), (42, f"{text(40)} {SECRET} {text(40)}"), (43, None), (44, ""), (45, "short")]
    texts += [(5, texts[5][1]), (None, text(80)), (46, text(20_000))]
    return [(i, t, "en", None, None if t is None else len(t), "extra", 7, None) for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, docs):
    path = new_folder(spark)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)] + [(None, None, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(df) -> list:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_stages_by_themselves(spark, docs, folder):
    good = corpus_pipeline.drop_low_quality(spark, docs, folder)
    assert good.dtypes == docs.dtypes
    assert ids(good) == [*range(6), 5, *range(6, 43), 46, None]

    distinct = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert distinct.columns == docs.columns
    assert ids(distinct) == [*range(40), *range(42, 47), None]

    masked = corpus_pipeline.mask_secrets(spark, docs, folder)
    assert masked.columns == docs.columns
    before = {(r.doc_id, r.text, r.n_chars) for r in docs.collect()}
    changed = [r for r in masked.collect() if (r.doc_id, r.text, r.n_chars) not in before]
    assert [r.doc_id for r in changed] == [42]
    assert "abcdef" not in changed[0].text and changed[0].n_chars == len(changed[0].text) and changed[0].spans == 7

    mixed = corpus_pipeline.mix_domains(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert ids(mixed) == ids(docs)


def test_all_stages_keep_clean_documents(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert set(ids(packed)) == {*range(40), 42, 46, None}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_empty_documents(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
