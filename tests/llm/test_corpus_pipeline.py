"""The corpus pipeline on made-up documents and on a small table folder."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "the stone river under a bright window holds silver music and every letter from that winter garden".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def test_stages_drop_what_they_name_and_keep_the_rest(spark, tmp_path):
    item = prose(500, 20)
    near = prose(7, 200)
    texts = {i: prose(i, 60) for i in range(20)}
    texts |= {30: None, 31: "12 34 !!", 32: "", 33: prose(3, 60).replace(" ", "\n"), 34: prose(3, 60), 35: near, 36: near + " more",
              37: item, 38: prose(90, 800) + " " + item}
    rows = [(i, t, None if i == 5 else "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(texts) - {30, 31, 32, 33, 34, 36, 37}
    assert all(r.decodes and r.n_tokens == len(r.token_ids) > 0 for r in found.values())
    assert found[5].lang == "en"


def test_missing_and_repeated_ids_lose_and_add_nothing(spark, tmp_path):
    """Made-up rows: one given twice, one id with two texts of which one is a copy, and rows without an id."""
    near = prose(7, 200)
    rows = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(2, 60)), (2, prose(1, 60)), (None, prose(3, 60)), (None, prose(4, 60)),
            (None, prose(4, 60)), (3, near), (3, near + " more"), (None, near + " again")]
    docs = spark.createDataFrame([(i, t, None, None, "x", "y") for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, id string, `odd name` string")
    docs = docs.withColumn("lang", F.lit("en"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "id", "odd name"]
    found = sorted(((r.doc_id or 0, r.text[:200]) for r in docs.collect()))
    assert len(found) == 5
    assert {t for _, t in found} == {t[:200] for _, t in rows}


def test_documents_without_any_language_label_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, prose(1, 30), None), (2, "12 !!", None), (3, None, None), (4, "é", None)],
                                 "doc_id bigint, text string, lang string")
    found = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.lang) for r in found) == [(1, "und"), (4, "und")]


def test_whole_folder(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    kept = corpus_pipeline.run(spark, sf_small)
    assert 0.7 * docs.count() < kept.count() <= docs.count()
    assert kept.where("not decodes").count() == 0


def test_stages_take_an_empty_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0
