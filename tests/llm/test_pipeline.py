"""Every stage of the corpus pipeline on odd rows and on an empty table."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import jobs, toxicity

SCHEMA = "doc_id long, url string, source string, lang string, text string, id long, copies string, shard int"


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: clean ones, copies, a long one, rows without id, source or text."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: sentence(i, 40 + i % 30) + (" vile slur" if i % 10 == 0 else "") for i in range(1, 121)}
    texts |= {200: sentence(7, 47), 201: sentence(999, 60_000), 202: "", 203: None, 204: "  \n "}
    rows = [(i, None, "abc"[i % 3], "en", text, i, "x", 1) for i, text in texts.items()]
    rows += [(None, None, None, None, sentence(s, 50), None, None, None) for s in (501, 502, 502)]
    rows += [(None,) * 8, rows[0], rows[0]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 0), 1) for i in range(1, 121)], "doc_id long, toxic int, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, sentence(3, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_takes_odd_and_no_rows(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = stage(spark, docs, tables)
    assert kept.columns[:len(docs.columns) - 1] == docs.columns[:-1] and kept.count() > 0
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_mix_takes_each_source_near_its_target(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id BETWEEN 1 AND 120 AND source IS NOT NULL").dropDuplicates(["doc_id"])
    words = lambda df: {s: sum(len(r.text.split()) for r in df.where(f"source = '{s}'").collect()) for s in "abc"}
    before, after = words(docs), words(corpus_pipeline.mix(spark, docs, tables))
    total = sum(before.values())
    for place, source in enumerate("abc"):
        assert abs(after[source] - total * (place + 1) / 6) <= 80


def test_documents_without_a_unique_id_are_worked_on_singly(spark, tables):
    copy, leak = sentence(601, 60), sentence(3, 30)
    rows = [(None, copy), (None, copy + " more"), (None, sentence(602, 50)), (None, f"{sentence(603, 50)} {leak}"), (None, None), (None, None),
            (5, sentence(604, 50)), (5, sentence(605, 50)), (5, sentence(605, 50)), (6, leak), (6, sentence(606, 50)),
            (9, sentence(607, 60)), (8, sentence(607, 60) + " more"), (None, sentence(607, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = lambda found: sorted(found, key=str)
    single = order(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, tables).collect()))
    assert single in [order([rows[i], *rows[2:8], *rows[9:11], rows[12]]) for i in (0, 1)]
    clean = order(map(tuple, corpus_pipeline.drop_benchmark_leaks(spark, docs, tables).collect()))
    assert clean == order(r for r in rows if leak not in (r[1] or ""))


def test_pipeline_drops_what_is_predicted_toxic(spark, tables, monkeypatch):
    def score(docs, model, name="score"):
        return docs.withColumn(name, F.col("doc_id") / 200)
    for module in (corpus_pipeline, toxicity):
        monkeypatch.setattr(module, "fit_toxicity", lambda docs, labels: None)
        monkeypatch.setattr(module, "score_toxicity", score)
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id IS NOT NULL")
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    assert ids(corpus_pipeline.drop_toxic(spark, docs, tables)) == ids(jobs.toxicity_scores(spark, tables).where("predicted = 0"))
