"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in "ba ke li mo nu pra sto".split() for b in "r n s t ck lm".split()]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if k % 9 == 8 else "") for k in range(n))


def write(spark, folder, texts, labelled):
    docs = spark.createDataFrame([(k, t, None, "web", len(t or "")) for k, t in texts], DOCS)
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(labelled, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, prose(900, 40)), (2, None)], "item_id long, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    shout = [(k, " ".join(w.upper() + "!!" for w in prose(k, 80).split())) for k in range(100, 160)]
    clean = [(k, prose(k, 80)) for k in range(60)]
    passage = prose(800, 60)
    odd = [
        (200, clean[0][1] + " ending"),  # a near copy of document 0
        (201, prose(201, 80) + "\n\n" + passage),
        (202, prose(202, 80) + "\n\n" + passage),
        (203, prose(203, 30) + " " + prose(900, 40)),  # holds a benchmark item
        (204, None),
        (205, ""),
    ]
    labelled = [(k, 1, 0) for k, _ in clean] + [(k, 0, 0) for k, _ in shout]
    folder = write(spark, tmp_path, clean + shout + odd, labelled)
    rows = {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) >= {k for k, _ in clean} | {201, 202} and not set(rows) & ({k for k, _ in shout} | {200, 203})
    assert len(rows[202]) < 0.8 * len(rows[201])  # the shared passage went from the later one


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).collect() == []
