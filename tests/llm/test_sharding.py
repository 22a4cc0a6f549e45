"""Shards of texts made up for the tests: all rows, gapless slots, groups kept together, near-equal sizes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sprintlens.llm import sharding
from sprintlens.llm.sharding import packed, write_shards

DOCS = "doc_id long, text string, size string, part int"  # names that the operator uses too


def shards(spark, texts, count, keep=("doc_id", "text")):
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)]
    return packed(spark.createDataFrame(rows, DOCS).repartition(4), count, list(keep))


def check(rows, texts, count):
    """What holds for any input; the bytes of each shard."""
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        assert r["text"] == texts[r["doc_id"]] and r["size"] == len((r["text"] or "").encode()) + 16
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert set(slots) <= set(range(count)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    return [sizes[k] for k in range(count)]


def test_sizes_are_balanced_and_copies_stay_together(spark):
    pick = random.Random(3)
    texts = ["é" * min(4000, int(pick.paretovariate(0.9) * 20)) + f" {k} word" for k in range(1500)]
    texts += [None, "", ""] + texts[:30] * 3
    rows = shards(spark, texts, 5).collect()
    sizes = check(rows, texts, 5)
    assert max(sizes) < 1.02 * min(sizes)
    counts = Counter(r["shard"] for r in rows)
    assert max(counts.values()) < 1.05 * min(counts.values())
    places = defaultdict(list)
    for r in rows:
        places[r["text"] or ""].append((r["shard"], r["slot"]))
    for group in places.values():
        shard, first = min(group)
        assert sorted(group) == [(shard, first + k) for k in range(len(group))]


def test_a_text_with_a_third_of_all_rows_is_cut(spark):
    texts = ["the same text again"] * 600 + [f"text {k} of its own" for k in range(1200)]
    sizes = check(shards(spark, texts, 8).collect(), texts, 8)
    assert max(sizes) < 1.03 * min(sizes)


def test_many_tasks_fill_the_shards_alike(spark, monkeypatch):
    monkeypatch.setattr(sharding, "TASK_PARTS", 300)
    monkeypatch.setattr(sharding, "LARGE_SHARE", 0.01)
    pick = random.Random(4)
    texts = [f"{k} " + "ab " * pick.randrange(60) for k in range(3000)]
    sizes = check(shards(spark, texts, 4).collect(), texts, 4)
    assert max(sizes) < 1.02 * min(sizes)


def test_few_and_no_rows(spark):
    texts = [None, "one"]
    check(shards(spark, texts, 40).collect(), texts, 40)
    assert shards(spark, [], 3).collect() == []


def test_written_shards_hold_their_rows_in_order(spark, tmp_path):
    rows = shards(spark, [f"text {k}" for k in range(50)], 3)
    write_shards(rows, str(tmp_path / "out"), file_rows=7)
    read = spark.read.parquet(str(tmp_path / "out")).withColumn("file", F.input_file_name())
    files = defaultdict(list)
    for r in read.collect():
        files[r["shard"], r["file"]].append(r["slot"])
    assert all(len(f) <= 7 and f == list(range(f[0], f[0] + len(f))) for f in files.values())
    assert sum(map(len, files.values())) == 50
