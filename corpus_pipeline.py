"""Turn raw documents into token ids: keep good ones, once each, without benchmark passages."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.decontamination import benchmark_overlaps
from sprintlens.llm.jobs import table
from sprintlens.llm.ngram_join import NgramJoin
from sprintlens.llm.pieces import encode_pieces
from sprintlens.llm.quality import fit_quality, score_quality
from sprintlens.llm.tables import without
from sprintlens.llm.unit_dedup import repeated_spans, without_spans
from sprintlens.store.paths import checkpoint_root


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = fit_quality(docs, table(spark, sf_dir, "labels"))
    return score_quality(docs, model, docs.columns).where("score >= 0.5").drop("score")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of documents that share 80 % of their five-word shingles: the one with the smallest id."""
    groups = NgramJoin(n=5, percent=80).components(docs)
    return without(docs, groups.where("doc_id != component_id").select("doc_id"))


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    cut = without_spans(docs, repeated_spans(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; fewer than eight words in a row are no passage."""
    found = benchmark_overlaps(docs, table(spark, sf_dir, "benchmark")).where("words >= 8")
    return without(docs, found.select("doc_id").distinct())


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("passages", distinct_passages),
    ("benchmark", clean_documents),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's rows are written and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
