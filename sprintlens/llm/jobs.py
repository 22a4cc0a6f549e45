"""Each corpus operator applied to a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, ...),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding, ...), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.blocks import fit_labeller, main_text
from sprintlens.llm.decontamination import benchmark_overlaps
from sprintlens.llm.neighbours import nearest
from sprintlens.llm.ngram_join import NgramJoin
from sprintlens.llm.pieces import decode_pieces, encode_pieces
from sprintlens.llm.repeats import without_repeats
from sprintlens.llm.quality import fit_quality, held_out, score_quality
from sprintlens.llm.sharding import packed
from sprintlens.llm.token_blocks import read_token_files, write_token_files
from sprintlens.llm.unit_dedup import repeated_spans
from sprintlens.llm.url_rules import ALLOW, BLOCK, judge_urls
from sprintlens.llm.whitening import fit_whitening, whitened
from sprintlens.store.paths import checkpoint_root

URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passages of benchmark items."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary files; where each one's are, as read back."""
    files = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(table(spark, folder, "documents"), files, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, files)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from those that aren't held out."""
    docs = table(spark, folder, "documents")
    scores = score_quality(docs, fit_quality(docs, table(spark, folder, "labels")), ["doc_id"])
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of each document that an earlier one already holds."""
    return repeated_spans(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    return main_text(pages, fit_labeller(pages))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Save the SentencePiece ids of every document; the ids as read back, and the text they decode to."""
    docs, model = table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    files = f"{checkpoint_root(spark)}/pieces-{uuid.uuid4().hex}"
    encode_pieces(docs, model).write.parquet(files)
    decoded = decode_pieces(spark.read.parquet(files), model)
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return NgramJoin(n=4, percent=85).components(table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur elsewhere too."""
    return without_repeats(table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place along the four directions of most variance, in standard deviations."""
    vectors = table(spark, folder, "embeddings")
    found = whitened(vectors, fit_whitening(vectors, "embedding"), "embedding", ["vec_id"])
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, out of forty of nearly equal sizes, and its place there."""
    docs = table(spark, folder, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    found = packed(docs, 40, ["doc_id", "text_crc32"])
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
