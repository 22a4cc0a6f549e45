"""Token ids in binary files of patched frame-of-reference blocks.

A file holds a run of documents in ascending id order, little-endian throughout:

* header: ``TKB1``, part and number of the file (order), documents, blocks (4 x uint32),
  tokens (uint64);
* each document's id (int64), then each one's number of tokens (uint32);
* index: where each block starts, counted from the first, and where the last ends (uint32);
* blocks of 1024 tokens, the last one shorter: smallest id (uint32), width in bits and
  number of exceptions (2 x uint16), the low bits of id minus smallest at that width,
  then the exceptions' positions (uint16) and full ids (uint32);
* a line feed.

The width is that of the 90th, 95th, 99th or 100th percentile, whichever makes the block
smallest; values that need more bits are the exceptions.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sprintlens.llm.unit_encoder import Encode, UnitEncoder, counted, word_cuts

BLOCK = 1024
_HEADER = "<4s4IQ"
_PERCENTILES = (0.90, 0.95, 0.99, 1.0)


def _packs(widths: np.ndarray) -> np.ndarray:
    """Where to split blocks in order of width: at each new width, and after so many that
    their single bits, which take a number each, stay within some megabytes."""
    at = np.arange(1, len(widths))
    return at[(widths[1:] != widths[:-1]) | (at % 64 == 0)]


def _packed(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The index and the bytes of the blocks that hold ``ids``."""
    whole = len(ids) // BLOCK
    blocks: list[bytes] = [b""] * (whole + (len(ids) > whole * BLOCK))
    for first, rows in ((0, ids[: whole * BLOCK].reshape(-1, BLOCK)), (whole, ids[whole * BLOCK :].reshape(1, -1))):
        if not rows.size:
            continue
        least = rows.min(1)
        above = rows - least[:, None]
        bits = np.frexp(above.astype(np.float64))[1]
        ranked = np.sort(bits, axis=1)
        widths = np.stack([ranked[:, int(np.ceil(p * rows.shape[1])) - 1] for p in _PERCENTILES], 1)
        over = (bits[:, None, :] > widths[:, :, None]).sum(2)
        best = (widths * rows.shape[1] / 8 + 6 * over).argmin(1)
        width = widths[np.arange(len(rows)), best]
        by_width = np.argsort(width, kind="stable")
        for own in np.split(by_width, _packs(width[by_width])):
            w = width[own[0]]
            low = ((above[own][:, :, None] >> np.arange(w, dtype=np.uint32)) & 1).astype(np.uint8).reshape(len(own), -1)
            for k, packed in zip(own, np.packbits(low, axis=1, bitorder="little")):
                out = np.flatnonzero(bits[k] > w)
                blocks[first + k] = b"".join([struct.pack("<I2H", least[k], w, len(out)), packed.tobytes(), out.astype("<u2").tobytes(), rows[k][out].astype("<u4").tobytes()])
    return np.cumsum([0] + [len(b) for b in blocks]), b"".join(blocks)


def read_block(blocks: memoryview, at: int, size: int) -> np.ndarray:
    """The ``size`` ids of the block that starts at byte ``at``."""
    least, width, n = struct.unpack_from("<I2H", blocks, at)
    at, stop = at + 8, at + 8 + (size * width + 7) // 8
    low = np.unpackbits(np.frombuffer(blocks[at:stop], np.uint8), count=size * width, bitorder="little").reshape(size, width)
    ids = np.zeros(size, np.uint32)
    for k in range(width):
        ids |= low[:, k].astype(np.uint32) << np.uint32(k)
    ids += np.uint32(least)
    ids[np.frombuffer(blocks[stop : stop + 2 * n], "<u2")] = np.frombuffer(blocks[stop + 2 * n : stop + 6 * n], "<u4")
    return ids


def file_bytes(part: int, number: int, doc_ids: list[int], docs: list[np.ndarray]) -> bytes:
    """One file, without the closing line feed."""
    ids = np.concatenate([*docs, np.zeros(0, np.uint32)])
    index, blocks = _packed(ids)
    header = struct.pack(_HEADER, b"TKB1", part, number, len(docs), len(index) - 1, len(ids))
    return b"".join([header, np.array(doc_ids, "<i8").tobytes(), np.array([len(d) for d in docs], "<u4").tobytes(), index.astype("<u4").tobytes(), blocks])


def read_file(content: bytes) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    """(part, number, document ids, numbers of tokens, all token ids) of a file."""
    magic, part, number, n_docs, n_blocks, n_tokens = struct.unpack_from(_HEADER, content)
    if magic != b"TKB1":
        raise ValueError("not a token file")
    at = struct.calcsize(_HEADER)
    doc_ids = np.frombuffer(content, "<i8", n_docs, at)
    sizes = np.frombuffer(content, "<u4", n_docs, at + 8 * n_docs)
    index = np.frombuffer(content, "<u4", n_blocks + 1, at + 12 * n_docs)
    blocks = memoryview(content)[at + 12 * n_docs + 4 * (n_blocks + 1) :]
    ids = [read_block(blocks, start, min(BLOCK, n_tokens - k * BLOCK)) for k, start in enumerate(index[:-1].tolist())]
    return part, number, doc_ids, sizes, np.concatenate([*ids, np.zeros(0, np.uint32)])


def words_together(tokenizer: Tokenizer) -> Encode:
    """Encode words in texts of up to 256, since the tokenizer takes longer to start on a text than to encode a word.

    Words follow each other only where :func:`word_cuts` would part them again. A byte-level
    token stands for as many bytes as it has characters, which tells where each word's ids end.
    """
    added = tokenizer.get_added_tokens_decoder()
    n_bytes = np.zeros(max([*tokenizer.get_vocab().values(), *added]) + 1, np.int64)
    for token, k in tokenizer.get_vocab().items():
        n_bytes[k] = len(added[k].content.encode()) if k in added else len(token)

    def ids_of(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(units: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        ends, data = np.frombuffer(units.buffers()[1], np.int64, len(units) + 1), np.frombuffer(units.buffers()[2], np.uint8)
        starts = ends[:-1][~word_cuts(data)[ends[:-1]] | (np.arange(len(units)) % 256 == 0)]
        texts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, ends[-1])), units.buffers()[2])
        _, ids = counted(ids_of(texts.to_pylist()))
        reached = np.cumsum(n_bytes[ids])
        last = np.searchsorted(reached, ends[1:])
        if last[-1] != len(ids) - 1 or (reached[last] != ends[1:]).any():  # two words together spell a special token
            return counted(ids_of(units.to_pylist()))
        return np.diff(last, prepend=-1), ids

    return encode


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> UnitEncoder:
    """One for each Python worker, so that what it has learnt serves all its tasks."""
    # Spark has a task on every core already; more threads would only hold more memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokens = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return UnitEncoder(word_cuts, words_together(tokenizer), tokens=tokens)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, file_tokens: int = 4_000_000, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id`` and write the ids under the new ``folder``.

    Null and empty texts have only the end id. Where a text spells out a special token, it
    gets that token's id, as the tokenizer does by default. Rows with a null id are left out, as a file
    couldn't name them; rows that share an id follow each other. Spark writes the files, so
    ``folder`` may be in any storage it can reach.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _encoder(vocabulary.value)
        part, number, doc_ids, rows, held = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["id"].to_pylist(), ids_of(batch["text"])):
                doc_ids.append(doc_id)
                rows.append(np.append(ids, np.uint32(end_id)))
                held += len(rows[-1])
                if held >= file_tokens:
                    yield pa.RecordBatch.from_arrays([pa.array([file_bytes(part, number, doc_ids, rows)], pa.binary())], names=["content"])
                    number, doc_ids, rows, held = number + 1, [], [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([file_bytes(part, number, doc_ids, rows)], pa.binary())], names=["content"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, "content binary")
    # The text writer copies the bytes of a string as they are; one record makes one file.
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none").text(folder)


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of each document, from the files under ``folder``.

    ``start`` counts the tokens of all documents before it, and ``ids_crc32`` is the crc32 of
    its ids as little-endian uint32.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                part, number, doc_ids, sizes, ids = read_file(content.as_buffer().to_pybytes())
                ends = np.cumsum(sizes, dtype=np.int64)
                sums = [crc32(ids[e - n : e].astype("<u4").tobytes()) for e, n in zip(ends.tolist(), sizes.tolist())]
                same = lambda x: pa.array(np.full(len(doc_ids), x, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [same(part), same(number), pa.array(doc_ids), pa.array(ends - sizes), pa.array(sizes.astype(np.int64)), pa.array(sums, pa.int64())],
                    names=["part", "number", "id", "within", "n_tokens", "ids_crc32"],
                )

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [struct.unpack(_HEADER, header) for header in batch["header"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (1, 2, 5)], names=["part", "number", "tokens"])

    files = spark.read.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile").load(folder)
    docs = files.select("content").mapInArrow(read, "part long, number long, id long, within long, n_tokens long, ids_crc32 long")
    totals = files.select(F.substring("content", 1, struct.calcsize(_HEADER)).alias("header")).mapInArrow(headers, "part long, number long, tokens long")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", "number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return docs.join(starts, ["part", "number"]).select(F.col("id").alias(id_col), (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
