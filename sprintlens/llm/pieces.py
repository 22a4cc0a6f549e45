"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

A BPE encoding has a useful property: any run of its pieces, encoded alone, gives the same
pieces, and a row of pieces in which all neighbours agree in this way is the encoding. So a
giant document can be cut anywhere. At each cut the possible states are the pieces that
could cover it. For each chunk a transfer matrix says, for a state at its start and one at
its end, whether the text between them encodes to pieces that begin and end with those two:
0 if so, minus infinity if not. In max-plus algebra these matrices combine associatively,
and exactly one path has the value 0. With its states known, every chunk is encoded by
itself. Ordinary documents are one chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sprintlens.llm.unit_encoder import UnitEncoder, counted, space_cuts

LONGEST = 16  # characters in a piece, at most
# As a serialized ModelProto: normalizer_spec.add_dummy_prefix = false. Appended to a model it overrides the setting.
_NO_PREFIX = bytes([0x1A, 0x02, 0x18, 0x00])


class Pieces:
    """A BPE model that encodes any part of a text as it is, without a space before it."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model + _NO_PREFIX)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.known = {name.replace("▁", " ") for i, name in enumerate(names) if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))}
        if max(map(len, self.known)) > LONGEST or any(" " in name.lstrip(" ") for name in self.known):
            raise ValueError("the model has pieces across words, or longer ones than can be handled")
        self.ids_of = UnitEncoder(space_cuts, lambda units: counted(self.model.encode(units.to_pylist(), num_threads=1)), max_kept=200_000)

    def encode(self, text: str) -> np.ndarray:
        return next(self.ids_of(pa.array([text])))

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """(start, end) of all pieces that cover or end at ``cut``, counted from it."""
        found = []
        for start in range(max(0, cut - LONGEST), cut):
            for end in range(cut, min(len(text), start + LONGEST) + 1):
                if end == start + 1 or text[start:end].replace("▁", " ") in self.known:
                    found.append((start - cut, end - cut))
        return found

    def agrees(self, text: str, head: str, tail: str) -> bool:
        """Whether ``text`` encodes to pieces that begin with ``head`` and end with ``tail``."""
        ids, a, b = (self.encode(x).tolist() for x in (text, head, tail))
        return ids[: len(a)] == a and ids[len(ids) - len(b) :] == b

    def transfer(self, text: str, start: int, stop: int, first: bool, last: bool) -> np.ndarray:
        """The chunk's matrix; the chunk is ``text[start:stop]`` and the rest are its neighbours' edges."""
        left = [(0, 0)] if first else self.states(text, start)
        right = [(0, 0)] if last else self.states(text, stop)
        # A space behind another character always starts a piece: what lies before it and
        # what lies after it don't depend on each other.
        forced = [k for k in range(start + LONGEST + 1, stop - LONGEST) if text[k] == " " and text[k - 1] not in " ▁"] if stop - start > 2 * LONGEST else []
        piece = lambda state, cut: text[cut + state[0] : cut + state[1]]
        if forced:
            a, b = forced[0], forced[-1]
            heads = [self.agrees(text[start + s[0] : a], piece(s, start), "") for s in left]
            tails = [self.agrees(text[b : stop + s[1]], "", piece(s, stop)) for s in right]
            good = np.logical_and.outer(heads, tails)
        else:
            good = np.array([[self.agrees(text[start + s[0] : stop + e[1]], piece(s, start), piece(e, stop)) for e in right] for s in left])
        return np.where(good, 0.0, -np.inf)


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product of two transfer matrices."""
    return (a[:, :, None] + b[None]).max(1)


def best_path(matrices: list[np.ndarray]) -> list[int]:
    """The states at all cuts, both ends included, of the path with the largest value."""
    ahead = [np.zeros((1, 1))]
    for matrix in matrices:
        ahead.append(combined(ahead[-1], matrix))
    path = [int(ahead[-1][0].argmax())]
    for k in range(len(matrices) - 1, -1, -1):
        path.append(int((ahead[k][0] + matrices[k][:, path[-1]]).argmax()))
    return path[::-1]


@lru_cache(maxsize=1)
def _processor(model: bytes) -> Pieces:
    """One for each Python worker, so that what it has learnt serves all its tasks."""
    return Pieces(model)


def encode_pieces(docs: DataFrame, model_file: str, chunk_chars: int = 32_768, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of every row of ``docs``: the ids that the SentencePiece library gives.

    Null and empty texts have no ids. Documents of more than ``chunk_chars`` characters are
    dealt out in chunks; rows of them that share an id must have the same text. Repeated
    rows all come out. Rows with a null id are encoded each for itself.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    giant = (F.length("text") > chunk_chars) & F.col("id").isNotNull()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _processor(model.value)
        for batch in batches:
            texts = [" " + text if text else "" for text in batch["text"].to_pylist()]
            ids = list(pieces.ids_of(pa.array(texts, pa.string())))
            ends = np.cumsum([0] + [len(i) for i in ids])
            values = pa.array(np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["id", "ids"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk with as much of its neighbours as a piece across a cut can cover."""
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"].to_pylist()):
                text, edge = " " + text, 2 * LONGEST
                cuts = [*range(0, len(text), chunk_chars), len(text)]
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    part = pa.array([text[max(0, a - edge) : b + edge]])
                    values = [pa.array([doc_id]), pa.array([k], pa.int32()), part, pa.array([min(a, edge)], pa.int32()), pa.array([min(a, edge) + b - a], pa.int32()), pa.array([b == len(text)])]
                    yield pa.RecordBatch.from_arrays(values, names=["id", "chunk", "text", "start", "stop", "last"])

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _processor(model.value)
        for batch in batches:
            matrices = [pieces.transfer(r["text"], r["start"], r["stop"], r["chunk"] == 0, r["last"]) for r in batch.select(["text", "start", "stop", "chunk", "last"]).to_pylist()]
            columns = [batch["id"], batch["chunk"], pa.array([len(m) for m in matrices], pa.int32()), pa.array([(m == 0).tobytes() for m in matrices])]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "chunk", "states", "matrix"])

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        matrices = [np.where(np.frombuffer(m, bool).reshape(n, -1), 0.0, -np.inf) for n, m in zip(table["states"].to_pylist(), table["matrix"].to_pylist())]
        path = best_path(matrices)
        return pa.table({"id": table["id"], "chunk": table["chunk"], "from_state": pa.array(path[:-1], pa.int32()), "to_state": pa.array(path[1:], pa.int32())})

    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _processor(model.value)
        for batch in batches:
            out = []
            for r in batch.drop_columns(["id"]).to_pylist():
                text, start, stop = r["text"], r["start"], r["stop"]
                a = 0 if r["chunk"] == 0 else start + pieces.states(text, start)[r["from_state"]][1]
                b = stop if r["last"] else stop + pieces.states(text, stop)[r["to_state"]][1]
                out.append(pieces.encode(text[a:b]).tolist())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["chunk"], pa.array(out, pa.list_(pa.int32()))], names=["id", "chunk", "ids"])

    parts = rows.where(giant).dropDuplicates(["id"]).mapInArrow(chunks, f"id {kind}, chunk int, text string, start int, stop int, last boolean").repartition("id", "chunk")
    paths = parts.mapInArrow(transfers, f"id {kind}, chunk int, states int, matrix binary").groupBy("id").applyInArrow(scan, f"id {kind}, chunk int, from_state int, to_state int")
    found = parts.join(paths, ["id", "chunk"]).mapInArrow(backtrace, f"id {kind}, chunk int, ids array<int>")
    giants = found.groupBy("id").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])).alias("ids"))
    giants = rows.where(giant).select("id").join(giants, "id")
    return rows.where(~giant).mapInArrow(whole, f"id {kind}, ids array<int>").unionAll(giants).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, ids, text) of every row of ids; null ids give an empty text."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = processor.decode([ids or [] for ids in batch["ids"].to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["ids"], pa.array(texts, pa.string())], names=["id", "ids", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, text string").withColumnsRenamed({"id": id_col, "ids": ids_col})
