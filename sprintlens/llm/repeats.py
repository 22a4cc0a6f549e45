"""Remove every byte that lies in a long string which also occurs elsewhere in the corpus.

Any two equal strings of ``length`` bytes hold the same core, a shorter string picked by its
hash, at the same place. So texts are first compared by cores alone. Around each core that
occurs more than once stands its surroundings, as far as a string with that core can reach.
Surroundings that occur twice as a whole are repeated as a whole. The rest - the ends of
repeated passages - are compared exactly, each different one once: written with the core as
a single symbol, strings with common cores are sorted into a Burrows-Wheeler transform, and
breadth-first backward extension finds which suffixes have a common prefix of one symbol,
two, and so on, up to the wanted length.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.llm.tables import matched, only, saved, without
from sprintlens.llm.words import BYTES, mixed, slices, span_hashes

# Bytes of text and strings handled at once: few enough for a processor's cache.
_SLICE = 1 << 17
_STRINGS = 400


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` over each ``width`` neighbouring values, from every place on."""
    rows = -(-len(values) // width) + 1
    table = np.full(rows * width, fill, values.dtype)
    table[: len(values)] = values
    table = table.reshape(rows, width)
    ahead = pick.accumulate(table, axis=1).ravel()
    behind = pick.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[: len(values)], ahead[width - 1 : width - 1 + len(values)])


def core_places(data: np.ndarray, offsets: np.ndarray, length: int, core: int) -> tuple[np.ndarray, np.ndarray]:
    """Where cores start, and their hashes: in each string of ``length`` bytes the one with the least hash."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(data))
    left = np.repeat(offsets[1:], np.diff(offsets)) - at  # bytes up to the text's end
    hashes = np.full(len(data), np.iinfo(np.uint64).max, np.uint64)
    whole = np.flatnonzero(left >= core)
    hashes[whole] = span_hashes(data, whole, whole + core, BYTES)
    width = length - core + 1
    least = np.where(left >= length, _sliding(hashes, width, np.minimum, np.iinfo(np.uint64).max), np.uint64(0))
    chosen = _sliding(least[::-1], width, np.maximum, 0)[::-1] == hashes
    places = np.flatnonzero(chosen & (left >= core))
    return places, hashes[places]


def suffix_order(symbols: np.ndarray, length: int) -> np.ndarray:
    """The order of all suffixes by at least their first ``length`` symbols, which are below 65536."""
    n = len(symbols)
    ahead = np.concatenate([symbols, np.zeros(3, symbols.dtype)]).astype(np.uint64)
    key = (ahead[:n] << np.uint64(48)) | (ahead[1 : n + 1] << np.uint64(32)) | (ahead[2 : n + 2] << np.uint64(16)) | ahead[3:]
    done = 4
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
        if done >= length or rank[order[-1]] == n - 1:
            return order
        key = rank * (n + 2)
        key[:-done] += rank[done:] + 1
        done *= 2


def shared_prefixes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` symbols with another one.

    Between neighbours in the Burrows-Wheeler transform stands a border once their common
    prefix is known to be shorter. Extending all intervals between borders by the symbol in
    front, two occurrences of it stay together if no border lies between them. Occurrences in
    neighbouring rows are looked at only when the border between them appears.
    """
    n = len(symbols)
    order = suffix_order(symbols, length)
    before = symbols[order - 1].astype(np.uint16)  # the transform; the first suffix is preceded by the last symbol
    by_symbol = np.argsort(before, kind="stable").astype(np.int32)  # row k after the extension comes from this row
    extended = np.empty(n, np.int32)
    extended[by_symbol] = np.arange(n, dtype=np.int32)
    apart = np.concatenate([[True], before[by_symbol][1:] != before[by_symbol][:-1]])  # from the row above
    near = np.concatenate([[False], by_symbol[1:] == by_symbol[:-1] + 1])
    rows = np.flatnonzero(~apart & ~near)
    here, above = by_symbol[rows], by_symbol[rows - 1]
    new = np.flatnonzero(apart)
    for _ in range(length - 1):
        borders = np.cumsum(apart, dtype=np.int32)
        same = borders[here] == borders[above]
        follow = extended[new]
        new = np.concatenate([follow[near[follow] & ~apart[follow]], rows[~same]])
        if not len(new):
            break
        apart[new] = True
        rows, here, above = rows[same], here[same], above[same]
    together = np.flatnonzero(~apart)
    found = np.zeros(n, bool)
    found[order[together]] = True
    found[order[together - 1]] = True
    return found


def without_repeats(docs: DataFrame, length: int = 400, core: int | None = None, most_strings: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256) of every document.

    Removed is each byte of the UTF-8 text within a string of ``length`` bytes that starts
    anywhere else too, in the same or another document. A null text is empty. Rows with a
    null id are compared with nothing; rows that share an id are seen as one document.
    Cores with more than ``most_strings`` different surroundings are compared by the hashes
    of all their strings, counted before the shuffle, so no task gathers such a group. That
    number may be 32,000 at most, as symbols have 16 bits.
    """
    core = core or length * 3 // 4
    reach = length - core
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def find_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch["text"], _SLICE):
                at, hashes = core_places(data, offsets, length, core)
                doc = np.searchsorted(offsets, at, "right") - 1
                first, end = np.maximum(at - reach, offsets[doc]), np.minimum(at + length, offsets[doc + 1])
                around = mixed(span_hashes(data, first, end, BYTES) + ((at - first) * 65536 + end - at).astype(np.uint64))
                numbers = [pa.array(x.astype(np.int32)) for x in (at - offsets[doc], at - first, end - at - core)]
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row + doc)), pa.array(hashes.view(np.int64)), pa.array(around.view(np.int64)), *numbers], names=["id", "core", "around", "at", "left", "right"])

    long_enough = rows.where(F.col("id").isNotNull() & (F.octet_length("text") >= length))
    cores = saved(long_enough.mapInArrow(find_cores, f"id {kind}, core long, around long, at int, left int, right int"))
    place = F.struct("id", "at")
    ends = (F.min(place).alias("a"), F.max(place).alias("b"), F.count("*").alias("n"))
    repeated = cores.groupBy("core").agg(*ends).where("a != b").select("core", "n")
    shared = saved(matched(cores, repeated, ["core"], ["id", "at"]))
    surroundings = saved(shared.groupBy("core", "around").agg(*ends))
    whole = matched(shared, surroundings.where("a != b").select("core", "around", "n"), ["core", "around"], ["id", "at"]).where(F.col("left") + F.col("right") >= reach)
    spans = [whole.select("id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + core + F.col("right")).alias("end"))]

    # One place of each of the different surroundings of a core, with the bytes around it.
    several = surroundings.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").withColumn("large", F.col("n") > most_strings)
    wanted = matched(surroundings.drop("n"), several, ["core"], ["around"]).select("a.id", F.struct("a.at", "core", "large").alias("place"))
    wanted = saved(wanted.groupBy("id").agg(F.collect_list("place").alias("places")))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, places in zip(batch["id"], batch["text"].cast(pa.binary()).to_pylist(), batch["places"].to_pylist()):
                found = [(p["core"], p["at"], p["large"], text[max(0, p["at"] - reach) : p["at"]], text[p["at"] + core : p["at"] + length]) for p in places]
                columns = list(zip(*found))
                types = (pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(found), batch["id"].type), *map(pa.array, columns, types)], names=["id", "core", "at", "large", "left", "right"])

    texts = only(long_enough, wanted.select("id")).dropDuplicates(["id"]).join(wanted, "id")
    strings = saved(texts.mapInArrow(cut_out, f"id {kind}, core long, at int, large boolean, left binary, right binary"))

    def repeated_in(table: pa.Table) -> Iterator[tuple[int, int, int]]:
        """(row, start, end) of each stretch that strings with the same core repeat."""
        left, right = table["left"].to_pylist(), table["right"].to_pylist()
        _, symbol = np.unique(table["core"].to_numpy(), return_inverse=True)
        sizes = np.array([len(a) + len(b) + 2 for a, b in zip(left, right)])
        ends = np.cumsum(sizes)
        middle = ends - sizes + np.array([len(a) for a in left])
        symbols = np.frombuffer(b"".join(a + b"\0" + b + b"\0" for a, b in zip(left, right)), np.uint8).astype(np.int64)
        symbols[middle] = 256 + symbol
        symbols[ends - 1] = 256 + len(sizes) + np.arange(len(sizes))  # every string ends with a symbol of its own
        starts = np.flatnonzero(shared_prefixes(symbols, reach + 1))
        string = np.searchsorted(ends, starts, "right")
        begins = starts - middle[string] + table["at"].to_numpy()[string]
        new = np.flatnonzero(np.concatenate([[True], (string[1:] != string[:-1]) | (begins[1:] > begins[:-1] + length)]))[: len(starts)]
        last = np.append(new[1:], len(starts))[: len(new)] - 1
        yield from zip(string[new].tolist(), begins[new].tolist(), (begins[last] + length).tolist())

    def expand(table: pa.Table) -> pa.Table:
        table = table.sort_by("core")
        keys, out, first = table["core"].to_numpy(), [], 0
        while first < len(keys):
            end = int(np.searchsorted(keys, keys[min(first + _STRINGS, len(keys)) - 1], "right"))
            out += [(first + k, a, b) for k, a, b in repeated_in(table.slice(first, end - first))]
            first = end
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({"id": table["id"].take(pa.array(columns[0], pa.int64())), "start": pa.array(columns[1], pa.int32()), "end": pa.array(columns[2], pa.int32())})

    tasks = 1 + strings.count() // 2000
    normal = strings.where("not large").withColumn("task", F.pmod(F.xxhash64("core"), F.lit(tasks)))
    spans.append(normal.groupBy("task").applyInArrow(expand, f"id {kind}, start int, end int"))

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, key, at, left, right in zip(*(batch[c] if c == "id" else batch[c].to_pylist() for c in ("id", "core", "at", "left", "right"))):
                data = np.frombuffer(left + right, np.uint8)
                first = np.arange(max(0, len(data) - reach + 1))
                first = first[first <= len(left)]
                hashes = mixed(span_hashes(data, first, first + reach, BYTES) + (len(left) - first).astype(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(first), batch["id"].type), pa.array(np.full(len(first), key)), pa.array(hashes.view(np.int64)), pa.array((at - len(left) + first).astype(np.int32))], names=["id", "core", "string", "at"])

    strings_of_large = strings.where("large").mapInArrow(hash_all, f"id {kind}, core long, string long, at int")
    twice = strings_of_large.groupBy("core", "string").agg(*ends).where("a != b").select("core", "string", "n")
    spans.append(matched(strings_of_large, twice, ["core", "string"], ["id", "at"]).select("id", F.col("at").alias("start"), (F.col("at") + length).alias("end")))

    covered = spans[0].unionAll(spans[1]).unionAll(spans[2])
    covered = saved(covered.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                merged: list[list[int]] = []
                for a, b in sorted((s["start"], s["end"]) for s in found):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
                kept, at = sha256(), 0
                for a, b in [*merged, [len(text), len(text)]]:
                    kept.update(text[at:a])
                    at = b
                out.append((len(text), sum(b - a for a, b in merged), len(merged), kept.hexdigest()))
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, zip(*out))], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    touched = covered.select("id")
    changed = only(rows, touched).join(covered, "id").mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    same = without(rows, touched).select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))
    return changed.unionAll(same).withColumnRenamed("id", id_col)
