"""Allow and block URLs by host and path rules, held as a sorted array of digests.

The rules are written once as three flat files: sorted 64-bit xxhash keys, the offsets
of the rule texts and the texts themselves. Spark ships the files to every executor,
whose Python workers memory-map them and so share one copy. A URL is looked up under
every host suffix and path prefix that a rule could have, by vectorised binary search;
a hit counts only if the stored rule text is the same, so colliding digests do no harm.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleIndex:
    """Rules (host, path, verdict) as memory-mapped files on every executor."""

    def __init__(self, spark: SparkSession, rules: Iterable[tuple[str, str, str]]):
        texts = sorted({f"{host.lower()}\n{path}": verdict for host, path, verdict in rules}.items(), key=lambda r: xxh64_intdigest(r[0]))
        stored = [text.encode() + verdict[:1].encode() for text, verdict in texts]
        self.name = f"url-rules-{uuid.uuid4().hex}"
        folder = tempfile.mkdtemp()
        parts = {
            "keys": np.array([xxh64_intdigest(t) for t, _ in texts], np.uint64),
            "ends": np.cumsum([0] + [len(s) for s in stored]),
            "texts": np.frombuffer(b"".join(stored), np.uint8),
            "paths": np.array(sorted({len(t.partition("\n")[2]) for t, _ in texts}), np.int64),
        }
        for part, values in parts.items():
            np.save(os.path.join(folder, f"{self.name}-{part}.npy"), values)
            spark.sparkContext.addFile(os.path.join(folder, f"{self.name}-{part}.npy"))

    def _open(self) -> tuple[np.ndarray, ...]:
        at = lambda part: SparkFiles.get(f"{self.name}-{part}.npy")
        # An empty file can't be mapped; an empty rule set is read instead.
        return tuple(np.load(at(p), mmap_mode="r" if os.path.getsize(at(p)) > 128 else None) for p in ("keys", "ends", "texts", "paths"))

    def find(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds ``rule`` and ``verdict`` to batches of (id, host, path)."""
        keys, ends, texts, path_lengths = self._open()
        for batch in batches:
            owner, candidates = [], []
            for row, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist())):
                heads = [path[:n] for n in path_lengths if n <= len(path)]
                while host and heads:
                    candidates += [f"{host}\n{head}" for head in heads]
                    owner += [row] * len(heads)
                    host = host.partition(".")[2]
            best: dict[int, tuple[int, int, str, str]] = {}
            digests = np.array([xxh64_intdigest(c) for c in candidates], np.uint64)
            at = np.searchsorted(keys, digests)
            for k in np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == digests) if len(keys) else ():
                i, wanted = at[k], candidates[k].encode()
                while i < len(keys) and keys[i] == digests[k]:
                    stored = bytes(texts[ends[i] : ends[i + 1]])
                    if stored[:-1] == wanted:
                        host, _, path = candidates[k].partition("\n")
                        found = (len(host) + len(path), len(host), host + path, ALLOW if stored[-1:] == b"a" else BLOCK)
                        best[owner[k]] = max(best.get(owner[k], found), found)
                    i += 1
            found = [best.get(row) for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f and f[2] for f in found], pa.string()), pa.array([f[3] if f else ALLOW for f in found], pa.string())],
                names=["id", "host", "path", "rule", "verdict"],
            )


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) of every row of ``pages``.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    The longest fitting rule (host and path together, then host) decides; a URL that no
    rule fits is allowed, with a null rule. A null URL and one without ``://`` have an
    empty host and path and are allowed. Repeated rows are each judged; other columns of
    ``pages`` are not read.
    """
    index = RuleIndex(pages.sparkSession, rules)
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(index.find, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)
