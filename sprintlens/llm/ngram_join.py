"""Find near-duplicate documents by the Jaccard similarity of their word n-grams, exactly.

Documents with equal n-gram sets form a class, and only one of each class is compared.

Two similar documents share nearly all their n-grams, so one with too many that occur
nowhere else has no partner. A fixed share of all n-grams, by hash, tells this for most
documents at little cost; it is half as large again as the share in which similar sets may differ. The rest are joined on their prefixes: with n-grams in one
global order, rarest first, similar documents share one among their first few. Pairs pass
length, positional and suffix filters before their sets are compared, once.

In large groups - many near copies of one text - pairs would grow with the square of the
group. There, all members are first compared with one of them, the hub. Those linked to it
are connected already and leave the group, and the rest gets another hub, until the groups
are small or a hub finds few partners. Jaccard distance is a metric: a member that isn't
linked to the hub can only be similar to one that is if their distances from it differ by
no more than similar sets may. Only such pairs are still compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sprintlens.functions.components import connected
from sprintlens.llm.tables import matched, only, saved
from sprintlens.llm.words import ngram_sets


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(a) for a in arrays])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)))


class NgramJoin:
    """Links documents whose sets of ``n`` -grams have 100 * intersection >= ``percent`` * union."""

    def __init__(self, n: int, percent: int, small_group: int = 16):
        self.n, self.percent, self.small_group = n, percent, small_group
        # One with more of its n-grams alone than similar sets may lack has no partner, so
        # that the sample must hold more than that share.
        self.sampled = np.uint64(min(2**64 - 1, 2**64 * 3 * (101 - percent) // 200))

    def _needed(self, size: Column) -> Column:
        """How many n-grams any similar set shares with one of ``size``, at least."""
        return F.ceil(size * self.percent / F.lit(100))

    def profiles(self, docs: DataFrame) -> DataFrame:
        """(id, size, digest, more, sample) of each document's set; ``more`` is the digest's other half."""
        n, sampled = self.n, self.sampled

        def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = [(len(s), xxh3_128_digest(s), s[: np.searchsorted(s, sampled)]) for s in ngram_sets(batch["text"], n)]
                digests = np.frombuffer(b"".join(d for _, d, _ in sets), np.int64).reshape(-1, 2)
                columns = [batch["id"], pa.array([s for s, _, _ in sets], pa.int32()), pa.array(digests[:, 0]), pa.array(digests[:, 1]), _lists([s for _, _, s in sets])]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "digest", "more", "sample"])

        return docs.mapInArrow(profile, f"id {docs.schema['id'].dataType.simpleString()}, size int, digest long, more long, sample array<long>")

    def sets(self, docs: DataFrame) -> DataFrame:
        """(id, size, grams) of each document, in ascending order of the hashes."""
        n = self.n

        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = list(ngram_sets(batch["text"], n))
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(s) for s in sets], pa.int32()), _lists(sets)], names=["id", "size", "grams"])

        return docs.mapInArrow(collect, f"id {docs.schema['id'].dataType.simpleString()}, size int, grams array<long>")

    def candidates(self, profiles: DataFrame) -> DataFrame:
        """(id): one document of each class that may have a similar one in another class."""
        classes = profiles.where("size > 0").groupBy("digest", "more").agg(F.min("id").alias("id"), F.first("size").alias("size"))
        grams = profiles.select("digest", F.explode("sample").alias("gram"))
        owners = grams.groupBy("gram").agg(F.min("digest").alias("digest"), F.max("digest").alias("other"))
        alone = owners.where("digest = other").groupBy("digest").agg(F.count("*").alias("alone"))
        spare = F.col("size") - self._needed(F.col("size"))
        return classes.join(alone, "digest", "left").where(F.coalesce("alone", F.lit(0)) <= spare).select("id")

    def prefixes(self, sets: DataFrame) -> DataFrame:
        """(gram, id, size, place): the first n-grams of each set, rarest first, that others hold too."""
        grams = sets.select("id", "size", F.explode("grams").alias("gram"))
        held = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
        common = grams.join(held, "gram").groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("n", "gram"))).alias("common"))
        alone = F.col("size") - F.size("common")
        reach = F.col("size") - self._needed(F.col("size")) + 1 - alone
        return common.where(reach > 0).select("id", "size", alone.alias("alone"), F.posexplode(F.slice("common", F.lit(1), reach.cast("int"))).alias("at", "gram")).select(
            "gram.gram", "id", "size", (F.col("alone") + F.col("at")).cast("int").alias("place")
        )

    def compared(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """(a, b, linked, apart): whether the sets of each pair are similar enough, and their
        Jaccard distance; for those that can't be, it may be less than that."""
        percent = self.percent

        def compare(x: np.ndarray, y: np.ndarray) -> tuple[bool, float]:
            # Suffix filter: what can be shared below and above the middle of one set.
            middle = np.searchsorted(y, x[len(x) // 2])
            shared = min(len(x) // 2, middle) + min(len(x) - len(x) // 2, len(y) - middle)
            if 100 * shared >= percent * (len(x) + len(y) - shared):
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
            union = len(x) + len(y) - shared
            return bool(100 * shared >= percent * union), float(1 - shared / union)

        def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                left, right = (batch[name].to_numpy(zero_copy_only=False) for name in ("left", "right"))
                found = [compare(x.view(np.uint64), y.view(np.uint64)) for x, y in zip(left, right)]
                columns = [batch["a"], batch["b"], pa.array([f for f, _ in found], pa.bool_()), pa.array([d for _, d in found], pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "linked", "apart"])

        one, other = (sets.select(F.col("id").alias(k), F.col("grams").alias(name)) for k, name in (("a", "left"), ("b", "right")))
        kind = sets.schema["id"].dataType.simpleString()
        return pairs.join(one, "a").join(other, "b").select("a", "b", "left", "right").mapInArrow(compare_all, f"a {kind}, b {kind}, linked boolean, apart double")

    def _may_match(self) -> Column:
        """Length filter, and by where a shared n-gram stands in both, the positional filter."""
        x, y = F.col("x.size"), F.col("y.size")
        shared = F.least(x - F.col("x.place"), y - F.col("y.place"))
        return (100 * F.least(x, y) >= self.percent * F.greatest(x, y)) & (100 * shared >= self.percent * (x + y - shared))

    def links(self, docs: DataFrame, profiles: DataFrame) -> DataFrame:
        """(a, b): enough pairs of similar documents of different classes to connect all of them."""
        sets = saved(self.sets(only(docs, self.candidates(profiles)).dropDuplicates(["id"])))
        groups, known, pairs, useful = saved(self.prefixes(sets)), None, [], True
        ends = [F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]
        while True:
            sizes = groups.groupBy("gram").agg(F.count("*").alias("n"), F.min(F.struct("place", "id")).alias("hub")).where("n > 1")
            groups = saved(matched(groups, sizes.select("gram", "n", F.col("n").alias("members"), F.col("hub.id").alias("hub")), ["gram"], ["id"]))
            large = groups.where(F.col("members") > self.small_group) if useful else groups.limit(0)
            small = groups.where(F.col("members") <= self.small_group) if useful else groups
            pairs.append(small.alias("x").join(small.alias("y"), "gram").where("x.id < y.id").where(self._may_match()).select(ends))
            if large.isEmpty():
                break
            large = large.where("id != hub").withColumns({"a": F.least("id", "hub"), "b": F.greatest("id", "hub")})
            stars = large.select("a", "b").distinct()
            found = saved(self.compared(stars.join(known, ["a", "b"], "left_anti") if known else stars, sets))
            known = known.unionAll(found) if known else found
            members = saved(large.join(known, ["a", "b"]).select("gram", "id", "size", "place", "linked", "apart"))
            near = F.col("y.apart") <= F.col("x.apart") + (1 - self.percent / 100 + 1e-9)
            linked, groups = members.where("linked"), members.where("not linked")
            pairs.append(linked.alias("x").join(groups.alias("y"), "gram").where(near & self._may_match()).select(ends))
            useful = members.agg(F.avg(F.col("linked").cast("int")) >= 0.1).first()[0]
            groups = groups.select("gram", "id", "size", "place")
        pairs = reduce(DataFrame.unionAll, pairs).distinct()
        others = self.compared(pairs.join(known, ["a", "b"], "left_anti") if known else pairs, sets)
        return (known.unionAll(others) if known else others).where("linked").select("a", "b")

    def components(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(id, n_shingles, component_id) of every document with an id.

        ``n_shingles`` is the size of its set, and ``component_id`` the smallest id that
        similar documents lead to, its own included. Null and empty texts, and those without
        words, have an empty set and stand alone. Rows that share an id should have the same
        text; each comes out. Other columns are not read.
        """
        rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        profiles = saved(self.profiles(rows))
        classes = profiles.where("size > 0").groupBy("digest", "more").agg(F.min("id").alias("first"))
        joined = connected(self.links(rows, profiles))
        classes = classes.join(joined, F.col("first") == F.col("node"), "left").select("digest", "more", F.coalesce("component", "first").alias("component_id"))
        own = profiles.select("id", "size", F.when(F.col("size") > 0, F.col("digest")).alias("digest"), "more")
        return own.join(classes, ["digest", "more"], "left").select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
