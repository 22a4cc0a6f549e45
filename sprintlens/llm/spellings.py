"""Group spelling variants: words that one inserted, deleted or replaced letter sets apart.

One edit touches only one of two disjoint chunks of a word; the other stands unchanged in
the variant, at the same place or shifted by one. So one word of each pair brings its
chunks and the other its grams at those places, and equal ones meet. As many words share an
ending, the chunk with the edit is cut in two again, and its unchanged part must agree
as well. Only words that meet are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.llm.tables import saved

LETTERS = "A-Za-zÀ-ÿ"
_WORD, _BREAK = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
_LOWER = {capital: capital + 32 for capital in range(ord("A"), ord("Z") + 1)}
_SLICE, _HELD = 1 << 20, 500_000  # characters read at once; words counted before they are passed on
_QUARTERS = 4


def lowered(word: str) -> str:
    """``word`` with A-Z in lower case; other letters stay."""
    return word.lower() if word.isascii() else word.translate(_LOWER)


def slices(text: str) -> Iterator[str]:
    """A text in pieces that end between words, so that long ones need little memory."""
    at = 0
    while len(text) - at > _SLICE:
        gap = _BREAK.search(text, at + _SLICE)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): how often each word stands in all texts, in lower case, from these bounds on."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = [(lowered(word), n) for word, n in counts.items() if len(word) >= min_letters]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for piece in slices(text.as_py() or ""):
                    counts.update(_WORD.findall(piece))
                    if len(counts) > _HELD:
                        yield passed_on()
        yield passed_on()

    found = docs.select(text_col).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _grams(words: DataFrame, shift: int) -> DataFrame:
    """(gram, shift, word, n): each word without one of its quarters.

    With ``shift`` 1, quarters are those of a word one letter shorter, and what follows the
    left-out one is taken one place later: what an inserted letter has left unchanged.
    """
    length = F.length("word") - shift
    grams = []
    for k in range(_QUARTERS):
        start, end = (F.floor(length * at / _QUARTERS).cast("int") for at in (k, k + 1))
        before, after = F.substring("word", F.lit(1), start), F.substring("word", end + shift + 1, length)
        grams.append(F.xxhash64(length, F.lit(k), before, after))
    return words.select(F.explode(F.array(*grams)).alias("gram"), F.lit(shift).alias("shift"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): each two words that one edit sets apart, in both directions."""
    same, longer = _grams(words, 0), _grams(words, 1)
    meet = (F.col("x.gram") == F.col("y.gram")) & ((F.col("y.shift") == 1) | (F.col("x.word") < F.col("y.word")))
    near = same.alias("x").join(same.unionAll(longer).alias("y"), meet).where(F.levenshtein("x.word", "y.word", 1) == 1)
    one, other = F.struct(F.col("x.word").alias("word"), F.col("x.n").alias("n")), F.struct(F.col("y.word").alias("word"), F.col("y.n").alias("n"))
    pairs = near.select(F.explode(F.array(F.struct(one.alias("a"), other.alias("b")), F.struct(other.alias("a"), one.alias("b")))).alias("p"))
    return pairs.select("p.a.word", "p.a.n", F.col("p.b.word").alias("other"), F.col("p.b.n").alias("other_n")).dropDuplicates(["word", "other"])


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): where forms lead to in the end.

    Each step doubles the distance that has been followed. Counts at least double from word
    to form, so that there are no circles and few steps.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_forms(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word that is long and frequent enough.

    ``n_near`` counts the words that one edit sets apart. The most frequent of them, the first in
    code-point order among equals, is the word's ``form`` if it stands there at least twice
    as often; otherwise the word is no variant and ``form`` is null. ``root`` is where forms
    lead to in the end, the word itself without one. Null and empty texts have no words;
    repeated rows count each.
    """
    words = saved(word_counts(docs, text_col, min_letters, min_count))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.rank"))
    chosen = F.col("form_n") >= 2 * F.col("n")
    found = saved(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("best.form")).alias("form"), F.when(chosen, F.col("form_n")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
