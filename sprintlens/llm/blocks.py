"""The main text of web pages, by a recurrent labeller over each page's text blocks.

A page is read as the sequence of its text blocks. Each block is a vector of its hashed
tag path (tags, classes and ids), its hashed words and a few sizes. A bidirectional LSTM
in numpy reads the whole sequence, so a block is judged by what surrounds it too.

No page comes with labels. The network learns from pages whose own markup tells main text
from the rest by common names, and from variants of them in which containers have other
names or none and further blocks are mixed in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of tags, classes, ids and roles that hold main text.
MAIN = "article main content post entry story body text articlebody blog news page".split()
# Names of those that hold menus, notices, adverts, forms and comments.
REST = (
    "nav navigation navbar menu header masthead footer sidebar aside ad ads advert advertisement banner promo sponsored "
    "cookie consent notice alert popup modal form search login subscribe newsletter comment comments reply disqus breadcrumb "
    "breadcrumbs pagination pager share sharing social related recommended widget toolbar copyright"
).split()
UNSEEN = {"script", "style", "noscript", "template", "head", "title", "iframe", "svg", "select", "button", "textarea", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
_PATH, _WORDS, _SIZES = 96, 24, 4
_INPUT, _HIDDEN = _PATH + _WORDS + _SIZES, 16
# Pages are read in runs of about this many blocks and characters, which bounds the memory used.
_BLOCKS_AT_ONCE, _CHARS_AT_ONCE = 20_000, 4_000_000


class _Reader(HTMLParser):
    """Collects [path names, text, characters within links] of each block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str]]] = []
        self.blocks: list[list] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append([[name for _, names in self.open for name in names], text, self.linked])
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr", "img"):
                self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            closes = {"li": ("li",), "dt": ("dd", "dt"), "dd": ("dd", "dt"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}.get(tag, ("p",))
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in closes:
                    del self.open[at:]
                    break
                if self.open[at][0] not in INLINE and self.open[at][0] != "p":
                    break
        names = [tag] + [n for key, value in attributes if key in ("class", "id", "role") and value for n in re.findall(r"[a-z]+", value.lower())]
        self.open.append((tag, names))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag not in INLINE:
                    self.end_block()
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        if not any(tag in UNSEEN for tag, _ in self.open):
            self.parts.append(data)
            self.linked += len(data) if any(tag == "a" for tag, _ in self.open) else 0


def text_blocks(html: str) -> list[list]:
    """[path names, text, characters within links] of every text block of a page, in order."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


@lru_cache(maxsize=100_000)
def _word_place(word: str) -> int:
    return crc32(word.encode()) % _WORDS


def _features(blocks: list[list]) -> np.ndarray:
    out = np.zeros((len(blocks), _INPUT), np.float32)
    for row, (path, text, linked) in zip(out, blocks):
        for name in path:
            row[crc32(name.encode()) % _PATH] = 1
        words = text.lower().split()
        row[_PATH : _PATH + _WORDS] = np.bincount(list(map(_word_place, words)), minlength=_WORDS) / len(words)
        row[-_SIZES:] = np.log1p(len(text)) / 8, linked / max(1, len(text)), text[-1] in ".!?", min(50, len(blocks)) / 100
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output for each block: is it main text?"""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        size = (_INPUT + _HIDDEN + 1, 4 * _HIDDEN)
        self.weights = [random.normal(0, 0.15, size).astype(np.float32) for _ in range(2)] + [np.zeros(2 * _HIDDEN + 1, np.float32)]

    def _read(self, x: np.ndarray, mask: np.ndarray, weights: np.ndarray, learn: bool) -> tuple[np.ndarray, list]:
        """All hidden states of one direction, and to ``learn``, what the way back needs."""
        steps, n = x.shape[:2]
        h, c, hidden, kept = np.zeros((n, _HIDDEN), np.float32), np.zeros((n, _HIDDEN), np.float32), [], []
        for t in range(steps):
            joined = np.concatenate([x[t], h, np.ones((n, 1), np.float32)], 1)
            gates = joined @ weights
            i, f, o = (_sigmoid(gates[:, k * _HIDDEN : (k + 1) * _HIDDEN]) for k in range(3))
            g, m = np.tanh(gates[:, 3 * _HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            if learn:
                kept.append((joined, i, f, o, g, c, np.tanh(new), m))
            c = m * new + (1 - m) * c
            h = m * o * np.tanh(new) + (1 - m) * h
            hidden.append(h)
        return np.stack(hidden), kept

    def _hidden(self, x: np.ndarray, mask: np.ndarray, learn: bool = False) -> tuple[np.ndarray, list, list]:
        ahead, kept = self._read(x, mask, self.weights[0], learn)
        back, kept_back = self._read(x[::-1], mask[::-1], self.weights[1], learn)
        return np.concatenate([ahead, back[::-1], np.ones((*mask.shape, 1), np.float32)], 2), kept, kept_back

    @staticmethod
    def _slope(kept: list, d_hidden: np.ndarray, weights: np.ndarray) -> np.ndarray:
        slope, dh, dc = np.zeros_like(weights), 0.0, 0.0
        for t in range(len(kept) - 1, -1, -1):
            joined, i, f, o, g, before, curved, m = kept[t]
            dh = dh + d_hidden[t]
            d_new = m * (dh * o * (1 - curved**2) + dc)
            gates = np.concatenate([d_new * g * i * (1 - i), d_new * before * f * (1 - f), m * dh * curved * o * (1 - o), d_new * i * (1 - g**2)], 1)
            slope += joined.T @ gates
            dh = (gates @ weights.T)[:, _INPUT : _INPUT + _HIDDEN] + (1 - m) * dh
            dc = d_new * f + (1 - m) * dc
        return slope

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 12, rate: float = 0.01) -> BlockLabeller:
        """Learn from (features, labels) of pages by gradient descent with Adam."""
        random = np.random.default_rng(5)
        mean, square, step = [0.0] * 3, [0.0] * 3, 0
        pages = sorted(pages, key=lambda p: len(p[0]))
        groups = [pages[k : k + 32] for k in range(0, len(pages), 32)]
        for _ in range(rounds):
            for g in random.permutation(len(groups)):
                x, mask = padded([f for f, _ in groups[g]])
                y, _ = padded([label[:, None] for _, label in groups[g]])
                hidden, kept, kept_back = self._hidden(x, mask, learn=True)
                d = (_sigmoid(hidden @ self.weights[2]) - y[:, :, 0]) * mask / mask.sum()
                d_hidden = d[:, :, None] * self.weights[2][:-1]
                slopes = [
                    self._slope(kept, d_hidden[:, :, :_HIDDEN], self.weights[0]),
                    self._slope(kept_back, d_hidden[::-1, :, _HIDDEN:], self.weights[1]),
                    np.tensordot(d, hidden, 2),
                ]
                step += 1
                for k, slope in enumerate(slopes):
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.99 * square[k] + 0.01 * slope**2
                    self.weights[k] = (self.weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self

    def main(self, pages: list[list[list]]) -> list[np.ndarray]:
        """Which blocks of each page are main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = [k for k in sorted(range(len(pages)), key=lambda k: len(pages[k])) if pages[k]]
        while order:
            # Up to 64 pages of like length are read side by side, and long ones alone.
            some = order[-max(1, min(64, _BLOCKS_AT_ONCE // len(pages[order[-1]]))) :]
            del order[-len(some) :]
            x, mask = padded([_features(pages[k]) for k in some])
            good = self._hidden(x, mask)[0] @ self.weights[2] > 0
            for column, k in enumerate(some):
                out[k] = good[: len(pages[k]), column]
        return out


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array (step, sequence, value), and which places are filled."""
    x = np.zeros((max(map(len, rows)), len(rows), rows[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, row in enumerate(rows):
        x[: len(row), k], mask[: len(row), k] = row, 1
    return x, mask


def _by_names(blocks: list[list]) -> np.ndarray | None:
    """Labels from the markup's own names; None where no container is named as main text."""
    good = np.array([bool({"article", "main"} & set(path)) and not set(path) & set(REST) for path, _, _ in blocks])
    return good.astype(np.float32) if good.any() else None


def _variant(blocks: list[list], labels: np.ndarray, random: np.random.Generator) -> tuple[list[list], np.ndarray]:
    """The page with other container names, and with blocks of further kinds mixed in."""
    pick = lambda names: names[random.integers(len(names))]
    main, plain = [["article"], ["main", "article"], ["main"], ["div", pick(MAIN)], ["div"]][random.integers(5)], random.random() < 0.1
    rest = {tuple(path): ["div", pick(REST)] for (path, _, _), y in zip(blocks, labels) if not y}
    out, y_out = [], []
    for (path, text, linked), y in zip(blocks, labels):
        path = ["html", "body", *main, path[-1]] if y else path if random.random() < 0.4 or plain else ["html", "body", *rest[tuple(path)]]
        out.append([path, text, linked])
        y_out.append(y)
        if random.random() < 0.15:  # an advert, a notice or a comment, within the article too
            words = blocks[random.integers(len(blocks))][1].split()[: random.integers(2, 60)]
            name = pick(REST)
            kind = [name] if name in ("nav", "header", "footer", "aside", "form") else [pick(["div", "section", "ul"]), name]
            within = main if y and random.random() < 0.5 else []
            out += [[["html", "body", *within, *kind, pick(["p", "li", "div"])], " ".join(words), 0] for _ in range(random.integers(1, 4))]
            y_out += [0.0] * (len(out) - len(y_out))
    return out, np.array(y_out, np.float32)


# Tags that may name main text; whether they hold any shows when the page is read.
_NAMED = r"(?i)<[^<>]*(?<![a-z])(article|main)(?![a-z])"


def _with_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pages that can be learnt from."""
    for batch in batches:
        yield batch.filter(pa.array([_by_names(text_blocks(html.as_py())) is not None for html in batch["html"]], pa.bool_()))


def fit_labeller(pages: DataFrame, max_pages: int = 300, html_col: str = "html") -> BlockLabeller:
    """Train on at most about ``max_pages`` of the pages whose markup names their main text,
    drawn by a hash of their text; a ValueError if there are pages with text, but none such."""
    named = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike(_NAMED))
    total = named.count()
    draw = F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_pages / max(total, 1)))
    drawn = named.where(draw & (F.length("html") < 100_000)).limit(2 * max_pages)
    rare = named.mapInArrow(_with_names, "html string").orderBy(F.length("html"), F.xxhash64("html")).limit(max_pages)
    for sample in (drawn, rare):  # all pages are read only if the draw has none to learn from
        random, learned = np.random.default_rng(9), []
        for html in sorted(r[0] for r in sample.collect()):
            blocks = text_blocks(html)
            labels = _by_names(blocks)
            if labels is not None:
                learned += [(_features(b), y) for b, y in [(blocks, labels), *(_variant(blocks, labels, random) for _ in range(3))]]
        if learned:
            return BlockLabeller().fit(learned)
    if not pages.where(F.trim(html_col) != "").isEmpty():
        raise ValueError("no page has an article or main tag with text to learn from")
    return BlockLabeller()


def runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most 512 pages, which end when their html is long."""
    sizes = pc.fill_null(pc.binary_length(batch["html"]), 0).to_pylist()
    start = chars = 0
    for at, size in enumerate(sizes):
        if at > start and (at - start == 512 or chars + size > _CHARS_AT_ONCE):
            yield batch.slice(start, at - start)
            start, chars = at, 0
        chars += size
    yield batch.slice(start)


def main_text(pages: DataFrame, labeller: BlockLabeller, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) of every page: its main blocks in order, joined by one space.

    Character references are decoded and white space within a block becomes one space. A
    page that is null, empty or has no main text gets an empty text; repeated rows are each
    read. Other columns are not.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in runs(whole):
                blocks = [text_blocks(html or "") for html in batch["html"].to_pylist()]
                texts = [" ".join(b[1] for b, good in zip(page, main) if good) for page, main in zip(blocks, shared.value.main(blocks))]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], names=["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(extract, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string, n_chars long").withColumnsRenamed({"id": id_col, "url": url_col})
