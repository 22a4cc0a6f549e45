"""The corpus operators against brute force, exact round trips or known answers.

All texts and pages are made up for the tests.
"""

from __future__ import annotations

import os
import random
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sprintlens.llm import jobs, tables
from sprintlens.llm.blocks import _features, fit_labeller, main_text
from sprintlens.llm.decontamination import benchmark_overlaps
from sprintlens.llm.neighbours import nearest
from sprintlens.llm.ngram_join import NgramJoin
from sprintlens.llm.pieces import decode_pieces, encode_pieces
from sprintlens.llm.quality import fit_quality, held_out, score_quality
from sprintlens.llm.repeats import without_repeats
from sprintlens.llm.token_blocks import file_bytes, read_file, read_token_files, words_together, write_token_files
from sprintlens.llm.unit_dedup import repeated_spans, without_spans
from sprintlens.llm.url_rules import judge_urls

WORDS = [a + b for a in "ba ke li mo nu pra sto".split() for b in "r n s t ck lm".split()]
DOCS = "doc_id long, text string, item_id string, id int"  # two columns with names that clash


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if k % 9 == 8 else "") for k in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    base = prose(0, 150).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(20, 140, 5)]
    odd = [None, "", " \n\t", "one", "é 中 ▁ x  y", prose(1, 3), prose(2, 4000), prose(2, 4000), "ab " * 500]
    return [*odd, prose(0, 150), *near, *(prose(k, 120) for k in range(50, 60)), prose(60, 60) + " " + prose(0, 90)]


def components(texts):
    """(set size, smallest linked id) of each text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 4]) for k in range(max(len(words) - 3, min(1, len(words))))})
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_near_duplicates(spark, texts):
    wanted = components(texts)
    for small_group in (2, 100):
        rows = NgramJoin(4, 85, small_group).components(frame(spark, texts)).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == wanted


def test_near_duplicates_in_groups_that_do_not_match_their_hub(spark):
    pick, shared, texts = random.Random(5), prose(20, 160), []
    for family in range(12):  # families share most of their text, their members nearly all
        words = (shared + " " + prose(30 + family, 20 + family)).split()
        for _ in range(12):
            words = list(words) if pick.random() < 0.5 else (shared + " " + prose(30 + family, 20 + family)).split()
            words[pick.randrange(len(words))] = pick.choice("new other changed".split())
            texts.append(" ".join(words))
    pick.shuffle(texts)
    wanted = components(texts)
    assert 3 < len({first for _, first in wanted.values()}) < 100
    rows = NgramJoin(4, 85, small_group=3).components(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == wanted


def bytes_left(texts, length):
    """(bytes, removed, spans, digest of the rest) of each text, by counting every string."""
    data = [(t or "").encode() for t in texts]
    count: dict[bytes, int] = {}
    for text in data:
        for k in range(len(text) - length + 1):
            count[text[k : k + length]] = count.get(text[k : k + length], 0) + 1
    wanted = {}
    for doc, text in enumerate(data):
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - length + 1):
            if count[text[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = bytes(c for c, g in zip(text, gone) if not g)
        wanted[doc] = (len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), sha256(kept).hexdigest())
    return wanted


def test_repeated_bytes(spark, texts, monkeypatch):
    wanted = bytes_left(texts, 60)
    for most_strings, task_rows in ((20_000, 20_000), (3, 2)):
        monkeypatch.setattr(tables, "_TASK_ROWS", task_rows)
        rows = without_repeats(frame(spark, texts), 60, most_strings=most_strings).collect()
        assert {r[0]: tuple(r)[1:] for r in rows} == wanted


def test_repeated_bytes_of_a_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = jobs.table(spark, folder, "documents").select("doc_id", "text").collect()
    wanted = bytes_left([d["text"] for d in docs], 400)
    rows = jobs.repeated_bytes(spark, folder).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == {d["doc_id"]: wanted[k] for k, d in enumerate(docs)}


def test_common_keys_are_matched_like_others(spark, monkeypatch):
    monkeypatch.setattr(tables, "_TASK_ROWS", 7)
    rows = spark.createDataFrame([(k % 5 if k % 2 else 0, k) for k in range(200)], "key long, at long")
    found = rows.where("key != 3").groupBy("key").agg(F.min("at").alias("least"), F.count("*").alias("n"))
    wanted = rows.join(found.drop("n"), "key").select("key", "at", "least").collect()
    assert sorted(tables.matched(rows, found, ["key"], ["at"]).select("key", "at", "least").collect()) == sorted(wanted)
    assert tables.matched(rows, found.limit(0), ["key"], ["at"]).count() == 0


def test_words_are_encoded_together():
    tokenizer, given = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []

    class Counting:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    words = [f" wörd{k}é" for k in range(1000)] + [",", "\n", "x", " 12"]
    for units, most in ((words, 10), ([" a<|endoftext", "|>", " b"], 4)):  # the second spells a special token only when joined
        given.clear()
        sizes, ids = words_together(Counting())(pa.array(units, pa.large_string()))
        ends = np.cumsum(sizes)
        assert [ids[e - n : e].tolist() for e, n in zip(ends, sizes)] == [tokenizer.encode(u, add_special_tokens=False).ids for u in units]
        assert len(given) <= most


def test_token_files(spark, texts, tmp_path):
    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(name), 0
    token = "<|endoftext|>"
    texts = [*texts, token, f"one {token} two{token}{token}", "a <|endof", f"text|> b {token}\n", f"<|{token}"]
    write_token_files(frame(spark, texts), f"{tmp_path}/files", name, end_id=2, file_tokens=1500)
    rows = {r["doc_id"]: r for r in read_token_files(spark, f"{tmp_path}/files").collect()}
    for doc, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(rows[doc]) == (doc, start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    ids = [np.random.default_rng(k).zipf(1.3, 3000).clip(0, 2**32 - 1).astype(np.uint32) for k in range(3)]
    *_, doc_ids, sizes, found = read_file(file_bytes(0, 0, [5, 6, 7], ids))
    assert doc_ids.tolist() == [5, 6, 7] and sizes.tolist() == [3000] * 3 and (found == np.concatenate(ids)).all()


def test_sentence_pieces(spark, texts):
    name = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*texts, "abab" * 100]  # no space to cut at
    encoded = encode_pieces(frame(spark, texts), name, chunk_chars=150).cache()
    library = SentencePieceProcessor(model_file=name)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {k: library.encode(t or "") for k, t in enumerate(texts)}
    decoded = {r["doc_id"]: r["text"] for r in decode_pieces(encoded, name).collect()}
    assert decoded == {k: (t or "").replace("▁", " ") for k, t in enumerate(texts)}


def test_all_documents_are_decoded_from_their_saved_pieces(spark, texts, tmp_path):
    texts = [*texts, prose(12, 12_000)]  # long enough to be encoded in chunks
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.document_pieces(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {k: (t or "").replace("▁", " ") for k, t in enumerate(texts)}
    assert all(r["n_pieces"] == len(r["ids"]) for r in rows)


def test_passages_are_kept_once(spark):
    passage = "Here starts a passage. " + prose(3, 60) + "."
    texts = [prose(4, 80) + " " + passage, prose(5, 80), prose(6, 30) + " " + passage + " " + prose(7, 30), None, "Short. Short."]
    docs = frame(spark, texts)
    spans = repeated_spans(docs).collect()
    assert {r["doc_id"] for r in spans} == {2} and {r["kept_doc_id"] for r in spans} == {0}
    left = {r["doc_id"]: r["text"] for r in without_spans(docs, repeated_spans(docs)).collect()}
    assert "passage" not in left[2] and left[2].startswith(prose(6, 30)) and left[2].endswith(prose(7, 30))
    assert all(left[k] == texts[k] for k in (0, 1, 3, 4))


def test_short_repeated_lines_and_paragraphs_are_removed(spark):
    texts = ["Read more here\nOne of a kind\n\nA short note\nin two lines", "Its own text\nread  more HERE\nThe end", "We say Read more here today\n\nA short\nnote in two lines\n\nThe end\nThe end"]
    docs = frame(spark, texts)
    spans = repeated_spans(docs)
    assert {(r["doc_id"], r["words"], r["kept_doc_id"]) for r in spans.collect()} == {(1, 3, 0), (2, 10, 0)}
    left = {r["doc_id"]: r["text"] for r in without_spans(docs, spans).collect()}
    assert left == {0: texts[0], 1: "Its own text\nThe end", 2: "We say Read more here today\n\n"}


def test_benchmark_overlaps_survive_changed_words(spark):
    item = prose(8, 30).split()
    changed = [w if k % 7 != 3 else "other" for k, w in enumerate(item)]
    docs = frame(spark, [prose(9, 50) + " " + " ".join(changed).upper() + " " + prose(10, 50), prose(11, 500), None, ""])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "not there")], "item_id long, text string")
    for block_chars in (20_000_000, 50):
        rows = benchmark_overlaps(docs, benchmark, block_chars=block_chars).collect()
        assert {(r["doc_id"], r["item_id"]) for r in rows} == {(0, 1)}
    assert benchmark_overlaps(docs.limit(0), benchmark).count() == 0


def test_benchmark_overlaps_wherever_a_quarter_of_the_words_is_changed(spark):
    items = {n: [f"{w}{n}" for w in WORDS[:n]] for n in range(8, 14)}
    places = [(n, at) for n in items for at in combinations(range(n), n // 4)]
    docs = frame(spark, ["before " + " ".join("other" if k in at else w for k, w in enumerate(items[n])) + " after" for n, at in places])
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    rows = benchmark_overlaps(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(k, n) for k, (n, _) in enumerate(places)}


def test_short_benchmark_items_are_found_unchanged(spark):
    docs = frame(spark, ["We ask: what is love?", "what love is", "One two three four five six seven eight", "one two three four five six 7"])
    items = ["What is love", "one two three four five six seven", "", "?!"]
    rows = benchmark_overlaps(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["start"], r["words"]) for r in rows} == {(0, 0, 8, 3), (2, 1, 0, 7)}


def test_vectors_of_each_length_are_compared(spark):
    rows = [(k, [float(k)] * (2 + k % 3)) for k in range(1, 13)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 5 == 0, k=2).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == {(5, 1, 2), (5, 2, 8), (10, 1, 7), (10, 2, 4)}


def test_nearest_vectors(spark):
    random_rows = np.random.default_rng(1).standard_normal((3000, 24)).astype(np.float32)
    random_rows[100:130] = random_rows[0]
    rows = [(k, v.tolist()) for k, v in enumerate(random_rows)] + [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0, cell_rows=500, query_block=10).collect()
    hits = 0
    for query in range(0, 3000, 100):
        apart = np.sqrt(((random_rows.astype(float) - random_rows[query].astype(float)) ** 2).sum(1))
        apart[query] = np.inf
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["score"] for r in own] == pytest.approx([apart[r["vec_id"]] for r in own]) and len(own) == 10
        hits += len({r["vec_id"] for r in own} & set(np.argsort(apart, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 300 and {r["query_id"] for r in found} == set(range(0, 3000, 100))


def test_quality_on_held_out_documents(spark):
    texts = [prose(k, 60) if k % 3 else " ".join(w.upper() + "!!" for w in prose(k, 60).split()) for k in range(300)]
    docs = frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)], "doc_id long, quality int")
    scores = score_quality(docs, fit_quality(docs, labels), ["doc_id"]).where(held_out() & (F.col("doc_id") < 300)).collect()
    assert len(scores) > 50 and np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scores]) > 0.97


def test_quality_without_examples_and_of_empty_texts(spark):
    docs = frame(spark, [prose(k, 30) for k in range(40)] + [None, "", " "])
    known = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(40)], "doc_id long, quality int")
    assert {r["score"] for r in score_quality(docs, fit_quality(docs, known.limit(0)), ["doc_id"]).collect()} == {0.5}
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), known), ["doc_id"]).collect() == []
    learnt = known.where(~held_out()).agg(F.avg("quality")).first()[0]
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality(docs, known), ["doc_id"]).collect()}
    assert scores[40] == scores[41] == pytest.approx(learnt)


def test_repeated_long_rows_are_all_encoded(spark):
    docs = spark.createDataFrame([(1, prose(1, 400)), (1, prose(1, 400)), (2, "short"), (2, "short")], "doc_id long, text string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert sorted(r["doc_id"] for r in encode_pieces(docs, model, chunk_chars=300).collect()) == [1, 1, 2, 2]


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("bad.com", "/x/", "block"), ("www.bad.com", "/x/", "allow")]
    urls = {"http://a.BAD.com/x/1?q": "block", "https://www.bad.com/x/": "allow", "http://notbad.com/x/": "allow", "bad.com/x/": "allow", None: "allow"}
    rows = judge_urls(spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r["verdict"] for r in rows] == list(urls.values())
    assert [r["rule"] for r in rows] == ["bad.com/x/", "www.bad.com/x/", "com/", None, None]


def test_page_text(spark):
    page = "<html><body><nav><ul><li><a href=/>{0}</a></li><li>{1}</li></ul></nav><script>x='</p>'</script><article><h1>{2}</h1><p>{3} &amp; co<p>{4}</article><div class=comments><p>{5}</p></div><footer>{6}</footer></body></html>"
    parts = [[prose(100 * k + j, 2 if j < 3 else 40) for j in range(7)] for k in range(60)]
    pages = spark.createDataFrame([(k, "u", page.format(*p)) for k, p in enumerate(parts)] + [(60, None, None), (61, "u", "")], "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in main_text(pages, fit_labeller(pages)).collect()}
    assert all(rows[k]["text"] == f"{p[2]} {p[3]} & co {p[4]}" for k, p in enumerate(parts))
    assert rows[60]["text"] == rows[61]["text"] == "" and rows[0]["n_chars"] == len(rows[0]["text"])


def test_page_of_very_many_blocks(spark, data_root):
    parts = [prose(j, 12) for j in range(20_000)]
    html = f"<body><nav><p>Home</p></nav><article>{''.join(f'<p>{part}</p>' for part in parts)}</article><footer><p>Imprint</p></footer></body>"
    labeller = fit_labeller(jobs.table(spark, f"{data_root}/sf0.01", "pages"))
    rows = main_text(spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string"), labeller)
    assert rows.first()["text"] == " ".join(parts)


def test_all_words_of_a_block_count():
    start = prose(13, 500)
    one, other = (_features([[["p"], f"{start} {end}", 0]]) for end in ("reply share", "share share"))
    assert (one != other).any()


def test_labeller_finds_the_rare_pages_that_name_their_main_text(spark):
    plain = [(k, f"<body><a href=/main>{prose(k, 3)}</a><p>{prose(k, 20)}</p></body>") for k in range(400)]
    named = [(400 + k, f"<body><nav>{prose(k, 3)}</nav><article><p>{prose(k, 30)}</p></article></body>") for k in range(2)]
    pages = spark.createDataFrame(plain + named, "page_id long, html string")
    assert fit_labeller(pages, max_pages=4).weights[2].any()
    with pytest.raises(ValueError):
        fit_labeller(pages.where("page_id < 400"), max_pages=4)
