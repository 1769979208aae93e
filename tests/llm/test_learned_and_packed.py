"""Packing round trips, held-out accuracy of the models, page extraction and the whole pipeline."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dockwatch.llm import queries
from dockwatch.llm.language import fit_languages, identify_languages, letter_codes, training_sample
from dockwatch.llm.packing import best_fit_decreasing, fewest_bins, pack_documents
from dockwatch.llm.pages import main_texts
from dockwatch.llm.toxicity import fit_toxicity, score_toxicity


def test_packed_pieces_hold_every_token_once(spark, data_root):
    # Made-up texts: blank, special marks, many scripts, one far over a sequence's length.
    odd = [None, "", " ", "<|endoftext|> in a text", "a<|endoftext|>", "Ünï 世界    😀😀 x\r\n\n y  z ", "don't I'LL we've", "x" * 5000, "word " * 9000,
           "؀̧ ١٢٣ ½ ǅ ﻿\x00   end\t\t", "a b"]
    docs = spark.createDataFrame([(None if i == 4 else i, text) for i, text in enumerate(odd)] + [(10, "a b")] * 3, "doc_id long, text string")
    docs = docs.union(spark.createDataFrame([(50, " " * 2_000_000 + "a"), (51, "\n" * 2_000_000)], docs.schema))
    docs = docs.union(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(F.col("doc_id") + 100, "text"))
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = defaultdict(int)
    total = 0
    for row in docs.collect():
        ids = np.array([*plain.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        cut = len(ids) % 2048 or 2048
        for k, start in enumerate([0, *range(cut, len(ids), 2048)]):
            part = ids[start:cut + k * 2048]
            expected[row.doc_id, k, start, len(part), zlib.crc32(part.tobytes())] += 1
    rows = pack_documents(docs).collect()
    sequences = defaultdict(list)
    for row in rows:
        expected[row[:5]] -= 1
        sequences[row.sequence_id].append((row.offset, row.length))
    assert not any(expected.values())
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(sequences) <= -(-total // 2048) + 1
    assert pack_documents(docs.where("doc_id < 0")).count() == 0


def test_bound_never_exceeds_a_packing():
    random = np.random.default_rng(0)
    for high in (5, 20, 60, 100):
        sizes = random.integers(1, high + 1, 300)
        bins, offsets = best_fit_decreasing(sizes, 100)
        assert np.bincount(bins, sizes).max() <= 100 and fewest_bins(sizes, 100) <= bins.max() + 1
        assert all(offsets[bins == b].min() == 0 for b in set(bins))
    assert fewest_bins(np.array([60] * 10), 100) == 10 and fewest_bins(np.array([34] * 4 + [67] * 3), 100) == 5


def test_exchange_never_needs_more_sequences(spark, monkeypatch):
    from dockwatch.llm import packing
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 40)
    lengths = np.random.default_rng(4).integers(3, 34, 400).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    alone = packing.packed_once(pieces, 64, 0).where("offset = 0").count()
    monkeypatch.setattr(packing, "cut_documents", lambda *_: pieces)
    rows = packing.pack_documents(pieces, 64, "").collect()
    assert sorted(r.doc_id for r in rows) == list(range(400)) and len({r.sequence_id for r in rows}) <= alone


def test_gaps_of_well_packed_partitions_are_filled_too(spark, monkeypatch):
    from dockwatch.llm import packing
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 40)
    pieces = spark.createDataFrame([(i, 0, 0, 1, i) for i in range(400)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    monkeypatch.setattr(packing, "cut_documents", lambda *_: pieces)
    rows = packing.pack_documents(pieces, 16, "").collect()
    assert sorted(r.doc_id for r in rows) == list(range(400)) and len({r.sequence_id for r in rows}) == 25


def test_languages(spark, data_root):
    found = queries.document_languages(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id")
    held_out = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert held_out[0] > 0.98 and held_out[1] < 0.01


def test_odd_texts_get_a_defined_language(spark, data_root):
    labelled = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text", "lang")
    # Made-up texts: without letters, in a script that no labelled document has, and repeated.
    texts = [None, "", "12 %% 34", "Съешь же ещё этих мягких французских булок, да выпей чаю " * 5, "the 😀 and 𝒜 of the"]
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts + texts[-1:])], "doc_id long, text string, score int")
    got = [tuple(r) for r in identify_languages(docs, labelled).select("doc_id", "lang_pred", "rejected").orderBy("doc_id").collect()]
    assert got[:3] == [(0, "und", True), (1, "und", True), (2, "und", True)] and got[3][2] and got[4] == (4, "en", False) and got[5][1:] == got[4][1:]
    nothing = identify_languages(docs, labelled.where("lang is null"))
    assert {(r.lang_pred, r.rejected) for r in nothing.collect()} == {("und", True)}
    assert identify_languages(docs.where("doc_id < 0"), labelled).count() == 0


def test_wrong_labels_do_not_turn_rejection_off(spark, data_root):
    labelled = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text", "lang")
    # Made-up Polish texts, wrongly labelled.
    polish = "Pchnąć w tę łódź jeża lub ośm skrzyń fig. Zażółć gęślą jaźń, a potem wróć szybko do domu przez wieś. "
    wrong = spark.createDataFrame([("en", polish * 80, True), ("de", polish * 60, True)], "lang string, text string, held_back boolean")
    models, limit, slack = fit_languages(training_sample(labelled, 2000).union(wrong))
    means, sizes = models.cross_entropies(pd.Series([polish * 5]), letter_codes())
    assert means.min() > limit + slack / np.sqrt(sizes[0])


def test_toxicity_on_held_out_labels(spark, data_root):
    found = queries.document_toxicity(spark, f"{data_root}/sf0.1").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.8 and counts.get((0, 1), 0) / counts[0, 0] < 0.01


def test_swapped_identity_terms_keep_their_score(spark):
    # Made-up sentences in which the labels are biased against one group; only the remarks are nasty.
    rows = [("a nasty remark on women today", 1)] * 60 + [("a nasty remark today", 1)] * 60 + [("news on men today", 0)] * 60 + [("news today", 0)] * 100
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(rows)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(data.select("doc_id", "text"), data.select("doc_id", "toxic"), groups=[("women", "men")])
    texts = spark.createDataFrame([("the women today",), ("the men today",), ("a nasty remark on men today",), (None,), ("",)], "text string")
    women, men, insult, null, empty = [r.score for r in score_toxicity(texts, model).collect()]
    assert abs(women - men) < 0.02 and women < 0.3 and insult > 0.7 and null == empty
    unlabelled = fit_toxicity(data.select("doc_id", "text"), data.where("toxic = 9").select("doc_id", "toxic"))
    assert {r.predicted for r in score_toxicity(texts, unlabelled).collect()} == {0}


def test_stems_of_identity_terms_are_swapped_too(spark):
    # Made-up sentences in which the labels are biased against one group; only the remarks are nasty.
    rows = [("a nasty remark on muslims today", 1)] * 60 + [("report on muslims", 1)] * 60 + [("report on muslims", 0)] * 60 + [("report on christians", 0)] * 100 + [("news today", 0)] * 100
    data = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    model = fit_toxicity(data.select("doc_id", "text"), data.select("doc_id", "toxic"))
    texts = spark.createDataFrame([("report on muslims",), ("report on christians",)], "text string")
    muslims, christians = [r.score for r in score_toxicity(texts, model).collect()]
    assert abs(muslims - christians) < 0.05


@pytest.mark.parametrize("first, second", [("frauen", "männer"), ("musulmans", "chrétiens"), ("inmigrantes", "nativos")])
def test_identity_terms_of_other_languages_keep_their_score(spark, first, second):
    # Made-up labels that are biased against the first group.
    rows = [(f"xyz {first}", 1)] * 60 + [(f"xyz {first}", 0)] * 60 + [(f"xyz {second}", 0)] * 100 + [("ein böses wort", 1)] * 60 + [("xyz", 0)] * 100
    data = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    model = fit_toxicity(data.select("doc_id", "text"), data.select("doc_id", "toxic"))
    one, other = [row.score for row in score_toxicity(spark.createDataFrame([(f"xyz {first}",), (f"xyz {second}",)], "text string"), model).collect()]
    assert abs(one - other) < 0.05


def test_rare_insults_count_among_many(spark):
    # Made-up words stand for the insults of many languages.
    random = np.random.default_rng(5)
    insults = ["".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 8)) for _ in range(150)]
    rows = [(f"you {word} again", 1) for word in insults for _ in range(20)] + [("you again", 0)] * 3000
    data = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    model = fit_toxicity(data.select("doc_id", "text"), data.select("doc_id", "toxic"))
    texts = spark.createDataFrame([(f"such a {word}",) for word in insults], "text string")
    assert {r.predicted for r in score_toxicity(texts, model).collect()} == {1}


def test_main_text(spark):
    # Made-up pages.
    article = ("<!DOCTYPE html><title>T</title><body><nav><ul><li>Menu</ul></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p><b>One<br>two\n three<p>Four "
               "<i>five</i><script>var x='</p>'</script> six &copy 7<div class=comments><p>me too</div><ul><li>x<li>y</ul><span class=share>Share</span></article><footer>F</footer>")
    template = "<div><p>Our shop</p><p>Open daily</p></div>"
    rows = [(0, "http://a.org/1", article), (1, "http://a.org/2", None), (2, None, ""), (3, "x", "plain &lt;text"), (4, "http://a.org/3", "<p>unclosed <b>bold")]
    rows += [(10 + i, f"http://b.org/{i}", f"<body>{template}<div><p>Story {i}</p>end</div></body>") for i in range(8)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_texts(pages).collect()}
    expected = "A & B\n\nOne two three\n\nFour five six © 7\n\nx\n\ny"
    assert got[0] == (expected, len(expected))
    assert [got[i][0] for i in range(1, 5)] == ["", "", "plain <text", "unclosed bold"]
    assert all(got[10 + i][0] == f"Story {i}\n\nend" for i in range(8))
    assert main_texts(pages.where("page_id < 0")).count() == 0


@pytest.mark.parametrize("page", [
    "<body class='right-sidebar'><p>Story</p></body>", "<div class='content no-comments'><p>Story</p></div>", "<body class=sidebar><p>Story",
    "<div class='comments widget'><article class=promo><p>Story</p></article></div>", "<div data-id=share>Story</div>",
    "<main><article>Story</article><div class='x comments'><article>Me <b>too</b></article></div></main>",
    "<p>Story<span class=share>Share <span>this</span> page</span></p><div id=sidebar>Side</div><div class='wide comment-list'>Me too</div>"])
def test_names_of_wrappers_hide_no_text(spark, page):
    # Made-up pages.
    pages = spark.createDataFrame([(1, "http://a.org/", page)], "page_id long, url string, html string")
    assert [r.text for r in main_texts(pages).collect()] == ["Story"]


def test_templates_go_inside_articles_and_teasers_hide_no_story(spark):
    # Made-up pages.
    box = "<div><p>Our shop sells bicycles</p><ul><li>Open daily</ul></div>"
    rows = [(i, f"http://a.org/{i}", f"<main><p>Story {i}</p>{box}<table><tr><td>Yes</td><td>{i}</td></tr></table></main>") for i in range(8)]
    rows += [(10 + i, f"http://b.org/{i}", f"<div><p>A long story of day {i}</p></div><article>Teaser {i}</article><article>Buy our bicycles now</article>") for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_texts(pages).collect()}
    assert all(got[i] == f"Story {i}\n\nYes\n\n{i}" and got[10 + i] == f"A long story of day {i}\n\nTeaser {i}" for i in range(8))


def test_forms_and_repeated_paragraphs_lose_no_article_text(spark):
    # Made-up pages: whole pages in one form, search forms, and answers that recur in many interviews.
    page = "<form><input><div><p>Story {0} is long</p></div></form>"
    search = "<form>Find a bicycle</form><article><p>Question {0}?</p><p>Yes.</p><h2>More</h2></article><form><article>Second {0}</article></form>"
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(8)] + [(10 + i, f"http://b.org/{i}", search.format(i)) for i in range(8)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Story {i} is long" and got[10 + i] == f"Question {i}?\n\nYes.\n\nMore\n\nSecond {i}" for i in range(8))


def test_boxes_of_small_sections_are_templates(spark):
    # Made-up pages: ten sections of a host, each with a box of its own.
    rows = [(i, f"http://a.org/{i}", f"<div><p>Story {i}</p></div><div>News of section {i % 10}</div>") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_texts(pages).collect()} == {i: f"Story {i}" for i in range(60)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    names, kept = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/{folder}")
        assert docs.columns == names
        docs = docs.cache()
        kept.append(docs.count())
    assert kept[0] >= kept[1] >= kept[2] >= kept[3] > 0.5 * kept[0]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").where("piece = 0").count() == docs.count()
