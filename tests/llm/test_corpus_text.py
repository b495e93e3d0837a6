"""Text measures, page text, token counts and archives, against plain versions; all texts are made up."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from hirelake.llm import archives, line_quality, page_text, toxicity
from hirelake.llm.token_edits import ROWS_AT_ONCE, TokenTree, apply_edits, build_token_trees, token_total
from hirelake.llm.token_files import read_token_files, write_token_files
from hirelake.llm.words import WordEncoder, default_tokenizer, word_encoder

ODD_TEXTS = [None, "", " \n\n ", "a b c d e a b c d e f", "x\x0by\x0c\rz\x85w\n\nx\nx\n x", "ÉTÉ İSTANBUL ΣΑΣ. don't <|endoftext|>",
             "one, two. one, two. three!!\n" * 40, "w" * 5000, "tab\tb\r\nc, ,, .. a.b.", "GELDİ. GELDİ, été."]


def _plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_text_measures_match_a_plain_count():
    for text in ODD_TEXTS:
        m = line_quality.measure(text)
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == _plain_measures(text)


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(0)
    chain = line_quality.LineChain(rng.normal(size=11), rng.normal(size=(2, 2)))
    features = rng.random((7, 11))

    def score(labels):
        own = sum(features[i] @ chain.weights for i, y in enumerate(labels) if y)
        return own + sum(chain.moves[a, b] for a, b in zip(labels, labels[1:]))

    every = [tuple(n >> i & 1 for i in range(7)) for n in range(128)]
    assert tuple(chain.decode(features)) == max(every, key=score)


def test_clean_documents_stay_and_junk_goes(spark):
    clean = "A plain sentence about nothing in particular number {}.\nAnother line of ordinary words follows it, {}."
    junk = "This### is&&& only%%% noise$$$ with*** signs### {}.\nand&&& more%%% of*** it$$$ below### here&&& {}."
    texts = [(i, (clean if i % 2 else junk).format(i, i), i % 2) for i in range(80)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts], "doc_id bigint, quality int")
    kept = {r.doc_id for r in line_quality.judge_lines(docs, line_quality.fit_line_chain(docs, labels)).where("kept").collect()}
    assert kept == {i for i, _, q in texts if q}


def test_page_blocks_of_broken_markup():
    page = ('<!DOCTYPE html><title>no</title><script>var a="</p><b>";</script><!-- <p>no</p> --><article><h1>A&amp;B</h1>'
            "<p>one <b>two<br>three<p>four\n five</p></div><ul><li>x<li>y</ul><img alt='>'>tail <3 &am")
    blocks = page_text.page_blocks(page)
    assert [b.text for b in blocks] == ["A&B", "one two three", "four five", "x", "y", "tail <3 &am"]
    assert page_text.page_blocks(None) == page_text.page_blocks("") == []


@pytest.mark.parametrize("start", ["<body>", "", "<div>", "plain text"])
def test_a_head_without_end_tag_hides_nothing_else(start):
    page = ("<html><head><meta charset=utf-8><title>no</title>\n<template><p>no</p></template><style>no</style>"
            f"{start}<article><p>Body <b>text</b></p></article>")
    blocks = page_text.page_blocks(page)
    assert [b.text for b in blocks] == ["plain text"] * (start == "plain text") + ["Body text"]
    assert all("head" not in b.path for b in blocks)


def test_what_is_left_out_of_a_sentence_does_not_end_it():
    cases = {"<p>Hello <script>x</script> world</p>": ["Hello world"], "<p>Hello <svg><title>q</title></svg>world": ["Hello world"],
             "<p>Press <button>go</button> now</p>": ["Press now"], "<p>a <noscript><b>n</b></noscript> b</p><p>c": ["a b", "c"],
             "<p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> be</p>": ["Let x=1 be"], "<p>a<script>never closed": ["a"]}
    assert {page: [b.text for b in page_text.page_blocks(page)] for page in cases} == cases


def test_articles_are_found_where_names_tell_nothing():
    rng, vocabulary = random.Random(8), [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 8, 30, 60, 120]))) for _ in range(400)]
    made = [page_text.made_up_page(texts, np.random.default_rng(i)) for i in range(1500)]
    labeller = page_text.train_labeller([(page_text.block_vectors(blocks), labels) for blocks, labels in made])
    kept = wrong = 0
    for page in range(60):  # made-up pages
        names = rng.choice([("top", "col-1", "col-2", "bottom"), ("", "", "", ""), tuple(f"x{rng.randrange(999)}" for _ in "abcd")])
        body = [" ".join(rng.choices(vocabulary, k=rng.randint(25, 90))) for _ in range(6)]
        links = "".join(f'<li><a href="/{i}">{rng.choice(vocabulary)}</a></li>' for i in range(5))
        parts = (f"<ul>{links}</ul>", "".join(f"<p>{text}</p>" for text in body), f"<ul>{links}</ul>", "<p>all rights with us</p>")
        blocks = page_text.page_blocks("".join(f'<div class="{name}">{part}</div>' for name, part in zip(names, parts)))
        chosen = [b.text for b, p in zip(blocks, labeller.label([page_text.block_vectors(blocks)])[0]) if p >= 0.5]
        kept += len(set(chosen) & set(body))
        wrong += len(set(chosen) - set(body))
    assert kept >= 0.95 * 360 and wrong <= 0.05 * 60 * 11


def test_page_text_is_the_article(spark):
    # The words are made up; each page wraps its article and its surroundings in other containers.
    around = ('<nav><ul><li><a href="/">home</a></li></ul></nav><div class="ad">buy now</div>{}<aside>see also</aside>'
              '<div class="comments"><p>first comment</p></div><form>your mail</form><footer>all rights</footer>')
    article = "<article><h1>Title</h1><p>Body of the text with several words in it.</p><p>More &lt;text&gt;.</p></article>"
    rows = [(i, around.format(article)) for i in range(20)] + [(98, ""), (99, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string")
    texts = {r.page_id: r.text for r in page_text.main_text(pages, page_text.fit_page_labeller(pages)).collect()}
    assert texts.pop(98) == texts.pop(99) == ""
    assert set(texts.values()) == {"Title\nBody of the text with several words in it.\nMore <text>."}


def test_token_trees_follow_random_edits():
    count, rng = word_encoder(default_tokenizer()).count, random.Random(5)
    for text in [t or "" for t in ODD_TEXTS] * 20:
        tree = TokenTree.build(text, count)
        for _ in range(6):
            start, removed = rng.randint(0, len(text) + 2), rng.choice([0, 1, 7, 90])
            text, _ = tree.edit(text, start, removed, rng.choice(["", " ", "x", "new words\nhere ", "joined"]), count)
            assert (tree.total, tree.chars[1]) == (count(text), len(text))


def test_edited_rows_and_token_files_match_the_tokenizer(spark, scratch):
    plain = Tokenizer.from_file(default_tokenizer())
    ids = lambda text: plain.encode(text or "", add_special_tokens=False).ids
    docs = spark.createDataFrame([(9 - i, t, [(1, 2, "new ")]) for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id bigint, text string, edits array<struct<start:int,removed:int,inserted:string>>")
    edited = apply_edits(build_token_trees(docs, default_tokenizer()), default_tokenizer())
    for row in edited.select("text", token_total().alias("n")).collect():
        assert row.n == len(ids(row.text))
    start = 0
    manifest = write_token_files(docs, os.path.join(scratch, "files"), default_tokenizer(), end_id=1)
    for row in sorted(read_token_files(manifest).collect(), key=lambda r: r.key):
        wanted = ids(ODD_TEXTS[9 - row.key]) + [1]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == wanted
        start += len(wanted)
    empty = write_token_files(docs.limit(0), os.path.join(scratch, "none"), default_tokenizer(), end_id=1)
    assert read_token_files(empty).count() == 0


def test_archives_round_trip_and_report_damage(spark, scratch):
    long = "<p>" + "same payload " * 100
    rows = [(1, "http://a.example/x y", long), (5, None, long), (3, "http://b.example", long), (4, "u", None), (6, "u", ""), (7, "u", "é")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)
    files = archives.archive_pages(pages, scratch)
    found = {r.record_id: r for r in archives.read_archives(files).collect()}
    assert all(r.error is None for r in found.values()) and len(found) == 6
    assert found["urn:page:5"].payload.decode() == long and found["urn:page:5"].record_type == "response"
    assert {found[f"urn:page:{i}"].refers_to for i in (1, 3)} == {"urn:page:5"}
    path = files.first().file
    with open(path.removeprefix("file:"), "rb") as f:
        data = f.read()
    cut = os.path.join(scratch, "cut.warc.zst")
    with open(cut, "wb") as f:
        f.write(data[:-10])
    assert list(archives.read_archive(cut))[-1].error == "the archive ends within a record"
    record = archives.write_record(archives.Record("urn:a", "response", "u", b"abc", 3, "0" * 40), "2026-01-01T00:00:00Z")
    assert "digest" in archives.read_record(record).error and "bytes" in archives.read_record(record[:-5]).error
    assert archives.read_record(b"junk").error == "no WARC header"


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_toxicity_features_are_finite(text):
    facts = toxicity.WordFacts(toxicity.Lexicon({"scum": (9, 0)}, 9, 90))
    assert np.isfinite(toxicity.features(text, facts)).all()


def test_toxic_words_are_seen_between_any_white_space(spark):
    # The insults are made up.
    toxic, other = "you are such scum and vermin", "it was a fine day in town"
    facts = toxicity.WordFacts(toxicity.Lexicon({"scum": (9, 0), "vermin": (9, 0)}, 9, 90))
    learn = lambda space: toxicity.learn_lexicon(spark.createDataFrame(
        [(toxic.replace(" ", space), 1)] * 9 + [(other.replace(" ", space), 0)] * 90, "text string, label int"))
    assert "vermin" in learn(" ").stems and learn("\t") == learn(" ")
    for space in ["\t", "\r", "\v", "\f", "\r\n", "\u00a0"]:
        assert toxicity.features(toxic.replace(" ", space), facts) == toxicity.features(toxic, facts)


def test_toxicity_features_tell_punctuation_apart():
    facts = toxicity.WordFacts(toxicity.Lexicon({}, 9, 90))
    texts = ["so it is", "so it is.", "so it is?", "so it is!", "so it is...", "so it is?!"]
    assert len({tuple(toxicity.features(t, facts)) for t in texts}) == len(texts) - 1  # one full stop is no sign


def test_toxicity_on_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = toxicity.toxic_documents_job(spark, folder).where("held_out").toPandas()
    labels = pd.read_parquet(os.path.join(folder, "labels.parquet"))
    both = scores.merge(labels, on="doc_id")
    assert ((both["predicted"] == both["toxic"]).mean()) > 0.97
    assert both.loc[both["toxic"] == 1, "predicted"].mean() > 0.85


def test_new_words_of_known_parts_skip_the_whole_tokenizer(monkeypatch):
    encoder = WordEncoder(default_tokenizer())
    plain, asked = encoder.tokenizer, []
    # Made-up words: accents, capitals, digits, added tokens, apostrophes and letters that change once normalised.
    words = ["thessted&&&", "Ñezque!!", "ÊTRE", "a1b22,c", "it's", "x<|endoftext|>y", "İ.", "été", "ΣΑΣ", "...'s", ""]
    for word in words:
        ids = plain.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(word), dtype=encoder.dtype).tolist() == ids

    class Counted:
        def encode(self, word, add_special_tokens):
            asked.append(word)
            return plain.encode(word, add_special_tokens=add_special_tokens)

    encoder.clear()
    monkeypatch.setattr(encoder, "tokenizer", Counted())
    encoder.encode("thessted&&& ofonble&&& Ñezque&&& ÊTRE")
    assert asked == ["&&&"]


def test_token_trees_of_batches_larger_than_one_piece(spark):
    texts = [f"made up text {n}" for n in range(ROWS_AT_ONCE + 3)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, str(2 * len(texts)))
    try:
        docs = (spark.createDataFrame([(t,) for t in texts], "text STRING").coalesce(1)
                .selectExpr("text", "text AS was", "array(struct(0 AS start, 4 AS removed, 'new' AS inserted)) AS edits"))
        rows = apply_edits(build_token_trees(docs, default_tokenizer()), default_tokenizer()).select("was", "text").collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(r.was for r in rows) == sorted(texts) and all(r.text == "new" + r.was[4:] for r in rows)
