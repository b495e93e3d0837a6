"""Near-duplicate search against brute force, and category prediction on held-out rows.

Most offers here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random

from hirelake.operators.similarity import near_duplicates, rarest_shingles, shingle_sets
from hirelake.plans.predict import held_out_accuracy
from hirelake.sources.tables import Tables

VOCAB = [f"w{i}" for i in range(400)]


def jaccard(a: str, b: str) -> float:
    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    x, y = sh(a), sh(b)
    return len(x & y) / len(x | y) if x and y else 0.0


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(3)
    docs = []
    for i in range(40):
        base = [rnd.choice(VOCAB) for _ in range(rnd.randint(2, 120))]
        docs.append((f"k{i:03d}a", " ".join(base)))
        copy = list(base)
        for _ in range(rnd.choice([0, 1, 3, 12])):
            copy[rnd.randrange(len(copy))] = rnd.choice(VOCAB)
        docs.append((f"k{i:03d}b", " ".join(copy).upper() if i % 5 == 0 else " ".join(copy)))
    docs.append(("dup1", docs[0][1]))
    docs.append(("short", "two words"))
    df = spark.createDataFrame(docs, "job_key STRING, offer_description STRING")
    got = {(r.job_key_a, r.job_key_b): r.similarity for r in near_duplicates(df, "job_key", "offer_description").collect()}
    truth = {}
    for (ka, ta), (kb, tb) in itertools.combinations(docs, 2):
        s = jaccard(ta, tb)
        if s >= 0.9:
            truth[tuple(sorted((ka, kb)))] = s
    assert set(got) == set(truth)
    for pair, s in got.items():
        assert abs(s - truth[pair]) < 1e-12


def test_copies_of_a_template_below_the_threshold_are_not_compared(spark):
    rnd = random.Random(8)
    template, texts = rnd.choices(VOCAB, k=120), []
    for i in range(200):
        words = list(template)
        for block in range(4):
            words[5 + 30 * block + rnd.randrange(20)] = f"own{i}x{block}"
        texts.append((i, " ".join(words)))
    texts += [(1000, texts[0][1] + " end"), (1001, None)]
    docs = spark.createDataFrame(texts, "set_id BIGINT, text STRING")
    rare = rarest_shingles(docs.select("set_id", shingle_sets("text").alias("sh")), 0.9)
    crowds = rare.groupBy("shingle").count()
    assert crowds.where("count > 20").isEmpty()
    assert [tuple(r)[:2] for r in near_duplicates(docs, "set_id", "text").collect()] == [(0, 1000)]


def test_categories_of_held_out_labelled_offers(spark, data_root):
    accuracy, baseline = held_out_accuracy(Tables(spark, f"{data_root}/sf0.01").labelled_offers)
    assert accuracy > 0.8 > 2 * baseline


def test_category_model_beats_majority_on_held_out_rows(spark):
    rnd = random.Random(5)
    topics = {"Data": ["data", "etl", "spark"], "Frontend": ["react", "css", "ui"], "Mobile": ["ios", "android", "app"]}
    rows = []
    for i in range(600):
        cat = rnd.choice(list(topics))
        title = f"{rnd.choice(['Senior', 'Junior', 'Mid'])} {rnd.choice(topics[cat])} engineer"
        skills = rnd.sample(topics[cat], 2) + [rnd.choice(["Git", "SQL"])]
        rows.append((f"k{i}", cat, title, skills))
    df = spark.createDataFrame(rows, "job_key STRING, category STRING, title STRING, tech_stack ARRAY<STRING>")
    accuracy, baseline = held_out_accuracy(df)
    assert accuracy > 0.9 > baseline
