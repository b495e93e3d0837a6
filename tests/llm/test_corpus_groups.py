"""Near copies, contamination, mixing and shards, against brute force on small made-up rows."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from hirelake.llm import near_copies
from hirelake.llm.common import row_id, word_count
from hirelake.llm.contamination import RADIUS, find_items, fingerprinted, near_prints, without_items
from hirelake.llm.mixing import mix, mixed_documents, mixed_sources_job, split_quotas, targets
from hirelake.llm.shards import assign_shards, document_shards_job
from hirelake.operators.components import connected_components

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id bigint, text string, source string, shard string"


def _texts(seed, count, length):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=length)) for _ in range(count)]


def _groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_trie_join_finds_every_pair():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2 ** 63, 60, dtype=np.uint64)
    values = np.unique(np.concatenate([values, *[values ^ (np.uint64(1) << np.uint64(b)) for b in (0, 5, 63)]]))
    wanted = {(i, j) for i, j in itertools.combinations(range(len(values)), 2) if int(values[i] ^ values[j]).bit_count() <= 2}
    found = [(int(a), int(b)) for i, j in near_copies.trie_join(values, values, 2, True) for a, b in zip(i, j)]
    assert len(found) == len(wanted) and set(found) == wanted


def test_more_subtrees_need_no_more_copies_of_a_fingerprint(spark, monkeypatch):
    values = np.unique(np.random.default_rng(4).integers(-2 ** 63, 2 ** 63, 3000)).tolist()
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    for size in (1000, 50):
        monkeypatch.setattr(near_copies, "SUBTREE_MIN", size)
        dealt, groups = near_copies.deal_fingerprints(distinct, 2)
        assert dealt.count() == 3 * len(values) and len(groups) >= 3 * len(values) / size


def test_links_connect_crowded_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SUBTREE_MIN", 20)  # crowded subtrees are cut below the first block
    rng = random.Random(6)
    values = {0x0123456789ABCDEF ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(400)}
    values = sorted(v - (v >> 63 << 64) for v in values | {rng.getrandbits(64) for _ in range(100)})
    for distance in (0, 2, 5):
        near = [(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) % 2 ** 64).bit_count() <= distance]
        distinct = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
        assert _groups(values, near_copies.fingerprint_links(distinct, distance).collect()) == _groups(values, near)


def test_near_copy_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SUBTREE_MIN", 20)  # several subtrees even for few rows
    texts = _texts(1, 60, 300)
    texts += [t + " end" for t in texts[:30]] + texts[:5] + [None, "", "one", "ONE", "two words"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    prints = [near_copies.fingerprint(t) for t in texts]
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 2]
    found = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert found == _groups(range(len(texts)), links)
    kept = near_copies.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(found.values())
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(200)] + [(501, 500)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_items_are_found_whole_or_changed_and_nothing_else(spark):
    items = _texts(7, 12, 60) + ["a b c", None, "just seven words in this one item"]
    filler = _texts(8, 12, 150)
    changed = items[2].split(" ")
    changed[30] = "other"
    texts = [filler[0] + "\n" + items[0].upper().replace(" ", "\t") + " " + filler[1], items[1], filler[2] + " " + " ".join(changed),
             filler[3] + " " + " ".join(items[3].split(" ")[:30]), "a b c", None, "", filler[4] + " just seven words in this one item"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in find_items(docs, bench).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (7, 14)}
    assert found[0, 0].start_word == 150 and found[0, 0].similarity == 1.0 and 0.8 <= found[2, 2].similarity < 1
    assert {r.doc_id for r in without_items(docs, bench).collect()} == {3, 4, 5, 6}


def test_documents_shorter_than_an_item_are_compared_whole(spark):
    items = _texts(9, 40, 38) + _texts(10, 40, 9)
    cut = [" ".join(t.split(" ")[:-1]) for t in items] + [" ".join(t.split(" ")[1:]) for t in items]
    texts = cut + [" ".join(items[0].split(" ")[:31]), " ".join(items[0].split(" ")[:32])]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    for some in (items, items[:40]):  # with and without short items, which are looked up at every word
        bench = spark.createDataFrame(list(enumerate(some)), "item_id bigint, text string")
        found = {(r.doc_id, r.item_id): r for r in find_items(docs, bench).collect()}
        assert set(found) == {(i, i % 80) for i in range(160) if i % 80 < len(some)} | {(161, 0)}
        assert found[0, 0].similarity == 33 / 34 and (found[0, 0].start_word, found[0, 0].n_words) == (0, 37)


def _best_similarity(text, item):
    """Brute force: the highest weighted shingle similarity of the item with any window of its length."""
    def shingles(words):
        return collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    words, item = text.split(" "), item.split(" ")
    wanted, best = shingles(item), 0.0
    if not wanted.keys() & shingles(words).keys():
        return best
    for start in range(max(len(words) - len(item), 0) + 1):
        window = shingles(words[start:start + len(item)])
        common = (window & wanted).total()
        best = max(best, common / (window.total() + wanted.total() - common))
    return best


def test_changed_items_are_found_as_by_brute_force(spark):
    rng = random.Random(12)
    items = [_texts(100 + n, 1, n)[0] for n in range(16, 61) for _ in range(2)]
    texts = []
    for i, item in enumerate(items):
        words = item.split(" ")
        if i % 2:
            words[rng.randrange(len(words))] = "other"
        else:
            cut = rng.randrange(1, 2 + len(words) // 9)
            words = words[cut:] if i % 4 else words[:-cut]
        texts.append(" ".join([*_texts(200 + i, 1, 30), *words, *_texts(300 + i, 1, 30)] if i % 3 else words))
    expected = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if _best_similarity(text, item) >= 0.8}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_items(docs, bench).collect()}
    assert len(expected) > 50 and found <= expected and len(found) >= 0.98 * len(expected)


def test_index_leaves_out_unrelated_windows(spark):
    rows = [(i, t.split(" ")) for i, t in enumerate(_texts(13, 400, 40))]
    prints = fingerprinted(spark.createDataFrame(rows, "id bigint, words array<string>")).withColumn("n", F.lit(40))
    windows = prints.select(F.col("id").alias("window"), "n", F.col("n").alias("n_words"), "print")
    pairs = near_prints(windows, prints.withColumnRenamed("id", "item"), RADIUS).collect()
    assert {(i, i) for i in range(400)} <= {tuple(p) for p in pairs} and len(pairs) < 410


def test_targets_reshare_what_full_sources_cannot_take():
    assert targets([100, 100, 100], [3, 1, 2], 1.5, 2) == [200.0, 250 / 3, 500 / 3]
    assert targets([10, 1000], [3, 1], 1.5, 2) == [20.0, 1495.0]
    assert targets([], [], 1.5, 2) == []


def test_splitting_tree_keeps_quotas():
    quotas = np.array([40, 0, 7, 913])
    split = split_quotas(quotas, 6, np.random.default_rng(1))
    assert (split.sum(axis=0) == quotas).all() and np.ptp(split.sum(axis=1)) <= 2


def test_mix_meets_targets_and_agrees_with_a_rerun(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randint(0, 60))), rng.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(600)]
    docs = spark.createDataFrame(rows + [(600, None, "a", None)], DOCS)
    size = word_count(F.col("text"))
    taken, sources = mix(docs, size)
    draws = taken.toPandas()
    assert sorted(map(tuple, draws.to_numpy())) == sorted(map(tuple, mix(docs, size)[0].toPandas().to_numpy()))
    words = {i: len((t or "").split()) for i, t, *_ in rows}
    keys = dict(docs.select(row_id(docs), "doc_id").collect())
    got = collections.Counter()
    for key in map(keys.get, draws["mix_row"]):
        got[rows[key][2] if key < 600 else "a"] += words.get(key, 0)
    for source in sources.itertuples():
        name = source.source_key[1:] if source.source_key else None
        assert abs(got[name] - source.target) <= 0.02 * source.target
    assert draws["mix_row"].value_counts().max() <= 2
    mixed = mixed_documents(docs, size)
    assert mixed.columns == docs.columns and mixed.count() == len(draws)
    assert mixed_documents(docs.limit(0), size).count() == 0


def test_mix_of_repeated_rows_null_keys_and_clashing_names(spark, scratch):
    rows = [(i % 20 if i % 7 else None, f"{i % 20} " * (5 + i % 20), "ab"[i % 2], i % 20) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, `mix.shard` int").withColumnRenamed(
        "mix.shard", "mix_order").withColumn("a.b", F.lit(1))
    taken = collections.Counter(tuple(r) for r in mixed_documents(docs, word_count(F.col("text"))).collect())
    there = collections.Counter(tuple(r) for r in docs.collect())
    assert taken and all(n % there[row] == 0 and n <= 2 * there[row] for row, n in taken.items())
    docs.write.parquet(scratch + "/documents.parquet")
    told = mixed_sources_job(spark, scratch).collect()
    assert len(told) == 90 and sum(r.taken for r in told) == sum(n * len(row[1].split()) for row, n in taken.items())
    assert all(r.taken in (0, r.size, 2 * r.size) for r in told) and any(r.taken for r in told if r.doc_id is None)


def test_one_row_stays_of_repeated_rows_and_keys(spark):
    texts = _texts(21, 6, 200)
    rows = [(3, texts[0]), (3, texts[0]), (7, texts[0] + " end"), (7, texts[1]), (7, texts[1]), (None, texts[1]),
            (None, texts[2]), (None, texts[2]), (9, None), (8, "")]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id bigint, text string, `row` int")
    kept = near_copies.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
        (3, texts[0], 1), (7, texts[1], 1), (None, texts[2], 1), (8, "", 1)]))


def test_shards_are_even_and_keep_equal_texts_together(spark, scratch):
    texts = _texts(3, 300, 40) + ["copied text " * 200] * 40 + [None, "", ""]
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], DOCS)
    docs.write.parquet(scratch + "/documents.parquet")
    placed = document_shards_job(spark, scratch).toPandas()
    sizes = placed.groupby("shard")["size"].sum().sort_values()
    assert len(sizes) == 8 and sizes.iloc[-1] >= 40 * 2400 and sizes.iloc[-2] < 1.15 * sizes.iloc[0]
    for shard, rows in placed.groupby("shard"):
        assert sorted(rows["slot"]) == list(range(len(rows)))
    assert placed.groupby(placed["doc_id"].map(lambda i: texts[i] or ""))["shard"].nunique().max() == 1
    again = assign_shards(docs, 8)
    assert again.columns == docs.columns and dict(again.select("doc_id", "shard").collect()) == dict(zip(placed["doc_id"], placed["shard"]))
    assert assign_shards(docs.limit(0), 8).count() == 0
