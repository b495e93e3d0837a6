"""Vector codes, shingle groups and the manifest, against brute force on small made-up rows."""

from __future__ import annotations

import collections
import itertools
import random
from hashlib import sha256

import numpy as np
import pytest

from hirelake.llm import manifest as manifests
from hirelake.llm import shingle_links
from hirelake.llm.anchor_trees import encode, entry_sums, plant
from hirelake.llm.count_tree import GROUPS, group_counts, overlapping_pairs
from hirelake.llm.shingle_links import segment_hashes, shingle_groups, size_classes
from hirelake.llm.vector_codes import code_vectors

WORDS = [f"w{i}" for i in range(300)]


# ------------------------------------------------------------------- vectors

def _coded(vectors, parts, entries, rounds):
    x = np.floor(4096 * np.array(vectors, dtype=float)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].copy()
    for _ in range(rounds):
        nearest = ((x[:, None] - books[None]) ** 2).sum(axis=3).argmin(axis=1)
        for part, entry in itertools.product(range(parts), range(len(books))):
            own = nearest[:, part] == entry
            if own.any():
                books[entry, part] = x[own, part].sum(axis=0) // own.sum()
    distance = ((x[:, None] - books[None]) ** 2).sum(axis=3)
    return [bytes(row.astype(np.uint8)).hex() for row in distance.argmin(axis=1)], distance.min(axis=1).sum(axis=1).tolist()


@pytest.mark.parametrize("spread", [2, 5000])
def test_balls_and_points_find_their_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (700, 12))
    vectors[300:] = vectors[:400] // 50 + 3 * spread  # a dense corner, owned as a whole
    books = vectors[:9].reshape(9, 4, 3).swapaxes(0, 1).copy()
    books[:, 5] = books[:, 2]  # equal entries: the first one wins
    forest = plant(vectors, 4)
    distance = ((vectors.reshape(-1, 4, 1, 3) - books[None]) ** 2).sum(axis=3)
    codes, error = encode(forest, books)
    assert (codes == distance.argmin(axis=2)).all() and (error == distance.min(axis=2).sum(axis=1)).all()
    sums, counts = entry_sums(forest, books)
    for part, entry in itertools.product(range(4), range(9)):
        own = codes[:, part] == entry
        assert counts[part, entry] == own.sum()
        assert (sums[part, entry] == vectors.reshape(-1, 4, 3)[own, part].sum(axis=0)).all()


def test_vector_codes_match_brute_force(spark):
    rng = random.Random(5)
    vectors = [[rng.gauss(0, 0.2) for _ in range(8)] for _ in range(90)]
    vectors += vectors[:10] + [[0.0] * 8] * 3
    nan, inf = float("nan"), float("inf")
    bad = [None, [0.1] * 7 + [None], [nan] + [0.1] * 7, [0.1] * 7 + [inf]]
    schema = "vec_id bigint, embedding array<float>, code int, `a.b` string"
    df = spark.createDataFrame([(i, v, i, "x") for i, v in enumerate(vectors + bad)], schema).repartition(5)
    stored = [list(row.embedding) for row in df.where("vec_id < 103").orderBy("vec_id").collect()]
    result = code_vectors(df, keep=["a.b"], parts=4, entries=5, rounds=3)
    found = sorted((r.vec_id, r.code, r.error) for r in result.vectors.collect())
    assert found == [(i, c, e) for i, (c, e) in enumerate(zip(*_coded(stored, 4, 5, 3)))]
    assert result.vectors.columns == ["vec_id", "a.b", "code", "error"]


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id bigint, embedding array<double>"
    assert code_vectors(spark.createDataFrame([], schema)).vectors.count() == 0
    few = spark.createDataFrame([(None, [1.0, 2.0, 3.0]), (1, [1.0]), (1, [1.0]), (2, []), (3, [1e300])], schema)
    found = {(r.vec_id, r.error) for r in code_vectors(few, parts=2, rounds=0).vectors.collect()}
    assert found == {(None, 0), (1, 0), (2, 0), (3, 0)}  # fewer vectors than entries: each is one


# ------------------------------------------------------------------- shingle sets

def _shingles(text, width=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def _texts(seed):
    """Made-up texts of all lengths with chains of ever more changes, copies and a shared passage."""
    rng = random.Random(seed)
    passage, texts = " ".join(rng.choices(WORDS, k=60)), []
    for length in (5, 9, 10, 12, 30, 31, 80, 150, 400):
        words = rng.choices(WORDS, k=length)
        for change in range(6):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(length)] = "changed"
            words += ["more"] * (change % 3)
    return texts + [passage + " " + " ".join(rng.choices(WORDS, k=20)) for _ in range(15)]


def test_shingle_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_links, "ROWS_PER_TASK", 40)  # large blocks are cut even for few rows
    texts = _texts(3)
    texts += [texts[3].upper().replace(" ", "\t"), texts[8], "one two", "ONE\ntwo", "one", None, "", " \n", None]
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, j in itertools.combinations(root[:], 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, component_id string, `set.key` int").repartition(7)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_groups(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert len(set(root)) < len(texts) - 20
    assert shingle_groups(docs.limit(0)).count() == 0


def test_repeated_rows_and_null_keys_share_a_group(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, "z"), (None, None)],
                                 "doc_id bigint, text string")
    assert sorted(map(str, (tuple(r) for r in shingle_groups(docs).collect()))) == sorted(map(str, [
        (None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 1, None), (None, 0, None)]))


def test_linked_sets_agree_in_a_segment():
    rng, edges = np.random.default_rng(1), size_classes(85)
    for size in (6, 7, 13, 40, 300):
        for _ in range(60):
            tokens = np.unique(rng.integers(0, 1 << 40, size, dtype=np.uint64))
            gone = len(tokens) * 15 // 100  # as different as linked sets can be
            other = tokens[np.sort(rng.permutation(len(tokens))[gone:])]
            assert set(segment_hashes(tokens, edges, 85)) & set(segment_hashes(other, edges, 85))


def test_the_tree_offers_every_pair_that_can_overlap_enough():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 500, 60, dtype=np.uint64)) for _ in range(120)]
    sets += [np.append(s[2:], np.uint64(1000 + i)) for i, s in enumerate(sets)]
    block, label = np.arange(240) % 3, np.arange(240) // 2
    counts, size = np.stack([group_counts(s) for s in sets]), np.array([len(s) for s in sets])
    pairs = [(int(a), int(b)) for i, j in overlapping_pairs(block, size, counts, label, 85) for a, b in zip(i, j)]
    found = {tuple(sorted(p)) for p in pairs}
    possible = {(i, j) for i, j in itertools.combinations(range(240), 2) if block[i] == block[j] and label[i] != label[j]
                and 185 * int(np.minimum(counts[i], counts[j]).sum()) >= 85 * int(size[i] + size[j])}
    assert counts.shape[1] == GROUPS and len(pairs) == len(found) and found == possible and {(i, i + 120) for i in range(120)} <= found
    once = [int(b) for _, j in overlapping_pairs(block, size, counts, label, 85, one_each=True) for b in j]
    assert len(once) == len(set(once)) and len(once) >= 120


# ------------------------------------------------------------------- manifest

def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        levels.append(nodes)
    return levels


def _siblings(levels, at):
    for nodes in levels[:-1]:
        first = at - at % 8
        yield from nodes[first:at] + nodes[at + 1:first + 8]
        at //= 8


@pytest.mark.parametrize("height", [1, 2])
def test_manifest_matches_a_plain_tree(spark, height):
    groups = collections.OrderedDict([("", 1), ("=a", 9), ("=b", 65), ("=c", 130), *[(f"=d{i}", 2) for i in range(8)]])
    leaves = [(tree, i, _hash(tree, str(i))) for tree, n in groups.items() for i in range(n)]
    changed = {("=b", 64), ("", 0)}
    rows = [(tree, i, leaf, _hash("other") if (tree, i) in changed else leaf) for tree, i, leaf in leaves]
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "tree string, key bigint, leaf string, now string")
    trees = {name: _tree([leaf for tree, _, leaf in leaves if tree == name]) for name in groups}
    top = _tree([levels[-1][0] for levels in trees.values()])
    found = {r.leaf: r for r in manifests.manifest(df.repartition(6), height).collect()}
    assert len(found) == len(leaves)
    for number, name in enumerate(groups):
        for at, leaf in enumerate(trees[name][0]):
            row = found[leaf]
            assert (row.key, row.subroot, row.root) == (at, trees[name][-1][0], top[-1][0])
            assert row.proof_sha256 == _hash(*_siblings(trees[name], at), *_siblings(top, number))
            assert row.verified == ((name, at) not in changed) == (row.folded_root == row.root)


def test_manifest_of_odd_tables(spark):
    schema = "tree string, key bigint, leaf string, now string"
    assert manifests.manifest(spark.createDataFrame([], schema)).count() == 0
    alone = manifests.manifest(spark.createDataFrame([("=a", 2 ** 60 + 1, "ab", "ab")], schema)).first()
    assert (alone.key, alone.subroot, alone.root, alone.proof_sha256, alone.verified) == (2 ** 60 + 1, "ab", "ab", _hash(), True)
    repeated = [("=a", None, "cd", "cd")] * 9 + [("=a", 1, "ab", "ab")]
    found = manifests.manifest(spark.createDataFrame(repeated, schema)).collect()
    root = _tree(["cd"] * 9 + ["ab"])[-1][0]
    assert len(found) == 10 and all(r.verified and r.root == root for r in found)


def test_row_digest_tells_null_empty_and_moved_text_apart(spark):
    from pyspark.sql import functions as F
    rows = [(None, "ab"), ("", "ab"), ("a", "b"), ("ż", None)]
    found = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(
        manifests.row_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [_hash("-2:ab"), _hash("0:2:ab"), _hash("1:a1:b"), _hash("2:ż-")]
