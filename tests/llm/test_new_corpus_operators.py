"""Similar documents, importance resampling and the Merkle manifest against
brute-force versions, on small made-up rows with nulls, ties and repeats."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from legwise.llm import importance_sampling, merkle_manifest, prefix_tree

# The columns beside doc_id, text and source have names that the operators use inside.
DOCS = "doc_id bigint, text string, source string, key string, position int, total int, tree string, n int"


def rows_of(texts):
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", "k", 1, 2, "t", 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    """Made-up sentences, each with copies in which a few words differ."""
    pick = random.Random(5)
    found = [None, "", " \n", "One", "one", "x" * 30_000, "a b c d e", "A b\tc d e"]
    for size in (6, 20, 40, 200):
        for _ in range(4):
            words = [pick.choice("river stone light window paper green seven".split()) + str(pick.randrange(99)) for _ in range(size)]
            for changes in (0, 0, 1, 2, 3):
                copy = list(words)
                for _ in range(changes):
                    copy[pick.randrange(size)] = "Other"
                found.append(" ".join(copy))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_prefix_tree_finds_what_comparing_all_pairs_finds():
    draw = np.random.default_rng(3)
    base = [np.unique(draw.integers(0, 400, draw.integers(1, 60))).astype(np.uint64) for _ in range(30)]
    sets = base + [b[draw.random(len(b)) > 0.1] for b in base if len(b) > 5] + base[:3]
    sizes = np.array([len(s) for s in sets])

    def pairs(part):
        tree = prefix_tree.PrefixTree([s[: part(len(s))] for s in sets], sizes)
        return {(row, int(a)) for row, near in tree.alike([s[: part(len(s))] for s in sets[::2]], sizes[::2], 80) for a in near}

    alike = lambda x, y: 100 * len(np.intersect1d(x, y)) >= 80 * len(np.union1d(x, y))
    linked = {(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets[::2]) if alike(x, y)}
    assert pairs(lambda size: size) == linked
    # Beginnings leave few pairs open, and none of the linked ones out.
    assert linked < pairs(lambda size: size // 4 + 1) and len(pairs(lambda size: size // 4 + 1)) < len(sets) * len(sets) / 8


def components_by_all_pairs(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))})
    label = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("tile", [500, 2])
def test_similar_documents_are_those_of_all_pairs(monkeypatch, docs, texts, tile):
    monkeypatch.setattr(prefix_tree, "SETS", tile)
    found = prefix_tree.similar_documents(docs, words=2, percent=80)
    assert sorted(map(tuple, found.collect())) == components_by_all_pairs(texts, 2, 80)


def test_operators_take_empty_tables_and_null_ids(spark, docs, no_docs):
    assert prefix_tree.similar_documents(no_docs).count() == 0
    assert importance_sampling.resampled(no_docs, no_docs).count() == 0
    assert merkle_manifest.manifest(no_docs.withColumn("leaf", F.lit("x")), "source", "doc_id", "leaf").count() == 0
    unnamed = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in prefix_tree.similar_documents(unnamed, words=2).collect()) == [(0, 0), (0, 0), (4, 4)]
    drawn = importance_sampling.resampled(unnamed, docs, percent=67, least_words=3).collect()
    assert sorted(r["rank"] or 0 for r in drawn) == [0, 1, 2]


def test_drawn_documents_are_those_of_a_full_sort(monkeypatch, spark, docs, texts):
    monkeypatch.setattr(importance_sampling, "PIVOTS", 2)
    wanted = texts[40:50] + [None, "É one-two"]
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    found = importance_sampling.resampled(docs, target, percent=30, least_words=5, buckets=50, seed=3).drop("n_words").collect()

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [crc32(f.encode()) % 50 for f in words + [" ".join(p) for p in zip(words, words[1:])]]

    own, other = (Counter(b for t in side for b in buckets(t)) for side in (texts, wanted))
    gain = lambda b: math.floor(1000 * math.log((other[b] + 1) * (own.total() + 50) / ((own[b] + 1) * (other.total() + 50))))
    rows = []
    for i, text in enumerate(texts):
        features = buckets(text)
        weight = sum(map(gain, features)) // len(features) if features else 0
        uniform = (int(hashlib.sha256(f"3:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log(uniform)))))
    fit = sorted((r for r in rows if r[1] >= 9), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(fit[: 30 * len(fit) // 100], 1)}
    assert sorted(map(tuple, found)) == [(*r, rank.get(r[0])) for r in rows]


def tree_of(nodes, fanout):
    """The root over ``nodes`` and the proof of each."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + fanout, len(nodes))) for at in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    paths[i].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        below = [[i for k in run for i in below[k]] for run in runs]
        nodes = [hashlib.sha256("".join(nodes[k] for k in run).encode()).hexdigest() for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout, levels", [(16, 3), (2, 2)])
def test_manifest_is_that_of_a_tree_built_level_by_level(monkeypatch, docs, texts, fanout, levels):
    monkeypatch.setattr(merkle_manifest, "FANOUT", fanout)
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    leaves = docs.withColumn("leaf", merkle_manifest.digest_of(F.col("doc_id"), F.col("text")))
    found = merkle_manifest.manifest(leaves, "source", "doc_id", "leaf")
    found = found.withColumn("folded", merkle_manifest.folded(F.col("leaf"), F.col("path"))).collect()

    sources = defaultdict(list)
    for i, text, source, *_ in rows_of(texts):
        own = "-" if text is None else f"{len(text.encode())}:{text}"
        sources[source].append((i, hashlib.sha256(f"{len(str(i))}:{i}{own}".encode()).hexdigest()))
    trees = [(leaves, tree_of([leaf for _, leaf in leaves], fanout)) for _, leaves in sorted(sources.items(), key=lambda s: s[0] or "")]
    root, further = tree_of([subroot for _, (subroot, _) in trees], fanout)
    want = [(i, leaf, subroot, root, path + above, root) for (leaves, (subroot, paths)), above in zip(trees, further) for (i, leaf), path in zip(leaves, paths)]
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path], r.folded) for r in found) == sorted(want)
    assert set(docs.columns) < set(found[0].asDict())


def test_changed_rows_do_not_fold_to_the_root(docs):
    leaf = merkle_manifest.digest_of(F.col("doc_id"), F.col("text"))
    found = merkle_manifest.manifest(docs.withColumn("leaf", leaf), "source", "doc_id", "leaf")
    changed = merkle_manifest.digest_of(F.col("doc_id"), F.lower("text"))
    proofs = found.select("text", (merkle_manifest.folded(changed, F.col("path")) == F.col("root")).alias("holds")).collect()
    assert all(r.holds == (r.text is None or r.text == r.text.lower()) for r in proofs)
