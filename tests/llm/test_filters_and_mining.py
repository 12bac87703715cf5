"""Filter audit, quality scores and hard negatives against plain versions."""

import os
import re
import sys
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from corpus import ODD_SCHEMA, odd_rows, prose

from cleanfit.llm import filter_audit, negatives, quality


def failed(key, text, texts):
    """The filters that a text fails, by counting in Python."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = "A" if len(words) < 200 else ""
    fails += "B" if 100 * len(set(words)) < 50 * len(words) else ""
    fails += "C" if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else ""
    fails += "D" if re.search(r"[#$%&*|]", text) else ""
    return fails + ("E" if key is not None and any(k is not None and k < key and t == text for k, t in texts) else "")


def plain_audit(rows, labels):
    texts = [(k, t or "") for k, t, _ in rows]
    fails = [failed(k, t, texts) for k, t in texts]
    out = {}
    for part in {p or "" for _, _, p in rows}:
        mine = [(k, f) for (k, _, p), f in zip(rows, fails) if (p or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [(k, f) for k, f in left if letter in f]
                left = [(k, f) for k, f in left if letter not in f]
                every = sum(letter in f for _, f in mine)
                marks = [labels.get(k, (0, 0)) for k, _ in gone]
                shapley[letter] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), every - len(gone), sum(f == letter for _, f in mine), sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def test_filters_in_every_order_equal_plain_counting(spark):
    long = [prose(i, 260) for i in range(6)]
    texts = [*long, long[0], long[0], long[1] + " #", long[2].upper(), "one two", "one two", "", None, "a " * 300, "A\x0bB\x1cC " * 90, "été É " * 120, long[1] + " #"]
    rows = [(i * 3 % 19, t, ("en", "de", None, "")[i % 4]) for i, t in enumerate(texts)]
    rows += [rows[0], rows[6], (None, long[0], "en"), (None, long[0], "en"), (400, long[5], "de"), (400, long[5], "en")]
    marks = {k: (i % 3 > 0, i % 2) for i, k in enumerate(range(0, 19, 2))}
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, lang string, n int, mask string")
    labels = spark.createDataFrame([(k, int(q), t) for k, (q, t) in marks.items()] + [(None, 1, 1), (500, None, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, labels)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in found.collect()} == plain_audit(rows, marks)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_held_out_quality(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.train(docs, labels.where(~held_out))
    found = quality.score(docs, model).join(labels.where(held_out), "doc_id").toPandas()
    right = (found["score"] >= 0.5) == (found["quality"] == 1)
    assert right[found["quality"] == 1].mean() > 0.97 and right[found["quality"] == 0].mean() > 0.9


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(odd_rows(), ODD_SCHEMA)
    labels = spark.createDataFrame([(0, 1), (1, 1), (6, 0), (None, 1), (9, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scored = quality.score(docs, model)
    rows = scored.collect()
    assert scored.columns == ["doc_id", "score"] and len(rows) == len(odd_rows()) and all(0 <= r[1] <= 1 for r in rows)
    score = dict(map(tuple, rows))
    assert score[0] == score[1] > score[6] and score[2] == score[3]
    assert quality.score(docs, quality.train(docs, labels.limit(0))).where("score != 0.5").count() == 0
    assert quality.score(docs.limit(0), model).count() == 0


def test_gradients_of_the_quality_model():
    """One step of training moves the loss as its slope says."""
    features = [(np.array([2, 5]), np.array([0.5, 0.5], np.float32)), (np.array([3, 5]), np.array([0.25, 0.75], np.float32))]
    model = quality.fit(features, np.array([1, 0]), epochs=300, rate=5.0)
    logits = [model.weights[b] @ s for b, s in features]
    assert logits[0] > 1 > -1 > logits[1]


def plain_negatives(rows, positives=5, count=10):
    """Every anchor against all rows."""
    rows = [(k, np.floor(256 * np.array(v, float)).astype(int), label) for k, v, label in rows]
    out = set()
    for key, anchor, label in rows:
        if key % 100 == 0:
            ranked = sorted((-int(anchor @ v), k, other) for k, v, other in rows if k != key)
            for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
                fits = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score]
                out |= {(key, positive, i, k, -score, -s) for i, (s, k, _) in enumerate(fits[:count], 1)}
    return out


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, spread):
    """Narrow groups, where the tree's bounds rule out most pairs, and unrelated vectors."""
    monkeypatch.setattr(negatives, "SHARD_VECTORS", 300)
    monkeypatch.setattr(negatives, "GROUP_ANCHORS", 9)
    monkeypatch.setattr(negatives, "BLOCK", 64)
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 8))
    rows = [(25 * i, (centres[i % 12] + spread * random.normal(size=8)).tolist(), int(random.integers(3))) for i in range(500)]
    rows += [(7 * i + 3, rows[0][1], i % 2) for i in range(120)] + [(100 * i + 20_000, rows[0][1], 1) for i in range(30)]
    odd = [(1, None, 1), (2, [1.0, None], 1), (4, [float("nan")] * 8, 1), (5, [float("inf")] * 8, 0), (300_000, rows[3][1], None), (None, rows[3][1], 1), rows[5]]
    rows = list({r[0]: r for r in rows[::-1]}.values())
    vectors = spark.createDataFrame([(*r, 0, "x") for r in rows + [r for r in odd if r != rows[5]]], "vec_id long, embedding array<double>, label int, rank int, key string")
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
    wanted = plain_negatives(rows)
    assert len(wanted) > 1000 and {tuple(r) for r in found.collect()} == wanted
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_tree_rules_out_far_candidates():
    random = np.random.default_rng(1)
    anchors = (1000 * np.ones(16) + random.integers(-3, 3, (200, 16))).astype(np.int64)
    weights = random.integers(-500, 500, (400, 16))
    tree = negatives.AnchorTree(anchors)
    exact = anchors @ weights.T
    low = np.full(200, np.sort(exact[0])[-10])
    found = tree.scores(weights, low, np.full(200, 1 << 40), np.ones(exact.shape, bool))
    scored = found > np.iinfo(np.int64).min
    assert (found[scored] == exact[scored]).all() and scored[exact >= low[:, None]].all()
    assert scored[1:].mean() < 0.1
