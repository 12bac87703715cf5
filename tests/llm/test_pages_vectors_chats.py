"""Archives, vector search and chat transcripts."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanfit.llm import chat, topk

PAGES = "page_id long, url string, html string, payload string"


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_VECTORS", 200)
    monkeypatch.setattr(topk, "GROUP_QUERIES", 20)
    random = np.random.default_rng(3)
    vectors = [[float(x) for x in random.normal(0, 0.1, 8)] for _ in range(500)]
    vectors[100:120] = [vectors[7]] * 20
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    bad = [(600, None, 1), (601, [1.0, None], 1), (602, [float("nan")] * 8, 1), (603, [float("inf")] * 8, 1), (None, vectors[0], 1)]
    table = spark.createDataFrame(rows + bad + [(604, [0.5, 0.5], 1), (620, [], 1)], "vec_id long, embedding array<double>, score int")
    found = topk.top_k(table, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect()
    whole = {**{i: v for i, v, _ in rows}, 604: [0.5, 0.5], 620: []}
    weights = {i: np.array([np.floor(64 * x) for x in v] + [0] * (8 - len(v)), int) for i, v in whole.items()}
    wanted = []
    for q in sorted(i for i in weights if i % 10 == 0):
        best = sorted((-int(weights[q] @ w), i) for i, w in weights.items() if i != q)[:7]
        wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == wanted
    assert topk.top_k(table.limit(0), F.lit(True)).count() == 0
    assert topk.top_k(table.where("vec_id < 3"), F.lit(True)).count() == 6


# The chat turns below are made up for the tests.
TURNS = [("system", "Answer briefly."), ("user", "How deep is the lake?\nIt is the one near town."), ("assistant", "About 30 metres.\n\n- deepest in the north"), ("user", "Thanks!")]
STYLES = (("System: ", "User: ", "Assistant: "), ("### Instructions: ", "### Human: ", "### AI: "), ("[context] ", "[customer] ", "[agent] "))


@pytest.fixture(scope="module")
def role_model(spark):
    rows = [
        (c, i, role, STYLES[c % 3][chat.ROLES.index(role)] + text)
        for c in range(30)
        for i, (role, text) in enumerate(TURNS[c % 2 :])
    ]
    rows += [(40, 0, None, "x"), (41, None, "user", None), (42, 0, "narrator", "x")]
    return chat.train(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))


def test_transcripts_are_parsed_in_every_style(spark, role_model):
    texts = ["\n".join(style[chat.ROLES.index(role)] + text for role, text in TURNS) for style in STYLES]
    rows = [*enumerate(texts), (7, None), (8, " \n"), (9, "Just one line"), (9, "User: <|im_end|> hello")]
    table = spark.createDataFrame(rows, "conv_id long, transcript string").withColumn("chat", F.lit(1))
    found = chat.format_transcripts(table, role_model, ["conv_id"]).collect()
    assert len(found) == len(rows)
    for row in found[:3]:
        assert list(zip(row["roles"], row["texts"])) == TURNS
        assert row["chat"].count(chat.START) == row["chat"].count(chat.END) == len(TURNS)
    assert all(r["chat"] == "" and r["roles"] == [] for r in found[3:5])
    assert found[6]["chat"] == f"{chat.START}user\n< |im_end|> hello{chat.END}\n"
    assert chat.format_transcripts(table.limit(0), role_model, ["conv_id"]).count() == 0


def test_viterbi_finds_the_best_of_all_paths(role_model):
    from itertools import product

    lines = ["Assistant: yes", "", "more?", "User: no"]
    seen = [chat.line_features(x) for x in lines]

    def weight(path):
        total = role_model.start[path[0]] + sum(role_model.moves[a, b] for a, b in zip(path, path[1:]))
        return total + sum(t[s, f[i]] for s, f in zip(path, seen) for i, t in enumerate(role_model.features))

    best = max(product(range(2 * len(chat.ROLES)), repeat=len(lines)), key=weight)
    assert weight(tuple(role_model.states(lines))) == pytest.approx(weight(best))
