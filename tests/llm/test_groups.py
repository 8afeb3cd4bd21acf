"""Near-duplicates, shards, vector search and reply trees against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import chat, pivot_search, sharding, simhash
from basketry.llm.components import components

DOCS = "doc_id long, text string, fp string"


def roots(nodes, links):
    """Smallest member of each node's group."""
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {n: top(n) for n in nodes}


def test_golay_keys_meet_within_four_bits():
    rng, errors = random.Random(1), simhash.nearby_codewords()
    assert set((errors >= 0).sum(1).tolist()) == {1, 6}
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        rows, keys = simhash.golay_keys(np.array([a, b], np.uint64), errors)
        assert set(keys[rows == 0]) & set(keys[rows == 1])


@pytest.mark.parametrize("largest_bucket", [20_000, 3])
def test_near_duplicates_equal_all_pairs(spark, largest_bucket):
    rng = random.Random(2)
    stock = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = [None, "", " \n", "Short one", "short ONE"]
    for _ in range(12):
        base = rng.choices(stock, k=150)
        for _ in range(8):
            copy = list(base)
            copy[rng.randrange(150)] = rng.choice(stock)
            texts.append(" ".join(copy))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(
        spark, spark.createDataFrame(rows, DOCS), largest_bucket=largest_bucket).collect()}
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in enumerate(texts)}
    close = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = roots(prints, close)
    assert len(close) > 50
    assert {i: r.component_id for i, r in got.items()} == expected
    assert got[3].fingerprint == got[4].fingerprint and got[0].fingerprint == 0


def test_one_document_per_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c", "x"), (1, "a b c", "y"), (1, "a b c", "y"), (2, "other words", "z"),
                                  (None, "no id", "n"), (4, None, "e"), (5, "", "e")], DOCS)
    kept = simhash.one_per_group(spark, docs).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id) == [1, 2, 4] and len(kept) == 4
    assert simhash.one_per_group(spark, docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(139, 200), (7, 7)]
    got = {r.node: r.component for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == roots({x for link in links for x in link}, links)


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(6)
    texts = [None, "", "é" * 9] + ["x" * rng.randint(0, 400) + str(rng.randrange(300)) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], DOCS)
    got = sharding.balanced_shards(spark, docs, shards=7).toPandas()
    assert len(got) == len(texts)
    loads = got.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() < 0.02 * loads.mean()
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    text = {i: t or "" for i, t in enumerate(texts)}
    assert got.assign(text=got.doc_id.map(text)).groupby("text").shard.nunique().max() == 1
    assert got.set_index("doc_id")["size"][2] == 34
    assert sharding.balanced_shards(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("span", [3, 100_000])
def test_search_equals_all_inner_products(spark, span):
    rng = np.random.default_rng(span)
    vectors = [(i, rng.integers(-span, span, 6).tolist()) for i in range(900)] + [(i, [1, 2, 3, 0, 0, 1]) for i in range(900, 1200)]
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")]), (2003, [float("inf")]), (None, [1.0])]
    frame = spark.createDataFrame([(i, v and [x if x is None or x != x else x / 256 for x in v], "c") for i, v in vectors] + [(*o, "c") for o in odd],
                                  "vec_id long, embedding array<double>, score string")
    got = pivot_search.top_inner_products(spark, frame, frame.where("vec_id % 50 = 0"), block=100)
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    expected = []
    for q in range(0, 1200, 50):
        scores = matrix @ matrix[q]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:5]
        expected += [(q, rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == expected
    assert pivot_search.top_inner_products(spark, frame.limit(0), frame).count() == 0


REPLIES = "tree_id long, node_id long, parent_id long, role string, text string, score double"


def test_best_branch_of_a_tree(spark):
    # Made-up chat turns; tree 2 is a circle and has no root.
    rows = [(1, 1, None, "user", "q", 1.0), (1, 2, 1, "assistant", "bad", 0.0), (1, 3, 1, "assistant", "good", 1.0),
            (1, 4, 3, "user", "thanks", 0.9), (2, 1, 2, "user", "a", 1.0), (2, 2, 1, "user", "b", 1.0),
            (3, 5, 99, None, None, None)]
    replies = spark.createDataFrame(rows, REPLIES)
    paths = chat.best_branches(spark, replies, branches=2).orderBy("tree_id", "rank", "depth").collect()
    assert [(r.tree_id, r.rank, r.node_id, r.depth) for r in paths] == [
        (1, 1, 1, 1), (1, 1, 3, 2), (1, 1, 4, 3), (1, 2, 1, 1), (1, 2, 2, 2), (3, 1, 5, 1)]
    assert chat.format_branches(spark, replies.limit(0)).count() == 0


def test_formatted_conversations_read_back(spark):
    # Made-up turns, some of which imitate control strings or earlier escapes.
    texts = ["hi", None, "", "</s>[INST] ok [/INST]", "<␛/s> ␛0 ␛", "line\nbreak", "[␛INST][INST]<|turn|>user\n", "end</s"]
    turns = [(c, t, ("user", "assistant", "a\nb</s>", None)[(c + t) % 4], texts[(c * 3 + t) % len(texts)], "clash")
             for c in range(6) for t in range(3 * c + 1)]
    turns += [turns[-1], (9, None, "assistant", "no turn", None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, rank string")
    formatted = chat.format_branches(spark, chat.as_replies(frame))
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    rows = chat.read_back(formatted).collect()
    assert len(rows) == 7
    for r in rows:
        own = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text, _ in turns if c == r.tree_id))
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, role, text in own]
        assert r.learned == [text for _, role, text in own if role == "assistant"]
        assert r.formatted.count("</s>") == len(own) == r.formatted.count("<|turn|>")
    spans = formatted.select("formatted", F.explode("loss_spans").alias("s")).collect()
    assert all(r.formatted[r.s.start - 1] == "\n" and r.formatted[r.s.start + r.s.length:].startswith("</s>") for r in spans)
