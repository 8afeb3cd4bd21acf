"""Quality rules, learned quality and toxicity on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from basketry.llm import quality_model, quality_rules, toxicity
from basketry.llm.hashed import Tokens, train_ftrl

DOCS = "doc_id long, text string, m string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_rule_counts_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    texts = [None, "", " \n\t ", "one", "a b c d e f g h " * 5, "a\nb\na\n\n\n a\na", "x" * 50_000,
             "the cat | sat <b> on the mat ÄÖ 漢字 " * 3]
    texts += [" ".join(rng.choice(list("abc"), n)) + "\n" for n in (7, 8, 9, 40, 300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(1, "", "again"), (None, "the and", None)]
    got = quality_rules.apply_rules(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(texts):
        r = by_id[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_rules_keep_prose_and_reject_symbols(spark):
    prose = " ".join(f"the {w}ing of a {w} was in the {w}ery" for w in ("bak", "mill", "sail", "weav", "farm"))
    junk = " ".join(f"word{i}***" for i in range(60))
    docs = spark.createDataFrame([(1, prose, "a"), (2, junk, "b"), (3, None, None)], DOCS)
    kept = quality_rules.keep_passing(docs).collect()
    assert [tuple(r) for r in kept] == [(1, prose, "a")]
    assert quality_rules.keep_passing(docs.limit(0)).count() == 0


def test_rules_keep_prose_of_other_languages(spark):
    # Made-up prose: each sample is one sentence whose words are shuffled over and over.
    samples = {
        "pl": "Dzisiaj rano poszliśmy na targ i kupiliśmy chleb, bo w domu nie było nic do jedzenia, a sąsiad z córką czekał w kuchni.",
        "ru": "Сегодня утром мы пошли на рынок и купили хлеб, потому что дома ничего не было, а сосед ждал нас на кухне (Wi-Fi in a café).",
        "ar": "ذهبنا هذا الصباح إلى السوق واشترينا الخبز لأن البيت كان خاليا من الطعام وكان الجار ينتظرنا في المطبخ مع ابنته الصغيرة",
        "hi": "आज सुबह हम बाज़ार गए और रोटी खरीदी क्योंकि घर में खाने के लिए कुछ नहीं था और पड़ोसी रसोई में इंतज़ार कर रहा था",
        "none": "Stebrol kantur, mipvod gralen dorvik pluntas werdom sikral, jontek burvas limdor fraskon heldip vortun quasdel nimbrok zelfur.",
    }
    draw = random.Random(3)
    rows = [(i, " ".join(" ".join(draw.sample(t.split(), len(t.split()))) for _ in range(8))) for i, t in enumerate(samples.values())]
    kept = quality_rules.keep_passing(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {list(samples)[r.doc_id] for r in kept} == {"pl", "ru", "ar", "hi"}


def test_rules_run_without_python(spark):
    docs = spark.createDataFrame([(1, "a", "b")], DOCS)
    plan = quality_rules.keep_passing(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_token_hashes_do_not_depend_on_place():
    tokens = Tokens([b"Alpha beta", b"", b"beta, alpha \xc3\x89t"], fold_case=True)
    assert tokens.text.tolist() == [0, 0, 2, 2, 2, 2]
    h = tokens.hashes.tolist()
    assert h[0] == h[4] and h[1] == h[2] and len(set(h)) == 4
    assert Tokens(["éT".encode()], True).hashes[0] == h[5]


def test_ftrl_separates_two_features():
    rows = [(np.array([i % 2, 2]), np.ones(2)) for i in range(200)]
    weights, bias = train_ftrl(rows, np.array([i % 2 for i in range(200)], float), 3)
    assert weights[1] + bias > 0.5 > -0.5 > weights[0] + bias


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: every third is shouting noise, every fifth insults the
    reader with an invented word family that starts with "grumf"."""
    rng = np.random.default_rng(11)
    stock = ["".join(rng.choice(list("aeiklmnorst"), 6)) for _ in range(400)]
    rows = []
    for i in range(600):
        words = list(rng.choice(stock, 60))
        if i % 5 == 0:
            for at in rng.choice(60, 4, replace=False):
                words[at] = "grumf" + stock[rng.integers(400)][:3]
        rows.append((i, " ".join(w + "!!" if i % 3 == 0 else w for w in words), int(i % 3 != 0), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def held_out_errors(scores, truth, limit):
    return sum((r.score >= limit) != bool(truth[r.doc_id]) for r in scores if r.doc_id % 4 == 2)


def test_quality_on_held_out_texts(corpus):
    labels = corpus.where("doc_id % 4 <> 2").select("doc_id", corpus.quality.alias("label"))
    scores = quality_model.score_quality(corpus, quality_model.train_quality(corpus, labels)).collect()
    truth = {r.doc_id: r.quality for r in corpus.collect()}
    assert held_out_errors(scores, truth, 0.7) <= 3


def test_toxicity_on_held_out_texts(spark, corpus):
    labels = corpus.where("doc_id % 4 <> 2").select("doc_id", corpus.toxic.alias("label"))
    model = toxicity.train_toxicity(spark, corpus, labels)
    truth = {r.doc_id: r.toxic for r in corpus.collect()}
    assert held_out_errors(toxicity.score_toxicity(corpus, model).collect(), truth, 0.5) <= 3
    assert {r.doc_id for r in toxicity.keep_clean(corpus, model).collect()} & {0, 5, 10, 15, 20} == set()


def test_models_accept_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", None), (None, "a " * 30_000, "y"), (2, "\x00퟿", "")], DOCS)
    none = spark.createDataFrame([(None, 1), (2, None)], "doc_id long, label int")
    scores = quality_model.score_quality(docs, quality_model.train_quality(docs, none)).collect()
    scores += toxicity.score_toxicity(docs, toxicity.train_toxicity(spark, docs, none)).collect()
    assert len(scores) == 8 and all(0 <= r.score <= 1 for r in scores)
    empty = docs.limit(0)
    assert quality_model.score_quality(empty, quality_model.train_quality(empty, none)).count() == 0
    assert toxicity.score_toxicity(empty, toxicity.train_toxicity(spark, empty, none)).count() == 0
