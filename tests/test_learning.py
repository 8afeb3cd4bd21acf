"""Learned jobs: held-out quality, leakage, and candidate generation."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from basketry.operators import learning as LR
from basketry.sources.raw import read_delivered, read_lookup


def _lev1(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def test_surname_neighbours_equal_brute_force(spark):
    # Invented names for the test.
    rows = [("A1", "Ada", "Rossi"), ("A2", "Abe", "Rosi"), ("A3", "Ann", "Russi"), ("A4", "Bo", "Rossi"),
            ("A5", "Al", "Rossa"), ("A6", "Ava", "Ross"), ("A7", "Amy", "Rsosi"), ("A8", "Ari", "Rossi"),
            ("A9", None, "Rossi"), ("B1", "Ada", None)]
    df = spark.createDataFrame(rows, "customer_id string, name string, surname string")
    got = {(r.id_a, r.id_b) for r in LR.surname_neighbour_pairs(df).collect()}
    expected = set()
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[1] and b[1] and a[2] and b[2] and a[1][0] == b[1][0] and _lev1(a[2], b[2]):
                expected.add(tuple(sorted((a[0], b[0]))))
    assert got == expected


def test_country_accuracy_and_no_leakage(spark, sf01):
    customers = read_delivered(spark, sf01, "customers")
    truth = read_delivered(spark, sf01, "customer_truth")
    profiles = read_lookup(spark, sf01, "country_profiles")
    pred = LR.infer_true_country(customers, truth, profiles).toPandas()
    c = pd.read_parquet(os.path.join(sf01, "customers.parquet"))
    targets = set(c.groupby("customer_id").country.count().loc[lambda s: s == 0].index)
    assert set(pred.customer_id) == targets
    assert set(pred.predicted_country) <= set(profiles.toPandas().country)
    t = truth.toPandas()
    m = pred.merge(t, on="customer_id")
    m = m[m.true_country.notna()]
    assert (m.predicted_country == m.true_country).mean() >= 0.75
    # Scrambling the truth of the predicted ids must not change any prediction.
    scrambled = truth.withColumn(
        "true_country", F.when(F.col("customer_id").isin(list(targets)), F.lit("Atlantis"))
        .otherwise(F.col("true_country")))
    again = LR.infer_true_country(customers, scrambled, profiles).toPandas()
    assert pred.sort_values("customer_id").values.tolist() == again.sort_values("customer_id").values.tolist()


def test_matcher_quality_on_held_out_pairs(spark, sf01):
    customers = read_delivered(spark, sf01, "customers")
    truth = read_delivered(spark, sf01, "customer_truth")
    scored = LR.learn_duplicate_matcher(customers, truth, read_lookup(spark, sf01, "country_profiles")).toPandas()
    t = truth.toPandas()
    dup = dict(zip(t.customer_id, t.duplicate_of))
    origin = {cid: (d if d is not None else cid) for cid, d in dup.items()}
    held = spark.createDataFrame(pd.DataFrame({"id": list(origin.values())}).drop_duplicates()) \
        .where(LR.held_out(F.col("id"))).toPandas().id
    held = set(held)
    for a, b in zip(scored.id_a, scored.id_b):
        assert origin.get(a, a) in held or origin.get(b, b) in held
    assert scored.score.between(0, 1).all()
    labels = np.array([(dup.get(a) == b) or (dup.get(b) == a) for a, b in zip(scored.id_a, scored.id_b)])
    ranks = pd.Series(scored.score.values).rank().values
    pos = labels.sum()
    neg = len(labels) - pos
    auc = (ranks[labels].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.95
    order = np.argsort(-scored.score.values, kind="stable")
    tp = np.cumsum(labels[order])
    precision = tp / np.arange(1, len(order) + 1)
    recall = tp / pos
    assert recall[precision >= 0.9].max() >= 0.9
