"""Toxicity by weak supervision.

Many weak voters, each a word of an insult lexicon or the beginning of words
that labelled toxic texts share, vote on a bounded sample of documents.  A
generative model estimates how often each voter speaks up on toxic and on
clean texts and how far voters repeat each other, and turns their votes into
probabilities.  A linear classifier learned on these scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import stored, table, text_slices
from basketry.llm.hashed import Tokens, hash_of, sigmoid, train_ftrl

BITS = 20
PREFIXES = (3, 4, 5, 6, 7, 8)

# Insults and abusive words that vote without any labelled example.
LEXICON = (
    "idiot idiots moron morons scum trash stupid loser losers clown worthless pathetic disgusting "
    "imbecile dumb fool jerk bastard bitch asshole fuck fucking shit crap retard vermin filth "
    "dummkopf arschloch scheisse scheiße hurensohn abschaum wichser trottel "
    "connard salope merde imbécile abruti ordure crétin "
    "idiota imbécil estúpido estúpida mierda cabrón puta basura gilipollas"
)


class ToxicityModel(NamedTuple):
    """Weights of hashed features, then of texts for which at least one, two
    and three trusted voters speak; ``trusted`` marks those voters' features."""

    weights: np.ndarray
    bias: float
    trusted: np.ndarray


def features(texts: list[bytes]) -> np.ndarray:
    """Distinct (text number << BITS | feature number) of the words and word
    beginnings of some texts, in ascending order."""
    return np.unique(_all_features(texts))


def _all_features(texts: list[bytes], used: np.ndarray | None = None) -> np.ndarray:
    """As ``features``, with repeats; only the features marked in ``used``."""
    tokens = Tokens(texts, fold_case=True)
    found = []
    for text, hashes in ((tokens.text, tokens.hashes), *(tokens.prefixes(n) for n in PREFIXES)):
        number = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
        if used is not None:
            kept = used[number]
            text, number = text[kept], number[kept]
        found.append(text << BITS | number)
    return np.concatenate(found)


def choose_voters(rows: list[np.ndarray], labels: np.ndarray, most: int = 64, support: int = 3) -> np.ndarray:
    """Feature numbers of the voters: the lexicon's words, then word beginnings
    of labelled toxic texts, always the one that speaks for most texts not yet
    spoken for by three voters, if it is rare in clean ones."""
    words = sorted({hash_of(w) >> (64 - BITS) for w in LEXICON.split()})
    toxic, clean = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    in_clean = np.zeros(1 << BITS, np.int32)
    for i in clean:
        in_clean[rows[i]] += 1
    chosen: list[int] = []
    need = {int(i): 3 for i in toxic}
    for i in toxic:
        need[int(i)] -= int(np.isin(words, rows[i]).sum())
    share = max(len(toxic), 1) / max(len(clean), 1)
    while len(chosen) < most:
        open_ = [i for i, n in need.items() if n > 0]
        gain = np.zeros(1 << BITS, np.float64)
        for i in open_:
            gain[rows[i]] += 1
        gain[chosen + words] = 0
        # Expected toxic texts less ten times the clean ones, at equal numbers of both.
        gain -= 10 * in_clean * share
        best = int(np.argmax(gain))
        if gain[best] < support:
            break
        chosen.append(best)
        for i in open_:
            need[i] -= int(np.isin(best, rows[i]))
    return np.array(words + chosen, np.int64)


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each text is toxic, and each voter's weight of
    evidence, from votes (texts x voters, 0 or 1) and labels (1, 0, or -1 for
    none), by expectation maximisation.

    A given label is one more voter.  Voters that agree more than the classes
    explain count for less, by the sum of their remaining correlations.
    """
    given = labels >= 0
    belief = np.where(given, np.where(labels == 1, 0.95, 0.03), np.where(votes.any(1), 0.8, 0.05))
    for _ in range(rounds):
        prior = (belief.sum() + 1) / (len(belief) + 10)
        speaks = [(w @ votes + 0.05) / (w.sum() + 1) for w in (belief, 1 - belief)]
        centred = votes - (belief[:, None] * speaks[0] + (1 - belief)[:, None] * speaks[1])
        covariance = centred.T @ centred / len(votes)
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        correlation = np.abs(covariance / np.outer(spread, spread))
        np.fill_diagonal(correlation, 0)
        weight = 1 / (1 + np.where(correlation > 0.3, correlation, 0).sum(1))
        yes = np.log(speaks[0] / speaks[1])
        no = np.log((1 - speaks[0]) / (1 - speaks[1]))
        score = np.log(prior / (1 - prior)) + votes @ (weight * yes) + (1 - votes) @ (weight * no)
        if given.any():
            right = [(w[given] @ (labels[given] == 1) + 0.5) / (w[given].sum() + 1) for w in (belief, 1 - belief)]
            score += np.where(labels == 1, np.log(right[0] / right[1]),
                              np.where(labels == 0, np.log((1 - right[0]) / (1 - right[1])), 0))
        belief = sigmoid(score)
    return belief, yes


def train_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_labelled: int = 6_000,
                   max_unlabelled: int = 2_000) -> ToxicityModel:
    """Fit on documents (doc_id, text) and labels (doc_id, label 0 or 1).

    Uses at most ``max_labelled`` labelled and ``max_unlabelled`` other
    documents, picked by a hash of their id.  With no labels the lexicon
    alone votes.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            keys = features(texts)
            cut = np.searchsorted(keys, np.arange(1, len(texts)) << BITS)
            yield pa.record_batch({
                "label": rows.column("label"),
                "features": pa.array([(k & (1 << BITS) - 1).astype("<i4").tobytes() for k in np.split(keys, cut)])})

    known = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    labelled = known.orderBy(*by_hash, "label").limit(max_labelled)
    others = (docs.select("doc_id").where("doc_id is not null").join(known, "doc_id", "left_anti")
              .orderBy(*by_hash).limit(max_unlabelled).select("doc_id", F.lit(-1).alias("label")))
    picked = stored(spark, labelled.union(others), "toxicity-sample")
    found = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
             .mapInArrow(extracted, "label int, features binary").collect())
    rows = [np.frombuffer(r.features, "<i4").astype(np.int64) for r in found]
    given = np.array([r.label for r in found], np.int64)
    if not rows:
        return ToxicityModel(np.zeros((1 << BITS) + 3, np.float32), -2.0, np.zeros(1 << BITS, bool))
    voters = choose_voters(rows, given)
    votes = np.array([np.isin(voters, r) for r in rows], float)
    belief, evidence = label_model(votes, given)
    trusted = np.zeros(1 << BITS, bool)
    trusted[voters[evidence > 1]] = True
    telling = telling_features(rows, belief)
    full = [np.append(r[telling[r]], (1 << BITS) + np.arange(min(3, int(trusted[r].sum())))) for r in rows]
    weights, bias = train_ftrl([(r, np.ones(len(r))) for r in full], belief, (1 << BITS) + 3,
                               epochs=20, alpha=1.0, l1=0.01, l2=0.01)
    return ToxicityModel(weights, bias, trusted)


def telling_features(rows: list[np.ndarray], belief: np.ndarray, deviations: float = 4.0) -> np.ndarray:
    """Marks features whose texts are toxic more often than chance allows, by
    so many standard deviations.  The classifier learns on these alone: the
    thousands of ordinary words of a long text would drown a few telling ones."""
    toxic, seen = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for r, b in zip(rows, belief):
        toxic[r] += b
        seen[r] += 1
    share = min(max(float(belief.mean()), 0.01), 0.99)
    return (toxic - seen * share > deviations * np.sqrt(np.maximum(seen, 1) * share * (1 - share))) & (toxic > 0.8 * seen)


def text_scores(model: ToxicityModel, texts: list[bytes]) -> np.ndarray:
    """Probability that each text is toxic."""
    used = (model.weights[:1 << BITS] != 0) | model.trusted
    keys = np.unique(_all_features(texts, used))
    text, number = keys >> BITS, keys & (1 << BITS) - 1
    votes = np.bincount(text[model.trusted[number]], minlength=len(texts))
    by_votes = np.concatenate(([0], np.cumsum(model.weights[1 << BITS:])))
    return sigmoid(np.bincount(text, model.weights[number], minlength=len(texts))
                   + by_votes[np.minimum(votes, 3)] + model.bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that whole texts are toxic: doc_id and score.

    Each distinct word or word beginning counts once, however long the text.
    Null and empty texts get the model's bias.  Repeated rows score alike.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "score": pa.array(text_scores(model, texts))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scores, "doc_id long, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``threshold``."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield rows.filter(pa.array(text_scores(model, texts) < threshold))

    return docs.mapInArrow(clean, docs.schema)


def held_out() -> Column:
    """Marks the fifth of all documents whose labels are kept for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """The model of ``docs`` learned from four fifths of the table ``labels``."""
    labels = table(spark, sf_dir, "labels").where(~held_out())
    return train_toxicity(spark, docs, labels.select("doc_id", F.col("toxic").alias("label")))


def document_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = table(spark, sf_dir, "documents")
    model = document_toxicity_model(spark, docs, sf_dir)
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
