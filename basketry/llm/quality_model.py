"""Learned text quality: hashed word n-grams and logistic regression."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import table, text_slices
from basketry.llm.hashed import Tokens, mixed, sigmoid, train_ftrl

BITS = 18


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of every word and word pair.  All pairs
    of a word with itself share one feature."""
    tokens = Tokens(texts, fold_case=False)
    one = tokens.hashes
    inside = tokens.text[1:] == tokens.text[:-1]
    pair = np.where(one[1:] == one[:-1], np.uint64(1), one[:-1] * np.uint64(3) + one[1:])
    hashes = np.concatenate((one, mixed(pair[inside])))
    return np.concatenate((tokens.text, tokens.text[1:][inside])), (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> QualityModel:
    """Fit on documents (doc_id, text) with labels (doc_id, label 0 or 1).

    At most ``max_rows`` labelled documents are used, picked by a hash of
    their id.  Without labels the model gives 0.5 everywhere.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            text, feature = ngrams(texts)
            keys, counts = np.unique(text << BITS | feature, return_counts=True)
            cut = np.searchsorted(keys, np.arange(1, len(texts)) << BITS)
            yield pa.record_batch({
                "label": rows.column("label"),
                "features": pa.array([(k & (1 << BITS) - 1).astype("<i4").tobytes() for k in np.split(keys, cut)]),
                "counts": pa.array([c.astype("<i4").tobytes() for c in np.split(counts, cut)])})

    picked = (labels.where("doc_id is not null and label is not null")
              .select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    found = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
             .mapInArrow(features, "label int, features binary, counts binary").collect())
    rows = []
    for r in found:
        counts = np.frombuffer(r.counts, "<i4")
        rows.append((np.frombuffer(r.features, "<i4").astype(np.int64), counts / np.sqrt(max(counts.sum(), 1))))
    return QualityModel(*train_ftrl(rows, np.array([r.label for r in found], float), 1 << BITS))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Probability of good quality for whole texts: doc_id and score.

    A text's score is a sparse dot product of its n-gram counts, divided by
    the root of their number.  Null and empty texts get the model's bias.
    Repeated rows are scored alike.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            text, feature = ngrams(texts)
            total = np.bincount(text, model.weights[feature], minlength=len(texts))
            n = np.maximum(np.bincount(text, minlength=len(texts)), 1)
            yield pa.record_batch({"doc_id": rows.column("doc_id"),
                                   "score": pa.array(sigmoid(total / np.sqrt(n) + model.bias))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scores, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_quality(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
