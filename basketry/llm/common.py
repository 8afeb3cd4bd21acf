"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketry.session import fresh_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(spark: SparkSession, frame: DataFrame, tag: str) -> DataFrame:
    """Write ``frame`` under the shared checkpoint folder and read it back.

    Cuts the lineage with files that every executor can reach, so a lost
    executor costs a re-read, not a recomputation.
    """
    path = fresh_folder(spark, tag)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def kept_in_worker(key: object, build: Callable[[], object]) -> object:
    """An object that a Python worker process keeps from task to task.

    Functions reach the workers by value, so their module globals last for
    one task only; this store lasts as long as the process.  It holds one
    object per kind (first element of ``key``).
    """
    name = "_corpus_worker_store"
    store = sys.modules.setdefault(name, types.ModuleType(name)).__dict__
    kind = key[0]
    if kind not in store or store[kind][0] != key:
        store[kind] = (key, build())
    return store[kind][1]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into runs of rows whose UTF-8 texts hold about
    ``max_bytes`` together (one longer text makes a run of its own); yields
    the rows and their texts as bytes, a null text as an empty one."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        first, held = 0, 0
        for i, text in enumerate(texts):
            if i > first and held + len(text) > max_bytes:
                yield batch.slice(first, i - first), texts[first:i]
                first, held = i, 0
            held += len(text)
        if first < len(texts):
            yield batch.slice(first), texts[first:]
