"""Token ids in compressed files that answer questions without unpacking.

A shard is a wavelet matrix: one bit-plane per bit of an id, highest first.
Each plane holds that bit of every token in the order left by the plane
before it, where tokens with a 0 moved ahead of those with a 1.  Counts of ones
at every 512th bit make a rank a matter of a few bytes, so a single token,
the count of an id and its places are found from the planes alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import kept_in_worker, table, text_slices
from basketry.llm.encoding import PieceEncoder
from basketry.session import fresh_folder

BLOCK = 512
SHARD_SCHEMA = ("task int, part int, doc_ids array<long>, doc_ends binary, n_tokens long, "
                "planes array<binary>, ranks array<binary>")


class WaveletMatrix:
    """A sequence of non-negative integers held as bit-planes."""

    def __init__(self, size: int, planes: list[bytes], ranks: list[bytes]):
        self.size, self.planes, self.ranks = size, planes, ranks

    @classmethod
    def build(cls, values: np.ndarray, levels: int = 16) -> "WaveletMatrix":
        """One plane per bit: ``levels`` of them, or more if a value needs them."""
        levels = max(levels, int(values.max(initial=0)).bit_length())
        planes, ranks = [], []
        for level in reversed(range(levels)):
            bits = (values >> level & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            ones = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8), dtype=np.int64) \
                if len(packed) else np.zeros(0, np.int64)
            planes.append(packed.tobytes())
            ranks.append(np.concatenate(([0], np.cumsum(ones))).astype("<u4").tobytes())
            # Numpy takes numbered places several times faster than marked ones.
            values = np.concatenate((values[np.flatnonzero(~bits)], values[np.flatnonzero(bits)]))
        return cls(len(values), planes, ranks)

    def values(self) -> np.ndarray:
        """All values in order, rebuilt from the lowest plane up."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.size, bitorder="little").view(bool)
            zeros, ones = np.flatnonzero(~bits), np.flatnonzero(bits)
            before, out = out, np.empty_like(out)
            out[zeros] = before[:len(zeros)]
            out[ones] = before[len(zeros):] | (1 << level)
        return out

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // BLOCK
        whole = int(np.frombuffer(self.ranks[level], "<u4", 1, 4 * block)[0])
        rest = int.from_bytes(self.planes[level][block * BLOCK // 8:(end + 7) // 8], "little")
        return whole + (rest & (1 << end - block * BLOCK) - 1).bit_count()

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) occurrence of ``bit`` in a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, at: int) -> int:
        """The value at position ``at``."""
        value = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, at)
            if self._ones(level, at + 1) > ones:
                value = value << 1 | 1
                at = self.size - self._ones(level, self.size) + ones
            else:
                value <<= 1
                at -= ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie after the last plane."""
        if value >> len(self.planes):
            return 0, 0
        first = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, first), self._ones(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                zeros = self.size - self._ones(level, self.size)
                first, end = zeros + a, zeros + b
            else:
                first, end = first - a, end - b
        return first, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value``, or those before position ``end``."""
        first, last = self._range(value, self.size if end is None else end)
        return last - first

    def locate(self, value: int, nth: int) -> int:
        """Position of the ``nth`` occurrence (from 0) of ``value``."""
        first, last = self._range(value, self.size)
        if not 0 <= nth < last - first:
            raise IndexError(nth)
        at = first + nth
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            if bit:
                at -= self.size - self._ones(level, self.size)
            at = self._select(level, bit, at)
        return at


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int = 2,
                      shard_tokens: int = 2_000_000) -> str:
    """Write the token ids of documents (doc_id, text) in ascending doc_id
    order and return the folder.

    Each document is its ids and ``end_id``; a null text is the end id alone.
    Documents are range-partitioned by id and each partition writes one
    Parquet file of shards: a shard is closed at ``shard_tokens`` tokens, and
    a longer document makes one of its own.  Repeated ids are kept side by
    side, null ids come first.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = kept_in_worker(("encoder", tokenizer_file), lambda: PieceEncoder(tokenizer.value))
        task, part = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(tokens))
            ends = np.cumsum([len(t) for t in tokens]).astype("<i8")
            return pa.RecordBatch.from_pylist([{
                "task": task, "part": part, "doc_ids": ids,
                "doc_ends": ends.tobytes(), "n_tokens": matrix.size,
                "planes": matrix.planes, "ranks": matrix.ranks}], schema=layout)

        for rows, texts in text_slices(batches, max_bytes=4 << 20):
            encoded = encoder.encode([t.decode("utf-8", "replace") for t in texts])
            for doc_id, data in zip(rows.column("doc_id").to_pylist(), encoded):
                values = np.frombuffer(data + end, "<u4")
                if values.max() < 1 << 16:
                    values = values.astype(np.uint16)
                if tokens and held + len(values) > shard_tokens:
                    yield close()
                    part, ids, tokens, held = part + 1, [], [], 0
                ids.append(doc_id)
                tokens.append(values)
                held += len(values)
        if tokens:
            yield close()

    layout = pa.schema([("task", pa.int32()), ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.binary()),
                        ("n_tokens", pa.int64()), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])
    folder = fresh_folder(spark, "token-files")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, SHARD_SCHEMA)
     .write.option("compression", "zstd").parquet(folder))
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document from the files alone: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"]).values().astype("<u4")
                ends = np.frombuffer(row["doc_ends"], "<i8")
                starts = np.concatenate(([0], ends[:-1]))
                crc = [zlib.crc32(tokens[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch({
                    "task": pa.array(np.full(len(ends), row["task"], np.int32)),
                    "part": pa.array(np.full(len(ends), row["part"], np.int32)),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "inside": pa.array(starts), "n_tokens": pa.array(ends - starts), "ids_crc32": pa.array(crc, pa.int64())})

    files = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    sizes = files.select("task", "part", "n_tokens")
    # First the tokens of earlier tasks (one row per task), then those of the task's earlier shards.
    tasks = sizes.groupBy("task").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("task_start"))
    inside = Window.partitionBy("task").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("part_start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
              .join(tasks, "task").select("task", "part", (F.col("task_start") + F.col("part_start")).alias("first")))
    return (files.mapInArrow(documents, "task int, part int, doc_id long, inside long, n_tokens long, ids_crc32 long")
            .join(starts, ["task", "part"])
            .select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' ids to token files and report them as read back."""
    folder = write_token_files(spark, table(spark, sf_dir, "documents"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, folder)
