"""Documents packed into training sequences of fixed length.

Only the number of pieces of each length matters to a packing, and lengths
are bounded by the sequence length.  The plan is therefore made from one
count per length: first by the dominance reduction of Martello and Toth, which
fixes sequences that some best packing contains, then by best fit for what is
left.  The plan is a table of runs, and every piece finds its place by its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import kept_in_worker, stored, table, text_slices
from basketry.llm.encoding import PieceEncoder


class Run(NamedTuple):
    """``pieces`` pieces of one length, ``each`` to a sequence from sequence
    ``first`` on, the first of each sequence at ``offset``."""

    length: int
    rank: int
    pieces: int
    each: int
    first: int
    offset: int


class _Plan:
    """Sequences in runs: counts left per length, and runs made so far."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.capacity, self.sequences = capacity, 0
        self.placed: Counter = Counter()
        self.runs: list[Run] = []

    def put(self, length: int, pieces: int, each: int, first: int, offset: int) -> None:
        self.runs.append(Run(length, self.placed[length], pieces, each, first, offset))
        self.placed[length] += pieces
        self.left[length] -= pieces
        if not self.left[length]:
            del self.left[length]

    def fix(self, lengths: tuple[int, ...]) -> None:
        """As many sequences of exactly these lengths as the counts allow."""
        times = min(self.left[n] // k for n, k in Counter(lengths).items())
        offset = 0
        for n, k in Counter(lengths).items():
            self.put(n, times * k, k, self.sequences, offset)
            offset += n * k
        self.sequences += times


def _dominant(plan: _Plan, length: int) -> tuple[int, ...] | None:
    """Companions of a piece of this length that are at least as good as any
    other choice for its sequence, or None if that can't be shown."""
    room = plan.capacity - length
    others = sorted(n for n, c in plan.left.items() if c > (n == length))
    fitting = [n for n in others if n <= room]
    if not fitting:
        return ()
    largest = fitting[-1]
    if largest == room:
        return (largest,)
    # One companion is best unless several smaller ones can fill more than it.
    available = {n: plan.left[n] - (n == length) for n in fitting}
    smallest = sorted(n for n in fitting[:3] for _ in range(min(3, available[n])))[:3]
    if len(smallest) >= 3 and sum(smallest) <= room:
        return None
    present = set(fitting)
    for total in range(room, largest, -1):
        for a in fitting:
            if a > total - a:
                break
            if total - a in present and (a != total - a or available[a] > 1):
                return None
    return (largest,)


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[Run], int]:
    """Runs that place ``counts[length]`` pieces of each length, and the number
    of sequences.  Work and result are bounded by the capacity, not the counts."""
    plan = _Plan(counts, capacity)
    for length in sorted(plan.left, reverse=True):
        while length in plan.left:
            companions = _dominant(plan, length)
            if companions is None or (companions == (length,) and plan.left[length] < 2):
                break
            plan.fix((length, *companions))
    # Best fit, longest first: sequences with equal room are kept as ranges.
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for length in sorted(plan.left, reverse=True):
        while (n := plan.left.get(length, 0)):
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                each = min(n, capacity // length)
                rooms[capacity].append((plan.sequences, n // each))
                plan.sequences += n // each
                room = capacity
            first, count = rooms[room].pop()
            each = min(n, room // length)
            used = min(count, n // each)
            plan.put(length, used * each, each, first, capacity - room)
            rooms[room - each * length].append((first, used))
            if used < count:
                rooms[room].append((first + used, count - used))
            if not rooms[room]:
                del rooms[room]
    return plan.runs, plan.sequences


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most ``capacity``
    tokens.

    A document is its token ids and ``end_id``; a null or empty text is the
    end id alone.  Only documents longer than ``capacity`` are cut, into
    pieces of that length and a shorter last one.  Repeated rows are packed
    once each.  Returns per piece doc_id, piece, start (the document's ids
    before it), length, ids_crc32 (CRC-32 of its ids as little-endian
    unsigned 32-bit integers), sequence_id and offset.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = kept_in_worker(("encoder", tokenizer_file), lambda: PieceEncoder(tokenizer.value))
        seen: Counter = Counter()
        task = TaskContext.get().partitionId()
        for rows, texts in text_slices(batches, max_bytes=4 << 20):
            out = []
            for at, ids in enumerate(encoder.encode([t.decode("utf-8", "replace") for t in texts])):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    length = len(part) // 4
                    out.append((at, piece, start // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            columns = [pa.array(c) for c in zip(*out)]
            yield pa.record_batch(
                [rows.column("doc_id").take(columns[0]), columns[1].cast(pa.int32()), columns[2],
                 columns[3], columns[4], columns[5].cast(pa.int32()), columns[6]],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    cut = stored(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"), "pieces")

    # A piece's rank among those of its length: earlier tasks' pieces, then its place in its own.
    by_task = stored(spark, cut.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs, _ = plan_sequences(counts, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(spark, by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")),
                   "piece-ranks")
    placed = spark.createDataFrame(runs or [Run(0, 0, 0, 1, 0, 0)],
                                   "length long, rank long, pieces long, each long, first long, place_at long")
    at = F.col("base") + F.col("place") - F.col("rank")
    # The runs are bounded by the capacity, so each executor can hold them.
    return (cut.join(bases, ["task", "length"])
            .join(F.broadcast(placed), "length")
            .where((at >= 0) & (at < F.col("pieces")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first") + F.floor(at / F.col("each"))).cast("long").alias("sequence_id"),
                    (F.col("place_at") + at % F.col("each") * F.col("length")).cast("long").alias("offset")))


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(spark, table(spark, sf_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
