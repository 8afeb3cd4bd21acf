"""Near-duplicate documents by SimHash and Golay-code keys.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits.  The binary
Golay code has 4096 codewords of 23 bits, and every 23-bit word lies within 3
bits of exactly one.  A segment's keys are all codewords within 4 bits of it
(one or six).  Two segments that differ in at most 2 bits share a key: the
word halfway between them has a codeword within 3 bits, which is within 4 of
both.  If two fingerprints differ in at most 4 bits, the two segments with
the fewest errors hold at most 2 errors together, so the fingerprints meet
under a pair of keys of some two segments.  Candidates are then compared in
full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import stored, table, text_slices
from basketry.llm.components import components

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 23), (23, 23), (46, 18))
SEGMENT_PAIRS = ((0, 1), (0, 2), (1, 2))
MAX_BITS = 4


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of a UTF-8 text: ASCII letters lower-cased, XXH64 (seed 42) of
    every ``shingle``-word run; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxh64_intdigest(b" ".join(words), 42)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs = map(joined.__getitem__, map(slice, starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(42)), np.uint64, len(words) - shingle + 1)
    set_bits = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def nearby_codewords() -> np.ndarray:
    """For each of the 2048 syndromes the error patterns of at most 4 bits
    that lead to a codeword: one or six, unused places hold -1."""
    table_, filled = np.full((2048, 6), -1, np.int64), np.zeros(2048, np.int64)
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    for pattern, syndrome in zip(patterns, _syndromes(patterns)):
        table_[syndrome, filled[syndrome]] = pattern
        filled[syndrome] += 1
    return table_


def golay_keys(fingerprints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (row, key) combinations of fingerprints; ``errors`` is the table of
    ``nearby_codewords``.  A codeword is named by its upper 12 bits."""
    indices = []
    for shift, width in SEGMENTS:
        part = (fingerprints >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64)
        error = errors[_syndromes(part)]
        indices.append(np.where(error < 0, -1, (part[:, None] ^ error) >> 11))
    rows, keys = [], []
    for tag, (a, b) in enumerate(SEGMENT_PAIRS):
        both = (indices[a][:, :, None] << 12 | indices[b][:, None, :]) | tag << 24
        valid = (indices[a][:, :, None] >= 0) & (indices[b][:, None, :] >= 0)
        row, i, j = np.nonzero(valid)
        rows.append(row)
        keys.append(both[row, i, j])
    return np.concatenate(rows), np.concatenate(keys)


def _near(bucket: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all members of a bucket within ``max_bits`` of each
    other through chains: one link per member reached."""
    links, left = [], np.arange(len(bucket))
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            close = np.bitwise_count(bucket[left] ^ bucket[at]) <= max_bits
            found = left[close].tolist()
            links += [(at, x) for x in found]
            frontier += found
            left = left[~close]
    return links


def bucket_links(batches: Iterator[pa.RecordBatch], max_bits: int, largest: int) -> Iterator[pa.RecordBatch]:
    """Links inside buckets of equal keys, from rows (key, fp, node) sorted by
    key.  A bucket of over ``largest`` members is not compared: its members
    are returned with a null partner."""
    held = [np.empty(0, np.int64)] * 3
    overflowing = None

    def compare(key: np.ndarray, fp: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        size = np.diff(np.concatenate((first, [len(key)])))
        bits = fp.view(np.uint64)
        a, b = [], []
        for shift in (1, 2, 3):  # buckets of up to four, all at once
            group = np.repeat(size, size)
            at = np.flatnonzero((key[:-shift] == key[shift:]) & (group[:-shift] <= 4)) if len(key) > shift else first[:0]
            at = at[np.bitwise_count(bits[at] ^ bits[at + shift]) <= max_bits]
            a.append(node[at])
            b.append(node[at + shift])
        for start, n in zip(first[size > 4].tolist(), size[size > 4].tolist()):
            links = np.array(_near(bits[start:start + n], max_bits), np.int64).reshape(-1, 2) + start
            a.append(node[links[:, 0]])
            b.append(node[links[:, 1]])
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.record_batch({"a": pa.array(a), "b": pa.array(b), "fp": pa.nulls(len(a), pa.int64())})

    def crowded(fp: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"a": pa.array(node), "b": pa.nulls(len(node), pa.int64()), "fp": pa.array(fp)})

    for batch in batches:
        new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        if overflowing is not None:
            n = int(np.searchsorted(new[0], overflowing, "right"))
            if n:
                yield crowded(new[1][:n], new[2][:n])
                new = [c[n:] for c in new]
            if not len(new[0]):
                continue
            overflowing = None
        key, fp, node = (np.concatenate(x) for x in zip(held, new))
        if not len(key):
            continue
        last = int(np.searchsorted(key, key[-1]))  # the last bucket may go on
        if last:
            yield compare(key[:last], fp[:last], node[:last])
        held = [key[last:], fp[last:], node[last:]]
        if len(held[0]) > largest:
            yield crowded(held[1], held[2])
            overflowing, held = held[0][0], [held[0][:0]] * 3
    if len(held[0]):
        yield compare(*held)


def within_two_bits() -> np.ndarray:
    """The 2081 masks of at most 2 of 64 bits."""
    one = [1 << i for i in range(64)]
    return np.array([0, *one, *(a | b for a, b in combinations(one, 2))], np.uint64)


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 4,
                    largest_bucket: int = 20_000) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked by chains
    of at most 4 differing bits.

    Equal fingerprints are merged first, so copies cost one row each.  Keys
    are grouped by shuffle, and each bucket returns at most one link per
    member, never all its pairs.  Members of a bucket of more than
    ``largest_bucket`` fingerprints are linked in another exact way: two
    fingerprints differ in at most 4 bits if and only if some word lies
    within 2 bits of both, so each member offers those 2081 words.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id
    of the group.  Texts without words (null, empty, blank) have fingerprint 0
    and are linked like any other.  A row without doc_id belongs to its
    fingerprint's group and has no influence on the group's id.
    """
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            values = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "fp": pa.array(values)})

    printed = stored(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                     .mapInArrow(fingerprints, "doc_id long, fp long"), "fingerprints")
    nodes = stored(spark, printed.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"),
                   "fingerprint-nodes")
    errors, masks = nearby_codewords(), within_two_bits()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                fp = part.column("fp").to_numpy(zero_copy_only=False)
                rows, keys = golay_keys(fp.view(np.uint64), errors)
                yield pa.record_batch({"key": pa.array(keys.astype(np.int32)), "fp": pa.array(fp[rows]),
                                       "node": part.column("node").take(pa.array(rows))})

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from bucket_links(batches, MAX_BITS, largest_bucket)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                words = part.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)[:, None] ^ masks
                yield pa.record_batch({"word": pa.array(words.ravel().view(np.int64)),
                                       "node": part.column("node").take(pa.array(np.repeat(np.arange(len(words)), len(masks))))})

    found = stored(spark, nodes.select("fp", "node").mapInArrow(keyed, "key int, fp long, node long")
                   .repartition("key").sortWithinPartitions("key")
                   .mapInArrow(linked, "a long, b long, fp long"), "bucket-links")
    crowd = found.where("b is null").select("fp", F.col("a").alias("node")).distinct()
    offered = crowd.mapInArrow(neighbours, "word long, node long")
    centre = offered.groupBy("word").agg(F.min("node").alias("a"), F.collect_set("node").alias("members"))
    shared = centre.where(F.size("members") > 1).select("a", F.explode("members").alias("b"))
    groups = components(spark, found.where("b is not null").select("a", "b").union(shared))

    by_print = stored(spark, nodes.join(groups, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups")
    return printed.join(by_print, "fp", "left").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def one_per_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without their near-duplicates: of each group the one with
    the smallest doc_id stays, with all its columns.  If that id is repeated,
    one of its rows stays.  Rows without doc_id all stay."""
    per_id = near_duplicates(spark, docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"))
    # Only ids that lose rows are joined: they are few, and while Spark finds them
    # small enough to broadcast, the texts are filtered where they are read.
    losing = stored(spark, per_id.where("rows > 1 or not stays"), "losing-ids")
    out = docs.join(losing.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = losing.where("stays").select("doc_id")
    if repeated.isEmpty():
        return out
    return out.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_duplicates(spark, table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
