"""BPE encoding and decoding with a word lexicon held as a minimal automaton.

Frequent words are compiled with their token ids into a minimal acyclic
transducer: words share prefixes and suffixes, and the outputs along a word's
path add up to its number, which finds its ids in one array.  Workers map the
file into memory.  Words outside the lexicon are merged by the tokenizer's
merge ranks, many at a time.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import kept_in_worker, table, text_slices
from basketry.llm.encoding import Layered

# Control characters 1C to 1F split words in Python, but not for the tokenizer.
ODD_CONTROLS = re.compile("[\x1c-\x1f]")
BLANKS = re.compile(r"[^\S\x1c-\x1f]+")


def words_of(text: str) -> list[str]:
    """White-space separated words, as the tokenizer sees white space."""
    if ODD_CONTROLS.search(text):
        return [w for w in BLANKS.split(text) if w]
    return text.split()


# ---------------------------------------------------------------------------
# lexicon


class Lexicon:
    """A minimal acyclic transducer from words to token ids, as flat arrays.

    ``edges`` holds (state << 8 | byte) in ascending order, ``targets`` the
    states they lead to and ``steps`` what each adds to the word's number.
    The ids of word number n are ids[starts[n]:starts[n + 1]].
    """

    FIELDS = ("edges", "targets", "steps", "final", "starts", "ids")

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    @classmethod
    def compile(cls, entries: dict[bytes, np.ndarray]) -> "Lexicon":
        """Build from words and their ids; equal suffixes become one path."""
        words = sorted(entries)
        states: dict[tuple, int] = {}
        count: list[int] = []
        shapes: list[tuple] = []

        def settle(node: list) -> int:
            """The number of the state equal to an open node, new if need be."""
            shape = (node[0], tuple(node[1]))
            if shape not in states:
                states[shape] = len(shapes)
                shapes.append(shape)
                count.append(node[0] + sum(count[to] for _, to in node[1]))
            return states[shape]

        # Open nodes lie on the path of the last word: [final, [(byte, state)]].
        path, last = [[0, []]], b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                node = path.pop()
                path[-1][1].append((last[len(path) - 1], settle(node)))

        for word in words:
            shared = len(os.path.commonprefix((word, last)))
            close(shared)
            path += [[0, []] for _ in range(len(word) - shared)]
            path[-1][0], last = 1, word
        close(0)
        root = settle(path[0])

        edges, targets, steps = [], [], []
        for state, (final, children) in enumerate(shapes):
            passed = final
            for byte, to in children:
                edges.append(state << 8 | byte)
                targets.append(to)
                steps.append(passed)
                passed += count[to]
        lengths = [len(entries[w]) for w in words]
        return cls({
            "edges": np.array(edges, np.int64), "targets": np.array(targets, np.int32),
            "steps": np.array(steps, np.int32),
            "final": np.array([s[0] for s in shapes] + [root], np.int32),  # the start state comes last
            "starts": np.concatenate(([0], np.cumsum(lengths))).astype(np.int64),
            "ids": np.concatenate([entries[w] for w in words]).astype("<u4") if words else np.zeros(0, "<u4")})

    def save(self, path: str) -> None:
        """One file: a line of array types and sizes, then the arrays."""
        head = json.dumps([(k, self.arrays[k].dtype.str, len(self.arrays[k])) for k in self.FIELDS]).encode()
        with open(path, "wb") as f:
            f.write(head + b" " * (-len(head) - 1 & 7) + b"\n")
            for k in self.FIELDS:
                data = self.arrays[k].tobytes()
                f.write(data + bytes(-len(data) & 7))

    @classmethod
    def load(cls, path: str) -> "Lexicon":
        """Map a saved lexicon into memory; pages are read when first used."""
        with open(path, "rb") as f:
            head = f.readline()
        at, arrays = len(head), {}
        for name, kind, size in json.loads(head):
            n_bytes = np.dtype(kind).itemsize * size
            arrays[name] = np.memmap(path, kind, "r", at, (size,)) if size else np.zeros(0, kind)
            at += n_bytes + (-n_bytes & 7)
        return cls(arrays)

    def find(self, words: list[bytes]) -> np.ndarray:
        """Number of each word, -1 for words that are not in the lexicon."""
        a = self.arrays
        numbers = np.full(len(words), -1, np.int64)
        if not len(a["edges"]) or not words:
            return numbers
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        first = np.cumsum(lengths) - lengths
        active = np.arange(len(words))
        state = np.full(len(words), a["final"][-1], np.int64)
        total = np.zeros(len(words), np.int64)
        depth = 0
        while len(active):
            done = lengths[active] == depth
            ended = active[done & (a["final"][state] == 1)]
            numbers[ended] = total[ended]
            active, state = active[~done], state[~done]
            wanted = state << 8 | data[first[active] + depth]
            at = np.minimum(np.searchsorted(a["edges"], wanted), len(a["edges"]) - 1)
            known = a["edges"][at] == wanted
            active, at = active[known], at[known]
            total[active] += a["steps"][at]
            state = a["targets"][at].astype(np.int64)
            depth += 1
        return numbers

    def ids(self, number: int) -> bytes:
        """Token ids of a word number as little-endian unsigned 32-bit integers."""
        starts = self.arrays["starts"]
        return self.arrays["ids"][starts[number]:starts[number + 1]].tobytes()


# ---------------------------------------------------------------------------
# merging


class Merger:
    """Encodes words by the merge ranks of a tokenizers BPE file that drops
    white space and marks word ends."""

    def __init__(self, tokenizer_json: str):
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        self.library = Tokenizer.from_str(tokenizer_json)
        self.part = regex.compile(split["pattern"]["Regex"])
        self.rare = re.compile("[^\x00-\u024f]")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_part = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        vocab = self.vocab = model["vocab"]
        self.tokens = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.end = model["end_of_word_suffix"]
        # Bytes as the printable characters that stand for them in the file.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        shown = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.inner = np.array([vocab[shown[b]] for b in range(256)], np.int64)
        self.final = np.array([vocab[shown[b] + self.end] for b in range(256)], np.int64)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)

    def normal(self, word: str) -> str:
        """Canonical composition and lower case, character by character."""
        if word.isascii():
            return word.lower()
        return self.library.normalizer.normalize_str(unicodedata.normalize("NFC", word))

    def split(self, word: str) -> list[str]:
        """Runs of letters, single digits and runs of other characters.  The
        library itself splits words of less common scripts, whose character
        classes depend on the Unicode version."""
        if self.rare.search(word):
            return [word[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(word)]
        return self.part.findall(word)

    def merge(self, parts: list[bytes]) -> list[np.ndarray]:
        """Token ids of many non-empty parts: in each round every part merges
        the leftmost of its lowest-ranked pairs."""
        size = np.fromiter(map(len, parts), np.int64, len(parts))
        data = np.frombuffer(b"".join(parts), np.uint8)
        owner = np.repeat(np.arange(len(parts)), size)
        last = np.zeros(len(data), bool)
        last[np.cumsum(size) - 1] = True
        symbol = np.where(last, self.final[data], self.inner[data])
        none = len(self.ranks)
        open_, done = owner, []
        rank = self._ranks(symbol, owner)
        while True:
            first = np.flatnonzero(np.concatenate(([True], open_[1:] != open_[:-1]))) if len(open_) else np.zeros(0, np.int64)
            if not len(first):
                break
            best = np.minimum.reduceat(rank, first)
            counts = np.diff(np.concatenate((first, [len(open_)])))
            finished = np.repeat(best == none, counts)
            done.append((open_[finished], symbol[finished]))
            keep = ~finished
            hit = np.flatnonzero(keep & (rank == np.repeat(best, counts)))
            _, leftmost = np.unique(open_[hit], return_index=True)
            at = hit[leftmost]
            symbol[at] = self.merged[rank[at]]
            keep[at + 1] = False
            # Only the pairs beside a merge change.
            changed = np.zeros(len(open_), bool)
            changed[at] = True
            changed[np.maximum(at - 1, 0)] = True
            open_, symbol, rank, changed = open_[keep], symbol[keep], rank[keep], changed[keep]
            again = np.flatnonzero(changed)
            rank[again] = self._ranks_at(symbol, open_, again)
        owners = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
        symbols = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
        order = np.argsort(owners, kind="stable")
        return np.split(symbols[order].astype("<u4"), np.cumsum(np.bincount(owners, minlength=len(parts)))[:-1])

    def _ranks(self, symbol: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return self._ranks_at(symbol, owner, np.arange(len(symbol)))

    def _ranks_at(self, symbol: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol with its right neighbour in the same part."""
        right = np.minimum(at + 1, len(symbol) - 1)
        pair = symbol[at] << 32 | symbol[right]
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        valid = (self.pairs[place] == pair) & (owner[at] == owner[right]) & (right > at)
        return np.where(valid, self.ranks[place], len(self.ranks))

    def encode(self, words: list[str]) -> list[bytes]:
        """Token ids of words (no white space inside) as little-endian
        unsigned 32-bit integers."""
        parts: dict[bytes, int] = {}
        plans: list[list[int]] = []  # part numbers; special tokens as -1 - id
        for word in words:
            plan = []
            for piece in self.special_part.split(word) if self.special_part and "<" in word else (word,):
                if piece in self.special:
                    plan.append(-1 - self.special[piece])
                else:
                    plan += [parts.setdefault(p.encode(), len(parts)) for p in self.split(self.normal(piece))]
            plans.append(plan)
        merged = [m.tobytes() for m in self.merge(list(parts))] if parts else []
        return [b"".join(merged[p] if p >= 0 else np.array([-1 - p], "<u4").tobytes() for p in plan) for plan in plans]


class LexiconEncoder:
    """Encodes and decodes texts: lexicon first, merging for unseen words.
    The words met first are also remembered by their text."""

    def __init__(self, lexicon: Lexicon, merger: Merger, remember: int = 250_000):
        self.lexicon, self.merger, self.remember = lexicon, merger, remember
        self.known: dict[str, bytes] = {}
        self.shown = [self.merger.tokens.get(i, "") for i in range(max(self.merger.tokens) + 1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [words_of(t) for t in texts]
        new = list(set().union(*split).difference(self.known))
        numbers = self.lexicon.find([w.encode("utf-8", "replace") for w in new]).tolist()
        found = {w: self.lexicon.ids(n) for w, n in zip(new, numbers) if n >= 0}
        unseen = [w for w, n in zip(new, numbers) if n < 0]
        found |= zip(unseen, self.merger.encode(unseen))
        if len(self.known) < self.remember:
            self.known |= found
            ids = self.known
        else:
            ids = Layered(self.known, found)
        return [b"".join(map(ids.__getitem__, s)) for s in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' texts joined by spaces, word ends and special tokens
        included, as the library does for a file without a decoder."""
        return " ".join(map(self.shown.__getitem__, np.frombuffer(ids, "<u4").tolist()))


# ---------------------------------------------------------------------------
# jobs


def frequent_words(docs: DataFrame, size: int = 65_536) -> DataFrame:
    """At most ``size`` words (word, n), with every word that makes up more
    than 2/size of the words of all texts.

    Each task counts all its words and passes on those that make up at least
    1/size of them, so what is shuffled is bounded per task.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        total = passed = 0
        for _, texts in text_slices(batches):
            for text in texts:
                words = words_of(text.decode("utf-8", "replace"))
                total += len(words)
                counts.update(words)
            if len(counts) > 6 * size:
                # Lower every count by one step; the words dropped were rare so far.
                passed += 1
                counts = Counter({w: n - 1 for w, n in counts.items() if n > 1})
        kept = [(w, n + passed) for w, n in counts.items() if (n + passed) * size >= total]
        yield pa.record_batch({"word": pa.array([w for w, _ in kept], pa.string()),
                               "n": pa.array([n for _, n in kept], pa.int64())})

    return (docs.select("text").mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(size))


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str,
                     lexicon_size: int = 65_536) -> DataFrame:
    """Encode whole texts (doc_id, text) and decode them again.

    Returns doc_id, ids (little-endian unsigned 32-bit integers) and decoded
    text, both equal to the tokenizers library's.  Null and empty texts give
    no ids and an empty text; repeated rows are encoded alike.  The driver
    compiles at most ``lexicon_size`` words and sends the file to the workers
    with the job's other files.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    words = [r.word for r in frequent_words(docs, lexicon_size).collect()]
    ids = Merger(tokenizer).encode(words)
    lexicon = Lexicon.compile({w.encode(): np.frombuffer(i, "<u4") for w, i in zip(words, ids)})
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".bin")
    os.close(handle)
    lexicon.save(path)
    spark.sparkContext.addFile(path)
    name, shared = os.path.basename(path), spark.sparkContext.broadcast(tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(("lexicon", name), lambda: LexiconEncoder(
            Lexicon.load(SparkFiles.get(name)), Merger(shared.value)))
        for rows, texts in text_slices(batches, max_bytes=2 << 20):
            ids = encoder.encode([t.decode("utf-8", "replace") for t in texts])
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "ids": pa.array(ids, pa.binary()),
                                   "decoded": pa.array(map(encoder.decode, ids), pa.string())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encoded, "doc_id long, ids binary, decoded string")


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    encoded = encode_documents(spark, table(spark, sf_dir, "documents"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
