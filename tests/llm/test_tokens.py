"""Encoding, packing and token files against the tokenizers library."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketry.llm import lexicon_bpe, packing, token_files
from basketry.llm.encoding import PieceEncoder
from basketry.llm.token_files import WaveletMatrix

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts with everything that makes tokenizers differ.
ODD_TEXTS = [None, "", "  ", "a\x1c!! !\x1c!", "x  <|endoftext|> y", "<|endoftext|>", "  a\n\n b\t", "İSTANBUL ΣΑΣ ǅ é",
             "x　 don't 12345 ½ 漢字 🎉🎉 ﻿​ a\u0085b c ́x", "it's I'LL <|ENDOFTEXT|> a<|startoftext|>b\r\n",
             "word word, word. word.. Word.", "\x00\x01", "ha" * 3000, "one two three " * 1500]


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    spans = ((32, 127), (160, 0x600), (0x1E00, 0x3100), (0x1F300, 0x1F700), (0, 33))
    return ["".join(chr(rng.randrange(*rng.choice(spans))) for _ in range(30)) for _ in range(n)]


def expected_ids(file: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids


def frame(spark, texts):
    rows = [(i, t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)


@pytest.mark.parametrize("file", [WORD_FILE, BYTE_FILE])
@pytest.mark.parametrize("remember", [300_000, 0])
def test_piece_encoder_equals_library(file, remember):
    with open(file, encoding="utf-8") as f:
        encoder = PieceEncoder(f.read(), remember)
    texts = [t or "" for t in ODD_TEXTS] + random_texts(300)
    expected = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == expected
    assert encoder.encode(texts) == expected


def test_lexicon_finds_exactly_its_words(tmp_path):
    words = {w.encode(): np.arange(len(w)) for w in ("tap", "taps", "top", "tops", "stop", "é", "zebra")}
    built = lexicon_bpe.Lexicon.compile(words)
    built.save(str(tmp_path / "words.bin"))
    lexicon = lexicon_bpe.Lexicon.load(str(tmp_path / "words.bin"))
    asked = [*words, b"", b"ta", b"tapss", b"x"]
    found = lexicon.find(asked).tolist()
    assert [n >= 0 for n in found] == [True] * 7 + [False] * 4
    assert all(np.array_equal(np.frombuffer(lexicon.ids(n), "<u4"), words[w]) for n, w in zip(found, words))
    # "ap", "op" and their plurals share their ends.
    assert len(lexicon.arrays["edges"]) < sum(map(len, words))
    assert lexicon_bpe.Lexicon.compile({}).find([b"a"]).tolist() == [-1]


def test_encode_and_decode_equal_library(spark):
    texts = ODD_TEXTS + random_texts(300)
    library = Tokenizer.from_file(WORD_FILE)
    rows = lexicon_bpe.encode_documents(spark, frame(spark, texts), WORD_FILE, lexicon_size=50).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def fewest(sizes: list[int], capacity: int) -> int:
    """Fewest sequences by trying all packings."""
    best = len(sizes)

    def place(i: int, loads: list[int]) -> None:
        nonlocal best
        if len(loads) >= best:
            return
        if i == len(sizes):
            best = len(loads)
            return
        for j in {load: j for j, load in enumerate(loads) if load + sizes[i] <= capacity}.values():
            place(i + 1, loads[:j] + [loads[j] + sizes[i]] + loads[j + 1:])
        place(i + 1, loads + [sizes[i]])

    sizes = sorted(sizes, reverse=True)
    place(0, [])
    return best


def test_plans_are_valid_and_near_the_best():
    rng, extra = random.Random(3), 0
    for _ in range(150):
        capacity = rng.randint(5, 30)
        sizes = [rng.randint(1, capacity) for _ in range(8)]
        runs, n = packing.plan_sequences(Counter(sizes), capacity)
        held, placed = defaultdict(list), Counter()
        for r in runs:
            assert r.rank == placed[r.length]
            placed[r.length] += r.pieces
            for i in range(r.pieces):
                held[r.first + i // r.each].append((r.offset + i % r.each * r.length, r.length))
        assert placed == Counter(sizes) and len(held) == n
        for pieces in held.values():
            ends = 0
            for offset, length in sorted(pieces):
                assert offset == ends
                ends += length
            assert ends <= capacity
        extra += n - fewest(sizes, capacity)
    assert extra <= 3


def test_packed_documents(spark):
    packed = packing.pack_documents(spark, frame(spark, ODD_TEXTS + ["same text"] * 40), WORD_FILE).toPandas()
    assert (packed.groupby("sequence_id").length.sum() <= 2048).all()
    ordered = packed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert packed.sequence_id.nunique() <= math.ceil(packed.length.sum() / 2048) + 1
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = np.array(expected_ids(WORD_FILE, text) + [0], "<u4")
        own = packed[packed.doc_id == doc_id].sort_values("piece")
        assert own.start.tolist() == list(range(0, len(ids), 2048))
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + 2048].tobytes()) for a in own.start]
    assert packing.pack_documents(spark, frame(spark, ["a"]).limit(0), WORD_FILE).count() == 0


@pytest.mark.parametrize("size", [0, 1, 7, 511, 512, 513, 3000])
def test_wavelet_matrix(size):
    values = np.random.default_rng(size).integers(0, 9, size).astype(np.uint16)
    matrix = WaveletMatrix.build(values)
    assert np.array_equal(matrix.values(), values) and matrix.count(10) == 0
    for at in range(0, size, max(1, size // 20)):
        value = int(values[at])
        places = np.flatnonzero(values == value)
        assert matrix.access(at) == value
        assert matrix.count(value) == len(places) and matrix.count(value, at) == (places < at).sum()
        assert matrix.locate(value, len(places) // 2) == places[len(places) // 2]
    with pytest.raises(IndexError):
        matrix.locate(10, 0)


def test_token_files_round_trip(spark):
    docs = frame(spark, ODD_TEXTS)
    folder = token_files.write_token_files(spark, docs, BYTE_FILE, shard_tokens=100)
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    start = 0
    assert len(rows) == len(ODD_TEXTS)
    for r, text in zip(rows, ODD_TEXTS):
        ids = np.array(expected_ids(BYTE_FILE, text) + [2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(spark, docs.limit(0), BYTE_FILE)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_plain_words_never_reach_the_library():
    for file in (WORD_FILE, BYTE_FILE):
        with open(file, encoding="utf-8") as f:
            encoder = PieceEncoder(f.read())
        encoder.known, texts = {}, [" straightforwardly ÉTÉ über, naïveté... (Ça) Xylophones!", "a" * 48 + " " + "b" * 49]
        expected = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert encoder.encode(texts) == expected
        assert {piece.strip() for piece in encoder.known} == {"(Ça)", "b" * 49}


def test_wavelet_matrix_holds_ids_beyond_sixteen_bits():
    values = np.array([70_000, 1, 65_536, 70_000, 200_000, 0], np.uint32)
    matrix = WaveletMatrix.build(values)
    assert matrix.values().tolist() == [matrix.access(i) for i in range(6)] == values.tolist()
    assert (matrix.count(70_000), matrix.count(4_464), matrix.count(1 << 20), matrix.locate(70_000, 1)) == (2, 0, 0, 3)
