"""Exact token ids at corpus scale: each distinct piece of text is encoded once.

Texts are cut where white space follows other characters.  Most pieces are a
word of plain letters, perhaps with signs behind it; their merges are made for
all words of a batch at once.  All others go to the tokenizers library.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa

from basketry.llm.byte_merges import LONGEST, ByteMerges, gathered

# Text between two places where white space follows other characters.  No
# supported tokenizer joins characters across such a place.  Control
# characters 1C to 1F are not white space to the tokenizers library.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

# Signs that every supported tokenizer cuts off after a letter.  Those that
# occur in the names of special tokens are left out.
SIGNS = b"!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"
OTHER, LETTER, SIGN, SPACE = range(4)
KINDS = np.zeros(256, np.uint8)
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[list(SIGNS)] = SIGN
KINDS[32] = SPACE
# In UTF-8 the letters from U+00C0 to U+00FF are this byte and one from 80 to BF.
LATIN, NO_LETTERS = 0xC3, (0x97, 0xB7)
FOLLOWS = np.zeros((4, 4), bool)
FOLLOWS[[SPACE, LETTER, LETTER, SIGN], [LETTER, LETTER, SIGN, SIGN]] = True


def _distinct(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ones of the byte strings that begin at ``starts`` (the end
    of all included): their bytes and starts, and the number of each string."""
    strings = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
        None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
    _, places, content = strings.dictionary.buffers()
    places = np.frombuffer(places, np.int32, len(strings.dictionary) + 1).astype(np.int64)
    content = np.frombuffer(content, np.uint8) if content and content.size else np.zeros(0, np.uint8)
    return content[:places[-1]], places, strings.indices.to_numpy(zero_copy_only=False)


class PieceEncoder:
    """Encodes texts with a tokenizers file.

    ``encode`` returns each text's ids as little-endian unsigned 32-bit
    integers, equal to what the library gives for the whole text without
    special tokens, truncation or padding.  Up to twice ``remember`` pieces
    that the library encoded are held: when the newer half is full it takes
    the place of the older, and pieces still in use move over.
    """

    def __init__(self, tokenizer_json: str, remember: int = 200_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keeps_space = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.lowers = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        self.remember = remember
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.merges: ByteMerges | None = None
        self.merges = self._tested_merges(tokenizer_json)

    def _tested_merges(self, tokenizer_json: str) -> ByteMerges | None:
        """The file's merges, if they give the library's ids for its own words."""
        model = json.loads(tokenizer_json)["model"]
        if model["type"] != "BPE" or len(model["vocab"]) > 1 << 16:
            return None
        try:
            self.merges = ByteMerges(tokenizer_json)
        except KeyError:  # not a byte-level vocabulary
            return None
        words = [w.replace("Ġ", " ").replace("</w>", "") + sign for w, sign in zip(list(model["vocab"])[::40], 400 * ["", "s,", "É"])]
        expected = [np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
        return self.merges if self.encode(words) == expected else None

    def _library_ids(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > self.remember:
            self.known, self.older = {}, self.known
        new = set(pieces).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((piece, self.older[piece]) for piece in again)
        rest = list(new.difference(again))
        found = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.known.update((piece, np.array(e.ids, "<u4").tobytes()) for piece, e in zip(rest, found))
        return [self.known[piece] for piece in pieces]

    def _cut(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' bytes, the starts of their pieces and the number of pieces of each text."""
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        ends = np.cumsum([len(t) for t in encoded])
        space = (data == 32) | ((data >= 9) & (data <= 13))
        first = np.zeros(len(data) + 1, bool)
        first[0] = first[ends] = True
        if self.keeps_space:  # white space belongs to what follows it
            first[1:-1] |= space[1:] & ~space[:-1]
        else:
            first[1:-1] |= space[:-1]
            ends = np.concatenate(([0], np.cumsum(~space)))[ends]
            first, data = np.concatenate((first[:-1][~space], [True])), data[~space]
        starts = np.flatnonzero(first)
        return data, starts, np.diff(np.searchsorted(starts, ends), prepend=0)

    def _plain(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The kinds of all bytes, and which pieces are plain words."""
        kinds = KINDS[data]
        latin = np.flatnonzero(data == LATIN)
        kinds[latin] = LETTER
        kinds[latin + 1] = np.where(np.isin(data[latin + 1], NO_LETTERS), OTHER, LETTER)
        fits = np.concatenate(([True], FOLLOWS[kinds[:-1], kinds[1:]]))
        begins, ends = kinds[starts[:-1]], kinds[starts[1:] - 1]
        fits[starts[:-1]] = (begins == LETTER) | (begins == SPACE)
        plain = np.logical_and.reduceat(fits, starts[:-1]) & ((ends == LETTER) | (ends == SIGN)) & (np.diff(starts) <= LONGEST)
        return kinds, plain

    def _ids(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different pieces in any order, and each piece's first place and number."""
        kinds, plain = self._plain(data, starts) if self.merges else (None, np.zeros(len(starts) - 1, bool))
        sizes, firsts = np.zeros(len(plain), np.int64), np.zeros(len(plain), np.int64)
        flat = np.zeros(0, np.uint32)
        if plain.any():
            lengths = np.diff(starts)
            mine = np.repeat(plain, lengths)
            words, kinds = data[mine], kinds[mine]
            if self.lowers:
                upper = (words >= 65) & (words <= 90)
                upper[1:] |= (words[:-1] == LATIN) & (words[1:] <= 0x9E)
                words = words + 32 * upper.astype(np.uint8)
            piece_starts = np.cumsum(lengths[plain]) - lengths[plain]
            begins = np.concatenate(([True], (kinds[1:] == SIGN) & (kinds[:-1] == LETTER)))
            begins[piece_starts] = True
            unit_starts = np.flatnonzero(begins)
            content, places, units = _distinct(words, np.concatenate((unit_starts, [len(words)])))
            ids, counts = self.merges.encode(content, places)
            flat = gathered(ids, (np.cumsum(counts) - counts)[units], counts[units])
            sizes[plain] = np.add.reduceat(counts[units], np.searchsorted(unit_starts, piece_starts))
            firsts[plain] = np.cumsum(sizes[plain]) - sizes[plain]
        odd = np.flatnonzero(~plain)
        content = data.tobytes()
        encoded = self._library_ids([content[a:b].decode("utf-8", "surrogatepass") for a, b in zip(starts[odd].tolist(), starts[odd + 1].tolist())])
        sizes[odd] = [len(e) // 4 for e in encoded]
        firsts[odd] = len(flat) + np.cumsum(sizes[odd]) - sizes[odd]
        return np.concatenate((flat, np.frombuffer(b"".join(encoded), "<u4"))), firsts, sizes

    def encode(self, texts: list[str]) -> list[bytes]:
        out = [b""] * len(texts)
        even = []
        for at, text in enumerate(texts):
            if not text.isascii() and WIDE_SPACE.search(text):
                out[at] = b"".join(self._library_ids(PIECE.findall(text)))
            elif text and not text.isspace() or self.keeps_space and text:
                even.append(at)
        if even:
            data, starts, counts = self._cut([texts[at] for at in even])
            content, places, pieces = _distinct(data, starts)
            ids, firsts, sizes = self._ids(content, places)
            ids = gathered(ids, firsts[pieces], sizes[pieces]).astype("<u4").tobytes()
            bounds = 4 * np.concatenate(([0], np.cumsum(sizes[pieces])))[np.concatenate(([0], np.cumsum(counts)))]
            for at, start, end in zip(even, bounds[:-1].tolist(), bounds[1:].tolist()):
                out[at] = ids[start:end]
        return out


class Layered(dict):
    """A batch's own pieces, with the remembered ones behind them."""

    def __init__(self, known: dict[str, bytes], own: dict[str, bytes]):
        super().__init__(own)
        self.known = known

    def __missing__(self, piece: str) -> bytes:
        return self.known[piece]
