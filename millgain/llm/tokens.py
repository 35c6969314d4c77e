"""Token ids of whole texts, with a memory of word parts.

Some tokenizers drop white space and treat letters, digits and punctuation
apart. For those, a text's ids are the ids of its word parts in a row, and most
parts have been seen before. :class:`Encoder` splits texts with array code,
looks the parts up in a hash table and asks the tokenizers library only for new
ones. For any other tokenizer it encodes the texts as they are. Either way the
ids are those that the library gives for the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from millgain.llm.buffers import RollingHash

#: Word parts whose ids a process remembers, at most; then the memory starts anew.
REMEMBERED = 1 << 19

#: Bytes encoded at once, up to the next space; so few bytes have fewer word parts than are remembered.
CHUNK = 1 << 20

_LETTER, _DIGIT, _MARK, _SPACE, _OTHER = range(5)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[33:127] = _MARK
_CLASS[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), *range(0xC3, 0xCA)]] = _LETTER
_CLASS[48:58] = _DIGIT
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
# An apostrophe can start a contraction, so words with one stay whole.
_CLASS[ord("'")] = _OTHER

#: Two signs among the Latin letters, and the capital I with a dot, which lowers to a letter and a mark.
_NOT_LETTERS = (0xC397, 0xC3B7, 0xC4B0)

_PROBES = ("ab", "Ab", "x", "7", ".", "!?", "été")


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes UTF-8 texts to unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        one = {p: self._library_ids(p) for p in _PROBES}
        self.by_part = (self._library_ids(" \n".join(_PROBES) + "  ") == [i for p in _PROBES for i in one[p]]
                        and self._library_ids("ab.7!?x") == [i for p in ("ab", ".", "7", "!?", "x") for i in one[p]])
        self.folds_case = one["ab"] == one["Ab"]
        self.plain_model = one["ab"] == [t.id for t in self.tokenizer.model.tokenize("ab")]
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.known = 0
        self.keys = np.zeros(4 * REMEMBERED, np.uint64)
        self.slot_part = np.zeros(4 * REMEMBERED, np.int32)
        self.first = np.zeros(REMEMBERED + 1, np.int64)
        self.ids = np.zeros(8 * REMEMBERED, np.uint32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each remembered part, or -1."""
        out = np.full(len(hashes), -1, np.int64)
        live, last = np.arange(len(hashes)), np.uint64(len(self.keys) - 1)
        slot = (hashes & last).astype(np.int64)
        while len(live):
            key = self.keys[slot]
            hit = key == hashes[live]
            out[live[hit]] = self.slot_part[slot[hit]]
            going = ~hit & (key != 0)
            live, slot = live[going], (slot[going] + 1) & int(last)
        return out

    def _remember(self, hashes: np.ndarray, parts: list[bytes]) -> None:
        found = []
        for part in parts:
            if self.plain_model and part.isalpha() and (part.islower() or not self.folds_case):
                found.append([t.id for t in self.tokenizer.model.tokenize(part.decode())])
            else:
                found.append(self._library_ids(part.decode()))
        ends = self.first[self.known] + np.cumsum([len(f) for f in found])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), int(ends[-1])), np.uint32)])
        self.ids[self.first[self.known]: ends[-1]] = np.fromiter((i for f in found for i in f), np.uint32)
        self.first[self.known + 1: self.known + 1 + len(parts)] = ends
        left, number = hashes, np.arange(self.known, self.known + len(parts))
        slot = (left & np.uint64(len(self.keys) - 1)).astype(np.int64)
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = left[free]
            placed = self.keys[slot] == left
            self.slot_part[slot[placed]] = number[placed]
            left, number, slot = left[~placed], number[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)
        self.known += len(parts)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts in ``data`` in a row, and each text's first place among them (with a final count)."""
        if not self.by_part:
            raw = data.tobytes()
            found = [e.ids for e in self.tokenizer.encode_batch(
                [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])], add_special_tokens=False)]
            ends = np.cumsum([0, *map(len, found)])
            return np.fromiter((i for f in found for i in f), np.uint32, int(ends[-1])), ends
        if len(data) > CHUNK:
            ids, at, first = [], np.zeros(len(offsets), np.int64), 0
            while first < len(data):
                last = min(first + CHUNK, len(data))
                while last < len(data) and _CLASS[data[last]] != _SPACE:
                    last += 1
                some, before = self._encode_parts(data[first:last], np.clip(offsets - first, 0, last - first))
                ids.append(some)
                at, first = at + before, last
            return np.concatenate(ids), at
        return self._encode_parts(data, offsets)

    def _encode_parts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, data = self._parts(data, offsets)
        hashes = RollingHash(data).of(starts, ends) | np.uint64(1)
        number = self._find(hashes)
        missing = np.flatnonzero(number < 0)
        if len(missing):
            new, at = np.unique(hashes[missing], return_index=True)
            if self.known + len(new) > REMEMBERED:
                self._forget()
                new, at = np.unique(hashes, return_index=True)
                missing = np.arange(len(hashes))
            raw = data.tobytes()
            self._remember(new, [raw[a:b] for a, b in zip(starts[missing[at]].tolist(), ends[missing[at]].tolist())])
            number = self._find(hashes)
        counts = self.first[number + 1] - self.first[number]
        place = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(place[-1]) + np.repeat(self.first[number] - place[:-1], counts)]
        return ids, place[np.searchsorted(starts, offsets)]

    def _parts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte and end of each word part, and the bytes with A-Z lowered where case does not count.

        Words with an apostrophe, a special token or characters beyond the Latin letters stay whole.
        """
        if not len(data):
            return offsets[:0], offsets[:0], data
        kind, raw = _CLASS[data], data.tobytes()
        lead = np.flatnonzero((data[:-1] == 0xC3) | (data[:-1] == 0xC4))
        kind[lead[np.isin(data[lead].astype(np.int64) * 256 + data[lead + 1], _NOT_LETTERS)]] = _OTHER
        for special in self.specials:
            at = raw.find(special)
            while at >= 0:
                kind[at] = _OTHER
                at = raw.find(special, at + 1)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        edge[1:-1] |= (kind[1:] == _SPACE) != (kind[:-1] == _SPACE)
        whole = np.flatnonzero(kind == _OTHER)
        if len(whole):
            words = np.flatnonzero(edge)
            inside = np.unique(np.searchsorted(words, whole, side="right"))
            for a, b in zip(words[inside - 1].tolist(), words[inside].tolist()):
                kind[a:b] = _OTHER
        edge[1:-1] |= kind[1:] != kind[:-1]
        cuts = np.flatnonzero(edge)
        used = kind[cuts[:-1]] != _SPACE
        if self.folds_case:
            data = np.where((data >= 65) & (data <= 90) & (kind == _LETTER), data | 32, data)
        return cuts[:-1][used], cuts[1:][used], data


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file; its memory lasts over tasks."""
    return Encoder(path)
