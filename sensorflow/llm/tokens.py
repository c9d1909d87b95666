"""Encoding of many texts by a tokenizer whose pieces never span white space.

Text is cut into units at places where the tokenizer always begins a new piece.  Each
distinct unit is encoded once by the ``tokenizers`` library and remembered, and the ids
of a whole slice of texts are gathered by numpy.  Natural text repeats its words, so most
of the merging is done once per Python worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

from sensorflow.llm.text import LOWER, SEPARATOR, ragged, span_hashes

#: Distinct units a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 1_500_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others, in order, are written as
    the characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) if b in printable else chr(256 + hidden.index(b)) for b in range(256)}


_CHARACTERS = byte_characters()


def cut_units(data: np.ndarray, bounds: np.ndarray, spaces: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, firsts)``: units of texts; text i has units ``firsts[i]:firsts[i + 1]``.

    A unit begins at a word, or with ``spaces`` at the white space before it, and again
    where a letter is followed by an ASCII sign or digit.
    """
    gap = SEPARATOR[data]
    letter = _LETTER[data]
    # Two-byte letters U+00C0 to U+00FF but for the signs U+00D7 and U+00F7.
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    start = np.zeros(len(data), dtype=bool)
    start[1:] = letter[:-1] & ~letter[1:] & ~gap[1:] & (data[1:] < 128)
    inner = bounds[bounds < len(data)]
    if spaces:
        start[1:] |= gap[1:] & ~gap[:-1]
        start[inner] = True
        starts = np.flatnonzero(start)
        return starts, np.append(starts[1:], len(data)) if len(starts) else starts, np.searchsorted(starts, bounds)
    start[1:] |= gap[:-1]
    start[inner] = True
    start &= ~gap
    starts = np.flatnonzero(start)
    stop = np.ones(len(data), dtype=bool)
    stop[:-1] = start[1:] | gap[1:]
    stop[bounds[(bounds > 0)] - 1] = True
    return starts, np.flatnonzero(stop & ~gap) + 1, np.searchsorted(starts, bounds)


class UnitEncoder:
    """Token ids of units, found by the hash of their bytes in an open-addressed table.

    ``lower``: the tokenizer lower-cases its input.  ``word_end``: what it appends to the
    last character of a word, as its vocabulary knows.
    """

    def __init__(self, tokenizer: Tokenizer, lower: bool = False, remembered: int = REMEMBERED):
        tokenizer.encode_special_tokens = True
        self.whole = tokenizer
        self.bare = Tokenizer(tokenizer.model)  # for single pieces already written in byte characters
        self.lower, self.remembered = lower, remembered
        self._forget()

    def _forget(self) -> None:
        size = 1 << (2 * self.remembered).bit_length()
        self.count = 0
        self.keys = np.zeros(size, np.uint64)
        self.slots = np.zeros(size, np.int32)
        self.firsts = np.zeros(1 << 16, np.int64)  # slot i has ids firsts[i]:firsts[i + 1]
        self.ids = np.zeros(1 << 18, np.int32)
        self.open_ended = np.zeros(1 << 16, bool)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        at = (hashes & mask).astype(np.int64)
        held = self.keys[at]
        found = np.where(held == hashes, self.slots[at], -1)
        rest = np.flatnonzero((held != hashes) & (held != 0))
        while len(rest):
            at[rest] = (at[rest] + 1) & int(mask)
            held = self.keys[at[rest]]
            hit = held == hashes[rest]
            found[rest[hit]] = self.slots[at[rest[hit]]]
            rest = rest[~hit & (held != 0)]
        return found

    def _store(self, hashes: np.ndarray, slots: np.ndarray) -> None:
        mask = len(self.keys) - 1
        at = (hashes & np.uint64(mask)).astype(np.int64)
        while len(hashes):
            free = self.keys[at] == 0
            self.keys[at[free]] = hashes[free]
            won = free & (self.keys[at] == hashes)
            self.slots[at[won]] = slots[won]
            hashes, slots, at = hashes[~won], slots[~won], (at[~won] + 1) & mask

    @staticmethod
    def _room(array: np.ndarray, size: int) -> np.ndarray:
        return array if size <= len(array) else np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])

    def _written(self, unit: str) -> str | None:
        """A unit that is one piece for certain, in byte characters."""
        word = unit[1:] if unit[0] == " " else unit
        if not word.isalpha():
            return None
        if word.isascii():
            return unit if unit is word else _CHARACTERS[32] + word
        if max(word) > "\xff":
            return None
        return "".join(map(_CHARACTERS.__getitem__, (unit.lower() if self.lower else unit).encode()))

    def _coded(self, units: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(rows, ids, counts)`` of all units in portions, those that are single pieces first."""
        pieces = [self._written(u) for u in units]
        for coder, rows in ((self.bare, [i for i, p in enumerate(pieces) if p]), (self.whole, [i for i, p in enumerate(pieces) if not p])):
            for k in range(0, len(rows), 2048):
                part = rows[k : k + 2048]
                coded = coder.encode([pieces[i] or units[i] for i in part], is_pretokenized=True, add_special_tokens=False)
                ids = np.asarray(coded.ids, np.int32)
                counts = np.bincount(np.asarray(coded.word_ids, np.int64), minlength=len(part)) if len(ids) else np.zeros(len(part), np.int64)
                yield np.asarray(part), ids, counts

    def _add(self, hashes: np.ndarray, units: list[str]) -> None:
        for rows, ids, counts in self._coded(units):
            slot, begin = self.count, int(self.firsts[self.count])
            self.firsts = self._room(self.firsts, slot + len(rows) + 1)
            self.firsts[slot + 1 : slot + len(rows) + 1] = begin + np.cumsum(counts)
            self.ids = self._room(self.ids, begin + len(ids))
            self.ids[begin : begin + len(ids)] = ids
            self.open_ended = self._room(self.open_ended, slot + len(rows))
            self.open_ended[slot : slot + len(rows)] = [units[i][-1].isspace() and units[i][-1] > " " for i in rows]
            self._store(hashes[rows], np.arange(slot, slot + len(rows), dtype=np.int32))
            self.count += len(rows)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(ids, counts, open_ended)`` of units, the last two for each unit.

        An open-ended unit ends in white space outside ASCII, so that its tokens may
        depend on the next unit.
        """
        if self.lower:
            data = LOWER[data]
        if self.count > self.remembered:
            self._forget()
        hashes = span_hashes(data, starts, ends) | np.uint64(1)
        slots = self._find(hashes)
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            new, at = np.unique(hashes[missing], return_index=True)
            raw = data.tobytes()
            while 2 * (self.count + len(new)) > len(self.keys):
                self.remembered *= 2
                self._forget()
                return self.encode(data, starts, ends)
            self._add(new, [raw[b:e].decode("utf-8") for b, e in zip(starts[missing[at]].tolist(), ends[missing[at]].tolist())])
            slots[missing] = self._find(hashes[missing])
        counts = self.firsts[slots + 1] - self.firsts[slots]
        return self.ids[ragged(self.firsts[slots], counts)], counts, self.open_ended[slots]
