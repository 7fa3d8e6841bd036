"""Words of many texts at once, as positions and 64-bit hashes in numpy arrays.

An Arrow string column stores its texts end to end in one byte buffer. Finding words in
that buffer costs a few array operations for a whole batch, whatever the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)

# Bytes that can stand in a word. White space is space, tab, line feed, vertical tab, form
# feed and carriage return; every byte of a non-ASCII character belongs to a word.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values *= _MULTIPLIER
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    return values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts (and the last ends).

    NULL counts as the empty text.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


@dataclass
class Words:
    """The words of a batch of texts in reading order."""

    data: np.ndarray      # the bytes searched
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    first: np.ndarray     # per text its first word; the last entry is the number of words

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.start, self.end, seed)

    def room(self) -> np.ndarray:
        """How many words each word's text still has from there on."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.start))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hashes of byte spans, read eight bytes at a time; spans may overlap."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = end - start
    out = (left + seed * 2**32).astype(np.uint64) * _MULTIPLIER
    rows, at = slice(None), start
    while len(at):
        part = eights[at] & _LOW_BYTES[np.minimum(left, 8)]
        out[rows] = mix(out[rows] ^ part)
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def find_words(column: pa.Array, inside: np.ndarray = SPACED, lower: bool = False) -> Words:
    """All maximal runs of the bytes marked in `inside`; they never cross texts.

    With `lower`, A-Z count as a-z. Texts without a word, and NULL, have none.
    """
    data, offsets = text_bytes(column)
    if lower:
        data = _look_up(LOWER, data)
    mask = _look_up(inside.view(np.uint8), data).view(bool)
    texts = offsets[:-1][np.diff(offsets) > 0]
    change = np.empty(len(mask), dtype=bool)
    np.not_equal(mask[1:], mask[:-1], out=change[1:])
    change[texts] = False
    edges = np.flatnonzero(change)
    opens = mask[edges]
    start = np.sort(np.concatenate((edges[opens], texts[mask[texts]])), kind="stable")
    end = np.sort(np.concatenate((edges[~opens], _ends(mask, texts))), kind="stable")
    return Words(data, start, end, np.searchsorted(start, offsets))


def _look_up(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``table[data]`` for bytes, without an index array of eight times their size."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), dtype=np.uint8)


def _ends(mask: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Ends of the texts whose last byte stands in a word."""
    ends = np.concatenate((texts[1:], [len(mask)])) if len(texts) else texts
    return ends[mask[ends - 1]]


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the `n` consecutive words from each word on, read past the end of its text.

    Use :meth:`Words.room` to tell which runs stay inside their text.
    """
    padded = np.concatenate((hashes, np.zeros(n - 1, dtype=np.uint64)))
    out = hashes
    for k in range(1, n):
        out = out * _MULTIPLIER + padded[k:k + len(hashes)]
    return mix(out)


def occurrence(keys: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key whether its text holds it more than once, and whether it does so earlier."""
    scoped = mix(keys + mix(text_of.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(scoped, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = scoped[order[1:]] == scoped[order[:-1]]
    several, later = np.empty(len(keys), dtype=bool), np.empty(len(keys), dtype=bool)
    several[order] = same[:-1] | same[1:]
    later[order] = same[:-1]
    return several, later


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `values` between each two neighbouring `bounds`."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Place of each value in the sorted `ordered`, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[place] == values, place, -1)


def small_batches(batches: Iterator[pa.RecordBatch], *text_columns: str, size: int = 4_000_000,
                  rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each has about `size` bytes of text, or one longer row."""
    for batch in batches:
        total = np.zeros(batch.num_rows + 1, dtype=np.int64)
        for name in text_columns:
            total += text_bytes(batch.column(name))[1]
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(total, total[begin] + size, side="right")) - 1
            end = min(max(end, begin + 1), begin + rows, batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end
