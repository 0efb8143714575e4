"""Token ids of whole texts from a tokenizer that runs once per distinct piece of text.

A byte-pair tokenizer never merges across certain places in a text. Between two of them,
equal strings have equal ids, so a task asks the tokenizer only for strings that it has not
seen yet and gathers the ids of all others with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from stakelens.llm.words import ranges, span_codes, text_steps

#: Ids kept by one worker before it starts over; 4 bytes each.
_MOST_IDS = 12_000_000


class PieceCache:
    """Ids of the strings seen so far, by the hash of their code points."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._codes = np.empty(0, np.uint64)
        self._begin, self._count = np.empty(0, np.int64), np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def ids(self, text: str, points: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the strings text[start:end] one after the other, and how many each has."""
        codes, example, which = np.unique(span_codes(points, start, end), return_index=True, return_inverse=True)
        if len(self._ids) > _MOST_IDS:
            self._clear()
        at = np.searchsorted(self._codes, codes)
        known = np.zeros(len(codes), bool)
        inside = at < len(self._codes)
        known[inside] = self._codes[at[inside]] == codes[inside]
        new = np.flatnonzero(~known)
        if len(new):
            found = self._encode([text[a:b] for a, b in zip(start[example[new]].tolist(), end[example[new]].tolist(), strict=True)])
            count = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(count.sum()))
            begin = len(self._ids) + np.cumsum(count) - count
            self._codes = np.insert(self._codes, at[new], codes[new])
            self._begin = np.insert(self._begin, at[new], begin)
            self._count = np.insert(self._count, at[new], count)
            self._ids = np.concatenate([self._ids, flat])
            at = np.searchsorted(self._codes, codes)
        slot = at[which]
        return self._ids[ranges(self._begin[slot], self._count[slot])], self._count[slot]


def joined_texts(batches: Iterable[pa.RecordBatch], before: str = "", after: str = "") -> Iterator[tuple]:
    """Texts of some rows as one string with marks around each: rows, the string, its code
    points, and the place of each text's first mark (one more than rows)."""
    for step in text_steps(batches):
        body, offsets = step.data.tobytes(), step.offsets.tolist()
        texts = [before + body[a:b].decode() + after for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        text = "".join(texts)
        first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        yield step, text, np.frombuffer(text.encode("utf-32-le"), np.uint32), first
