"""Words, shingles and span codes of whole text columns, computed on Arrow buffers.

Functions here take the bytes of many texts at once and work with numpy on the
concatenated buffer, so a task handles a few megabytes per step whatever the number or
length of its texts. A NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text handled in one step; a longer single text makes a step of its own.
STEP_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

#: A-Z to a-z, everything else as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(excluded: Iterable[int]) -> np.ndarray:
    """Lookup table of the bytes that belong to a word: all but the excluded ones."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


#: Words parted by ASCII white space only.
SPACED = byte_class([0x20, *range(0x09, 0x0E)])
#: Words of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_class([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


class Texts(NamedTuple):
    """The texts of some rows: their bytes and where each begins (one offset more than rows)."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte span and code of each word, and the first word of each text (one more than texts)."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def text_steps(batches: Iterable[pa.RecordBatch], column: str = "text", step_bytes: int = STEP_BYTES) -> Iterator[Texts]:
    """Cut record batches into steps of whole rows with a bounded number of text bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column)
        text = text.cast(pa.large_string()) if text.null_count == 0 else text.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1, text.offset * 8)
        body = text.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
        begin = 0
        while begin < len(text):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + step_bytes, "right")) - 1)
            yield Texts(batch.slice(begin, end - begin), data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin])
            begin = end


def keep_texts(docs: DataFrame, wanted: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The rows whose text is wanted, with all their columns and without a shuffle."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_steps(batches):
            yield texts.rows.filter(pa.array(wanted(texts), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def _powers(base: int) -> tuple[np.ndarray, int]:
    """The first powers of an odd number modulo 2**64, and the next one."""
    steps = np.full(_POWER_BLOCK, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps), pow(base, _POWER_BLOCK, 2**64)


_POWER_BLOCK = 1 << 14
_UP, _DOWN = _powers(_MULTIPLIER), _powers(pow(_MULTIPLIER, -1, 2**64))


def _powers_at(table: tuple[np.ndarray, int], at: np.ndarray) -> np.ndarray:
    """Powers with any exponents, from the small table and one factor for each of its lengths."""
    low, jump = table
    steps = np.full(int(at.max(initial=0)) // _POWER_BLOCK + 1, jump, dtype=np.uint64)
    steps[0] = 1
    return low[at % _POWER_BLOCK] * np.multiply.accumulate(steps)[at // _POWER_BLOCK]


def mixed(code: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over all 64 bits."""
    code = code ^ (code >> np.uint64(30))
    code *= np.uint64(0xBF58476D1CE4E5B9)
    code ^= code >> np.uint64(27)
    code *= np.uint64(0x94D049BB133111EB)
    code ^= code >> np.uint64(31)
    return code


def span_codes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit code of the content of each span [start, end), wherever the span stands.

    ``values`` holds bytes or code points. Sums of value codes times powers of one odd
    number give every span's code from two running totals.
    """
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    jump = np.uint64(1)
    for begin in range(0, len(values), _POWER_BLOCK):
        part = values[begin : begin + _POWER_BLOCK]
        codes = _BYTE_CODES[part] if part.dtype == np.uint8 else mixed(part.astype(np.uint64) + np.uint64(1))
        codes *= _UP[0][: len(part)] * jump
        np.cumsum(codes, out=total[begin + 1 : begin + 1 + len(part)])
        total[begin + 1 : begin + 1 + len(part)] += total[begin]
        jump = np.uint64(int(jump) * _UP[1] % 2**64)
    return mixed((total[end] - total[start]) * _powers_at(_DOWN, start))


def words_of(texts: Texts, letters: np.ndarray, lower: bool = True) -> Words:
    """All words of the texts: maximal runs of ``letters`` bytes within one text."""
    data, offsets = LOWER[texts.data] if lower else texts.data, texts.offsets
    inside = letters[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, span_codes(data, start, end), np.searchsorted(start, offsets))


def row_of(first: np.ndarray) -> np.ndarray:
    """The text of every item, from the first item of each text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of ``width`` consecutive words per text, sorted within the text.

    A text with fewer words has its whole sequence as its one shingle; one without words
    has none. Returns the codes and the first code of each text.
    """
    counts = np.diff(words.first)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    row = row_of(first)
    at = words.first[:-1][row] + np.arange(first[-1]) - first[:-1][row]
    code = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([words.code, np.zeros(width, np.uint64)])
    for k in range(width):
        code = code * np.uint64(_MULTIPLIER) + np.where(k < counts[row], padded[at + k], np.uint64(0))
    code = mixed(code)
    sets = [np.unique(code[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else code), np.concatenate([[0], np.cumsum(sizes)])


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Concatenated ranges start[i], start[i] + 1, ... of count[i] numbers each."""
    total = np.cumsum(count)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(start - total + count, count)
