"""Find passages of evaluation texts inside training documents with suffix arrays.

Each task builds, for every few megabytes of its documents, the sorted array of word
suffixes that could open a match, and binary-searches every suffix of the evaluation
texts in it. That gives all occurrences of each ten-word window with their places, from
which the longest verbatim match of each document is extended. Documents are only read,
never shuffled, so the cost grows with their volume alone.

Defined cases: a NULL or empty document has no words and is clean; an evaluation text
with fewer words than a window counts as one window; one without words matches nothing;
repeated evaluation texts are each reported; one without ``item_id`` counts like any other,
but has no name to report. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.words import ALPHANUMERIC, Texts, Words, keep_texts, ranges, row_of, text_steps, words_of

WINDOW_WORDS = 10
#: Largest total size of the evaluation texts, which every task holds in memory.
MOST_ITEM_BYTES = 256 << 20

_SCHEMA = (
    "doc_id long, n_words long, n_hit long, items array<long>, longest_words long, longest_item long, longest_at long"
)


class Items(NamedTuple):
    """Evaluation texts as word numbers, with one entry per distinct window."""

    names: np.ndarray  # id of each text
    named: np.ndarray  # whether the text has an id
    vocabulary: np.ndarray  # sorted word codes; a word's number is its place plus one
    words: np.ndarray  # word numbers of all texts, each text followed by a zero
    text: np.ndarray  # the text of each place in ``words``
    windows: np.ndarray  # distinct windows, one row of ``width`` word numbers, zero padded
    lengths: np.ndarray  # words in each distinct window
    place: np.ndarray  # places in ``words`` where windows begin, ordered by window
    first: np.ndarray  # first of these places for each window (one more than windows)


def index_items(rows: Iterable[tuple[int | None, str | None]], width: int = WINDOW_WORDS) -> Items:
    """Number the words of the evaluation texts and list their distinct windows."""
    rows = [(i, t or "") for i, t in rows]
    batch = pa.RecordBatch.from_arrays([pa.array([t for _, t in rows], pa.string())], ["text"])
    found = [words_of(step, ALPHANUMERIC) for step in text_steps([batch])]
    counts = np.concatenate([np.diff(w.first) for w in found]) if found else np.empty(0, np.int64)
    codes = np.concatenate([w.code for w in found]) if found else np.empty(0, np.uint64)
    vocabulary, number = np.unique(codes, return_inverse=True)
    text = np.repeat(np.arange(len(rows)), counts + 1)
    words = np.zeros(len(text) + width, dtype=np.int64)
    begin = np.concatenate([[0], np.cumsum(counts + 1)])[:-1].astype(np.int64)
    words[ranges(begin, counts)] = number + 1
    starts = ranges(begin, np.where(counts >= width, counts - width + 1, np.minimum(counts, 1)))
    spans = words[starts[:, None] + np.arange(width)]
    spans[np.cumsum(spans == 0, axis=1) > 0] = 0
    windows, which = np.unique(spans, axis=0, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    first = np.searchsorted(which.ravel()[order], np.arange(len(windows) + 1))
    names = np.array([int(i or 0) for i, _ in rows], dtype=np.int64)
    named = np.array([i is not None for i, _ in rows], dtype=bool)
    return Items(names, named, vocabulary, words, text, windows, (windows > 0).sum(axis=1), starts[order], first)


def _packed(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Rows of word numbers as few 64-bit keys that sort in the same order."""
    each = 63 // bits
    keys = []
    for at in range(0, numbers.shape[1], each):
        key = np.zeros(len(numbers), dtype=np.int64)
        for k in range(at, at + each):
            key = (key << bits) | (numbers[:, k] if k < numbers.shape[1] else 0)
        keys.append(key)
    return keys


def _lower_bound(array: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """First place in the sorted keys at or (``after``) behind each wanted key."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(array[0]), np.int64)
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(array[0]) - 1)
        less, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for have, want in zip(array, wanted, strict=True):
            less |= equal & (have[middle] < want)
            equal &= have[middle] == want
        go = less | equal if after else less
        low, high = np.where(open_ & go, middle + 1, low), np.where(open_ & ~go, middle, high)
    return low


def find_windows(words: Words, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence of a window: its place among the words, and the window; the words' numbers."""
    number = np.zeros(len(words.code) + 1, dtype=np.int64)
    if not len(items.windows) or not len(words.code):
        return np.empty(0, np.int64), np.empty(0, np.int64), number
    at = np.minimum(np.searchsorted(items.vocabulary, words.code), len(items.vocabulary) - 1)
    number[:-1] = np.where(items.vocabulary[at] == words.code, at + 1, 0)
    # Words from each place on that evaluation texts use, up to the end of the document.
    width = items.windows.shape[1]
    ends = np.where(number[:-1] == 0, np.arange(len(words.code)), len(words.code))
    ends = np.minimum.accumulate(ends[::-1])[::-1]
    run = np.minimum(ends, np.repeat(words.first[1:], np.diff(words.first))) - np.arange(len(words.code))
    suffix = np.flatnonzero(run >= items.lengths.min())
    if not len(suffix):
        return np.empty(0, np.int64), np.empty(0, np.int64), number
    padded = np.concatenate([number, np.zeros(width, np.int64)])
    bits = max(1, int(len(items.vocabulary)).bit_length())
    spans = padded[suffix[:, None] + np.arange(width)]
    spans[np.arange(width) >= run[suffix][:, None]] = 0
    keys = _packed(spans, bits)
    order = np.lexsort(keys[::-1])
    array = [k[order] for k in keys]
    top = np.where(np.arange(width) < items.lengths[:, None], items.windows, (1 << bits) - 1)
    low = _lower_bound(array, _packed(items.windows, bits), after=False)
    high = _lower_bound(array, _packed(top, bits), after=True)
    return suffix[order[ranges(low, high - low)]], np.repeat(np.arange(len(low)), high - low), number


def _longest(place: np.ndarray, window: np.ndarray, number: np.ndarray, end: np.ndarray, items: Items) -> tuple:
    """Verbatim matches as (place, words, evaluation text), each extended as far as it goes."""
    count = np.diff(items.first)[window]
    here, there = np.repeat(place, count), items.place[ranges(items.first[window], count)]
    size, end = np.repeat(items.lengths[window], count), np.repeat(end, count)
    # A match that began earlier is found from its first word.
    opens = np.ones(len(here), bool)
    inner = (there > 0) & (here > 0)
    opens[inner] = (number[here[inner] - 1] != items.words[there[inner] - 1]) | (items.words[there[inner] - 1] == 0)
    full = size >= items.windows.shape[1]
    keep = opens | ~full
    here, there, size, end = here[keep], there[keep], size[keep], end[keep]
    live = np.arange(len(here))
    while len(live):
        on = here[live] + size[live] < end[live]
        live = live[on]
        word = items.words[there[live] + size[live]]
        live = live[(word > 0) & (word == number[here[live] + size[live]])]
        size[live] += 1
    return here, size, items.text[there]


def scan_documents(batches: Iterable[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """One row per document with its hit words, matching texts and longest verbatim match."""
    for texts in text_steps(batches):
        words = words_of(texts, ALPHANUMERIC)
        n, doc = len(texts.rows), row_of(words.first)
        place, window, number = find_windows(words, items)
        change = np.zeros(len(words.code) + 1, dtype=np.int64)
        np.add.at(change, place, 1)
        np.add.at(change, place + items.lengths[window], -1)
        hit = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
        lists = [[] for _ in range(n)]
        longest, item, at = np.zeros(n, np.int64), np.full(n, -1, np.int64), np.full(n, -1, np.int64)
        unnamed = np.ones(n, bool)
        if len(place):
            pairs = np.unique(np.stack([doc[place], window]), axis=1)
            count = np.diff(items.first)[pairs[1]]
            owner = items.text[items.place[ranges(items.first[pairs[1]], count)]]
            found = np.stack([np.repeat(pairs[0], count), items.names[owner]])[:, items.named[owner]]
            for d, name in np.unique(found, axis=1).T.tolist():
                lists[d].append(name)
            here, size, which = _longest(place, window, number, words.first[1:][doc[place]], items)
            order = np.lexsort([here, items.names[which], ~items.named[which], -size, doc[here]])
            top = order[np.unique(doc[here][order], return_index=True)[1]]
            d = doc[here[top]]
            longest[d], item[d], at[d] = size[top], items.names[which[top]], here[top] - words.first[d]
            unnamed[d] = ~items.named[which[top]]
        none = longest == 0
        yield pa.RecordBatch.from_arrays(
            [
                texts.rows.column("doc_id"),
                pa.array(np.diff(words.first)),
                pa.array(hit[words.first[1:]] - hit[words.first[:-1]]),
                pa.array(lists, pa.list_(pa.int64())),
                pa.array(longest),
                pa.array(item, mask=unnamed),
                pa.array(at, mask=none),
            ],
            ["doc_id", "n_words", "n_hit", "items", "longest_words", "longest_item", "longest_at"],
        )


def _shared_items(docs: DataFrame, items: DataFrame, width: int) -> Broadcast:
    """The index of the evaluation texts for every task, refused if it would be too large."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if total > MOST_ITEM_BYTES:
        raise ValueError(f"{total} bytes of evaluation texts; search them in parts of {MOST_ITEM_BYTES}")
    rows = items.select("item_id", "text").collect()
    return docs.sparkSession.sparkContext.broadcast(index_items(((r[0], r[1]) for r in rows), width))


def find_contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per document: its words, the words inside any window of an evaluation text, the texts
    matched, and the longest verbatim match with its text and word offset.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. The
    evaluation texts go to every task; more than ``MOST_ITEM_BYTES`` of them are refused
    with an error, to be searched in parts.
    """
    shared = _shared_items(docs, items, width)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return rows.mapInArrow(lambda batches: scan_documents(batches, shared.value), _SCHEMA)


def remove_contaminated(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any window of an evaluation text, with all their columns."""
    shared = _shared_items(docs, items, width)

    def clean(texts: Texts) -> np.ndarray:
        words = words_of(texts, ALPHANUMERIC)
        hit = row_of(words.first)[find_windows(words, shared.value)[0]]
        return np.bincount(hit, minlength=len(texts.rows)) == 0

    return keep_texts(docs, clean)
