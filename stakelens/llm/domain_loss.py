"""Score documents by cross-entropy difference between two matched n-gram models.

A target model counts the words and word pairs of chosen documents, a background model
those of all documents. Both use one vocabulary, the same smoothing, and counts scaled to
the same total, so their losses on a word differ only by how usual it is in either corpus.
A document's score is the mean of these differences over its words: the lower, the closer
it is to the target.

Every word and pair is counted by its full 64-bit code, so the models grow with the corpus.
All pairs that end in a word are sent to one partition, which counts them and returns their
losses to their documents. Only the most usual words and the pairs among them are counted
first and known to every task; their pairs are not sent, so no partition gathers the pairs
of a word that is everywhere.

Defined cases: NULL texts and texts without words have no losses (NULL); without target
documents both models rest on the background alone. Extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.words import ALPHANUMERIC, Texts, Words, mixed, row_of, text_steps, words_of
from stakelens.operators.joins import bounded_broadcast

#: The most usual words, whose counts every task knows.
USUAL_WORDS = 1000
#: Words of the corpus for each partition that counts pairs.
PART_WORDS = 4_000_000
#: Weight of the single-word model where a pair's first word is rare.
SMOOTHING = 8.0
_HELD_CODES = 1 << 20

_SENT = "part int, step string, places binary, before binary, word binary, doc_ids array<long>, sizes binary, sums binary"
_ANSWER = "step string, places binary, losses binary, doc_ids array<long>, sizes binary, sums binary"


class Usual(NamedTuple):
    """Totals of the corpus and the counts of its most usual words and of pairs among them.

    Counts have one row for all documents and one for the target documents.
    """

    totals: np.ndarray
    vocabulary: int  # distinct words of the corpus
    codes: np.ndarray  # sorted
    words: np.ndarray
    pairs: np.ndarray

    def place(self, code: np.ndarray) -> np.ndarray:
        """Place of each word among the usual ones, or -1."""
        if not len(self.codes):
            return np.full(len(code), -1)
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, at, -1)

    def matched(self, counts: np.ndarray) -> np.ndarray:
        """Counts of both models at the same total; an empty target takes the background's."""
        if not self.totals[1]:
            return np.stack([counts[0], counts[0]]).astype(np.float64)
        return counts * np.array([[self.totals[1] / self.totals[0]], [1.0]])

    def weight(self, words: np.ndarray) -> np.ndarray:
        """What the single-word model adds to a pair's count, from matched counts of words."""
        total = self.totals[1] or self.totals[0]
        return SMOOTHING * (words + 0.1) / (total + 0.1 * self.vocabulary)


def _steps(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Texts, Words, np.ndarray, np.ndarray]]:
    """Texts, their words, the text of each word and whether that is a target document."""
    for texts in text_steps(batches):
        words = words_of(texts, ALPHANUMERIC)
        doc = row_of(words.first)
        yield texts, words, doc, texts.rows.column("target").to_numpy(zero_copy_only=False)[doc]


def _opens(words: Words) -> np.ndarray:
    """Whether each word is the first of its text; one more than words."""
    opens = np.zeros(len(words.code) + 1, bool)
    opens[words.first] = True
    return opens


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, which = np.unique(codes, return_inverse=True)
    return codes, np.stack([np.bincount(which, c, minlength=len(codes)) for c in counts])


def _count_rows(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), *(pa.array(c.astype(np.int64)) for c in counts)], ["code", "n", "near"])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, counts = np.empty(0, np.uint64), np.empty((2, 0))
    for _, words, _, target in _steps(batches):
        new, n = _summed(words.code, np.stack([np.ones(len(target)), target]))
        codes, counts = np.concatenate([codes, new]), np.concatenate([counts, n], axis=1)
        if len(codes) > _HELD_CODES:
            codes, counts = _summed(codes, counts)
            if len(codes) > _HELD_CODES // 2:
                yield _count_rows(codes, counts)
                codes, counts = codes[:0], counts[:, :0]
    yield _count_rows(*_summed(codes, counts))


def _most_usual(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The partition's most usual words and, without a code, its totals and number of words."""
    top, totals, size = np.empty((3, 0), np.int64), np.zeros(2, np.int64), 0
    for batch in batches:
        rows = np.stack([c.to_numpy() for c in batch.columns])
        totals, size = totals + rows[1:].sum(axis=1), size + rows.shape[1]
        top = np.concatenate([top, rows], axis=1)
        top = top[:, np.lexsort([top[0], -top[1]])[:USUAL_WORDS]]
    columns = [pa.array([*top[0].tolist(), None], pa.int64()), *(pa.array(np.append(c, t)) for c, t in zip(top[1:], totals, strict=True))]
    yield pa.RecordBatch.from_arrays([*columns, pa.array(np.append(top[0] * 0, size))], ["code", "n", "near", "size"])


def count_usual(docs: DataFrame) -> Usual:
    """Count all words, and the pairs among the most usual ones."""
    counted = docs.mapInArrow(_count_words, "code long, n long, near long").groupBy("code").agg(F.sum("n").alias("n"), F.sum("near").alias("near"))
    rows = counted.mapInArrow(_most_usual, "code long, n long, near long, size long").collect()
    totals = np.array([[r.n, r.near, r.size] for r in rows if r.code is None], np.int64).reshape(-1, 3).sum(axis=0)
    top = sorted((r for r in rows if r.code is not None), key=lambda r: (-r.n, r.code))[:USUAL_WORDS]
    codes = np.array([r.code for r in top], np.int64).view(np.uint64)
    order = np.argsort(codes)
    words = np.array([[r.n for r in top], [r.near for r in top]], np.int64)[:, order]
    size = len(top)
    usual = Usual(totals[:2], int(totals[2]), codes[order], words, np.empty((2, 0), np.int64))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((2, size * size), np.int64)
        for _, words, _, target in _steps(batches):
            place = usual.place(words.code)
            second = np.flatnonzero((place[1:] >= 0) & (place[:-1] >= 0) & ~_opens(words)[1:-1]) + 1
            pair = place[second - 1] * size + place[second]
            for row, chosen in zip(pairs, (pair, pair[target[second]]), strict=True):
                row += np.bincount(chosen, minlength=size * size)
        found = np.flatnonzero(pairs[0])
        yield _count_rows(found, pairs[:, found])

    table = docs.mapInArrow(count, "code long, n long, near long").groupBy("code").agg(F.sum("n"), F.sum("near")).toArrow()
    code, *counts = (c.to_numpy() for c in table.columns)
    pairs = np.zeros((2, size * size), np.int64)
    pairs[:, code] = counts
    return usual._replace(pairs=pairs)


def _send(batches: Iterable[pa.RecordBatch], usual: Usual, parts: int) -> Iterator[pa.RecordBatch]:
    """Pairs to be counted, by partition, and for each step the losses known without them.

    A place holds the number of the pair's text within its step, whether that is a target
    document, and whether another word follows.
    """
    counts, pairs = usual.matched(usual.words), usual.matched(usual.pairs)
    follows, alone = np.log(counts + SMOOTHING), usual.weight(counts)
    for number, (texts, words, doc, target) in enumerate(_steps(batches)):
        opens = _opens(words)
        first, followed = opens[:-1], ~opens[1:]
        place = usual.place(words.code)
        before, before_place = np.zeros_like(words.code), np.full(len(place), -1)
        before[1:], before_place[1:] = words.code[:-1], place[:-1]
        before[first] = 0
        known = (place >= 0) & (first | (before_place >= 0))
        inner, start, ahead = np.flatnonzero(known & ~first), np.flatnonzero(known & first), np.flatnonzero((place >= 0) & followed)
        sums = []
        for model in (0, 1):
            loss = np.where(first, np.log(SMOOTHING), 0.0)
            loss[inner] -= np.log(pairs[model][before_place[inner] * len(usual.codes) + place[inner]] + alone[model][place[inner]])
            loss[start] -= np.log(alone[model][place[start]])
            loss[ahead] += follows[model][place[ahead]]
            sums.append(np.bincount(doc, loss, minlength=len(texts.rows)))
        rest = np.flatnonzero(~known)
        # A usual word's pairs are spread by the word before, which is not a usual one.
        part = (mixed(np.where(place[rest] >= 0, before[rest], words.code[rest])) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        rest, part = rest[order], part[order]
        where = (doc[rest] * 4 + target[rest] * 2 + followed[rest]).astype(np.uint32)
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
        spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
        blobs = lambda values: [values[a:b].tobytes() for a, b in spans]
        # The name tells apart what two attempts of a task have sent, should their rows differ.
        name = f"{TaskContext.get().partitionId()} {number} {zlib.crc32(texts.data)} {len(spans)}"
        own = zlib.crc32(name.encode()) % parts
        columns = [
            pa.array([*part[cuts[:-1]].tolist(), own], pa.int32()),
            pa.array([name] * (len(spans) + 1)),
            *(pa.array([*blobs(v), None], pa.binary()) for v in (where, before[rest], words.code[rest])),
            pa.array([None] * len(spans) + [texts.rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
            *(pa.array([None] * len(spans) + [v.tobytes()], pa.binary()) for v in (np.diff(words.first), np.stack(sums))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["part", "step", "places", "before", "word", "doc_ids", "sizes", "sums"])


def _answer(batches: Iterable[pa.RecordBatch], usual: Usual) -> Iterator[pa.RecordBatch]:
    """Count the pairs of a partition and add up their losses by text."""
    names, held = [], []
    for batch in batches:
        own = batch.column("places").is_null()
        yield batch.filter(own).select(["step", "places", "before", "doc_ids", "sizes", "sums"]).rename_columns(["step", "places", "losses", "doc_ids", "sizes", "sums"])
        rows = batch.filter(pc.invert(own))
        names += rows.column("step").to_pylist()
        held += zip(*([np.frombuffer(v.as_buffer(), kind) for v in rows.column(c)] for c, kind in (("places", np.uint32), ("before", np.uint64), ("word", np.uint64))), strict=True)
    if not held:
        return
    where, before, word = map(np.concatenate, zip(*held, strict=True))
    step = np.repeat(np.arange(len(held)), [len(h[0]) for h in held])
    del held
    target, followed = where & 2 > 0, where & 1 > 0
    tally = lambda which: np.stack([np.bincount(which), np.bincount(which, target)])
    which = np.unique(mixed(before) * np.uint64(3) + word, return_inverse=True)[1]
    joint = usual.matched(tally(which))[:, which]
    joint[:, before == 0] = 0
    place = usual.place(word)
    which = np.unique(word, return_inverse=True)[1]
    single = np.where(place >= 0, usual.matched(usual.words)[:, place] if len(usual.codes) else 0, usual.matched(tally(which))[:, which])
    losses = np.where((place < 0) & followed, np.log(single + SMOOTHING), 0) - np.log(joint + usual.weight(single))
    text, which = np.unique(step << 32 | where >> 2, return_inverse=True)
    sums = np.stack([np.bincount(which, v, minlength=len(text)) for v in losses], axis=1).astype(np.float32)
    cuts = np.searchsorted(text, np.arange(len(names) + 1) << 32)
    places = (text & 0xFFFFFFFF).astype(np.uint32)
    blobs = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
    none = [pa.nulls(len(names), kind) for kind in (pa.list_(pa.int64()), pa.binary(), pa.binary())]
    yield pa.RecordBatch.from_arrays([pa.array(names), blobs(places), blobs(sums), *none], ["step", "places", "losses", "doc_ids", "sizes", "sums"])


def _finish(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of a step with their mean losses."""
    rows = [r for batch in batches for r in batch.to_pylist()]
    own = [r for r in rows if r["doc_ids"] is not None]
    if len(own) != 1 or len(rows) != 1 + int(key[0].as_py().split()[-1]):
        raise RuntimeError("the documents came in another order when a lost task ran again; write them to files first")
    n = np.frombuffer(own[0]["sizes"], np.int64)
    sums = np.frombuffer(own[0]["sums"], np.float64).reshape(2, -1).copy()
    for row in rows:
        if row["doc_ids"] is None:
            sums[:, np.frombuffer(row["places"], np.uint32)] += np.frombuffer(row["losses"], np.float32).reshape(-1, 2).T
    background, near = sums / np.maximum(n, 1)
    loss = lambda x: pa.array(x, pa.float64(), mask=n == 0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(own[0]["doc_ids"], pa.int64()), pa.array(n), loss(near), loss(background), loss(near - background)],
        ["doc_id", "n_words", "target_loss", "background_loss", "difference"],
    )


def score_domain(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_words, target_loss, background_loss, difference)`` for every document.

    ``target`` holds the ``doc_id`` of the documents to resemble.
    """
    spark = docs.sparkSession
    chosen = bounded_broadcast(target.select(F.col("doc_id").cast("long"), F.lit(True).alias("target")).distinct())
    docs = docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id", "left")
    docs = docs.select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    usual = count_usual(docs)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(usual.totals[0]) // PART_WORDS)
    shared = spark.sparkContext.broadcast(usual)
    sent = docs.mapInArrow(lambda batches: _send(batches, shared.value, parts), _SENT).repartitionById(parts, "part")
    answers = sent.mapInArrow(lambda batches: _answer(batches, shared.value), _ANSWER)
    return answers.groupBy("step").applyInArrow(_finish, "doc_id long, n_words long, target_loss double, background_loss double, difference double")
