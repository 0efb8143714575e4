"""A text quality classifier trained without labels, from overlapping rules of thumb.

Eight labellers look at one trait of a text each (repeated words, capitals, symbols, ...)
and vote junk, sound or nothing. Expectation-maximisation over the counts of all vote
patterns estimates how often each labeller is right and so how likely each pattern means
junk. These posterior labels train a linear scorer on hashed word shapes, which then judges
every text by itself, also where no labeller votes.

Vote patterns are counted over all documents; there are at most 3**8 of them. Only the
linear scorer is fitted on a bounded sample.

Defined cases: NULL texts and texts without words are junk with score 0. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.words import SPACED, Texts, Words, keep_texts, mixed, row_of, text_steps, words_of
from stakelens.session import ensure_checkpoint_dir

#: For each trait, the value up to which a text is sound and from which on it is junk. All
#: traits are shares: of words equal to the word before; of capitals among ASCII letters; of
#: words that end in a symbol other than usual punctuation; of words without any letter or
#: digit; of words that end in an exclamation or question mark; of words of the most usual
#: word; of bytes that are digits; of words of over 40 bytes, without the characters of
#: scripts that are written without spaces.
LABELLERS = {
    "repeats": (0.05, 0.2),
    "capitals": (0.15, 0.5),
    "symbol_ends": (0.05, 0.3),
    "bare_symbols": (0.05, 0.2),
    "exclaims": (0.1, 0.4),
    "one_word": (0.15, 0.4),
    "digits": (0.1, 0.4),
    "long_words": (0.05, 0.3),
}
#: No labeller calls a larger share of sound texts junk. Without this bound, the estimate can
#: explain a whole kind of junk, which just one labeller sees, as errors on sound texts.
MOST_FALSE_ALARMS = 0.0005
#: Most texts of each class, as the weak labels say, that the linear scorer is fitted on.
TRAINING_TEXTS = 3000
BUCKETS = 1 << 16

_LETTER, _CAPITAL, _DIGIT, _MARK, _SYMBOL = 1, 2, 4, 8, 16
_KINDS = np.full(256, _LETTER, dtype=np.uint8)
_KINDS[:128] = _SYMBOL
_KINDS[[*range(97, 123)]] = _LETTER
_KINDS[[*range(65, 91)]] = _CAPITAL
_KINDS[[*range(48, 58)]] = _DIGIT
_KINDS[[ord(c) for c in ".,;:'\"()?!-"]] = _MARK


#: First two UTF-8 bytes, from and to, of characters of scripts written without spaces: Thai,
#: Lao and Tibetan; Myanmar; Khmer; Chinese and Japanese, also with four bytes.
_UNSPACED = [(0xE0B8, 0xE0BF), (0xE180, 0xE181), (0xE19E, 0xE19F), (0xE2BA, 0xE9BF), (0xEFBC, 0xEFBE), (0xF0A0, 0xF0B3)]


def _lengths(texts: Texts, words: Words) -> np.ndarray:
    """Bytes of each word without its characters of scripts written without spaces."""
    length = words.end - words.start
    lead = np.flatnonzero(texts.data[:-1] >= 0xE0)
    if not len(lead):
        return length
    pair = texts.data[lead].astype(np.int32) << 8 | texts.data[lead + 1]
    unspaced = np.any([(pair >= a) & (pair <= b) for a, b in _UNSPACED], axis=0)
    total = np.concatenate([[0], np.cumsum(np.where(unspaced, np.where(pair >= 0xF000, 4, 3), 0))])
    return length - total[np.searchsorted(lead, words.end)] + total[np.searchsorted(lead, words.start)]


def _same_as_before(words: Words) -> np.ndarray:
    same = np.zeros(len(words.code), bool)
    same[1:] = words.code[1:] == words.code[:-1]
    same[words.first[:-1][words.first[:-1] < len(same)]] = False
    return same


def traits(texts: Texts, words: Words) -> np.ndarray:
    """The traits of ``LABELLERS`` for each text, one column each."""
    rows, doc, n = len(texts.rows), row_of(words.first), np.maximum(np.diff(words.first), 1)
    kinds = _KINDS[texts.data]
    bytes_of = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kinds == kind)])[texts.offsets])
    share = lambda flags: np.bincount(doc, flags, minlength=rows) / n
    last = texts.data[words.end - 1]
    inside = np.bitwise_or.reduceat(np.append(kinds, 0), np.stack([words.start, words.end], axis=1).ravel())[::2] if len(doc) else last
    order = np.lexsort([words.code, doc])
    begin = np.flatnonzero(np.concatenate([[True], (np.diff(doc[order]) != 0) | (words.code[order][1:] != words.code[order][:-1])])) if len(doc) else order
    most = np.zeros(rows)
    np.maximum.at(most, doc[order][begin], np.diff(np.append(begin, len(doc))))
    columns = [
        share(_same_as_before(words)),
        bytes_of(_CAPITAL) / np.maximum(bytes_of(_CAPITAL) + np.diff(np.concatenate([[0], np.cumsum((kinds == _LETTER) & (texts.data < 128))])[texts.offsets]), 1),
        share((_KINDS[last] == _SYMBOL) & (inside != _SYMBOL)),
        share(inside & (_LETTER | _CAPITAL | _DIGIT) == 0),
        share((last == ord("!")) | (last == ord("?"))),
        np.where(n >= 20, most / n, 0),
        bytes_of(_DIGIT) / np.maximum(np.diff(texts.offsets), 1),
        share(_lengths(texts, words) > 40),
    ]
    return np.stack(columns, axis=1)


def votes(values: np.ndarray) -> np.ndarray:
    """0 for no vote, 1 for sound, 2 for junk; as one number in base 3 per text."""
    sound, junk = np.array(list(LABELLERS.values())).T
    vote = np.where(values >= junk, 2, np.where(values <= sound, 1, 0))
    return vote @ (3 ** np.arange(len(LABELLERS)))


def estimate(pattern: np.ndarray, count: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a vote pattern means junk, by expectation-maximisation.

    Starts from trusting any junk vote; each class has its own rates of votes by labeller.
    """
    vote = pattern[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    junk = np.where((vote == 2).any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        share = np.stack([1 - junk, junk]) * count
        logs = np.log(share.sum(axis=1) + 1)[:, None] * np.ones(len(pattern))
        for k in range(len(LABELLERS)):
            rates = np.stack([np.bincount(vote[:, k], s, minlength=3) for s in share]) + [[0.1, 1, 0.01], [0.1, 1, 1]]
            rates /= rates.sum(axis=1, keepdims=True)
            rates[0, 2] = min(rates[0, 2], MOST_FALSE_ALARMS)
            logs += np.log(rates)[:, vote[:, k]]
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        if np.abs(new - junk).max(initial=0) < 1e-6:
            break
        junk = new
    return junk


def shapes(texts: Texts, words: Words) -> np.ndarray:
    """Hashed shape features of each word: its kinds of characters and its last byte; its
    length and whether it repeats the word before."""
    if not len(words.code):
        return np.empty((0, 2), np.int64)
    kinds = _KINDS[texts.data]
    inside = np.bitwise_or.reduceat(np.append(kinds, 0), np.stack([words.start, words.end], axis=1).ravel())[::2].astype(np.uint64)
    last, length = texts.data[words.end - 1].astype(np.uint64), np.minimum(_lengths(texts, words), 50).astype(np.uint64)
    last = np.where(_KINDS[last] == _LETTER, 0, last).astype(np.uint64)
    first = mixed((inside << np.uint64(8)) | last)
    second = mixed((length << np.uint64(1)) + _same_as_before(words) + np.uint64(1 << 20))
    return (np.stack([first, second], axis=1) % np.uint64(BUCKETS)).astype(np.int64)


def _mean_weight(features: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(weights[features].sum(axis=1))])[first]
    return np.diff(total) / np.maximum(np.diff(first), 1)


def _shape_shares(rows: DataFrame) -> DataFrame:
    """For each text its distinct shape features, each with its share of the text's words, and ``sound``."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_steps(batches):
            words = words_of(texts, SPACED, lower=False)
            sizes = np.diff(words.first)
            key, count = np.unique(np.repeat(row_of(words.first), 2) * BUCKETS + shapes(texts, words).ravel(), return_counts=True)
            row, feature = key // BUCKETS, key % BUCKETS
            begin = pa.array(np.searchsorted(row, np.arange(len(sizes) + 1)).astype(np.int32))
            columns = [pa.ListArray.from_arrays(begin, pa.array(v)) for v in (feature, count / sizes[row])]
            yield pa.RecordBatch.from_arrays([*columns, texts.rows.column("sound")], ["features", "shares", "sound"])

    return rows.mapInArrow(describe, "features array<long>, shares array<double>, sound int")


def train(texts: pa.Table, rounds: int = 150) -> np.ndarray:
    """Weights of the shape features and, last, the bias, by logistic regression."""
    sound, features, shares = (texts[c].combine_chunks() for c in ("sound", "features", "shares"))
    sound, sizes = sound.to_numpy(zero_copy_only=False), features.value_lengths().to_numpy(zero_copy_only=False)
    row, column, share = np.repeat(np.arange(len(sizes)), sizes), features.flatten().to_numpy(), shares.flatten().to_numpy()
    weights, speed = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(rounds):
        logit = np.bincount(row, share * weights[column], minlength=len(sizes)) + weights[-1]
        error = 1 / (1 + np.exp(-logit)) - sound
        step = np.append(np.bincount(column, share * error[row], minlength=BUCKETS), error.sum()) / max(1, len(sizes))
        step[:-1] += 1e-5 * weights[:-1]
        speed += step * step
        weights -= 0.5 * step / np.sqrt(speed)
    return weights


def _with_votes(docs: DataFrame) -> DataFrame:
    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_steps(batches):
            words = words_of(texts, SPACED)
            found = np.where(np.diff(words.first) > 0, votes(traits(texts, words)), -1)
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(found.astype(np.int32))], ["doc_id", "pattern"])

    return docs.mapInArrow(vote, "doc_id long, pattern int")


def fit_quality(docs: DataFrame, most: int = TRAINING_TEXTS) -> np.ndarray:
    """Estimate the labellers on all documents and train the scorer on their posterior labels."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    voted = _with_votes(docs).where("pattern >= 0").checkpoint()
    counts = voted.groupBy("pattern").count().toPandas()
    junk = estimate(counts["pattern"].to_numpy(np.int64), counts["count"].to_numpy(np.float64))
    known = {
        0: [int(p) for p, j in zip(counts["pattern"], junk, strict=True) if j >= 0.8],
        1: [int(p) for p, j in zip(counts["pattern"], junk, strict=True) if j <= 0.2],
    }
    ranked = [
        voted.where(F.col("pattern").isin(patterns)).select("doc_id", F.lit(label).alias("sound")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for label, patterns in known.items()
    ]
    chosen = F.broadcast(ranked[0].unionByName(ranked[1]))
    # The driver gets the few distinct features of each text, not the texts.
    return train(_shape_shares(docs.join(chosen, "doc_id").select("text", "sound")).toArrow())


def score_texts(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is sound; 0 for texts without words."""
    words = words_of(texts, SPACED, lower=False)
    logit = _mean_weight(shapes(texts, words), words.first, weights) + weights[-1]
    return np.where(np.diff(words.first) > 0, 1 / (1 + np.exp(-np.clip(logit, -500, 500))), 0.0)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, score, keep)`` for every document: the probability that it is sound text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_steps(batches):
            value = score_texts(texts, shared.value)
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(value), pa.array(value >= 0.5)], ["doc_id", "score", "keep"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, keep boolean")


def remove_junk(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The documents that are sound text, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return keep_texts(docs, lambda texts: score_texts(texts, shared.value) >= 0.5)
