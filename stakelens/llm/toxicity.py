"""A small convolutional text classifier for toxic documents, trained on all labelled ones.

Each word is the sum of the embeddings of its hash and of the hashes of its first four and
first five bytes, so that inflected forms share what was learned. Filters over one, two
and three words run along the whole text, and each keeps its largest response. A linear
layer turns these into a score, which is shifted by language so that 0.5 is the threshold
that separates best within each language. The language is told from the text itself.

Training starts on a few thousand texts, which set the filters up. Then every labelled text
takes part, unless all did already: each task goes on learning from the texts of its partition,
and the mean of what they learned is the model. The words with an embedding and the thresholds
come from all labelled texts too.

Words that no training text holds have a zero embedding: long texts with many unknown
words are no likelier to pass a threshold than short ones.

Defined cases: NULL texts and texts without words get the score of a text without any
response; labels that are NULL are not learned from. Without labelled texts of both classes
nothing can be learned: every text then scores below the threshold, and none is removed.
Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.ngram_join import document_place, possible_rows
from stakelens.llm.words import ALPHANUMERIC, LOWER, Texts, keep_texts, row_of, span_codes, text_steps, words_of
from stakelens.session import new_run_id, work_root

#: Most texts of each class, and characters of each, that training starts on.
FIRST_TEXTS, FIRST_CHARACTERS = 2500, 20_000
#: Words have an embedding if at least two texts and this share of them hold them.
WORD_SHARE = 2e-5
#: Steps in which thresholds are counted, for each unit of the logit.
LEVELS = 64
DIMENSIONS, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: Logit of every text if there was nothing to learn from: a score of about 0.05.
NOTHING_LEARNED = -3.0
EPOCHS, BATCH_TEXTS, RATE = 6, 64, 0.02

#: Letters that tell four languages apart, as UTF-8; a text without any counts as English.
LANGUAGE_LETTERS = {"en": "", "de": "äöüß", "fr": "àâçèéêëîïôûù", "es": "áíñóú"}


class Model(NamedTuple):
    codes: np.ndarray  # sorted hashes with an embedding
    vectors: np.ndarray  # their embeddings, and a last row of zeros
    filters: list[np.ndarray]  # for each width: (width, dimensions, filters)
    bias: np.ndarray
    weights: np.ndarray
    shift: np.ndarray  # subtracted from the logit, by language


class Training(NamedTuple):
    """Parameters (embeddings first, then those of :class:`Model` in order) and the optimizer's memory."""

    state: list[np.ndarray]
    mean: list[np.ndarray]
    square: list[np.ndarray]
    step: int


def _hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Three hashes of every word, and the first word of each text."""
    words, data = words_of(texts, ALPHANUMERIC), LOWER[texts.data]
    prefix = [span_codes(data, words.start, np.minimum(words.end, words.start + k)) + np.uint64(k) for k in (4, 5)]
    return np.stack([words.code, *prefix], axis=1), words.first


def languages(texts: Texts) -> np.ndarray:
    """Number of the language whose own letters each text has most of."""
    second = np.zeros(len(texts.data), dtype=np.int8)
    follows = texts.data[1:]
    opens = texts.data[:-1] == 0xC3
    for k, letters in enumerate(LANGUAGE_LETTERS.values()):
        if letters:
            second[:-1][opens & np.isin(LOWER_C3[follows], [c.encode()[1] for c in letters])] = k
    found = np.bincount(row_of(texts.offsets) * 4 + second, minlength=4 * len(texts.rows)).reshape(-1, 4)
    found[:, 0] = 0
    return found.argmax(axis=1)


#: The second byte of an accented capital to that of its small letter.
LOWER_C3 = np.arange(256)
LOWER_C3[0x80:0x9F] += 0x20


def _number(codes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(codes):
        return np.zeros(hashes.shape, np.int64)
    at = np.minimum(np.searchsorted(codes, hashes), len(codes) - 1)
    return np.where(codes[at] == hashes, at, len(codes))


def _embedded(vectors: np.ndarray, number: np.ndarray) -> np.ndarray:
    return vectors[number[:, 0]] + vectors[number[:, 1]] + vectors[number[:, 2]]


def _responses(vectors: np.ndarray, first: np.ndarray, filters: list[np.ndarray], bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of each filter per text (zero at least), and the word where it begins."""
    n, rows = len(vectors), len(first) - 1
    best, where = np.zeros((rows, len(bias)), np.float32), np.full((rows, len(bias)), -1)
    full = np.flatnonzero(np.diff(first) > 0)
    if not n:
        return best, where
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    for k, f in enumerate(filters):
        out = vectors @ f[0]
        for j in range(1, len(f)):
            part = vectors[j:] @ f[j]
            part[left[: n - j] <= j] = 0
            out[: n - j] += part
        columns = slice(k * f.shape[2], (k + 1) * f.shape[2])
        out += bias[columns]
        top = np.maximum.reduceat(out, first[:-1][full], axis=0)
        best[full, columns] = np.maximum(top, 0)
        if rows <= BATCH_TEXTS:  # places are needed in training only
            for r in full:
                where[r, columns] = first[r] + out[first[r] : first[r + 1]].argmax(axis=0)
    return best, where


def _untrained(words: int, rng: np.random.Generator) -> Training:
    filters = [rng.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    size = FILTERS * len(WIDTHS)
    weights = np.append(rng.normal(0, 0.5, size), 0).astype(np.float32)
    state = [np.zeros((words + 1, DIMENSIONS), np.float32), *filters, np.full(size, 0.05, np.float32), weights]
    return Training(state, [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state], 0)


def _learn(training: Training, number: np.ndarray, first: np.ndarray, toxic: np.ndarray, order: np.ndarray) -> Training:
    """Stochastic gradient descent (Adam) over whole texts in the given order; changes ``training``."""
    state, mean, square, step = training
    for at in range(0, len(order), BATCH_TEXTS):
        chosen = order[at : at + BATCH_TEXTS]
        ids = np.concatenate([number[first[r] : first[r + 1]] for r in chosen])
        begin = np.concatenate([[0], np.cumsum(first[chosen + 1] - first[chosen])])
        bias, weights = state[-2], state[-1]
        best, where = _responses(_embedded(state[0], ids), begin, state[1:-2], bias)
        logit = best @ weights[:-1] + weights[-1]
        error = ((1 / (1 + np.exp(-logit)) - toxic[chosen]) / len(chosen)).astype(np.float32)
        grads = [np.zeros_like(p) for p in state[1:]]
        grads[-1][:-1], grads[-1][-1] = error @ best, error.sum()
        active = (best > 0) & (where >= 0)
        back = np.where(active, error[:, None] * weights[:-1], 0)
        grads[-2][:] = back.sum(axis=0)
        touched, change = [], []
        for k, f in enumerate(state[1:-2]):
            r, c = np.nonzero(active[:, k * FILTERS : (k + 1) * FILTERS])
            g, place = back[r, k * FILTERS + c], where[r, k * FILTERS + c]
            for j in range(len(f)):
                inside = place + j < begin[r + 1]
                word, filter_, share = ids[place[inside] + j], c[inside], g[inside, None]
                np.add.at(grads[k][j].T, filter_, share * _embedded(state[0], word))
                touched.append(word.ravel())
                change.append(np.repeat(share * f[j][:, filter_].T, 3, axis=0))
        step += 1
        rate = RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for p, g, m, v in zip(state[1:], grads, mean[1:], square[1:], strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * m / (np.sqrt(v) + 1e-7)
        if touched:
            rows, which = np.unique(np.concatenate(touched), return_inverse=True)
            g = np.zeros((len(rows), DIMENSIONS), np.float32)
            np.add.at(g, which, np.concatenate(change))
            square[0][rows] += g * g
            state[0][rows] -= 0.1 * g / (np.sqrt(square[0][rows]) + 1e-7)
            state[0][-1] = 0
    return training._replace(step=step)


def _model(codes: np.ndarray, state: list[np.ndarray]) -> Model:
    return Model(codes, state[0], state[1:-2], state[-2], state[-1], np.zeros(len(LANGUAGE_LETTERS)))


def _nothing_learned() -> Model:
    state = [np.zeros_like(p) for p in _untrained(0, np.random.default_rng(11)).state]
    state[-1][-1] = NOTHING_LEARNED
    return _model(np.empty(0, np.uint64), state)


def _threshold(level: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of the widest gap among the thresholds with the fewest errors.

    ``toxic`` and ``clean`` count the texts at each level, in ascending order.
    """
    if len(level) < 2 or not toxic.any() or not clean.any():
        return 0.0
    wrong = np.cumsum(toxic) + clean.sum() - np.cumsum(clean)
    gaps = np.where(wrong[:-1] == wrong[:-1].min(), np.diff(level), -1)
    at = int(gaps.argmax())
    return float(level[at] + level[at + 1]) / 2 / LEVELS


def _logits(texts: Texts, model: Model) -> np.ndarray:
    hashes, first = _hashes(texts)
    number = _number(model.codes, hashes)
    best, _ = _responses(_embedded(model.vectors, number), first, model.filters, model.bias)
    return best @ model.weights[:-1] + model.weights[-1]


def score_texts(texts: Texts, model: Model) -> np.ndarray:
    """Scores from 0 to 1 for the texts; the threshold is 0.5 in every language."""
    logit = _logits(texts, model).astype(np.float64) - model.shift[languages(texts)]
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _vocabulary(known: DataFrame, texts: int) -> np.ndarray:
    """Sorted hashes that enough texts hold; those of one text would just learn it by heart."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches):
            hashes, first = _hashes(step)
            own = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            codes, held = np.unique(np.concatenate([*own, hashes[:0].ravel()]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(held)], ["code", "held"])

    counted = known.select("text").mapInArrow(count, "code long, held long").groupBy("code").agg(F.sum("held").alias("held"))
    codes = counted.where(F.col("held") >= max(2, int(WORD_SHARE * texts))).select("code").toArrow()
    return np.sort(codes["code"].to_numpy().view(np.uint64))


def _first_training(known: DataFrame, codes: np.ndarray) -> tuple[Training, int]:
    """What a few thousand texts teach, and their number."""
    short = known.where(F.coalesce(F.length("text"), F.lit(0)) <= FIRST_CHARACTERS)
    ranked = [short.where(F.col("toxic") == k).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_TEXTS) for k in (0, 1)]
    chosen = F.broadcast(ranked[0].unionByName(ranked[1]).distinct())
    shared = known.sparkSession.sparkContext.broadcast(codes)

    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches):
            hashes, first = _hashes(step)
            number = pa.array(_number(shared.value, hashes).ravel().astype(np.int32))
            words = pa.ListArray.from_arrays(pa.array((first * 3).astype(np.int32)), number)
            yield pa.RecordBatch.from_arrays([step.rows.column("doc_id"), words, step.rows.column("toxic")], ["doc_id", "words", "toxic"])

    # The driver gets the numbers of the words only, as it holds them all at once.
    rows = short.join(chosen, "doc_id", "left_semi").select("doc_id", "text", "toxic")
    rows = rows.mapInArrow(numbered, "doc_id long, words array<int>, toxic int").orderBy("doc_id").toArrow()
    rng = np.random.default_rng(11)
    training = _untrained(len(codes), rng)
    if len(rows):
        words = rows["words"].combine_chunks()
        number = words.flatten().to_numpy().reshape(-1, 3)
        first = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy() // 3, dtype=np.int64)])
        for _ in range(EPOCHS):
            training = _learn(training, number, first, rows["toxic"].to_numpy(), rng.permutation(len(rows)))
    return training, len(rows)


def _rows_of(state: list[np.ndarray]) -> np.ndarray:
    """All parameters as rows as long as an embedding, the embeddings first."""
    rest = np.concatenate([p.ravel() for p in state[1:]])
    return np.concatenate([state[0], np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)])


def _state_of(rows: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    rest = rows[len(like[0]) :].ravel()
    ends = np.cumsum([p.size for p in like[1:]])
    return [rows[: len(like[0])], *[rest[e - p.size : e].reshape(p.shape) for e, p in zip(ends, like[1:], strict=True)]]


def _learned_from_all(known: DataFrame, codes: np.ndarray, training: Training) -> Training:
    """The mean of what all tasks learn from the texts of their partition, starting from ``training``.

    An embedding is the mean over the tasks that changed it, so rare words keep what they got.
    """
    shared = known.sparkSession.sparkContext.broadcast((codes, training))
    values = [f"v{k}" for k in range(DIMENSIONS)]

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, begun = shared.value
        own = begun._replace(**{name: [p.copy() for p in getattr(begun, name)] for name in ("state", "mean", "square")})
        rng, texts = np.random.default_rng(13), 0
        for step in text_steps(batches):
            hashes, first = _hashes(step)
            toxic = step.rows.column("toxic").to_numpy()
            own = _learn(own, _number(codes, hashes), first, toxic, rng.permutation(len(toxic)))
            texts += len(toxic)
        if texts:
            rows = _rows_of(own.state)
            changed = np.flatnonzero((rows != _rows_of(begun.state)).any(axis=1))
            columns = [pa.array(changed), pa.array(np.full(len(changed), texts)), *map(pa.array, rows[changed].T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["place", "texts", *values])

    learned = known.select("text", "toxic").mapInArrow(learn, "place long, texts long, " + ", ".join(f"{v} float" for v in values))
    means = learned.groupBy("place").agg(*[(F.sum(F.col(v) * F.col("texts")) / F.sum("texts")).alias(v) for v in values]).toArrow()
    rows = _rows_of(training.state)
    rows[means["place"].to_numpy()] = np.stack([means[v].to_numpy() for v in values], axis=1)
    return training._replace(state=_state_of(rows, training.state))


def _with_thresholds(known: DataFrame, model: Model) -> Model:
    """``model`` with the threshold of each language that separates all labelled texts best."""
    shared = known.sparkSession.sparkContext.broadcast(model)

    def levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches):
            level = np.round(np.clip(_logits(step, shared.value), -500, 500) * LEVELS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(languages(step)), pa.array(level), step.rows.column("toxic")], ["language", "level", "toxic"])

    found = known.select("text", "toxic").mapInArrow(levels, "language long, level long, toxic int").groupBy("language", "level")
    counts = found.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).orderBy("level").toArrow()
    language, *columns = (counts[c].to_numpy() for c in ("language", "level", "toxic", "clean"))
    return model._replace(shift=np.array([_threshold(*(c[language == k] for c in columns)) for k in range(len(LANGUAGE_LETTERS))]))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on all documents with a label."""
    spark = docs.sparkSession
    marked = labels.where("toxic IN (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("toxic"))
    # Only texts that may have a label are shuffled to meet it.
    keep = possible_rows(docs, marked)
    rows = docs.select(F.col("doc_id").cast("long"), "text").withColumn("place", document_place("doc_id"))
    rows = rows.mapInArrow(lambda batches: map(keep, batches), "doc_id long, text string, place long").drop("place")
    # Stored compressed, as a checkpoint would hold all these texts at full length.
    folder = f"{work_root(spark)}/labelled_texts/{new_run_id()}"
    rows.join(marked.hint("merge"), "doc_id").write.option("compression", "zstd").parquet(folder)
    known = spark.read.parquet(folder)
    texts = dict(known.groupBy("toxic").count().collect())
    if not texts.get(0) or not texts.get(1):
        return _nothing_learned()
    codes = _vocabulary(known, sum(texts.values()))
    training, learned = _first_training(known, codes)
    if learned < sum(texts.values()):
        training = _learned_from_all(known, codes, training)
    return _with_thresholds(known, _model(codes, training.state))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score, toxic)`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_steps(batches):
            value = score_texts(texts, shared.value)
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(value), pa.array(value >= 0.5)], ["doc_id", "score", "toxic"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, score double, toxic boolean")


def remove_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The documents below the threshold, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, lambda texts: score_texts(texts, shared.value) < 0.5)
