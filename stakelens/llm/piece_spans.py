"""SentencePiece encoding that keeps, for every piece, the bytes of the text it came from.

The text is normalised here rather than in the library: at each place the longest key of
the model's compiled character map is replaced, and every character of the result records
which source bytes it stands for. The model then encodes the normalised text as it is (its
own normaliser is switched off in memory), and the length of each piece leads back through
the record to its source span. Ids equal those of the library's plain ``encode``.

Where no piece of a vocabulary holds a space behind other characters, a text can be cut
before each run of spaces, and each distinct word is encoded only once per worker.

Defined cases: NULL and empty texts have the begin and end ids alone and decode to an empty
text. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.piece_cache import PieceCache
from stakelens.llm.words import text_steps

#: Stands for a space inside pieces.
SPACE = "▁"


class Normalised(NamedTuple):
    """A text as the model sees it, and the source bytes [begin, end) of each character."""

    text: str
    begin: np.ndarray
    end: np.ndarray


def character_map(compiled: bytes) -> dict[str, str]:
    """Keys and replacements of a compiled character map.

    It is a double-array trie of 32-bit units with the length of the trie before it and the
    replacements, each ended by a zero byte, behind it.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
    texts = compiled[4 + size :]
    found, open_ = {}, [(0, b"")]
    while open_:
        place, key = open_.pop()
        unit = units[place]
        base = place ^ ((unit >> 10) << ((unit & 0x200) >> 6))
        if unit & 0x100:
            value = units[base] & 0x7FFFFFFF
            found[key.decode(errors="surrogateescape")] = texts[value : texts.index(b"\0", value)].decode()
        open_ += [(base ^ c, key + bytes([c])) for c in range(1, 256) if (base ^ c) < len(units) and units[base ^ c] & 0x800000FF == c]
    return found


class Encoder:
    """One model with its character map, and the ids of the words seen so far."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.plain = sentencepiece.SentencePieceProcessor(model_file=path)
        self._prepare(self.plain.serialized_model_proto(), sentencepiece, sentencepiece_model_pb2)

    def _prepare(self, model: bytes, library, formats) -> None:
        proto = formats.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        self.map = character_map(spec.precompiled_charsmap)
        self.longest = {}
        for key in self.map:
            self.longest[key[0]] = max(self.longest.get(key[0], 0), len(key))
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.model = library.SentencePieceProcessor(model_proto=proto.SerializeToString())
        pieces = [p.piece for p in proto.pieces]
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        # Bytes of the normalised text that each piece covers; a space counts as one.
        self.lengths = np.array([1 if p.type == 6 else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces])
        self.cache = PieceCache(lambda texts: self.model.encode(texts, num_threads=1))

    def normalise(self, text: str) -> Normalised:
        """Replace the longest key at each place; then trim, squeeze and prefix as the model asks."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        ends = np.cumsum(width)
        begins = ends - width
        if self.longest and not self.longest.keys().isdisjoint(text):
            out, source, at = [], [], 0
            while at < len(text):
                size = next((n for n in range(min(self.longest.get(text[at], 0), len(text) - at), 0, -1) if text[at : at + n] in self.map), 0)
                new = self.map[text[at : at + size]] if size else text[at]
                out.append(new)
                source += [(begins[at], ends[at + max(size, 1) - 1])] * len(new)
                at += max(size, 1)
            text = "".join(out)
            begins, ends = np.array(source, dtype=np.int64).reshape(-1, 2).T
        if self.squeeze:
            blank = np.frombuffer(text.encode("utf-32-le"), np.uint32) == 0x20
            keep = ~blank
            keep[1:] |= ~blank[:-1]
            keep[len(text.rstrip(" ")) :] = False
            text = "".join(np.array(list(text), dtype=object)[keep])
            begins, ends = begins[keep], ends[keep]
        text = text.replace(SPACE, " ")
        if self.prefix and text:
            text, begins, ends = " " + text, np.concatenate([begins[:1], begins]), np.concatenate([begins[:1], ends])
        return Normalised(text, begins, ends)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of each text without begin and end ids, and the source bytes of each piece."""
        made = [self.normalise(t) for t in texts]
        text = "".join(m.text for m in made)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        first = np.concatenate([[0], np.cumsum([len(m.text) for m in made])]).astype(np.int64)
        cut = np.zeros(len(points) + 1, bool)
        cut[first] = True
        if self.by_word:
            blank = points == 0x20
            cut[1:-1] |= blank[1:] & ~blank[:-1]
        start = np.flatnonzero(cut)
        ids, count = self.cache.ids(text, points, start[:-1], start[1:])
        total = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(start, first)]
        # Each normalised byte belongs to a character, and so to its source bytes.
        width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        character = np.repeat(np.arange(len(points)), width)
        stop = np.cumsum(self._lengths(ids, text, start, count))
        begin = np.concatenate([[0], stop[:-1]]).astype(np.int64)
        source_begin = np.concatenate([m.begin for m in made]) if made else begin
        source_end = np.concatenate([m.end for m in made]) if made else begin
        spans = source_begin[character[begin]], source_end[character[stop - 1]]
        for a, b in zip(total[:-1].tolist(), total[1:].tolist(), strict=True):
            yield ids[a:b], spans[0][a:b], spans[1][a:b]

    def _lengths(self, ids: np.ndarray, text: str, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        unknown = ids == self.model.unk_id()
        if unknown.any():  # such a piece is as long as the characters that it stands for
            ends = np.cumsum(count)
            for k in np.unique(np.searchsorted(ends, np.flatnonzero(unknown), "right")):
                pieces = self.model.encode(text[start[k] : start[k + 1]], out_type="immutable_proto").pieces
                lengths[ends[k] - count[k] : ends[k]] = [len(p.surface.encode()) for p in pieces]
        return lengths


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder, kept between tasks."""
    return Encoder(path)


def _encoded(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[tuple]:
    """Rows with the encoder and each text's ids and spans, begin and end ids left out."""
    model = encoder(path)
    for step in text_steps(batches):
        body, offsets = step.data.tobytes(), step.offsets.tolist()
        yield step, model, list(model.encode([body[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]))


def encode_documents(docs: DataFrame, model_path: str, spans: bool = True) -> DataFrame:
    """``(doc_id, ids, lossless, begins, ends)``: the pieces of each text, whether they decode
    to the same text, and (with ``spans``) the source bytes of each piece."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step, model, found in _encoded(batches, model_path):
            texts = step.rows.column("text").to_pylist()
            same = [model.plain.decode(f[0].tolist()) == (t or "") for f, t in zip(found, texts, strict=True)]
            lists = [pa.array([f[k].astype(np.int32) for f in found], pa.list_(pa.int32())) for k in range(3 if spans else 1)]
            columns = [step.rows.column("doc_id"), lists[0], pa.array(same, pa.bool_()), *lists[1:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "lossless", "begins", "ends"][: len(columns)])

    schema = "doc_id long, ids array<int>, lossless boolean" + ", begins array<int>, ends array<int>" * spans
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def round_trips(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256, covered_bytes)``: digests of each
    text's ids, begin and end ids included, and of the text that they decode to, and the
    source bytes up to the end of the last piece."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step, model, found in _encoded(batches, model_path):
            begin, end = [np.array([i], np.uint32) for i in (model.plain.bos_id(), model.plain.eos_id())]
            ids = [np.concatenate([begin, f[0], end]) for f in found]
            texts = [model.plain.decode(i.tolist()) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [
                    step.rows.column("doc_id"),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids], pa.string()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
                    pa.array([int(f[2][-1]) if len(f[2]) else 0 for f in found], pa.int64()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
