"""Token files: all documents as one array of ids, with compact document boundaries.

A segment holds the ids of consecutive documents and, as Elias-Fano codes, where each
document ends and what its ``doc_id`` is. An Elias-Fano code stores the low bits of rising
numbers as they are and the high bits as gaps in a bit array: about two bits a number plus
the low ones. Sampled positions of the set bits answer ``select`` (the i-th number) without
decoding the rest, and no table of 64-bit offsets exists anywhere.

Segments are binary values in Parquet files, written by Spark's own committer, so that a
lost executor leaves neither gaps nor halves. Layout of a segment, all little-endian: six
unsigned 64-bit numbers (documents, ids, bytes per id, smallest doc_id, bytes of the first
code, bytes of the second), the code of the document ends, the code of the doc_ids less
the smallest, then the ids.

Defined cases: NULL and empty texts have the end id alone; ``doc_id`` may repeat; extra
columns are ignored.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.piece_cache import PieceCache, joined_texts
from stakelens.llm.words import ranges

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: A segment ends with the document that brings it to this number of ids.
SEGMENT_IDS = 4 << 20
END_ID = 0
_SAMPLE = 256

_OTHER, _LETTER, _NUMBER, _SPACE, _END = range(5)
#: Characters with the Unicode property White_Space.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: English endings that byte-level vocabularies keep together with their apostrophe.
_ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]


class EliasFano:
    """Non-decreasing numbers from 0 in near-minimal space."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.size, self.low_bits, self.low, self.high, self.samples = size, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values, size = values.astype(np.uint64), len(values)
        top = int(values[-1]) if size else 0
        low_bits = max(0, (top // max(size, 1)).bit_length() - 1)
        low = np.packbits(((values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        bits = np.zeros((int(ones[-1]) + 1) if size else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(size, low_bits, low, np.packbits(bits, bitorder="little"), ones[::_SAMPLE].astype(np.uint32))

    def select(self, i: int) -> int:
        """The i-th number, from its own low bits and a short stretch of the high ones."""
        position, left = int(self.samples[i // _SAMPLE]), i % _SAMPLE
        byte = position // 8
        bits = self.high[byte] >> (position % 8) << (position % 8)
        while (ones := int(bits).bit_count()) <= left:
            left, byte = left - ones, byte + 1
            bits = self.high[byte]
        place = byte * 8 + int(np.flatnonzero(np.unpackbits(np.uint8(bits), bitorder="little"))[left])
        at = i * self.low_bits
        window = int.from_bytes(self.low[at // 8 : (at + self.low_bits + 7) // 8].tobytes(), "little") >> (at % 8)
        return ((place - i) << self.low_bits) | (window & ((1 << self.low_bits) - 1))

    def decode(self) -> np.ndarray:
        """All numbers at once."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.size] - np.arange(self.size)
        low = np.unpackbits(self.low, count=self.size * self.low_bits, bitorder="little").reshape(self.size, self.low_bits)
        return (high.astype(np.int64) << self.low_bits) | (low.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def to_bytes(self) -> bytes:
        head = struct.pack("<4Q", self.size, self.low_bits, len(self.low), len(self.high))
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        size, low_bits, low, high = struct.unpack_from("<4Q", data)
        body = np.frombuffer(data, np.uint8, offset=32)
        return cls(size, low_bits, body[:low], body[low : low + high], body[low + high :].view(np.uint32) if size else np.empty(0, np.uint32))


def pack_segment(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment from ascending doc_ids, the ids of each document and all ids in a row."""
    least = int(doc_ids[0]) if len(doc_ids) else 0
    ends = EliasFano.encode(np.cumsum(counts)).to_bytes()
    names = EliasFano.encode((doc_ids - least).astype(np.uint64)).to_bytes()
    ids = ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids.astype(np.uint32)
    return struct.pack("<3Qq2Q", len(doc_ids), len(ids), ids.itemsize, least, len(ends), len(names)) + ends + names + ids.tobytes()


class Segment:
    """A stored segment; reads documents by their place without decoding the boundaries."""

    def __init__(self, data: bytes):
        n, n_ids, width, self.least, ends, names = struct.unpack_from("<3Qq2Q", data)
        self.ends, self.names = EliasFano.from_bytes(data[48 : 48 + ends]), EliasFano.from_bytes(data[48 + ends : 48 + ends + names])
        self.ids = np.frombuffer(data, {2: np.uint16, 4: np.uint32}[width], n_ids, 48 + ends + names)

    def __len__(self) -> int:
        return self.ends.size

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends.select(i - 1) if i else 0 : self.ends.select(i)]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[_WHITE_SPACE] = _SPACE
    return table


def pretokens(points: np.ndarray, ends: np.ndarray, added: np.ndarray | None = None) -> np.ndarray:
    """Where byte-level byte-pair vocabularies part a text before merging.

    Runs of letters, of digits and of other characters are pieces, each with one space
    before it; further white space is a piece of its own. ``ends`` are places of marks that
    part the texts; each is a piece by itself. So is each row of ``added``, where a token that
    was added to the vocabulary begins and ends; it parts the text around it likewise.
    """
    added = np.empty((0, 2), np.int64) if added is None else added
    kind = _classes()[points]
    kind[ends] = _END
    kind[ranges(added[:, 0], added[:, 1] - added[:, 0])] = _END
    start = np.ones(len(points) + 1, bool)
    start[1:-1] = kind[1:] != kind[:-1]
    blank, space = points == 0x20, kind == _SPACE
    # The last white space before a word goes with it if it is a space, else stands alone.
    last = np.flatnonzero(space[:-1] & (kind[1:] < _SPACE))
    start[last] = True
    start[last[blank[last]] + 1] = False
    start[ends] = start[ends + 1] = True
    start[added] = True
    quote = np.flatnonzero((points == 0x27) & (kind != _END) & start[:-1])
    tail = np.concatenate([np.where(kind == _END, np.uint32(0), points), np.zeros(3, np.uint32)])
    for ending in _ENDINGS:
        here = quote[np.all([tail[quote + 1 + k] == ord(c) for k, c in enumerate(ending)], axis=0)]
        start[here + 1] = False
        start[here + 1 + len(ending)] = True
    return np.flatnonzero(start)


def _added_tokens(tokenizer: Tokenizer) -> re.Pattern | None:
    """Finds the tokens that were added to the vocabulary, the longest first, with the white
    space that they take in."""
    tokens = sorted(tokenizer.get_added_tokens_decoder().values(), key=lambda t: -len(t.content))
    word = lambda t, pattern: rf"(?<!\w){pattern}(?!\w)" if t.single_word else pattern
    return re.compile("|".join(r"\s*" * t.lstrip + word(t, re.escape(t.content)) + r"\s*" * t.rstrip for t in tokens)) if tokens else None


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[PieceCache, re.Pattern | None]:
    """The worker's tokenizer and what finds its added tokens, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return PieceCache(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]), _added_tokens(tokenizer)


def encode_texts(batches: Iterable[pa.RecordBatch], tokenizer_path: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, all their ids in order with the end id after each text, and the ids per text."""
    cache, tokens = _tokenizer(tokenizer_path)
    for step, text, points, first in joined_texts(batches, after="\n"):
        marks = first[1:] - 1
        added = [m.span() for a, b in zip(first[:-1].tolist(), marks.tolist(), strict=True) for m in tokens.finditer(text, a, b)] if tokens else []
        start = pretokens(points, marks, np.array(added, np.int64).reshape(-1, 2))
        mark = np.searchsorted(start, marks)
        ids, count = cache.ids(text, points, start[:-1], start[1:])
        total = np.concatenate([[0], np.cumsum(count)])
        # A mark is encoded like any text; its ids give way to the end id.
        keep = np.ones(len(ids), bool)
        keep[np.concatenate([np.arange(total[m] + 1, total[m + 1]) for m in mark])] = False if len(mark) else True
        ids[total[mark]] = END_ID
        ids = ids[keep]
        extra = np.cumsum(count[mark] - 1)
        ends = total[mark + 1] - extra
        yield step.rows, ids, np.diff(ends, prepend=0)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encode every document and write the segments to ``path`` in ascending ``doc_id``.

    Each Spark partition holds a range of doc_ids; ``part`` and ``before`` (ids before the
    segment within its part) order the segments.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held = TaskContext.get().partitionId(), 0, []

        def segment() -> pa.RecordBatch:
            names, counts, ids = map(np.concatenate, zip(*held, strict=True))
            blob = pack_segment(names, counts, ids)
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in ((part, pa.int32()), (before, pa.int64()), (len(ids), pa.int64()), (blob, pa.binary()))], ["part", "before", "n_ids", "segment"])

        for rows, ids, counts in encode_texts(batches, tokenizer_path):
            held.append((rows.column("doc_id").to_numpy(), counts, ids))
            if (size := sum(len(h[2]) for h in held)) >= SEGMENT_IDS:
                yield segment()
                before, held = before + size, []
        if held:
            yield segment()

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    segments = rows.mapInArrow(write, "part int, before long, n_ids long, segment binary")
    segments.write.option("compression", "zstd").option("parquet.block.size", 32 << 20).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document, read from the files.

    ``start`` counts the ids of all documents before it.
    """
    stored = spark.read.parquet(path)
    totals = sorted(stored.groupBy("part").agg(F.sum("n_ids")).collect())
    offset = dict(zip([p for p, _ in totals], accumulate([n for _, n in totals], initial=0), strict=False))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, blob in zip(*(batch.column(c) for c in ("part", "before", "segment")), strict=True):
                segment = Segment(blob.as_buffer().to_pybytes())
                ends = segment.ends.decode()
                start = np.concatenate([[0], ends[:-1]])
                ids = memoryview(segment.ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(start.tolist(), ends.tolist(), strict=True)]
                base = offset[part.as_py()] + before.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment.names.decode() + segment.least), pa.array(start + base), pa.array(ends - start), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return stored.select("part", "before", "segment").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
