"""Exact join of documents by the Jaccard similarity of their word shingles.

Two sets of sizes r and s that reach similarity t differ in at most (r + s)(1 - t)/(1 + t)
shingles. So all possible shingles are parted by hash into more segments than that, the
number set by a size band; then some segment holds the same shingles in both sets. Each
distinct set puts the hash of as few whole segments as this bound needs into an index,
and sets that share one are compared.

Segments are allocated by cost. One that holds only shingles common in the corpus would
meet too many sets, so a set covers its bound with other segments if it can. A set that
can't (a very short one, or one text in thousands of near copies) also indexes wider
segments, each as a whole and with every single shingle left out, which finds the segment
again after one change and so counts twice.

Work stays bounded for large groups of copies: equal sets are one entry; sets that share
a segment are first compared with the one that shares most, and only sets that this leaves
unconnected are compared with each other, in tiles, behind a filter on parity bits that no
similar pair fails. Every reported link was verified on the full shingle sets.

Defined cases: NULL texts and texts without words have no shingles and no links; a text
with fewer words than a shingle has its whole sequence as one shingle. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.words import SPACED, mixed, ranges, row_of, shingle_sets, text_steps, words_of
from stakelens.operators.components import connected_components
from stakelens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
#: Sets are linked at 75 / 100 shared shingles or more.
SIMILARITY = (75, 100)
#: A shingle is common if at least this share of the documents holds it.
COMMON_SHARE = 0.005
#: Index entries in one partition, and sets compared with each other in one tile.
BUCKET_ENTRIES, TILE_SETS = 1_000_000, 16384
#: Sets that are compared with one leader in one part.
PART_SETS = 1024
_MOST_SKETCH_BITS = 16384
#: Positions in the hashed membership filter: 8 MB whatever the number of documents.
_FILTER_BITS = 1 << 26


def most_changes(size: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Most shingles in which a set of this size can differ from a similar set."""
    t, one = similarity
    return (size + size * one // t) * (one - t) // (one + t)


def _segments(band: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Segments for sets of 2**band up to 2**(band + 1) shingles: the bound and room for empty ones."""
    size = 2 ** (band + 1)
    return np.ceil(1.25 * most_changes(size, similarity) + 1.5 * np.sqrt(size)).astype(np.int64)


def _sums(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Sums of the runs of values that begin at the given places."""
    return np.add.reduceat(values, begin) if len(begin) else values[:0]


def _grouped(codes: np.ndarray, row: np.ndarray, segments: np.ndarray, seed: int) -> tuple:
    """Codes ordered by row and segment, and where each segment begins."""
    spread = mixed(codes ^ np.uint64(seed)) >> np.uint64(32)
    segment = ((spread * segments.astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    key = row * (int(segments.max(initial=0)) + 1) + segment
    order = np.argsort(key)
    key = key[order]
    begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
    return order, begin, segment[order][begin]


def _label(total: np.ndarray, band: np.ndarray, segment: np.ndarray, seed: int) -> np.ndarray:
    return mixed(total + mixed((band.astype(np.uint64) << np.uint64(40)) + (segment.astype(np.uint64) << np.uint64(8)) + np.uint64(seed + 1)))


def index_entries(
    codes: np.ndarray, first: np.ndarray, common: np.ndarray, similarity: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Index entries (entry code, set) such that any two similar sets share one."""
    size = np.diff(first)
    own = np.frexp(np.maximum(size, 1).astype(float))[1] - 1
    reach = np.frexp((np.maximum(size, 1) * similarity[1] // similarity[0]).astype(float))[1] - 1
    held = size > 0
    sets = np.concatenate([np.flatnonzero(held), np.flatnonzero(held & (reach > own))])
    band = np.concatenate([own[held], reach[held & (reach > own)]]).astype(np.int64)
    at, row = ranges(first[sets], size[sets]), np.repeat(np.arange(len(sets)), size[sets])
    need = most_changes(size[sets], similarity) + 1
    code, weight = codes[at], mixed(codes[at] + np.uint64(77))
    rare = np.ones(len(code), np.int64)
    if len(common):
        near = np.minimum(np.searchsorted(common, code), len(common) - 1)
        rare = (common[near] != code).astype(np.int64)

    order, begin, segment = _grouped(code, row, _segments(band, similarity)[row], 0)
    owner = row[order][begin]
    cheap = _sums(rare[order], begin) > 0
    rank = np.cumsum(cheap)
    rank -= np.concatenate([[0], rank])[np.searchsorted(owner, np.arange(len(sets)))][owner]
    use = cheap & (rank <= need[owner])
    total = _sums(weight[order], begin)
    entries = [_label(total[use], band[owner[use]], segment[use], 0)]
    owners = [owner[use]]

    # Sets whose bound is not covered: wide segments, also with one shingle left out.
    left = np.flatnonzero(np.bincount(owner[use], minlength=len(sets)) < need)
    seed = 1
    while len(left):
        mine = np.isin(row, left)
        code_, weight_, row_ = code[mine], weight[mine], row[mine]
        order, begin, segment = _grouped(code_, row_, np.maximum(1, _segments(band, similarity)[row_] // 2), seed)
        owner, count = row_[order][begin], np.diff(np.append(begin, len(order)))
        total = _sums(weight_[order], begin)
        entries.append(_label(total, band[owner], segment, seed))
        owners.append(owner)
        whole = np.repeat(np.arange(len(begin)), count)
        less = count[whole] > 1
        entries.append(_label((total[whole] - weight_[order])[less], band[owner[whole[less]]], segment[whole[less]], seed))
        owners.append(owner[whole[less]])
        covered = np.bincount(owner, np.minimum(count, 2), minlength=len(sets))
        left = left[covered[left] < need[left]]
        seed += 1
    return np.concatenate(entries), sets[np.concatenate(owners)]


def _set_codes(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit code for each whole set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(codes + np.uint64(5)), dtype=np.uint64)])
    return mixed(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _parity(codes: np.ndarray) -> bytes:
    """For each hash value whether an odd number of the shingles has it, as bits."""
    bits = int(min(_MOST_SKETCH_BITS, max(64, 2 ** int(np.ceil(np.log2(max(1, len(codes))))))))
    return np.packbits(np.bincount((codes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _folded(sketch: np.ndarray, size: int) -> np.ndarray:
    while sketch.shape[-1] > size:
        half = sketch.shape[-1] // 2
        sketch = sketch[..., :half] ^ sketch[..., half:]
    return sketch


def _read_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for texts in text_steps(batches):
        codes, first = shingle_sets(words_of(texts, SPACED), SHINGLE_WORDS)
        yield texts.rows, codes, first


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per document: the number of its shingles, the code of its set and its parity bits.

    ``common`` holds, on one row of each few megabytes of text, the shingles common there.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, codes, first in _read_sets(batches):
            ordered = np.sort(codes)
            begin = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(codes) else first[:0]
            often = np.diff(np.append(begin, len(ordered))) >= max(4, COMMON_SHARE * len(rows))
            common = [ordered[begin[often]].view(np.int64), *[None] * (len(rows) - 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.diff(first)),
                    pa.array(_set_codes(codes, first)),
                    pa.array([_parity(codes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary()),
                    pa.array(common, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "node", "parity", "common"],
            )

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, node long, parity binary, common array<long>")


def _common_shingles(described: DataFrame) -> np.ndarray:
    """Shingles that are common in a quarter of all text steps or more.

    Each step lists at most (mean set size / COMMON_SHARE) of them, which bounds the
    result whatever the number of documents.
    """
    steps = described.where("common IS NOT NULL").select("common")
    least = max(1, steps.count() // 4)
    rows = steps.select(F.explode("common").alias("code")).groupBy("code").count().where(F.col("count") >= least)
    return np.sort(np.array([r[0] for r in rows.select("code").collect()], dtype=np.int64).view(np.uint64))


def _packed_entries(entry: np.ndarray, node: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket with the distinct entries (32 bits are left) and their sets."""
    bucket = ((entry >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.lexsort([node, entry & np.uint64(0xFFFFFFFF), bucket])
    bucket, entry, node = bucket[order], entry[order].astype(np.uint32), node[order]
    new = np.ones(len(entry), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (entry[1:] != entry[:-1]) | (node[1:] != node[:-1])
    bucket, entry, node = bucket[new], entry[new], node[new]
    names, begin = np.unique(bucket, return_index=True)
    ends = np.append(begin, len(bucket))
    blob = lambda values: pa.Array.from_buffers(
        pa.binary(), len(names), [None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(values)]
    )
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), blob(entry), blob(node)], ["bucket", "entries", "nodes"])


def _index(docs: DataFrame, common: np.ndarray, similarity: tuple[int, int], buckets: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for _, codes, first in _read_sets(batches):
            entry, owner = index_entries(codes, first, shared.value, similarity)
            held.append((entry, _set_codes(codes, first)[owner]))
            if sum(len(e) for e, _ in held) >= BUCKET_ENTRIES:
                yield _packed_entries(*map(np.concatenate, zip(*held, strict=True)), buckets)
                held = []
        if held:
            yield _packed_entries(*map(np.concatenate, zip(*held, strict=True)), buckets)

    return docs.mapInArrow(build, "bucket int, entries binary, nodes binary")


def _shared_entries(table: pa.Table) -> pa.Table:
    """Sets that share an entry, each with the one of them that shares most within the bucket.

    Of the entries that just the same sets share, one is returned: near copies have most in common.
    """
    join = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
    entry, node = join("entries", np.uint32), join("nodes", np.int64)
    order = np.lexsort([node, entry])
    entry, node = entry[order], node[order]
    new = np.ones(len(entry), bool)
    new[1:] = (entry[1:] != entry[:-1]) | (node[1:] != node[:-1])
    entry, node = entry[new], node[new]
    begin = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
    count = np.diff(np.append(begin, len(entry)))
    more = np.repeat(count > 1, count)
    entry, node, count = entry[more], node[more], count[count > 1]
    group = np.repeat(np.arange(len(count)), count)
    names, which = np.unique(node, return_inverse=True)
    degree = np.bincount(which, count[group] - 1, minlength=len(names))[which]
    order = np.lexsort([node, -degree, group])
    first = np.cumsum(count) - count
    leader = node[order][first] if len(count) else node
    members = _sums(mixed(node.view(np.uint64) + np.uint64(3)), first) + count.astype(np.uint64)
    kept = np.isin(group, np.unique(members, return_index=True)[1])
    bucket = np.int64(table["bucket"][0].as_py())
    return pa.table({"entry": (bucket << 32) | entry[kept].astype(np.int64), "node": node[kept], "leader": leader[group[kept]]})


def _may_be_similar(size_a, parity_a: np.ndarray, size_b, parity_b: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """False only for pairs whose parity bits or sizes prove that they differ too much."""
    t, one = similarity
    differ = np.bitwise_count(parity_a ^ parity_b).sum(axis=-1, dtype=np.int64)
    return (differ * (one + t) <= (size_a + size_b) * (one - t)) & (np.minimum(size_a, size_b) * one >= np.maximum(size_a, size_b) * t)


def _filter_pairs(similarity: tuple[int, int]) -> Callable:
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("size_a", "parity_a", "size_b", "parity_b")), strict=True)
            good = []
            for size_a, parity_a, size_b, parity_b in rows:
                a, b = np.frombuffer(parity_a, np.uint8), np.frombuffer(parity_b, np.uint8)
                least = min(len(a), len(b))
                good.append(bool(_may_be_similar(size_a, _folded(a, least), size_b, _folded(b, least), similarity)))
            yield batch.select(["a", "b", "doc_a", "doc_b"]).filter(pa.array(good, pa.bool_()))

    return keep


def possible_rows(docs: DataFrame, wanted: DataFrame) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A filter for record batches with a ``place`` column that keeps every wanted ``doc_id``.

    It lets pass a few others, and needs the same 8 MB for any number of documents.
    """
    place = wanted.select(document_place("doc_id").alias("p")).distinct()
    parts = place.groupBy(F.bitmap_bucket_number("p").alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    table = np.zeros(_FILTER_BITS // 8 + 4096, dtype=np.uint8)
    for k, bits in parts.toLocalIterator():
        table[(k - 1) * 4096 : k * 4096] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.column("place").to_numpy(zero_copy_only=False) - 1
        return batch.filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))

    return keep


def document_place(column: str) -> F.Column:
    """Position of a document in the membership filter, from 1."""
    return F.pmod(F.xxhash64(column), F.lit(_FILTER_BITS)) + 1


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """The pairs of a set and the one it is compared with that are similar in full, as ``(a, b)``.

    ``pairs(node, leader)`` that pass the filter on parity bits are grouped by leader, in parts
    of at most about ``PART_SETS`` sets. Each part gets the full set of its leader once and
    those of its members, and reads them as a stream, the leader first.
    """
    side = lambda s, end: sets.select(
        F.col("node").alias(s), F.col("n_shingles").alias(f"size_{end}"), F.col("parity").alias(f"parity_{end}"), F.col("doc_id").alias(f"doc_{end}")
    )
    near = pairs.join(side("node", "a"), "node").join(side("leader", "b"), "leader")
    near = near.select(F.col("node").alias("a"), F.col("leader").alias("b"), "doc_a", "doc_b", "size_a", "parity_a", "size_b", "parity_b")
    near = near.mapInArrow(_filter_pairs(similarity), "a long, b long, doc_a long, doc_b long").checkpoint()
    parts = near.groupBy("b").agg(F.ceil(F.count("*") / PART_SETS).alias("parts"))
    dealt = near.join(parts, "b").withColumn("part", F.pmod(F.xxhash64("a"), F.col("parts")))
    members = dealt.select(F.col("doc_a").alias("doc_id"), F.col("b").alias("leader"), "part", F.col("a").alias("node"))
    leaders = dealt.select(F.col("doc_b").alias("doc_id"), F.col("b").alias("leader"), "part", F.lit(None).cast("long").alias("node")).distinct()
    places = members.unionByName(leaders).checkpoint()
    keep = possible_rows(docs, places)

    def full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, codes, first in _read_sets(keep(b) for b in batches):
            blobs = [codes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(blobs, pa.binary())], ["doc_id", "codes"])

    t, one = similarity

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.uint64)
        for batch in batches:
            good = []
            for node, codes in zip(batch.column("a").to_pylist(), batch.column("codes"), strict=True):
                codes = np.frombuffer(codes.as_buffer(), np.uint64)
                if node is None:
                    held = codes.copy()
                    good.append(False)
                    continue
                both = np.sort(np.concatenate([held, codes]))
                shared = int((both[1:] == both[:-1]).sum())
                good.append(one * shared >= t * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    full = docs.withColumn("place", document_place("doc_id")).mapInArrow(full_sets, "doc_id long, codes binary")
    sent = full.join(places, "doc_id").repartition("leader", "part").sortWithinPartitions("leader", "part", F.col("node").asc_nulls_first())
    return sent.select(F.col("node").alias("a"), F.col("leader").alias("b"), "codes").mapInArrow(compare, "a long, b long").checkpoint()


def _tile_pairs(similarity: tuple[int, int]) -> Callable[[pa.Table], pa.Table]:
    """Pairs that share an entry, lie in different components and may be similar.

    The sets are those of one tile, or of two tiles that are compared with each other. Sets
    of the largest component come last: they meet the others, but need no look at each other.
    """

    def compare(table: pa.Table) -> pa.Table:
        _, which, count = np.unique(table["component"].to_numpy(), return_inverse=True, return_counts=True)
        table = table.take(np.argsort(which == count.argmax(), kind="stable"))
        node, size, component, tile = (table[c].to_numpy() for c in ("node", "n_shingles", "component", "tile"))
        sketches = [np.frombuffer(x.as_buffer(), np.uint8) for x in table["parity"]]
        lengths = np.fromiter(map(len, sketches), np.int64, len(sketches))
        parity = {}
        by_length = {n: np.flatnonzero((lengths == n) | (lengths == 2 * n)) for n in np.unique(lengths).tolist()}
        for n, rows in by_length.items():
            parity[n] = np.stack([_folded(sketches[r], n) for r in rows]).view(np.uint64)
        entries = table["entries"].combine_chunks()
        entry, holder = entries.flatten().to_numpy(), np.repeat(np.arange(len(node)), entries.value_lengths().to_numpy())
        order = np.argsort(entry, kind="stable")
        entry, holder = entry[order], holder[order]
        begin = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
        end = np.append(begin[1:], len(entry))
        outside = len(node) - int(count.max())
        of_outside = holder < outside
        owner, group = holder[of_outside], np.repeat(np.arange(len(begin)), end - begin)[of_outside]
        order = np.argsort(owner, kind="stable")
        mine = np.split(group[order], np.searchsorted(owner[order], np.arange(1, outside)))
        across = table["low"][0].as_py() != table["high"][0].as_py()
        out_a, out_b = [], []
        for i in range(outside):
            share = np.zeros(len(node), bool)
            for g in mine[i].tolist():
                share[holder[begin[g] : end[g]]] = True
            later = i + 1 + np.flatnonzero(share[i + 1 :] & (component[i + 1 :] != component[i]))
            if across:
                later = later[tile[later] != tile[i]]
            # Similar sets have bits of the same length, or one of them has twice as many.
            for n in (lengths[i], lengths[i] // 2):
                near = later[lengths[later] == n] if n < lengths[i] else later[(lengths[later] == n) | (lengths[later] == 2 * n)]
                if len(near):
                    at, others = np.searchsorted(by_length[n], i), np.searchsorted(by_length[n], near)
                    near = near[_may_be_similar(size[i], parity[n][at], size[near], parity[n][others], similarity)]
                    out_a.append(np.minimum(node[i], node[near]))
                    out_b.append(np.maximum(node[i], node[near]))
        none = np.empty(0, np.int64)
        out_a, out_b = [*out_a, none], [*out_b, none]
        return pa.table({"a": np.concatenate(out_a), "b": np.concatenate(out_b)})

    return compare


def _open_pairs(shared: DataFrame, known: DataFrame, sets: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Pairs of sets that share an entry and may be similar, but are not connected yet."""
    groups = shared.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_ = groups.groupBy("entry").agg(F.count("*").alias("members"), F.min("component").alias("c"), F.max("component").alias("d"))
    held = groups.join(open_.where("members > 2 AND c < d").select("entry"), "entry")
    held = held.groupBy(F.shiftright("entry", 32).alias("bucket"), "node").agg(F.collect_list("entry").alias("entries"), F.first("component").alias("component")).checkpoint()
    tiles = held.groupBy("bucket").agg(F.ceil(F.count("*") / TILE_SETS).alias("tiles"))
    held = held.join(tiles, "bucket").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))
    held = held.select("*", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    held = held.select("bucket", "node", "entries", "component", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    tiled = held.join(sets.select("node", "n_shingles", "parity"), "node").groupBy("bucket", "low", "high")
    return tiled.applyInArrow(_tile_pairs(similarity), "a long, b long").distinct()


def similar_documents(docs: DataFrame, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: groups of documents connected by similarity links.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included. ``similarity`` is a fraction as two whole numbers.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = describe_sets(docs).checkpoint()
    sets = described.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity")
    )
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 + total // (2 * BUCKET_ENTRIES)
    index = _index(docs, _common_shingles(described), similarity, buckets)
    shared = index.groupBy("bucket").applyInArrow(_shared_entries, "entry long, node long, leader long").checkpoint()

    # Of two sets that lead each other, one is compared with the other.
    ends = F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")
    pairs = shared.where("node != leader").groupBy(*ends).agg(F.min("leader").alias("leader"))
    member = F.when(F.col("leader") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    links = _verified(pairs.select(member.alias("node"), "leader"), sets, docs, similarity)
    known = connected_components(links, "a", "b")
    group = F.coalesce("component", "node")
    named = sets.select("node", "doc_id").join(known, "node", "left").select("node", "doc_id", group.alias("group"))

    rest = _open_pairs(shared, known, sets, similarity).join(pairs, ["a", "b"], "left_anti").checkpoint()
    if not rest.isEmpty():
        links = _verified(rest.select(F.col("a").alias("node"), F.col("b").alias("leader")), sets, docs, similarity)
        # The new links join whole components, so only these need be followed further.
        for end in ("a", "b"):
            links = links.join(known.select(F.col("node").alias(end), "component"), end, "left")
            links = links.withColumn(end, F.coalesce("component", end)).drop("component")
        joined = connected_components(links, "a", "b").withColumnRenamed("node", "group")
        named = named.join(joined, "group", "left").select("node", "doc_id", F.coalesce("component", "group").alias("group"))

    smallest = named.groupBy("group").agg(F.min("doc_id").alias("least"))
    least = named.join(smallest, "group").select("node", "least")
    return described.join(least, "node", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
